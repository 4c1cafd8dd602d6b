import duckdb

from reelframe.plans import approximate as A


def test_error_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duckdb.connect()
    exact = dict(con.execute(f"SELECT movie_id, count(DISTINCT user_id) FROM '{tables}/ratings.parquet' "
                             "GROUP BY 1").fetchall())
    got = {r.movie_id: r.approx_users for r in A.approx_distinct_raters_per_movie(spark, tables).collect()}
    assert set(got) == set(exact)
    rel = sorted(abs(got[m] - c) / c for m, c in exact.items())
    assert all(got[m] == c for m, c in exact.items() if c <= 100)
    assert rel[int(0.99 * len(rel)) - 1] <= 0.05 and rel[-1] <= 0.15

    users, movies, pairs = con.execute(
        f"SELECT count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id)) "
        f"FROM '{tables}/ratings.parquet'").fetchall()[0]
    t = A.approx_distinct_totals(spark, tables).first()
    for a, e in ((t.approx_users, users), (t.approx_movies, movies), (t.approx_pairs, pairs)):
        assert abs(a - e) <= 0.02 * e

    counts = sorted(c for (c,) in con.execute(
        f"SELECT count(*) FROM '{tables}/ratings.parquet' GROUP BY user_id").fetchall())
    q = A.approx_user_activity_quantiles(spark, tables).first()
    n = len(counts)
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i for i, c in enumerate(counts, 1) if c == value]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
    assert q.max_rows == counts[-1]

    total = con.execute(f"SELECT count(*) FROM '{tables}/ratings.parquet'").fetchall()[0][0]
    per = dict(con.execute(f"SELECT movie_id, count(*) FROM '{tables}/ratings.parquet' GROUP BY 1").fetchall())
    hh = {r.movie_id: r.approx_rows for r in A.approx_heavy_hitter_movies(spark, tables).collect()}
    assert {m for m, c in per.items() if c >= 0.01 * total} <= set(hh)
    assert all(per[m] >= 0.005 * total and abs(hh[m] - per[m]) <= 0.0025 * total for m in hh)
    assert 1 in hh
