"""Brute-force checks for the jobs whose results SQL cannot state order-free."""

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from reelframe.plans import catalog as C
from reelframe.plans import clusters as CS


def _rows(tables, sql):
    return duckdb.connect().execute(sql.format(t=tables)).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_full_cogroup_and_bags(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    movies = _rows(tables, "SELECT movie_id, title, genres FROM '{t}/movies.parquet'")
    ratings = _rows(tables, "SELECT user_id, movie_id, rating, ts FROM '{t}/ratings.parquet'")
    want_m, want_r = defaultdict(Counter), defaultdict(Counter)
    for m in movies:
        want_m[m[0]][m] += 1
    for r in ratings:
        want_r[r[1]][r] += 1
    got = C.movie_rating_cogroup(spark, tables).collect()
    assert len(got) == len(set(want_m) | set(want_r))
    assert sum(len(g.ratings) for g in got) == len(ratings)
    assert sum(len(g.movies) for g in got) == len(movies)
    for g in got:
        assert Counter(tuple(x) for x in g.movies) == want_m.get(g.movie_id, Counter())
        assert Counter(tuple(x) for x in g.ratings) == want_r.get(g.movie_id, Counter())
    preview = C.cogroup_preview(spark, tables).collect()
    assert len(preview) == 5 and len({p.movie_id for p in preview}) == 5
    for p in preview:
        assert Counter(tuple(x) for x in p.ratings) == want_r.get(p.movie_id, Counter())
        assert Counter(tuple(x) for x in p.movies) == want_m.get(p.movie_id, Counter())
    by_user = defaultdict(Counter)
    for u, m, v, ts in ratings:
        by_user[u][(m, v, ts)] += 1
    bags = C.user_rating_bags(spark, tables).collect()
    assert {b.user_id for b in bags} == set(by_user)
    assert all(Counter(tuple(x) for x in b.ratings) == by_user[b.user_id] for b in bags)


def test_cluster_lines_and_genre_profile(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assign = {r.line_id: (r.item_id, r.cluster) for r in CS.kmeans_fixed_start(spark, tables).collect()}
    catalog = {m: (t, g) for m, t, g in _rows(tables, "SELECT * FROM '{t}/movies.parquet'")}
    per_cluster = defaultdict(list)
    profile = Counter()
    for line_id, (item, cluster) in assign.items():
        if item in catalog:
            per_cluster[cluster].append((item, line_id))
            profile[(cluster, catalog[item][1])] += 1
    want = set()
    for cluster, pts in per_cluster.items():
        for item, _ in sorted(pts)[:5]:
            t, g = catalog[item]
            want.add((cluster, item, f"({cluster},{item},({'null' if t is None else t},{'null' if g is None else g}))"))
    got = {tuple(r) for r in CS.cluster_report_lines(spark, tables).collect()}
    assert got == want
    got_profile = {(r.cluster, r.genres): r.n_points for r in CS.cluster_genre_profile(spark, tables).collect()}
    assert got_profile == dict(profile)
