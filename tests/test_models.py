"""Classifiers, k-means and factorisation checked against closed forms, NumPy and their laws."""

import os
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from reelframe.operators import clustering as KM
from reelframe.operators.cluster_choice import fit_side_by_side, separation
from reelframe.operators.relational import spread_join
from reelframe.plans import clusters as CS
from tests.tables import write_tables


def _numpy_lloyd(x, start, iters=20):
    c = start.copy()
    for _ in range(iters):
        a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = c.copy()
        for k in range(len(c)):
            if (a == k).any():
                new[k] = x[a == k].mean(0)
        if np.array_equal(new, c):
            break
        c = new
    d = ((x[:, None, :] - c[None]) ** 2).sum(-1)
    return d.argmin(1), c, d.min(1).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fixed_start_kmeans_matches_numpy(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    pts = CS.vector_points(spark, tables).orderBy("line_id").collect()
    x = np.array([p.features for p in pts])
    assign, centres, cost = _numpy_lloyd(x, x[:10])
    got = CS.kmeans_fixed_start(spark, tables).orderBy("line_id").collect()
    assert [g.cluster for g in got] == [int(a) for a in assign]
    assert CS.kmeans_within_cost(spark, tables).first().cost == pytest.approx(cost, rel=1e-9)
    sizes = {r.cluster: r.n_points for r in CS.kmeans_centres(spark, tables).collect()}
    assert sizes == {k: int((assign == k).sum()) for k in range(10)}
    again = CS.kmeans_model_reload(spark, tables).orderBy("line_id").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_open_start_kmeans_laws(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = CS.kmeans_assignments(spark, tables).collect()
    x = np.array([r.features for r in CS.vector_points(spark, tables).orderBy("line_id").collect()])
    centres = {r.cluster: np.array(r.centre) for r in rows}
    assert len(centres) <= 10
    by_line = {r.line_id: r for r in rows}
    points = CS.vector_points(spark, tables).orderBy("line_id").collect()
    for p in points:
        own = ((np.array(by_line[p.line_id].centre) - np.array(p.features)) ** 2).sum()
        best = min(((c - np.array(p.features)) ** 2).sum() for c in centres.values())
        assert own <= best * (1 + 1e-9) + 1e-12
    lo, hi = x.min(0), x.max(0)
    for c in centres.values():
        assert (c >= lo - 1e-9).all() and (c <= hi + 1e-9).all()
    report = CS.movie_cluster_report(spark, tables).collect()
    per = defaultdict(int)
    for r in report:
        per[r.cluster] += 1
    assert all(0 <= k <= 9 for k in per) and max(per.values()) <= 5 and len(report) <= 50


def test_sparse_kmeans_matches_dense_numpy(spark, data_root):
    tables = f"{data_root}/sf0.001"
    con = duckdb.connect()
    rows = con.execute(f"""SELECT movie_id, user_id, avg(rating) FROM '{tables}/ratings.parquet'
                           WHERE rating IS NOT NULL GROUP BY 1, 2""").fetchall()
    movies = sorted({m for m, _, _ in rows})
    users = sorted({u for _, u, _ in rows})
    mi, ui = {m: i for i, m in enumerate(movies)}, {u: i for i, u in enumerate(users)}
    x = np.zeros((len(movies), len(users)))
    for m, u, v in rows:
        x[mi[m], ui[u]] = v
    assign, _, _ = _numpy_lloyd(x, x[:10])
    got = {r.movie_id: r.cluster for r in CS.rating_vector_clusters(spark, tables).collect()}
    assert got == {m: int(assign[mi[m]]) for m in movies}


def _numpy_split_and_fit(tables, reg, rounds=10):
    con = duckdb.connect()
    rows = con.execute(f"""SELECT user_id, movie_id, rating, CAST(('0x' || substr(md5('11:' || user_id || ':' || movie_id), 1, 8))
                           AS BIGINT) / 4294967296.0 < 0.6 FROM '{tables}/ratings.parquet' WHERE rating IS NOT NULL""").fetchall()
    movies = {m: np.array(f) for m, f in con.execute(f"SELECT * FROM '{tables}/movie_factors.parquet'").fetchall()}
    train = [r[:3] for r in rows if r[3]]

    def solve(known, key, other):
        sums = {}
        for r in train:
            if r[other] in known:
                y, s = known[r[other]], sums.setdefault(r[key], [reg * np.eye(5), np.zeros(5)])
                s[0] += np.outer(y, y)
                s[1] += r[2] * y
        return {k: np.linalg.solve(*s) for k, s in sums.items()}

    for _ in range(rounds):
        users = solve(movies, 0, 1)
        movies = solve(users, 1, 0)
    return train, [r[:3] for r in rows if not r[3]], users, movies


@pytest.fixture()
def empty_tables(spark, scratch):
    return write_tables(spark, scratch, specimens=[], vector_lines=[], movies=[])


def test_assignments_in_order(spark, data_root, scratch):
    df = CS.kmeans_assignments_in_order(spark, f"{data_root}/sf0.01")
    rows = df.collect()
    assert [r.pos for r in sorted(rows, key=lambda r: (r.cluster, r.item_id, r.line_id))] == list(range(1, len(rows) + 1))
    df.selectExpr("concat(item_id, ',', cluster)").write.text(f"{scratch}/lines")
    lines = [line for name in sorted(os.listdir(f"{scratch}/lines")) if name.startswith("part")
             for line in open(f"{scratch}/lines/{name}").read().splitlines()]
    assert lines == [f"{r.item_id},{r.cluster}" for r in sorted(rows, key=lambda r: r.pos)]


def test_scaled_clusters_match_numpy_and_ignore_units(spark, data_root, scratch):
    points = CS.vector_points(spark, f"{data_root}/sf0.01").withColumn(
        "features", F.concat(F.slice("features", 1, 47), F.array(F.lit(0.1))))  # the last feature is constant
    rows = sorted(points.collect(), key=lambda r: r.line_id)
    x = np.array([r.features for r in rows])
    deviation = x.std(axis=0, ddof=1)
    deviation[-1] = np.inf
    want, _, _ = _numpy_lloyd((x - x.mean(axis=0)) / deviation, ((x - x.mean(axis=0)) / deviation)[:10])
    for factor, shift in ((1.0, 0.0), (1024.0, 64.0)):
        moved = points.withColumn("features", F.transform("features", lambda v, i: F.when(i == 3, v * factor + shift).otherwise(v)))
        scaling = KM.Scaling.of(moved)
        scaled = scaling.apply(moved).select("line_id", F.col("scaled").alias("features"))
        got = {r.line_id: r.cluster for r in CS.fit_fixed_start(scaled).assign(scaled).collect()}
        assert [got[r.line_id] for r in rows] == list(want)
    scaling.save(spark, scratch)
    assert KM.Scaling.load(spark, scratch).deviations == scaling.deviations


def _silhouette(x, cluster):
    """By its definition, from the squared distances of all pairs."""
    pairs = ((x[:, None] - x[None]) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(cluster):
        others = [pairs[i, cluster == c].mean() for c in set(cluster) - {own}]
        n = (cluster == own).sum()
        if n == 1 or not others:
            scores.append(0.0)
        else:
            near = pairs[i, cluster == own].sum() / (n - 1)
            scores.append((min(others) - near) / max(min(others), near))
    return np.mean(scores)


def test_cluster_counts_compared_as_numpy_does(spark, data_root):
    tables = f"{data_root}/sf0.01"
    x = np.array([r.features for r in CS.vector_points(spark, tables).orderBy("line_id").collect()])
    rows = {r.k: r for r in CS.kmeans_cluster_count_search(spark, tables).collect()}
    assert sorted(rows) == list(range(2, 21))
    want = {}
    for k, row in rows.items():
        cluster, _, cost = _numpy_lloyd(x, x[:k])
        want[k] = _silhouette(x, cluster)
        assert row.cost == pytest.approx(cost, rel=1e-9) and row.n_clusters == len(set(cluster))
        assert row.silhouette == pytest.approx(want[k], abs=1e-9)
    assert [k for k, row in rows.items() if row.best] == [max(want, key=want.get)]


def test_separation_of_single_and_repeated_points(spark):
    points = spark.createDataFrame([([0.0, 0.0],), ([0.0, 0.0],), ([9.0, 0.0],)], "features array<double>")
    models = fit_side_by_side(points, [[[0.0, 0.0]], [[0.0, 0.0], [9.0, 0.0]], [[0.0, 0.0], [0.0, 0.0], [9.0, 0.0]]])
    found = separation(points, models)
    assert found[0] == (pytest.approx(54.0), 1, 0.0)
    assert found[1] == found[2] == (0.0, 2, pytest.approx(2 / 3))  # the single point counts as 0


def test_spread_join_is_a_join(spark):
    left = spark.range(500).selectExpr("if(id % 3 = 0, id % 50, 1) AS item", "id AS dim")
    right = spark.range(40).selectExpr("id AS item", "id % 4 AS cluster")
    assert sorted(map(tuple, spread_join(left, right, "item", "dim").collect())) == sorted(
        map(tuple, left.join(right, "item").collect()))
