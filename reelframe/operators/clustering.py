"""K-means clustering of keyed feature vectors.

Three entry points:

* ``fit_lloyd`` - Lloyd's algorithm from given starting centres on dense
  ``array<double>`` features.  Each iteration is one pass over the cached
  points: the nearest centre is found per Arrow batch with NumPy (the K x D
  centres travel with the task, like any fitted model), and the new centres
  come from one partial aggregate (``Summarizer.sum`` of the vectors).  Deterministic:
  ties go to the lowest centre index and an empty centre stays where it was.
* ``fit_mllib`` - ``pyspark.ml.clustering.KMeans`` (k-means|| start) when
  the start may be anything.
* ``fit_sparse_lloyd`` - Lloyd's algorithm over sparse ``(item, dim, value)``
  entries, for vectors with one dimension per user.  Distances use
  ``|x|^2 - 2 x.c + |c|^2``; ``x.c`` is a join of entries with the centre
  entries on the dimension and a per-item partial sum, so neither points
  nor centres are ever densified.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.relational import spread_join
from reelframe.session import cut_lineage


def squared_distance(features: Column, centre: Column) -> Column:
    diffs = F.zip_with(features, centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def nearest(distances: Sequence[Column]) -> Column:
    """Index of the smallest distance; ties go to the lowest index."""
    pairs = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("k")) for i, d in enumerate(distances)])
    return F.array_min(pairs)["k"].cast("int")


class Centres:
    """A dense k-means model: one centre per cluster index.

    Assignment runs in Arrow batches (``nearest_column``); the centres join
    assigned points as a table, so plans stay small whatever K and D are.
    """

    def __init__(self, centres: Sequence[Sequence[float]]):
        self.centres = [[float(v) for v in c] for c in centres]

    @property
    def k(self) -> int:
        return len(self.centres)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per centre: ``cluster``, ``centre``."""
        return spark.createDataFrame(list(enumerate(self.centres)), "cluster int, centre array<double>")

    def nearest_column(self, features: Column) -> Column:
        """Index of the nearest centre, ties to the lowest index.

        Evaluated in Arrow batches with NumPy: per batch, the squared
        differences to all K centres are summed and the first minimum taken.
        The K x D centres travel in the function's closure.
        """
        return _nearest_udf(self.centres)(features)

    def assign(self, points: DataFrame, features_col: str = "features",
               out_col: str = "cluster") -> DataFrame:
        return points.withColumn(out_col, self.nearest_column(F.col(features_col)))

    def with_cost(self, points: DataFrame, features_col: str = "features") -> DataFrame:
        """Points with ``cluster`` and ``sq_distance`` to that centre."""
        return (self.with_centre(self.assign(points, features_col))
                .withColumn("sq_distance", squared_distance(F.col(features_col), F.col("centre"))).drop("centre"))

    def with_centre(self, assigned: DataFrame) -> DataFrame:
        """Assigned points with the ``centre`` of their ``cluster``."""
        return assigned.join(self.table(assigned.sparkSession), "cluster")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres under ``<path>/centres`` (which must not exist yet)."""
        self.table(spark).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{path.rstrip('/')}/centres")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centres":
        rows = sorted(spark.read.parquet(f"{path.rstrip('/')}/centres").collect(), key=lambda r: r["cluster"])
        return cls([r["centre"] for r in rows])


class Scaling:
    """Mean and standard deviation of each feature, to give all the same weight."""

    def __init__(self, means: Sequence[float], deviations: Sequence[float]):
        self.means, self.deviations = [float(v) for v in means], [float(v) for v in deviations]

    @classmethod
    def of(cls, points: DataFrame, features_col: str = "features") -> "Scaling":
        """Measured in one pass; partial results of map tasks are merged.  A constant feature has deviation 0."""
        metrics = Summarizer.metrics("mean", "std", "min", "max").summary(array_to_vector(features_col))
        found = points.groupBy(F.lit(1)).agg(metrics.alias("m")).select("m.*").first()
        if found is None:
            return cls([], [])
        return cls(found["mean"], [s if a < b else 0.0 for s, a, b in zip(found["std"], found["min"], found["max"])])

    def apply(self, points: DataFrame, features_col: str = "features", out_col: str = "scaled") -> DataFrame:
        """``points`` with standardised features in ``out_col``; constant features become 0."""
        means, factors = F.array(*map(F.lit, self.means)), F.array(*[F.lit(1 / d if d else 0.0) for d in self.deviations])
        centred = F.zip_with(F.col(features_col), means, lambda x, mean: x - mean)
        return points.withColumn(out_col, F.zip_with(centred, factors, lambda x, factor: x * factor))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save under ``<path>/scaling``, beside the centres."""
        spark.createDataFrame([(self.means, self.deviations)], "means array<double>, deviations array<double>") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        return cls(*spark.read.parquet(f"{path.rstrip('/')}/scaling").first())


def spread(df: DataFrame) -> DataFrame:
    """Give an iterated input at least one partition per core (small files read as one)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Rows per NumPy block when scoring points against centres (bounds task memory).
NEAREST_BLOCK_ROWS = 512


def _nearest_udf(centres: Sequence[Sequence[float]]):
    c = np.asarray(centres, dtype=float)

    @F.arrow_udf("int")
    def nearest(features: pa.Array) -> pa.Array:
        # The values as they lie in the batch: no object for each row, no copy.
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1) if len(features) else np.zeros((0, 1))
        out = np.empty(len(x), dtype=np.int32)
        for lo in range(0, len(x), NEAREST_BLOCK_ROWS):
            block = x[lo:lo + NEAREST_BLOCK_ROWS]
            d2 = ((block[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
            out[lo:lo + len(block)] = d2.argmin(axis=1)
        return pa.array(out)

    return nearest


def fit_lloyd(points: DataFrame, start: Sequence[Sequence[float]], max_iter: int = 20,
              features_col: str = "features") -> tuple[Centres, int]:
    """Lloyd's k-means from ``start``; returns the final centres and iterations run.

    Stops early once an iteration leaves every centre unchanged (then no
    assignment can change either).
    """
    if not start:
        return Centres([]), 0
    dim = len(start[0])
    cached = spread(points.select(F.col(features_col).alias("_x"))).persist()
    try:
        centres = Centres(start)
        for it in range(1, max_iter + 1):
            assigned = centres.assign(cached, "_x", "_c")
            sums = (assigned.groupBy("_c")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         Summarizer.sum(array_to_vector("_x")).alias("_s"))
                    .collect())
            new = [list(c) for c in centres.centres]
            for r in sums:
                total = r["_s"].toArray()
                new[r["_c"]] = [float(total[j]) / r["_n"] for j in range(dim)]
            if new == centres.centres:
                return centres, it
            centres = Centres(new)
        return centres, max_iter
    finally:
        cached.unpersist()


def first_points(points: DataFrame, k: int, order_col: str = "line_id",
                 features_col: str = "features") -> list[list[float]]:
    """Features of the ``k`` points with the smallest ``order_col`` (a top-k, not a sort)."""
    rows = points.orderBy(order_col).limit(k).select(features_col).collect()
    return [list(r[0]) for r in rows]


def fit_mllib(points: DataFrame, k: int = 10, max_iter: int = 20, seed: int = 1,
              features_col: str = "features") -> Centres:
    """``pyspark.ml`` k-means (k-means|| start, fixed seed) on raw features."""
    data = points.select(array_to_vector(F.col(features_col)).alias("_v")).persist()
    try:
        if data.isEmpty():
            return Centres([])
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_v",
                       predictionCol="_c").fit(data)
    finally:
        data.unpersist()
    return Centres([list(c) for c in model.clusterCenters()])


# ---------------------------------------------------------------- sparse vectors

def fit_sparse_lloyd(entries: DataFrame, k: int = 10, max_iter: int = 20) -> DataFrame:
    """Lloyd's k-means over sparse vectors ``(item, dim, value)``; returns ``(item, cluster)``.

    Starting centres are the vectors of the ``k`` smallest item ids.  Each
    iteration: centre entries are pivoted per dimension into ``k`` columns
    (one row per dimension used by any centre), joined to the point entries
    on the dimension, and summed per item into ``k`` dot products; the new
    centres are member sums per (cluster, dim) divided by member counts.
    Assignments and centres are checkpointed every iteration, and the loop
    stops once no assignment changes.
    """
    entries = cut_lineage(entries.select("item", "dim", "value"))
    norms = entries.groupBy("item").agg(F.sum(F.col("value") * F.col("value")).alias("_sq"))
    norms = cut_lineage(norms)
    seeds = [r[0] for r in norms.select("item").orderBy("item").limit(k).collect()]
    k = len(seeds)
    if k == 0:
        return norms.select("item", F.lit(None).cast("int").alias("cluster")).limit(0)
    seed_index = entries.sparkSession.createDataFrame(list(zip(seeds, range(k))), "item bigint, cluster int")
    centres = cut_lineage(entries.join(seed_index, "item").select("cluster", "dim", "value"))
    previous = None
    for _ in range(max_iter):
        assignment = cut_lineage(_sparse_assign(entries, norms, centres, k))
        if previous is not None:
            changed = (assignment.join(previous.withColumnRenamed("cluster", "_old"), "item")
                       .filter(F.col("cluster") != F.col("_old")).limit(1).count())
            if changed == 0:
                return assignment
        sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"))
        # An item may hold a large share of all entries.
        moved = (spread_join(entries, assignment, "item", "dim").groupBy("cluster", "dim")
                 .agg(F.sum("value").alias("_s"))
                 .join(sizes, "cluster")
                 .select("cluster", "dim", (F.col("_s") / F.col("_n")).alias("value")))
        stay = centres.join(sizes, "cluster", "left_anti")
        centres = cut_lineage(moved.unionByName(stay))
        previous = assignment
    return cut_lineage(_sparse_assign(entries, norms, centres, k))


def _sparse_assign(entries: DataFrame, norms: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    wide = centres.groupBy("dim").agg(
        *[F.sum(F.when(F.col("cluster") == i, F.col("value"))).alias(f"_c{i}") for i in range(k)])
    dots = (entries.join(wide, "dim")
            .groupBy("item")
            .agg(*[F.sum(F.col("value") * F.coalesce(F.col(f"_c{i}"), F.lit(0.0))).alias(f"_dot{i}")
                   for i in range(k)]))
    centre_sq = {r["cluster"]: r["_csq"] for r in
                 centres.groupBy("cluster").agg(F.sum(F.col("value") * F.col("value")).alias("_csq"))
                 .collect()}
    joined = norms.join(dots, "item", "left")
    distances = [F.col("_sq") - 2.0 * F.coalesce(F.col(f"_dot{i}"), F.lit(0.0))
                 + F.lit(float(centre_sq.get(i, 0.0))) for i in range(k)]
    return joined.select("item", nearest(distances).alias("cluster"))
