"""One-pass approximate statistics over the ratings.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): partial
sketches are built in every map task and merged, so a movie or user holding
a large share of the rows costs one small sketch per task, not a shuffle of
its rows.  Small cardinalities are kept in the sketch's exact list/set mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.sources import tables as T

# log2 of the HLL register count: 2^14 registers give about 0.8% standard
# error per movie; the three whole-table totals use 2^20 (about 0.1%).
PER_KEY_LG_K = 14
TOTAL_LG_K = 20


def approx_distinct(col, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters of every rated movie."""
    return (T.ratings(spark, tables_dir).groupBy("movie_id")
            .agg(approx_distinct(F.col("user_id"), PER_KEY_LG_K).cast("bigint").alias("approx_users")))


def approx_distinct_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters, rated movies and (rater, movie) pairs."""
    pair = F.xxhash64("user_id", "movie_id")
    return T.ratings(spark, tables_dir).agg(
        approx_distinct(F.col("user_id"), TOTAL_LG_K).cast("bigint").alias("approx_users"),
        approx_distinct(F.col("movie_id"), TOTAL_LG_K).cast("bigint").alias("approx_movies"),
        approx_distinct(pair, TOTAL_LG_K).cast("bigint").alias("approx_pairs"))


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of rows per rater (rank error at most 1/accuracy) and the exact maximum."""
    per_user = T.ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("_q"), F.max("n").alias("max_rows")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        F.col("max_rows"))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str, share: float = 0.01,
                               support: float = 0.005) -> DataFrame:
    """Movies holding at least ``share`` of all rating rows.

    Pass one is Spark's frequent-items sketch (Karp, Schenker and
    Papadimitriou), which keeps at most ``1 / support`` counters per task and
    returns a superset of the movies above ``support``.  That candidate list
    is bounded by ``1 / support`` ids, so it is safe to inline.  Pass two
    counts the candidates and all rows in one partial aggregate and keeps the
    candidates at or above ``share``; the counts it reports are exact.
    """
    ratings = T.ratings(spark, tables_dir).select("movie_id")
    found = ratings.freqItems(["movie_id"], support).first()[0] or []
    candidates = [int(v) for v in found if v is not None]
    key = F.when(F.col("movie_id").isin(candidates), F.col("movie_id"))
    counts = ratings.groupBy(key.alias("movie_id")).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .filter(F.col("movie_id").isNotNull() & (F.col("approx_rows") >= F.col("_n") * share))
            .select("movie_id", "approx_rows"))
