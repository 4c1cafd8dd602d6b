"""Clustering jobs over the item vectors (``vector_lines``) and over per-user rating vectors.

Points are the accepted item-vector lines (48 values each); repeated lines
are separate points.  The deterministic jobs start from the points of the 10
smallest line ids and run Lloyd's algorithm for at most 20 iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import format_tuple
from reelframe.operators import clustering as KM
from reelframe.operators.cluster_choice import fit_side_by_side, separation
from reelframe.operators.relational import first_n_per_group, numbered
from reelframe.session import job_folder
from reelframe.sources import tables as T
from reelframe.sources.text import parse_item_vectors

K = 10
MAX_ITER = 20
DIM = 48
PER_CLUSTER = 5
#: Numbers of clusters that the search compares.
CLUSTER_COUNTS = range(2, 21)


def vector_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_item_vectors(T.vector_lines(spark, tables_dir), DIM)


def fit_fixed_start(points: DataFrame, k: int = K, max_iter: int = MAX_ITER) -> KM.Centres:
    """Lloyd's k-means started from the points with the ``k`` smallest line ids."""
    centres, _ = KM.fit_lloyd(points, KM.first_points(points, k), max_iter)
    return centres


def _fixed_clusters(spark: SparkSession, tables_dir: str):
    points = vector_points(spark, tables_dir)
    centres = fit_fixed_start(points)
    return points, centres


def kmeans_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cluster of every item-vector point under the deterministic k-means."""
    points, centres = _fixed_clusters(spark, tables_dir)
    return centres.assign(points).select("line_id", "item_id", "cluster")


def kmeans_assignments_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of the deterministic k-means in cluster order, with its place in the whole listing."""
    return numbered(kmeans_fixed_start(spark, tables_dir), ["cluster", "item_id", "line_id"]).select(
        "pos", "line_id", "item_id", "cluster")


def kmeans_fixed_start_scaled(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The deterministic k-means on standardised features, which no feature's unit or offset can sway.

    The centres and the scaling that they belong to are saved together in
    ``model_dir``, if given.
    """
    points = vector_points(spark, tables_dir)
    scaling = KM.Scaling.of(points)
    scaled = scaling.apply(points).select("line_id", "item_id", F.col("scaled").alias("features"))
    centres = fit_fixed_start(scaled)
    if model_dir:
        centres.save(spark, model_dir)
        scaling.save(spark, model_dir)
    return centres.assign(scaled).select("line_id", "item_id", "cluster")


def kmeans_cluster_count_search(spark: SparkSession, tables_dir: str,
                                counts: Sequence[int] = CLUSTER_COUNTS) -> DataFrame:
    """How many clusters suit the item vectors: cost and separation of the deterministic k-means for each count.

    One row per count of starting centres ``k``; ``best`` marks the highest
    mean silhouette (the smallest ``k`` of those within 1e-9).  All models are
    trained in the same passes over the points.  Without points there are no rows.
    """
    schema = "k int, cost double, n_clusters int, silhouette double, best boolean"
    points = vector_points(spark, tables_dir)
    first = KM.first_points(points, max(counts))
    if not first:
        return spark.createDataFrame([], schema)
    features = KM.spread(points.select("features")).persist()
    try:
        found = separation(features, fit_side_by_side(features, [first[:k] for k in counts], MAX_ITER))
    finally:
        features.unpersist()
    highest = max(silhouette for _, _, silhouette in found.values())
    best = min(k for number, k in enumerate(counts) if found[number][2] >= highest - 1e-9)
    return spark.createDataFrame([(k, *found[number], k == best) for number, k in enumerate(counts)], schema)


def kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres (index 0..K-1) and the number of points in each."""
    points, centres = _fixed_clusters(spark, tables_dir)
    sizes = centres.assign(points).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    return (centres.table(spark).join(sizes, "cluster", "left")
            .select("cluster", "centre", F.coalesce("n_points", F.lit(0)).alias("n_points")))


def kmeans_within_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared distances of all points to their nearest final centre."""
    points, centres = _fixed_clusters(spark, tables_dir)
    return (centres.with_cost(points)
            .agg(F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost"),
                 F.count(F.lit(1)).alias("n_points")))


def kmeans_model_reload(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the deterministic k-means, save it, reload it in a new session and assign every point."""
    points, centres = _fixed_clusters(spark, tables_dir)
    path = model_dir or job_folder(spark, "kmeans-model")
    centres.save(spark, path)
    fresh = spark.newSession()
    reloaded = KM.Centres.load(fresh, path)
    return reloaded.assign(vector_points(fresh, tables_dir)).select("line_id", "item_id", "cluster")


def cluster_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster report rendered as ``(cluster,item_id,(title,genres))`` text lines.

    Per cluster, the 5 catalog-matched points with the smallest
    (item_id, line_id) under the deterministic clustering.
    """
    points, centres = _fixed_clusters(spark, tables_dir)
    catalog = T.movies(spark, tables_dir).select(F.col("movie_id").alias("item_id"), "title", "genres")
    matched = centres.assign(points).join(catalog, "item_id")
    top = first_n_per_group(matched, ["cluster"], [F.col("item_id"), F.col("line_id")], PER_CLUSTER)
    return top.select("cluster", "item_id",
                      format_tuple("cluster", "item_id", format_tuple("title", "genres")).alias("line"))


def cluster_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per (deterministic cluster, exact genre string)."""
    points, centres = _fixed_clusters(spark, tables_dir)
    catalog = T.movies(spark, tables_dir).select(F.col("movie_id").alias("item_id"), "genres")
    return (centres.assign(points).join(catalog, "item_id")
            .groupBy("cluster", "genres").agg(F.count(F.lit(1)).alias("n_points")))


def movie_cluster_report(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Ten k-means clusters of the item vectors (k-means|| start), up to 5 catalog movies each.

    Points without a catalog row drop out after clustering; the 5 kept per
    cluster are those with the smallest (item_id, line_id).
    """
    points = vector_points(spark, tables_dir)
    centres = KM.fit_mllib(points, K, MAX_ITER, seed)
    catalog = T.movies(spark, tables_dir).select(F.col("movie_id").alias("item_id"), "title", "genres")
    matched = centres.assign(points).join(catalog, "item_id")
    top = first_n_per_group(matched, ["cluster"], [F.col("item_id"), F.col("line_id")], PER_CLUSTER)
    return top.select("cluster", "item_id", "title", "genres")


def report_line(df: DataFrame) -> DataFrame:
    """Render report rows as ``(cluster,item_id,(title,genres))``."""
    return df.select(format_tuple("cluster", "item_id", format_tuple("title", "genres")).alias("line"))


def kmeans_assignments(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Every point with its cluster and that cluster's centre, from ``pyspark.ml`` k-means."""
    points = vector_points(spark, tables_dir)
    centres = KM.fit_mllib(points, K, MAX_ITER, seed)
    return centres.with_centre(centres.assign(points)).select("line_id", "item_id", "cluster", "centre")


def rating_vector_clusters(spark: SparkSession, tables_dir: str, k: int = K,
                           max_iter: int = MAX_ITER) -> DataFrame:
    """Cluster rated movies by sparse per-user mean-rating vectors.

    A movie's vector has one dimension per user: the mean of that user's
    non-null ratings of the movie, 0 where there is none.  Only the non-zero
    (movie, user) entries are ever stored.  There are almost as many of them as
    ratings, so ratings are dealt to their pairs first: a task then adds up a
    shuffle partition's pairs, not those of a whole piece of a file.
    """
    entries = (T.ratings(spark, tables_dir).filter(F.col("rating").isNotNull())
               .select("movie_id", "user_id", "rating").repartition("movie_id", "user_id")
               .groupBy("movie_id", "user_id").agg(F.avg("rating").alias("value"))
               .select(F.col("movie_id").alias("item"), F.col("user_id").alias("dim"), "value"))
    return (KM.fit_sparse_lloyd(entries, k, max_iter)
            .select(F.col("item").alias("movie_id"), "cluster"))
