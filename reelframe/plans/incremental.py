"""Incremental batch job: per-movie rating statistics merged one monthly batch at a time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import job_folder, list_subfolders
from reelframe.sources.folders import finished_attempt, write_attempt
from reelframe.sources import tables as T

STATS_SCHEMA = "movie_id bigint, n_rows bigint, n_rated bigint, sum_rating double"
NULL_TS_BATCH = "null-ts"


def month_batches(ratings: DataFrame) -> list[str]:
    """The UTC months (``YYYY-MM``) present in ``ts``, in order, then the null-ts batch if any.

    Only the distinct months reach the driver, a list bounded by the time span.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    months = (ratings.select(F.date_format(day, "yyyy-MM").alias("m")).distinct().collect())
    named = sorted(r["m"] for r in months if r["m"] is not None)
    if any(r["m"] is None for r in months):
        named.append(NULL_TS_BATCH)
    return named


def _month_bounds(month: str) -> tuple[int, int]:
    y, m = (int(p) for p in month.split("-"))
    start = datetime.datetime(y, m, 1, tzinfo=datetime.timezone.utc)
    end = datetime.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=datetime.timezone.utc)
    return int(start.timestamp()), int(end.timestamp())


def batch_rows(ratings: DataFrame, batch: str) -> DataFrame:
    """The ratings rows of one batch; a ts range, so the filter reaches the Parquet scan."""
    if batch == NULL_TS_BATCH:
        return ratings.filter(F.col("ts").isNull())
    lo, hi = _month_bounds(batch)
    return ratings.filter((F.col("ts") >= lo) & (F.col("ts") < hi))


def merge_batch(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert new movies and update existing ones with one batch's rows."""
    delta = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.count("rating").alias("n_rated"),
                                         F.sum("rating").alias("sum_rating"))
    return (current.unionByName(delta).groupBy("movie_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_rated").alias("n_rated"),
                 F.sum("sum_rating").alias("sum_rating")))


class StatsTable:
    """Versioned per-movie statistics; the version folders are the ledger of applied batches.

    Merging batch ``b`` writes version ``k`` as an attempt under
    ``stats/<k>_<b>``; Spark marks an attempt finished (``_SUCCESS``) only
    after every file is in place, so a finished attempt both holds the table
    and records that ``b`` is applied.  A stop mid-write leaves an
    unfinished attempt that the next run ignores, writing a new one beside it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.applied = self._read_ledger()

    def _read_ledger(self) -> list[tuple[int, str, str]]:
        out = []
        for name in list_subfolders(self.spark, f"{self.root}/stats"):
            attempt = finished_attempt(self.spark, f"{self.root}/stats/{name}")
            if attempt is not None:
                version, _, batch = name.partition("_")
                out.append((int(version), batch, attempt))
        return sorted(out)

    def _folder(self, version: int, batch: str) -> str:
        return f"{self.root}/stats/{version:06d}_{batch}"

    def current(self) -> DataFrame:
        if not self.applied:
            return self.spark.createDataFrame([], STATS_SCHEMA)
        return self.spark.read.schema(STATS_SCHEMA).parquet(self.applied[-1][2])

    def apply(self, batch: str, rows: DataFrame) -> bool:
        """Merge one batch unless it is already applied; True if it was applied."""
        if batch in {b for _, b, _ in self.applied}:
            return False
        version = (self.applied[-1][0] + 1) if self.applied else 1
        merged = merge_batch(self.current(), rows).coalesce(self._files())
        path = write_attempt(merged, self._folder(version, batch))
        self.applied.append((version, batch, path))
        return True

    def _files(self) -> int:
        return max(1, self.spark.sparkContext.defaultParallelism)


def movie_stats_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the ratings month by month (then null-ts rows) into per-movie statistics.

    Rerunning with the same ``state_dir`` applies only batches not yet in the
    ledger, so a repeated batch changes nothing and a stopped run resumes at
    the first unapplied batch.
    """
    table = StatsTable(spark, state_dir or job_folder(spark, "movie-stats-upsert"))
    ratings = T.ratings(spark, tables_dir).select("movie_id", "rating", "ts")
    for batch in month_batches(ratings):
        table.apply(batch, batch_rows(ratings, batch))
    return table.current().select("movie_id", "n_rows", "n_rated", "sum_rating",
                                  F.try_divide(F.col("sum_rating"), F.col("n_rated")).alias("avg_rating"))


MOVIE_STATS_UPSERT_SQL = """
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_rated, sum(rating) AS sum_rating,
       avg(rating) AS avg_rating
FROM ratings GROUP BY movie_id
"""
