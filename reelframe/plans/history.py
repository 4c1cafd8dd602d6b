"""Jobs about the past: what was known at the time of each rating, and which rating held when.

Groups can be large (one movie may hold a tenth of all ratings), so nothing
here sorts a whole movie or viewer in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.operators.relational import with_totals_before
from reelframe.sources import tables as T


def rating_features_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for rating models: each rating with what was known just before it.

    For every row with a rating and a time: how many ratings its movie and its
    viewer had in earlier seconds, and their mean (null without any).  Rows of
    one second don't see each other, so no feature holds the answer or the
    future.  Rows without a rating or a time are neither returned nor counted.
    """
    rows = T.ratings(spark, tables_dir).filter(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    # Viewers first: their small totals add less to the second shuffle.
    rows = with_totals_before(rows, ["user_id", "movie_id"], "ts", "rating")
    return rows.select("user_id", "movie_id", "rating", "ts",
                       F.col("movie_id_n").alias("movie_n_before"), F.try_divide("movie_id_sum", "movie_id_n").alias("movie_avg_before"),
                       F.col("user_id_n").alias("user_n_before"), F.try_divide("user_id_sum", "user_id_n").alias("user_avg_before"))


RATING_FEATURES_AS_OF_SQL = """
SELECT user_id, movie_id, rating, ts,
       count(*) OVER movie AS movie_n_before, avg(rating) OVER movie AS movie_avg_before,
       count(*) OVER viewer AS user_n_before, avg(rating) OVER viewer AS user_avg_before
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
WINDOW movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       viewer AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_history_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each viewer held which rating for a movie, by the change feed.

    One row per unbroken period: ``valid_from`` is the second in which the
    rating began, ``valid_to`` the one in which it was changed or withdrawn,
    null if it still holds.  The events of one second are settled first: the
    greatest event id decides, then a withdrawal, then the highest rating.
    Giving the same rating again starts no new period.  Join on
    ``valid_from <= t AND (valid_to IS NULL OR t < valid_to)`` for the ratings
    that held at ``t``.
    """
    withdrawn = F.coalesce(F.col("action") == "withdraw", F.lit(False)).alias("withdrawn")
    settled = (T.rating_events(spark, tables_dir)
               .groupBy("user_id", "movie_id", "ts").agg(F.max(F.struct("event_id", withdrawn, "rating")).alias("last"))
               .select("user_id", "movie_id", "ts",
                       F.struct("last.withdrawn", F.when(~F.col("last.withdrawn"), F.col("last.rating")).alias("rating"))
                       .alias("state")))
    pair = Window.partitionBy("user_id", "movie_id").orderBy("ts")
    changes = (settled.withColumn("previous", F.lag("state").over(pair))
               .filter(~F.col("state").eqNullSafe(F.col("previous"))))
    return (changes.withColumn("valid_to", F.lead("ts").over(pair)).filter(~F.col("state.withdrawn"))
            .select("user_id", "movie_id", "state.rating", F.col("ts").alias("valid_from"), "valid_to"))


RATING_HISTORY_PERIODS_SQL = """
WITH settled AS (
  SELECT user_id, movie_id, ts, action IS NOT DISTINCT FROM 'withdraw' AS withdrawn,
         CASE WHEN action IS DISTINCT FROM 'withdraw' THEN rating END AS rating
  FROM rating_events QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id, ts
    ORDER BY event_id DESC, action IS NOT DISTINCT FROM 'withdraw' DESC, rating DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM settled
  WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY ts)
  QUALIFY row_number() OVER pair = 1 OR withdrawn != lag(withdrawn) OVER pair
       OR rating IS DISTINCT FROM lag(rating) OVER pair),
periods AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS valid_to FROM changes)
SELECT user_id, movie_id, rating, ts AS valid_from, valid_to FROM periods WHERE NOT withdrawn
"""
