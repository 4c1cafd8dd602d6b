"""Data-quality reports on the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import full_match
from reelframe.sources import tables as T

# The star values a rating may take.
VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _counts_to_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into one ``(check_name, n_rows)`` row per check."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, n_rows)") \
        .select("check_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged by each ratings check; every check appears, 0 when none.

    One scan and one chain of partial aggregates: rows fold into exact
    copies (all four columns, nulls equal) with a count, copies into (user,
    movie) pairs, and the pairs, flagged against the user and movie keys,
    into one row of eight counts.  No aggregate follows the joins by key, so
    Spark may split a popular movie's pairs over several tasks.
    """
    copies = (T.ratings(spark, tables_dir)
              .groupBy("user_id", "movie_id", "rating", "ts").agg(F.count(F.lit(1)).alias("c")))
    known_users = T.users(spark, tables_dir).select("user_id", F.lit(True).alias("_u"))
    known_movies = T.movies(spark, tables_dir).select("movie_id", F.lit(True).alias("_m"))
    c = F.col("c")

    def rows_where(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    pairs = copies.groupBy("user_id", "movie_id").agg(
        F.sum(c).alias("n"), F.sum(c - 1).alias("extra"),
        rows_where(F.col("rating").isNull()).alias("null_rating"),
        rows_where(F.col("rating").isNotNull() & ~F.col("rating").isin(list(VALID_STARS))).alias("bad_rating"),
        rows_where(F.col("ts").isNull()).alias("null_ts"))
    flagged = pairs.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    counts = flagged.agg(
        F.sum("n").alias("total"), F.sum("null_rating").alias("null_rating"),
        F.sum("bad_rating").alias("bad_rating"), F.sum("null_ts").alias("null_ts"),
        F.sum(F.when(F.col("_u").isNull(), F.col("n")).otherwise(0)).alias("unknown_user"),
        F.sum(F.when(F.col("_m").isNull(), F.col("n")).otherwise(0)).alias("unknown_movie"),
        F.sum("extra").alias("repeat"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("rerated"))
    return _counts_to_rows(counts, ["total", "null_rating", "bad_rating", "null_ts", "unknown_user",
                                    "unknown_movie", "repeat", "rerated"])


VALIDATE_RATINGS_SQL = """
WITH r AS (SELECT * FROM ratings),
g AS (SELECT user_id, movie_id, rating, ts, count(*) AS c FROM r GROUP BY ALL),
p AS (SELECT user_id, movie_id, sum(c) AS n FROM g GROUP BY ALL)
SELECT * FROM (VALUES
  ('total', (SELECT count(*) FROM r)),
  ('null_rating', (SELECT count(*) FROM r WHERE rating IS NULL)),
  ('bad_rating', (SELECT count(*) FROM r WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5))),
  ('null_ts', (SELECT count(*) FROM r WHERE ts IS NULL)),
  ('unknown_user', (SELECT count(*) FROM r WHERE user_id NOT IN (SELECT user_id FROM users))),
  ('unknown_movie', (SELECT count(*) FROM r WHERE movie_id NOT IN (SELECT movie_id FROM movies))),
  ('repeat', (SELECT coalesce(sum(c - 1), 0) FROM g)),
  ('rerated', (SELECT coalesce(sum(n), 0) FROM p WHERE n > 1))
) AS t(check_name, n_rows)
"""


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users rows failing each field check, in one pass."""
    u = T.users(spark, tables_dir)
    occupation_ok = (full_match("occupation", "[0-9]+")
                     & F.col("occupation").try_cast("int").between(0, 20))
    counts = u.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False))).alias("bad_gender"),
        F.count_if(~F.coalesce(F.col("age").between(1, 120), F.lit(False))).alias("bad_age"),
        F.count_if(~F.coalesce(occupation_ok, F.lit(False))).alias("bad_occupation"),
        F.count_if(~F.coalesce(full_match("zip_code", "[0-9]{5}"), F.lit(False))).alias("bad_zip"))
    return _counts_to_rows(counts, ["total", "bad_gender", "bad_age", "bad_occupation", "bad_zip"])


VALIDATE_USERS_SQL = """
SELECT * FROM (VALUES
  ('total', (SELECT count(*) FROM users)),
  ('bad_gender', (SELECT count(*) FROM users WHERE gender IS NULL OR gender NOT IN ('F', 'M'))),
  ('bad_age', (SELECT count(*) FROM users WHERE age IS NULL OR age < 1 OR age > 120)),
  ('bad_occupation', (SELECT count(*) FROM users WHERE NOT coalesce(
      regexp_full_match(occupation, '[0-9]+') AND try_cast(occupation AS INTEGER) BETWEEN 0 AND 20, false))),
  ('bad_zip', (SELECT count(*) FROM users WHERE NOT coalesce(regexp_full_match(zip_code, '[0-9]{5}'), false)))
) AS t(check_name, n_rows)
"""

FEATURES = [f"f{i}" for i in range(1, 10)]


def duplicate_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of specimens with identical f1..f9 (at least two rows), with label agreement."""
    return (T.specimens(spark, tables_dir).groupBy(*FEATURES)
            .agg(F.min("specimen_id").alias("first_id"), F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("label").alias("n_labels"),
                 F.array_sort(F.collect_list("specimen_id")).alias("ids"))
            .filter(F.col("n_rows") >= 2)
            .select("first_id", "n_rows", "n_labels", "ids"))


DUPLICATE_SPECIMENS_SQL = """
SELECT min(specimen_id) AS first_id, count(*) AS n_rows, count(DISTINCT label) AS n_labels,
       list_sort(list(specimen_id)) AS ids
FROM specimens GROUP BY f1, f2, f3, f4, f5, f6, f7, f8, f9 HAVING count(*) >= 2
"""
