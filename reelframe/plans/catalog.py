"""Relational jobs over the catalog, the ratings and the users.

Every job takes ``(spark, tables_dir)`` plus parameters with the service's
defaults and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import format_genres, full_match
from reelframe.operators.relational import (
    cogroup,
    first_n_per_group,
    keep_latest,
    nest_rows,
    rows_at_min,
)
from reelframe.session import cut_lineage
from reelframe.sources import tables as T

# The flagship's defaults: the catalog genre string and the user segment.
FLAGSHIP_GENRES = "Action|War"
SEGMENT_GENDER = "F"
SEGMENT_AGE_LO = 20
SEGMENT_AGE_HI = 35
SEGMENT_ZIP_PATTERN = "1.*"

# The three children's genre strings that the catalog formatter rewrites.
CHILDREN_GENRES = ("Children's", "Animation|Children's", "Children's|Adventure|Animation")


# ---------------------------------------------------------------- segments

def segment_filter(users: DataFrame, gender: str = SEGMENT_GENDER, age_lo: int = SEGMENT_AGE_LO,
                   age_hi: int = SEGMENT_AGE_HI, zip_pattern: str = SEGMENT_ZIP_PATTERN) -> DataFrame:
    """Users with exactly ``gender``, ``age_lo < age < age_hi`` and a ZIP fully matching the pattern."""
    return users.filter((F.col("gender") == gender)
                        & (F.col("age") > age_lo) & (F.col("age") < age_hi)
                        & full_match("zip_code", zip_pattern))


def segment_users(spark: SparkSession, tables_dir: str, gender: str = SEGMENT_GENDER,
                  age_lo: int = SEGMENT_AGE_LO, age_hi: int = SEGMENT_AGE_HI,
                  zip_pattern: str = SEGMENT_ZIP_PATTERN) -> DataFrame:
    """Users passing the flagship's segment filter."""
    return (segment_filter(T.users(spark, tables_dir), gender, age_lo, age_hi, zip_pattern)
            .select("user_id", "age", "zip_code"))


SEGMENT_USERS_SQL = """
SELECT user_id, age, zip_code FROM users
WHERE gender = 'F' AND age > 20 AND age < 35 AND regexp_full_match(zip_code, '1.*')
"""


def zip_pattern_users(spark: SparkSession, tables_dir: str, pattern: str = "[0-9]{5}") -> DataFrame:
    """Users whose whole ZIP code matches ``pattern``."""
    return (T.users(spark, tables_dir).filter(full_match("zip_code", pattern))
            .select("user_id", "zip_code"))


ZIP_PATTERN_USERS_SQL = """
SELECT user_id, zip_code FROM users WHERE regexp_full_match(zip_code, '[0-9]{5}')
"""


# ---------------------------------------------------------------- flagship

def lowest_rated_action_war_raters(spark: SparkSession, tables_dir: str,
                                   genres: str = FLAGSHIP_GENRES, gender: str = SEGMENT_GENDER,
                                   age_lo: int = SEGMENT_AGE_LO, age_hi: int = SEGMENT_AGE_HI,
                                   zip_pattern: str = SEGMENT_ZIP_PATTERN) -> DataFrame:
    """Segment users who rated the lowest-mean movie(s) with exactly ``genres``.

    Means cover every rater; the segment filter applies last.  One output
    row per qualifying rating row, so a user repeats once per such rating.

    Plan: a single scan of the ratings, semi-joined to the candidate movies
    and flagged with segment membership, folds into one partial aggregate per
    (movie, user): rating sum and count, row count, segment flag.  That
    small table is materialised once; the per-movie means, their minimum (a
    scalar subquery) and the output rows (segment pairs of the lowest movies,
    repeated by their row count) all read it instead of the ratings.
    """
    candidates = T.movies(spark, tables_dir).filter(F.col("genres") == genres).select("movie_id")
    segment = (segment_filter(T.users(spark, tables_dir), gender, age_lo, age_hi, zip_pattern)
               .select("user_id", F.lit(True).alias("_seg")))
    pairs = (T.ratings(spark, tables_dir).select("user_id", "movie_id", "rating")
             .join(candidates, "movie_id", "left_semi")
             .join(segment, "user_id", "left")
             .groupBy("movie_id", "user_id")
             .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_c"),
                  F.count(F.lit(1)).alias("_n"), F.max("_seg").alias("_seg")))
    pairs = cut_lineage(pairs)
    means = (pairs.groupBy("movie_id").agg(F.try_divide(F.sum("_s"), F.sum("_c")).alias("avg_rating"))
             .filter(F.col("avg_rating").isNotNull()))
    lowest = rows_at_min(means, "avg_rating", materialise=False).select("movie_id")
    hits = pairs.filter(F.col("_seg")).join(lowest, "movie_id", "left_semi")
    return hits.select(F.explode(F.array_repeat(F.col("user_id"), F.col("_n").cast("int"))).alias("user_id"))


LOWEST_RATED_ACTION_WAR_RATERS_SQL = """
WITH candidates AS (SELECT movie_id FROM movies WHERE genres = 'Action|War'),
means AS (
  SELECT r.movie_id, avg(r.rating) AS avg_rating
  FROM ratings r JOIN candidates c ON r.movie_id = c.movie_id
  GROUP BY r.movie_id HAVING count(r.rating) > 0),
lowest AS (SELECT movie_id FROM means WHERE avg_rating = (SELECT min(avg_rating) FROM means)),
segment AS (
  SELECT user_id FROM users
  WHERE gender = 'F' AND age > 20 AND age < 35 AND regexp_full_match(zip_code, '1.*'))
SELECT r.user_id FROM ratings r
WHERE r.movie_id IN (SELECT movie_id FROM lowest) AND r.user_id IN (SELECT user_id FROM segment)
"""


def segment_raters_of_lowest_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship for every exact genre string at once.

    For each non-null genre string, its movie(s) with the lowest mean rating
    (means over all raters, ties kept), and one row per rating of such a
    movie by a segment user.  Plan: per-movie means are a partial aggregate
    of the whole table (one row per movie); the segment's ratings are a
    semi-join to the (filtered) users folded into per (movie, user) counts;
    only these two small results meet the catalog.
    """
    ratings = T.ratings(spark, tables_dir)
    means = (ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
             .filter(F.col("avg_rating").isNotNull()))
    rated = (T.movies(spark, tables_dir).filter(F.col("genres").isNotNull())
             .select("movie_id", "genres").join(means, "movie_id"))
    lows = rated.groupBy("genres").agg(F.min("avg_rating").alias("avg_rating"))
    lowest = rated.join(lows, ["genres", "avg_rating"]).select("genres", "movie_id")
    segment = segment_filter(T.users(spark, tables_dir)).select("user_id")
    hits = (ratings.select("user_id", "movie_id").join(segment, "user_id", "left_semi")
            .groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    return (lowest.join(hits, "movie_id")
            .select("genres", F.explode(F.array_repeat(F.col("user_id"), F.col("_n").cast("int")))
                    .alias("user_id")))


SEGMENT_RATERS_OF_LOWEST_PER_GENRE_SQL = """
WITH means AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings
  GROUP BY movie_id HAVING count(rating) > 0),
rated AS (
  SELECT m.genres, m.movie_id, s.avg_rating FROM movies m JOIN means s ON m.movie_id = s.movie_id
  WHERE m.genres IS NOT NULL),
lowest AS (
  SELECT genres, movie_id FROM rated r
  WHERE avg_rating = (SELECT min(avg_rating) FROM rated x WHERE x.genres = r.genres)),
segment AS (
  SELECT user_id FROM users
  WHERE gender = 'F' AND age > 20 AND age < 35 AND regexp_full_match(zip_code, '1.*'))
SELECT l.genres, r.user_id FROM ratings r JOIN lowest l ON r.movie_id = l.movie_id
WHERE r.user_id IN (SELECT user_id FROM segment)
"""


# ---------------------------------------------------------------- catalog

def formatted_catalog(spark: SparkSession, tables_dir: str, tag: str = "<tag>") -> DataFrame:
    """Every title with its genres rewritten by the children's-genre lookup."""
    return T.movies(spark, tables_dir).select("title", format_genres("genres", tag).alias("genres"))


FORMATTED_CATALOG_SQL = """
SELECT title,
  CASE genres
    WHEN 'Children''s' THEN '1) Children''s' || '<tag>'
    WHEN 'Animation|Children''s' THEN '1) Children''s &  2) Animation' || '<tag>'
    WHEN 'Children''s|Adventure|Animation' THEN '1) Children''s, 2) Adventure & 3) Animation ' || '<tag>'
    ELSE genres END AS genres
FROM movies
"""


def movies_with_exact_genres(spark: SparkSession, tables_dir: str,
                             genres: str = FLAGSHIP_GENRES) -> DataFrame:
    """Catalog rows whose genre string equals ``genres`` exactly."""
    return (T.movies(spark, tables_dir).filter(F.col("genres") == genres)
            .select("movie_id", "title", "genres"))


MOVIES_WITH_EXACT_GENRES_SQL = """
SELECT movie_id, title, genres FROM movies WHERE genres = 'Action|War'
"""


def movies_with_genres_in(spark: SparkSession, tables_dir: str,
                          values: Sequence[str] = CHILDREN_GENRES) -> DataFrame:
    """Catalog rows whose genre string is one of ``values``; null never matches."""
    wanted = [v for v in values if v is not None]
    return (T.movies(spark, tables_dir).filter(F.col("genres").isin(wanted))
            .select("movie_id", "title", "genres"))


MOVIES_WITH_GENRES_IN_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE genres IN ('Children''s', 'Animation|Children''s', 'Children''s|Adventure|Animation')
"""


# ---------------------------------------------------------------- referential checks

def movies_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies that no rating row refers to (an anti-join on movie_id)."""
    rated = T.ratings(spark, tables_dir).select("movie_id").distinct()
    return (T.movies(spark, tables_dir).join(rated, "movie_id", "left_anti")
            .select("movie_id", "title", "genres"))


MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movie_id, title, genres FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""


def _without_match(totals: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows of ``totals`` whose key ``known`` lacks.

    An outer join, since an anti-join would be moved below the aggregate,
    where a popular key still has all its rows.
    """
    known = known.select(key, F.lit(True).alias("known"))
    return totals.join(known, key, "left").where("known IS NULL").drop("known")


def ratings_without_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog, with row and distinct-user counts."""
    totals = (T.ratings(spark, tables_dir).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")))
    return _without_match(totals, T.movies(spark, tables_dir), "movie_id")


RATINGS_WITHOUT_CATALOG_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""


def ratings_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rater ids missing from users, with row and distinct-movie counts.

    There are almost as many (viewer, movie) pairs as ratings, so known viewers
    are left out before any pair is counted.  What remains is dealt again, which
    lets Spark split a viewer with very many ratings in the join.
    """
    unknown = (T.ratings(spark, tables_dir).select("user_id", "movie_id")
               .join(T.users(spark, tables_dir).select("user_id"), "user_id", "left_anti")
               .repartition("user_id", "movie_id"))
    return unknown.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("movie_id").alias("n_movies"))


RATINGS_WITHOUT_USER_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
GROUP BY user_id
"""


# ---------------------------------------------------------------- means and extremes

def movie_means(ratings: DataFrame) -> DataFrame:
    """Per movie: mean of non-null ratings, all rows, rated rows."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"))


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and row counts per rated movie id."""
    return movie_means(T.ratings(spark, tables_dir).select("movie_id", "rating")) \
        .select("movie_id", "avg_rating", "n_rows", "n_rated")


MOVIE_MEAN_RATINGS_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_rows, count(rating) AS n_rated
FROM ratings GROUP BY movie_id
"""


def lowest_mean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie whose mean rating equals the lowest mean; ties kept."""
    means = (T.ratings(spark, tables_dir).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"))
             .filter(F.col("avg_rating").isNotNull()))
    return rows_at_min(means, "avg_rating")


LOWEST_MEAN_MOVIES_SQL = """
WITH means AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings
  GROUP BY movie_id HAVING count(rating) > 0)
SELECT movie_id, avg_rating FROM means WHERE avg_rating = (SELECT min(avg_rating) FROM means)
"""


def lowest_mean_per_genre_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact genre string, the movie(s) with the lowest mean rating.

    The per-genre minimum is a second aggregate over the (one row per movie)
    means joined back on genres, not a window, so a genre holding most of
    the catalog still spreads over many tasks.
    """
    means = (T.ratings(spark, tables_dir).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"))
             .filter(F.col("avg_rating").isNotNull()))
    rated = (T.movies(spark, tables_dir).filter(F.col("genres").isNotNull())
             .select("movie_id", "genres").join(means, "movie_id"))
    lows = rated.groupBy("genres").agg(F.min("avg_rating").alias("avg_rating"))
    return rated.join(lows, ["genres", "avg_rating"]).select("genres", "movie_id", "avg_rating")


LOWEST_MEAN_PER_GENRE_STRING_SQL = """
WITH means AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings
  GROUP BY movie_id HAVING count(rating) > 0),
rated AS (
  SELECT m.genres, m.movie_id, s.avg_rating FROM movies m JOIN means s ON m.movie_id = s.movie_id
  WHERE m.genres IS NOT NULL)
SELECT genres, movie_id, avg_rating FROM rated r
WHERE avg_rating = (SELECT min(avg_rating) FROM rated x WHERE x.genres = r.genres)
"""


def segment_movie_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per movie over ratings by the flagship's segment users only."""
    segment = segment_filter(T.users(spark, tables_dir)).select("user_id")
    return (T.ratings(spark, tables_dir).filter(F.col("rating").isNotNull())
            .select("user_id", "movie_id", "rating")
            .join(segment, "user_id", "left_semi")
            .groupBy("movie_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_rated")))


SEGMENT_MOVIE_MEANS_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_rated FROM ratings
WHERE rating IS NOT NULL AND user_id IN (
  SELECT user_id FROM users
  WHERE gender = 'F' AND age > 20 AND age < 35 AND regexp_full_match(zip_code, '1.*'))
GROUP BY movie_id
"""


def genre_string_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating volume and mean per exact catalog genre string (null is a group).

    Ratings are pre-aggregated per movie before the join, so the join and
    the genre aggregate see one row per movie instead of one per rating.
    """
    per_movie = (T.ratings(spark, tables_dir).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"),
                      F.sum("rating").alias("s")))
    joined = T.movies(spark, tables_dir).select("movie_id", "genres").join(per_movie, "movie_id")
    return joined.groupBy("genres").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.try_divide(F.sum("s"), F.sum("n_rated")).alias("avg_rating"))


GENRE_STRING_RATING_SUMMARY_SQL = """
SELECT m.genres, count(*) AS n_rows, count(DISTINCT m.movie_id) AS n_movies,
       avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY m.genres
"""


def gender_movie_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per (movie, gender as stored); ratings of unknown users drop."""
    users = T.users(spark, tables_dir).select("user_id", "gender")
    return (T.ratings(spark, tables_dir).filter(F.col("rating").isNotNull())
            .select("user_id", "movie_id", "rating")
            .join(users, "user_id")
            .groupBy("movie_id", "gender")
            .agg(F.count(F.lit(1)).alias("n_rated"), F.avg("rating").alias("avg_rating")))


GENDER_MOVIE_MEANS_SQL = """
SELECT r.movie_id, u.gender, count(*) AS n_rated, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, u.gender
"""


# ---------------------------------------------------------------- row-level views

def ratings_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating joined to its catalog row; multiplicity kept."""
    return (T.ratings(spark, tables_dir)
            .join(T.movies(spark, tables_dir), "movie_id")
            .select("user_id", "movie_id", "rating", "ts", "title", "genres"))


RATINGS_WITH_CATALOG_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
"""


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater: rows, distinct movies, mean rating, first and last rating time."""
    return T.ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""


def distinct_rater_and_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts of rating rows, distinct raters and distinct rated movies."""
    return T.ratings(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))


DISTINCT_RATER_AND_MOVIE_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings
"""


def first_ratings_per_movie(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ratings of each movie by (ts nulls last, user_id, rating nulls last)."""
    order = [F.col("ts").asc_nulls_last(), F.col("user_id").asc(), F.col("rating").asc_nulls_last()]
    return (first_n_per_group(T.ratings(spark, tables_dir), ["movie_id"], order, n)
            .select("movie_id", F.col("pos").cast("int").alias("pos"), "user_id", "rating", "ts"))


FIRST_RATINGS_PER_MOVIE_SQL = """
SELECT movie_id, pos, user_id, rating, ts FROM (
  SELECT movie_id, user_id, rating, ts,
         CAST(row_number() OVER (PARTITION BY movie_id
              ORDER BY ts ASC NULLS LAST, user_id ASC, rating ASC NULLS LAST) AS INTEGER) AS pos
  FROM ratings) t
WHERE pos <= 5
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the rating with the greatest ts (null ts lowest),
    then the highest rating (null lowest); ``n_rows`` counts all rows of the pair."""
    order = [F.col("ts").isNotNull(), F.coalesce(F.col("ts"), F.lit(0)),
             F.col("rating").isNotNull(), F.coalesce(F.col("rating"), F.lit(0.0))]
    return keep_latest(ratings, ["user_id", "movie_id"], order, ["rating", "ts"], "n_rows")


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated and re-rated rows to the current rating of each pair."""
    return latest_ratings(T.ratings(spark, tables_dir))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, ts, n_rows FROM (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
  FROM ratings) t
WHERE rn = 1
"""


# ---------------------------------------------------------------- nested bags

MOVIE_FIELDS = ("movie_id", "title", "genres")
RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")


def movie_rating_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full cogroup of catalog and ratings by movie id, both bags of whole rows."""
    return cogroup(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), "movie_id",
                   MOVIE_FIELDS, RATING_FIELDS, "movies", "ratings")


def cogroup_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """``n`` keys of the movie-rating cogroup with their full bags.

    The keys are picked before any bag is built: the ``n`` smallest ids.
    Both inputs are then semi-joined to those keys, so the preview never
    builds the bags of the whole table.
    """
    movies = T.movies(spark, tables_dir)
    ratings = T.ratings(spark, tables_dir)
    keys = (movies.select("movie_id").unionByName(ratings.select("movie_id"))
            .filter(F.col("movie_id").isNotNull()).distinct().orderBy("movie_id").limit(n))
    return cogroup(movies.join(keys, "movie_id", "left_semi"),
                   ratings.join(keys, "movie_id", "left_semi"), "movie_id",
                   MOVIE_FIELDS, RATING_FIELDS, "movies", "ratings")


def user_rating_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rater with all of that rater's rating rows nested."""
    return nest_rows(T.ratings(spark, tables_dir), "user_id", ("movie_id", "rating", "ts"), "ratings")
