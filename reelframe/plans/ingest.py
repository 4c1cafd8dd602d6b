"""Ingest jobs over the raw text drop (``dat_lines``) and the item-vector text (``vector_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources import raw_drop as R
from reelframe.sources import tables as T
from reelframe.sources import text


def load_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per movies.dat line, with the typed fields of ``ok`` lines."""
    return (R.movie_lines(T.dat_lines(spark, tables_dir))
            .select("line_id", "status", "movie_id", "title", "genres"))


def load_users_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per users.dat line, with the typed fields of ``ok`` lines."""
    return (R.user_lines(T.dat_lines(spark, tables_dir))
            .select("line_id", "status", "user_id", "gender", "age", "occupation", "zip_code"))


def load_ratings_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per ratings.dat line, with the typed fields of ``ok`` lines."""
    return (R.rating_lines(T.dat_lines(spark, tables_dir))
            .select("line_id", "status", "user_id", "movie_id", "rating", "ts"))


def load_labeled_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per samples.data line, with id, nine features and label of ``ok`` lines."""
    return (R.sample_lines(T.dat_lines(spark, tables_dir))
            .select("line_id", "status", "sample_id", "features", "label"))


def load_raw_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per (file, verdict) over the whole drop."""
    return R.drop_counts(T.dat_lines(spark, tables_dir))


def parse_fields_lenient(spark: SparkSession, tables_dir: str, source_file: str = "users.dat",
                         sep: str = "::", n: int = 5) -> DataFrame:
    """Positional split of one file's lines on a literal separator."""
    lines = T.dat_lines(spark, tables_dir).filter(F.col("source_file") == source_file)
    return text.split_fields(lines, sep, n)


def item_vectors(spark: SparkSession, tables_dir: str, d: int = 48) -> DataFrame:
    """Accepted item-vector lines as (line_id, item_id, features)."""
    return text.parse_item_vectors(T.vector_lines(spark, tables_dir), d)


def strip_vector_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-vector lines without their leading id field."""
    return text.strip_leading_field(T.vector_lines(spark, tables_dir))


_CLEAN_SPLIT = "string_split(regexp_replace(line, '[ \\r]+$', ''), '::')"
_WHOLE = "(regexp_full_match({x}, '-?[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"

LOAD_MOVIE_CATALOG_SQL = f"""
WITH s AS (
  SELECT line_id, f, CASE WHEN len(f) < 3 THEN 'short'
                          WHEN NOT {_WHOLE.format(x='f[1]')} THEN 'bad_id' ELSE 'ok' END AS status
  FROM (SELECT line_id, {_CLEAN_SPLIT} AS f FROM dat_lines WHERE source_file = 'movies.dat') t),
k AS (SELECT *, CASE WHEN status = 'ok' THEN CAST(f[1] AS BIGINT) END AS id FROM s),
r AS (
  SELECT *, CASE WHEN status = 'ok'
                  AND line_id <> min(CASE WHEN status = 'ok' THEN line_id END) OVER (PARTITION BY id)
                 THEN 'duplicate' ELSE status END AS st FROM k)
SELECT line_id, st AS status, CASE WHEN st = 'ok' THEN id END AS movie_id,
       CASE WHEN st = 'ok' THEN f[2] END AS title, CASE WHEN st = 'ok' THEN f[3] END AS genres
FROM r
"""

LOAD_USERS_FILE_SQL = f"""
WITH s AS (
  SELECT line_id, f, CASE WHEN len(f) < 5 THEN 'short'
                          WHEN NOT {_WHOLE.format(x='f[1]')} THEN 'bad_id'
                          WHEN NOT (regexp_full_match(f[3], '-?[0-9]+')
                                    AND try_cast(f[3] AS INTEGER) IS NOT NULL) THEN 'bad_age'
                          ELSE 'ok' END AS status
  FROM (SELECT line_id, {_CLEAN_SPLIT} AS f FROM dat_lines WHERE source_file = 'users.dat') t),
k AS (SELECT *, CASE WHEN status = 'ok' THEN CAST(f[1] AS BIGINT) END AS id FROM s),
r AS (
  SELECT *, CASE WHEN status = 'ok'
                  AND line_id <> min(CASE WHEN status = 'ok' THEN line_id END) OVER (PARTITION BY id)
                 THEN 'duplicate' ELSE status END AS st FROM k)
SELECT line_id, st AS status, CASE WHEN st = 'ok' THEN id END AS user_id,
       CASE WHEN st = 'ok' THEN f[2] END AS gender,
       CASE WHEN st = 'ok' THEN CAST(f[3] AS INTEGER) END AS age,
       CASE WHEN st = 'ok' THEN f[4] END AS occupation,
       CASE WHEN st = 'ok' THEN f[5] END AS zip_code
FROM r
"""

LOAD_RATINGS_FILE_SQL = f"""
WITH s AS (
  SELECT line_id, f, CASE WHEN len(f) < 4 THEN 'short'
                          WHEN NOT ({_WHOLE.format(x='f[1]')} AND {_WHOLE.format(x='f[2]')}) THEN 'bad_id'
                          WHEN NOT ({_WHOLE.format(x='f[3]')}
                                    AND try_cast(f[3] AS BIGINT) BETWEEN 1 AND 5) THEN 'bad_rating'
                          WHEN NOT {_WHOLE.format(x='f[4]')} THEN 'bad_ts'
                          ELSE 'ok' END AS status
  FROM (SELECT line_id, {_CLEAN_SPLIT} AS f FROM dat_lines WHERE source_file = 'ratings.dat') t)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN CAST(f[1] AS BIGINT) END AS user_id,
       CASE WHEN status = 'ok' THEN CAST(f[2] AS BIGINT) END AS movie_id,
       CASE WHEN status = 'ok' THEN CAST(CAST(f[3] AS BIGINT) AS DOUBLE) END AS rating,
       CASE WHEN status = 'ok' THEN CAST(f[4] AS BIGINT) END AS ts
FROM s
"""

LOAD_LABELED_SAMPLES_SQL = f"""
WITH s AS (
  SELECT line_id, f, CASE WHEN len(f) < 11 THEN 'short'
                          WHEN NOT {_WHOLE.format(x='f[1]')} THEN 'bad_id'
                          WHEN len(list_filter(f[2:10], lambda x:
                                 NOT regexp_full_match(x, '-?[0-9]+(\\.[0-9]+)?'))) > 0 THEN 'bad_feature'
                          WHEN NOT (regexp_full_match(f[11], '-?[0-9]+')
                                    AND try_cast(f[11] AS INTEGER) IS NOT NULL) THEN 'bad_label'
                          ELSE 'ok' END AS status
  FROM (SELECT line_id, string_split(regexp_replace(line, '[ \\r]+$', ''), ',') AS f
        FROM dat_lines WHERE source_file = 'samples.data') t)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN CAST(f[1] AS BIGINT) END AS sample_id,
       CASE WHEN status = 'ok' THEN list_transform(f[2:10], lambda x: CAST(x AS DOUBLE)) END AS features,
       CASE WHEN status = 'ok' THEN CAST(f[11] AS INTEGER) END AS label
FROM s
"""

LOAD_RAW_DROP_SQL = f"""
WITH movies_v AS ({LOAD_MOVIE_CATALOG_SQL}),
users_v AS ({LOAD_USERS_FILE_SQL}),
ratings_v AS ({LOAD_RATINGS_FILE_SQL}),
samples_v AS ({LOAD_LABELED_SAMPLES_SQL}),
verdicts AS (
  SELECT 'movies.dat' AS source_file, status FROM movies_v
  UNION ALL SELECT 'users.dat', status FROM users_v
  UNION ALL SELECT 'ratings.dat', status FROM ratings_v
  UNION ALL SELECT 'samples.data', status FROM samples_v
  UNION ALL SELECT source_file, 'unknown_file' FROM dat_lines
  WHERE source_file IS NULL OR source_file NOT IN ('movies.dat', 'users.dat', 'ratings.dat', 'samples.data'))
SELECT source_file, status, count(*) AS n_lines FROM verdicts GROUP BY source_file, status
"""

PARSE_FIELDS_LENIENT_SQL = """
SELECT line_id,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
       f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5
FROM (SELECT line_id, string_split(line, '::') AS f FROM dat_lines WHERE source_file = 'users.dat') t
"""

ITEM_VECTORS_SQL = """
SELECT line_id, CAST(split_part(t[1], '.', 1) AS BIGINT) AS item_id,
       list_transform(t[2:49], lambda x: CAST(x AS DOUBLE)) AS features
FROM (SELECT line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM vector_lines) s
WHERE len(t) = 49 AND regexp_full_match(t[1], '-?[0-9]+(\\.0+)?')
  AND len(list_filter(t[2:49], lambda x: NOT regexp_full_match(x, '-?[0-9]+(\\.[0-9]+)?'))) = 0
"""

STRIP_VECTOR_IDS_SQL = """
SELECT line_id, substr(line, instr(line, ' ') + 1) AS rest FROM vector_lines WHERE contains(line, ' ')
"""
