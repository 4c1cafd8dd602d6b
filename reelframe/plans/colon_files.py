"""Questions answered straight from text files whose fields are joined by a single colon.

Nothing is quoted or escaped, and no line is rejected: a colon inside a title
shifts the fields after it, missing and empty fields are null, and ids are
compared as they stand.  The lines come from files (``read_files``) or from
the table of raw lines; both have ``line_id``, ``source_file`` and ``line``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import format_tuple, literal_split
from reelframe.functions.columns import GENRE_FORMS
from reelframe.functions.udf import register_sql
from reelframe.operators.relational import rows_at_min
from reelframe.plans.catalog import FLAGSHIP_GENRES, segment_filter
from reelframe.session import cut_lineage
from reelframe.sources import tables as T
from reelframe.sources.text import decimal_or_null, read_lines

FIELDS = {
    "movies.dat": ("movie_id", "title", "genres"),
    "users.dat": ("user_id", "gender", "age", "occupation", "zip_code"),
    "ratings.dat": ("user_id", "movie_id", "rating", "ts"),
}
#: What the rewritten genre strings end in.
TAG = "<tag>"


def read_files(spark: SparkSession, **paths: str) -> DataFrame:
    """Lines of text files, given as ``movies=path, users=path, ratings=path``."""
    return reduce(DataFrame.unionByName, (
        read_lines(spark, path, with_line_id=True).withColumn("source_file", F.lit(f"{name}.dat"))
        for name, path in paths.items()))


def relation(lines: DataFrame, source_file: str) -> DataFrame:
    """One row per line of ``source_file``: ``line_id`` and its fields as strings."""
    pieces = literal_split(F.col("line"), ":")
    fields = [F.nullif(F.get("_pieces", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(FIELDS[source_file])]
    return (lines.filter(F.col("source_file") == source_file).select("line_id", pieces.alias("_pieces"))
            .select("line_id", *fields))


def lowest_rated_raters(lines: DataFrame, genres: str = FLAGSHIP_GENRES) -> DataFrame:
    """Segment users who rated the movie(s) of ``genres`` with the lowest mean rating.

    One row per pair of a rating line and a user line, so repeated lines of
    either multiply; repeated movie lines don't.
    """
    candidates = relation(lines, "movies.dat").filter(F.col("genres") == genres).select("movie_id")
    # Read twice, for the means and for the raters.
    rated = cut_lineage(relation(lines, "ratings.dat").join(candidates, "movie_id", "left_semi")
                        .select("user_id", "movie_id", decimal_or_null("rating").alias("rating")))
    means = (rated.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating")).filter(F.col("avg_rating").isNotNull()))
    lowest = rows_at_min(means, "avg_rating").select("movie_id")
    segment = segment_filter(relation(lines, "users.dat").withColumn("age", decimal_or_null("age"))).select("user_id")
    return rated.join(lowest, "movie_id", "left_semi").join(segment, "user_id").select("user_id")


def lowest_rated_raters_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lowest_rated_raters`` over the stored lines of the three files."""
    return lowest_rated_raters(T.colon_lines(spark, tables_dir))


LOWEST_RATED_RATERS_FROM_FILES_SQL = """
WITH f AS (SELECT source_file, string_split(line, ':') AS p FROM colon_lines),
m AS (SELECT nullif(p[1], '') AS movie_id FROM f WHERE source_file = 'movies.dat' AND p[3] = 'Action|War'),
r AS (SELECT nullif(p[1], '') AS user_id, nullif(p[2], '') AS movie_id,
             CASE WHEN regexp_full_match(p[3], '-?[0-9]+([.][0-9]+)?') THEN CAST(p[3] AS DOUBLE) END AS rating
      FROM f WHERE source_file = 'ratings.dat'),
u AS (SELECT nullif(p[1], '') AS user_id FROM f
      WHERE source_file = 'users.dat' AND p[2] = 'F' AND regexp_full_match(p[5], '1.*')
        AND CASE WHEN regexp_full_match(p[3], '-?[0-9]+([.][0-9]+)?') THEN CAST(p[3] AS DOUBLE) END > 20
        AND CASE WHEN regexp_full_match(p[3], '-?[0-9]+([.][0-9]+)?') THEN CAST(p[3] AS DOUBLE) END < 35),
means AS (SELECT movie_id, avg(rating) AS a FROM r WHERE movie_id IN (SELECT movie_id FROM m WHERE movie_id IS NOT NULL)
          GROUP BY movie_id HAVING count(rating) > 0)
SELECT user_id FROM r JOIN u USING (user_id)
WHERE movie_id IN (SELECT movie_id FROM means WHERE a = (SELECT min(a) FROM means))
"""


def register_genre_rewrite(spark: SparkSession, name: str = "rewrite_genres") -> str:
    """Register the rewriting of children's genre strings under ``name``, to call it in queries."""
    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    cases = " ".join(f"WHEN {text(genres)} THEN concat({text(form)}, tag)" for genres, form in GENRE_FORMS.items())
    register_sql(spark, name, "genres string, tag string", "string", f"CASE genres {cases} ELSE genres END")
    return name


def catalog_tuples(lines: DataFrame, tag: str = TAG) -> DataFrame:
    """Every line of the catalog file as ``(title,genres)`` with the genres rewritten; null prints as nothing."""
    rewrite = register_genre_rewrite(lines.sparkSession)
    genres = F.call_function(rewrite, F.col("genres"), F.lit(tag))
    return relation(lines, "movies.dat").select("line_id", format_tuple("title", genres, null="").alias("tuple"))


def catalog_file_as_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``catalog_tuples`` over the stored lines of the catalog file."""
    return catalog_tuples(T.colon_lines(spark, tables_dir))


CATALOG_FILE_AS_TUPLES_SQL = """
WITH f AS (SELECT line_id, string_split(line, ':') AS p FROM colon_lines WHERE source_file = 'movies.dat')
SELECT line_id, '(' || coalesce(p[2], '') || ',' || CASE p[3]
    WHEN 'Children''s' THEN '1) Children''s<tag>'
    WHEN 'Animation|Children''s' THEN '1) Children''s &  2) Animation<tag>'
    WHEN 'Children''s|Adventure|Animation' THEN '1) Children''s, 2) Adventure & 3) Animation <tag>'
    ELSE coalesce(p[3], '') END || ')' AS tuple
FROM f
"""
