"""Typed access to the service's Parquet tables.

Every table lives in one folder as ``<name>.parquet``.  The readers pin the
schema so that a drifted file fails at read time instead of mid-job, and they
return plain DataFrames so that Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "users": "user_id bigint, gender string, age int, occupation string, zip_code string",
    "dat_lines": "line_id bigint, source_file string, line string",
    "vector_lines": "line_id bigint, line string",
    "specimens": ("specimen_id bigint, f1 double, f2 double, f3 double, f4 double, f5 double, "
                  "f6 double, f7 double, f8 double, f9 double, label int"),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz",
    "movie_factors": "movie_id bigint, factors array<double>",
    "colon_lines": "line_id bigint, source_file string, line string",
    "rating_events": ("event_id bigint, user_id bigint, movie_id bigint, action string, rating double, "
                      "ts bigint"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def movies(spark, tables_dir):
    return read_table(spark, tables_dir, "movies")


def ratings(spark, tables_dir):
    return read_table(spark, tables_dir, "ratings")


def users(spark, tables_dir):
    return read_table(spark, tables_dir, "users")


def dat_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "dat_lines")


def vector_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "vector_lines")


def specimens(spark, tables_dir):
    return read_table(spark, tables_dir, "specimens")


def score_requests(spark, tables_dir):
    return read_table(spark, tables_dir, "score_requests")


def movie_factors(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_factors")


def colon_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "colon_lines")


def rating_events(spark, tables_dir):
    return read_table(spark, tables_dir, "rating_events")
