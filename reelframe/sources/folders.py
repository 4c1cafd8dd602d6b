"""Output folders: nothing is overwritten or deleted, and no row is left out silently.

Three patterns keep reruns and replays correct without removing anything:

* ``write_new`` for results at a caller's path: a path that holds anything is
  refused, because clearing it is the caller's decision.
* ``add_rows`` / ``read_rows`` for tables that grow by deliveries: each call
  adds the rows that the table lacks, in a folder of its own.
* ``write_attempt`` / ``finished_attempt`` for job state and micro-batches:
  every write goes to a fresh ``attempt=<id>`` sub-folder and readers take a
  finished one.  A replayed batch or a resumed step writes a new attempt
  next to the unfinished one instead of replacing it; equal inputs give
  equal attempts, so any finished one will do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reelframe.session import list_dirs, path_exists


def write_new(df: DataFrame, path: str, save: Callable[[DataFrameWriter, str], None] | None = None) -> None:
    """Write ``df`` to ``path``; ``FileExistsError`` if anything is there already."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"{path} holds earlier output; clear it or choose another path")
    (save or (lambda w, p: w.parquet(p)))(df.write.mode("errorifexists"), path)


def add_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` that the table at ``path`` lacks; repeated rows count one by one.

    The same delivery twice changes nothing, and after a stopped write the
    next call adds what is missing: a folder counts once it is finished.
    """
    present = read_rows(df.sparkSession, path, df.schema)
    new = df if present is None else df.exceptAll(present.select(df.columns))
    new.write.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")


def read_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """All rows that ``add_rows`` finished adding to ``path``, or None before the first."""
    finished = [f"{path.rstrip('/')}/{n}" for n in list_dirs(spark, path) if n.startswith("attempt=")]
    return spark.read.schema(schema).option("basePath", path).parquet(*finished) if finished else None


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder``; returns the attempt's path."""
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """A finished attempt under ``folder`` (the first by name), or None."""
    attempts = [n for n in list_dirs(spark, folder) if n.startswith("attempt=")]
    return f"{folder.rstrip('/')}/{attempts[0]}" if attempts else None


def read_finished(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame | None:
    """The rows of a finished attempt under ``folder``, or None."""
    path = finished_attempt(spark, folder)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
