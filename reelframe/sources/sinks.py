"""Output steps shared by the command-line jobs: text renderings and keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import format_tuple
from reelframe.sources.folders import write_new


def bag_text(bag: str, fields: Sequence[str]) -> Column:
    """Render an array of structs as ``{(a,b),(c,d)}``."""
    items = F.transform(F.col(bag), lambda s: format_tuple(*[s[f] for f in fields]))
    return F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))


def cogroup_text(df: DataFrame, key: str, bags: dict[str, Sequence[str]]) -> DataFrame:
    """Render cogroup rows as ``(key,{bag},{bag})`` lines."""
    parts = [F.coalesce(F.col(key).cast("string"), F.lit("null"))] + \
        [bag_text(b, fields) for b, fields in bags.items()]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def tuple_lines(df: DataFrame, *cols) -> DataFrame:
    """One ``(a,b,...)`` line per row."""
    return df.select(format_tuple(*cols).alias("value"))


def write_lines(df: DataFrame, path: str) -> None:
    """Write a single string column as a text folder at a new path."""
    write_new(df.select(F.col(df.columns[0]).cast("string").alias("value")), path, lambda w, p: w.text(p))


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None) -> None:
    """Write a table clustered by ``keys``: hash-partitioned on them and sorted within files.

    Readers that filter or join on the keys then touch few row groups.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    write_new(df.repartition(n, *keys).sortWithinPartitions(*keys), path)


def print_lines(df: DataFrame, out=print) -> None:
    """Print every line of a single string column, streaming one partition at a time."""
    for row in df.toLocalIterator():
        out(row[0])


def dump(df: DataFrame, *cols, out=print) -> None:
    """Print every row as a ``(a,b,...)`` tuple line."""
    print_lines(tuple_lines(df, *(cols or df.columns)), out)
