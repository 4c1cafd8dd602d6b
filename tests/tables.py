"""Write small hand-built tables (the service's schemas) into a scratch folder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from reelframe.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder


def write_part(spark, folder: str, name: str, rows, index: int) -> None:
    """Write one part file ``part-<index>.parquet`` holding ``rows``."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
    pq.write_table(table, f"{folder}/part-{index:04d}.parquet")


def write_parts(spark, folder: str, name: str, parts) -> str:
    """Write ``parts`` (lists of rows) as separate Parquet files, one per part, in order."""
    for i, rows in enumerate(parts):
        write_part(spark, folder, name, rows, i)
    return folder
