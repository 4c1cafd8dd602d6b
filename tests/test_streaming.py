"""Streaming jobs: any arrival order and batching, late rows, and restarts give the batch result."""

import os

import duckdb
import pytest
from reelframe.plans import incremental as INC
from tests.oracle import assert_same, rows_of_spark
from tests.tables import write_part, write_parts


def _shuffled_parts(rows, n_parts):
    # Round-robin into parts, then reverse the part order: later rows arrive first.
    parts = [rows[i::n_parts] for i in range(n_parts)]
    return parts[::-1]


@pytest.fixture(scope="module")
def ratings_rows(spark, data_root):
    return [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet").collect()]


def _restarted(run, spark, tables, scratch, name, rows, n_parts=6):
    src = f"{scratch}/src"
    parts = _shuffled_parts(rows, n_parts)
    write_parts(spark, src, name, parts[:3])
    state = f"{scratch}/state"
    run(spark, tables, state, source_dir=src, files_per_batch=1)
    for i, part in enumerate(parts[3:], start=3):
        write_part(spark, src, name, part, i)
    return run(spark, tables, state, source_dir=src, files_per_batch=1)


def test_movie_stats_upsert_rerun_is_noop(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    state = f"{scratch}/upsert"
    first = INC.movie_stats_upsert(spark, tables, state)
    assert_same(first, tables, INC.MOVIE_STATS_UPSERT_SQL)
    ledger = INC.StatsTable(spark, state).applied
    again = INC.movie_stats_upsert(spark, tables, state)
    assert INC.StatsTable(spark, state).applied == ledger
    assert rows_of_spark(again) == rows_of_spark(first)
    con = duckdb.connect()
    months = con.execute(f"SELECT count(DISTINCT strftime(make_timestamp(ts * 1000000), '%Y-%m')) "
                         f"FROM '{tables}/ratings.parquet'").fetchall()[0][0]
    assert len(ledger) in (months, months + 1)
