"""Whole Arrow columns of text as NumPy arrays: bytes, word positions, hashes.

The operators handle a slice of documents at a time, never a single one:
all texts of a slice form one byte array, and ``offsets`` says where each
document begins.  Words and windows never cross a document's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from reelframe.sources.tables import table_path

#: Text bytes handled at once; a longer document is still handled whole.
SLICE_BYTES = 1 << 19

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(table: pa.RecordBatch | pa.Table, text: str, size: int = SLICE_BYTES) -> Iterator:
    """Runs of rows of ``table`` with about ``size`` bytes of text each."""
    _, offsets = text_bytes(table.column(text))
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield table.slice(at, to - at)
        at = to


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of true values, and the number of each document's first run (n + 1)."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    border = np.zeros(len(inside) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~padded[:-2]))
    ends = np.flatnonzero(inside & (border[1:] | ~padded[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of each document's first word (n + 1).

    ``outside`` says for each byte value whether it separates words.
    """
    return runs(~outside[data], offsets)


def covered_runs(begins: np.ndarray, width: int, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Which units the windows at ``begins`` cover, and each document's runs of them (start, end)."""
    size = int(offsets[-1])
    change = np.bincount(begins, minlength=size + 1) - np.bincount(begins + width, minlength=size + 1)
    covered = np.cumsum(change)[:size] > 0
    starts, ends, first = runs(covered, offsets)
    own = np.repeat(offsets[:-1], np.diff(first))
    spans = pa.StructArray.from_arrays([pa.array(starts - own), pa.array(ends - own)], ["start", "end"])
    return covered, pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of all runs in turn."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


#: Per seed, the longest table of powers so far; shorter ones are its beginning.
_longest_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    known = _longest_powers.get(seed)
    if known is not None and len(known[0]) >= size:
        return known
    base = int(np.random.default_rng(seed).integers(1 << 62)) * 8 + 5
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        row = np.full(size, factor & (1 << 64) - 1, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    _longest_powers[seed] = both[0], both[1]
    return _longest_powers[seed]


@lru_cache(8)
def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    return np.random.default_rng(seed + 1000).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for each span, by prefix sums of a polynomial.

    Equal sequences hash equally wherever they stand.
    """
    powers, inverse = _powers(seed, 1 << max(16, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(codes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """64-bit hash of every run of ``size`` codes, as ``span_hashes`` gives."""
    powers, inverse = _powers(seed, 1 << max(16, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * inverse[:len(codes) - size + 1])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    return span_hashes(byte_codes(seed)[data], starts, ends, seed)


def windows(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of ``width`` units inside one document, and its document's number.

    ``first`` holds the number of each document's first unit (n + 1 values).
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(row)) + (first[:-1] - np.r_[0, np.cumsum(counts)[:-1]])[row], row


@F.arrow_udf(LongType())
def _word_count(texts: pa.Array) -> pa.Array:
    counts = [np.diff(word_spans(*text_bytes(part.column("text")))[2])
              for part in slices(pa.table({"text": texts}), "text")]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())


def word_count(text: Column | str) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return _word_count(text)


@F.arrow_udf(StringType())
def _first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    found, at = [], 0
    for part in slices(pa.table({"text": texts}), "text"):
        data, offsets = text_bytes(part.column("text"))
        _, ends, first = word_spans(data, offsets)
        wanted = counts.slice(at, part.num_rows).fill_null(0).to_numpy(zero_copy_only=False)
        at += part.num_rows
        last = np.minimum(first[:-1] + wanted, first[1:])
        stops = np.where(last > first[:-1], np.r_[0, ends][last], offsets[:-1])
        found += [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], stops)]
    return pa.array(found, pa.string())


def first_words(text: Column | str, count: Column | str) -> Column:
    """A text up to the end of its ``count``-th word, as it stands; empty for null."""
    return _first_words(text, count)
