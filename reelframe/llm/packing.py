"""Pack tokenised documents into sequences of a fixed capacity with little padding.

Only the histogram of piece lengths decides the packing (shortest-pack-first
histogram packing): lengths are placed longest first, each into the pack with
the most room, and equal packs are kept as one pattern with a count.  The
patterns then meet the pieces again by each piece's rank among pieces of its
length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe.llm.arrays import SLICE_BYTES, documents, ragged, slices, text_bytes, word_hashes, word_spans
from reelframe.session import cut_lineage

CAPACITY = 2048
END_OF_TEXT = 1
#: Words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: The tokenizer's results for a word take some hundred bytes until their ids are read.
WORDS_ENCODED_AT_ONCE = 2_000
#: Pieces that one task ranks at a time.
ROWS_PER_CELL = 50_000


class WordTokens:
    """Token ids of words, for a tokenizer that drops white space.

    Such a tokenizer never joins anything across white space, so a text's ids
    are those of its words in turn, and each distinct word is encoded once.
    Words are told apart by a 64-bit hash.  Row 0 is the end of a text.
    """

    def __init__(self, path: str, end: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.forget()

    def forget(self) -> None:
        """Drop all words; the tokenizer stays."""
        self.ids, self.lengths = np.array([self.end], np.uint32), np.ones(1, np.int64)
        self.hashes, self.rows, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Row of each word ``data[start:end]``; words met for the first time are encoded."""
        distinct, first, at = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            first, lengths, ids = first[new], [], []
            for at_once in np.split(first, range(WORDS_ENCODED_AT_ONCE, len(first), WORDS_ENCODED_AT_ONCE)):
                found, counts = self.encode(data, starts[at_once], ends[at_once])
                lengths.append(counts)
                ids.append(found)
            lengths, ids = np.concatenate(lengths), np.concatenate(ids)
            hashes = np.concatenate([self.hashes, distinct[new]])
            rows = np.concatenate([self.rows, len(self.lengths) + np.arange(len(lengths))])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.rows = hashes[order], rows[order]
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.starts = np.cumsum(self.lengths) - self.lengths
        return self.rows[np.searchsorted(self.hashes, distinct)][at]

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words ``data[start:end]`` in turn, and how many each word has.

        The words are encoded as one text, which takes half the time of a text for each.
        """
        sizes = ends - starts + 1
        joined = data[np.minimum(ragged(starts, sizes), len(data) - 1)]
        joined[np.cumsum(sizes) - 1] = ord(" ")
        text = joined.tobytes().decode("utf-8", "replace")
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        begins = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids))[::2]
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
        return ids, np.bincount(np.searchsorted(spaces, begins), minlength=len(starts))

    def tokens(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``rows`` in turn, and how many ids came before each row (n + 1)."""
        lengths = self.lengths[rows]
        before = np.r_[0, np.cumsum(lengths)]
        return self.ids[np.repeat(self.starts[rows] - before[:-1], lengths) + np.arange(before[-1])], before


@lru_cache(1)
def _word_tokens(path: str, end: int) -> WordTokens:
    return WordTokens(path, end)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``capacity``.

    One row per piece: id, start (ids before it), length, doc_tokens, tokens
    (little-endian unsigned 32-bit ids).  Each document ends with the id
    ``end``, so null and empty texts have one piece of length 1.  ``tokenizer``
    is a tokenizers JSON file, on every machine, whose pre-tokenizer drops
    white space.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (StructType().add("id", source.schema["id"].dataType).add("start", "long").add("length", "long")
              .add("doc_tokens", "long").add("tokens", "binary"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for part in slices(batch, "text", 2 * SLICE_BYTES):
                known = _word_tokens(tokenizer, end)
                if len(known.rows) > REMEMBERED_WORDS:
                    known.forget()
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = word_spans(data, offsets)
                rows = np.insert(known.number(data, starts, ends), first[1:], 0)
                ids, before = known.tokens(rows)
                totals = np.diff(before[first + np.arange(len(first))])
                pieces = -(-totals // capacity)
                doc = np.repeat(np.arange(len(totals)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, totals[doc] - start)
                cuts = np.r_[0, np.cumsum(length)].astype(np.int32) * 4
                tokens = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array(totals[doc]), tokens], names=schema.names)

    return source.mapInArrow(cut, schema)


def packing_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (how many packs, the lengths in each) that hold every length of ``histogram``."""
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # most room first: -room, age, how many, lengths
    done, age = [], 0
    for length in sorted((x for x in histogram if histogram[x]), reverse=True):
        left = histogram[length]
        while left:
            age += 1
            if packs and -packs[0][0] >= length:
                room, _, many, lengths = heapq.heappop(packs)
                if many > left:
                    heapq.heappush(packs, (room, age, many - left, lengths))
                    age += 1
            else:
                room, many, lengths = -capacity, left, ()
            used = min(many, left)
            left -= used
            room += length
            if room:
                heapq.heappush(packs, (room, age, used, (*lengths, length)))
            else:
                done.append((used, (*lengths, length)))
    return done + [(many, lengths) for _, _, many, lengths in sorted(packs)]


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("id", "start"),
         capacity: int = CAPACITY, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (lengths 1 to ``capacity``).

    ``pieces`` is read twice, so give a checkpointed or stored table.  What
    reaches the driver is one count per length, at most ``capacity`` rows.
    Pieces of one length are ranked in cells of about ``rows_per_cell`` rows,
    so a length that most pieces have is no single task's work.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    slots, sequences = [], 0
    taken = dict.fromkeys(histogram, 0)
    for many, lengths in packing_patterns(histogram, capacity):
        offset = 0
        for n in lengths:
            slots.append((n, taken[n], sequences, offset))
            taken[n] += many
            offset += n
        sequences += many
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    cells = max(1, -(-sum(histogram.values()) // rows_per_cell))

    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = (dealt.groupBy(F.col(length).alias("of length"), F.col("cell").alias("of cell"))
              .agg(F.count("*").alias("n"))
              .select("of length", "of cell", (F.sum("n").over(Window.partitionBy("of length").orderBy("of cell"))
                                               - F.col("n")).alias("before")))
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy(length, "cell").orderBy(*order)) - 1)
              .join(before, (F.col(length) == F.col("of length")) & (F.col("cell") == F.col("of cell")))
              .withColumn("rank", F.col("rank") + F.col("before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # The last slot of the length that begins at or before the rank.
        span = int(max(slots[:, 1].max(), rank.max())) + 1
        at = np.searchsorted(slots[:, 0] * span + slots[:, 1], n.to_numpy() * span + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + rank.to_numpy() - slots[at, 1], "offset": slots[at, 3]})

    return (ranked.withColumn("place", place(F.col(length).cast("long"), "rank"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, tables_dir), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``docs``; ids are summed up as a CRC-32 of each piece."""
    pieces = token_pieces(docs, tokenizer).select(
        "id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return pack(cut_lineage(pieces)).withColumnRenamed("id", "doc_id")
