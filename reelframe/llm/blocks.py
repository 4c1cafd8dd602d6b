"""Compare every window of a corpus with all others, in packed arrays.

Documents are dealt into blocks of a few megabytes.  A block asks questions:
it sends each of many shards the hashes (or strings) that fall to that shard,
without repeats, as one packed array.  A shard holds what all blocks sent for
its part of the hash range and answers each block in the order of its
question.  A passage that a third of all documents share thus reaches its
shard once a block, not once a document, and no task holds more than a block
or a shard.  The text itself is shuffled once; later steps reuse that
exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrays import mixed

BLOCK_BYTES = 8 << 20
QUESTION = "shard long, block long, question binary"
ANSWER = "block long, shard long, answer binary"
#: Stands for a missing id: after all others.
NO_ID = np.iinfo(np.int64).max


def pack(values: np.ndarray) -> bytes:
    """Compress an array, byte by byte of its elements: their high bytes are mostly alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def join_packed(parts: Iterable[bytes]) -> bytes:
    return b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def split_packed(data: bytes) -> list[bytes]:
    parts, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at:at + 8], "little")
        parts.append(data[at + 8:at + 8 + size])
        at += 8 + size
    return parts


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows (block, id, text) and the number of text bytes, which sets how many blocks there are."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    deal = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return docs.select(F.pmod(deal, F.lit(max(1, math.ceil(total / block_bytes)))).alias("block"),
                       F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")), total


def ids_of(table: pa.Table) -> np.ndarray:
    return table.column("id").combine_chunks().fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)


def ask(blocks: DataFrame, question: Callable[..., dict[int, bytes]], known: DataFrame | None = None) -> DataFrame:
    """``question(table, answers)`` of every block, as rows for the shards it names."""
    def sent(key, table, answers=None) -> pa.Table:
        asked = question(table, answers_of(answers))
        return pa.table({"shard": pa.array(asked.keys(), pa.int64()),
                         "block": pa.array([key[0].as_py()] * len(asked), pa.int64()),
                         "question": pa.array(asked.values(), pa.binary())})

    by_block = blocks.groupBy("block")
    if known is None:
        return by_block.applyInArrow(lambda key, table: sent(key, table), QUESTION)
    return by_block.cogroup(known.groupBy("block")).applyInArrow(
        lambda key, table, answers: sent(key, table, answers), QUESTION)


def answer(questions: DataFrame, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """``reply`` gets all questions to a shard and gives one answer for each."""
    def answered(key, table):
        return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                         "answer": pa.array(reply(table.column("question").to_pylist()), pa.binary())})

    return questions.groupBy("shard").applyInArrow(answered, ANSWER)


def answers_of(table: pa.Table | None) -> dict[int, bytes]:
    return {} if table is None else dict(zip(table.column("shard").to_pylist(), table.column("answer").to_pylist()))


def by_shard(shards: np.ndarray) -> list[tuple[int, slice]]:
    """Runs of equal numbers in a sorted array."""
    cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else np.zeros(0, np.int64)
    return [(int(shards[a]), slice(a, b)) for a, b in zip(cuts, np.r_[cuts[1:], len(shards)])]


def distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]]


class CountMin:
    """A count-min sketch of hashes over the whole corpus, kept in shards.

    Each block's sketch is the sorted list of cells that it fills; merging
    adds up in how many blocks a cell is filled.  A hash whose cell in some
    row only its own block fills, and only once, stands nowhere else.  The
    sketch has about one cell for each byte of text and row, so it grows with
    the corpus and prunes alike at every size.
    """

    def __init__(self, total_bytes: int, depth: int = 2, shard_bits: int = 22):
        self.bits = max(16, (total_bytes - 1).bit_length())
        self.depth, self.shard_bits = depth, shard_bits

    def cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        if row:
            hashes = mixed(hashes + np.uint64(row))
        return hashes >> np.uint64(64 - self.bits)

    def question(self, hashes: np.ndarray) -> dict[int, bytes]:
        asked = {}
        for row in range(self.depth):
            cells = distinct(np.sort(self.cells(hashes, row)))
            for shard, part in by_shard(cells >> np.uint64(self.shard_bits)):
                asked[(row << 40) + shard] = pack(np.diff(cells[part], prepend=np.uint64(shard << self.shard_bits))
                                                  .astype(np.uint32))
        return asked

    @staticmethod
    def reply(questions: list[bytes]) -> list[bytes]:
        """For each cell of each question: does another block fill it too?"""
        asked = [np.cumsum(unpack(q, np.uint32), dtype=np.int64) for q in questions]
        blocks = np.zeros(max(int(cells[-1]) for cells in asked) + 1, np.uint8)
        for cells in asked:
            blocks[cells] = np.minimum(blocks[cells] + 1, 2)
        return [pack(np.packbits(blocks[cells] > 1)) for cells in asked]

    def repeated(self, hashes: np.ndarray, answers: dict[int, bytes]) -> np.ndarray:
        """Which hashes may stand elsewhere too; never misses one that does."""
        found = np.ones(len(hashes), bool)
        few = np.uint64((1 << 24) - 1)  # enough of a cell's number to tell a block's cells apart
        for row in range(self.depth):
            own = self.cells(hashes, row)
            ordered = np.sort(own)
            shared = np.zeros(int(few) + 1, bool)
            shared[ordered[1:][ordered[1:] == ordered[:-1]] & few] = True
            cells = distinct(ordered)
            for shard, part in by_shard(cells >> np.uint64(self.shard_bits)):
                n = part.stop - part.start
                filled = np.unpackbits(unpack(answers[(row << 40) + shard], np.uint8), count=n).astype(bool)
                shared[cells[part][filled] & few] = True
            found &= shared[own & few]
        return found
