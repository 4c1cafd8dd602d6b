"""Remove passages that an earlier document has already, window by window of words.

A count-min sketch over all windows finds those that may be repeated (it
overestimates, so it loses none); a second pass groups only these exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.arrays import (covered_runs, documents, slices, span_hashes, text_bytes, windows, word_hashes,
                                  word_spans)
from reelframe.llm.blocks import (CountMin, answer, answers_of, ask, by_shard, ids_of, in_blocks, join_packed, pack,
                                  split_packed, unpack)

WINDOW_WORDS = 13
#: Marks answers of the second pass, beyond all shards of the sketch.
SECOND = 1 << 50


def _window_hashes(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two independent hashes of every window in a block, and the row of its document."""
    found, row = [np.zeros((3, 0), np.uint64)], 0
    for part in slices(table, "text"):
        data, offsets = text_bytes(part.column("text"))
        starts, ends, first = word_spans(data, offsets)
        at, doc = windows(first, width)
        words = word_hashes(data, starts, ends)
        own = [span_hashes(words, at, at + width, seed) for seed in (1, 2)]
        found.append(np.stack([*own, (doc + row).astype(np.uint64)]))
        row += part.num_rows
    one, two, doc = np.concatenate(found, axis=1)
    return one, two, doc.astype(np.int64)


def _keys(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pairs (one, two), and where in it a new pair begins."""
    order = np.argsort(one, kind="stable")
    a, b = one[order], two[order]
    if np.any((a[1:] == a[:-1]) & (b[1:] != b[:-1])):
        order = np.lexsort((two, one))
        a, b = one[order], two[order]
    return order, np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)])


def first_owners(questions: list[bytes]) -> list[bytes]:
    """The smallest document id of each window over all blocks, in the order asked."""
    parts = [split_packed(q) for q in questions]
    one = np.concatenate([np.cumsum(unpack(p[0], np.uint64)) for p in parts])
    two = np.concatenate([unpack(p[1], np.uint64) for p in parts])
    owner = np.concatenate([unpack(p[2], np.int64) for p in parts])
    order, begins = _keys(one, two)
    least = np.empty_like(owner)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], begins), np.diff(np.r_[begins, len(order)]))
    sizes = [int.from_bytes(p[1][:8], "little") // 8 for p in parts]
    return [pack(x) for x in np.split(owner - least, np.cumsum(sizes)[:-1])]


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = WINDOW_WORDS, **layout) -> DataFrame:
    """Texts without the words that a window of an earlier document covers.

    One row per row of ``docs``: id, n_words, removed (runs of words: start,
    end), kept (remaining words joined by a space).  Earlier means a smaller
    integer id; rows without an id come last and rows that share an id leave
    each other alone.  Windows are judged on the texts as given, never across
    documents.  Null texts have no words.
    """
    blocks, total = in_blocks(docs, id_col, text_col, **layout)
    sketch = CountMin(total)
    shard_shift = np.uint64(64 - max(1, sketch.bits - 22))

    def estimated(table: pa.Table, known: dict[int, bytes]):
        """Windows that may be repeated: their documents' rows, positions, and exact groups within the block."""
        one, two, doc = _window_hashes(table, width)
        at = np.flatnonzero(sketch.repeated(one, known))
        one, two = one[at], two[at]
        order, begins = _keys(one, two)
        owner = np.minimum.reduceat(ids_of(table)[doc[at]][order], begins) if len(at) else np.zeros(0, np.int64)
        return doc, at, order, begins, one[order][begins], two[order][begins], owner

    def second_question(table: pa.Table, known: dict[int, bytes]) -> dict[int, bytes]:
        *_, one, two, owner = estimated(table, known)
        return {SECOND + shard: join_packed([pack(np.diff(one[part], prepend=np.uint64(0))), pack(two[part]),
                                             pack(owner[part])])
                for shard, part in by_shard(one >> shard_shift)}

    def cut(key, table, answers):
        known = answers_of(answers)
        doc, at, order, begins, one, _, owner = estimated(table, known)
        least = owner.copy()
        for shard, part in by_shard(one >> shard_shift):
            least[part] -= unpack(known[SECOND + shard], np.int64)
        earlier = np.empty(len(at), np.int64)
        earlier[order] = np.repeat(least, np.diff(np.r_[begins, len(order)]))
        repeated = np.zeros(len(doc), bool)
        repeated[at] = earlier < ids_of(table)[doc[at]]
        n_words, removed, kept, seen = [], [], [], 0
        for part in slices(table, "text"):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, first = word_spans(data, offsets)
            begin, _ = windows(first, width)
            covered, spans = covered_runs(begin[repeated[seen:seen + len(begin)]], width, first)
            seen += len(begin)
            left = np.r_[0, np.cumsum(~covered)][first]
            words = [data[a:b].tobytes() for a, b in zip(starts[~covered], ends[~covered])]
            kept += [b" ".join(words[a:b]) for a, b in zip(left[:-1], left[1:])]
            n_words.append(np.diff(first))
            removed.append(spans)
        return pa.table({"id": table.column("id"), "n_words": pa.array(np.concatenate(n_words)),
                         "removed": pa.chunked_array(removed), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    filled = answer(ask(blocks, lambda table, _: sketch.question(_window_hashes(table, width)[0])), CountMin.reply)
    owners = answer(ask(blocks, second_question, filled), first_owners)
    return (blocks.groupBy("block").cogroup(filled.union(owners).groupBy("block"))
            .applyInArrow(cut, "id long, n_words long, removed array<struct<start:bigint,end:bigint>>, kept string")
            .withColumnRenamed("id", id_col))


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have already, and a digest of the rest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return drop_repeated_windows(documents(spark, tables_dir)).select(
        "doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
