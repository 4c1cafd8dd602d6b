"""Remove passages of bytes that an earlier document has already.

A passage is any string of 50 bytes.  Within 50 bytes stands an anchor, the
18-byte string with the smallest hash, so equal passages have equal anchors.
Anchors that may occur elsewhere (a count-min sketch over the corpus) send
the strings around them to the shard of the anchor.  A shard builds the
Burrows-Wheeler transform of its collection of strings column by column: each
round puts one more symbol before every string's suffix and updates the
common prefixes of neighbours.  Suffixes that share 50 bytes then stand side
by side, and the earliest document of each such group owns the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.arrays import (byte_codes, covered_runs, documents, gram_hashes, mixed, ragged, runs, slices,
                                  span_hashes, text_bytes)
from reelframe.llm.blocks import (NO_ID, CountMin, answer, answers_of, ask, by_shard, distinct, ids_of, in_blocks, join_packed, pack,
                                  split_packed, unpack)

PASSAGE_BYTES, ANCHOR_BYTES = 50, 18
#: Text bytes of the corpus for each shard.
SHARD_BYTES = 2 << 20
#: Marks answers of the second pass, beyond all shards of the sketch.
SECOND = 1 << 50


def _range_minimum(values: np.ndarray, after: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Smallest of ``values[after + 1 .. to]`` for each pair, from minima over powers of two."""
    power = np.frexp(to - after)[1] - 1
    table = np.empty((int(power.max(initial=0)) + 1, len(values)), values.dtype)
    table[0] = values
    for i in range(1, len(table)):
        half = 1 << (i - 1)
        np.minimum(table[i - 1, :-half], table[i - 1, half:], out=table[i, :-half])
        table[i, -half:] = table[i - 1, -half:]
    flat, row = table.ravel(), power * len(values)
    return np.minimum(flat[row + after + 1], flat[row + to - (1 << power) + 1])


def _rank(symbols: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often the symbol of each of ``rows`` stands before it, and how often each symbol stands at all."""
    wide = 256
    blocks = np.zeros((len(symbols) // wide + 1) * wide, np.uint8)
    blocks[:len(symbols)] = symbols
    blocks = blocks.reshape(-1, wide)
    cell = np.repeat(np.arange(len(blocks)) * size, wide)[:len(symbols)] + symbols
    counts = np.bincount(cell, minlength=len(blocks) * size).reshape(-1, size)
    before = np.cumsum(counts, axis=0)
    block, own = rows // wide, symbols[rows]
    near = (blocks[block] == own[:, None]) & (np.arange(wide) < (rows % wide)[:, None])
    return before[block, own] - counts[block, own] + near.sum(axis=1), before[-1]


def collection_order(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all strings ``text[start:end]`` in order, and each one's common prefix with the one before.

    Strings have fewer than 255 bytes and one byte between them.  Round n
    inserts each string's suffix of n bytes.  Its place follows from the
    Burrows-Wheeler transform so far (the symbol before each suffix, in
    order): all suffixes with a smaller first symbol, and those whose rest
    comes earlier, stand before it.  The common prefixes with its neighbours
    are one longer than those of their rests, the least of a range.
    """
    lead = np.zeros(len(text) + 1, np.uint8)  # 0 where a string ends, else the rank of the byte
    inside = ragged(starts, ends - starts)
    used, lead[inside] = np.unique(text[inside], return_inverse=True)
    lead[inside] += 1
    before = np.r_[np.uint8(0), lead[:-1]]
    before[starts] = 0
    latest, row = ends.copy(), np.arange(len(ends))
    at, common, transform = ends.copy(), np.zeros(len(ends), np.uint8), before[ends]
    place = np.zeros(len(text) + 2, np.int32)
    while len(live := np.flatnonzero(before[latest])):
        rest = row[live]
        rank, total = _rank(transform, rest, len(used) + 1)
        smaller = len(ends) + np.cumsum(total) - total - total[0]
        symbol = transform[rest]
        new = smaller[symbol] + rank
        latest[live] -= 1
        place[at] = np.arange(len(at))

        old = np.ones(len(at) + len(live), bool)
        old[new] = False
        at = _spread(at, old)
        at[new] = latest[live]
        transform = _spread(transform, old)
        transform[new] = before[latest[live]]
        prefixes = _spread(common, old)
        left, right = at[new - 1], at[np.minimum(new + 1, len(at) - 1)]
        after_left, to_right = lead[left] == symbol, (lead[right] == symbol) & (new + 1 < len(at))
        low = np.concatenate([place[left + 1][after_left], rest[to_right]])
        high = np.concatenate([rest[after_left], place[right + 1][to_right]])
        least = _range_minimum(common, low, high) + 1
        prefixes[new] = 0
        prefixes[new[after_left]] = least[:after_left.sum()]
        prefixes[new[to_right] + 1] = least[after_left.sum():]
        row[live], common = new, prefixes
    return at, common


def _spread(values: np.ndarray, to: np.ndarray) -> np.ndarray:
    out = np.empty(len(to), values.dtype)
    out[to] = values
    return out


def passage_owners(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray,
                   width: int = PASSAGE_BYTES) -> np.ndarray:
    """For each position of ``text`` where a passage starts: the smallest owner of a string that has it."""
    least = np.full(len(text) + 1, np.iinfo(np.int64).max)
    if not len(starts):
        return least
    at, common = collection_order(text, starts, ends)
    string = np.searchsorted(starts, at, "right") - 1
    whole = ends[string] - at >= width
    group = np.cumsum(common < width)[whole]
    at, string = at[whole], string[whole]
    begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    least[at] = np.repeat(np.minimum.reduceat(owner[string], begins), np.diff(np.r_[begins, len(at)]))
    return least


def answer_passages(questions: list[bytes], width: int = PASSAGE_BYTES) -> list[bytes]:
    """For each string of each question: how much smaller the owner of each of its passages is."""
    parts = [split_packed(q) for q in questions]
    lengths = np.concatenate([unpack(p[0], np.uint8) for p in parts]).astype(np.int64)
    owner = np.concatenate([unpack(p[1], np.int64) for p in parts])
    text = np.concatenate([unpack(p[2], np.uint8) for p in parts])
    starts = np.cumsum(lengths) - lengths
    # Blocks often send the same string: build the transform over distinct ones.
    _, one, number = np.unique(span_hashes(byte_codes(3)[text], starts, starts + lengths, 3),
                               return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, number, owner)
    apart = lengths[one] + 1
    own_starts = np.cumsum(apart) - apart
    joined = np.zeros(int(apart.sum()), np.uint8)
    joined[ragged(own_starts, lengths[one])] = text[ragged(starts[one], lengths[one])]
    # Only strings with a passage whose hash stands in two of them need comparing.
    n = lengths[one] - width + 1
    passages = ragged(own_starts, n)
    hashes = span_hashes(byte_codes(4)[joined], passages, passages + width, 4)
    ordered = np.sort(hashes)
    twice = np.isin(hashes, distinct(ordered[1:][ordered[1:] == ordered[:-1]]))
    found = np.zeros(len(joined), np.int64)
    found[passages] = np.repeat(least, n)
    begins, ends, of = runs(twice, np.r_[0, np.cumsum(n)])
    string = np.repeat(np.arange(len(one)), np.diff(of))
    size = ends - begins + width - 1
    at = passages[begins]
    apart = np.cumsum(size + 1) - size - 1
    compared = np.zeros(int((size + 1).sum()), np.uint8)
    compared[ragged(apart, size)] = joined[ragged(at, size)]
    shared = passage_owners(compared, apart, apart + size, least[string], width)
    found[passages[twice]] = shared[ragged(apart, ends - begins)]

    n = lengths - width + 1
    smaller = np.repeat(owner, n) - found[ragged(own_starts[number], n)]
    sizes = [int(unpack(p[0], np.uint8).astype(np.int64).sum() - (width - 1) * (int.from_bytes(p[0][:8], "little")))
             for p in parts]
    return [pack(x) for x in np.split(smaller, np.cumsum(sizes)[:-1])]


def _runs(data: np.ndarray, offsets: np.ndarray, width: int, anchor: int
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor: first byte, number of passages, row of the document, anchor's hash."""
    size, goal = len(data) - width + 1, width - anchor + 1
    if size <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    least, span = gram_hashes(byte_codes(0)[data], anchor), 1
    while span < goal:
        step = min(span, goal - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.ones(size, bool)  # where a passage ends in the document in which it starts
    across = (offsets[1:-1, None] - np.arange(1, width)).ravel()
    inside[across[(across >= 0) & (across < size)]] = False
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]] & inside
    begin = np.flatnonzero(new)
    end = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
    # Strings stay short where a text repeats itself.
    pieces = -(-(end - begin) // goal)
    place = ragged(np.zeros(len(begin), np.int64), pieces) * goal
    begin, end = np.repeat(begin, pieces) + place, np.repeat(end, pieces)
    return (begin, np.minimum(end - begin, goal), np.searchsorted(offsets, begin, "right") - 1, mixed(least[begin]))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = PASSAGE_BYTES, anchor: int = ANCHOR_BYTES, **layout) -> DataFrame:
    """Texts without the bytes that a passage of an earlier document covers.

    One row per row of ``docs``: id, n_bytes, removed (runs of bytes: start,
    end), kept (the remaining bytes, which may cut a character).  Earlier
    means a smaller integer id; rows without an id come last and rows that
    share an id leave each other alone.  Passages are judged on the texts as
    given, never across documents.  Null texts are empty.
    """
    blocks, total = in_blocks(docs, id_col, text_col, **layout)
    sketch = CountMin(total // 4)
    shards = max(1, total // SHARD_BYTES)

    def read(table: pa.Table) -> list[tuple]:
        return [(*text, *_runs(*text, width, anchor))
                for part in slices(table, "text") for text in [text_bytes(part.column("text"))]]

    def anchors(parts: list[tuple]) -> np.ndarray:
        return np.concatenate([part[-1] for part in parts])

    def strings(table: pa.Table, known: dict[int, bytes]):
        """Runs whose anchor may occur elsewhere, and the distinct strings that they span, by shard."""
        parts, ids = read(table), ids_of(table)
        hit, row, used, texts = sketch.repeated(anchors(parts), known), 0, 0, []
        chosen = []
        for data, offsets, begin, count, doc, hashes in parts:
            own = np.flatnonzero(hit[used:used + len(begin)])
            begin, count = begin[own], count[own]
            lengths = count + width - 1
            texts.append(data[ragged(begin, lengths)])
            chosen.append((begin, count, ids[doc[own] + row], (hashes[own] % np.uint64(shards)).astype(np.int64),
                           span_hashes(byte_codes(3)[data], begin, begin + lengths, 3)))
            used, row = used + len(hashes), row + len(offsets) - 1
        text, (_, count, owner, shard, same) = np.concatenate(texts), map(np.concatenate, zip(*chosen))
        _, one, number = np.unique(same, return_index=True, return_inverse=True)
        by = np.argsort(shard[one], kind="stable")
        place = np.empty_like(by)
        place[by] = np.arange(len(by))
        one, number = one[by], place[number]
        least = np.full(len(one), NO_ID)
        np.minimum.at(least, number, owner)
        return parts, chosen, text, one, number, count, least, shard[one]

    def question(table: pa.Table, known: dict[int, bytes]) -> dict[int, bytes]:
        _, _, text, one, _, count, least, shard = strings(table, known)
        lengths = count + width - 1
        starts = np.cumsum(lengths) - lengths
        return {SECOND + to: join_packed([pack(lengths[one[part]].astype(np.uint8)), pack(least[part]),
                                          pack(text[ragged(starts[one[part]], lengths[one[part]])])])
                for to, part in by_shard(shard)}

    def cut(key, table, answers):
        known = answers_of(answers)
        parts, chosen, _, one, number, count, least, shard = strings(table, known)
        smaller = np.concatenate([np.zeros(0, np.int64)] + [unpack(known[SECOND + to], np.int64)
                                                           for to, _ in by_shard(shard)])
        first_owner = np.repeat(least, count[one]) - smaller
        starts, used = np.cumsum(count[one]) - count[one], 0
        n_bytes, removed, kept = [], [], []
        for (data, offsets, *_), (begin, own, owner, _, _) in zip(parts, chosen):
            earlier = first_owner[ragged(starts[number[used:used + len(begin)]], own)] < np.repeat(owner, own)
            used += len(begin)
            covered, spans = covered_runs(ragged(begin, own)[earlier], width, offsets)
            left = np.r_[0, np.cumsum(~covered)][offsets].astype(np.int32)
            kept.append(pa.BinaryArray.from_buffers(pa.binary(), len(left) - 1, [
                None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[~covered].tobytes())]))
            n_bytes.append(np.diff(offsets))
            removed.append(spans)
        return pa.table({"id": table.column("id"), "n_bytes": pa.array(np.concatenate(n_bytes)),
                         "removed": pa.chunked_array(removed), "kept": pa.chunked_array(kept)})

    filled = answer(ask(blocks, lambda table, _: sketch.question(anchors(read(table)))), CountMin.reply)
    owners = answer(ask(blocks, question, filled), lambda questions: answer_passages(questions, width))
    return (blocks.groupBy("block").cogroup(filled.union(owners).groupBy("block"))
            .applyInArrow(cut, "id long, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have already, and a digest of the rest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return drop_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
