"""Ranked lexical search: the best documents for each query by weighted term matches.

Documents are indexed in segments: for each term that some query asks for,
the documents that hold it, in order.  A query sums the scores of its short
lists at once into accumulators.  These then count as one more list with a
bound among the long ones, and documents are visited in order: lists whose
bounds together cannot reach the best scores so far name no candidates, they
are only looked up for candidates of the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.arrays import documents, slices, text_bytes, word_hashes, word_spans
from reelframe.llm.blocks import NO_ID, ids_of, pack, unpack
from reelframe.session import cut_lineage
from reelframe.sources.tables import table_path

BEST = 10
#: Text bytes and documents of one segment of the index.
SEGMENT_BYTES, SEGMENT_DOCUMENTS = 32 << 20, 1 << 16
#: Terms of the queries that are answered in one pass over the index.
TERMS_PER_PASS = 1_000_000
#: Lists are short while together they have at most this share of a segment's documents.
SHORT_SHARE = 0.25
#: Documents visited at a time.
STRIDE = 4096
#: Share of a score that depends on a document's length, in hundredths.
LENGTH_SHARE = 90

# Digits, letters in lower case, and all beyond ASCII make terms.
_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_OUTSIDE = ~np.isin(_FOLD, [*range(48, 58), *range(97, 123), *range(128, 256)])

SEGMENT = ("terms array<int>, holders array<int>, n_documents long, n_terms long, "
           "ids binary, lengths binary, places binary, frequencies binary")


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts, and the number of each text's first one (n + 1)."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets, _OUTSIDE)
    return word_hashes(_FOLD[data], starts, ends), first


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct terms of each query as (id, term), a term as its hash."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = text_terms(part.column("text"))
                ids = part.column("id").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(first))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], names=["id", "term"])

    return queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        terms, "id long, term long").distinct()


def index_segments(docs: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Documents in segments, each with the lists of the ``wanted`` terms (sorted hashes).

    ``terms`` numbers the terms that occur, ``holders`` the documents that hold each.
    """
    def segment(parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        base = np.cumsum([0, *(len(p[0]) for p in parts)])
        term = np.concatenate([p[2] for p in parts])
        place = np.concatenate([p[3] + b for p, b in zip(parts, base)])
        order = np.argsort(term, kind="stable")  # places are in order already
        term, place = term[order], place[order]
        frequency = np.concatenate([p[4] for p in parts])[order]
        terms, holders = np.unique(term, return_counts=True)
        columns = [pa.array([terms.astype(np.int32)], pa.list_(pa.int32())),
                   pa.array([holders.astype(np.int32)], pa.list_(pa.int32())),
                   pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
        columns += [pa.array([pack(x)], pa.binary()) for x in (
            ids, lengths, place.astype(np.uint32), frequency.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(columns, names=[
            "terms", "holders", "n_documents", "n_terms", "ids", "lengths", "places", "frequencies"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_bytes, n_docs = [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = text_terms(part.column("text"))
                found = np.searchsorted(wanted, hashes)
                hit = np.flatnonzero(np.r_[wanted, 0][found] == hashes) if len(wanted) else found[:0]
                hit = hit[found[hit] < len(wanted)]
                doc = np.repeat(np.arange(part.num_rows), np.diff(first))[hit]
                pair, frequency = np.unique(found[hit] * part.num_rows + doc, return_counts=True)
                parts.append((ids_of(pa.table({"id": part.column("id")})), np.diff(first), pair // part.num_rows,
                              pair % part.num_rows, frequency))
                n_bytes, n_docs = n_bytes + part.column("text").nbytes, n_docs + part.num_rows
                if n_bytes >= SEGMENT_BYTES or n_docs >= SEGMENT_DOCUMENTS:
                    yield segment(parts)
                    parts, n_bytes, n_docs = [], 0, 0
        if parts:
            yield segment(parts)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        build, SEGMENT)


class Segment:
    """The lists of one segment with the score that each term adds to each document."""

    def __init__(self, row: dict, weights: np.ndarray, n_documents: int, n_terms: int):
        self.ids, lengths = unpack(row["ids"], np.int64), unpack(row["lengths"], np.int64)
        self.terms, holders = np.array(row["terms"], np.int64), np.array(row["holders"], np.int64)
        self.places = unpack(row["places"], np.uint32).astype(np.int64)
        frequency = unpack(row["frequencies"], np.uint32).astype(np.int64)
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_documents // max(n_terms, 1)
        self.scores = np.repeat(weights[self.terms], holders) * (
            1_000_000_000 * frequency // (1000 * frequency + 8 * norm[self.places]))
        self.first = np.r_[0, np.cumsum(holders)]

    def lists(self, terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Documents and scores for those of ``terms`` (sorted) that occur here."""
        at = np.searchsorted(self.terms, terms)
        at = at[np.r_[self.terms, -1][at] == terms]
        return [(self.places[a:b], self.scores[a:b]) for a, b in zip(self.first[at], self.first[at + 1])]


def best_documents(segment: Segment, terms: np.ndarray, best: tuple[np.ndarray, np.ndarray],
                   size: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores, ids; at most ``size``) with the documents of a segment that score as much."""
    lists = sorted(segment.lists(terms), key=lambda x: len(x[0]))
    lengths = np.cumsum([len(places) for places, _ in lists])
    n_short = int(np.searchsorted(lengths, SHORT_SHARE * len(segment.ids), "right"))
    if n_short > 1:  # term at a time
        total = np.zeros(len(segment.ids), np.int64)
        for places, scores in lists[:n_short]:
            total[places] += scores
        held = np.flatnonzero(total)
        lists = [(held, total[held]), *lists[n_short:]]
    lists = [(places, scores, int(scores.max())) for places, scores in lists if len(places)]
    lists.sort(key=lambda x: x[2])
    reach = np.cumsum([bound for *_, bound in lists])  # of each list and those with lower bounds
    for low in range(0, len(segment.ids) if lists else 0, STRIDE):  # document at a time
        floor = int(best[0][-1]) if len(best[0]) == size else 1
        needed = int(np.searchsorted(reach, floor))  # the lists before it can't reach the floor alone
        if needed == len(lists):
            break
        total = np.zeros(STRIDE, np.int64)
        for places, scores, _ in lists[needed:]:
            a, b = np.searchsorted(places, (low, low + STRIDE))
            total[places[a:b] - low] += scores[a:b]
        rest = int(reach[needed - 1]) if needed else 0
        alive = np.flatnonzero((total > 0) & (total + rest >= floor))
        for k in range(needed - 1, -1, -1):
            if not len(alive):
                break
            places, scores, bound = lists[k]
            at = np.searchsorted(places, alive + low)
            found = np.append(places, -1)[at] == alive + low
            total[alive[found]] += scores[at[found]]
            rest -= bound
            alive = alive[total[alive] + rest >= floor]
        if len(alive):
            scores, ids = np.r_[best[0], total[alive]], np.r_[best[1], segment.ids[alive + low]]
            order = np.lexsort((ids, -scores))[:size]
            best = scores[order], ids[order]
    return best


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", size: int = BEST) -> DataFrame:
    """The ``size`` highest-scoring documents of each query: query id, rank, document id, score.

    A term is a run of letters, digits and characters beyond ASCII; only A-Z
    are lower-cased.  Rare terms weigh more, repeats count less and less, and
    long documents need more of them.  Equal scores are ranked by ascending
    id, a missing id last; documents that share no term with the query are
    left out.  Null texts have no terms.  Rows that share a query's id are one
    query; rows that share a document's id are documents of their own.

    Any number of queries is answered: they are dealt into passes with a
    bounded number of terms each, and only one pass's terms are sent to tasks.
    """
    asked = cut_lineage(query_terms(queries, query_col, query_text_col))
    passes = max(1, math.ceil(asked.count() / TERMS_PER_PASS))
    found = None
    for number in range(passes):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        part = _search_pass(docs, own, id_col, text_col, size)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score"))


def _search_pass(docs: DataFrame, asked: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    rows = asked.toArrow()
    terms, number = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
    queries, query = np.unique(ids_of(rows), return_inverse=True)
    order = np.lexsort((number, query))
    wanted = np.split(number[order], np.flatnonzero(np.diff(query[order])) + 1) if len(order) else []

    segments = cut_lineage(index_segments(docs, terms, id_col, text_col))
    n_documents, n_terms = (int(x or 0) for x in segments.agg(F.sum("n_documents"), F.sum("n_terms")).first())
    holders = (segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("x"))
               .groupBy("x.terms").agg(F.sum("x.holders").alias("n")).toArrow())
    held = np.zeros(len(terms), np.int64)
    held[holders.column("terms").to_numpy()] = holders.column("n").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row, weights, n_documents, n_terms)
                best = [best_documents(segment, own, b, size) for own, b in zip(wanted, best)]
        if best:
            ids = np.concatenate([b[1] for b in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries, [len(b[0]) for b in best])), pa.array(ids, mask=ids == NO_ID),
                 pa.array(np.concatenate([b[0] for b in best]))], names=["query", "id", "score"])

    return segments.mapInArrow(answer, "query long, id long, score long")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return search(documents(spark, tables_dir), items)
