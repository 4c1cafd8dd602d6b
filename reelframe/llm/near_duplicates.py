"""Near duplicates: documents whose sets of word shingles overlap by a given share.

MinHash bands propose candidates.  Each bucket of a band first compares its
members with its centre, the smallest id, then members that are still in
different groups with each other, so a large group of alike documents costs
one comparison a member and no link between groups is lost.  A candidate is checked step by
step: batches of both signatures are compared until the posterior probability
that the pair is similar enough falls below a chosen miss probability; who
survives all batches is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reelframe.llm.arrays import documents, slices, span_hashes, text_bytes, windows, word_hashes, word_spans
from reelframe.session import cut_lineage

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Minimum hashes a band, and the chance that a pair at the threshold shares none.
BAND_ROWS, MISS = 7, 1e-5
#: Minimum hashes compared at a time, and how unlikely a match must be to be given up.
BATCH, GIVE_UP = 50, 1e-7

#: Members of a bucket whose pairs are listed; larger buckets are compared together with
#: those of the same centre, in blocks of about so many members and shingles.
PAIRED_MEMBERS, BLOCK_MEMBERS, BLOCK_SHINGLES = 16, 1024, 1 << 21

_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def band_count(similarity: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    return math.ceil(math.log(miss) / math.log1p(-similarity ** rows))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text; A-Z in lower case.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(_FOLD[data], offsets)
    words = word_hashes(_FOLD[data], starts, ends)
    at, doc = windows(first, width)
    hashes, cuts = span_hashes(words, at, at + width), np.searchsorted(doc, np.arange(len(first)))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a == b and first[i] < first[i + 1]:
            yield span_hashes(words, first[i:i + 1], first[i + 1:i + 2])
        else:
            own = np.sort(hashes[a:b])
            yield own[np.r_[True, own[1:] != own[:-1]][:len(own)]]


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``len(factors)`` hash functions over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (factors[:, None] * low[at:at + 2048]).min(axis=1), out=least)
    return least


def least_matches(size: int, similarity: float, give_up: float = GIVE_UP) -> np.ndarray:
    """Fewest equal minimum hashes among the first ``BATCH``, 2 ``BATCH``, ... that keep a pair in play.

    With a uniform prior, the chance that the similarity of a pair with m of
    n equal hashes reaches s is that of at most m hits in n + 1 draws at s.
    """
    needed = []
    for n in range(BATCH, size + 1, BATCH):
        chance = np.exp([math.lgamma(n + 2) - math.lgamma(k + 1) - math.lgamma(n + 2 - k)
                         + k * math.log(similarity) + (n + 1 - k) * math.log1p(-similarity) for k in range(n + 1)])
        needed.append(int(np.searchsorted(np.cumsum(chance), give_up)))
    return np.array(needed)


def stored(df: DataFrame) -> DataFrame:
    """``df`` materialised without its lineage, and executors' disks cleared of the shuffles behind it.

    Spark removes a shuffle's files once the driver's garbage collector finds
    that nothing refers to it, which in a driver with little to do may take
    longer than the whole job; so the collector is asked to run.
    """
    df = cut_lineage(df)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id over ``links`` (a, b): rows (id, component).

    Links are turned towards smaller ids by alternating stars until nothing
    changes; the number of rounds grows with the logarithm of a chain's length.
    """
    edges, before = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        large = (both.join(least, F.col("a") == F.col("of")).where("b > a")
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")))
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("of"))
        edges = stored(small.select("a", F.col("m").alias("b"))
                            .union(small.where("b != m").select("b", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    Documents are linked when their sets' intersection has at least
    ``similarity`` of their union; ``component_id`` is the smallest id
    reachable over links, and only that document is kept.  Texts without
    words are linked with nothing.  Ids are integers; a row without one is
    linked with nothing and kept, and rows that share an id count as one
    document.
    """
    bands = band_count(similarity, band_rows)
    factors = np.random.default_rng(17).integers(1, 1 << 31, bands * band_rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    percent = round(similarity * 10_000)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def identity(shingles: np.ndarray) -> tuple[int, bytes]:
        return len(shingles), np.array([shingles.sum(), (shingles * (shingles >> np.uint64(7))).sum()],
                                       np.uint64).tobytes()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for shingles in shingle_sets(part.column("text"), width):
                    least = signature(shingles, factors)
                    rows.append((*identity(shingles), least.astype(np.uint8).tobytes()))
                n, digest, least = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                     pa.array(least, pa.binary())], names=["id", "n_shingles", "digest", "signature"])

    # Equal sets are one node, named by their smallest id.
    sketches = cut_lineage(texts.mapInArrow(sketch, "id long, n_shingles long, digest binary, signature binary"))
    sets = stored(sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy("digest", "n_shingles")
                       .agg(F.min_by(F.struct("id", "signature"), "id").alias("first"))
                       .select("digest", "n_shingles", "first.*"))
    bands_of = F.expr(f"transform(sequence(0, {bands - 1}), i -> "
                      f"xxhash64(i, substring(signature, i * {band_rows} + 1, {band_rows})))")
    filled = sets.select(F.explode(bands_of).alias("band"), "id")
    shared = filled.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("members")).where("members > 1")
    buckets = stored(filled.join(shared, "band"))
    candidates = buckets.select("id").distinct()
    shingles = stored(texts.join(candidates, "id").mapInArrow(_full_sets(width), "id long, shingles binary"))
    needed = least_matches(len(factors), similarity)

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(confirm(pairs.distinct(), sets, shingles, percent, needed))

    links = confirmed(buckets.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    # What is still apart is compared member by member, so that no link between groups is lost.
    placed = stored(buckets.join(components(links), "id", "left")
                         .withColumn("component", F.coalesce("component", "id")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(split.where("low < high").select("band"), "band")
    few = placed.where(F.col("members") <= PAIRED_MEMBERS)
    left = few.select("band", F.col("id").alias("a"), F.col("component").alias("ca"))
    right = few.select("band", F.col("id").alias("b"), F.col("component").alias("cb"))
    pairs = left.join(right, "band").where("a > b AND ca != cb").select("a", "b")
    # Alike documents meet in many bands, mostly around one centre: there each travels once.
    many = (placed.where(F.col("members") > PAIRED_MEMBERS).select("centre", "id", "component").distinct()
            .join(sets.select("id", "n_shingles"), "id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES))
    many = (many.join(many.groupBy("centre").agg(blocks.alias("blocks")), "centre")
            .join(sets.select("id", "signature"), "id").join(shingles, "id"))
    links = links.union(confirmed(pairs)).union(stored(compare_in_blocks(many, percent, needed)))
    groups = components(links)

    nodes = (sets.select("digest", "n_shingles", F.col("id").alias("node"))
             .join(groups, F.col("node") == F.col("id"), "left")
             .select("digest", "n_shingles", F.coalesce("component", "node").alias("component")))
    own = F.coalesce("component", "id")
    return (sketches.drop("signature").join(nodes, ["digest", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id"),
                    (F.col("id").isNull() | (F.col("id") == own)).alias("kept")))


def in_play_after_batches(a: np.ndarray, b: np.ndarray, needed: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which of the given rows of two signature matrices stay similar enough through all batches."""
    matches = np.zeros(len(rows), np.int64)
    for batch, least in enumerate(needed):
        at = slice(batch * BATCH, (batch + 1) * BATCH)
        matches += np.count_nonzero(a[rows, at] == b[rows, at], axis=1)
        alive = matches >= least
        rows, matches = rows[alive], matches[alive]
    return rows


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1) if values else np.zeros((0, 1), np.uint8)


def compare_in_blocks(members: DataFrame, percent: int, needed: np.ndarray) -> DataFrame:
    """Links (a, b) that join different components around a centre, confirmed on full sets.

    ``members`` has centre, its number of blocks, id, component, signature and
    shingles.  Members are dealt into blocks; each task compares two blocks.
    Components that a link joins count as one from then on, so a task gives
    fewer links than it has members.
    """
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("centre", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "id", "component", "signature", "shingles"))

    def compare(key, table):
        low, high = key[1].as_py(), key[2].as_py()
        own, ids = table.column("own").to_numpy(), table.column("id").to_numpy()
        component = table.column("component").to_numpy().copy()
        signatures = _signatures(table.column("signature"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes, found = np.array([len(x) for x in sets]), []
        right = np.flatnonzero(own == high)
        for i in np.flatnonzero(own == low):
            against = right[(component[right] != component[i]) & ((ids[right] < ids[i]) | (low != high))]
            least, most = np.minimum(sizes[against], sizes[i]), np.maximum(sizes[against], sizes[i])
            against = against[10_000 * least >= percent * most]
            kept = in_play_after_batches(np.broadcast_to(signatures[i], signatures.shape), signatures, needed, against)
            if len(kept):
                values = np.concatenate([sets[k] for k in kept])
                hit = sets[i][np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)] == values
                shared = np.add.reduceat(hit, np.cumsum(sizes[kept]) - sizes[kept], dtype=np.int64)
                kept = kept[10_000 * shared >= percent * (sizes[i] + sizes[kept] - shared)]
                joined, one = np.unique(component[kept], return_index=True)
                component[np.isin(component, joined)] = component[i]
                found.append(np.stack([np.full(len(one), ids[i]), ids[kept[one]]]))
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("centre", "low", "high").applyInArrow(compare, "a long, b long")


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [x.tobytes() for x in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    return full


def confirm(pairs: DataFrame, sets: DataFrame, shingles: DataFrame, percent: int, needed: np.ndarray) -> DataFrame:
    """The ``pairs`` (a, b) that are similar enough, by signature batches and then on full sets."""
    @F.arrow_udf(BooleanType())
    def in_play(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = _signatures(left), _signatures(right)
        alive = in_play_after_batches(a, b, needed, np.arange(len(a)))
        found = np.zeros(len(a), bool)
        found[alive] = True
        return pa.array(found)

    @F.arrow_udf(BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right):
            a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            found.append(10_000 * shared >= percent * (len(both) - shared))
        return pa.array(found, pa.bool_())

    signatures = sets.select("id", "signature")
    survivors = (pairs.join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
                 .where(in_play("left", "right")).select("a", "b"))
    return (survivors.join(shingles.toDF("a", "left"), "a").join(shingles.toDF("b", "right"), "b")
            .where(similar("left", "right")).select("a", "b"))


def near_duplicates_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), width=3, similarity=0.85)
