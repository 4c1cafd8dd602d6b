"""Exact duplicates: one document of each group of equal texts stays.

Texts count as equal when they agree after lower-casing A-Z.  Groups form on
a 128-bit content hash; then every member's bytes are compared with those of
the row that stays, so a hash collision never merges two different texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelframe.llm.arrays import documents, slices, text_bytes
from reelframe.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@F.arrow_udf(BinaryType())
def content_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z in lower case; null counts as empty."""
    out = []
    for part in slices(pa.table({"text": texts}), "text"):
        data, offsets = text_bytes(part.column("text"))
        folded = memoryview(_FOLD[data])
        out += [hashlib.sha256(folded[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.array(out, pa.binary())


def folded(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", digest=content_digest) -> DataFrame:
    """One row per row of ``docs``: id, digest, keep_id, group_size, kept.

    ``keep`` names the row that stays: the ``smallest`` or ``largest`` id.
    Null texts equal empty ones.  A row without an id joins its group by hash
    alone and stays only if no copy has an id; rows that repeat an id and
    text all count in ``group_size`` and share one verdict.  Groups of any
    size are fine: they meet as partial counts, and adaptive execution splits
    the joins of a hot group.
    """
    best = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = cut_lineage(texts.select("id", digest("text").alias("digest"))
                        .withColumn("key", F.substring("digest", 1, 16)))

    repeated = keyed.groupBy("key").agg(best("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
    members = keyed.join(repeated, "key").select("id", "key", "keep_id").distinct()
    read = texts.join(members, "id").withColumn("text", folded(F.col("text")))
    stays = read.where("id = keep_id").select("key", F.col("text").alias("kept_text")).dropDuplicates(["key"])
    other = (read.join(stays, "key").where("text != kept_text")
             .select("id", "key", F.concat(F.lit("text:"), "text").alias("other")).dropDuplicates(["id", "key"]))

    exact = keyed.join(other, ["id", "key"], "left").withColumn("other", F.coalesce("other", F.lit("")))
    groups = exact.groupBy("key", "other").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (exact.join(groups, ["key", "other"])
            .select(F.col("id").alias(id_col), "digest", "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")))


def copies_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the one with the largest id."""
    return (exact_duplicates(documents(spark, tables_dir), keep="largest")
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


COPIES_IN_DOCUMENTS_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS norm FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""
