"""From raw documents to packed training sequences.

    python -c "import corpus_pipeline; ..."   # or run(spark, tables_dir)

Each stage takes the documents that the one before kept, stored as Parquet in
the session's shared folder, and returns the same columns; the last returns
the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.arrays import documents, first_words, word_count
from reelframe.llm.boilerplate import drop_boilerplate_lines
from reelframe.llm.language import UNDETERMINED, language_of, train_on
from reelframe.llm.mixing import mix_sources, with_quality
from reelframe.llm.near_duplicates import near_duplicates
from reelframe.llm.packing import pack_documents
from reelframe.session import job_folder

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear."""
    network = train_on(docs)
    found = docs.withColumn("language of text", language_of(docs["text"], network))
    known = F.col("language of text.language") != UNDETERMINED
    return found.where(known & (F.col("language of text.score") >= LEAST_CERTAINTY)).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents of one source share."""
    cut = drop_boilerplate_lines(docs).drop("n_lines_dropped")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that each source has its share of the words.

    A document taken in part is cut after that many words, and otherwise as it was.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    taken = (mix_sources(with_quality(sizes, sf_dir), F.col("size"), F.col("quality weight"))
             .where("epochs > 0 OR part > 0")
             .select(F.struct("doc_id", "epochs", "part", "size").alias("taken words")))
    part, epochs = F.col("taken words.part"), F.col("taken words.epochs")
    copies = F.sequence(F.lit(1), epochs + F.when(part > 0, 1).otherwise(0))
    whole = (F.col("copy of text") <= epochs) | (part == F.col("taken words.size"))
    text = F.when(whole, F.col("text")).otherwise(first_words(F.when(~whole, F.col("text")), part))
    return (docs.join(taken, docs["doc_id"] == taken["taken words.doc_id"])
            .withColumn("copy of text", F.explode(copies))
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    folder, docs = job_folder(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
