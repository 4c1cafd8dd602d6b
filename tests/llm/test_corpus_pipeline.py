"""Each stage of the corpus pipeline on small, odd tables (all texts made up for the tests)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelframe.llm.arrays import first_words, word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, of string"
EDGE = "\n  first  line\r\n\tsecond line of it\n"


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows and texts, nulls, a very long text, and columns named like others in use."""
    rng = np.random.default_rng(8)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lnrst"]
    texts = [" ".join(rng.choice(words, n)) + f"\nmenu of {i % 3}" for i, n in enumerate([40] * 60 + [60_000])]
    near = texts[5].split(" ")
    near[3] = "changed"
    texts += [texts[5], " ".join(near), None, "", " \n", "1234 !", EDGE * 9]
    rows = [(i, t, "aa", None if i % 7 == 0 else f"s{i % 3}", 1, "c", "o") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (3, 1, 0), (4, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(rows):
    return {r.doc_id: r for r in rows}


def test_language_stage_drops_texts_without_letters(spark, docs, tables):
    kept = by_id(corpus_pipeline.keep_known_languages(spark, docs, tables).collect())
    assert set(range(63)) <= set(kept) and not {63, 64, 65, 66} & set(kept)
    assert kept[60].text == docs.where("doc_id = 60").first().text


def test_boilerplate_stage_cuts_the_menu(spark, docs, tables):
    cut = by_id(corpus_pipeline.drop_boilerplate(spark, docs, tables).collect())
    assert len(cut) == docs.count() and "menu" not in cut[1].text and cut[1].n_chars == len(cut[1].text)
    assert cut[63].text is None and cut[64].text == "" and cut[1].copy == "c"


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs, tables):
    kept = by_id(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables).collect())
    assert set(kept) == set(range(docs.count())) - {61, 62}


def test_mix_stage_repeats_and_cuts_texts(spark, docs, tables):
    before, counts = by_id(docs.collect()), {r.doc_id: r.n for r in docs.select("doc_id", word_count("text").alias("n")).collect()}
    mixed = corpus_pipeline.mix(spark, docs, tables)
    assert mixed.columns == docs.columns
    rows = mixed.withColumn("n", word_count("text")).collect()
    assert all((before[r.doc_id].text or "").startswith(r.text or "") and (r.copy, r.of) == ("c", "o") for r in rows)
    assert abs(sum(r.n for r in rows) - 1.5 * sum(counts.values())) <= 4
    assert any(r.n < counts[r.doc_id] for r in rows) and len({r.doc_id for r in rows}) < len(rows)


def test_first_words_leave_the_text_as_it_stands(spark):
    rows = spark.createDataFrame([(EDGE, n) for n in (0, 1, 2, 6, 9)] + [(None, 2), ("", 1), ("  ", 1), ("é x", None)],
                                 "text string, n int")
    got = [r[0] for r in rows.coalesce(1).select(first_words("text", "n")).collect()]
    assert got == ["", "\n  first", "\n  first  line", EDGE[:-1], EDGE[:-1], "", "", "", ""]


def test_all_stages_in_turn(spark, docs, tables, tmp_path):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.agg(F.max("offset")).first()[0] < 2048 and packed.where("doc_id = 61").isEmpty()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
