"""Corpus operators against plain Python on small, odd tables (all texts made up for the tests)."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelframe.llm.arrays import text_bytes, word_spans
from reelframe.llm.boilerplate import drop_boilerplate_lines
from reelframe.llm.exact_duplicates import exact_duplicates
from reelframe.llm.fingerprints import fingerprint, hashes, likeness, positions, winnow, words_of
from reelframe.llm.language import language_of, train, train_on
from reelframe.llm.licenses import read_expression, scan_licenses
from reelframe.llm.mixing import mix_sources
from reelframe.llm.near_duplicates import near_duplicates
from reelframe.llm.packing import WordTokens, pack, packing_patterns, token_pieces
from reelframe.llm.repeated_passages import collection_order, drop_repeated_passages
from reelframe.llm.repeated_windows import drop_repeated_windows

WORDS = "ba be bi bo bu da de di do du fa fe fi fo fu ga ge gi go gu".split()
SCHEMA = "doc_id long, text string, source string, n long, id long, component string"


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    prose = [" ".join(rng.choice(WORDS, n)) for n in (40, 40, 60, 400, 3000, 12, 13, 14, 2, 1)]
    shared = " ".join(rng.choice(WORDS, 30))
    near = prose[3].split()
    near[7] = "changed"
    return [*prose, prose[0], prose[0].upper(), " ".join(near), f"{prose[5]} {shared}", f"{shared}\n{prose[6]}",
            "ba " * 90, "ba " * 70, "été 日本語", "", None, None, " \n\t"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, a missing id, and extra columns named like the operators' own."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, -i, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, rows[0][1], "s1", 0, 0, "x")], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> list[tuple[int | None, str]]:
    return sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is None, r[0]))


def without_repeats(rows, units, width):
    seen, kept = set(), {}
    for i, text in rows:
        own = units(text)
        grams = [tuple(own[k:k + width]) for k in range(len(own) - width + 1)]
        covered = {k + j for k, g in enumerate(grams) if g in seen for j in range(width)}
        kept[i] = [u for k, u in enumerate(own) if k not in covered]
        seen.update(grams)
    return kept


def test_repeated_windows_equal_brute_force(docs, empty):
    want = without_repeats(texts_of(docs), lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 13)
    got = {r.doc_id: r for r in drop_repeated_windows(docs, block_bytes=4000).collect()}
    assert {i: r.kept for i, r in got.items()} == {i: " ".join(words) for i, words in want.items()}
    assert drop_repeated_windows(empty).collect() == []


def test_repeated_passages_equal_brute_force(docs, empty):
    want = without_repeats(texts_of(docs), lambda t: t.encode(), 50)
    got = {r.doc_id: r for r in drop_repeated_passages(docs, block_bytes=4000).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == {i: bytes(b) for i, b in want.items()}
    assert drop_repeated_passages(empty).collect() == []


def test_collection_order_sorts_all_suffixes():
    strings = [b"banana", b"ana", b"banana", b"n"]
    lengths = np.array([len(s) for s in strings])
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    at, common = collection_order(text, starts, starts + lengths)
    suffixes = [text[a:].tobytes().split(b"\0")[0] for a in at]
    assert suffixes == sorted(s[i:] for s in strings for i in range(len(s) + 1))
    assert common.tolist()[1:] == [len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])]


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = {}
    for i, text in texts_of(docs.where("doc_id IS NOT NULL")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(docs, width=3, similarity=0.85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items() if i is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert got[None].component_id is None and got[None].kept
    assert near_duplicates(empty).collect() == []


def test_exact_duplicates_survive_hash_collisions(docs, empty):
    rows = [(i, t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
            for i, t in texts_of(docs) if i is not None]
    want = {i: (min(j for j, u in rows if u == t), sum(u == t for _, u in rows)) for i, t in rows}
    known = docs.where("doc_id IS NOT NULL")
    for digest in ({}, {"digest": lambda c: F.lit("all alike").cast("binary")}):
        got = exact_duplicates(known, **digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert exact_duplicates(empty).collect() == []


def test_boilerplate_is_judged_by_site(spark, empty):
    rows = [(i, f"menu\n\nown line {i}", "a" if i < 8 else None, i, i, "x") for i in range(12)]
    docs = spark.createDataFrame([*rows, (99, None, "a", 0, 0, "x")], SCHEMA)
    got = {r.doc_id: r for r in drop_boilerplate_lines(docs, ratio=0.55).collect()}
    assert got[0].text == "\nown line 0" and got[0].n_lines_dropped == 1
    assert got[9].text == "menu\n\nown line 9"  # four pages are too few to judge
    assert got[99].text is None and got[0].component == "x"
    assert drop_boilerplate_lines(empty).collect() == []


@pytest.mark.parametrize("edit", [lambda text, i: text, lambda text, i: text.replace("line 3", f"line {i} edited")],
                         ids=["exact", "near"])
def test_copied_pages_keep_their_text(spark, edit):
    content = "\n".join(f"made up line {k} of a long page" for k in range(12))
    copies = [edit(content, i) + "\nmenu" for i in range(60)]
    pages = [f"the own words of page number {i}\nmenu" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a", i, i, "x") for i, t in enumerate(copies + pages)], SCHEMA)
    cut = drop_boilerplate_lines(docs).cache()
    got = {r.doc_id: r.text for r in cut.collect()}
    assert all(content.split("\n")[0] in got[i] and content.split("\n")[-1] in got[i] for i in range(60))
    assert [got[60 + i] for i in range(60)] == [t.split("\n")[0] for t in pages]
    kept = [r.doc_id for r in near_duplicates(cut.where("doc_id < 60")).where("kept").collect()]
    assert kept == [0]


def test_notice_on_more_than_a_hundredth_of_the_pages_is_cut(spark):
    rows = [(i, f"own words of page {i}\n" + ("notice" if i < 9 else "rare" if i < 13 else f"end {i}"),
             "a", i, i, "x") for i in range(600)]
    got = {r.doc_id: r.n_lines_dropped for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, n in got.items() if n} == set(range(9))


def test_mix_reaches_targets_and_repeats(spark, empty):
    docs = spark.createDataFrame([(i, "", ["a", "b", None][i % 3], i % 7 * 10, i, "x") for i in range(300)], SCHEMA)
    mix = [mix_sources(docs, F.col("n"), rows_per_cell=20).collect() for _ in range(2)]
    assert sorted(mix[0], key=str) == sorted(mix[1], key=str)
    for source in ("a", "b", None):
        own = [r for r in mix[0] if r.source == source]
        assert abs(sum(r.epochs * r["size"] + r.part for r in own) - own[0].target) <= 1
        assert all(r.epochs * r["size"] + r.part <= 2 * r["size"] for r in own)
    assert mix_sources(empty, F.col("n")).collect() == []


def test_packing_is_gapless_and_round_trips(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, known = Tokenizer.from_file(path), docs.where("doc_id IS NOT NULL")
    pieces = token_pieces(known, path, capacity=64).cache()
    packed = pack(pieces, capacity=64, rows_per_cell=10).collect()
    ids = {}
    for r in sorted(packed, key=lambda r: (r.id, r.start)):
        ids.setdefault(r.id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts_of(known)}
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))
    assert token_pieces(empty, path).collect() == []


def test_words_are_encoded_together():
    """Made-up words with special strings, joining marks and other white space, in one call of the tokenizer."""
    words = ["don't", "x<|endoftext|>y", "e\u0301te\u0301", "a\u00a0b", "\u0301", "\u3000", "1234,", "\U0001f642!", "The"]
    known = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    want, calls = [known.tokenizer.encode(w, add_special_tokens=False).ids for w in words], []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return library.encode(text, **options)

    library, known.tokenizer = known.tokenizer, Counted()
    data, offsets = text_bytes(pa.array([" ".join(words)]))
    starts, ends, _ = word_spans(data, offsets)
    ids, before = known.tokens(known.number(data, starts, ends))
    assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == want
    assert len(calls) == 1


def test_patterns_hold_the_histogram():
    histogram = {5: 7, 3: 10, 2: 1, 8: 2}
    held = {}
    for many, lengths in packing_patterns(histogram, 8):
        assert sum(lengths) <= 8
        for n in lengths:
            held[n] = held.get(n, 0) + many
    assert held == histogram


def test_licences(spark, empty):
    docs = spark.createDataFrame([
        (1, "Under the GNU General-Public LICENSE, or CC BY.", "", 0, 0, ""), (2, None, "", 0, 0, ""),
        (3, "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\nrest", "", 0, 0, ""),
        (4, "gnu general public", "", 0, 0, ""), (5, "license mit license", "", 0, 0, "")], SCHEMA).coalesce(1)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert got[1].notice_labels == ["cc-by", "gpl"] and [p.word for p in got[1].places] == [2, 7]
    assert got[3].labels == ["bsd", "gpl", "mit"] and got[3].permissive and got[3].score == 1.0
    assert got[2].n_words == 0 and got[4].places == [] and got[5].places[0].word == 1
    assert read_expression("GPL-3.0 WITH exception OR (MIT") == (frozenset({"gpl", "mit"}), True)
    assert read_expression("AND") is None
    assert scan_licenses(empty).collect() == []


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    make = {"aa": "thing that wha the and".split(), "bb": "schl und ein der zung".split()}
    rows = [(" ".join(rng.choice(words, 30)), name) for name, words in make.items() for _ in range(80)]
    network = train(*zip(*rows[::2]))
    docs = spark.createDataFrame([*rows[1::2], (None, "und"), ("", "und"), ("12 !", "und")], "text string, lang string")
    got = docs.select("lang", language_of(docs["text"], network).alias("found")).collect()
    assert all(r.found.language == r.lang and 0 <= r.found.score <= 1 for r in got)


def test_winnowing_keeps_a_hash_of_every_shared_passage(docs):
    rows = docs.select("text", fingerprint(F.col("text")).alias("h")).collect()
    words = [(r.text or "").split() for r in rows]
    for a, x in zip(words, rows):
        for b, y in zip(words, rows):
            grams = {tuple(b[k:k + 10]) for k in range(len(b) - 9)}
            if any(tuple(a[k:k + 10]) in grams for k in range(len(a) - 9)):
                assert set(x.h) & set(y.h)
    same = docs.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("text"))).alias("x")).collect()
    assert {r.x for r in same} == {1.0}


def test_winnowing_equals_plain_python(spark):
    """Of every eight hashes in a row, the smallest is kept, the rightmost if several are equal."""
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(WORDS[:3], n)) for n in (90, 200)]
    every = winnow(words_of(F.col("text")), few=10 ** 9)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        hashes(every).alias("h"), F.transform(every, lambda v: F.shiftright(v, 32)).alias("all"),
        positions(winnow(words_of(F.col("text")))).alias("kept")).collect()
    for r in rows:
        want = {max(range(i, i + 8), key=lambda k: (-r["all"][k], k)) for i in range(len(r["all"]) - 7)}
        assert set(r.kept) == want and len(r.kept) == len(want)


@pytest.mark.parametrize("text", ["five words are not many", "eight", "one two three four five six seven eight nine",
                                  "日本語の文章には空白がありません" * 30, "w " * 19, "a few words " * 7])
def test_texts_stay_alike_when_a_third_changes(spark, text):
    cut = len(text) - len(text) // 3
    pair = spark.createDataFrame([(text, text[:cut] + "q" * (len(text) // 3))], "a string, b string")
    assert pair.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0] > 0


def test_blank_lines_with_carriage_returns_stay(spark):
    rows = [(i, f"own words of page {i}\r\n\r\nmore of them {i}\r\nmenu \r\n", "a", i, i, "x") for i in range(40)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"own words of page {i}\r\n\r\nmore of them {i}\r\n" for i in range(40)}


def test_small_sites_lose_their_menu_too(spark):
    rows = [(i, f"menu\nown words of page {i}", f"site {i // 3}", i, i, "x") for i in range(9)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"own words of page {i}" for i in range(9)}


def test_only_tags_with_known_identifiers_name_licences(spark):
    texts = {"The SPDX license identifier of this file is given below.": [], "SPDX-License-Identifier: MIT and see LICENSE": ["mit"],
             "SPDX-License-Identifier: mitigated": [], "SPDX-License-Identifier : GPL-2.0+ WITH Bison-exception-2.2": ["gpl"],
             "SPDX-License-Identifier: CC-BY-SA-4.0 OR Apache-2.0.": ["apache", "cc-by"]}
    docs = spark.createDataFrame([(i, t, "", 0, 0, "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_notices_equal_plain_python(docs, spark):
    rng = np.random.default_rng(6)
    words = ["gnu", "GENERAL", "public", "license", "apache", "cc", "by", "mit", "é"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", "1"], p=[.6, .2, .1, .1]) for _ in range(300)) for _ in range(40)]
    phrases = ["gnu general public license", "apache license", "cc by", "mit license"]
    rows = scan_licenses(spark.createDataFrame([(i, t, "", 0, 0, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    for r in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        want = {(p, k) for p in phrases for k in range(len(own)) if own[k:k + len(p.split())] == p.split()}
        assert r.n_words == len(own) and {(p.phrase, p.word) for p in r.places if p.phrase in phrases} == want


def test_training_without_labels_or_with_one_language(spark, empty):
    one = spark.createDataFrame([(1, "some text", "aa")], "doc_id long, text string, lang string")
    for labelled, want in ((one.limit(0), "und"), (one, "aa")):
        assert one.select(language_of(F.col("text"), train_on(labelled))["language"]).first()[0] == want
