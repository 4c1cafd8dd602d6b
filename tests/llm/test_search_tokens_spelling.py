"""Ranked search, token counts and spelling variants against plain Python (all texts made up for the tests)."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelframe.llm import lexical_search
from reelframe.llm.lexical_search import search
from reelframe.llm.spelling import near_pairs, spelling_variants
from reelframe.llm.token_counts import BytePairTokenizer, token_count

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, size=10):
    """All documents scored one by one."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in queries:
        asked[item].update(terms(text))
    for item, own in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t]), i is None, i))
        yield from ((item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:size], 1))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 400])))) for i in range(400)]
    return [*rows, (400, rows[3][1]), (401, rows[3][1].upper()), (401, rows[4][1]), (402, None), (403, ""), (404, "?! \n"),
            (405, "w7 " * 30_000)]


@pytest.mark.parametrize("stride, documents", [(4096, 1 << 16), (16, 60)])
def test_search_equals_scoring_every_document(spark, texts, monkeypatch, stride, documents):
    monkeypatch.setattr(lexical_search, "STRIDE", stride)
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", documents)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 40)
    queries = [(1, "w0 w1 w2 w250"), (2, "W7 w7 été"), (3, None), (4, "unknown"), (5, texts[5][1]), (6, "w9"), (6, "w11")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts], "doc_id long, text string, terms string, id long").repartition(3)
    got = search(docs, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(ranked(texts, queries))


def test_search_of_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(docs.limit(0), queries).collect() == []
    assert search(docs, queries.limit(0)).collect() == []


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, tokenizer_path):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = [*"aab'stremdvl  \n\t\r1239!?.éßЖ日🙂\u0085 ", "<|endoftext|>", "'re", "'s", " the", "<|endof"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", " ", "a" * 5000, "'", "x<|endof", "text|>", "<|endoftext|><|endoftext|>", "Zq" * 3000 + " end"]
    library = Tokenizer.from_file(tokenizer_path)
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_count("text", BytePairTokenizer(tokenizer_path)).alias("n"))
           .collect()}
    assert got.pop(-1) == 0
    assert [got[i] for i in range(len(texts))] == want
    assert docs.limit(0).select(token_count("text", BytePairTokenizer(tokenizer_path))).collect() == []


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len, reverse=True)
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(2)
    words = Counter()
    for _ in range(1200):
        words["".join(rng.choices("aabcé🙂", k=rng.randint(1, 6)))] += rng.choice([1, 1, 2, 5, 30])
    want = {}
    forms = {}
    for word, n in words.items():
        around = [w for w in words if near(word, w)]
        best = min(around, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best is not None and words[best] >= 2 * n else None
        want[word] = (n, len(around), forms[word], words[best] if forms[word] else None)
    for word, row in want.items():
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = (*row, root)
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, best string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table).collect()}
    assert got == want
    assert spelling_variants(table.limit(0)).collect() == []


def test_each_near_pair_is_met_once():
    words = ["abbbc", "abbc", "abbcc", "xbbc", "abbx", "bbc", "abb"]
    entries = [(w, len(w) - k, front) for w in words for k in (0, 1) for front in (True, False)]
    left, right = near_pairs([e[0] for e in entries], np.array([e[1] for e in entries]), np.array([e[2] for e in entries]))
    got = sorted(tuple(sorted((entries[a][0], entries[b][0]))) for a, b in zip(left, right))
    assert got == sorted((a, b) for a in words for b in words if a < b and near(a, b))
