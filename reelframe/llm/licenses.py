"""Find licence notices in texts, and judge licence expressions.

One Aho-Corasick automaton finds notice phrases and identifier tags over the
words of all texts at once.  The expression after a tag (``MIT OR
(GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)``) is read with
the shunting-yard algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.arrays import documents, slices, text_bytes, word_spans

#: Notice phrases, word by word in lower case, and the licence family each names.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that name a family by its wording.
WORDINGS = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
#: The tag that precedes a colon and a licence expression.
TAG = "spdx license identifier"
#: Families of identifiers.  An identifier is a family with versions and variants added.
FAMILIES = ("agpl", "lgpl", "gpl", "apache", "cc-by", "cc0", "mit", "mpl", "bsd", "isc")
#: Families that ask for no more than a notice.
PERMISSIVE = frozenset({"apache", "cc-by", "cc0", "mit", "bsd", "isc"})
#: Confidence in a family named by a tag, a notice, or typical wording.
TAG_SCORE, NOTICE_SCORE, WORDING_SCORE = 1.0, 0.9, 0.6

# Digits, letters in lower case, and all beyond ASCII make words.
_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_OUTSIDE = ~np.isin(_FOLD, [*range(48, 58), *range(97, 123), *range(128, 256)])
_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")
_IDENTIFIER = re.compile(
    rf"({'|'.join(FAMILIES)})(?:-(?:v?\d[\d.]*|only|or-later|clause|clear|patent|sa|nc|nd))*\+?")
_EXCEPTION = re.compile(r"[a-z0-9.-]*exception[a-z0-9.-]*")


def family(identifier: str) -> str | None:
    """The family that a licence identifier belongs to; None for any other word."""
    known = _IDENTIFIER.fullmatch(identifier.lower())
    return known and known[1]


def read_expression(text: str) -> tuple[frozenset[str], bool] | None:
    """Families that a licence expression names, and whether permissive terms suffice.

    ``WITH`` binds closest and adds an exception, which changes no family;
    then ``AND`` (both sides' terms hold), then ``OR`` (either side will do).
    Reading stops where the expression does, so at the first word that is no
    known identifier; None if there is none.
    """
    values: list[tuple[frozenset[str], bool]] = []
    operators: list[str] = []

    def reduce() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (left[1] and right[1]) if operator == "and" else left[1] or right[1]))

    operand = True  # what comes next
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand and word == "(":
            operators.append(word)
        elif operand and operators and operators[-1] == "with" and _EXCEPTION.fullmatch(word.rstrip(".,;")):
            values.append((frozenset(), True))
            operand = False
        elif operand and (name := family(word.rstrip(".,;"))) and operators[-1:] != ["with"]:
            values.append((frozenset({name}), name in PERMISSIVE))
            operand = False
        elif not operand and word == ")" and "(" in operators:
            while operators[-1] != "(":
                reduce()
            operators.pop()
        elif not operand and word in _BINDING:
            while operators and _BINDING.get(operators[-1], 0) >= _BINDING[word]:
                reduce()
            operators.append(word)
            operand = True
        else:
            break
    if operand and operators and operators[-1] != "(":
        operators.pop()  # an operator that nothing follows
    while operators and len(values) > 1:
        operators.pop() if operators[-1] == "(" else reduce()
    return values[0] if values else None


@lru_cache(1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *WORDINGS, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(part: pa.RecordBatch) -> tuple[np.ndarray, list[tuple[int, int, str, int]], np.ndarray, np.ndarray]:
    """Words of each document, and (document, first word, phrase, end in the text) of every place."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = word_spans(data, offsets, _OUTSIDE)
    # All words with one space between them, and two between documents.
    doc = np.searchsorted(first, np.arange(len(starts)), "right") - 1
    lengths = ends - starts
    begins = np.cumsum(lengths + 1) - lengths + doc
    line = np.full(int(begins[-1] + lengths[-1]) + 1 if len(starts) else 1, 32, np.uint8)
    inside = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    line[np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())] = _FOLD[data[inside]]
    places = []
    for end, phrase in _automaton().iter(line.tobytes().decode("latin-1")):
        word = int(np.searchsorted(begins, end - len(phrase)))
        row = int(doc[word])
        places.append((row, word - int(first[row]), phrase, int(ends[word + phrase.count(" ")] - offsets[row])))
    return np.diff(first), places, data, offsets


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text, one row per row of ``docs``.

    n_words; places (phrase, word where it starts, from 0); notice_labels,
    the families that notice phrases name; labels, with those from other
    wordings and tagged expressions; permissive, whether a tagged expression
    can be met on permissive terms (null without one); score, the confidence
    in the surest label (0 without one).  Null texts count as empty.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, n_words long, "
              "places array<struct<phrase:string,word:bigint>>, notice_labels array<string>, "
              "labels array<string>, permissive boolean, score double")
    names = ["id", "n_words", "places", "notice_labels", "labels", "permissive", "score"]
    arrow = pa.schema([("places", pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))),
                       ("notice_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
                       ("permissive", pa.bool_()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, places, data, offsets = _scan(part)
                rows = [{"places": [], "notice_labels": set(), "labels": set(), "permissive": None, "score": 0.0}
                        for _ in n_words]
                for row, word, phrase, end in places:
                    at, score = rows[row], NOTICE_SCORE
                    at["places"].append({"phrase": phrase, "word": word})
                    if phrase in NOTICES:
                        at["notice_labels"].add(NOTICES[phrase])
                        named = {NOTICES[phrase]}
                    elif phrase in WORDINGS:
                        named, score = {WORDINGS[phrase]}, WORDING_SCORE
                    else:
                        rest = data[offsets[row] + end:offsets[row + 1]]
                        stop = np.flatnonzero(rest == 10)
                        rest = rest[:stop[0] if len(stop) else None].tobytes().decode("utf-8", "replace").lstrip(" \t")
                        read = read_expression(rest[1:]) if rest.startswith(":") else None
                        named, score = (read[0], TAG_SCORE) if read else (set(), 0.0)
                        if read:
                            at["permissive"] = read[1] and at["permissive"] is not False
                    at["labels"] |= named
                    at["score"] = max(at["score"], score)
                for at in rows:
                    at["notice_labels"], at["labels"] = sorted(at["notice_labels"]), sorted(at["labels"])
                found = pa.RecordBatch.from_pylist(rows, arrow)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n_words, pa.int64()), *found.columns],
                                                 names=names)

    return source.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the number and span of its notice phrases."""
    notices = F.transform(F.filter("places", lambda p: p["phrase"].isin(*NOTICES)), lambda p: p["word"])
    return scan_licenses(documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size(notices).cast("long").alias("n_base"), F.array_min(notices).alias("first_word"),
        F.array_max(notices).alias("last_word"), F.array_join("notice_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "permissive")
