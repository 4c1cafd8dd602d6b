"""Count the tokens of texts under a byte-level byte-pair tokenizer.

A slice of texts is cut into pre-tokens (a word with the space before it, a
number, punctuation, white space), all at once on arrays of character
classes.  Distinct pre-tokens then lie one after another in one ragged array
of symbols, and every round merges, in each of them at the same time, the
pair with the lowest rank that it holds.  What is left are its tokens.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelframe.llm.arrays import documents, ragged, slices, text_bytes, word_hashes

#: Text bytes handled at once; more of them share more pre-tokens.
SLICE_BYTES = 4 << 20
#: Longest document, in tokens, that is not marked as too long.
TOKEN_LIMIT = 1024

_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
_NEVER = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairTokenizer:
    """Merge ranks and special strings of a tokenizer file (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
        if (model["type"], splitter.get("type")) != ("BPE", "ByteLevel") or spec["normalizer"] or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is no plain byte-level byte-pair tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has special tokens that take in their surroundings")
        # Of two special strings that start at the same place, the longer one counts.
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = b"|".join(re.escape(s.encode()) for s in special)
        characters, vocabulary = byte_characters(), model["vocab"]
        self.symbols = np.array([vocabulary[c] for c in characters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([[vocabulary[a], vocabulary[b]] for a, b in merges], np.int64).reshape(-1, 2)
        keys = self._keys(pairs[:, 0], pairs[:, 1])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # Two bytes that no token holds side by side are never joined, whatever stands around them.
        number = {c: i for i, c in enumerate(characters)}
        self.joined = np.zeros((256, 256), bool)
        for a, b in merges:
            self.joined[number[a[-1]], number[b[0]]] = True

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) | right

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; ``_NEVER`` if nothing merges it."""
        keys = self._keys(left, right)
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER) if len(self.keys) else np.full(len(keys), _NEVER)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of each pre-token ``data[start:end]``."""
        lengths = ends - starts
        counts = lengths.copy()
        symbols = self.symbols[data[ragged(starts, lengths)]]
        of = np.repeat(np.arange(len(lengths)), lengths)
        last = np.r_[of[1:] != of[:-1], np.ones(min(1, len(of)), bool)]
        rank = np.where(last, _NEVER, self.rank(symbols, np.roll(symbols, -1)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, last[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.r_[first, len(symbols)])
            going = np.repeat(lowest < _NEVER, sizes)
            symbols, of, last, rank = symbols[going], of[going], last[going], rank[going]
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes)[going])
            # In a run of one symbol, every other pair is free.
            begins = np.r_[True, np.diff(hits) != 1][:len(hits)]
            hits = hits[(hits - hits[np.maximum.accumulate(np.where(begins, np.arange(len(hits)), 0))]) % 2 == 0]
            counts -= np.bincount(of[hits], minlength=len(counts))
            symbols[hits], last[hits] = self.merged[rank[hits]], last[hits + 1]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            symbols, of, last, rank = symbols[kept], of[kept], last[kept], rank[kept]
            hits = hits - np.arange(len(hits))
            near = np.concatenate([hits, hits[(hits > 0) & ~last[hits - 1]] - 1])
            rank[near] = np.where(last[near], _NEVER, self.rank(symbols[near], symbols[(near + 1) % max(1, len(symbols))]))
        return counts


class _CharacterClasses:
    """Letters, numbers, white space and others, as the tokenizer's own library tells them apart."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.table = np.full(0x110000, _UNKNOWN, np.uint8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        found = self.table[codes]
        if (found == _UNKNOWN).any():
            for code in np.unique(codes[found == _UNKNOWN]):
                joins = [len(self.split(c + chr(code))) == 1 for c in "a1!"]
                self.table[code] = joins.index(True) if any(joins) else _SPACE
            found = self.table[codes]
        return found


def pre_tokens(codes: np.ndarray, border: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, as a flag for each character.

    ``border`` marks characters that nothing before them may join.  A word,
    number or row of other characters takes one space before it; white space
    before that stays together; 's, 't, 're, 've, 'm, 'll and 'd stand alone.
    """
    if not len(codes):
        return np.zeros(0, bool)
    starts = border | np.r_[True, classes[1:] != classes[:-1]]
    # The last of several white-space characters before something else leaves them.
    before = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~border[1:])
    starts[before] = True
    starts[before[codes[before] == 32] + 1] = False
    quotes = np.flatnonzero(starts & (codes == ord("'")))
    following = np.r_[codes, np.zeros(2, codes.dtype)]
    fenced = np.r_[border, np.ones(2, bool)]
    one, two = following[quotes + 1], following[quotes + 2]
    short = np.isin(one, list(map(ord, "stmd"))) & ~fenced[quotes + 1]
    long = ~fenced[quotes + 1] & ~fenced[quotes + 2] & (
        ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
    starts[quotes[short | long] + 1] = False
    ends = np.r_[quotes[short] + 2, quotes[long] + 3]
    starts[ends[ends < len(starts)]] = True
    return starts


def token_count(text: Column | str, tokenizer: BytePairTokenizer) -> Column:
    """Number of tokens of each whole text; 0 for null.

    Equals what the tokenizer's library gives without added special tokens.
    Special strings inside a text are one token each.
    """
    state: dict[str, _CharacterClasses] = {}

    def count(part: pa.RecordBatch) -> np.ndarray:
        data, offsets = text_bytes(part.column("text"))
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        border, special = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        border[offsets] = True
        for match in re.finditer(tokenizer.special, raw) if tokenizer.special else ():
            if not border[match.start() + 1:match.end()].any():
                border[[match.start(), match.end()]] = special[match.start()] = True
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        if "classes" not in state:
            state["classes"] = _CharacterClasses()
        starts = characters[pre_tokens(codes, border[characters], state["classes"](codes))]
        cut = np.zeros(len(data), bool)
        cut[starts] = True
        cut[1:] |= ~tokenizer.joined[data[:-1], data[1:]]
        inside = np.zeros(len(data) + 1, np.int64)
        at = np.flatnonzero(special)
        if len(at):  # the rest of a special string is no pre-token
            ends = np.flatnonzero(border)
            ends = ends[np.searchsorted(ends, at, "right")]
            np.add.at(inside, at, 1)
            np.add.at(inside, ends, -1)
            cut &= (np.cumsum(inside)[:-1] == 0) | special[:-1]
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(data)]
        _, first, same = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        counts = tokenizer.counts(data, starts[first], ends[first])[same]
        counts[special[starts]] = 1
        total = np.r_[0, np.cumsum(counts)]
        return np.diff(total[np.searchsorted(starts, offsets)])

    @F.arrow_udf(LongType())
    def counted(texts: pa.Array) -> pa.Array:
        counts = [count(part) for part in slices(pa.record_batch({"text": texts}), "text", SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())

    return counted(text)


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    tokenizer = BytePairTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (documents(spark, tables_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count("text", tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
