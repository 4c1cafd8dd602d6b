"""Group spelling variants: words that differ by one character, and their usual form.

The vocabulary is a minimised acceptor.  Composed with a transducer that
replaces or deletes exactly one character, and with the acceptor again, it
accepts the pairs of near words.  Two words with one edit share their first
or their last half, so the composition falls apart by initial state: the
state that the shared half leads to.  Tasks enumerate the pairs of many
initial states each, and no pair is met twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.arrays import mixed, ragged
from reelframe.session import cut_lineage

#: How many times more often than a variant its form must occur.
FORM_RATIO = 2
#: Halves of words that one task composes at a time.
HALVES_PER_TASK = 50_000

_NO_CHARACTER = -1


@dataclass
class Acceptor:
    """A minimised acyclic acceptor of sorted strings, with several initial states.

    State s has the edges ``first[s]:first[s + 1]``, sorted by character.
    ``before`` counts the strings of a state that come before those of an
    edge, so that a path adds up to the number of its string.
    """

    first: np.ndarray
    character: np.ndarray
    target: np.ndarray
    before: np.ndarray
    final: np.ndarray
    size: np.ndarray
    initial: np.ndarray

    def __post_init__(self):
        self.keys = np.repeat(np.arange(len(self.size)), np.diff(self.first)) << 21 | self.character

    def edges(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All edges of each state, and the position in ``states`` that each belongs to."""
        degrees = self.first[states + 1] - self.first[states]
        return ragged(self.first[states], degrees), np.repeat(np.arange(len(states)), degrees)

    def follow(self, states: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges of ``states`` with the given characters, and for which positions there is one."""
        wanted = states << 21 | characters
        at = np.searchsorted(self.keys, wanted)
        found = np.flatnonzero(np.r_[self.keys, -1][at] == wanted)
        return at[found], found


def minimised_acceptor(codes: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Acceptor:
    """The acceptor of strings ``codes[offsets[i]:offsets[i + 1]]``, with one initial state a group.

    Groups are numbered from 0 in order; within one, strings are sorted and
    distinct.
    """
    lengths, n_groups = np.diff(offsets), int(group[-1]) + 1
    # A tree of prefixes, level by level; nodes of a level are in the order of the strings.
    node, rows = group.copy(), np.arange(len(group))
    starts = np.searchsorted(group, np.arange(n_groups))
    parent, character, row = [np.full(n_groups, -1)], [np.full(n_groups, _NO_CHARACTER)], [starts]
    levels, depth = [0, n_groups], 0
    final = [lengths[starts] == 0]
    while len(rows := rows[lengths[rows] > depth]):
        own, above = codes[offsets[rows] + depth], node[rows]
        new = np.r_[True, (own[1:] != own[:-1]) | (above[1:] != above[:-1])]
        depth += 1
        parent.append(above[new])
        character.append(own[new].astype(np.int64))
        row.append(rows[new])
        final.append(lengths[rows[new]] == depth)  # the string that ends here comes first
        node[rows] = levels[-1] + np.cumsum(new) - 1
        levels.append(levels[-1] + int(new.sum()))
    parent, character, row, final = map(np.concatenate, (parent, character, row, final))
    # Nodes from which the same strings can follow are one state: told apart by a hash of these.
    after = final.astype(np.uint64)
    size = final.astype(np.int64)
    for a, b in zip(levels[-2:0:-1], levels[:0:-1]):
        edge = mixed(after[a:b] * np.uint64(0x9E3779B97F4A7C15) + character[a:b].astype(np.uint64))
        np.add.at(after, parent[a:b], edge)
        np.add.at(size, parent[a:b], size[a:b])
    _, chosen, state = np.unique(mixed(after), return_index=True, return_inverse=True)
    children = np.bincount(parent[n_groups:], minlength=len(parent))
    begin = np.searchsorted(parent[n_groups:], np.arange(len(parent))) + n_groups  # parents are in order
    edges = ragged(begin[chosen], children[chosen])
    return Acceptor(first=np.r_[0, np.cumsum(children[chosen])], character=character[edges], target=state[edges],
                    before=row[edges] - row[parent[edges]], final=final[chosen], size=size[chosen],
                    initial=state[:n_groups])


def _equal_rest(acceptor: Acceptor, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray,
                barred: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all strings that go on equally from states ``a`` and ``b``.

    A rest must begin, and not with the character in ``barred``, unless that is ``_NO_CHARACTER``.
    """
    found = []
    while len(a):
        free = barred == _NO_CHARACTER
        both, same = free & acceptor.final[a] & acceptor.final[b], free & (a == b)
        # Equal states: all that follows pairs up in order.
        step = ragged(np.zeros(int(same.sum()), np.int64), acceptor.size[a[same]])
        found.append((np.repeat(at_a[same], acceptor.size[a[same]]) + step,
                      np.repeat(at_b[same], acceptor.size[a[same]]) + step))
        found.append((at_a[both & ~same], at_b[both & ~same]))
        a, b, at_a, at_b, barred = (x[~same] for x in (a, b, at_a, at_b, barred))
        left, of = acceptor.edges(a)
        allowed = acceptor.character[left] != barred[of]
        left, of = left[allowed], of[allowed]
        right, hit = acceptor.follow(b[of], acceptor.character[left])
        left, of = left[hit], of[hit]
        a, b = acceptor.target[left], acceptor.target[right]
        at_a, at_b = at_a[of] + acceptor.before[left], at_b[of] + acceptor.before[right]
        barred = np.full(len(a), _NO_CHARACTER)
    return found


def replaced_once(acceptor: Acceptor, initial: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of strings, each once, that differ in one character and start in the same initial state.

    ``rows`` is the number of each state's first string.
    """
    states, found = initial, []
    while len(states):
        left, of = acceptor.edges(states)
        # Every edge meets those of its state that come after it.
        later = acceptor.first[states[of] + 1] - left - 1
        right, edge = ragged(left + 1, later), np.repeat(np.arange(len(left)), later)
        start = rows[of]
        found += _equal_rest(acceptor, acceptor.target[left[edge]], acceptor.target[right],
                             start[edge] + acceptor.before[left[edge]], start[edge] + acceptor.before[right],
                             np.full(len(right), _NO_CHARACTER))
        states, rows = acceptor.target[left], start + acceptor.before[left]
    return _joined(found)


def deleted_once(acceptor: Acceptor, longer: np.ndarray, shorter: np.ndarray, longer_rows: np.ndarray,
                 shorter_rows: np.ndarray, at_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (longer, shorter), each once, that become equal when the longer string loses a character.

    Of equal characters in a row, the last one is deleted.  ``at_end`` says
    for each initial state whether the string's last character may be it.
    """
    a, b, at_a, at_b, found = longer, shorter, longer_rows, shorter_rows, []
    while len(a):
        left, of = acceptor.edges(a)
        target = acceptor.target[left]
        ended = acceptor.final[target] & acceptor.final[b[of]] & at_end[of]
        found.append(((at_a[of] + acceptor.before[left])[ended], at_b[of][ended]))
        found += _equal_rest(acceptor, target, b[of], at_a[of] + acceptor.before[left], at_b[of],
                             acceptor.character[left])
        right, hit = acceptor.follow(b[of], acceptor.character[left])
        left, of = left[hit], of[hit]
        a, b, at_end = acceptor.target[left], acceptor.target[right], at_end[of]
        at_a, at_b = at_a[of] + acceptor.before[left], at_b[of] + acceptor.before[right]
    return _joined(found)


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *part]) for part in (zip(*found) if found else ((), ())))


def near_pairs(words: list[str], shorter: np.ndarray, front: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``words``, each once, that one edit makes equal and that share the given half.

    ``shorter`` is the length of the shorter word of the pairs that an entry
    may be in: its own length or one less.  Where ``front`` is true, pairs
    share the first half of so many characters and the edit comes later; else
    they share the rest, and the edit comes earlier.
    """
    entries = []
    for i, (word, size, is_front) in enumerate(zip(words, shorter.tolist(), front.tolist())):
        half = (size + 1) // 2
        cut = half if is_front else len(word) - (size - half)
        shared, rest = (word[:cut], word[cut:]) if is_front else (word[cut:], word[:cut])
        entries.append((is_front, size, shared, len(word) - size, rest, i))
    entries.sort()
    heads = [e[:4] for e in entries]
    new = np.array([True, *(x != y for x, y in zip(heads, heads[1:]))])
    group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    rest = [e[4] for e in entries]
    codes = np.frombuffer("".join(rest).encode("utf-32-le", "surrogatepass"), np.uint32)
    acceptor = minimised_acceptor(codes, np.r_[0, np.cumsum([len(r) for r in rest])], group)

    is_longer = np.array([heads[i][3] for i in starts], bool)
    equal = np.flatnonzero(~is_longer)
    replaced = replaced_once(acceptor, acceptor.initial[equal], starts[equal])
    # The group of the longer words follows that of the shorter ones with the same half.
    both = np.array([i for i in np.flatnonzero(is_longer) if i and heads[starts[i]][:3] == heads[starts[i - 1]][:3]],
                    np.int64)
    deleted = deleted_once(acceptor, acceptor.initial[both], acceptor.initial[both - 1], starts[both],
                           starts[both - 1], np.array([heads[i][0] for i in starts[both]], bool))
    own = np.array([e[5] for e in entries])
    return own[np.r_[replaced[0], deleted[0]]], own[np.r_[replaced[1], deleted[1]]]


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: their number ``n_near`` and the most frequent, ``best`` (n, word).

    ``words`` has distinct ``word`` and ``n``.  Of equally frequent near words
    the smallest in code-point order is the best.
    """
    tasks = max(1, math.ceil(4 * words.count() / HALVES_PER_TASK))
    length = F.char_length("word")
    entries = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
               .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front")))
    half = F.ceil(F.col("shorter") / 2).cast("int")
    shared = F.when(F.col("front"), F.substring("word", F.lit(1), half)).otherwise(
        F.right("word", F.col("shorter") - half))
    dealt = entries.where("shorter > 0").withColumn(
        "task", F.pmod(F.xxhash64(shared, "shorter", "front"), F.lit(tasks)))

    def compose(table: pa.Table) -> pa.Table:
        entry_words = table.column("word").to_pylist()
        names, own = np.unique(np.array(entry_words, object), return_inverse=True)
        n = np.zeros(len(names), np.int64)
        n[own] = table.column("n").to_numpy()
        left, right = near_pairs(entry_words, table.column("shorter").to_numpy(),
                                 table.column("front").to_numpy(zero_copy_only=False))
        left, right = own[np.r_[left, right]], own[np.r_[right, left]]
        order = np.lexsort((np.arange(len(names)), -n))  # the most frequent first
        place = np.empty(len(names), np.int64)
        place[order] = np.arange(len(names))
        best = np.full(len(names), len(names))
        np.minimum.at(best, left, place[right])
        with_near = np.flatnonzero(best < len(names))
        best = order[best[with_near]]
        return pa.table({"word": pa.array(names[with_near], pa.string()),
                         "n_near": pa.array(np.bincount(left, minlength=len(names))[with_near], pa.int64()),
                         "best_n": pa.array(n[best], pa.int64()), "best": pa.array(names[best], pa.string())})

    found = dealt.groupBy("task").applyInArrow(compose, "word string, n_near long, best_n long, best string")
    best = F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best")))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n, root.

    ``words`` has distinct, non-null ``word`` and how often each occurs,
    ``n``.  Near words differ by exactly one inserted, deleted or replaced
    code point.  A word's form is its most frequent near word, if that occurs
    at least ``ratio`` times as often, else null; its root is where following
    forms ends, or the word itself.  Other columns of ``words`` are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that following forms ends")
    words = cut_lineage(words.select("word", F.col("n").cast("long").alias("n")))
    near = near_words(words).withColumnRenamed("word", "of")
    is_form = F.col("best.n") >= ratio * F.col("n")
    formed = cut_lineage(words.join(near, words["word"] == near["of"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")))
    # Every round doubles how far each word looks ahead.
    ahead = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        then = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = cut_lineage(ahead.join(then, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")))
        if ahead.where("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    roots = ahead.select(F.col("word").alias("of"), "root")
    return (formed.join(roots, formed["word"] == roots["of"], "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
