"""Fingerprints of texts by winnowing, in built-in column functions only.

The words' rolling grams are hashed, and of every window of consecutive grams
the smallest hash is kept, the rightmost if several are equal.  Any passage
that two texts share and that fills a window (``gram + window - 1`` words)
leaves a common hash in both fingerprints, wherever it stands.  A text with
few grams keeps them all, and one with few words also has grams of characters,
so that short texts and texts without spaces can be compared too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS, GRAM_CHARACTERS, WINDOW_GRAMS = 3, 3, 8
#: Fewer grams than this are all kept; fewer words than this are also read as characters.
FEW_GRAMS, FEW_WORDS = 64, 20
_SPACE = " \t\n\x0b\x0c\r"
_LOW = (1 << 32) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of ``text``, one empty word if it has none; null counts as empty."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE)), "[ \\t\\n\\x0B\\f\\r]+")


def winnow(units: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS, few: int = FEW_GRAMS) -> Column:
    """Selected grams of an array in order, as hash (upper 31 bits) and position in one long.

    An array with fewer units than a gram has one gram, all its units; one
    with fewer than ``few`` grams keeps each.  ``window`` is a power of two.
    """
    def grams(w: Column) -> Column:
        # Of equal hashes the one further right is smaller.
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - gram, F.lit(0))), lambda i: (
            F.xxhash64(*(F.get(w, i + k) for k in range(gram))).bitwiseAND(F.lit(((1 << 31) - 1) << 32))
            + (F.lit(_LOW) - i)))

    def least_of_two(span: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + span)))

    def selected(all_grams: Column) -> Column:
        least, span = all_grams, 1
        while span < window:
            least = _let(least, least_of_two(span))
            span *= 2
        # The last window begins where a whole one still fits.
        least = _let(least, lambda v: F.slice(v, 1, F.greatest(F.size(v) - window + 1, F.lit(1))))
        return F.when(F.size(all_grams) < few, all_grams).otherwise(F.array_distinct(least))

    return _let(_let(units, grams), selected)


def hashes(winnowed: Column) -> Column:
    """The distinct hashes of selected grams."""
    return F.array_distinct(F.transform(winnowed, lambda v: F.shiftright(v, 32).cast("int")))


def positions(winnowed: Column) -> Column:
    """The number of the unit where each selected gram starts, from 0."""
    return F.transform(winnowed, lambda v: (F.lit(_LOW) - v.bitwiseAND(F.lit(_LOW))).cast("int"))


def fingerprint(text: Column) -> Column:
    """The distinct hashes of a text's selected word grams, and of its characters' if it has few words.

    Depends on the text alone; null counts as empty.
    """
    characters = F.split(F.coalesce(text, F.lit("")), "")
    return _let(words_of(text), lambda words: F.when(F.size(words) < FEW_WORDS, F.array_union(
        hashes(winnow(words)), hashes(winnow(characters, GRAM_CHARACTERS)))).otherwise(hashes(winnow(words))))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints as a part of all their hashes, 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return F.try_divide(shared, F.size(left) + F.size(right) - shared)
