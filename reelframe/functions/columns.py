"""Column expressions used by the jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it compiles into whole-stage code instead of calling back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional minus sign, then digits only.
WHOLE_NUMBER = r"-?[0-9]+"
# A decimal: a whole number, optionally followed by '.' and digits.
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(col, pattern: str) -> Column:
    """True when the Java regex ``pattern`` matches the whole value.

    ``rlike`` finds a match anywhere and ``^...$`` still accepts a trailing
    newline, so the pattern is anchored with ``\\A`` and ``\\z``.  Null in,
    null out, which a filter treats as false.
    """
    return _col(col).rlike(r"\A(?:" + pattern + r")\z")


def is_whole_number(col) -> Column:
    """True for an optional minus and digits that fit a bigint."""
    c = _col(col)
    return full_match(c, WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()


def is_decimal(col) -> Column:
    """True for a whole number optionally followed by '.' and digits."""
    return full_match(col, DECIMAL)


def _java_quote(literal: str) -> str:
    # \Q...\E quotes a literal; a literal '\E' inside has to be split out.
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def literal_split(col, sep: str) -> Column:
    """Split on the literal ``sep`` (no regex meaning), keeping empty pieces."""
    return F.split(_col(col), _java_quote(sep), -1)


def strip_trailing(col, chars: str = " \r") -> Column:
    """Remove a run of the given characters from the end of the value."""
    klass = "".join("\\r" if ch == "\r" else ("\\t" if ch == "\t" else ch) for ch in chars)
    return F.regexp_replace(_col(col), "[" + klass + r"]+\z", "")


def format_tuple(*cols, null: str = "null") -> Column:
    """Render values as ``(a,b,...)`` with no quoting; null prints as ``null`` or what is given for it.

    Nest calls to print nested tuples.  Each field is coalesced first because
    ``concat_ws`` would silently skip nulls and shift later fields.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null)) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


# The three recognised genre strings and their rewritten forms (spacing is exact).
GENRE_FORMS = {
    "Children's": "1) Children's",
    "Animation|Children's": "1) Children's &  2) Animation",
    "Children's|Adventure|Animation": "1) Children's, 2) Adventure & 3) Animation ",
}


def format_genres(col, tag) -> Column:
    """Rewrite the three children's genre strings as numbered lists ending in ``tag``.

    Matching is on the exact whole value; every other value, null included,
    passes through unchanged.
    """
    c = _col(col)
    t = tag if isinstance(tag, Column) else F.lit(tag)
    result = c
    for genres, form in GENRE_FORMS.items():
        result = F.when(c == genres, F.concat(F.lit(form), t)).otherwise(result)
    return result


def hash_fraction(id_col, seed: int) -> Column:
    """A number in [0, 1) fixed by the id: MD5 of ``'<seed>:<id>'``, first 8 hex digits / 2^32.

    It depends only on the id, so a split built on it is the same for any row
    order or partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def array_dot(a, b) -> Column:
    """Inner product of two numeric arrays of equal length."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)
