"""Delimited-text readers, line parsers and text sinks.

The raw files are headerless and unquoted, with positional fields.  Titles
contain ':' and may start with '"', so nothing here applies CSV quoting.
Line parsers work on a DataFrame of lines (a text file read with
``read_lines`` or a table of lines), so the same code serves files, tables
and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import (
    DECIMAL,
    full_match,
    is_decimal,
    is_whole_number,
    literal_split,
    strip_trailing,
)


def read_lines(spark: SparkSession, path: str, with_line_id: bool = False) -> DataFrame:
    """One row per text line, in a column named ``line``.

    ``with_line_id`` adds ``line_id``, unique and increasing in file order
    (partition index in the high bits, so no shuffle is needed to number
    the lines).
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_line_id:
        df = df.select(F.monotonically_increasing_id().alias("line_id"), "line")
    return df


def read_keyed_vectors(spark: SparkSession, path: str, d: int) -> DataFrame:
    """Read ``<id> <v1> ... <vd>`` text lines; accepted lines as (line_id, item_id, features)."""
    return parse_item_vectors(read_lines(spark, path, with_line_id=True), d)


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id,f1,...,f9,label`` text lines; one verdict per line (see ``raw_drop.sample_lines``)."""
    from reelframe.sources.raw_drop import sample_lines
    lines = read_lines(spark, path, with_line_id=True).withColumn("source_file", F.lit(path))
    return sample_lines(lines, None)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "::",
                   strict: bool = False) -> DataFrame:
    """Headerless, unquoted scan with positional fields.

    Missing trailing fields become null and extra fields are ignored.  With
    ``strict`` a malformed line fails the read instead of giving nulls.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "").option("escape", "")
            .option("header", "false")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(path))


def split_fields(lines: DataFrame, sep: str = "::", n: int = 5, line_col: str = "line") -> DataFrame:
    """Positional split on the literal ``sep``: ``f1``..``fn`` strings, null when missing.

    No trimming and no quoting; pieces past ``n`` are ignored.  ``id`` is
    ``f1`` read as a whole number, else null.
    """
    parts = literal_split(F.col(line_col), sep)
    fields = [F.get(parts, i).alias(f"f{i + 1}") for i in range(n)]
    return lines.select("line_id", F.when(is_whole_number(F.get(parts, 0)),
                                          F.get(parts, 0).cast("bigint")).alias("id"), *fields)


def strip_leading_field(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop everything up to and including the first space; lines without a space vanish."""
    return (lines.filter(F.col(line_col).contains(" "))
            .select("line_id", F.split(F.col(line_col), " ", 2).getItem(1).alias("rest")))


# An item id: a decimal number whose fraction is zero ('12' or '12.0').
ZERO_FRACTION_ID = r"-?[0-9]+(?:\.0+)?"


def item_vectors_with_verdict(lines: DataFrame, d: int = 48) -> DataFrame:
    """Parse ``<id> <v1> ... <vd>`` lines; every line gets ``accepted`` true or false.

    Trailing spaces are dropped; the line must then be exactly ``d + 1``
    non-empty tokens separated by single spaces: an id with zero fraction
    followed by ``d`` decimals.  That is one anchored regex per line (no
    per-token lambda), and the values are converted with one array cast.
    Accepted lines carry ``item_id`` and ``features`` (doubles).
    """
    stripped = strip_trailing(F.col("line"), " ")
    shape = ZERO_FRACTION_ID + "(?: " + DECIMAL + "){" + str(d) + "}"
    tokens = F.split(stripped, " ", -1)
    parsed = lines.select("line_id", "line", full_match(stripped, shape).alias("_shape"), tokens.alias("_t"))
    head = F.split(F.col("_t")[0], r"\.", 2)[0]
    ok = F.coalesce(F.col("_shape") & head.try_cast("bigint").isNotNull(), F.lit(False))
    return parsed.select(
        "line_id", "line", ok.alias("accepted"),
        F.when(ok, head.cast("bigint")).alias("item_id"),
        F.when(ok, F.slice(F.col("_t"), 2, d).cast("array<double>")).alias("features"))


def parse_item_vectors(lines: DataFrame, d: int = 48) -> DataFrame:
    """Accepted item-vector lines as ``(line_id, item_id, features)``."""
    return (item_vectors_with_verdict(lines, d).filter("accepted")
            .select("line_id", "item_id", "features"))


def rejected_item_vectors(lines: DataFrame, d: int = 48) -> DataFrame:
    """Rejected item-vector lines, for quarantine."""
    return item_vectors_with_verdict(lines, d).filter(~F.col("accepted")).select("line_id", "line")


def write_text(df: DataFrame, col: str | Column, path: str) -> None:
    """Write one text line per row to ``path``, which must not exist yet."""
    from reelframe.sources.folders import write_new
    c = F.col(col) if isinstance(col, str) else col
    write_new(df.select(c.cast("string").alias("value")), path, lambda w, p: w.text(p))


def decimal_or_null(col) -> Column:
    """A decimal string as double, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_decimal(c), c.cast("double"))
