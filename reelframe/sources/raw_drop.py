"""Ingest of a raw text drop: movies.dat, users.dat, ratings.dat and samples.data.

Each loader gives every line exactly one verdict (``status``).  Lines with
status ``ok`` form the typed table; all others go to a quarantine table with
their line and reason.  Parsing is pure column expressions.  The only
shuffle is the duplicate-id rule, an aggregate of the smallest ``ok``
line per id joined back, which stays balanced even when one id repeats a
lot (the aggregate is partial and the join is skew-split by adaptive
execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import is_decimal, is_whole_number, literal_split, strip_trailing
from reelframe.sources.folders import add_rows

FIELD_SEP = "::"
SAMPLE_SEP = ","
N_SAMPLE_FEATURES = 9

# Status values given to raw lines.
OK = "ok"
SHORT = "short"
BAD_ID = "bad_id"
BAD_AGE = "bad_age"
BAD_RATING = "bad_rating"
BAD_TS = "bad_ts"
BAD_FEATURE = "bad_feature"
BAD_LABEL = "bad_label"
DUPLICATE = "duplicate"
UNKNOWN_FILE = "unknown_file"

# Which loader handles which file of a drop.
FILES = ("movies.dat", "users.dat", "ratings.dat", "samples.data")


def _fields(lines: DataFrame, source_file: str | None, sep: str) -> DataFrame:
    if source_file is not None:
        lines = lines.filter(F.col("source_file") == source_file)
    cleaned = strip_trailing(F.col("line"), " \r")
    return lines.select("line_id", "source_file", "line", literal_split(cleaned, sep).alias("_f"))


def _f(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _first_ok_wins(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mark ``ok`` lines whose key already appeared on a smaller ``ok`` line_id as duplicates.

    ``keys`` end with ``_id``, which is null on every line the rule does not
    apply to.  Only keyed ``ok`` lines take part in the join; the others
    bypass it, so they never pile up in the one partition null keys hash to.
    """
    keyed = (F.col("status") == OK) & F.col("_id").isNotNull()
    ok = df.filter(keyed)
    firsts = ok.groupBy(*keys).agg(F.min("line_id").alias("_first"))
    judged = ok.join(firsts, keys).withColumn(
        "status", F.when(F.col("line_id") != F.col("_first"), F.lit(DUPLICATE)).otherwise(F.col("status")))
    rest = df.filter(~keyed).withColumn("_first", F.lit(None).cast("bigint"))
    return judged.unionByName(rest)


def _null_unless_ok(cols: dict[str, Column]) -> list[Column]:
    return [F.when(F.col("status") == OK, c).alias(name) for name, c in cols.items()]


# ---- per-file rules, as expressions over the split fields ``_f``

def _movie_status() -> Column:
    return (F.when(F.size("_f") < 3, SHORT)
            .when(~is_whole_number(_f(0)), BAD_ID)
            .otherwise(OK))


def _user_status() -> Column:
    age_ok = is_whole_number(_f(2)) & _f(2).try_cast("int").isNotNull()
    return (F.when(F.size("_f") < 5, SHORT)
            .when(~is_whole_number(_f(0)), BAD_ID)
            .when(~age_ok, BAD_AGE)
            .otherwise(OK))


def _rating_status() -> Column:
    rating_ok = is_whole_number(_f(2)) & _f(2).try_cast("bigint").between(1, 5)
    return (F.when(F.size("_f") < 4, SHORT)
            .when(~(is_whole_number(_f(0)) & is_whole_number(_f(1))), BAD_ID)
            .when(~rating_ok, BAD_RATING)
            .when(~is_whole_number(_f(3)), BAD_TS)
            .otherwise(OK))


def _sample_status(n_features: int = N_SAMPLE_FEATURES) -> Column:
    label = _f(n_features + 1)
    label_ok = is_whole_number(label) & label.try_cast("int").isNotNull()
    all_decimal = F.lit(True)
    for i in range(1, n_features + 1):
        all_decimal = all_decimal & F.coalesce(is_decimal(_f(i)), F.lit(False))
    return (F.when(F.size("_f") < n_features + 2, SHORT)
            .when(~is_whole_number(_f(0)), BAD_ID)
            .when(~all_decimal, BAD_FEATURE)
            .when(~label_ok, BAD_LABEL)
            .otherwise(OK))


def _typed(source_file: str, n_features: int = N_SAMPLE_FEATURES) -> dict[str, Column]:
    """The typed fields of one file's ``ok`` lines, from ``_f``."""
    if source_file == "movies.dat":
        return {"movie_id": _f(0).try_cast("bigint"), "title": _f(1), "genres": _f(2)}
    if source_file == "users.dat":
        return {"user_id": _f(0).try_cast("bigint"), "gender": _f(1), "age": _f(2).try_cast("int"),
                "occupation": _f(3), "zip_code": _f(4)}
    if source_file == "ratings.dat":
        return {"user_id": _f(0).try_cast("bigint"), "movie_id": _f(1).try_cast("bigint"),
                "rating": _f(2).try_cast("bigint").cast("double"), "ts": _f(3).try_cast("bigint")}
    return {"sample_id": _f(0).try_cast("bigint"),
            "features": F.array(*[_f(i).try_cast("double") for i in range(1, n_features + 1)]),
            "label": _f(n_features + 1).try_cast("int")}


STATUS_RULES = {"movies.dat": _movie_status, "users.dat": _user_status,
                "ratings.dat": _rating_status, "samples.data": _sample_status}
SEPARATORS = {"movies.dat": FIELD_SEP, "users.dat": FIELD_SEP, "ratings.dat": FIELD_SEP,
              "samples.data": SAMPLE_SEP}
# The key whose first ``ok`` line wins, per file (files without one keep every line).
DUPLICATE_KEYS = {"movies.dat": "movie_id", "users.dat": "user_id"}


def _load_file(lines: DataFrame, source_file: str, name: str | None, dedupe: bool) -> DataFrame:
    f = _fields(lines, name, SEPARATORS[source_file]).withColumn("status", STATUS_RULES[source_file]())
    typed = _typed(source_file)
    if source_file in DUPLICATE_KEYS:
        f = f.withColumn("_id", F.when(F.col("status") == OK, _f(0).try_cast("bigint")))
        if dedupe:
            f = _first_ok_wins(f, ["_id"])
    return f.select("line_id", "source_file", "line", "status", *_null_unless_ok(typed))


def movie_lines(lines: DataFrame, source_file: str | None = "movies.dat",
                dedupe: bool = True) -> DataFrame:
    """Verdict per movies.dat line: ``movie_id::title::genres``.

    With ``dedupe=False`` the duplicate-id rule is left for
    ``resolve_duplicates`` (used when lines arrive in pieces).
    """
    return _load_file(lines, "movies.dat", source_file, dedupe)


def user_lines(lines: DataFrame, source_file: str | None = "users.dat",
               dedupe: bool = True) -> DataFrame:
    """Verdict per users.dat line: ``user_id::gender::age::occupation::zip_code``."""
    return _load_file(lines, "users.dat", source_file, dedupe)


def rating_lines(lines: DataFrame, source_file: str | None = "ratings.dat",
                 dedupe: bool = True) -> DataFrame:
    """Verdict per ratings.dat line: ``user_id::movie_id::rating::ts``; no duplicate rule."""
    return _load_file(lines, "ratings.dat", source_file, dedupe)


def sample_lines(lines: DataFrame, source_file: str | None = "samples.data",
                 dedupe: bool = True) -> DataFrame:
    """Verdict per samples.data line: ``id,f1,...,f9,label``; extra fields ignored."""
    return _load_file(lines, "samples.data", source_file, dedupe)


def typed_rows(verdicts: DataFrame, columns: list[str]) -> DataFrame:
    """The ``ok`` lines as a typed table."""
    return verdicts.filter(F.col("status") == OK).select(*columns)


def quarantine_rows(verdicts: DataFrame) -> DataFrame:
    """The rejected lines, with file, line_id, line and reason."""
    return (verdicts.filter(F.col("status") != OK)
            .select("source_file", "line_id", "line", "status"))


TYPED_COLUMNS = {
    "movies.dat": ["movie_id", "title", "genres"],
    "users.dat": ["user_id", "gender", "age", "occupation", "zip_code"],
    "ratings.dat": ["user_id", "movie_id", "rating", "ts"],
    "samples.data": ["sample_id", "features", "label"],
}

TABLE_NAMES = {"movies.dat": "movies", "users.dat": "users", "ratings.dat": "ratings",
               "samples.data": "samples"}

LOADERS = {"movies.dat": movie_lines, "users.dat": user_lines, "ratings.dat": rating_lines,
           "samples.data": sample_lines}


def _split_by_file(lines: DataFrame) -> DataFrame:
    """Each line cut of trailing spaces and CRs and split by its own file's separator."""
    cleaned = strip_trailing(F.col("line"), " \r")
    fields = (F.when(F.col("source_file") == "samples.data", literal_split(cleaned, SAMPLE_SEP))
              .otherwise(literal_split(cleaned, FIELD_SEP)))
    return lines.withColumn("_f", fields)


def _judge_all(lines: DataFrame, dedupe: bool) -> DataFrame:
    """One pass over a whole drop: split, status by each file's rules, duplicate-id rule."""
    f = _split_by_file(lines.select("line_id", "source_file", "line"))
    status = F.lit(UNKNOWN_FILE)
    for name in reversed(FILES):
        status = F.when(F.col("source_file") == name, STATUS_RULES[name]()).otherwise(status)
    f = f.withColumn("status", status)
    keyed = F.col("source_file").isin(list(DUPLICATE_KEYS)) & (F.col("status") == OK)
    f = f.withColumn("_id", F.when(keyed, _f(0).try_cast("bigint")))
    if dedupe:
        f = _first_ok_wins(f, ["source_file", "_id"])
    return f


def drop_verdicts(lines: DataFrame, dedupe: bool = True, with_key: bool = False) -> DataFrame:
    """``(source_file, line_id, line, status)`` for every line of a drop, in one scan.

    Lines of other files get ``unknown_file``.  ``with_key`` adds ``key``,
    the id the duplicate-id rule compares (null where it does not apply),
    for callers that apply the rule later (``dedupe=False``).
    """
    f = _judge_all(lines, dedupe)
    cols = ["source_file", "line_id", "line", "status"]
    return f.select(*cols, *([F.col("_id").alias("key")] if with_key else []))


def _typed_table(judged: DataFrame, source_file: str) -> DataFrame:
    typed = _typed(source_file)
    return (judged.filter((F.col("source_file") == source_file) & (F.col("status") == OK))
            .select("line_id", *[c.alias(n) for n, c in typed.items()]))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line of a drop with its status, the duplicate-id rule left to the caller."""
    return _judge_all(lines, False)


def typed_lines(judged: DataFrame, source_file: str) -> DataFrame:
    """The ``ok`` lines of one file from ``judged_lines``: line_id, line and the typed fields."""
    typed = _typed(source_file)
    return (judged.filter((F.col("source_file") == source_file) & (F.col("status") == OK))
            .select("line_id", "line", *[c.alias(n) for n, c in typed.items()]))


def _write_judged(judged: DataFrame, out_dir: str) -> None:
    out = out_dir.rstrip("/")
    judged = judged.persist()
    try:
        for name in FILES:
            add_rows(_typed_table(judged, name), f"{out}/{TABLE_NAMES[name]}")
        add_rows(quarantine_rows(judged), f"{out}/quarantine", partition_by=["source_file"])
    finally:
        judged.unpersist()


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Lines per (source_file, status)."""
    return verdicts.groupBy("source_file", "status").agg(F.count(F.lit(1)).alias("n_lines"))


def prejudged_counts(prejudged: DataFrame) -> DataFrame:
    """Lines per (source_file, final status) from verdicts made without the duplicate rule.

    ``prejudged`` holds ``source_file``, ``status`` and ``key`` (the id the
    duplicate rule compares, null where it does not apply).  Among a file's
    ``ok`` lines the first line of every id stays ``ok`` and the others are
    duplicates, so the final counts are: ``ok`` = distinct ids and
    ``duplicate`` = lines minus distinct ids.  One aggregate, no join.
    """
    agg = prejudged.groupBy("source_file", "status").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("key").alias("_k"))
    keyed = (F.col("status") == OK) & F.col("source_file").isin(list(DUPLICATE_KEYS))
    # One projection emits every output row, so no filter on the grouping
    # keys can be pushed below the aggregate (which would re-scan the input).
    entries = (F.when(keyed, F.array(
                   F.struct(F.lit(OK).alias("status"), F.col("_k").alias("n_lines")),
                   F.struct(F.lit(DUPLICATE).alias("status"), (F.col("_n") - F.col("_k")).alias("n_lines"))))
               .otherwise(F.array(F.struct(F.col("status").alias("status"), F.col("_n").alias("n_lines")))))
    return (agg.select("source_file", F.inline(entries))
            .filter(F.col("n_lines") > 0)
            .select("source_file", "status", "n_lines"))


def drop_counts(lines: DataFrame) -> DataFrame:
    """Lines per (source_file, status) of a whole drop: one scan and one aggregate."""
    return prejudged_counts(drop_verdicts(lines, dedupe=False, with_key=True))


def write_loaded_file(verdicts: DataFrame, source_file: str, table_path: str,
                      quarantine_path: str) -> None:
    """Write the typed table and the quarantine of one file.

    Both grow by the rows they lack (``sources.folders.add_rows``): a second
    delivery is added, and a rerun neither loses nor doubles a line.
    """
    verdicts = verdicts.persist()
    try:
        add_rows(typed_rows(verdicts, ["line_id"] + TYPED_COLUMNS[source_file]), table_path)
        add_rows(quarantine_rows(verdicts), quarantine_path)
    finally:
        verdicts.unpersist()


def write_drop(lines: DataFrame, out_dir: str) -> None:
    """Load all four files of a drop into ``<out_dir>/<table>`` plus one ``quarantine``.

    The lines are read and judged once and cached; the duplicate-id rule and
    all writes work from that cache.  Each table grows by the rows it lacks, so
    a rerun leaves the tables unchanged.
    """
    judged = _judge_all(lines, False).persist()
    try:
        _write_judged(_first_ok_wins(judged, ["source_file", "_id"]), out_dir)
    finally:
        judged.unpersist()
