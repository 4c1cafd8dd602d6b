"""Relational operators that Spark has no single call for.

All of them are compositions of DataFrame calls, so Catalyst still prunes
columns, pushes filters and picks join strategies from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.session import cut_lineage


def rows_at_min(df: DataFrame, col: str, materialise: bool = True) -> DataFrame:
    """Every row whose ``col`` equals the minimum of ``col``; ties all stay.

    The minimum is a scalar subquery (one value), so no window over a single
    partition and no join is needed.  The input is read twice (for the
    minimum and for the rows), so by default it is first materialised once
    in the checkpoint folder; pass ``materialise=False`` for inputs that are
    cheap to recompute.  Rows with a null ``col`` never match.
    """
    if materialise:
        df = cut_lineage(df)
    lowest = df.select(F.min(col)).scalar()
    return df.filter(F.col(col) == lowest)


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``, numbered from 1.

    Written as ``row_number() <= n`` so that Spark plans a partial
    window-group limit before the shuffle: a hot key sends at most ``n`` rows
    per map task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).filter(F.col(pos_col) <= n)


def rows_named(df: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` whose ``keys`` stand in ``wanted``, the side with far fewer keys.

    Each task hashes its keys of ``wanted`` and lets the rows of ``df`` pass by,
    so its memory does not grow with ``df``, which a merge join would sort.
    """
    return df.join(wanted.select(*keys).hint("shuffle_hash"), list(keys), "left_semi")


def nest_rows(df: DataFrame, key: str, fields: Sequence[str], bag: str) -> DataFrame:
    """One row per ``key`` with all of its rows as an array of structs.

    The order within a bag is open.  The aggregation is partial, so map tasks
    pre-combine before the shuffle.  A whole group ends
    up in one array value, which cannot spill: use it only where the nested
    rows are the wanted result.
    """
    return df.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias(bag))


def numbered(df: DataFrame, order: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """``df`` in one order over all partitions, numbered from 1 without gaps.

    Rows are sorted by range partition and stored; each then adds its place in
    its partition to the number of rows in the partitions before.  The result
    keeps those partitions, so files written from it follow the order by name.
    """
    ordered = cut_lineage(df.orderBy(*order)).withColumn("_part", F.spark_partition_id())
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_of")) - F.col("_n")
    # One row for each partition.
    return (ordered.withColumn("_place", place)
            .join(F.broadcast(counts.select("_of", before.alias("_before"))), F.col("_part") == F.col("_of"))
            .withColumn(pos_col, F.col("_before") + F.col("_place") + 1)
            .drop("_part", "_of", "_before", "_place"))


#: Seconds of a heavy key that one task orders at once, and the rows that make a key heavy.
SPAN, HEAVY_ROWS = 86_400, 1_000_000
#: Groups of keys whose rows are counted together to find out which keys may be heavy.
KEY_GROUPS = 65_536


def heavy_keys(df: DataFrame, key: str, rows: int = HEAVY_ROWS) -> DataFrame | None:
    """The values of ``key`` that more than ``rows`` rows share; None if there are none.

    Only keys of groups with that many rows are counted one by one.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    crowded = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows)
    groups = [r["_group"] for r in crowded.select("_group").collect()]
    if not groups:
        return None
    counts = df.filter(group.isin(groups)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > rows).select(key)


def with_totals_before(df: DataFrame, keys: Sequence[str], time: str, value: str,
                       heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``df`` with the number and sum of ``value`` of all earlier rows of the same key.

    For each of ``keys`` there are two columns, ``<key>_n`` and ``<key>_sum``;
    earlier means a smaller whole ``time``.  Rows are shuffled once for each
    key.  A key with more than ``heavy_rows`` rows is dealt by day, and the
    totals of its earlier days are added, so no task orders all of its rows.
    Rows with a null key are left out; ``time`` and ``value`` must not be null.
    """
    day = F.floor(F.col(time) / SPAN)
    df = df.dropna(subset=list(keys))
    result = df
    for key in keys:
        heavy = heavy_keys(df, key, heavy_rows)
        if heavy is None:
            result = result.withColumns({f"{key}_day": F.lit(None).cast("long"), f"{key}_n": F.lit(0).cast("long"),
                                         f"{key}_sum": F.lit(0.0)})
            continue
        earlier = Window.partitionBy(key).orderBy(f"{key}_day").rowsBetween(Window.unboundedPreceding, -1)
        days = (df.join(F.broadcast(heavy), key, "left_semi").groupBy(key, day.alias(f"{key}_day"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
                .select(F.col(key).alias("_key"), f"{key}_day", F.sum("_n").over(earlier).alias(f"{key}_n"),
                        F.sum("_s").over(earlier).alias(f"{key}_sum")))
        # A row for each day of the few heavy keys.
        result = result.join(F.broadcast(days), (F.col(key) == F.col("_key")) & (day == F.col(f"{key}_day")), "left").drop("_key")
    for key in keys:
        before = Window.partitionBy(key, f"{key}_day").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
        result = result.withColumns({
            f"{key}_n": F.coalesce(f"{key}_n", F.lit(0)) + F.count(F.lit(1)).over(before),
            f"{key}_sum": F.coalesce(f"{key}_sum", F.lit(0.0)) + F.coalesce(F.sum(value).over(before), F.lit(0.0)),
        }).drop(f"{key}_day")
    return result


#: Parts that ``spread_join`` deals each key's rows into.
SPREAD = 16


def spread_join(df: DataFrame, other: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``df`` joined with ``other``, for a ``key`` that a large share of ``df`` may have in common.

    The rows of a key are dealt over several tasks by their ``by``, and
    ``other``, the far smaller side, is repeated for each.
    """
    parts = other.withColumn("_part", F.explode(F.lit(list(range(SPREAD)))))
    return (df.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
            .join(parts, [key, "_part"], how).drop("_part"))


def cogroup(left: DataFrame, right: DataFrame, key: str,
            left_fields: Sequence[str], right_fields: Sequence[str],
            left_bag: str, right_bag: str) -> DataFrame:
    """Cogroup: one row per key of either side with a bag of whole rows from each.

    Each side is aggregated first (so a join never multiplies bag contents),
    then the two one-row-per-key results are full-outer joined.  A side with
    no rows for a key gives an empty array, never null.  Null keys group
    within one input but not across inputs, as a plain full outer join does.
    """
    lb = nest_rows(left, key, left_fields, left_bag).withColumnRenamed(key, "_lk")
    rb = nest_rows(right, key, right_fields, right_bag).withColumnRenamed(key, "_rk")
    empty_l = F.array().cast(lb.schema[left_bag].dataType)
    empty_r = F.array().cast(rb.schema[right_bag].dataType)
    return (lb.join(rb, F.col("_lk") == F.col("_rk"), "full_outer")
              .select(F.coalesce("_lk", "_rk").alias(key),
                      F.coalesce(left_bag, empty_l).alias(left_bag),
                      F.coalesce(right_bag, empty_r).alias(right_bag)))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                value_cols: Sequence[str], count_col: str | None = None) -> DataFrame:
    """One row per key: the values of the row that is greatest under ``order``.

    Implemented as ``max(struct(order..., values...))``, an ordinary partial
    aggregate, so duplicates and hot keys are combined map-side and no sort
    of whole groups is needed.  ``order`` columns must be non-null (encode
    null ranking explicitly).
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in value_cols])
    aggs = [F.max(packed).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_best")[c].alias(c) for c in value_cols]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)
