"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis); within a source the smallest keys come first, and
a running sum of sizes decides how far the source's target reaches.  A target
above the source's size takes whole epochs of all documents first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.arrays import documents, word_count
from reelframe.session import cut_lineage
from reelframe.sources.tables import table_path

#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of all text, and the most epochs of one source.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
#: How much more likely documents judged good and poor are drawn than unjudged ones.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.5
#: Documents that one task orders at a time.
ROWS_PER_CELL = 50_000


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source (source, source_size).

    The mix has ``share`` of all sizes, split by weight.  A source gives at
    most ``most_epochs`` times its size; what it can't give is shared by
    weight among the others.  So a target is the smaller of that limit and
    weight x level, with one level for all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limits = (sizes.withColumn("number", F.row_number().over(order))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 ((F.col("number") - 1) % len(weights) + 1).cast("int")))
              .withColumn("limit", most_epochs * F.col("source_size")))
    # With the first n sources by limit / weight at their limits, the others share the rest.
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    levels = (limits.withColumn("full", F.sum("limit").over(tightest) - F.col("limit"))
              .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(tightest) + F.col("weight"))
              .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
              .withColumn("held", F.col("limit") / F.col("weight") > F.col("level")))
    level = F.min(F.when(F.col("held"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)
    return (levels.withColumn("shared", level["level"])
            .select("source", "source_size", "number",
                    F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), "limit")).alias("target")))


def mix_sources(docs: DataFrame, size: Column, quality: Column | None = None, id_col: str = "doc_id",
                source_col: str = "source", seed: int = 7, rows_per_cell: int = ROWS_PER_CELL, **shares) -> DataFrame:
    """How much of each document the mix takes: id, source, size, source_size, target, epochs, part.

    ``epochs`` counts whole repeats and ``part`` the units of one more, partial
    repeat: all of the document, none, or its beginning where the target is
    reached.  ``quality`` is a positive weight (null or less: 1).  Documents
    without a source form one source, the last.  The same rows and seed give
    the same mix; rows that repeat an id count as documents of their own.

    A source may hold any share of the rows: its keys are dealt into cells by
    value, cells are summed first, and only a cell is ordered in one task.
    """
    quality = F.coalesce(F.when(quality > 0, quality), F.lit(1.0)) if quality is not None else F.lit(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    size.cast("long").alias("size"), (-F.log(uniform) / quality).alias("key")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(per_source.drop("n"), **shares)
    cells = per_source.select(F.col("source").alias("of"),
                              F.ceil(F.col("n") / rows_per_cell).alias("cells"))
    targets = targets.join(cells, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("source", "of")

    dealt = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * F.col("cells"))))
    sums = dealt.groupBy("number", "cell").agg(F.sum("size").alias("in_cell"))
    before = sums.select("number", "cell", (F.sum("in_cell").over(Window.partitionBy("number").orderBy("cell"))
                                            - F.col("in_cell")).alias("before"))
    running = Window.partitionBy("number", "cell").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    return (dealt.join(before, ["number", "cell"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)))
            .withColumn("epochs", epochs.cast("int"))
            .withColumn("part", F.greatest(F.lit(0), F.least("size", rest - F.col("before"))))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
                    "target", "epochs", "part"))


def with_quality(docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the sampling weight of each document, ``quality weight``, from the table of labels."""
    labels = (docs.sparkSession.read.parquet(table_path(tables_dir, "labels"))
              .groupBy(F.col("doc_id").alias("labelled document"))
              .agg(F.when(F.max("quality") == 1, GOOD_WEIGHT).when(F.max("quality") == 0, POOR_WEIGHT)
                   .alias("quality weight")))
    return docs.join(labels, docs["doc_id"] == labels["labelled document"], "left").drop("labelled document")


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = documents(spark, tables_dir).select("doc_id", "source", word_count("text").alias("size"))
    mix = mix_sources(with_quality(docs, tables_dir), F.col("size"), F.col("quality weight"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"), "source")
