"""Lines that a site repeats on many of its pages: menus, notices, footers.

A line is judged against its own site: the pages of the site that hold it,
divided by all pages of the site.  Pages with the same text count as one, so
that copying a page does not turn its content into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.arrays import documents
from reelframe.session import job_folder
from reelframe.sources.folders import write_attempt

#: Share of a site's other pages that a line surely exceeds if it is boilerplate.  On sites of 500
#: pages, 98 % of the lines stand on one page and 0.5 % on a hundredth of the pages or more.
BOILERPLATE_RATIO = 0.005
#: How sure the share must be: standard errors of a one-sided 95 % bound.
CERTAINTY = 1.645

#: ASCII white space, which surrounds lines and separates words.
SPACE = " \t\n\x0b\x0c\r"
#: A run of anything but ASCII white space.
WORD = "[^ \\t\\n\\x0B\\f\\r]+"


def least_share(others: Column, pages: Column) -> Column:
    """Lower bound (Wilson) of the share that ``others`` of ``pages`` stand for; 0 without pages."""
    z, n = CERTAINTY, F.greatest(pages, F.lit(1)).cast("double")
    share = others / n
    spread = F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - z * spread) / (1 + z * z / n)


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                           ratio: float = BOILERPLATE_RATIO) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text, and ``n_lines_dropped``.

    Seen from one page, a line is boilerplate if more than ``ratio`` of the
    site's other pages hold it, by a lower confidence bound of that share: on
    a small site, fewer pages must agree, but a larger part of them.  A line
    counts once for each distinct text and compares without surrounding ASCII
    white space; blank lines are never boilerplate.  Pages without a site form
    a site of their own.  Null texts stay null.  Lines on a smaller share of
    every site's pages stay, however many sites have them: mostly short
    sentences, and notices such as "All rights reserved." on a few pages each.

    A page that would lose more than half of its words stays whole: what it
    shares with others is its content, as in slightly edited copies of one
    page, and removing near duplicates can then keep one of them.

    A site has at most (mean lines a page) / ``ratio`` boilerplate lines, so
    one array a site holds them.  That table is stored first: where it turns
    out small it is broadcast and only line hashes are shuffled, else adaptive
    execution splits large sites.
    """
    site, text = docs[site_col], docs[text_col]
    hashes = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.btrim(line, F.lit(SPACE))))
    blank = F.xxhash64(F.lit(""))
    page = F.xxhash64(text)
    distinct = (docs.select(site.alias("site"), page.alias("page"), F.array_distinct(hashes).alias("lines"))
                .dropDuplicates(["site", "page"]))
    held = (distinct.select("site", F.explode("lines").alias("line"))
            .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") > 1)
            .where(F.col("line") != blank))
    pages = (docs.select(site.alias("of"), page.alias("page")).distinct()
             .groupBy("of").agg(F.count("*").alias("pages")))
    common = (held.join(pages, F.col("site").eqNullSafe(F.col("of")))
              .where(least_share(F.col("n") - 1, F.col("pages") - 1) > ratio)
              .groupBy("site").agg(F.collect_list("line").alias("common"))
              .select(F.struct("site", "common").alias("boilerplate of site")))
    spark = docs.sparkSession
    common = spark.read.parquet(write_attempt(common, job_folder(spark, "boilerplate")))

    lines = F.split(text, "\n")
    common_lines = F.col("boilerplate of site.common")
    kept = F.filter(lines, lambda line: ~F.array_contains(common_lines, F.xxhash64(F.btrim(line, F.lit(SPACE)))))
    joined = docs.join(common, site.eqNullSafe(F.col("boilerplate of site.site")), "left").withColumn(
        "rest of page", F.when(common_lines.isNotNull() & text.isNotNull(), F.struct(
            F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("dropped"))))
    left = F.col("rest of page.text")
    cut = (F.col("rest of page.dropped") > 0) & (2 * F.regexp_count(left, F.lit(WORD)) >= F.regexp_count(text, F.lit(WORD)))
    rest = [F.when(cut, left).otherwise(text).alias(c) if c == text_col else docs[c]
            for c in docs.columns if c != "n_lines_dropped"]
    return joined.select(*rest, F.when(cut, F.col("rest of page.dropped")).otherwise(0).alias("n_lines_dropped"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, cut by the lines that many documents of their source share."""
    return drop_boilerplate_lines(documents(spark, tables_dir))


_BARE_LINE = "trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (SELECT doc_id, source, text AS page, unnest(string_split(text, chr(10))) AS line,
                      generate_subscripts(string_split(text, chr(10)), 1) AS position FROM documents),
pages AS (SELECT source, count(*) AS pages FROM (SELECT DISTINCT source, text FROM documents) GROUP BY ALL),
held AS (SELECT l.source, {_BARE_LINE} AS line, count(DISTINCT page) - 1 AS others, any_value(pages) - 1.0 AS n
         FROM lines l JOIN pages p ON l.source IS NOT DISTINCT FROM p.source GROUP BY ALL),
common AS (SELECT source, line FROM held WHERE line != '' AND others > 0
           AND (others / n + {CERTAINTY ** 2 / 2} / n - {CERTAINTY} * sqrt(
                others / n * (1 - others / n) / n + {CERTAINTY ** 2 / 4} / (n * n))) / (1 + {CERTAINTY ** 2} / n)
               > {BOILERPLATE_RATIO}),
kept AS (SELECT doc_id, string_agg(line, chr(10) ORDER BY position) AS text, count(*) AS n FROM lines l
         WHERE NOT EXISTS (SELECT 1 FROM common c WHERE c.source IS NOT DISTINCT FROM l.source
                           AND c.line = {_BARE_LINE.replace("line", "l.line")}) GROUP BY doc_id),
cut AS (SELECT d.*, coalesce(k.text, '') AS rest, len(string_split(d.text, chr(10))) - coalesce(k.n, 0) AS dropped
        FROM documents d LEFT JOIN kept k USING (doc_id)),
judged AS (SELECT *, text IS NOT NULL AND 2 * len(regexp_extract_all(rest, '{WORD}'))
                     >= len(regexp_extract_all(text, '{WORD}')) AS is_cut FROM cut)
SELECT doc_id, CASE WHEN is_cut THEN rest ELSE text END AS text, lang, source, n_chars,
       CASE WHEN is_cut THEN dropped ELSE 0 END AS n_lines_dropped
FROM judged
"""
