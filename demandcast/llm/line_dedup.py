"""Site boilerplate: drop lines that a large share of a site's pages repeat.

For every site the pages that hold a line are divided by all pages of the site.  A line
above ``max_share`` and on at least ``min_pages`` pages is boilerplate.  So is a rarer line
that stands ``FAR`` standard deviations above the mean of its site's other lines and on
more than ``LEAST_SHARE`` of the pages; there, copies of one text count once, so that the
lines of a copied text stay.  A page counts a line once, however often it repeats it.  Lines
are compared whole, without the blanks at their ends; blank lines are kept.

Shares of one site's lines add up to its mean number of lines, so a site has few
boilerplate lines and their list is small.  Pages meet that list under ``SPREAD`` keys per
site, which splits a site that holds a third of all pages.

A null site counts as the site with the empty name; a null text stays null.  Repeated rows
count as pages of their own towards ``max_share``.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.stored import stored
from demandcast.tables import read_table

MAX_SHARE = 0.05
LEAST_SHARE = 0.005
FAR = 5
MIN_PAGES = 5
SPREAD = 32


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and the array ``common`` of its boilerplate lines, from ``site`` and ``text``."""
    trimmed = F.filter(F.array_distinct(F.transform(lines_of(F.col("text")), lambda line: F.trim(line))), lambda line: line != "")
    counts = pages.select("site", F.xxhash64("text").alias("own"), F.explode(trimmed).alias("line")) \
        .groupBy("site", "line").agg(F.count("*").alias("pages"), F.count_distinct("own").alias("texts")).where("pages > 1")
    totals = pages.groupBy("site").agg(F.count("*").alias("total"), F.sum(F.when(F.col("text").isNotNull(), F.size(trimmed))).alias("held"))
    repeated = stored(counts.join(totals, "site"), "repeated-lines")
    common = (F.col("pages") > max_share * F.col("total")) & (F.col("pages") >= min_pages)
    # Lines on one page are not listed: they are what the repeated lines leave of all lines.
    usual = lambda value: F.sum(F.when(common, 0).otherwise(value))
    spread = repeated.groupBy("site").agg((F.first("held") - F.sum("pages")).alias("single"), usual(F.lit(1)).alias("n"),
                                          usual(F.col("texts")).alias("s"), usual(F.col("texts") * F.col("texts")).alias("q")) \
        .withColumn("lines", F.greatest(F.col("single") + F.col("n"), F.lit(1))).withColumn("mean", (F.col("single") + F.col("s")) / F.col("lines")) \
        .select("site", (F.col("mean") + FAR * F.sqrt(F.greatest((F.col("single") + F.col("q")) / F.col("lines") - F.col("mean") ** 2, F.lit(0.0)))).alias("far"))
    frequent = (F.col("texts") >= min_pages) & (F.col("texts") > F.greatest("far", LEAST_SHARE * F.col("total")))
    return repeated.join(spread, "site").where(common | frequent).groupBy("site").agg(F.collect_set("line").alias("common"))


def without_boilerplate(docs: DataFrame, site: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` (doc_id, text, a site column) with boilerplate lines cut from ``text``, and ``lines_dropped``."""
    names = [c for c in docs.columns if c != "lines_dropped"]
    site_name = F.coalesce(F.col(site).cast("string"), F.lit(""))
    common = stored(boilerplate(docs.select(site_name.alias("site"), "text"), max_share, min_pages), "boilerplate")
    spread = common.select(F.col("site").alias("_site"), F.col("common").alias("_common"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    keyed = docs.select(*names, site_name.alias("_site"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("_part"))
    lines = lines_of(F.col("text"))
    left = F.filter(lines, lambda line: ~F.array_contains("_common", F.trim(line)))
    found = keyed.join(spread, ["_site", "_part"], "left").withColumn("_left", F.when(F.col("_common").isNotNull(), left))
    dropped = F.coalesce(F.size(lines) - F.size("_left"), F.lit(0))
    return found.withColumn("lines_dropped", F.when(F.col("_left").isNull(), 0).otherwise(dropped)) \
        .withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join("_left", "\n")).otherwise(F.col("text"))) \
        .select(*names, "lines_dropped")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs, "source")
