"""URL filter: domain rules first, then two character language models.

A rule is a host and the start of a path, like ``example.net/en/``.  It holds for the
host and its subdomains; of several rules the longest decides.  The urls that a rule
decides teach two Markov models, one of accepted and one of rejected urls.  Each predicts a
character from up to four before it, and mixes in shorter contexts where a long one is
rare.  A url without a rule is allowed when its mean log-likelihood difference per
character reaches a threshold, chosen on a fifth of the ruled urls that was not learnt from.

Counts are kept for every run of characters that the urls hold, in a stored table that grows
with them.  Urls meet it under their own runs, so unrelated contexts never share a count.

A null url, or one without ``://``, has an empty host and path, no rule and a difference of
0, which is compared with the threshold like any other.  Repeated urls are judged alike and
count as often as they occur.  Without ruled urls of both verdicts the difference and the
threshold are 0, so every url without a rule is allowed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.stored import stored
from demandcast.tables import read_table

BLOCK = ("net/", "example.com/de/")
ALLOW = ("example.net/en/", "org/fr/")

ORDERS = 5
STRENGTH = 2.0
BINS, SPAN = 400, 4.0
VERDICTS = ("block", "allow")


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def longest_rule(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest of ``rules`` that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def runs(addresses: DataFrame) -> DataFrame:
    """``addresses`` with one row per character: the ``run`` of it and the four before it.

    Zero characters stand before the start and for the end.
    """
    padded = F.concat(F.lit("\0" * (ORDERS - 1)), "address", F.lit("\0"))
    places = F.sequence(F.lit(1), F.char_length("address") + 1)
    return addresses.withColumn("run", F.explode(F.transform(places, lambda at: F.substr(padded, at, F.lit(ORDERS)))))


def learnt(addresses: DataFrame) -> DataFrame:
    """``run`` and its log-likelihood difference ``gain``, for every run of ``addresses``.

    ``addresses`` has how often each address counts as blocked and as allowed.  A run that
    neither model has seen falls back on its shorter ends.
    """
    counts = stored(runs(addresses).groupBy("run").agg(*(F.sum(v).alias(v) for v in VERDICTS)), "url-runs")
    known = None
    for size in range(1, ORDERS + 1):
        ends = counts.groupBy(F.substring("run", ORDERS + 1 - size, size).alias("run")).agg(*(F.sum(v).alias(v) for v in VERDICTS))
        context = Window.partitionBy(F.substring("run", 1, size - 1))
        ends = ends.select("run", F.substring("run", 2, size - 1).alias("shorter"), *VERDICTS, *(F.sum(v).over(context).alias(f"{v}_all") for v in VERDICTS))
        if known is not None:
            ends = ends.join(known, "shorter")
        before = {v: F.lit(1 / 256) if known is None else F.col(f"{v}_p") for v in VERDICTS}
        likely = ends.select("run", *(((F.col(v) + STRENGTH * before[v]) / (F.col(f"{v}_all") + STRENGTH)).alias(f"{v}_p") for v in VERDICTS))
        known = likely.withColumnRenamed("run", "shorter")
    return stored(likely.select("run", (F.log("allow_p") - F.log("block_p")).alias("gain")), "url-model")


def with_difference(addresses: DataFrame) -> DataFrame:
    """``addresses`` (address, verdict, held, pages; one row each) with the models' ``difference``."""
    taught = addresses.select("address", *(F.when((F.col("verdict") == v) & ~F.col("held"), F.col("pages")).otherwise(0).alias(v) for v in VERDICTS))
    if not all(taught.agg(*(F.max(v) for v in VERDICTS)).first()):
        return addresses.withColumn("difference", F.lit(0.0))
    own = runs(addresses.where("address != ''").select("address")).groupBy("address", "run").agg(F.count("*").alias("n"))
    sums = own.join(learnt(taught), "run").groupBy("address").agg((F.sum(F.col("n") * F.col("gain")) / F.sum("n")).alias("difference"))
    return addresses.join(sums, "address", "left").withColumn("difference", F.coalesce("difference", F.lit(0.0)))


def calibrated(seeds: DataFrame) -> float:
    """The threshold that best parts accepted from rejected urls, both counting alike."""
    level = F.floor((F.least(F.greatest("difference", F.lit(-SPAN)), F.lit(SPAN)) + SPAN) / (2 * SPAN) * BINS).alias("bin")
    found = seeds.groupBy("verdict", level).agg(F.sum("pages").alias("pages")).collect()
    counts = np.zeros((2, BINS + 1))
    for row in found:
        counts[VERDICTS.index(row["verdict"]), row["bin"]] += row["pages"]
    if not counts.sum(axis=1).all():
        return 0.0
    share = counts / counts.sum(axis=1, keepdims=True)
    right = np.concatenate(([0], np.cumsum(share[0]))) + np.concatenate((np.cumsum(share[1][::-1])[::-1], [0]))
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(best[len(best) // 2] / BINS * 2 * SPAN - SPAN)


def judged(pages: DataFrame, block: tuple[str, ...] = BLOCK, allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """``pages`` with host, path, rule, verdict and the models' difference for ``url``."""
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "difference", "address")]
    host, path = parts(F.col("url"))
    ruled = pages.select(*names, host.alias("host"), path.alias("path")) \
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), (*block, *allow))) \
        .withColumn("verdict", F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")) \
        .withColumn("address", F.concat("host", "path"))
    held = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    addresses = stored(ruled.groupBy("address", "verdict").agg(F.count("*").alias("pages")).withColumn("held", held), "addresses")
    scored = stored(with_difference(addresses), "scored-addresses")
    threshold = calibrated(scored.where("verdict IS NOT NULL AND held"))
    by_model = F.when(F.col("difference") >= threshold, "allow").otherwise("block")
    return ruled.join(scored.select("address", "difference"), "address") \
        .withColumn("verdict", F.coalesce("verdict", by_model)).drop("address")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict", "difference")
