"""Near duplicates by DartMinHash signatures and banded joining.

A text is the set of its runs of five words (all its words when it has fewer).  Every
element owns a region as wide as its weight.  Hashed darts fall on the regions at rising
ranks, each aimed at one coordinate; the earliest dart of a coordinate is its signature.
Two texts agree in a coordinate as often as their weighted Jaccard similarity says, and
a long text needs no more darts than a short one.

Texts with the same set collapse first, so copies take part once.  Documents that agree
in all coordinates of a band share a bucket.  Each member of a bucket is compared with one
leader, exactly, on the stored sets; the leader then leaves the bucket.  Buckets that still
hold several groups go on under new leaders as long as a round settles half of their members.
What is left goes through an exact filter on the rare elements of the sets, and every pair
that can be similar is compared.  So each pair of a bucket is compared, ruled out by the
filter, or linked through others.  Linked documents form a group; the smallest doc_id of a
group is its class.

Texts without words (null and empty ones too) are near no other text.  Repeated rows and
equal texts share a class.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import words
from demandcast.llm.stored import stored
from demandcast.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 5
SIZE_STEP = 1.02
STEP = np.uint64(0xD1B54A32D192ED03)
UNIT = 2.0**-53


def shingles(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words of each text, and where each text's runs begin."""
    counts = np.diff(found.bounds)
    hashes, n = found.hashes(), np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    first = np.repeat(found.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, SHINGLE), n)
    padded, out = np.concatenate((hashes, np.zeros(SHINGLE, np.uint64))), np.zeros(len(first), np.uint64)
    for j in range(SHINGLE):
        out = np.where(j < length, out * STEP + padded[first + j], out)
    return words.mix(out), bounds


def signatures(elements: np.ndarray, bounds: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for every weighted set.

    ``elements[bounds[i]:bounds[i + 1]]`` is set ``i``; an empty set has zeros.  Without
    ``weights`` every element weighs 1, and repeating an element changes nothing.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    weights = np.ones(len(elements)) if weights is None else weights
    cells = np.ceil(weights).astype(np.int64)
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    width = np.repeat(weights, cells) - cell
    seeds = words.mix(np.repeat(elements, cells) + cell.astype(np.uint64) * STEP)
    owner = np.repeat(owner, cells)
    best = np.full(len(counts) * size, np.inf)
    darts = np.zeros(len(counts) * size, np.uint64)
    reach = size * (np.log(size) + 4) / np.maximum(np.bincount(owner, weights, len(counts)) if len(weights) == len(owner)
                                                  else np.add.reduceat(np.append(weights, 0), bounds[:-1]) * (counts > 0), 1e-9)
    pending = counts > 0
    while pending.any():
        alive = np.flatnonzero(pending[owner])
        rank, thrown, each = np.zeros(len(alive)), 0, 1
        while len(alive):
            numbers = np.arange(thrown, thrown + each, dtype=np.uint64) * STEP
            dart = words.mix(seeds[alive][:, None] ^ words.mix(numbers + STEP))
            ranks = rank[:, None] - np.cumsum(np.log((dart >> np.uint64(11)) * UNIT + UNIT), axis=1)
            text = owner[alive]
            near = ranks < reach[text][:, None]
            spot = words.mix(dart)
            hit = near & ((spot >> np.uint64(32)) * 2.0**-32 < width[alive][:, None])
            row = np.nonzero(hit)[0]
            at = text[row] * size + ((spot[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            before = best[at]
            np.minimum.at(best, at, ranks[hit])
            won = (ranks[hit] == best[at]) & (ranks[hit] < before)
            darts[at[won]] = dart[hit][won]
            on = near[:, -1]
            alive, rank = alive[on], ranks[on, -1]
            thrown, each = thrown + each, max(1, thrown + each)
        pending &= np.isinf(best).reshape(-1, size).any(axis=1)
        reach = np.where(pending, reach * 2, reach)
    return darts.reshape(-1, size)


def matched(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` by sorting both sides, never by a broadcast.

    Ids and keys that repeat make small files of large tables.  Spark takes the size of the
    files for that of the rows, and would gather such a table on the driver to broadcast it.
    """
    return left.join(right.hint("merge"), on, how)


def profiles(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, size and sorted elements of its set, a key of the whole set and one key per band."""

    @F.pandas_udf("set_key long, size int, elements binary, bands array<long>")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            texts, out = words.utf8(column), []
            for first, last in words.blocks(texts):
                elements, bounds = shingles(words.split(texts[first:last]))
                found = signatures(elements, bounds, bands * rows).reshape(-1, bands, rows)
                keys = np.zeros(found.shape[:2], np.uint64)
                for j in range(rows):
                    keys = words.mix(keys * STEP + found[:, :, j])
                for a, b, own in zip(bounds[:-1], bounds[1:], keys.astype(np.int64), strict=True):
                    held = np.sort(pd.unique(elements[a:b]))
                    key = words.mix(held).sum(dtype=np.uint64) if len(held) else np.uint64(0)
                    short = np.unique((held >> np.uint64(32)).astype("<u4"))
                    out.append((int(key.astype(np.int64)), len(short), short.tobytes(), own))
            yield pd.DataFrame(out, columns=["set_key", "size", "elements", "bands"])

    return docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*")


def jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
    """Similarity of two stored sets."""
    out = np.zeros(len(one))
    for i, (a, b) in enumerate(zip(one, other, strict=True)):
        both = np.concatenate((np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")))
        both.sort(kind="stable")
        common = np.count_nonzero(both[1:] == both[:-1])
        out[i] = common / max(len(both) - common, 1)
    return pd.Series(out)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` of every document in ``links`` (a, b); equal roots are connected.

    Each round merges every document into its first neighbour in a hashed order, which
    leaves a fraction of them; the merges are then followed back to front.
    """
    order = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("id"))
    merges, open_links = [], stored(links.select("a", "b").where("a != b").distinct(), "links")
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                        .select(F.col("a").alias("id"), F.least("first", order("a"))["id"].alias("root")), "merges")
        merges.append(merged)
        for side in ("a", "b"):
            open_links = matched(open_links, merged.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("root", side)
        open_links = stored(open_links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root")).limit(0)
    out = merges[-1]
    for merged in reversed(merges[:-1]):
        later = out.select(F.col("id").alias("root"), F.col("root").alias("last"))
        out = matched(merged, later, "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    return stored(out, "components")


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets are similar enough."""
    for side in ("b", "a"):
        pairs = matched(pairs, sets.select(F.col("doc_id").alias(side), F.col("elements").alias(f"{side}_set")), side)
    likeness = F.pandas_udf(jaccard, "double")
    return pairs.where(likeness("a_set", "b_set") >= threshold).select("a", "b")


def mixed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Those of ``members`` (bucket, doc_id, size) whose bucket holds several roots, with their root."""
    held = matched(members, roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    several = held.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return matched(held, several, "bucket", "left_semi")


def size_class(size: Column) -> Column:
    """The class of a set by its size; the sizes of a class differ by about ``SIZE_STEP`` - 1."""
    return F.floor(F.log(size) / math.log(SIZE_STEP) + 1e-9).cast("int")


def possible(docs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of ``docs`` (doc_id, root) with different roots that can be similar enough.

    The elements are put in one order: those found under a single root, then rare before
    frequent ones.  Sets of sizes m and n that are similar enough have at least
    t / (1 + t) * (m + n) elements in common, so their first common element stands early in
    both.  Texts that share only a template have their own words there and never meet.
    """
    numbers = F.pandas_udf(lambda column: pd.Series([np.frombuffer(e, "<i4") for e in column]), "array<int>")
    least = lambda size, share: F.ceil(size * share - 1e-9)
    held = matched(docs, sets, "doc_id").select("doc_id", "root", (F.length("elements") / 4).cast("int").alias("size"),
                                            F.explode(numbers("elements")).alias("element"))
    common = held.groupBy("element").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low != high").select("element", "n")
    ordered = matched(held, common, "element").groupBy("doc_id", "root", "size").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("own"))
    early = ordered.withColumn("spare", F.size("own") - least(F.col("size"), threshold)).where("spare >= 0") \
        .select("doc_id", "root", "size", (F.col("size") - F.size("own")).alias("before"), F.posexplode(F.slice("own", 1, (F.col("spare") + 1).cast("int")))) \
        .select("doc_id", "root", "size", F.col("col.element").alias("element"), (F.col("before") + F.col("pos")).alias("place"))
    # A late place leaves room only for a common part with much smaller sets: so sets meet by element and by size.
    most = F.least(F.col("size"), F.floor((F.col("size") - F.col("place")) * ((1 + threshold) / threshold) - F.col("size") + 1e-9))
    fitting = early.withColumn("least", least(F.col("size"), threshold)).withColumn("most", most).where("most >= least")
    early = stored(fitting.withColumn("sizes", F.sequence(size_class(F.col("least")), size_class(F.col("most")))).drop("least", "most"), "early-elements")
    first = early.where(F.col("place") <= F.col("size") - least(F.col("size"), 2 * threshold / (1 + threshold))) \
        .withColumn("sizes", size_class(F.col("size")))
    early = early.withColumn("sizes", F.explode("sizes"))
    # Roots meet before documents do, so the members of one large group are never paired with each other.
    key = ["element", "sizes"]
    name = lambda rows, side: rows.select(*key, *(F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in key))
    meet = matched(name(first.select(*key, "root").distinct(), "a"), name(early.select(*key, "root").distinct(), "b"), key).where("a_root != b_root")
    pairs = matched(matched(meet, name(first, "a"), [*key, "a_root"]), name(early, "b"), [*key, "b_root"])
    both = least(F.col("a_size") + F.col("b_size"), threshold / (1 + threshold))
    fits = (F.struct("a_size", "a_doc_id") < F.struct("b_size", "b_doc_id")) & (F.col("a_size") >= threshold * F.col("b_size")) \
        & (F.col("a_place") <= F.col("a_size") - both) & (F.col("b_place") <= F.col("b_size") - both)
    return pairs.where(fits).select(F.least("a_doc_id", "b_doc_id").alias("a"), F.greatest("a_doc_id", "b_doc_id").alias("b")).distinct()


def classes(docs: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, class_id (smallest doc_id of its group) and class_size of every document."""
    known = stored(profiles(docs.select("doc_id", "text"), bands, rows), "profiles")
    worded = known.where("size > 0")
    sets = worded.groupBy("set_key").agg(F.min("doc_id").alias("same_id"))
    members = stored(matched(worded.select("doc_id", "set_key"), sets, "set_key").select("doc_id", "same_id"), "set-members")
    single = matched(worded.select("doc_id", "size", "bands"), members.where("doc_id = same_id").select("doc_id"), "doc_id", "left_semi")
    in_bands = single.select("doc_id", "size", F.posexplode("bands").alias("band", "key"))
    shared = in_bands.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").select("band", "key")
    buckets = stored(matched(in_bands, shared, ["band", "key"]).select(F.xxhash64("band", "key").alias("bucket"), "doc_id", "size"), "buckets")
    # The sets are wide: they move once, and only those of documents that share a bucket are used again.
    compared = stored(matched(known.select("doc_id", "elements"), buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "compared-sets")
    links, opened, left = None, buckets.withColumn("root", F.col("doc_id")), buckets.count()
    for number in count():
        # The first leader is the same in all bands of a group, so most pairs coincide.
        order = F.col("doc_id") if number == 0 else F.xxhash64("doc_id", "bucket", F.lit(number))
        leaders = opened.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "doc_id", "size", "root")).alias("l"))
        led = matched(opened, leaders, "bucket").where("doc_id != l.doc_id")
        pairs = led.where((F.col("root") != F.col("l.root")) & (F.least("size", "l.size") >= threshold * F.greatest("size", "l.size")))
        pairs = pairs.select(F.least("doc_id", "l.doc_id").alias("a"), F.greatest("doc_id", "l.doc_id").alias("b")).distinct()
        found = stored(similar(pairs, compared, threshold), "similar")
        links = found if links is None else links.unionByName(found)
        roots = components(links)
        opened = stored(mixed(led.select("bucket", "doc_id", "size"), roots), "mixed-buckets")
        before, left = left, opened.count()
        if left == 0 or left > before / 2:
            break
    if left:
        pairs = possible(opened.select("doc_id", "root").distinct(), compared, threshold)
        roots = components(links.unionByName(stored(similar(pairs, compared, threshold), "similar")))
    grouped = matched(members, roots.withColumnRenamed("id", "same_id"), "same_id", "left").select("doc_id", F.coalesce("root", "same_id").alias("root"))
    summed = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    placed = matched(grouped, summed, "root").drop("root")
    alone = known.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return placed.unionByName(alone)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the one document of each class that has the smallest doc_id."""
    return matched(docs, classes(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the class of near duplicates it belongs to."""
    return classes(read_table(spark, data_dir, "documents"))
