"""Exact duplicates found through an extendible-hash index on the shared folder.

Texts count as equal when they agree after deleting the characters in ``BLANKS``.
The index holds one entry per distinct text under its 64-bit key:

* Texts are summed by key *and* text, so bytes decide, not the key: two texts with
  one key form a chain of two entries.  Copies are summed in each task before they
  move, so a text held by a third of all rows sends one row per task.
* The top bits of the key name a slot of the directory.  A bucket that holds more
  than ``capacity`` entries splits on its next bit, which doubles the directory when
  the bucket already used all its bits.  Copies never overfill a bucket.
* Buckets are ranges of keys.  The entries are written in that order, each range by
  the task that owns it, so a later lookup of some keys reads few row groups.

Null texts are empty texts, and all empty texts are copies of each other.  Of equal
texts the row with the most characters stays, then the smallest ``doc_id``.  An empty
table gives an empty result.  Other columns of the input are carried through
unread; those named like a column of the result are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.stored import stored
from demandcast.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
CAPACITY = 4096
MAX_DEPTH = 16
ID_RANGE = "18446744073709551616"
RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def entries(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its key, SHA-256, number of copies and the row that stays."""
    text = F.coalesce("text", F.lit(""))
    # Longest text first, then smallest id, as one number: fixed-size sums stay in a hash table.
    rank = F.char_length(text).cast("decimal(38,0)") * F.lit(ID_RANGE).cast("decimal(20,0)") - F.col("doc_id")
    rows = docs.select(normalised(F.col("text")).alias("body"), rank.cast("decimal(38,0)").alias("rank"))
    summed = rows.groupBy(F.xxhash64("body").alias("key"), "body").agg(F.count("*").alias("group_size"), F.max("rank").alias("rank"))
    length = F.round(F.col("rank") / F.lit(ID_RANGE).cast("decimal(20,0)"))
    keep = length.cast("decimal(38,0)") * F.lit(ID_RANGE).cast("decimal(20,0)") - F.col("rank")
    return summed.select("key", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "group_size",
                         keep.cast("long").alias("keep_id"))


def slot(key: Column) -> Column:
    """The first ``MAX_DEPTH`` bits of a key, as a number from 0."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def split_buckets(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """Split overfull buckets until all fit: (first slot, depth) of each, in key order."""
    done, open_buckets = [], [(0, 0, sorted(counts.items()))]
    while open_buckets:
        first, depth, held = open_buckets.pop()
        if depth == MAX_DEPTH or sum(n for _, n in held) <= capacity:
            done.append((first, depth))
            continue
        middle = first + (1 << (MAX_DEPTH - depth - 1))
        open_buckets.append((first, depth + 1, [x for x in held if x[0] < middle]))
        open_buckets.append((middle, depth + 1, [x for x in held if x[0] >= middle]))
    return sorted(done)


def directory(index_entries: DataFrame, capacity: int) -> DataFrame:
    """The bucket of every slot: at most 2**MAX_DEPTH rows, whatever the size of the corpus."""
    counts = {r["slot"]: r["count"] for r in index_entries.groupBy(slot(F.col("key")).alias("slot")).count().collect()}
    buckets = split_buckets(counts, capacity)
    rows = index_entries.sparkSession.createDataFrame(buckets, "bucket long, depth int")
    last = F.col("bucket") + F.pow(F.lit(2), MAX_DEPTH - F.col("depth")).cast("long") - 1
    return rows.select(F.explode(F.sequence("bucket", last)).alias("slot"), "bucket", "depth")


def build_index(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The stored index of ``docs``: ``entries`` with the bucket that holds each."""
    summed = stored(entries(docs), "exact-entries")
    placed = summed.withColumn("slot", slot(F.col("key"))) \
        .join(F.broadcast(directory(summed, capacity)), "slot").drop("slot")
    return stored(placed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "exact-index")


def groups(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size, kept and text_sha256.

    Rows find their entry by key and SHA-256.  A text with very many copies makes one
    key large on this side; adaptive execution splits such a key over several tasks.
    """
    body = normalised(F.col("text"))
    names = [c for c in docs.columns if c.lower() not in RESULT]
    keyed = docs.select(*names, F.xxhash64(body).alias("_key"), F.sha2(body.cast("binary"), 256).alias("text_sha256"))
    index = build_index(docs, capacity).select(F.col("key").alias("_key"), "text_sha256", "group_size", "keep_id")
    return keyed.join(index, ["_key", "text_sha256"]).withColumn("kept", F.col("doc_id") == F.col("keep_id")).select(*names, *RESULT)


def without_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = build_index(docs, capacity).select(F.col("keep_id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its group of equal texts and the row that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The same result by plain grouping, in DuckDB's dialect.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS kept,
       sha256(body) AS text_sha256
FROM t
"""
