"""Prefix trie of conversations, built and summed up by Van Emde Boas recursion.

Conversations that begin with the same turns share nodes: a node of depth d stands for one
distinct sequence of first d turns.  All sequences are cut at half of the greatest depth.  The
part above the cut gets a name, and each part below it hangs from the name above.  Equal
parts merge with their counts, so a beginning that many conversations share goes on as one
row.  The upper trie and all lower forests are then cut in the same way, all at once, until
each part is one turn: after log2(depth) steps every row is a node.

Totals of subtrees go upward along the same cuts, the widest first: what hangs below a cut is
summed and grafted on the node at the cut.

Only digests and lengths of turns move, 24 bytes a turn; a conversation must fit a row in that
form.  Turns with equal numbers are ordered by their digests.  Null roles and texts are
empty.  Conversations without turns count at the root.  No conversations give no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.stored import stored

ROOT = b"root"
ID_BLOCK = 16


def digest(*parts: Column) -> Column:
    """The first 16 bytes of a SHA-256 over binary ``parts``."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def named(root: Column, turns: Column) -> Column:
    """Name of the node that ``turns`` lead to from the node ``root``."""
    return digest(root, F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["key"])), "")))


def sequences(turns: DataFrame) -> DataFrame:
    """conv_id, its ``turns`` in order as (key, size), and a key of the ``whole`` sequence."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text).cast("long")
    turn = F.struct("turn", digest(F.octet_length(role).cast("string").cast("binary"), F.encode(F.concat(F.lit(" "), role, text), "UTF-8")).alias("key"),
                    size.alias("size"))
    rows = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    ordered = rows.select("conv_id", F.transform("t", lambda t: F.struct(t["key"], t["size"])).alias("turns"))
    return ordered.withColumn("whole", named(F.lit(ROOT), F.col("turns")))


def id_digests(ends: DataFrame) -> DataFrame:
    """For every ``whole`` the SHA-256 of its conv_ids in rising order, joined by commas.

    Ids are joined in blocks first, so a task that hashes a sequence of very many conversations
    reads few rows and holds one block at a time.
    """
    block = F.shiftright("conv_id", ID_BLOCK).alias("block")
    joined = ends.groupBy("whole", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for rows in batches:
            done = []
            for whole, ids in zip(rows["whole"], rows["ids"], strict=True):
                if whole == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = whole, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["whole", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["whole", "ends_sha256"])

    return joined.repartition("whole").sortWithinPartitions("whole", "block").mapInPandas(hashed, "whole binary, ends_sha256 string")


def cut(parts: DataFrame, half: int) -> DataFrame:
    """Every part cut after ``half`` turns; equal parts below the same node merge.

    A part hangs from the node ``root`` at ``depth``.  ``tip`` names the node it ends in, once a cut
    has met it; ``whole`` is the sequence that ends there, if one does.  ``cuts`` holds the step and
    node of every cut above the part that it was below of.
    """
    size = F.size("turns")
    upper = F.slice("turns", 1, half)
    at = F.when(size >= half, named(F.col("root"), upper))
    below = F.struct(F.lit(half).alias("half"), F.col("at").alias("node"))
    same = ["n", "low"]
    top = F.struct("depth", "root", upper.alias("turns"), F.coalesce("at", "tip").alias("tip"), F.when(size <= half, F.col("whole")).alias("whole"),
                   "cuts", *same)
    rest = F.struct((F.col("depth") + half).alias("depth"), F.col("at").alias("root"), F.slice("turns", half + 1, size).alias("turns"), "tip", "whole",
                    F.array_append("cuts", below).alias("cuts"), *same)
    halves = parts.withColumn("at", at).select(F.inline(F.when(size > half, F.array(top, rest)).otherwise(F.array(top))))
    return merged(halves)


def merged(parts: DataFrame) -> DataFrame:
    """Equal parts below one node as one row, with the number and least id of their conversations."""
    return parts.groupBy("root", named(F.col("root"), F.col("turns")).alias("own")).agg(
        F.first("depth").alias("depth"), F.first("turns").alias("turns"), F.max("tip").alias("tip"), F.max("whole").alias("whole"),
        F.first("cuts").alias("cuts"), F.sum("n").alias("n"), F.min("low").alias("low")).drop("own")


def summed(nodes: DataFrame, halves: list[int]) -> DataFrame:
    """``name``, n_leaves and saved_tokens of the whole subtree of each of ``nodes``."""
    totals = ["n_leaves", "saved_tokens"]
    for half in halves:
        above = F.filter("cuts", lambda c: c["half"] == half)
        grafts = nodes.where(F.size(above) > 0).groupBy(above[0]["node"].alias("name")).agg(*(F.sum(c).alias(c) for c in totals))
        grafted = nodes.join(grafts.select("name", *(F.col(c).alias(f"more_{c}") for c in totals)), "name", "left")
        nodes = stored(grafted.select("name", "cuts", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in totals)), "grafted-nodes")
    return nodes.select("name", *totals)


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations that may have no turns.  Result: conv_id
    (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes
    that sharing saves in the subtree) and ends_sha256 (of the ids that end at the node).
    """
    known = stored(sequences(turns), "turn-sequences")
    ids = known.select("conv_id", "whole")
    if conversations is not None:
        # A conversation without turns ends at the root, like an empty sequence.
        ids = ids.unionByName(conversations.select("conv_id").distinct().join(known, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("whole")))
    deepest, = known.agg(F.max(F.size("turns"))).first()
    n_convs, low = ids.agg(F.count("*"), F.min("conv_id")).first()
    halves = [1 << k for k in reversed(range((deepest or 0).bit_length()))]
    top = F.array(F.struct(F.lit(0).alias("half"), F.lit(ROOT).alias("node")))
    parts = merged(known.select(F.lit(0).alias("depth"), F.lit(ROOT).alias("root"), "turns", F.lit(None).cast("binary").alias("tip"), "whole",
                                top.alias("cuts"), F.lit(1).cast("long").alias("n"), F.col("conv_id").alias("low")))
    for half in halves:
        parts = cut(parts, half)
    nodes = parts.select(F.col("tip").alias("name"), F.col("root").alias("parent"), (F.col("depth") + 1).alias("depth"), "whole", "cuts", "n", "low",
                         F.col("turns")[0]["size"].alias("size"))
    first = known.sparkSession.range(1 if n_convs else 0).select(
        F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(ROOT).alias("whole"),
        F.slice(top, 1, 0).alias("cuts"), F.lit(n_convs).cast("long").alias("n"), F.lit(low).cast("long").alias("low"), F.lit(0).cast("long").alias("size"))
    nodes = stored(nodes.unionByName(first), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted-nodes")
    own = counted.select("name", "cuts", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n") - 1) * F.col("size")).alias("saved_tokens"))
    parents = counted.where("n_children > 0 AND depth > 0").select(F.col("name").alias("parent"), F.col("low").alias("parent_low"))
    parent = F.when(F.col("depth") == 1, F.lit(low)).otherwise(F.col("parent_low"))
    # Children of the root know their parent; the join spares them, as they may be most nodes.
    out = counted.withColumn("parent", F.when(F.col("depth") > 1, F.col("parent"))).join(parents, "parent", "left") \
        .join(summed(own, [0, *halves]), "name").join(id_digests(ids), "whole", "left")
    return out.select(F.col("low").alias("conv_id"), F.col("depth").cast("long").alias("depth"), parent.cast("long").alias("parent_conv_id"),
                      F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
                      F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
