"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Documents are cut into pieces of at most ``capacity`` tokens; only longer ones are cut.
The pieces are dealt evenly, by a hash, to shards of bounded size.  Each shard is packed
on several islands.  An island keeps a few packings; a child takes whole well-filled
sequences from one parent, drops the sequences of the other that share pieces with them,
and puts the displaced pieces where they fit best.  Between the two epochs each island's
best packing moves to the next island; in the end the best of all islands counts.

A null text is an empty text; an empty text is one piece that holds the closing id alone.
Repeated rows with one ``doc_id`` are packed each.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm import words
from demandcast.llm.stored import stored
from demandcast.llm.tokens import Encoder
from demandcast.tables import read_table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_PIECES = 8192
ISLANDS = 2
POPULATION = 4
CHILDREN = 6
WELL_FILLED = 0.995


def tokenizer_file() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, their ids."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition.value)
        for rows in batches:
            texts, ids_of = words.utf8(rows["text"]), rows["doc_id"].tolist()
            for first, last in words.blocks(texts):
                ids, bounds = encoder.encode(texts[first:last])
                ids, out = ids.astype("<u4"), []
                for doc, a, b in zip(ids_of[first:last], bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    for n, at in enumerate(range(a, b, capacity)):
                        own = ids[at : min(at + capacity, b)]
                        out.append((doc, n, at - a, len(own), zlib.crc32(own.tobytes()), *[own.astype(np.int64)] * with_ids))
                yield pd.DataFrame(out, columns=["doc_id", *columns])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def place(sizes: list[int], loose: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add ``loose`` pieces to ``bins``, largest first, each where the least room is left over."""
    bins = [list(b) for b in bins]
    spots = sorted((capacity - sum(sizes[i] for i in b), n) for n, b in enumerate(bins))
    for i in sorted(loose, key=lambda i: -sizes[i]):
        at = bisect_left(spots, (sizes[i], -1))
        if at == len(spots):
            left, n = capacity, len(bins)
            bins.append([])
        else:
            left, n = spots.pop(at)
        bins[n].append(i)
        if left > sizes[i]:
            insort(spots, (left - sizes[i], n))
    return bins


def cross(sizes: list[int], one: list[list[int]], other: list[list[int]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """A child of two packings: whole well-filled sequences of ``other`` injected into ``one``."""
    full = [b for b in other if sum(sizes[i] for i in b) >= WELL_FILLED * capacity]
    injected = [b for b, take in zip(full, rng.random(len(full)) < 0.5, strict=True) if take]
    held = {i for b in injected for i in b}
    kept, loose = [], []
    for b in one:
        if held.isdisjoint(b):
            kept.append(b)
        else:
            loose += [i for i in b if i not in held]
    # A few poorly filled sequences are opened too, so that displaced pieces find new partners.
    kept.sort(key=lambda b: -sum(sizes[i] for i in b))
    opened = kept[len(kept) - len(kept) // 20 - 1 :] if kept else []
    return place(sizes, loose + [i for b in opened for i in b], kept[: len(kept) - len(opened)] + injected, capacity)


def quality(sizes: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then those filled more unevenly."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(sizes: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing an island finds, starting from ``elites`` and its own random ones."""
    rng = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    people = elites or [place(sizes, list(range(len(sizes))), [], capacity)]
    if len(min(people, key=len)) > least:
        while len(people) < POPULATION:
            some = rng.permutation(len(sizes))[: len(sizes) // 4].tolist()
            base, moved = people[0], set(some)
            people = [*people, place(sizes, some, [b for b in ([i for i in b if i not in moved] for b in base) if b], capacity)]
        for _ in range(CHILDREN):
            a, b = rng.choice(len(people), 2, replace=False)
            people.append(cross(sizes, people[a], people[b], capacity, rng))
            people.remove(min(people, key=lambda p: quality(sizes, p, capacity)))
            if len(people[-1]) <= least:
                break
    return max(people, key=lambda p: quality(sizes, p, capacity))


def from_places(places) -> list[list[int]]:
    """Bins from the bin number of each piece."""
    bins = [[] for _ in range(int(max(places)) + 1)]
    for i, n in enumerate(places):
        bins[int(n)].append(i)
    return [b for b in bins if b]


def epoch(islands: DataFrame, number: int, capacity: int) -> DataFrame:
    """Let every island evolve; ``packed`` holds the sequence of each piece of its best packing."""

    @F.pandas_udf("array<int>")
    def best(shard: pd.Series, island: pd.Series, sizes: pd.Series, own: pd.Series, guest: pd.Series) -> pd.Series:
        out = []
        for s, i, lengths, *known in zip(shard, island, sizes, own, guest, strict=True):
            elites = [from_places(p) for p in known if p is not None]
            bins = evolve(lengths.tolist(), elites, capacity, hash((int(s), int(i), number)) & 0x7FFFFFFF)
            places = np.empty(len(lengths), np.int32)
            for n, b in enumerate(bins):
                places[b] = n
            out.append(places)
        return pd.Series(out)

    return islands.withColumn("packed", best("shard", "island", "sizes", "packed", "guest"))


def pack(parts: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES, islands: int = ISLANDS) -> DataFrame:
    """``parts`` (doc_id, piece, length, ...) with sequence_id and offset, gapless from 0 in each sequence."""
    n_shards = max(1, -(-parts.count() // shard_pieces))
    row = F.struct("length", *[c for c in parts.columns if c != "length"])
    shards = stored(parts.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard"))
                    .agg(F.array_sort(F.collect_list(row)).alias("rows")), "packing-shards")
    empty = F.lit(None).cast("array<int>")
    state = shards.select("shard", F.col("rows.length").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                          empty.alias("packed"), empty.alias("guest"))
    state = epoch(state.repartition("shard", "island"), 0, capacity)
    ring = Window.partitionBy("shard").orderBy("island")
    first = F.first("packed").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    state = epoch(state.withColumn("guest", F.coalesce(F.lead("packed").over(ring), first)), 1, capacity)
    best = state.groupBy("shard").agg(F.min_by("packed", F.struct(F.array_max("packed"), "island")).alias("packed"))
    placed = shards.join(best, "shard").select("shard", F.explode(F.arrays_zip("rows", "packed")).alias("r"))
    place_in = Window.partitionBy("sequence_id").orderBy("length", "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    number = F.col("shard") * F.lit(shard_pieces * 1024) + F.col("r.packed")
    return placed.select(number.alias("sequence_id"), "r.rows.*") \
        .withColumn("offset", F.coalesce(F.sum("length").over(place_in), F.lit(0)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and pack them; the pieces are stored once between the two."""
    packed = pack(stored(pieces(docs, tokenizer_file()), "packing-pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
