"""Benchmark decontamination: find test passages in training documents.

Each benchmark item gives windows of ten consecutive words (one shorter window when
it has fewer).  The windows are numbered by the words of the benchmark alone, so a
window is a list of small integers.  Every document is read whole: its words become
the same integers, any window with a word foreign to the benchmark is skipped, and
the rest are looked up by hash and then compared number by number.

The window set is shared with all tasks only up to ``MAX_WINDOWS`` windows; a larger
benchmark is cut into blocks of that size, each scanned in turn and the hits merged.

Null and empty texts have no words and no hits; such items have no windows.  Equal
items all count as found; one without an id marks words but is not named or counted.  Repeated
documents keep their own rows.  An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import words
from demandcast.llm.stored import stored
from demandcast.tables import read_table

WINDOW = 10
MAX_WINDOWS = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Windows:
    """A hash set of benchmark windows with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        texts = [text for _, text in items]
        found = words.split(texts)
        self.vocabulary: dict[bytes, int] = {}
        data = found.data.tobytes()
        numbers = np.array([self.vocabulary.setdefault(data[a:b], len(self.vocabulary) + 1)
                            for a, b in zip(found.starts.tolist(), found.ends.tolist(), strict=True)], np.int64)
        self.word_hashes = np.zeros(len(self.vocabulary), np.uint64)
        self.word_hashes[numbers - 1] = found.hashes()
        self.order = np.argsort(self.word_hashes)
        holders: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for (item, _), a, b in zip(items, found.bounds[:-1], found.bounds[1:], strict=True):
            size = min(WINDOW, int(b - a))
            for i in range(a, b - size + 1 if size else a):
                held_by = holders.setdefault(size, {}).setdefault(tuple(numbers[i : i + size].tolist()), set())
                held_by.update([] if item is None else [item])
        self.by_size = {}
        for size, windows in holders.items():
            rows = np.array(list(windows), np.int64)
            keys = window_hashes(rows.ravel(), size)[::size]
            order = np.argsort(keys, kind="stable")
            self.by_size[size] = (keys[order], rows[order], [sorted(list(windows.values())[i]) for i in order])

    def numbers(self, found: words.Words) -> np.ndarray:
        """Each word's number in the benchmark, 0 if it is not there; equal hashes are compared by their bytes."""
        out = np.zeros(len(found.starts), np.int64)
        if not len(self.order) or not len(out):
            return out
        hashes, sorted_hashes = found.hashes(), self.word_hashes[self.order]
        at = np.searchsorted(sorted_hashes, hashes).clip(max=len(sorted_hashes) - 1)
        known = np.flatnonzero(sorted_hashes[at] == hashes)
        out[known] = self.order[at[known]] + 1
        return out

    def hits(self, found: words.Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, length and items of every window that occurs in one of the texts."""
        numbers = self.numbers(found)
        text_of = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
        for size, (keys, rows, items) in self.by_size.items():
            n = len(numbers) - size + 1
            if n <= 0:
                continue
            foreign = np.concatenate(([0], np.cumsum(numbers == 0)))
            starts = np.flatnonzero((foreign[size:] == foreign[:-size]) & (text_of[:n] == text_of[size - 1 :]))
            if not len(starts):
                continue
            own = window_hashes(numbers, size)[starts]
            first = np.searchsorted(keys, own)
            for start, k, key in zip(starts.tolist(), first.tolist(), own.tolist(), strict=True):
                while k < len(keys) and int(keys[k]) == key:
                    if np.array_equal(rows[k], numbers[start : start + size]):
                        if self.same_words(found, start, rows[k]):
                            yield start, size, items[k]
                        break
                    k += 1

    def same_words(self, found: words.Words, start: int, row: np.ndarray) -> bool:
        """The words behind the numbers, byte by byte."""
        return all(self.vocabulary.get(found.data[a:b].tobytes()) == int(n)
                   for a, b, n in zip(found.starts[start:], found.ends[start:], row, strict=False))


def window_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` numbers from each position on."""
    n = len(numbers) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for j in range(size):
        out = out * FACTOR + numbers[j : n + j].astype(np.uint64)
    return words.mix(out)


HITS = "n_words long, starts array<int>, sizes array<int>, items array<string>"


def scan(docs: DataFrame, items: list[tuple[str | None, bytes]], keys: list[str]) -> DataFrame:
    """Columns ``keys`` of every document with its number of words and its hit windows."""
    shared = docs.sparkSession.sparkContext.broadcast(Windows(items))

    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = shared.value
        for column in batches:
            texts, rows = words.utf8(column), []
            for first, last in words.blocks(texts):
                found = words.split(texts[first:last])
                own = [(int(b - a), [], [], set()) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
                for start, size, held_by in windows.hits(found):
                    text = int(np.searchsorted(found.bounds, start, side="right")) - 1
                    own[text][1].append(start - int(found.bounds[text]))
                    own[text][2].append(size)
                    own[text][3].update(held_by)
                rows += own
            yield pd.DataFrame([(n, s, z, sorted(i)) for n, s, z, i in rows], columns=["n_words", "starts", "sizes", "items"])

    return docs.select(*keys, find("text").alias("found")).select(*keys, "found.*")


def covered(spans) -> int:
    """Number of words inside any of the (start, size) spans."""
    total, end = 0, 0
    for start, size in sorted(spans):
        total += max(0, start + size - max(start, end))
        end = max(end, start + size)
    return total


def blocks_of(benchmark: DataFrame, max_windows: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items and their texts in blocks of at most ``max_windows`` words; one empty block if it has none."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        text = (row["text"] or "").encode("utf-8", "replace")
        size = len(text) // 2 + 1
        if block and held + size > max_windows:
            yield block
            block, held = [], 0
        block.append((row["item"], text))
        held += size
    yield block


def hits(docs: DataFrame, benchmark: DataFrame, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words and its hit windows (starts, sizes, items).

    ``benchmark`` has item_id and text.  It passes through the driver in blocks of at most
    ``max_windows`` words, which also bounds what is broadcast.  With several blocks the rows get a
    stored number first, by which their hits are put together.
    """
    blocks = blocks_of(benchmark, max_windows)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return scan(docs, first, ["doc_id"])
    numbered = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-documents")
    # A block is scanned before the next one is read, so one at a time is held.
    parts = [stored(scan(numbered, block, ["row", "doc_id"]), "benchmark-hits") for block in chain([first, second], blocks)]
    return reduce(DataFrame.unionByName, parts).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("starts")).alias("starts"),
        F.flatten(F.collect_list("sizes")).alias("sizes"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("row")


def without_leaks(docs: DataFrame, benchmark: DataFrame, whole: bool = True) -> DataFrame:
    """``docs`` without contaminated documents, or (``whole=False``) without the hit words alone."""
    found = hits(docs, benchmark).where(F.size("starts") > 0)
    if whole:
        return docs.join(found, "doc_id", "left_anti")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else remove_spans(t, s, z) for t, s, z in zip(texts, starts, sizes, strict=True)])

    spans = found.select("doc_id", F.col("starts").alias("_starts"), F.col("sizes").alias("_sizes"))
    return docs.join(spans, "doc_id", "left").withColumn("text", cut("text", "_starts", "_sizes")).drop("_starts", "_sizes")


def remove_spans(text: str | None, starts, sizes) -> str | None:
    """``text`` without the words of the given windows; what stands between words inside them goes too."""
    if text is None:
        return None
    data = text.encode("utf-8", "replace")
    found, out, at = words.split([data]), [], 0
    for start, size in sorted(zip(starts, sizes, strict=True)):
        a, b = int(found.starts[start]), int(found.ends[start + size - 1])
        out.append(data[at:a] if a > at else b"")
        at = max(at, b)
    return b"".join([*out, data[at:]]).decode()


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items found."""
    found = hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

    @F.pandas_udf("n_hit long, items_sha256 string")
    def summary(starts: pd.Series, sizes: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"n_hit": [covered(zip(s, z, strict=True)) for s, z in zip(starts, sizes, strict=True)],
                             "items_sha256": [hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items]})

    return found.withColumn("s", summary("starts", "sizes", "items")).select(
        "doc_id", "n_words", "s.n_hit", F.size("items").cast("long").alias("n_items"), "s.items_sha256",
        (F.col("s.n_hit") > 0).alias("contaminated"))
