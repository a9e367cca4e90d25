"""Groups of spelling variants: words one edit apart, found through a reduced alphabet.

Every letter is hashed to one of a few symbols, so many words share a reduced word and a
reduced word has few neighbours.  The whole neighbourhood of every reduced word (one symbol
inserted, deleted or replaced, and the word itself) is generated and joined with the reduced
words that exist.  Words one edit apart always meet there; whether two that meet really are
is decided on their original letters, inside the join.  The number of symbols grows slowly
with the vocabulary, which keeps the words per reduced word few.

The form of a word is its most frequent neighbour, if that is far more frequent; the root
follows the forms to the last.  Words without letters of the alphabet do not exist; null and
empty texts have none.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.stored import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
MIN_LENGTH = 7
MIN_COUNT = 2
TIMES = 10
MAX_KEPT = 500_000


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words in ``docs`` (text) that are long and frequent enough.

    A word is a maximal run of Latin letters; only A to Z are lower-cased.  Each task adds up
    its own words before they move.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for rows in batches:
            for text in rows["text"]:
                # Lower-casing the UTF-8 bytes changes ASCII letters only.
                found.update(w for w in RUN.findall((text or "").encode().lower().decode()) if len(w) >= min_length)
                if len(found) > MAX_KEPT:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column, symbols: int) -> Column:
    """``word`` with every letter hashed to one of ``symbols`` signs."""
    return F.translate(word, LETTERS, "".join(chr(97 + ord(c) * 7919 % 10007 % symbols) for c in LETTERS))


def neighbourhood(code: Column, symbols: int) -> Column:
    """Keys of ``code`` and of every string of ``symbols`` signs one edit away."""
    signs = F.array(*(F.lit(chr(97 + s)) for s in range(symbols)))
    left = lambda i: F.substring(code, F.lit(1), i)
    right = lambda i: F.substring(code, i + 1, F.length(code))
    places = F.sequence(F.lit(0), F.length(code))
    inner = F.sequence(F.lit(1), F.length(code))
    deleted = F.transform(inner, lambda i: F.concat(left(i - 1), right(i)))
    replaced = F.flatten(F.transform(inner, lambda i: F.transform(signs, lambda s: F.concat(left(i - 1), s, right(i)))))
    inserted = F.flatten(F.transform(places, lambda i: F.transform(signs, lambda s: F.concat(left(i), s, right(i)))))
    return F.array_distinct(F.transform(F.concat(deleted, replaced, inserted), lambda s: F.xxhash64(s)))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions (word, near, near_n) of all pairs of ``words`` (word, n) one edit apart."""
    symbols = max(4, math.ceil(words.count() ** (1 / 9)))
    coded = words.select("word", "n", reduced(F.col("word"), symbols).alias("code")).withColumn("key", F.xxhash64("code"))
    codes = stored(coded.select("key", "code").distinct(), "reduced-words")
    around = codes.select(F.col("key").alias("a_key"), F.explode(neighbourhood(F.col("code"), symbols)).alias("key")).where("a_key <= key")
    meeting = around.join(codes.select("key").hint("shuffle_hash"), "key").withColumnRenamed("key", "b_key")
    side = lambda s: coded.select(F.col("key").alias(f"{s}_key"), F.col("word").alias(s), F.col("n").alias(f"{s}_n"))
    pairs = meeting.join(side("a"), "a_key").join(side("b"), "b_key") \
        .where((F.col("a_key") < F.col("b_key")) | (F.col("a") < F.col("b"))).where(F.levenshtein("a", "b", 1) == 1)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For every row of ``words`` (word, n): form, root, n_near and form_n.

    ``form`` is the near word of largest n (of several the first in code-point order) if it is at
    least ``times`` as frequent as the word, else null.  ``root`` is where the forms lead, or the word.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    near = words.join(best, "word", "left")
    fits = -F.col("best.n") >= times * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
                                F.when(fits, -F.col("best.n")).alias("form_n")), "formed-words")
    # Every form is at least `times` as frequent as the last, so a chain is short; each step doubles what is followed.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most, times), 1))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
