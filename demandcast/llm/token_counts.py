"""Token counts of whole texts by a two-tier lookup of pre-tokens, without shuffling any text.

A text is cut into pieces that the tokenizer encodes alone anyway: at white space and
between ASCII letters, digits and signs, but never beside an apostrophe or a non-ASCII
character.  So the tokens of a text are the sum over its pieces.  The lengths of the most
frequent pieces are broadcast as one small table.  A piece that the table lacks is encoded
once and kept in a cache of the Python worker, which later tasks of that worker share.

To fill the table every task counts the pieces of its own texts and reports only its
``REPORTED`` most frequent ones.  The table decides how fast a piece is found, never its length.

Null and empty texts have no bytes and no tokens.  Repeated rows are counted each.  An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.packing import tokenizer_file
from demandcast.tables import read_table

LIMIT = 2048
FREQUENT = 1 << 15
REPORTED = 4096
KEPT = 1 << 19
LONGEST_KEPT = 64
BLOCK = 1 << 20

PLAIN = rb"(?:[A-Za-z]++|[0-9]|[\x00-\x08\x0E-\x1F!-&(-/:-@\[-`{-\x7F]++)"
JOINED = rb"(?:['\x80-\xFF]++" + PLAIN + rb"?+)"
PIECE = re.compile(PLAIN + JOINED + rb"*+|" + JOINED + rb"++")


@lru_cache(maxsize=1)
def encoder(definition: str) -> tuple[Callable[[bytes], int], re.Pattern | None]:
    """The tokenizer's number of tokens for a piece, and a pattern of its added strings (or None)."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [re.escape(t.content.encode()) for t in tokenizer.get_added_tokens_decoder().values()]

    @lru_cache(maxsize=KEPT)
    def length(piece: bytes) -> int:
        return len(tokenizer.encode(piece.decode(), add_special_tokens=False).ids)

    return length, re.compile(b"|".join(added)) if added else None


class Lengths(dict):
    """Tokens per piece: the shared table first, then the cache of this worker."""

    def __init__(self, frequent: dict[bytes, int], definition: str):
        super().__init__(frequent)
        self.length, self.added = encoder(definition)

    def __missing__(self, piece: bytes) -> int:
        return (self.length if len(piece) <= LONGEST_KEPT else self.length.__wrapped__)(piece)

    def count(self, text: bytes) -> int:
        """Tokens of a text; one that holds added strings of the tokenizer is encoded whole."""
        if self.added and self.added.search(text):
            return self.length.__wrapped__(text)
        return sum(sum(map(self.__getitem__, PIECE.findall(block))) for block in blocks(text))


def blocks(text: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """``text`` cut at spaces into blocks of about ``size`` bytes, so a long text needs little memory."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        yield text[at : end if end > 0 else len(text)]
        at = end if end > 0 else len(text)


def frequent_pieces(docs: DataFrame, size: int = FREQUENT) -> list[bytes]:
    """About the ``size`` most frequent pieces of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for rows in batches:
            for text in rows["text"]:
                for block in blocks((text or "").encode()):
                    found.update(PIECE.findall(block))
                    if len(found) > KEPT:
                        found = Counter(dict(found.most_common(KEPT // 2)))
        yield pd.DataFrame([x for x in found.most_common(REPORTED) if len(x[0]) <= LONGEST_KEPT], columns=["piece", "n"])

    reported = docs.select("text").mapInPandas(count, "piece binary, n long")
    top = reported.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [bytes(r["piece"]) for r in top.collect()]


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit of every text.

    ``tokenizer`` is the path of a definition whose pre-tokens are white-space-free runs of
    letters, single digits and runs of signs.  Columns of ``docs`` with these names are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    length = encoder(definition)[0]
    table = {piece: length(piece) for piece in frequent_pieces(docs)}
    shared = docs.sparkSession.sparkContext.broadcast((table, definition))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = Lengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.count((t or "").encode()) for t in texts], dtype="int64")

    names = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(*names, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file()).drop("text")
