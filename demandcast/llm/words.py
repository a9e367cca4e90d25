"""Words of many texts as 64-bit hashes, without a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters.  The bytes of
a block of texts are hashed with one running sum: the hash of any span is a
difference of two sums, so prefixes and windows of words cost no extra pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    up, down = np.full(size, BASE), np.full(size, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and ``ends``
    are byte positions in ``data``, the lower-cased bytes of all texts of the block.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        down = powers(table_size(len(self.data)))[1]
        span = (self.sums[ends] - self.sums[self.starts]) * down[self.starts]
        return mix(span + (ends - self.starts).astype(np.uint64))


def table_size(n_bytes: int) -> int:
    return max(BLOCK_BYTES, 1 << int(n_bytes).bit_length())


def edges(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of True begin and end; the last value must be False."""
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        turns = np.concatenate(([0], turns))
    return turns[::2], turns[1::2]


def joined(texts: Sequence[bytes]) -> np.ndarray:
    """The lower-cased bytes of all texts, each followed by a space."""
    return LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]


def spans(texts: Sequence[bytes], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
    """Byte ranges of ``data``, which is ``joined(texts)``, as words."""
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(table_size(len(data)))[0][: len(data)], out=sums[1:])
    return Words(data, starts, ends, bounds, sums)


def split(texts: Sequence[bytes]) -> Words:
    """The words of UTF-8 ``texts``; A-Z is lower-cased."""
    data = joined(texts)
    return spans(texts, data, *edges(IN_WORD[data]))


def blocks(texts: Sequence[bytes], size: int = BLOCK_BYTES - 1) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``size`` bytes each; a longer text stands alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) + 1 > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def utf8(texts) -> list[bytes]:
    """Texts of a pandas column as UTF-8; null becomes empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
