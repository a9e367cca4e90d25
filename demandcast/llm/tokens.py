"""Token ids of whole texts, encoding each distinct piece of text once per worker.

A text is cut only where the tokenizer always starts a new token: at white space and
between ASCII letters, digits and signs.  Around an apostrophe and non-ASCII characters
nothing is cut.  The pieces repeat a lot, so their ids are kept and looked up by hash.
This suits tokenizers that drop white space and split letters, single digits and signs.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from demandcast.llm import words

MAX_KEPT = 1_200_000
BLANK, LETTER, DIGIT, SIGN, JOINED = range(5)
KIND = np.full(256, SIGN, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = BLANK
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KIND[0x30:0x3A] = DIGIT
KIND[[0x27, *range(0x80, 0x100)]] = JOINED


class Encoder:
    """Encodes texts as one flat array of ids, each text closed by the id ``end``."""

    def __init__(self, definition: str, end: int = 0):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = end
        self.forget()

    def forget(self) -> None:
        """Start an empty store; row 0 is the closing id."""
        self.rows: dict[int, int] = {}
        self.ids = np.full(1 << 20, self.end, np.int32)
        self.starts, self.sizes = np.zeros(1 << 18, np.int64), np.ones(1 << 18, np.int64)
        self.n_rows = self.n_ids = 1

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin (with the total at the end)."""
        plain = [b"" if any(s in t for s in self.special) else t for t in texts]
        data = words.joined(plain)
        kind = KIND[data]
        cut = (kind[1:] != kind[:-1]) & (kind[1:] != JOINED) & (kind[:-1] != JOINED) | (kind[1:] == DIGIT) & (kind[:-1] == DIGIT)
        cut |= (kind[1:] == BLANK) != (kind[:-1] == BLANK)
        marks = np.concatenate(([0], np.flatnonzero(cut) + 1, [len(data)]))
        solid = kind[marks[:-1]] != BLANK
        found = words.spans(plain, data, marks[:-1][solid], marks[1:][solid])
        rows = np.insert(self.lookup(found), found.bounds[1:], 0)
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends[found.bounds[1:] + np.arange(len(texts))]))
        if plain != texts:
            own = [ids[a:b] if p is t else np.array([*self.tokenizer.encode(t.decode(), add_special_tokens=False).ids, self.end])
                   for a, b, p, t in zip(bounds[:-1], bounds[1:], plain, texts, strict=True)]
            ids, bounds = np.concatenate(own), np.concatenate(([0], np.cumsum([len(x) for x in own])))
        return ids, bounds

    def lookup(self, found: words.Words) -> np.ndarray:
        """The store row of every piece; unknown pieces are encoded and stored."""
        codes, keys = pd.factorize(found.hashes())
        if self.n_rows + len(keys) > MAX_KEPT:
            self.forget()
        keys = keys.tolist()
        rows = np.array([self.rows.get(k, -1) for k in keys], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            first = np.zeros(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            data = found.data.tobytes()
            pieces = [data[found.starts[i] : found.ends[i]].decode("utf-8", "replace") for i in first[new].tolist()]
            rows[new] = self.add([keys[i] for i in new.tolist()], pieces)
        return rows[codes] if len(codes) else np.zeros(0, np.int64)

    def add(self, keys: list[int], pieces: list[str]) -> np.ndarray:
        """Encode ``pieces`` in lines of many; a token belongs to the piece that it starts in."""
        ids, sizes = [], np.zeros(len(pieces), np.int64)
        for at in range(0, len(pieces), 1000):
            some = pieces[at : at + 1000]
            begins = np.cumsum([0, *(len(p) + 1 for p in some)])
            coded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids.append(np.array(coded.ids, np.int32))
            begin = np.array([a for a, _ in coded.offsets], np.int64)
            sizes[at : at + len(some)] = np.bincount(np.searchsorted(begins, begin, side="right") - 1, minlength=len(some))
        flat = np.concatenate(ids)
        self.ids = room(self.ids, self.n_ids + len(flat))
        self.starts, self.sizes = room(self.starts, self.n_rows + len(keys)), room(self.sizes, self.n_rows + len(keys))
        self.ids[self.n_ids : self.n_ids + len(flat)] = flat
        rows = np.arange(self.n_rows, self.n_rows + len(keys))
        self.sizes[rows] = sizes
        self.starts[rows] = self.n_ids + np.cumsum(sizes) - sizes
        self.n_ids += len(flat)
        self.n_rows += len(keys)
        self.rows.update(zip(keys, rows.tolist(), strict=True))
        return rows


def room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, grown to at least ``size``."""
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])
