"""Token ids of texts from the ids of their words, so that each word is encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class WordCodes:
    """Remembers the ids of words by a 64-bit hash of their bytes; ``encode`` is asked for new ones."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
                 limit: int = REMEMBERED_WORDS):
        self.encode, self.limit = encode, limit
        self.known = known or (np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32))
        self._reset()

    def _reset(self) -> None:
        hashes, self.size, self.ids = self.known
        self.first = np.cumsum(self.size) - self.size
        self.place = np.argsort(hashes)
        self.hashes = hashes[self.place]

    def ids_of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words data[start:end] one after the other, and how many each word has."""
        if len(self.place) > self.limit + len(self.known[0]):
            self._reset()
        distinct = pa.array(hashes).dictionary_encode()
        found, back = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
        order = np.argsort(found)
        at = np.searchsorted(self.hashes, found[order])
        there = np.append(self.hashes, 0)[at] == found[order]
        there &= at < len(self.hashes)
        place = np.empty(len(found), dtype=np.int64)
        place[order[there]] = self.place[at[there]]
        new = order[~there]
        if len(new):
            text = data.tobytes()
            where = np.empty(len(found), dtype=np.int64)
            where[back] = np.arange(len(back))
            codes = self.encode([text[a:b] for a, b in zip(start[where[new]].tolist(), end[where[new]].tolist(), strict=True)])
            size = np.fromiter(map(len, codes), dtype=np.int64, count=len(codes))
            place[new] = np.arange(len(self.size), len(self.size) + len(new))
            self.hashes = np.insert(self.hashes, at[~there], found[new])
            self.place = np.insert(self.place, at[~there], place[new])
            self.first = np.r_[self.first, len(self.ids) + np.cumsum(size) - size]
            self.size = np.r_[self.size, size]
            self.ids = np.r_[self.ids, np.fromiter((i for c in codes for i in c), dtype=np.int32, count=int(size.sum()))]
        word = place[back]
        size = self.size[word]
        before = np.cumsum(size) - size
        return self.ids[np.repeat(self.first[word] - before, size) + np.arange(int(size.sum()))], size
