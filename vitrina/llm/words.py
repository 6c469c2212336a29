"""Words of a text with digests of any run of them."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Letters that are digested at a time, and letters of the longest word that is digested that way.
BLOCK = 1 << 18
LONG = 64


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            factors = np.full((2, max(2 * BLOCK, 2 * size)), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1)
        return self.up, self.down


_powers = _Powers()


def _run_digests(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = (sums[ends] - sums[starts]) * down[starts]
    return (digest ^ (digest >> np.uint64(29))) * MIX


def _sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers.upto(len(values) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])]), down


class Words:
    """The words of a text and digests of any words in a row, each in constant time.

    Every word has a digest of its own, and those of a run are added up with a factor for their place. Short
    words are digested the same way from their letters. Such sums would be equal for some patterns of a
    thousand letters or more, so long words get a digest of another kind.
    """

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.joined = b" ".join([*self.words, b""])
        #: Where each word begins in ``joined``, and where the last one ends.
        self.edges = np.concatenate([[0], np.nonzero(np.frombuffer(self.joined, np.uint8) == 32)[0] + 1])
        self.sums, self.down = _sums(self._own_digests())

    def _own_digests(self) -> np.ndarray:
        letters, edges, sizes = np.frombuffer(self.joined, np.uint8), self.edges, np.diff(self.edges)
        own = np.empty(len(self.words), np.uint64)
        long = np.nonzero(sizes > LONG)[0]
        cuts = [0, len(own)]
        if len(letters) > BLOCK:
            huge = np.nonzero(sizes > BLOCK)[0]
            cuts = np.unique(np.concatenate([cuts, huge, huge + 1, np.searchsorted(edges[:-1], np.arange(0, len(letters), BLOCK))]))
        for a, b in zip(cuts, cuts[1:]):
            if edges[b] - edges[a] <= 2 * BLOCK:
                sums, down = _sums(letters[edges[a]:edges[b]] + np.uint64(1))
                own[a:b] = _run_digests(sums, down, edges[a:b] - edges[a], edges[a + 1:b + 1] - edges[a])
        own[long] = [xxhash.xxh3_64_intdigest(self.words[i]) for i in long]
        return own

    def digests(self, size: int) -> np.ndarray:
        """Digests of all ``size`` words in a row."""
        starts = np.arange(max(0, len(self.words) - size + 1))
        return self.between(starts, starts + size)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Digests of the words from each start up to its end."""
        return _run_digests(self.sums, self.down, starts, ends)
