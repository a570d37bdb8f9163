"""Sets of word shingles as sorted arrays of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

from cartwheel.llm.pieces import PieceCache

WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(33)


class Shingler:
    """Makes the shingle set of a text: A-Z in lower case, words split at ASCII white space."""

    def __init__(self, words: int = WORDS):
        self.words, self.hashes = words, PieceCacheOfBytes()

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        return np.unique(self.rolled(words, min(self.words, len(words))))

    def rolled(self, words: list[bytes], size: int) -> np.ndarray:
        """The hash of each run of ``size`` words, in order."""
        return rolled(np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words)), size)


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, in order, from the hashes of the words."""
    n = len(hashes) - size + 1
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = found * _STEP + hashes[i:i + n]
    found ^= found >> _HALF
    found *= _MIX
    return found ^ (found >> _HALF)


class PieceCacheOfBytes(PieceCache):
    def __init__(self):
        super().__init__(xxhash.xxh64_intdigest, b"")


class Signer:
    """Coordinates of a MinHash signature, each a hash of ``rows`` minima of the set.

    Two sets of similarity s agree in a coordinate with probability s ** rows.
    """

    def __init__(self, coordinates: int, rows: int):
        rng = np.random.default_rng(20240607)
        self.factors = rng.integers(1, 1 << 63, coordinates * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shape = coordinates, rows

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), 2048):
            np.minimum(least, (shingles[start:start + 2048, None] * self.factors).min(axis=0), out=least)
        return self._combined(least[None])[0]

    def _combined(self, least: np.ndarray) -> np.ndarray:
        """Coordinates from minima; one row for each set."""
        combined = np.tile(np.arange(1, self.shape[0] + 1, dtype=np.uint64), (len(least), 1))
        for row in range(self.shape[1]):
            combined = (combined ^ (least[:, row::self.shape[1]] >> _HALF)) * _MIX
            combined ^= combined >> _HALF
        return combined.view(np.int64)

    def of_texts(self, texts: list[str], shingler: Shingler) -> np.ndarray:
        """The same coordinates for many short texts, one row each, worked out together."""
        words = [text.encode().lower().split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        out = np.empty((len(texts), self.shape[0]), np.int64)
        long = counts >= shingler.words
        for i in np.flatnonzero(~long):
            out[i] = self(shingler(texts[i]))
        if long.any():
            shingles = shingler.rolled([w for own in words if len(own) >= shingler.words for w in own], shingler.words)
            ends = counts[long].cumsum()
            out[long] = self.of_slices(shingles, ends - counts[long], ends - shingler.words + 1)
        return out

    def of_slices(self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The same coordinates for slices of an array, one row each; slices may overlap, but none is empty."""
        return self._combined(np.column_stack([over_slices(np.minimum, shingles * factor, starts, ends)
                                               for factor in self.factors]))


def over_slices(function: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``function`` reduced over each slice of ``values``."""
    # Every other range lies between two slices and is left out; the added value lets the last slice end with the array.
    return function.reduceat(np.append(values, values[:1]), np.column_stack((starts, ends)).ravel())[::2]
