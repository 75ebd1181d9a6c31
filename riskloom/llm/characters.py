"""Vectorised tokenisation and hashing over a batch of texts stored as one code point array."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The multiplier is odd, so it has an inverse modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def unicode_category_predicate(categories: str) -> Callable[[str], bool]:
    """Build a predicate for major Unicode categories, e.g. "LM" for letters and combining marks."""
    return lambda character: unicodedata.category(character)[0] in categories


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to 64-bit hashes so that each input bit affects all output bits."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes


class CodePointBuffer:
    """Stores the texts' code points in ``codes``, with a newline before, between and after them."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        encoded = "\n".join(["", *strings, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(encoded, "<u4").astype(np.int64)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self._bounds = np.append(0, np.cumsum(self.lengths + 1)) + 1
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def where(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return a mask of matching characters, calling ``predicate`` once per distinct one."""
        lookup = np.zeros(self._alphabet[-1] + 1, bool)
        lookup[self._alphabet] = [predicate(chr(code)) for code in self._alphabet]
        return lookup.take(self.codes)

    def count(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Count the matching characters in each text. ``predicate`` must not match a newline."""
        return np.add.reduceat(self.where(predicate), self._bounds[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run in ``mask``, and the run count per text.

        The mask must be false for newlines.
        """
        transitions = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts, ends = transitions[::2], transitions[1::2]
        return starts, ends, np.diff(np.searchsorted(starts, self._bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each span that depends only on its characters."""
        powers = np.cumprod(np.full(len(self.codes), HASH_MULTIPLIER))
        prefix_sums = np.cumsum(self.codes.view(np.uint64) * powers)
        # A span's sum is scaled by a power that depends on its offset. Multiplying by the
        # complementary power gives every span the same scale factor.
        aligned = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[-starts]
        return mix_hashes(
            aligned * np.uint64(pow(int(_MULTIPLIER_INVERSE), len(self.codes), 1 << 64))
        )
