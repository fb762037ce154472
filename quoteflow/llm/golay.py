"""Fuzzy keys from the binary Golay code.

The perfect (23, 12) Golay code has 4096 codewords, and every 23-bit word lies
within three bits of exactly one of them. Two words that differ in one bit
therefore lie near a common codeword: the nearest codeword of either is among
the few codewords around the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code
GENERATOR = 0b110001110101
#: one codeword at distance 3 and five at distance 4 surround the words furthest from the code
KEYS = 6


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each word divided by the generator; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


@cache
def _error_patterns() -> np.ndarray:
    """For each remainder: the error patterns that lead to the codewords around a word, nearest first.

    Rows with a pattern of at most two bits need no other: a neighbour of such
    a word decodes to the same codeword. Unused places repeat the first.
    """
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(LENGTH), weight)])
        for remainder, error in zip(_remainders(errors).tolist(), errors.tolist()):
            found = patterns.setdefault(remainder, [])
            if weight < 4 or found[0].bit_count() == 3:
                found.append(error)
    return np.array([patterns[r] + patterns[r][:1] * (KEYS - len(patterns[r])) for r in range(1 << CHECK_BITS)])


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords around each word, ``KEYS`` a row, the nearest first; may repeat."""
    errors = _error_patterns()[_remainders(words)]
    return (words.astype(np.int64)[:, None] ^ errors) >> CHECK_BITS
