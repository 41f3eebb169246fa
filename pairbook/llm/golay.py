"""The binary Golay code of 23 bits, which decodes any word to its nearest codeword.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.
A codeword is named by its first 12 bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the high 12 bits, and by remainder the nearest error and the errors of four bits.

    Only remainders whose nearest error has three bits have errors of four: five each.
    """
    remainder_of = []
    for bit in range(23):
        value = 1 << bit
        for shift in range(bit - 11, -1, -1):
            if value >> (shift + 11) & 1:
                value ^= GENERATOR << shift
        remainder_of.append(value)
    high = np.zeros(4096, dtype=np.int32)
    for bit in range(12):
        high[np.arange(4096) >> bit & 1 == 1] ^= remainder_of[11 + bit]
    nearest, further = np.zeros(2048, dtype=np.int32), np.full((2048, 5), -1, dtype=np.int32)
    used = np.zeros(2048, dtype=int)
    for size in range(5):
        for bits in combinations(range(23), size):
            error = sum(1 << b for b in bits)
            remainder = 0
            for b in bits:
                remainder ^= remainder_of[b]
            if size < 4:
                nearest[remainder] = error
            else:
                further[remainder, used[remainder]] = error
                used[remainder] += 1
    return high, nearest, further


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each word, and those four bits away (-1 where there are fewer than five).

    Of two words that differ in one bit, each has the other's nearest codeword
    among its own six.
    """
    high, nearest, further = _tables()
    words = words.astype(np.int32)
    remainders = words & 2047 ^ high[words >> 11]
    others = further[remainders]
    return (words ^ nearest[remainders]) >> 11, np.where(others < 0, -1, (words[:, None] ^ others) >> 11)
