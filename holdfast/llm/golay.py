"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding a
word and its 23 neighbours yields either one or six codewords. Two words within distance 2 both decode a common
intermediate word, so they always share a codeword.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. The codewords are its multiples.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    remainder = words.astype(np.int64)
    for shift in reversed(range(INDEX_BITS)):
        remainder ^= (remainder >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainder


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the codeword indices that it and its neighbours decode to, padded with -1."""
    patterns = _error_patterns()[syndromes(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> _CHECK_BITS)


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table from a word's syndrome to its XOR with each nearby codeword, padded with -1."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    errors = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bit_masks, weight)
        ]
    )
    error_by_syndrome = errors[np.argsort(syndromes(errors))]
    flip_masks = np.array([0, *bit_masks])
    patterns_by_syndrome = (
        flip_masks
        ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ syndromes(flip_masks)]
    )
    table = np.full((len(errors), _MAX_NEARBY_CODEWORDS), -1)
    for row, patterns in zip(table, patterns_by_syndrome, strict=True):
        unique_patterns = np.unique(patterns)
        row[: len(unique_patterns)] = unique_patterns
    return table
