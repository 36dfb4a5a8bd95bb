"""Fuzzy hashing with the binary Golay code.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4096
codewords. Decoding a word and its 23 neighbours yields either one codeword or six. Two words within
Hamming distance 2 share a neighbour, and therefore a codeword (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing").
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERANCE = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def flip_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of ``num_bits`` bits, including zero."""
    flips = (
        flip
        for count in range(radius + 1)
        for flip in combinations(range(num_bits), count)
    )
    return np.array([sum(1 << bit for bit in flip) for flip in flips], np.uint64).view(
        np.int64
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


_NEIGHBOUR_MASKS = flip_masks(WORD_BITS, 1)
_ERROR_PATTERNS = flip_masks(WORD_BITS, 3)
_ERROR_BY_SYNDROME = _ERROR_PATTERNS[np.argsort(_compute_syndromes(_ERROR_PATTERNS))]


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and 12-bit indices of nearby codewords."""
    syndromes = _compute_syndromes(words)[:, None] ^ _compute_syndromes(
        _NEIGHBOUR_MASKS
    )
    codewords = words[:, None] ^ _NEIGHBOUR_MASKS ^ _ERROR_BY_SYNDROME[syndromes]
    indices = np.sort(codewords >> _CHECK_BITS, axis=1)
    positions, columns = np.nonzero(np.diff(indices, axis=1, prepend=-1))
    return positions, indices[positions, columns]
