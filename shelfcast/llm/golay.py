"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its 23 neighbours yields either one or six distinct codeword indices. Two words within Hamming
distance 2 have a common neighbour and therefore share an index.
"""

from __future__ import annotations

import itertools

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the code's dimensions.
GENERATOR = 0xC75
WORD_BITS, CHECK_BITS, RADIUS = 23, 11, 3
# The (start bit, length) of each fingerprint segment. Segments are zero-padded to a full word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 5


def bit_flip_masks(n_bits: int, max_flips: int) -> list[int]:
    """Return all masks of width `n_bits` with at most `max_flips` bits set."""
    bit_combinations = (
        itertools.combinations(range(n_bits), count) for count in range(max_flips + 1)
    )
    return [
        sum(1 << bit for bit in subset) for subset in itertools.chain(*bit_combinations)
    ]


class GolayHasher:
    def __init__(self):
        error_patterns = np.array(bit_flip_masks(WORD_BITS, RADIUS))
        self._error_of = error_patterns[np.argsort(_syndromes(error_patterns))]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._error_of[_syndromes(words)]) >> CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the distinct codeword indices of each word and its one-bit neighbours, padded to six with -1."""
        indices = np.sort(
            self.decode(words[:, None] ^ np.array(bit_flip_masks(WORD_BITS, 1)))
        )
        indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
        return np.sort(indices)[:, -6:]

    def keys(
        self, fingerprints: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and keys such that fingerprints within Hamming distance `max_distance` share a key.

        Each key concatenates one segment with a codeword index of the next. With up to two differing bits, at least
        one of the three segments is identical, so its raw value is used in the key. With up to five, at least two
        segments differ by at most two bits each, so both are decoded.
        """
        segments = [
            fingerprints >> start & (1 << length) - 1 for start, length in SEGMENTS
        ]
        indices = [self.nearby(segment) for segment in segments]
        row_indices, keys = [], []
        for segment_id, segment in enumerate(segments):
            first = (
                segment[:, None]
                if max_distance < len(SEGMENTS)
                else indices[segment_id]
            )[:, :, None]
            second = indices[(segment_id + 1) % len(SEGMENTS)][:, None, :]
            is_valid = (first >= 0) & (second >= 0)
            row_indices.append(np.nonzero(is_valid)[0])
            keys.append(
                ((segment_id << WORD_BITS | first) << WORD_BITS | second)[is_valid]
            )
        return np.concatenate(row_indices), np.concatenate(keys)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, its remainder modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words
