"""A linear-chain conditional random field (CRF) that labels words, vectorized over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    Units,
    to_python_objects,
    parent_indices,
    vocabulary_indices,
    concat_ranges,
    lengths_to_offsets,
)

HASH_BITS = 18
LONGEST_GRAM, LONGEST_AFFIX = 3, 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM, _PREFIX, _SUFFIX = range(3)


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with parameters `weights[label, feature]` and `transitions[label, next label]`.

    A word's features are its hashed character n-grams, prefixes and suffixes, and its entry in `lexicon`.
    """

    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def blank(n_labels: int, lexicon: pa.Array) -> ChainModel:
        weights = np.zeros((n_labels, (1 << HASH_BITS) + len(lexicon)), np.float32)
        return ChainModel(lexicon, weights, np.zeros((n_labels, n_labels), np.float32))

    def marginals(self, texts: Units) -> np.ndarray:
        """Return the marginal probability of each label for each word, conditioned on the word's full text."""
        scores = self._scores(*self._features(texts.distinct), len(texts.distinct))
        return forward_backward(scores[texts.codes], texts.offsets, self.transitions)[0]

    def gradients(
        self, texts: Units, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        word_ids, feature_ids = self._features(texts.distinct)
        scores = self._scores(word_ids, feature_ids, len(texts.distinct))
        marginals, expected_counts = forward_backward(
            scores[texts.codes], texts.offsets, self.transitions
        )
        weight_gradients = np.empty_like(self.weights)
        for label, row in enumerate(weight_gradients):
            residuals = np.bincount(
                texts.codes,
                (labels == label) - marginals[:, label],
                len(texts.distinct),
            )
            row[:] = np.bincount(feature_ids, residuals[word_ids], len(row))
        observed_counts = np.zeros_like(self.transitions)
        same_text = np.diff(parent_indices(texts.offsets)) == 0
        np.add.at(observed_counts, (labels[:-1][same_text], labels[1:][same_text]), 1)
        return weight_gradients, observed_counts - expected_counts

    def _scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        scores = np.stack(
            [np.bincount(word_ids, row[feature_ids], n_words) for row in self.weights]
        )
        return np.ascontiguousarray((scores - scores.max(axis=0)).T, np.float32)

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract features as parallel arrays of word ids and feature ids."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(to_python_objects(words)).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        char_word_ids = parent_indices(lengths_to_offsets(lengths))
        positions = concat_ranges(0, lengths)
        remaining = lengths[char_word_ids] - positions
        lexicon_ids = vocabulary_indices(words, self.lexicon)
        pairs = [
            (
                np.flatnonzero(lexicon_ids >= 0),
                (1 << HASH_BITS) + lexicon_ids[lexicon_ids >= 0],
            )
        ]
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, LONGEST_AFFIX + 1):
            ngram_hashes = (ngram_hashes + np.roll(code_points, 1 - size)) * _MULTIPLIER
            fits = remaining >= size
            masks = {
                _GRAM: fits & (size <= LONGEST_GRAM),
                _PREFIX: fits & (positions == 0),
                _SUFFIX: remaining == size,
            }
            for feature_type, mask in masks.items():
                hashed = (
                    ngram_hashes[mask] ^ feature_type << 32
                ) * _MULTIPLIER >> 64 - HASH_BITS
                pairs.append((char_word_ids[mask], hashed.astype(np.int64)))
        word_ids, feature_ids = zip(*pairs)
        return np.concatenate(word_ids), np.concatenate(feature_ids)


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label marginals and the expected transition counts summed over all sequences.

    Sequence `i` spans rows `offsets[i]:offsets[i + 1]` of `scores`, whose largest entries should be near zero.
    Words are packed by time step, longest sequence first, so each step processes all sequences at once.
    """
    lengths = np.diff(offsets)
    steps = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(np.maximum(scores, -50))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1), scores.dtype)
    offsets_view = memoryview(step_offsets)

    def iter_step_slices(step_range: range) -> Iterator[tuple[slice, slice]]:
        """Yield (previous, current) slices for each step: the preceding words, then the step's own words."""
        for step in step_range:
            previous_start, start, end = offsets_view[step - 1 : step + 2]
            yield slice(previous_start, previous_start + end - start), slice(start, end)

    forward = emissions / (emissions @ ones)
    for previous, current in iter_step_slices(range(1, len(offsets_view) - 1)):
        unscaled_forward = forward[previous] @ exp_transitions * emissions[current]
        forward[current] = unscaled_forward / (unscaled_forward @ ones)

    backward = np.ones_like(scores)
    expected = np.zeros_like(exp_transitions)
    for previous, current in iter_step_slices(range(len(offsets_view) - 2, 0, -1)):
        weighted_backward = emissions[current] * backward[current]
        unscaled_backward = weighted_backward @ exp_transitions.T
        scale = forward[previous] * unscaled_backward @ ones
        backward[previous] = unscaled_backward / scale
        expected += forward[previous].T @ (weighted_backward / scale)
    return (forward * backward)[packed_indices], expected * exp_transitions
