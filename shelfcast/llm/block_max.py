"""A block-max inverted index for exact top-k inner product search over sparse, non-negative vectors.

Vectors get sequential ids and are grouped into blocks, and the index stores each term's maximum weight per block.
These maxima give an upper bound on the score of any vector in a block. A search reads postings in descending
order of that bound, and prunes blocks whose bound is below the current k-th best score.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.batches import parent_indices, concat_ranges, lengths_to_offsets

BLOCK_VECTORS = 128
# Scores are rounded to this many decimals so that ties don't depend on summation order.
DECIMALS = 12


class BlockMaxIndex:
    """Index over vectors in CSR layout: vector `i` has the `terms` and `weights` at `offsets[i]:offsets[i + 1]`."""

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        vector_ids = parent_indices(offsets)
        self._blocks = (len(offsets) - 1) // BLOCK_VECTORS + 1
        term_blocks = (
            terms.astype(np.int64) * self._blocks + vector_ids // BLOCK_VECTORS
        )
        order = np.argsort(term_blocks, kind="stable")
        self._vectors = vector_ids[order].astype(np.int32)
        self._weights = weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(term_blocks, minlength=n_terms * self._blocks)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_blocks, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors sharing a query term, breaking ties by smallest id."""
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int32)
        scores = np.empty(0)
        step = 4
        while len(pending_blocks):
            candidate_ids, candidate_scores = self.score_blocks(
                terms, weights, pending_blocks[:step]
            )
            top_ids = np.concatenate([top_ids, candidate_ids])
            scores = np.concatenate([scores, candidate_scores])
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[step:]
            step = 2 * step
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-DECIMALS >= scores[-1]
                ]
        return top_ids, scores

    def score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the vectors in `blocks` that share a term with the query."""
        term_blocks = (terms[:, None].astype(np.int64) * self._blocks + blocks).ravel()
        lengths = self._starts[term_blocks + 1] - self._starts[term_blocks]
        postings = concat_ranges(self._starts[term_blocks], lengths)
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        products = self._weights[postings] * np.repeat(
            np.repeat(weights, len(blocks)), lengths
        )
        return vector_ids, np.bincount(inverse, products).round(DECIMALS)
