"""A block-max inverted index for exact top-k dot product search (Ding and Suel, 2011).

Vectors are grouped into blocks, and each term stores its maximum weight per block. These give an
upper bound on each block's scores, so a search can skip blocks that cannot reach the top k.
"""

from __future__ import annotations

import numpy as np

from cupel.llm.arrays import RaggedArray, lengths_to_offsets, ranges


class BlockMaxIndex:
    """An index of sparse non-negative vectors, one per row of `terms`, with aligned `weights`."""

    def __init__(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        # Cluster vectors by their highest-weighted term: similar vectors give tighter block bounds.
        rows = terms.rows()
        non_empty = np.flatnonzero(terms.lengths)
        top_terms = terms.values[np.lexsort((weights, rows))][
            terms.offsets[non_empty + 1] - 1
        ]
        self._rows = non_empty[top_terms.argsort(kind="stable")]
        self._block_size = block_size
        positions = np.zeros(len(terms), np.int64)
        positions[self._rows] = np.arange(len(non_empty))
        block, lane = np.divmod(positions[rows], block_size)
        shape = term_count, -(-len(non_empty) // block_size)
        list_ids = terms.values.astype(np.int64) * shape[1] + block
        order = list_ids.argsort(kind="stable")
        self._lanes = lane[order].astype(np.int32)
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(list_ids, minlength=shape[0] * shape[1])
        )
        self._maxima = np.zeros(shape)
        np.maximum.at(self._maxima.reshape(-1), list_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the rows and scores of the top `k` positive matches, breaking ties by lowest row."""
        bounds = weights @ self._maxima[terms] * (1 + 1e-9)
        candidates = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        step = 2
        while len(candidates):
            blocks = candidates[:step]
            candidates = candidates[step:]
            step = 4 * step
            list_ids = (terms * len(bounds) + blocks[:, None]).ravel()
            lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
            postings = ranges(self._offsets[list_ids], lengths)
            block_idx, term_idx = np.divmod(np.arange(len(list_ids)), len(terms))
            sums = np.bincount(
                np.repeat(block_idx * self._block_size, lengths)
                + self._lanes[postings],
                np.repeat(weights[term_idx], lengths) * self._weights[postings],
            )
            block_idx, lane = np.divmod(np.flatnonzero(sums), self._block_size)
            rows = np.append(
                rows, self._rows[blocks[block_idx] * self._block_size + lane]
            )
            scores = np.append(scores, sums[sums > 0])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                candidates = candidates[bounds[candidates] >= scores[-1]]
        return rows, scores
