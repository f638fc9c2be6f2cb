"""Exact top-k dot products of sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillsight.llm.arrays import chunk_slices, expand_ranges, find_sorted_indices

BLOCK_ROWS = 64
# Limit on the number of index entries accessed per chunk of queries.
STEP_ENTRIES = 2**20


@dataclass(frozen=True)
class SparseVectors:
    """CSR vectors: vector ``i`` spans ``bounds[i]:bounds[i + 1]``, with ascending ``terms`` and positive ``weights``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected vectors in COO format: each entry's index into ``rows``, term and weight."""
        row_indices, entry_ids = expand_ranges(self.bounds[rows], self.bounds[rows + 1])
        return (
            row_indices,
            self.terms[entry_ids].astype(np.int64),
            self.weights[entry_ids],
        )

    def to_lists(self) -> dict[str, pa.Array]:
        offsets = pa.array(self.bounds, pa.int32())
        return {
            name: pa.ListArray.from_arrays(offsets, getattr(self, name))
            for name in ("terms", "weights")
        }

    @staticmethod
    def from_lists(terms: pa.Array, weights: pa.Array) -> SparseVectors:
        offsets = terms.offsets.to_numpy() if len(terms) else np.zeros(1, int)
        return SparseVectors(
            offsets - offsets[0],
            terms.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )


class BlockMaxIndex:
    """Posting lists split into one segment per block of ``BLOCK_ROWS`` vectors, with each segment's maximum weight.

    The maxima give an upper bound on the score of any vector in a block. Each query scores blocks in
    descending order of upper bound and stops once the bound is below its k-th best score. Pruning is
    most effective when similar vectors are stored in adjacent rows.
    """

    def __init__(self, vectors: SparseVectors) -> None:
        self.blocks = len(vectors) // BLOCK_ROWS + 1
        order = np.argsort(vectors.terms, kind="stable")
        rows = vectors.owners()[order]
        terms = vectors.terms[order].astype(np.int64)
        self.places = (rows % BLOCK_ROWS).astype(np.uint8)
        self.weights = vectors.weights[order]
        self.pieces, starts = np.unique(
            terms * self.blocks + rows // BLOCK_ROWS, return_index=True
        )
        self.piece_bounds = np.append(starts, len(rows))
        self.maxima = np.maximum.reduceat(self.weights, starts)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their dot products for each query, highest score first.

        Ties are broken by lowest row index. If fewer than ``k`` rows share a query term, pad with row -1 and score 0.
        """
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        for chunk in chunk_slices(
            queries.bounds, STEP_ENTRIES // max(self.blocks, BLOCK_ROWS)
        ):
            non_empty_ids = chunk.start + np.flatnonzero(
                np.diff(queries.bounds[chunk.start : chunk.stop + 1])
            )
            upper_bounds = self._upper_bounds(queries, non_empty_ids)
            block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
            active = np.arange(len(non_empty_ids))
            for rank in range(self.blocks):
                upper_bound = upper_bounds[active, block_order[active, rank]]
                active = active[
                    (upper_bound > 0)
                    & (upper_bound >= top_scores[non_empty_ids[active], -1])
                ]
                if not len(active):
                    break
                query_ids = non_empty_ids[active]
                block_ids = block_order[active, rank]
                scores = np.hstack(
                    [top_scores[query_ids], self._score(queries, query_ids, block_ids)]
                )
                candidates = np.hstack(
                    [
                        top_rows[query_ids],
                        block_ids[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS),
                    ]
                )
                top_k = np.lexsort((candidates, -scores))[:, :k]
                top_rows[query_ids], top_scores[query_ids] = (
                    np.take_along_axis(x, top_k, 1) for x in (candidates, scores)
                )
        return top_rows, top_scores

    def _upper_bounds(
        self, queries: SparseVectors, query_ids: np.ndarray
    ) -> np.ndarray:
        """Compute per-block upper bounds, summing in ``_score`` order so rounding cannot put one below its score."""
        query_indices, terms, weights = queries.entries(query_ids)
        entry_ids, segment_ids = expand_ranges(
            *np.searchsorted(
                self.pieces, [terms * self.blocks, (terms + 1) * self.blocks]
            )
        )
        flat_indices = (
            query_indices[entry_ids] * self.blocks
            + self.pieces[segment_ids] % self.blocks
        )
        bounds = np.bincount(
            flat_indices,
            weights[entry_ids] * self.maxima[segment_ids],
            len(query_ids) * self.blocks,
        )
        return bounds.reshape(-1, self.blocks)

    def _score(
        self, queries: SparseVectors, query_ids: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        query_indices, terms, weights = queries.entries(query_ids)
        segment_ids = find_sorted_indices(
            self.pieces, terms * self.blocks + block_ids[query_indices]
        )
        query_indices, weights, segment_ids = (
            x[segment_ids >= 0] for x in (query_indices, weights, segment_ids)
        )
        entry_ids, posting_ids = expand_ranges(
            self.piece_bounds[segment_ids], self.piece_bounds[segment_ids + 1]
        )
        flat_indices = query_indices[entry_ids] * BLOCK_ROWS + self.places[posting_ids]
        scores = np.bincount(
            flat_indices,
            weights[entry_ids] * self.weights[posting_ids],
            len(query_ids) * BLOCK_ROWS,
        )
        return scores.reshape(-1, BLOCK_ROWS)
