"""Find all integer vector pairs whose inner product meets a threshold, based on L2AP (Anastasiu and Karypis, 2014).

The inner product of two vector suffixes is at most the product of their norms. This bound is used in three places.
The inverted index omits the suffix of a row that cannot meet a threshold on its own. The posting list scan stops once
no unseen pair can meet the threshold. A candidate is pruned as soon as its partial score plus the suffix bound falls
below the threshold. Pruning never drops a qualifying pair.

Embeddings are dense, so each posting list covers a strip (a block of dimensions) and is scored against a query batch.
"""

from typing import NamedTuple

import numpy as np

from fleetposture.llm.vector_shards import paired_dot_products

STRIP_DIMENSIONS = 8

# Bounds are computed in floating point, so allow this much rounding error relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-9


class Striped(NamedTuple):
    """Vectors as exact ``values``, blocks of dimensions (``strips``) and the suffix norm at each strip (``remaining``)."""

    values: np.ndarray
    strips: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, dim_order: np.ndarray) -> "Striped":
        """Split ``values`` into strips. Both sides of a join must use the same ``dim_order``."""
        padded = np.pad(
            values[:, dim_order].astype(float),
            ((0, 0), (0, -len(dim_order) % STRIP_DIMENSIONS)),
        )
        strips = padded.reshape(len(values), -1, STRIP_DIMENSIONS).swapaxes(0, 1).copy()
        suffix_norms = np.sqrt(np.square(strips).sum(axis=2)[::-1].cumsum(axis=0)[::-1])
        return cls(
            np.asfortranarray(values), strips, np.pad(suffix_norms, ((0, 1), (0, 0)))
        )

    def take(self, indices: np.ndarray) -> "Striped":
        return Striped(
            self.values[indices], self.strips[:, indices], self.remaining[:, indices]
        )


def order_dimensions_by_weight(values: np.ndarray) -> np.ndarray:
    """Order dimensions by descending sum of squares to minimize the suffix norms."""
    return np.argsort(-np.square(values, dtype=float).sum(axis=0), kind="stable")


def build_inverted_index(
    rows: Striped, omit_below: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each strip's posting list and the length, in strips, of each row's indexed prefix."""
    is_indexed = rows.remaining[:-1] >= omit_below
    return list(
        map(np.flatnonzero, is_indexed & rows.strips.any(axis=2))
    ), is_indexed.sum(axis=0)


def threshold_join(
    queries: Striped, rows: Striped, thresholds: np.ndarray, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and exact score of each pair meeting its query's threshold, sorted by query.

    ``eligible`` is a boolean mask of shape (rows, queries) that marks the allowed pairs.
    """
    min_scores = thresholds - _ROUNDING_TOLERANCE * (
        queries.remaining[0] * rows.remaining[0].max() + 1
    )
    postings, prefix_lengths = build_inverted_index(
        rows, (min_scores / np.maximum(queries.remaining[0], 1)).min()
    )
    can_add_candidates = (
        queries.remaining[:-1] * rows.remaining[:-1].max(axis=1, keepdims=True)
        >= min_scores
    )
    strips_to_scan = can_add_candidates.any(axis=1).sum()

    partial_scores = np.zeros(eligible.shape)
    for strip, posting_list in enumerate(postings[:strips_to_scan]):
        partial_scores[posting_list] += (
            rows.strips[strip, posting_list] @ queries.strips[strip].T
        )

    n_scored = np.minimum(prefix_lengths, strips_to_scan)
    upper_bounds = (
        partial_scores
        + rows.remaining[n_scored, np.arange(len(n_scored)), None]
        * queries.remaining[n_scored]
    )
    row_idx, query_idx = np.nonzero(eligible & (upper_bounds >= min_scores))
    acc = partial_scores[row_idx, query_idx]
    for strip in range(n_scored.min(), len(postings)):
        pending = n_scored[row_idx] <= strip
        acc[pending] += np.einsum(
            "ij,ij->i",
            rows.strips[strip, row_idx[pending]],
            queries.strips[strip, query_idx[pending]],
        )
        keep = ~pending | (
            acc
            + rows.remaining[strip + 1, row_idx]
            * queries.remaining[strip + 1, query_idx]
            >= min_scores[query_idx]
        )
        row_idx = row_idx[keep]
        query_idx = query_idx[keep]
        acc = acc[keep]

    scores = paired_dot_products(queries.values, query_idx, rows.values, row_idx)
    matches = np.flatnonzero(scores >= thresholds[query_idx])
    matches = matches[np.argsort(query_idx[matches], kind="stable")]
    return query_idx[matches], row_idx[matches], scores[matches]
