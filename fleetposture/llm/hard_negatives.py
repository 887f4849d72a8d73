"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

A negative that scores as high as the positive is often mislabelled, and a distant one gives no training signal. Each
anchor-positive pair therefore takes the top rows within a score window, defined relative to the positive's score.
Both positives and negatives are found with threshold joins. The threshold starts just below the highest relevant score
and is lowered until the window has enough rows or its lower bound is reached, so the result is exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, floor, lit, transform

from fleetposture.llm.threshold_join import (
    Striped,
    order_dimensions_by_weight,
    threshold_join,
)
from fleetposture.llm.vector_shards import (
    SHARD_ROWS,
    TopKBuffer,
    Shards,
    select_finite_vectors,
    to_matrix,
)
from fleetposture.llm.word_arrays import concat_ranges
from fleetposture.storage import materialize, materialize_and_clean_up

# Thresholds to try in order, as fractions of a window's highest possible score.
THRESHOLD_STEPS = (0.85, 0.6, 0.4, 0.25, 0.12, 0.0)

# The inner product of two vectors within this squared norm cannot overflow a long.
_MAX_SQUARED_NORM = 9e18
_UNBOUNDED_SCORE = 2**63 - 1


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each component ``x`` is quantised to ``floor(scale * x)``, so that scores are integers and ties are exact.

    Each anchor gets up to ``positives`` positives. Each of those gets up to ``negatives`` negatives that score between
    ``low_percent`` and ``high_percent`` of the positive's score, inclusive.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    shard_rows: int = SHARD_ROWS

    def __post_init__(self) -> None:
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError(
                "The window must be a range of percentages between 0 and 100"
            )
        if min(self.positives, self.negatives) < 1:
            raise ValueError("At least one positive and one negative must be wanted")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Build training triplets for the anchor rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Returns ``anchor_id``, ``positive_id``, the negative's one-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives are the other rows with the anchor's label that have the highest inner product. Ties
    go to the smaller id, and a positive that scores below zero has an empty score window.

    Rows are dropped if their id, label or vector is null, or if a component is null, non-finite or large enough for
    scores to overflow a long. Zero and empty vectors are kept, and shorter vectors are zero-padded. Rows are
    deduplicated by id, and other columns are used only by ``is_anchor``. Empty input produces no triplets.
    """

    def compute() -> DataFrame:
        vectors = materialize(
            _quantise_embeddings(
                embeddings.withColumn("is_anchor", is_anchor), settings.scale
            ),
            "quantised",
        )
        anchors = vectors.filter("is_anchor").select(
            col("vec_id").alias("anchor_id"), "vector", "label"
        )
        shards = Shards.of(
            vectors.drop("is_anchor"),
            max(settings.positives + 1, settings.negatives),
            settings.shard_rows,
        )
        open_shard = partial(_ThresholdJoinShard, dimensions=shards.dimensions)

        positive_windows = anchors.withColumns(
            {"floor": lit(0).cast("long"), "ceiling": lit(_UNBOUNDED_SCORE)}
        )
        positives = shards.best_rows(
            positive_windows,
            ["anchor_id"],
            partial(open_shard, same_label=True),
            settings.positives,
        )
        pairs = positives.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )

        decimal_score = "CAST(positive_score AS decimal(20, 0))"
        negative_windows = pairs.join(anchors.hint("merge"), "anchor_id").withColumns(
            {
                "floor": expr(
                    f"({decimal_score} * {settings.low_percent} + 99) DIV 100"
                ),
                "ceiling": expr(f"({decimal_score} * {settings.high_percent}) DIV 100"),
            }
        )
        negatives = shards.best_rows(
            negative_windows,
            pairs.columns,
            partial(open_shard, same_label=False),
            settings.negatives,
        )
        return negatives.selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    return materialize_and_clean_up(embeddings.sparkSession, "hard-negatives", compute)


def _quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    vectors = select_finite_vectors(embeddings, "label", "is_anchor").filter(
        "label IS NOT NULL"
    )
    vectors = vectors.withColumn(
        "vector", transform("vector", lambda x: floor(x.cast("double") * float(scale)))
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(squared_norm <= _MAX_SQUARED_NORM)


class _ThresholdJoinShard:
    """Search a shard for same-label or different-label rows within each score window (``floor`` to ``ceiling``)."""

    def __init__(self, shard: pa.Table, dimensions: int, same_label: bool):
        matrix = to_matrix(shard["vector"], dimensions, np.int64)
        self._order = order_dimensions_by_weight(matrix)
        self._rows = Striped.of(matrix, self._order)
        self._ids = shard["vec_id"].to_numpy()
        self._labels = shard["label"].to_numpy()
        self._same_label = same_label

    def __call__(self, windows: pa.Table, top_k: TopKBuffer) -> None:
        anchor_ids, first_indices, anchor_indices = np.unique(
            windows["anchor_id"].to_numpy(), return_index=True, return_inverse=True
        )
        anchors = Striped.of(
            to_matrix(
                windows["vector"].take(first_indices), len(self._order), np.int64
            ),
            self._order,
        )
        labels_match = (
            self._labels[:, None] == windows["label"].to_numpy()[first_indices]
        )
        eligible = (labels_match == self._same_label) & (
            self._ids[:, None] != anchor_ids
        )

        upper_bounds = windows["ceiling"].to_numpy().copy()
        max_scores = np.minimum(
            upper_bounds,
            anchors.remaining[0, anchor_indices] * self._rows.remaining[0].max(),
        )
        for step in THRESHOLD_STEPS:
            pending = np.flatnonzero(upper_bounds >= top_k.floors)
            if not len(pending):
                return
            # A window already filled by other shards has few rows above its floor, so skip straight to that threshold.
            step_thresholds = np.where(top_k.full, 0, max_scores * step).astype(
                np.int64
            )
            thresholds = step_thresholds.clip(top_k.floors, upper_bounds)[pending]
            window_indices, rows, scores = self._join(
                anchors, eligible, anchor_indices[pending], thresholds
            )
            is_new = (scores >= thresholds[window_indices]) & (
                scores <= upper_bounds[pending[window_indices]]
            )
            top_k.offer(pending[window_indices[is_new]], rows[is_new], scores[is_new])
            upper_bounds[pending] = thresholds - 1

    def _join(
        self,
        anchors: Striped,
        eligible: np.ndarray,
        anchor_indices: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple:
        """Join each anchor once at the minimum threshold of its windows, then replicate its matches to each window."""
        unique_anchors, window_to_query = np.unique(anchor_indices, return_inverse=True)
        min_thresholds = np.full(len(unique_anchors), _UNBOUNDED_SCORE)
        np.minimum.at(min_thresholds, window_to_query, thresholds)
        queries, rows, scores = threshold_join(
            anchors.take(unique_anchors),
            self._rows,
            min_thresholds,
            eligible[:, unique_anchors],
        )
        starts = np.searchsorted(queries, window_to_query)
        counts = np.bincount(queries, minlength=len(unique_anchors))[window_to_query]
        pair_indices = concat_ranges(starts, counts)
        return (
            np.repeat(np.arange(len(window_to_query)), counts),
            rows[pair_indices],
            scores[pair_indices],
        )
