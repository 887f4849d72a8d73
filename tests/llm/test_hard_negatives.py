"""Tests for hard negative mining. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from fleetposture.llm.corpus import read_table
from fleetposture.llm.hard_negatives import MiningSettings, mine_hard_negatives
from fleetposture.llm.queries import build_training_triplets
from fleetposture.llm.threshold_join import (
    Striped,
    order_dimensions_by_weight,
    build_inverted_index,
    threshold_join,
)
from tests.llm.corpora import make_embeddings


def brute_force_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(256 * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor_id in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        anchor_vector, label = quantized[anchor_id]
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor_vector, candidate)), vec_id)
            for vec_id, (candidate, _) in quantized.items()
        )
        positives = [
            (vec_id, -score)
            for score, vec_id in ranked
            if quantized[vec_id][1] == label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score)
            for score, vec_id in ranked
            if quantized[vec_id][1] != label
        ]
        for pos_id, pos_score in positives[:5]:
            hard_negatives = [
                (vec_id, neg_score)
                for vec_id, neg_score in negatives
                if 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, vec_id, pos_score, neg_score)
                for rank, (vec_id, neg_score) in enumerate(hard_negatives[:3], 1)
            ]
    return sorted(triplets)


def test_sample_triplets_match_brute_force(spark, sample_data):
    folder = sample_data / "sf0.1"
    rows = list(zip(*pq.read_table(folder / "embeddings.parquet").to_pydict().values()))
    triplets_df = build_training_triplets(read_table(spark, str(folder), "embeddings"))
    assert triplets_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert sorted(triplets_df.collect()) == brute_force_triplets(rows, 50) != []


@pytest.mark.parametrize(
    "shape", ["uneven lengths", "sparse with ties", "a third copies"]
)
def test_mining_across_shards_and_blocks_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 20)) * rng.lognormal(size=(500, 1))
    if shape == "sparse with ties":
        vectors = (
            rng.integers(-2, 4, vectors.shape)
            * (rng.random(vectors.shape) < 0.08)
            / 256
        )
    if shape == "a third copies":
        vectors[::3] = vectors[0]
    rows = list(
        zip(
            range(-100, 400),
            vectors.tolist(),
            rng.geometric(0.3, len(vectors)).tolist(),
        )
    )
    embeddings_df = make_embeddings(spark, rows).repartition(3)
    triplets_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 12 == 0, MiningSettings(shard_rows=80)
    )
    assert sorted(triplets_df.collect()) == brute_force_triplets(rows, 12) != []


def test_negative_score_bounds_are_inclusive(spark):
    scores = {
        1: (100, "a"),
        2: (96, "b"),
        3: (95, "b"),
        4: (50, "c"),
        5: (49, "b"),
        6: (-10, "a"),
        7: (-7, "b"),
    }
    rows = [
        (0, [1 / 256], "a"),
        *((vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings(spark, rows, pa.string()), col("vec_id") == 0
    )
    assert sorted(triplets_df.collect()) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_drops_invalid_rows_but_keeps_zero_short_and_large_vectors(spark):
    valid_rows = [
        (0, [1, 1], 1),
        (1, [1, 0.5], 1),
        (2, [1], 2),
        (3, [0, 0], 1),
        (4, [], 2),
        (5, [-1, 1], 3),
        (6, [5e6 + 1, 3e6 + 1], 1),
        (7, [4e6 + 1, 3e6 + 1], 1),
        (8, [3e6 + 1, 3e6 + 1], 2),
    ]
    invalid_rows = [
        (None, 2),
        ([1, None], 2),
        ([math.nan, 1], 2),
        ([math.inf, 1], 1),
        ([1, 0], None),
        ([3e38, 3e38], 1),
    ]
    rows = [
        *valid_rows,
        valid_rows[2],
        (None, [1, 0], 2),
        *((vec_id, *row) for vec_id, row in enumerate(invalid_rows, 10)),
    ]
    conflicting_columns = {
        name: lit("other")
        for name in ("vector", "is_anchor", "score", "rank", "floor", "anchor_id")
    }
    triplets_df = mine_hard_negatives(
        make_embeddings(spark, rows).withColumns(conflicting_columns), lit(True)
    )
    expected = brute_force_triplets(valid_rows, 1)
    assert sorted(triplets_df.collect()) == expected
    assert {0, 2**53 + 1} <= {min(row[4], 2**53 + 1) for row in expected}


def test_empty_table_returns_no_triplets(spark):
    assert build_training_triplets(make_embeddings(spark, [])).collect() == []


@pytest.mark.parametrize("density", [1, 0.1])
def test_threshold_join_returns_all_matching_pairs(density):
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.integers(-40, 40, (size, 45)) * (rng.random((size, 45)) < density)
        for size in (400, 30)
    )
    eligible = rng.random((400, 30)) < 0.8
    order = order_dimensions_by_weight(vectors)
    scores = queries @ vectors.T
    for ratio in (1, 0.7, 0.3, 0, -0.2):
        thresholds = (scores.max(axis=1) * ratio).astype(int)
        actual = threshold_join(
            Striped.of(queries, order), Striped.of(vectors, order), thresholds, eligible
        )
        expected = np.nonzero((scores >= thresholds[:, None]) & eligible.T)
        assert list(zip(*actual)) == list(zip(*expected, scores[expected]))


def test_inverted_index_omits_suffixes_below_bound_and_empty_stripes():
    vectors = np.zeros((3, 24), int)
    vectors[:, [0, 8, 16]] = [[9, 3, 3], [0, 1, 7], [2, 2, 2]]
    postings, prefix_lengths = build_inverted_index(
        Striped.of(vectors, np.arange(24)), omit_below=5
    )
    assert ([rows.tolist() for rows in postings], prefix_lengths.tolist()) == (
        [[0], [1], [1]],
        [1, 3, 0],
    )
