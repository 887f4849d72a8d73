"""Tests for approximate nearest-neighbour search. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fleetposture.llm.binary_codes import (
    Rotation,
    MultiIndexHashTables,
    hamming_distance,
    compute_radius_by_angle,
)
from fleetposture.llm.nearest_neighbours import CodeTrainingSettings, HashIndex
from fleetposture.llm.queries import nearest_embeddings
from tests.llm.corpora import make_embeddings


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids.index(query_id)], axis=1)[:, -1]
        ranked = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected neighbours retrieved with an exactly matching score."""
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(
    rng: np.random.Generator, count: int, dimensions: int
) -> np.ndarray:
    centres = rng.normal(size=(40, dimensions))
    return centres[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, dimensions)
    )


def test_search_has_high_recall_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.1"
    embeddings = pq.read_table(folder / "embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    actual = nearest_embeddings(spark, str(folder))
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            actual.collect(),
            brute_force_neighbours(
                vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
            ),
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "shape", ["off centre", "uneven lengths", "more dimensions than bits"]
)
def test_search_has_high_recall_across_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    points = {
        "off centre": lambda: generate_clustered_vectors(rng, 1200, 24) + 3,
        "uneven lengths": lambda: generate_clustered_vectors(rng, 1200, 24)
        * rng.lognormal(size=(1200, 1)),
        "more dimensions than bits": lambda: generate_clustered_vectors(rng, 1200, 200),
    }[shape]()
    embeddings = make_embeddings(spark, list(enumerate(points.tolist())))
    index = HashIndex.build(embeddings, CodeTrainingSettings(max_sample=300))
    actual = index.search(
        embeddings.filter("vec_id % 15 = 0"), k=5, shard_rows=64
    ).collect()
    assert index.rows.count() == len(points)
    assert (
        recall(
            actual,
            brute_force_neighbours(
                dict(enumerate(points)), list(range(0, 1200, 15)), 5
            ),
        )
        >= 0.95
    )


def test_search_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(
    spark,
):
    valid_vectors = {
        1: [1, 0, 0],
        2: [-1, 0, 0],
        3: [2, 1, 0],
        4: [2, 1, 0],
        -5: [0, 0, 3e38],
        6: [1e-40, 0, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [math.nan, 1, 0],
        [1, -math.inf, 0],
    ]
    rows = [
        *valid_vectors.items(),
        (7, [5]),
        (1, [1, 0, 0]),
        (None, [9, 9, 9]),
        *enumerate(invalid_vectors, 10),
    ]
    conflicting_columns = {
        name: lit("other")
        for name in ("vector", "code", "score", "rank", "query_id", "floor", "task")
    }
    embeddings = make_embeddings(spark, rows).withColumns(conflicting_columns)
    vectors = {**valid_vectors, 7: [5, 0, 0]}
    assert sorted(
        HashIndex.build(embeddings).search(embeddings).collect()
    ) == brute_force_neighbours(vectors, sorted(vectors), 20)


def test_heavily_duplicated_vector_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(900, 16))
    points[::3] = 2
    embeddings = make_embeddings(spark, list(enumerate(points.tolist()))).repartition(5)
    actual = HashIndex.build(embeddings).search(
        embeddings.filter("vec_id IN (0, 6, 300)"), k=3, shard_rows=100
    )
    assert [row.vec_id for row in sorted(actual.collect())] == [
        3,
        6,
        9,
        0,
        3,
        9,
        0,
        3,
        6,
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]], ids=["empty", "alone"])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    embeddings = make_embeddings(spark, rows)
    assert HashIndex.build(embeddings).search(embeddings).collect() == []


def test_reloaded_index_reports_same_recall_as_original(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(600, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    embeddings = make_embeddings(spark, list(enumerate(points.tolist())))
    queries = embeddings.filter("vec_id < 30")
    expected = brute_force_neighbours(dict(enumerate(points)), list(range(30)), 4)
    original_index = HashIndex.build(embeddings)
    original_index.save(str(tmp_path))
    loaded_index = HashIndex.load(spark, str(tmp_path))
    low_confidence_recall = recall(
        original_index.search(queries, k=4, confidence=0.05).collect(), expected
    )
    assert (
        loaded_index.recall(queries, k=4, confidence=0.05)
        == low_confidence_recall
        < 0.95
    )


def test_update_upserts_and_deletes_vectors(spark):
    points = generate_clustered_vectors(np.random.default_rng(6), 600, 16).tolist()
    original_index = HashIndex.build(
        make_embeddings(spark, list(enumerate(points[:300])))
    )
    changes = [
        *enumerate(points[300:], 250),
        (0, None),
        (250, points[300]),
        (None, points[1]),
    ]
    vectors = dict(enumerate(points[1:250] + points[300:], 1))
    index = original_index.updated(
        make_embeddings(spark, changes).withColumn("code", lit("other"))
    ).updated(make_embeddings(spark, []))
    assert sorted(row.vec_id for row in index.rows.collect()) == sorted(vectors)

    query_ids = list(range(10, 550, 20))
    actual = index.search(
        make_embeddings(spark, [(vec_id, vectors[vec_id]) for vec_id in query_ids]), k=5
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, query_ids, 5)) >= 0.95
    with pytest.raises(ValueError, match="at most 16 dimensions"):
        original_index.updated(make_embeddings(spark, [(1, [1.0] * 17)]))


@pytest.mark.parametrize(("count", "words"), [(5, 1), (700, 2), (40_000, 1)])
def test_probing_retrieves_every_code_within_radius(count, words):
    rng = np.random.default_rng(count)
    codes = np.packbits(
        rng.random((count, 64 * words)) < rng.random((count, 1)), axis=1
    ).view(np.uint64)
    tables = MultiIndexHashTables(codes)
    retrieved = np.zeros((3, count), bool)
    distances = hamming_distance(
        codes, np.arange(3).repeat(count), codes, np.tile(np.arange(count), 3)
    ).reshape(3, count)
    assert (
        distances[0, 1]
        == (int.from_bytes(codes[0]) ^ int.from_bytes(codes[1])).bit_count()
    )
    for radius in range(64 * words + 1):
        retrieved[tables.probe(tables.keys(codes[:3]), radius)] = True
        assert retrieved[distances <= radius].all()


def test_probing_small_radius_returns_few_candidates():
    codes = np.random.default_rng(4).integers(0, 2**64, (30_000, 2), np.uint64)
    tables = MultiIndexHashTables(codes)
    assert (
        sum(
            len(tables.probe(tables.keys(codes[:1]), radius)[1]) for radius in range(13)
        )
        < len(codes) / 100
    )


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    points = generate_clustered_vectors(np.random.default_rng(5), 2_000, 64)
    initial, learned = (
        Rotation.fit(points, 64, iterations, seed=7) for iterations in (0, 25)
    )
    assert np.allclose(learned.axes @ learned.axes.T, np.eye(64))
    l1_norms = [
        np.abs(rotation.offsets(points) @ rotation.axes).sum()
        for rotation in (initial, learned)
    ]
    assert l1_norms[1] > 1.1 * l1_norms[0]


def test_radius_by_angle_matches_binomial_quantile():
    radii = compute_radius_by_angle(64, 0.9)
    right_angle_radius = next(
        r
        for r in range(65)
        if sum(math.comb(64, n) for n in range(r + 1)) >= 0.9 * 2**64
    )
    assert (radii[0], radii[len(radii) // 2], radii[-1]) == (0, right_angle_radius, 64)
