import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fleetposture.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mixture,
    repeat_documents,
    compute_source_targets,
)
from tests.llm.corpora import collect_by_id, table


def make_sized_documents(spark, rows):
    return table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        doc_id="int64",
        source="string",
        size="int64",
    )


def make_source_weights(spark, weights):
    return table(spark, list(weights.items()), source="string", weight="double")


@pytest.mark.parametrize(
    ("weights", "share", "expected"),
    [
        ({"a": 1, "b": 1, None: 2}, 0.04, {"a": 10, "b": 10, None: 20, "void": 0}),
        (
            {"a": 3, "b": 0.2, None: 2, "void": 5},
            1.5,
            {"a": 20, "b": 1480 / 11, None: 14800 / 11, "void": 0},
        ),
        ({"a": 10, "b": 1, None: 2}, 1.5, {"a": 20, "b": 180, None: 1300, "void": 0}),
        ({"a": 1, "b": 1, None: 1}, 2.5, {"a": 20, "b": 180, None: 1800, "void": 0}),
        ({"a": 1, "b": None, "unused": 9}, 1.0, {"a": 20, "b": 0, None: 0, "void": 0}),
    ],
    ids=[
        "nothing clamped",
        "one clamped",
        "excess clamps a second",
        "infeasible",
        "unweighted sources",
    ],
)
def test_water_filling(spark, weights, share, expected):
    sizes = make_sized_documents(
        spark, [("a", 4), ("a", 6), ("b", 90), (None, 900), ("void", 0)]
    )
    targets = compute_source_targets(sizes, make_source_weights(spark, weights), share)
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sizes = make_sized_documents(
        spark,
        [
            (source, 1)
            for source in ["src2", None, "src10", "Z", "😀", "\uff21", "", "src2"]
        ],
    )
    expected = {"": 3, "Z": 1, "src10": 2, "src2": 3, "\uff21": 1, "😀": 2, None: 3}
    assert dict(assign_cyclic_weights(sizes, (3, 1, 2)).collect()) == expected


def test_sampling_meets_targets_and_is_deterministic_per_seed(spark):
    rng = random.Random(5)
    sizes = make_sized_documents(
        spark,
        [
            (rng.choice(["hot", "hot", "hot", "cold", None]), rng.randrange(100))
            for _ in range(3_000)
        ],
    )
    weights = make_source_weights(spark, {"hot": 5, "cold": 0.5, None: 9})
    plan = collect_by_id(plan_mixture(sizes, weights, 1.5))
    sampled_word_counts = Counter()
    for row in plan.values():
        sampled_word_counts[row.source, row.target] += row.taken
        assert row.copies - int(row.target // row.source_size) in (0, 1)
        assert row.taken == row.copies * row.size <= 2 * row.size
    assert len(plan) == 3_000
    assert all(
        abs(word_count - target) <= 50
        for (_, target), word_count in sampled_word_counts.items()
    )
    assert collect_by_id(plan_mixture(sizes.repartition(5), weights, 1.5)) == plan
    assert collect_by_id(plan_mixture(sizes, weights, 1.5, seed=1)) != plan


def test_repeat_documents_preserves_input_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, None, "s"),
        (3, " ", "wordless"),
        (None, "c", "s"),
    ]
    docs = table(
        spark,
        [*rows, (4, "w " * 100_000, None)],
        doc_id="int64",
        text="string",
        source="string",
    )
    docs = docs.withColumns(
        {"size": lit("own"), "copies": lit("own"), "epoch": lit("replaced")}
    )
    sizes = compute_document_sizes(docs)
    assert {row.doc_id: row.size for row in sizes.collect()} == {
        1: 2,
        2: 0,
        3: 0,
        4: 100_000,
    }
    mixed = repeat_documents(
        docs, plan_mixture(sizes, assign_cyclic_weights(sizes, [1]), share=2)
    )
    expected = [
        (doc_id, "own", "own", epoch) for doc_id in (1, 2, 4) for epoch in (1, 2)
    ]
    assert (
        sorted(mixed.select("doc_id", "size", "copies", "epoch").collect()) == expected
    )


def test_targets_match_iterative_reference_for_random_sources(spark):
    rng = random.Random(4)
    sizes, weights = (
        {f"s{i}": rng.randint(1, max_value) for i in range(40)}
        for max_value in (1_000, 9)
    )
    expected, remaining, pending_sources = {}, 1.7 * sum(sizes.values()), set(sizes)
    while pending_sources:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        allocated = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        } or shares
        expected |= allocated
        remaining, pending_sources = (
            remaining - sum(allocated.values()),
            pending_sources - allocated.keys(),
        )
    targets = compute_source_targets(
        make_sized_documents(spark, list(sizes.items())),
        make_source_weights(spark, weights),
        1.7,
    )
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )
