"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter
from itertools import combinations, groupby, product

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, xxhash64

from fleetposture.operators.components import connected_components
from fleetposture.operators.itemsets import CANDIDATES_PER_CHUNK, frequent_itemsets
from fleetposture.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
    salted_join,
)
from fleetposture.operators.near_names import match_one_edit_apart
from fleetposture.operators.sequences import (
    exact_median,
    run_length_encode,
    with_position,
    with_previous,
)
from fleetposture.operators.similar_sets import find_similar_sets

BLOCK_WIDTHS = [1, 7, 10_000]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(3)


@pytest.fixture
def timeline(dice) -> list[tuple]:
    """Return sorted (key, time, number, value) rows, skewed towards one hot key."""
    keys = (dice.choice([0, 0, dice.randrange(30)]) for _ in range(600))
    return sorted(
        (key, dice.randrange(-40, 40), number, dice.choice("aaab"))
        for number, key in enumerate(keys)
    )


def make_df(spark, rows):
    return spark.createDataFrame(
        rows[::-1], "key int, time int, number int, value string"
    )


def group_by_key(rows) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_null_keys_never_match_and_duplicate_keys_fan_out_only_in_lookup_join(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, name string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z")], "key int, extra string"
    )
    joined_rows = set(lookup_join(left_df, right_df, "key").collect())
    assert joined_rows == {
        (1, "a", "x"),
        (1, "a", "y"),
        (2, "b", None),
        (None, "c", None),
    }
    assert semi_join(left_df, right_df, "key").collect() == [(1, "a")]
    assert set(anti_join(left_df, right_df, "key").collect()) == {(2, "b"), (None, "c")}


def test_broadcast_hint_is_added_only_within_size_limit(spark):
    df = spark.range(10).withColumn("text", lit("x" * 100))
    assert broadcast_if_small(df, max_bytes=1_000) is df
    assert (
        "broadcast"
        in broadcast_if_small(df, max_bytes=2_000)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_salted_join_matches_inner_join(spark, timeline):
    left_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (99, "d"), (None, "e")], "key int, name string"
    )
    skewed_df = make_df(spark, [*timeline, *timeline[:5], (None, 0, -1, "a")])
    assert sorted(
        salted_join(left_df, skewed_df, ["key"], "number").collect()
    ) == sorted(left_df.join(skewed_df, "key").collect())


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_with_position_matches_reference(spark, timeline, width):
    df = make_df(spark, timeline).withColumn("key", nullif("key", lit(0)))
    ranked_df = with_position(
        df, ["key"], ["time", "number"], floor(col("time") / width)
    )
    expected = {
        (row[2], position, len(group))
        for group in group_by_key(timeline)
        for position, row in enumerate(group, 1)
    }
    assert (
        set(ranked_df.select("number", "position", "group_size").collect()) == expected
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_exact_median_matches_reference(spark, timeline, width):
    medians_df = exact_median(
        make_df(spark, timeline), ["key"], "time", floor(col("time") / width)
    )
    assert dict(medians_df.collect()) == {
        g[0][0]: statistics.median(row[1] for row in g) for g in group_by_key(timeline)
    }


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_with_previous_matches_reference(spark, timeline, width):
    block = floor(col("time") / width)
    result_df = with_previous(
        make_df(spark, timeline),
        ["key"],
        ["time", "number"],
        "value",
        block,
        hot_above=8,
    )
    expected = {
        row[2]: prev and prev[1:]
        for g in group_by_key(timeline)
        for prev, row in zip([None, *g], g)
    }
    assert dict(result_df.select("number", "previous").collect()) == expected


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_run_length_encode_matches_reference(spark, timeline, width):
    expected = []
    for group in group_by_key(timeline):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        for run_number, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            expected.append(
                (
                    run[0][0],
                    run_number,
                    run[0][3],
                    len(run),
                    run[0][1:3],
                    next_run and next_run[0][1:3],
                )
            )

    duplicated_df = make_df(spark, timeline + timeline[::5])
    result_df = run_length_encode(
        duplicated_df,
        ["key"],
        ["time", "number"],
        "value",
        floor(col("time") / width),
        hot_above=8,
    )
    assert (
        sorted(
            result_df.select(
                "key", "run", "value", "length", "first", "after"
            ).collect()
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    chain = dice.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [
        (dice.randrange(1000, 1400), dice.randrange(1000, 1400)) for _ in range(250)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert sorted(result_df.collect()) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize("chunk_size", [CANDIDATES_PER_CHUNK, 10])
def test_frequent_itemsets_match_reference(spark, dice, chunk_size):
    baskets = [
        sorted({*dice.sample(range(8), dice.randrange(9)), *dice.sample(range(90), 3)})
        for _ in range(130)
    ]
    support = Counter(
        s
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for s in combinations(basket, size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in [*baskets, []]], "items array<int>"
    )
    actual = [
        (tuple(items), count)
        for items, count in frequent_itemsets(baskets_df, 90, 4, chunk_size).collect()
    ]
    assert sorted(actual) == sorted(
        (itemset, count) for itemset, count in support.items() if count >= 4
    )


def test_matches_names_at_edit_distance_one(spark):
    def get_deletion_variants(name: str) -> set[str]:
        return {name[:i] + name[i + 1 :] for i in range(len(name))}

    def is_one_edit_apart(a: str, b: str) -> bool:
        return (
            sum(x != y for x, y in zip(a, b)) == 1
            if len(a) == len(b)
            else a in get_deletion_variants(b) or b in get_deletion_variants(a)
        )

    names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab\U0001d400", repeat=length)
    ]
    names_df = spark.createDataFrame(
        [("here", name) for name in names] + [("there", "ab")],
        "realm string, name string",
    )
    expected = [
        ("here", a, b) for a, b in product(names, names) if is_one_edit_apart(a, b)
    ]
    assert sorted(
        match_one_edit_apart(names_df, names_df, "name", within="realm").collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "limits",
    [{"crowded": 1}, {"crowded": 1000}, {"tokens_per_row": 24}, {"tokens_per_row": 50}],
)
def test_find_similar_sets_has_exact_scores_and_high_recall(spark, dice, limits):
    sets = []
    for _ in range(40):
        base_items = [*range(8), *dice.sample(range(8, 400), dice.randrange(8, 25))]
        sets += [
            {
                *base_items[dice.randrange(3) :],
                *dice.sample(range(400), dice.randrange(3)),
            }
            for _ in range(8)
        ]
    expected = {
        (a, b): (
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in combinations(range(len(sets)), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    entries = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members_df = spark.createDataFrame(entries * 2, "id long, item long")
    rows = find_similar_sets(
        members_df.select("id", xxhash64("item").alias("token")), 0.8, **limits
    ).collect()
    actual = {row[:2]: row[2:] for row in rows}

    assert len(actual) == len(rows) >= 0.98 * len(expected)
    assert actual.items() <= expected.items()
    assert {
        pair for pair, (_, similarity) in expected.items() if similarity == 1
    } <= actual.keys()
    assert 0.8 in {similarity for _, similarity in actual.values()}
