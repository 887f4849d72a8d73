"""Tests for spelling variant detection. All words are synthetic and intentionally misspelt."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fleetposture.llm.permuterm import BLOCK_LETTERS, generate_rotations
from fleetposture.llm.spelling_variants import (
    VariantRules,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, table
from tests.llm.spelling import brute_force_variants

PERMISSIVE_RULES = VariantRules(min_length=1, min_count=1)


def collect_variants(spark, counts, rules=PERMISSIVE_RULES):
    occurrences = table(
        spark, [(word,) for word in Counter(counts).elements()], word="string"
    )
    return sorted(find_spelling_variants(occurrences.repartition(3), rules).collect())


def test_variants_match_brute_force_for_dense_vocabulary(spark):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abé$😀", k=rng.randint(1, 6))): 2 ** rng.randrange(7)
        for _ in range(1_500)
    }
    assert collect_variants(spark, counts) == brute_force_variants(counts)


def test_variants_match_brute_force_near_block_boundaries(spark):
    rng = random.Random(2)
    counts = {
        "".join(rng.choices("aab", k=n_blocks * BLOCK_LETTERS)): 9
        for n_blocks in (1, 2, 3)
    }
    for _ in range(400):
        word = rng.choice(list(counts))
        position = rng.randrange(len(word) + 1)
        counts[
            word[:position]
            + rng.choice(["", "a", "b"])
            + word[position + rng.randrange(2) :]
        ] = rng.randint(1, 9)
    assert collect_variants(spark, counts) == brute_force_variants(counts)


def test_corrections_require_double_frequency_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "colour": 12,
        "color": 6,
        "colar": 3,
        "dolar": 5,
        "table": 3,
        "zable": 6,
        "éable": 6,
    }
    assert collect_variants(
        spark, {**counts, "tabl": 9, "tible": 2, None: 5}, VariantRules()
    ) == [
        ("colar", "color", "colour", 3, 2, 6),
        ("color", "colour", "colour", 6, 2, 12),
        ("colour", None, "colour", 12, 1, None),
        ("dolar", None, "dolar", 5, 1, None),
        ("table", "zable", "zable", 3, 2, 6),
        ("zable", None, "zable", 6, 2, None),
        ("éable", None, "éable", 6, 2, None),
    ]


def test_long_variant_chain_resolves_to_root(spark):
    actual = collect_variants(
        spark, {"a" * length: 2**length for length in range(1, 13)}
    )
    assert {row.root for row in actual} == {"a" * 12}


def test_very_long_words_use_linear_space(spark):
    word = "ab" * 50_000
    assert (
        max(len(prefix) for prefix, *_ in generate_rotations(word)) < 5 * BLOCK_LETTERS
    )
    actual = collect_variants(
        spark, {word: 2, word[:70_001] + word[70_002:]: 1, word[:-2]: 1}
    )
    assert sorted((len(row.word), len(row.root), row.n_near) for row in actual) == [
        (99_998, 99_998, 1),
        (99_999, 100_000, 2),
        (100_000, 100_000, 1),
    ]


def test_short_word_yields_standard_permuterm_rotations():
    rotations = [
        (prefix.replace(b"\xff", b"$").decode(), skips_letter)
        for prefix, skips_letter, _ in generate_rotations("cat")
    ]
    assert [prefix for prefix, skips_letter in rotations if not skips_letter] == [
        "cat$",
        "at$c",
        "t$ca",
        "$cat",
    ]
    assert [prefix for prefix, skips_letter in rotations if skips_letter] == [
        "at$",
        "t$c",
        "$ca",
    ]


def test_word_extraction_finds_letter_sequences_and_lowercases_only_ascii(spark):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "ÉCOLE don't x2×y", "ÉCOLE don't x2×y"],
        ids=[*range(7), None, None],
    )
    actual = Counter(
        row.word
        for row in extract_word_occurrences(docs.withColumn("word", lit(0))).collect()
    )
    assert actual == Counter(
        "one two words É é x lead and trail".split() + "École don t x ×y".split() * 2
    )


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    assert collect_variants(spark, {}) == []
    with pytest.raises(ValueError):
        VariantRules(dominance=1)
