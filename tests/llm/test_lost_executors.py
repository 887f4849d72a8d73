"""Test that multi-stage operators return the same result when shuffle output is lost during execution."""

import pytest

from fleetposture.llm import queries
from fleetposture.llm.corpus import read_table
from fleetposture.llm.spelling_variants import (
    find_spelling_variants,
    extract_word_occurrences,
)


def triplets(spark, folder):
    return queries.build_training_triplets(read_table(spark, folder, "embeddings"))


def variants(spark, folder):
    return find_spelling_variants(
        extract_word_occurrences(read_table(spark, folder, "documents"))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_substrings,
        queries.near_duplicates,
        queries.nearest_embeddings,
        triplets,
        variants,
    ],
)
def test_recomputing_lost_shuffle_output_returns_same_result(
    spark, sample_data, request, query
):
    folder = str(sample_data / "sf0.001")
    expected = sorted(query(spark, folder).collect())
    shuffle_losses = request.getfixturevalue("losses")
    assert sorted(query(spark, folder).collect()) == expected
    assert shuffle_losses
