"""Tests for spelling correction. All texts are synthetic and intentionally misspelt."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from fleetposture.llm.respelling import correct_spelling
from fleetposture.llm.spelling_variants import (
    VariantRules,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.corpora import table
from tests.llm.spelling import brute_force_variants


def make_corpus(spark, rows):
    return table(spark, rows, doc_id="int64", text="string")


def test_corrections_match_brute_force(spark):
    rng = random.Random(1)
    word_lists = [
        ["".join(rng.choices("aaabé", k=rng.randint(2, 5))) for _ in range(30)]
        for _ in range(60)
    ]
    counts = Counter(word for words in word_lists for word in words)
    roots = {word: root for word, _, root, *_ in brute_force_variants(counts)}
    assert any(word != root for word, root in roots.items())

    docs = make_corpus(spark, list(enumerate(map(", ".join, word_lists))))
    variants = find_spelling_variants(
        extract_word_occurrences(docs), VariantRules(min_length=1, min_count=1)
    )
    assert sorted(correct_spelling(docs, variants).collect()) == [
        (doc_id, ", ".join(map(roots.get, words)))
        for doc_id, words in enumerate(word_lists)
    ]


def test_handles_edge_cases_and_preserves_capitalisation_and_other_columns(spark):
    pairs = [
        ("harbor", "harbour"),
        ("harbor", "harbur"),
        ("harbor", "harbour"),
        ("the", None),
        (None, "x"),
    ]
    variants = table(spark, pairs, word="string", root="string")
    cases = {
        "the Harbor,\tHARBOR\nharbor's harbors harboré": "the Harbour,\tHARBOUR\nharbour's harbors harboré",
        "harbor " * 200_000: "harbour " * 200_000,
        " nothing  to mend ": " nothing  to mend ",
        "": "",
        None: None,
    }
    conflicting_columns = {
        name: lit(name) for name in ("word", "root", "row", "corrections", "a.b")
    }
    docs = make_corpus(
        spark, [*enumerate(cases), *enumerate(cases), (None, "harbor")]
    ).withColumns(conflicting_columns)
    actual = correct_spelling(docs, variants)
    assert actual.columns == docs.columns
    assert sorted(actual.collect()) == [
        (doc_id, text, *conflicting_columns)
        for doc_id, text in enumerate(cases.values())
    ]


def test_correction_is_noop_for_empty_documents_or_variants(spark):
    docs = make_corpus(spark, [(1, "harbor")])
    variants = table(spark, [("harbor", "harbour")], word="string", root="string")
    assert correct_spelling(docs.limit(0), variants).collect() == []
    assert correct_spelling(docs, variants.limit(0)).collect() == [(1, "harbor")]
