import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fleetposture.llm import de_bruijn, substring_dedup, word_arrays
from fleetposture.llm.de_bruijn import find_compacted_paths
from fleetposture.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    split_on_whitespace,
    table,
)


def brute_force_dedup(texts, window):
    word_lists = [split_on_whitespace(text) for text in texts]
    ngram_lists = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    removed_positions = [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        for ngrams in ngram_lists
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(word_lists, removed_positions)
    ]


def assert_equals_brute_force(spark, texts, window):
    cleaned = collect_by_id(
        remove_repeated_spans(make_documents(spark, texts).repartition(3), window)
    )
    for doc_id, expected_words in enumerate(brute_force_dedup(texts, window)):
        assert split_on_whitespace(cleaned[doc_id].text) == expected_words
        n_removed = sum(end - start for start, end in cleaned[doc_id].removed_spans)
        assert n_removed + len(expected_words) == len(
            split_on_whitespace(texts[doc_id])
        )


def test_dedup_matches_brute_force_for_injected_duplicates(spark):
    rng = random.Random(2)
    passage = generate_words(rng, 120)
    article = generate_words(rng, 400)
    word_lists = [
        article,
        article,
        article[:200] + ["edit"] + article[201:],
        generate_words(rng, 50) + passage + generate_words(rng, 50),
        passage[10:45],
        passage[50:84],
        generate_words(rng, 40)
        + passage[30:100]
        + generate_words(rng, 3)
        + passage[:60],
        generate_words(rng, 36) * 2,
        generate_words(rng, 7) * 20,
        ["again"] * 35,
        ["more"] * 36,
        ["on"] * 100_000,
        generate_words(rng, 200_000) + passage[-40:],
    ]
    assert_equals_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists),
        ],
        35,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (14, 2)])
def test_dedup_matches_brute_force_for_densely_branching_graph(
    spark, window, vocabulary
):
    rng = random.Random(window)
    assert_equals_brute_force(
        spark,
        [
            " ".join(generate_words(rng, rng.randrange(80), vocabulary))
            for _ in range(60)
        ],
        window,
    )


def test_window_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_window_hashes = word_arrays.window_hashes
    for module in (de_bruijn, substring_dedup):
        monkeypatch.setattr(
            module,
            "window_hashes",
            lambda hashes, width: original_window_hashes(hashes, width) >> 55 << 55,
        )
    rng = random.Random(3)
    assert_equals_brute_force(
        spark, [" ".join(generate_words(rng, 40, vocabulary=4)) for _ in range(20)], 6
    )


def test_nonbranching_paths_are_fully_compacted(spark):
    passages = table(
        spark,
        [(1, "a b c d e f g"), (2, "x b c d e f y")],
        passage="int64",
        text="string",
    )
    paths = find_compacted_paths(passages, k=3).collect()
    shared_spellings = [
        spelling
        for spelling, count in Counter(bytes(path.spelling) for path in paths).items()
        if count > 1
    ]
    assert len(paths) == 6
    assert sorted(path[:3] for path in paths if path.spelling in shared_spellings) == [
        (1, 1, 6),
        (2, 1, 6),
    ]


def test_preserves_whitespace_and_other_columns(spark):
    texts = [
        "Title\n\na b c\tend  here\n",
        "a  b\nc",
        "x a b c \n",
        " p q r ",
        " p q r ",
        None,
        "p q r",
    ]
    docs = make_documents(spark, texts, ids=[1, 2, 3, 4, 4, 5, None])
    conflicting_columns = {
        name: lit(name) for name in ("spans", "digest", "row", "removed_spans")
    }
    cleaned = collect_by_id(
        remove_repeated_spans(docs.withColumns(conflicting_columns), window=3)
    )
    assert {doc_id: row.text for doc_id, row in cleaned.items()} == {
        1: "Title\n\nend  here\n",
        2: "",
        3: "x",
        4: " p q r ",
        5: None,
    }
    assert tuple(cleaned[1])[2:] == ("spans", "digest", "row", [(1, 4)])
