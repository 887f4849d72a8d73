import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fleetposture.errors import OutputExists
from fleetposture.llm.decontamination import detect_contamination, drop_contaminated
from fleetposture.llm.positional_index import PositionalIndex
from fleetposture.storage import scratch_scope
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    table,
)


def items(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark):
    words, ngram_index = terms(text), {}
    for item_id, item_text in benchmark:
        length = min(len(terms(item_text)), 13)
        for start in range(len(terms(item_text)) - length + 1 if length else 0):
            ngram_index.setdefault(
                tuple(terms(item_text)[start : start + length]), set()
            ).add(item_id)
    matched_positions, matched_ids = set(), set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_contamination_matches_brute_force_without_python_udfs(spark, written_plans):
    rng = random.Random(1)
    long_item = generate_words(rng, 200)
    common_item = generate_words(rng, 30, vocabulary=2)
    benchmark = [
        (1, " ".join(long_item)),
        (1, " ".join(long_item)),
        (2, " ".join(common_item)),
        (10, " ".join(long_item[60:80])),
        (3, "Two, WORDS"),
        (4, "É\u00a0é"),
        (5, "one"),
        (6, " ".join(["echo"] * 14)),
        (7, None),
        (8, "?!"),
        (None, "lead and"),
        (9, "never seen anywhere"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é\u00a0é",
        " ".join(long_item).upper(),
        "-".join(long_item[:12]),
        " ".join(long_item[55:70] + ["gap"] + long_item[71:140]),
        " ".join(generate_words(rng, 247) + long_item[-13:]),
        " ".join(generate_words(rng, 248) + long_item[-13:]),
        " ".join(["echo"] * 40),
        " ".join(generate_words(rng, 30_000, vocabulary=2)),
    ]
    docs = make_documents(spark, texts).withColumns(
        {"term": lit(1), "position": lit("x"), "n_hit": lit(None)}
    )
    actual = collect_by_id(
        detect_contamination(docs, items(spark, benchmark).withColumn("doc_id", lit(0)))
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        doc_id: brute_force_contamination(text, benchmark)
        for doc_id, text in enumerate(texts)
    }
    assert (actual[11].contaminated, actual[12].contaminated) == (True, False)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_proximity_search_tolerates_displaced_words(spark):
    texts = [
        "x rare a b c x",
        "x rare a x b c",
        "rare a x x b c",
        "rare a c b",
        "a b c a b c",
    ]
    index = PositionalIndex.build(make_documents(spark, texts))
    matches_df = index.search(items(spark, [(1, "rare a b c")]), window=4, slop=1)
    assert sorted(matches_df.select("doc_id", "start", "displacement").collect()) == [
        (0, 1, 0),
        (1, 1, 1),
        (3, 0, 1),
    ]
    with pytest.raises(ValueError, match="window"):
        index.search(items(spark, []), window=0)


def test_empty_benchmark_keeps_one_row_per_non_null_doc_id(spark):
    docs = make_documents(spark, ["a", "a", "b", None, "c"], ids=[1, 1, 1, 2, None])
    assert sorted(drop_contaminated(docs, items(spark, [])).collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_saved_index_survives_scratch_cleanup_and_rejects_overwrite(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "say two words twice: two words"]
    benchmark = [(1, "Two, WORDS")]
    index_path = f"{tmp_path}/index"
    with scratch_scope(spark):
        PositionalIndex.build(make_documents(spark, texts)).save(index_path)
    index = PositionalIndex.load(spark, index_path)
    with pytest.raises(OutputExists):
        index.save(index_path)
    actual = collect_by_id(detect_contamination(index, items(spark, benchmark)))
    assert [tuple(actual[doc_id])[1:] for doc_id in sorted(actual)] == [
        brute_force_contamination(text, benchmark) for text in texts
    ]
    assert actual[7].n_hit == 4


def test_saved_index_search_reads_only_rare_term_partitions(spark, tmp_path):
    PositionalIndex.build(make_documents(spark, ["the " * 500 + "quick the fox"])).save(
        f"{tmp_path}/index"
    )
    (frequent_term_file,) = (
        file
        for file in tmp_path.glob("*/postings/*/*.parquet")
        if pq.read_metadata(file).num_rows > 2
    )
    frequent_term_file.write_text("deliberately corrupted")
    result_df = detect_contamination(
        PositionalIndex.load(spark, f"{tmp_path}/index"),
        items(spark, [(1, "the quick the fox")]),
    )
    assert result_df.select("n_words", "n_hit").collect() == [(503, 4)]


def test_search_can_deduplicate_repeated_ngrams_within_an_item(spark):
    index = PositionalIndex.build(make_documents(spark, ["tick tock " * 20]))
    item_df = items(spark, [(1, "tick tock " * 60)])
    all_matches, deduplicated = (
        index.search(item_df, 13, repeats=repeats).collect()
        for repeats in (True, False)
    )
    assert (len(all_matches), len(deduplicated)) == (28 * 54, 28)
    assert sorted(deduplicated) == sorted(
        match for match in all_matches if match.item_start < 2
    )


def test_empty_corpus_index_can_be_saved_and_loaded(spark, tmp_path):
    PositionalIndex.build(make_documents(spark, [])).save(f"{tmp_path}/index")
    assert PositionalIndex.load(spark, f"{tmp_path}/index").lengths().collect() == []
