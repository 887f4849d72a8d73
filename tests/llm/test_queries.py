from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetposture.llm import queries, specification
from fleetposture.llm.corpus import read_table

TABLES = ("documents", "pages", "benchmark", "labels", "conversations")


@pytest.fixture(scope="module")
def empty_corpus(sample_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(sample_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(folder, statement):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    result = connection.sql(statement)
    return result.columns, result.fetchall()


def formatted_conversations(spark, folder):
    return queries.chat_round_trip(read_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    ("query", "statement", "finding"),
    [
        (
            queries.benchmark_contamination,
            specification.BENCHMARK_CONTAMINATION_SQL,
            "n_hit",
        ),
        (
            queries.repeated_substrings,
            specification.REPEATED_SUBSTRINGS_SQL,
            "n_removed",
        ),
        (queries.document_quality, specification.QUALITY_METRICS_SQL, "n_repeat_words"),
        (queries.url_verdicts, specification.MATCHING_URL_RULES_SQL, "rule"),
        (formatted_conversations, specification.CONVERSATION_DIGESTS_SQL, "loss_chars"),
    ],
    ids=["contamination", "substrings", "quality", "urls", "chat"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement, finding):
    folder = str(sample_data / "sf0.01")
    columns, expected = run_reference_sql(folder, statement)
    assert any(row[columns.index(finding)] for row in expected)
    actual = query(spark, folder)
    assert actual.columns[: len(columns)] == columns
    assert Counter(map(tuple, actual.select(columns).collect())) == Counter(expected)


def test_water_filling_matches_closed_form_solution(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    columns, expected = run_reference_sql(folder, specification.SOURCE_TARGETS_SQL)
    assert {target == 2 * source_size for *_, source_size, target in expected} == {
        True,
        False,
    }
    actual = queries.source_mixture(spark, folder).select(columns).collect()
    assert sorted(map(tuple, actual)) == [
        pytest.approx(row, rel=1e-9) for row in sorted(expected)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.repeated_substrings,
        queries.source_mixture,
        queries.near_duplicates,
        queries.document_toxicity,
        queries.document_quality,
        formatted_conversations,
        queries.page_texts,
        queries.url_verdicts,
        queries.document_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tmp_path):
    # Deliberately corrupted text.
    text_expr = "concat(repeat('word ', 40), string(X'FF'), string(id))"
    spark.range(2).selectExpr("id AS doc_id", f"{text_expr} AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row[1:3] for row in queries.repeated_substrings(spark, str(tmp_path)).collect()
    } == {(41, 40)}
    assert {
        row[1:3] for row in queries.document_quality(spark, str(tmp_path)).collect()
    } == {(41, 162)}
