"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes the session, the previous stage's output and the directory containing ``labels`` and ``benchmark``.
All document columns are preserved, regardless of name. Long texts are never truncated on read, and empty input
produces empty output.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from fleetposture.llm.corpus import read_table
from fleetposture.llm.decontamination import drop_contaminated
from fleetposture.llm.mixing import repeat_documents
from fleetposture.llm.queries import (
    plan_production_mixture,
    fit_production_toxicity_model,
)
from fleetposture.llm.simhash import drop_near_duplicates
from fleetposture.llm.substring_dedup import remove_repeated_spans
from fleetposture.storage import materialize_and_clean_up

_SPANS_COLUMN = "_corpus_pipeline_removed_spans"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null text is scored as empty text. Each row is scored independently, including rows with null or duplicate IDs.
    """
    return fit_production_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Texts with no words form a single cluster. Rows with null IDs are dropped and duplicate IDs are merged.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans, recompute ``n_chars`` for modified documents, and drop those that become empty.

    Null and empty texts are unchanged. Rows with null IDs are dropped. Rows sharing an ID are merged, and their text
    does not count as duplicate spans of one another.
    """
    has_removed_spans = size(_SPANS_COLUMN) > 0
    cleaned_df = remove_repeated_spans(docs, spans_column=_SPANS_COLUMN).filter(
        ~has_removed_spans | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.drop(_SPANS_COLUMN)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from ``benchmark``.

    Null and empty texts count as uncontaminated. Rows with null IDs are dropped and duplicate IDs are merged.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, numbered in ``epoch`` (``epoch_`` on a name collision).

    A null source is treated as a separate source, and null text has zero words. Rows with null IDs are dropped and
    duplicate IDs are merged.
    """
    existing_columns = {name.lower() for name in docs.columns}
    epoch_column = next(
        name
        for suffix_length in count()
        if (name := "epoch" + "_" * suffix_length) not in existing_columns
    )
    return repeat_documents(docs, plan_production_mixture(docs), epoch_column)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
