"""Finding the documents that contain benchmark items, through a positional index. Built-in functions only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from fleetposture.llm.corpus import deduplicate_by_id
from fleetposture.llm.positional_index import PositionalIndex
from fleetposture.storage import materialize, materialize_and_clean_up

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def detect_contamination(
    docs: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated``.

    A word is hit if it lies in an occurrence of a window of ``benchmark``, as ``PositionalIndex.search`` finds them,
    and a document is contaminated if it has hits on at least ``min_hit_percent`` of its words. A null or empty text
    is clean, and so is every document when the benchmark is empty. Items without an id cause hits but are not listed.
    Document ids are read as by ``identified``; other columns are ignored. An index can stand for its documents.
    Texts and items of any length are read whole, and no documents give no rows.
    """

    def compute() -> DataFrame:
        index = (
            docs if isinstance(docs, PositionalIndex) else PositionalIndex.build(docs)
        )
        matches = materialize(
            index.search(benchmark, window, slop, repeats=False), "matches"
        )
        items = matches.groupBy("doc_id").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        counted = (
            index.lengths()
            .join(_count_covered_words(matches), "doc_id", "left")
            .fillna({"n_hit": 0})
        )
        enough = 100 * col("n_hit") >= min_hit_percent * col("n_words")
        return counted.join(items, "doc_id", "left").withColumns(
            {
                "item_ids": coalesce("item_ids", array()),
                "contaminated": (col("n_hit") > 0) & enough,
            }
        )

    return materialize_and_clean_up(benchmark.sparkSession, "contamination", compute)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """The documents that ``contamination`` finds clean, one row per id, with all their columns."""
    docs = deduplicate_by_id(docs)
    flagged = detect_contamination(docs, benchmark, **options).filter("contaminated")
    return docs.join(flagged.select("doc_id"), "doc_id", "left_anti")


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """The size of the union of each document's matches. The sweep sees at most one row per word of one document."""
    spans = matches.groupBy("doc_id", "start").agg(
        F.max(col("start") + col("length")).alias("end")
    )
    earlier = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(earlier), lit(0)), lit(0)
    )
    return (
        spans.withColumn("new_words", new_words)
        .groupBy("doc_id")
        .agg(F.sum("new_words").alias("n_hit"))
    )
