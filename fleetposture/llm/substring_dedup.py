"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

1. Identical windows share a minimizer, their n-gram with the lowest hash. Counting minimizers (about one per twelve
   words) prunes most of the corpus without dropping any repeated window.
2. The remaining candidate passages are deduplicated and form a De Bruijn graph whose edges are the windows.
3. A window is repeated if and only if its nonbranching path is traversed at least twice. This is verified against the
   words at each walk's source offsets, not the hashes used to build the graph.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from fleetposture.llm.corpus import deduplicate_by_id
from fleetposture.llm.de_bruijn import TEXT_JOIN_HINT, find_compacted_paths
from fleetposture.llm.word_arrays import (
    TokenizedTexts,
    make_chunked_mapper,
    changes,
    window_hashes,
)
from fleetposture.operators.joins import lookup_join
from fleetposture.storage import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    materialize_and_clean_up,
)

WINDOW_WORDS = 35
MINIMIZER_WORDS = 12

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with ``window`` consecutive words that also occur elsewhere.

    Spans are sorted, disjoint ranges (``start``, ``end``) of zero-based word offsets, tokenized on ASCII whitespace.
    All occurrences are reported, including the first and repeats within a document. Null, empty and short texts have no
    windows. Rows go through ``deduplicate_by_id``, so a row loaded twice is not a repeat. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("window must be at least two words")
    spark = docs.sparkSession

    def compute() -> DataFrame:
        occurrences, distinct_passages = _deduplicate_passages(docs, window)
        matches = lookup_join(
            occurrences,
            _find_repeated_walks(distinct_passages, window),
            "digest",
            "inner",
        )
        doc_spans = matches.selectExpr("doc_id", "first", "inline(walks)").selectExpr(
            "doc_id", "struct(first + start AS start, first + end AS end) AS span"
        )
        return _merge_ranges(
            doc_spans.groupBy("doc_id").agg(collect_list("span").alias("spans")),
            "spans",
        )

    return materialize_and_clean_up(spark, "repeated-spans", compute)


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, spans_column: str = "removed_spans"
) -> DataFrame:
    """Deduplicate ``docs`` by id, remove the ``repeated_spans`` from ``text`` and record them in ``spans_column``.

    Remaining words keep their whitespace. Null texts and texts without repeats are unchanged, and a fully repeated
    text becomes empty. An existing ``spans_column`` is overwritten; all other columns are preserved.
    """
    docs = deduplicate_by_id(docs)
    spans = repeated_spans(docs, window).withColumnRenamed("spans", spans_column)
    joined = docs.drop(spans_column).join(spans.hint(TEXT_JOIN_HINT), "doc_id", "left")
    affected_text = when(col(spans_column).isNotNull(), make_valid_utf8("text"))
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a downstream filter on the text.
    cleaned_text = arrow_udf(_remove_spans_batch, "string").asNondeterministic()(
        affected_text, spans_column
    )
    removed_spans = coalesce(spans_column, array())
    return joined.withColumns(
        {"text": coalesce(cleaned_text, "text"), spans_column: removed_spans}
    )


def _deduplicate_passages(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return candidate passage occurrences (``doc_id``, ``first``, ``digest``) and the distinct passages with text."""
    spark = docs.sparkSession
    output_folder = create_scratch_folder(spark, "passages")
    with scratch_scope(spark):
        passages = materialize_and_clean_up(
            spark, "passages", lambda: _find_candidate_passages(docs, window)
        )
        distinct_passages = passages.groupBy("digest").agg(
            F.first("text").alias("text"), count("*").alias("copies")
        )
        return (
            materialize(passages.drop("text"), "places", under=output_folder),
            materialize(
                distinct_passages.withColumn("passage", monotonically_increasing_id()),
                "distinct",
                under=output_folder,
            ),
        )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Find maximal runs of windows with repeated minimizers: ``doc_id``, ``first`` word offset, ``text``, ``digest``."""
    texts = deduplicate_by_id(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )
    runs = materialize_and_clean_up(
        docs.sparkSession, "suspect-runs", lambda: _find_candidate_runs(texts, window)
    )
    passages = texts.join(runs.hint(TEXT_JOIN_HINT), "doc_id").mapInArrow(
        make_chunked_mapper(partial(_extract_passages, window=window)),
        "doc_id long, first int, text string",
    )
    return passages.withColumn("digest", unhex(sha2("text", 256)))


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    runs = texts.mapInArrow(
        make_chunked_mapper(partial(_compute_minimizer_runs, window=window)),
        "minimizer long, uses int, doc_id long, start int, end int",
    )
    runs = materialize(
        runs, "minimizers", **{"parquet.enable.dictionary#minimizer": "false"}
    )
    repeated = (
        runs.groupBy("minimizer")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .select("minimizer")
    )
    candidates = lookup_join(runs.drop("uses"), repeated, "minimizer", "left_semi")
    return _merge_ranges(
        candidates.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("runs")
        ),
        "runs",
    )


def _find_repeated_walks(distinct_passages: DataFrame, window: int) -> DataFrame:
    """For each passage ``digest``, return its ``walks`` along paths that occur more than once in the corpus."""
    copy_counts = distinct_passages.select("passage", "copies")
    walks = materialize(
        find_compacted_paths(distinct_passages, window).join(copy_counts, "passage"),
        "walks",
    )
    path_counts = walks.groupBy("spelling").agg(F.sum("copies").alias("total"))
    repeated = lookup_join(
        walks,
        path_counts.filter("total > 1").select("spelling"),
        "spelling",
        "left_semi",
    )
    by_passage = repeated.groupBy("passage").agg(
        collect_list(struct("start", "end")).alias("walks")
    )
    return (
        _merge_ranges(by_passage, "walks")
        .join(distinct_passages.select("passage", "digest"), "passage")
        .drop("passage")
    )


def _merge_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Sort the ranges in ``column`` and merge adjacent or overlapping ones. Assumes no range contains another."""
    spans = col(column)
    start_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1)["end"] < span["start"], lit(True)),
    )
    end_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    merged = zip_with(
        start_spans, end_spans, lambda first, last: first.withField("end", last["end"])
    )
    return rows.withColumn(column, sort_array(column)).withColumn(column, merged)


def _compute_minimizer_runs(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of window starts that share a minimizer, with the count of its occurrences each range uses."""
    words = TokenizedTexts(docs["text"])
    ngram_size = min(MINIMIZER_WORDS, window)
    hashes = window_hashes(words.hashes(), ngram_size)
    starts = words.window_starts(window)
    minimizer_positions = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
    minimizers = hashes[minimizer_positions]
    doc_indices = words.owners[starts]
    run_starts = np.flatnonzero(changes(minimizers, doc_indices))
    offsets = starts[run_starts] - words.bounds[doc_indices[run_starts]]
    return pa.record_batch(
        {
            "minimizer": minimizers[run_starts].view(np.int64),
            "uses": np.add.reduceat(
                changes(minimizer_positions), run_starts, dtype=np.int32
            ),
            "doc_id": docs["doc_id"].take(doc_indices[run_starts]).cast(pa.int64()),
            "start": offsets.astype(np.int32),
            "end": (offsets + np.diff(run_starts, append=len(starts))).astype(np.int32),
        }
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_passages(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"])
    doc_indices = docs["runs"].value_parent_indices().to_numpy()
    starts, ends = (column.to_numpy() for column in docs["runs"].flatten().flatten())
    texts = words.joined(words.bounds[doc_indices] + starts, ends - starts + window - 1)
    doc_ids = docs["doc_id"].take(doc_indices).cast(pa.int64())
    return pa.record_batch(
        {"doc_id": doc_ids, "first": starts, "text": texts.cast(docs["text"].type)}
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        _remove_spans(text.as_buffer(), ranges.values) if text.is_valid else None
        for text, ranges in zip(texts, spans)
    )
    return pa.array(cleaned, texts.type, size=len(texts))


def _remove_spans(text: pa.Buffer, spans: pa.StructArray) -> bytes:
    """Remove the words in ``spans`` and their trailing whitespace from ``text``."""
    is_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_word & changes(is_word)), len(text))
    starts, ends = (word_starts[column.to_numpy()] for column in spans.flatten())
    cleaned = b"".join(
        memoryview(text)[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return cleaned.rstrip() if ends[-1] == len(text) else cleaned
