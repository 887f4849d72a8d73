"""Run each operator with production settings on the tables in a folder, returning one auditable row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from fleetposture.llm import chat, mixing
from fleetposture.llm.corpus import assign_fold, or_empty, read_table
from fleetposture.llm.decontamination import detect_contamination
from fleetposture.llm.hard_negatives import mine_hard_negatives
from fleetposture.llm.html_extraction import extract_main_text
from fleetposture.llm.language_id import fit_language_model
from fleetposture.llm.nearest_neighbours import HashIndex
from fleetposture.llm.quality import assess_quality
from fleetposture.llm.simhash import find_near_duplicate_groups
from fleetposture.llm.substring_dedup import remove_repeated_spans
from fleetposture.llm.toxicity import ToxicityModel, fit_toxicity_model
from fleetposture.llm.url_rules import ALLOW, BLOCK
from fleetposture.llm.url_templates import classify_urls
from fleetposture.operators.frames import create_literal_df, union_by_name

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5

# Id intervals for sampling embeddings as nearest-neighbour queries and as hard-negative anchors.
QUERY_STRIDE = 20
ANCHOR_STRIDE = 50

URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    contamination = detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and a digest of the remaining words."""
    cleaned = remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(or_empty(col("text")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    normalized = cleaned.select(
        "doc_id", normalized_text.alias("kept"), n_removed.alias("n_removed")
    )
    n_kept = when(col("kept") == "", 0).otherwise(size(split("kept", " ")))
    return normalized.select(
        "doc_id",
        (n_kept + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many times each document is sampled into the mixture."""
    plan = plan_production_mixture(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "weight", "copies"
    )


def plan_production_mixture(docs: DataFrame) -> DataFrame:
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mixture(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SHARE
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_chars",
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as examples, parse them back, and return digests of the turns and training target text."""
    return union_by_name(
        map(
            _digest_parsed_examples,
            chat.build_examples_by_length(turns, keep_unanswered=True),
        )
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template."""
    return classify_urls(
        read_table(spark, folder, "pages"), create_literal_df(spark, URL_RULES)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(3) == 1
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with the labels of a fifth of the documents ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    scored = fit_production_toxicity_model(
        docs, read_table(spark, folder, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_production_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity_model(docs, labels.filter(~_label_is_held_out()))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search the hash index for each query's approximate nearest neighbours by inner product, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return HashIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Return each anchor with its positives and their hard negatives, mined from all of ``embeddings``."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_STRIDE == 0)


def _label_is_held_out() -> Column:
    return assign_fold(5) == 0


def _digest_parsed_examples(examples: DataFrame) -> DataFrame:
    conversations = examples.groupBy("conv_id").agg(
        F.max(when(col("is_whole"), chat.parse_turns(col("text")))).alias("turns"),
        sort_array(
            collect_list(struct("n_turns", chat.extract_target_text().alias("reply")))
        )["reply"].alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    target_text = array_join("replies", "")
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
