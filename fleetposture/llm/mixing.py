"""Mix sources to target weights while capping how often each is repeated.

Targets are allocated by water-filling: each source gets its weight times a common scale factor. A source that would
exceed ``max_epochs`` is capped, and the scale grows to redistribute the excess until no source is over its cap.
Sources stay in Spark, so they can be as numerous as web domains; only scalar aggregates are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetposture.llm.corpus import deduplicate_by_id, words
from fleetposture.operators.joins import lookup_join
from fleetposture.operators.sequences import with_position
from fleetposture.storage import materialize

MAX_EPOCHS = 2.0
SEED = 7

_SAMPLING_BUCKET_BITS = 12


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words (0 for null text). See ``deduplicate_by_id`` for ids."""
    word_count = size(words(col("text"))).cast("long")
    deduplicated = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    return materialize(
        deduplicated.select("doc_id", "source", word_count.alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in source code-point order, nulls last."""
    order = col("source").asc_nulls_last()
    partitioned = (
        sizes.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("range", spark_partition_id())
    )
    sources = materialize(partitioned, "sources").withColumn(
        "unnamed", isnull("source")
    )
    ranked = with_position(sources, [], ["unnamed", "source"], col("range"))
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Return ``source``, ``source_size``, ``weight`` and ``target`` words for a budget of ``share`` times all words.

    Null is treated as a regular source. A source without a positive weight gets a zero target, and duplicates use the
    maximum weight. If the budget exceeds the combined caps, every weighted source is set to its cap.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        greatest(F.max("weight"), lit(0.0)).alias("weight"),
    )
    sources = materialize(sources.filter("source_size IS NOT NULL"), "sources")
    cap = col("source_size") * float(max_epochs)

    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * scale >= cap)
        num_capped, remaining_budget, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``sizes`` with the ``compute_source_targets`` columns and each document's ``copies`` and words ``taken``.

    Each document is included once per full epoch of its source. For the remaining fractional epoch, whole documents
    are added in a seeded hash order while that brings the source closer to its target, so the error is at most half a
    document. Hash ties are broken by id. A source with no words has zero epochs, and empty input gives empty output.
    """
    join_key = struct("source").alias("source_key")
    targets = compute_source_targets(sizes, weights, share, max_epochs).select(
        join_key, "source_size", "weight", "target"
    )
    hashed_docs = sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    bucket = shiftright("draw", 64 - _SAMPLING_BUCKET_BITS)
    ranked = with_position(
        hashed_docs, ["source"], ["draw", "doc_id"], bucket, weight=col("size")
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_partial_epoch = col("position") - col("size") / 2 < col(
        "target"
    ) - full_epochs * col("source_size")
    copies = full_epochs + in_partial_epoch.cast("int")
    plan = lookup_join(ranked.select("*", join_key), targets, "source_key").withColumn(
        "copies", copies
    )
    return plan.selectExpr(
        *sizes.columns,
        "source_size",
        "weight",
        "target",
        "copies",
        "copies * size AS taken"
    )


def repeat_documents(
    docs: DataFrame, plan: DataFrame, epoch_column: str = "epoch"
) -> DataFrame:
    """Repeat each document as set by ``plan_mixture``, numbering copies from 1 in a new or replaced ``epoch_column``."""
    copies = plan.filter("copies > 0").select(
        "doc_id", col("copies").alias(epoch_column)
    )
    selected_docs = deduplicate_by_id(docs).drop(epoch_column).join(copies, "doc_id")
    return selected_docs.withColumn(
        epoch_column, explode(sequence(lit(1), col(epoch_column).cast("int")))
    )
