"""Frequent itemset mining with the Count Distribution algorithm (Agrawal and Shafer, 1996).

Itemsets grow by one item per pass. Baskets are packed into blocks of item bitmaps and candidates into chunks. Support
is counted for each (chunk, block) pair by ANDing the bitmaps. Blocks and chunks are bounded in size and stay in Spark,
so task memory does not depend on the number of baskets, the number of itemsets, or skew in item frequency.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
)

from fleetposture.operators.frames import union_by_name
from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize, materialize_and_clean_up

CANDIDATES_PER_CHUNK = 2_000


def frequent_itemsets(
    baskets: DataFrame,
    num_items: int,
    min_count: int,
    chunk_size: int = CANDIDATES_PER_CHUNK,
) -> DataFrame:
    """Return each sorted set of two or more ``items`` found in at least ``min_count`` baskets, with its ``count``.

    Each basket's ``items`` must be distinct indices below ``num_items``.
    """
    spark = baskets.sparkSession

    def mine_itemsets() -> DataFrame:
        blocks = materialize(_build_item_bitmaps(baskets, num_items), "basket-bits")
        levels = [
            spark.range(num_items).selectExpr("array(int(id)) AS items", "0L AS count")
        ]
        while True:
            prefix_groups = _group_by_prefix(levels[-1])
            num_candidates = prefix_groups.selectExpr(
                "sum(size(lasts) * (size(lasts) - 1L) DIV 2)"
            ).first()[0]
            if not num_candidates:
                return union_by_name(levels).filter("size(items) > 1")
            counts = _count_support(
                _generate_candidates(prefix_groups),
                math.ceil(num_candidates / chunk_size),
                blocks,
                num_items,
            )
            levels.append(
                materialize(counts.filter(col("count") >= min_count), "itemsets")
            )

    return materialize_and_clean_up(spark, "itemsets", mine_itemsets)


def _build_item_bitmaps(baskets: DataFrame, num_items: int) -> DataFrame:
    """Return one row per batch of baskets, where ``bits`` holds a bitmap per item with one bit per basket."""

    def pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            membership = np.zeros((num_items, (len(items) // 64 + 1) * 64), dtype=bool)
            membership[
                items.flatten().to_numpy(), items.value_parent_indices().to_numpy()
            ] = True
            yield pa.record_batch({"bits": [np.packbits(membership, axis=1).tobytes()]})

    return baskets.select("items").mapInArrow(pack_bitmaps, "bits binary")


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group itemsets that differ only in their last item. Group size is bounded by the number of items."""
    split = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1) AS last"
    )
    return split.groupBy("stem").agg(sort_array(collect_list("last")).alias("lasts"))


def _generate_candidates(prefix_groups: DataFrame) -> DataFrame:
    """Merge pairs of itemsets that share a prefix. A candidate can be frequent only if both of these subsets are."""
    exploded = prefix_groups.selectExpr(
        "stem", "lasts", "posexplode(lasts) AS (place, first)"
    )
    pairs = exploded.selectExpr(
        "stem", "first", "explode(slice(lasts, place + 2, size(lasts))) AS second"
    )
    return pairs.selectExpr("concat(stem, array(first, second)) AS items")


def _count_support(
    candidates: DataFrame, num_chunks: int, blocks: DataFrame, num_items: int
) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, chunk in zip(batch["bits"], batch["sets"]):
                bitmaps = np.frombuffer(block.as_py(), np.uint64).reshape(num_items, -1)
                itemsets = chunk.values.flatten().to_numpy().reshape(len(chunk), -1)
                counts = np.bitwise_count(
                    np.bitwise_and.reduce(bitmaps[itemsets], axis=1)
                ).sum(axis=1, dtype=np.int64)
                yield pa.record_batch({"items": chunk.values, "count": counts}).filter(
                    counts > 0
                )

    chunked = candidates.groupBy(pmod(F.hash("items"), num_chunks).alias("chunk"))
    replicated_blocks = blocks.withColumn(
        "chunk", explode(sequence(lit(0), lit(num_chunks - 1)))
    )
    pairs = lookup_join(
        replicated_blocks,
        chunked.agg(collect_list("items").alias("sets")),
        "chunk",
        "inner",
    )
    counts = pairs.mapInArrow(count_per_block, "items array<int>, count bigint")
    return counts.groupBy("items").agg(F.sum("count").alias("count"))
