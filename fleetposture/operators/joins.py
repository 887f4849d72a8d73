"""Skew-tolerant equi-joins that split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``df`` on the shared columns ``on``. Null keys never match.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. A plain ``df.join(table, on)`` next to an aggregation on the same
    key fails both conditions and leaves the hot key in one task. Null-safe equality partitions by its own key
    expressions, which no adjacent aggregation shares, so this join can be split. Spark still broadcasts
    ``table`` when it is small enough.

    Inner joins tolerate skew on either side; other join types only in ``df``. Consecutive lookups on the same key do
    share their partitioning, so combine their lookup tables first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = table.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(key_aliases)
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized table of numbers and strings fits in ``max_bytes``; larger ones shuffle."""
    return broadcast(table) if fits_broadcast(table, max_bytes) else table


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    estimated_bytes = table.select(
        F.sum(sum(lengths, lit(16 * len(table.columns)).cast("long")))
    ).first()[0]
    return (estimated_bytes or 0) <= max_bytes


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add a ``_salt`` column derived only from the ``spread_by`` columns, so it is stable across task retries."""
    return df.withColumn("_salt", pmod(xxhash64(*spread_by), NUM_SALT_BUCKETS))


def salted_join(
    df: DataFrame, skewed_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join with salting, for when one row of ``df`` may match a large share of the materialized ``skewed_df``.

    AQE detects skew from a partition's input size, so it misses skew caused by join fan-out. Instead, ``skewed_df``
    is salted by ``spread_by``, and each row of ``df`` is replicated only to the salts that occur for its key.
    The number of replicated rows never exceeds the number of output rows.
    """
    salted = with_salt(skewed_df, spread_by)
    replicated = lookup_join(df, salted.select(*on, "_salt").distinct(), on, "inner")
    return replicated.join(salted, [*on, "_salt"]).drop("_salt")


def semi_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other``."""
    return lookup_join(df, _distinct_keys(other, on), on, "left_semi")


def semi_join_aggregated(aggregated: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter an aggregation to the groups that match the distinct keys in ``keys_df``.

    If the keys can be broadcast, Spark pushes the semi join down to the scans. Otherwise, no groups are reshuffled.
    """
    return aggregated.join(keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``other``."""
    return lookup_join(df, _distinct_keys(other, on), on, "left_anti")


def _distinct_keys(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.select(on if isinstance(on, str) else list(on)).distinct()
