"""Aggregate inventory rows by device and join them to pairs or devices without reshuffling the aggregates."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from fleetposture.operators.frames import union_by_name
from fleetposture.operators.hot_keys import HOT_KEY_THRESHOLD, find_hot_keys
from fleetposture.operators.joins import (
    broadcast_if_small,
    anti_join,
    fits_broadcast,
    semi_join,
    lookup_join,
    with_salt,
)
from fleetposture.sources.layout import InventoryTable
from fleetposture.storage import materialize

# The join copies an id's array to every matching row, so ids with more rows than this are salted across several tasks.
HOT_ID_THRESHOLD = 100

# A task sorts its entries several times, and would spill on each sort if they did not fit in memory.
ENTRIES_PER_TASK = 250_000

# Bloom filter stored as a table: an id's hash selects one of 2^20 words and three of that word's 64 bits.
_ID_HASH = "xxhash64(bigint(resource_id))"
_BLOOM_WORD_INDEX = f"pmod({_ID_HASH}, {1 << 20})"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright({_ID_HASH}, {offset}) & 63))"
    for offset in (20, 26, 32)
)


@dataclass(frozen=True)
class Gathering:
    """A skew-aware aggregate-and-join plan for rows identified by ``key``. ``salts`` holds any hot ids' salts."""

    key: Sequence[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Gathering":
        """Build a plan that is valid for ``df`` and any subset of its rows."""
        hot_ids = find_hot_keys(df, ["resource_id"], HOT_ID_THRESHOLD)
        if hot_ids is None:
            return cls(key, None)
        salted = with_salt(semi_join(df, hot_ids, "resource_id"), *key)
        return cls(
            key, materialize(salted.select("resource_id", "_salt").distinct(), "salts")
        )

    def join(
        self,
        df: DataFrame,
        entries: DataFrame,
        agg_exprs: Iterable[Column],
        also_on: Sequence[str] = (),
        entry_count: int = 0,
    ) -> DataFrame:
        """Aggregate ``entries`` by ``resource_id`` and the ``also_on`` columns, and left join the result to ``df``.

        The aggregates are never reshuffled or broadcast, because the planner's size estimate ignores array length. For
        the same reason, the partition count comes from the approximate ``entry_count`` rather than the session config.
        """
        group_cols = ["resource_id", *also_on]
        if self.salts is not None:
            hot_ids = self.salts.selectExpr(
                "resource_id", "true AS _crowded"
            ).distinct()
            flagged = lookup_join(with_salt(df, *self.key), hot_ids, "resource_id")
            df = flagged.withColumn("_salt", expr("IF(_crowded, _salt, 0)")).drop(
                "_crowded"
            )
            entries = lookup_join(entries, self.salts, "resource_id").fillna(
                {"_salt": 0}
            )
            group_cols.append("_salt")

        if entry_count > ENTRIES_PER_TASK:
            cores = df.sparkSession.sparkContext.defaultParallelism
            entries = entries.repartition(
                cores * math.ceil(entry_count / (cores * ENTRIES_PER_TASK)), *group_cols
            )

        aliases = {name: f"_gathered_{name}" for name in group_cols}
        aggregated = (
            entries.groupBy(*group_cols).agg(*agg_exprs).withColumnsRenamed(aliases)
        )
        # Rows with a null id never match, so distribute them by a hash of their key to avoid skew.
        left_keys = [
            coalesce("resource_id", xxhash64(*self.key)),
            *map(col, group_cols[1:]),
        ]
        join_condition = [
            isnotnull("resource_id"),
            *(key == col(alias) for key, alias in zip(left_keys, aliases.values())),
        ]
        return df.join(aggregated.hint("merge"), join_condition, "left").drop(
            "_salt", *aliases.values()
        )


@dataclass(frozen=True)
class ScopeFilter:
    """A shuffle-free pre-aggregation filter that drops rows of ``tables`` whose id is not in the materialized ``scope``.

    A scope small enough to broadcast is applied exactly. For a larger one, a fixed-size Bloom filter is broadcast. Its
    few false positives are aggregated but match nothing in the later join. False positives that are hot keys
    (``pools``) are removed with an exact anti join.
    """

    tables: Sequence[DataFrame]
    scope: DataFrame

    @cached_property
    def pools(self) -> DataFrame | None:
        """The hot keys (ids with very many rows) that may be in scope, or ``None`` if there are none."""
        return (
            broadcast_if_small(self._sizes.select("resource_id").dropna())
            if self._totals.pools
            else None
        )

    @property
    def row_count(self) -> int:
        """An upper bound on the number of rows that pass the filter."""
        return self._totals.row_count or 0

    def apply(self, df: DataFrame) -> DataFrame:
        df = self._screen(df)
        if self._is_exact or self.pools is None:
            return df
        return lookup_join(df, self._unwanted_pools, "resource_id", "left_anti")

    def _screen(self, df: DataFrame) -> DataFrame:
        if self._is_exact:
            return df.join(
                broadcast(self.scope.select("resource_id").distinct()),
                "resource_id",
                "left_semi",
            )
        might_contain = expr(
            f"_word = {_BLOOM_WORD_INDEX} AND (({_BLOOM_BIT_MASK}) & ~_bits) = 0"
        )
        return df.filter("resource_id IS NOT NULL").join(
            broadcast(self._filter), might_contain, "left_semi"
        )

    @cached_property
    def _filter(self) -> DataFrame:
        ids_by_word = self.scope.filter("resource_id IS NOT NULL").groupBy(
            expr(_BLOOM_WORD_INDEX).alias("_word")
        )
        return materialize(
            ids_by_word.agg(bit_or(expr(_BLOOM_BIT_MASK)).alias("_bits")),
            "scope-filter",
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        """The ``row_count`` per hot key, with all other ids summed under a null id."""
        ids = self._screen(
            union_by_name(table.select("resource_id") for table in self.tables)
        )
        hot_key = when(col("count") > HOT_KEY_THRESHOLD, col("resource_id")).alias(
            "resource_id"
        )
        row_counts = (
            ids.groupBy("resource_id")
            .count()
            .groupBy(hot_key)
            .agg(F.sum("count").alias("row_count"))
        )
        return materialize(row_counts, "pool-sizes")

    @cached_property
    def _totals(self) -> Row:
        return self._sizes.selectExpr(
            "count(resource_id) AS pools", "sum(row_count) AS row_count"
        ).first()

    @cached_property
    def _is_exact(self) -> bool:
        return fits_broadcast(self.scope.select("resource_id"))

    @cached_property
    def _unwanted_pools(self) -> DataFrame:
        return broadcast_if_small(
            materialize(anti_join(self.pools, self.scope, "resource_id"), "pools")
        )


def missing_table_column(table: InventoryTable) -> Column:
    """Return a typed null placeholder that matches the schema of a table the site does not have."""
    fields = (
        f"{name}: {data_type}"
        for name, data_type in table.columns.items()
        if name != "resource_id"
    )
    row_type = f"struct<row_seq: bigint, {', '.join(fields)}>"
    return lit(None).cast(f"array<{row_type}>" if table.many else row_type)
