"""Merged records: each user-device pair with all of the device's inventory rows, as they were read.

A settings table appears as its last row or null, any other table as the list of its rows in input order, and a table
that the site does not have as null.

A pool of machines that report under one id can have more rows than fit a line, so every record comes in ``parts``.
Each has the whole key and the settings, and ``part`` n holds the n-th ``ROWS_PER_PART`` rows of each list. The parts'
lists, put end to end, are exactly the input; that of part 1 is empty only if the device has no rows.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from fleetposture.operators.frames import quoted, union_by_name, union_with_label
from fleetposture.operators.input_order import last_row_per_key
from fleetposture.operators.joins import broadcast_if_small, semi_join, lookup_join
from fleetposture.operators.sequences import with_position
from fleetposture.plans.evidence import Inventory
from fleetposture.plans.gathering import Gathering, ScopeFilter, missing_table_column
from fleetposture.sources.layout import INVENTORY_REGISTRY, InventoryTable
from fleetposture.storage import materialize

ROWS_PER_PART = 10_000

# A long list is numbered within spans of this many source rows, which bounds what one task sorts.
_ROWS_PER_SPAN = 1_000_000

_Tables = Mapping[InventoryTable, DataFrame]


@dataclass(frozen=True)
class LongLists:
    """The stored ``ids`` that need several ``parts`` of ``rows_per_part``, and all their ``entries`` in any table."""

    ids: DataFrame
    entries: DataFrame
    rows_per_part: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        inventory: Inventory,
        registry: Sequence[InventoryTable],
        census: DataFrame | None,
        rows_per_part: int,
    ) -> "LongLists | None":
        """Those among the ids of ``rows``, if there are any. Only then are the sources read for their entries.

        A ``census`` (``resource_id``, ``label``, ``row_count``) that the caller has at hand saves counting the tables.
        """
        tables = _available_tables(inventory, registry)
        lists = {entry.label: table for entry, table in tables.items() if entry.many}
        if not lists:
            return None
        if census is None:
            reports = union_with_label(lists, "label", "resource_id")
            census = reports.groupBy("resource_id", "label").agg(
                count("*").alias("row_count")
            )
        too_long = census.filter(
            col("label").isin(*lists) & (col("row_count") > rows_per_part)
        )
        parts = ceil(F.max("row_count") / rows_per_part).cast("int").alias("parts")
        ids = materialize(
            semi_join(too_long, rows, "resource_id").groupBy("resource_id").agg(parts),
            "long-ids",
        )
        if ids.isEmpty():
            return None
        return cls(
            ids,
            materialize(
                lookup_join(_union_entries(tables), ids, "resource_id", "inner"),
                "long-lists",
            ),
            rows_per_part,
        )

    def table(self, label: str) -> DataFrame | None:
        """The rows of these ids in one table, or ``None`` if the site does not have it."""
        if label not in self.entries.columns:
            return None
        return self.entries.filter(col("_label") == label).select(
            "resource_id", f"{label}.*"
        )


def merge_inventory(
    rows: DataFrame,
    key: Sequence[str],
    inventory: Inventory,
    registry: Sequence[InventoryTable] = INVENTORY_REGISTRY,
    *,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """The stored ``rows``, which ``key`` tells apart, with ``part``, ``parts`` and a field per table."""
    long_lists = LongLists.of(rows, inventory, registry, None, rows_per_part)
    entry_count = union_by_name(
        table.select("resource_id")
        for table in _available_tables(inventory, registry).values()
    ).count()
    return merge_in_parts(
        rows, inventory, registry, Gathering.of(rows, key), long_lists, entry_count
    )


def merge_in_parts(
    rows: DataFrame,
    inventory: Inventory,
    registry: Sequence[InventoryTable],
    gathering: Gathering,
    long_lists: LongLists | None,
    entry_count: int,
) -> DataFrame:
    """Like ``merge_inventory``, for a caller that has the ``gathering`` and the ``long_lists`` of ``rows`` at hand.

    ``entry_count`` is about the number of their inventory rows.
    """
    tables = _available_tables(inventory, registry)
    gathered = [_aggregate_entries(entry) for entry in tables]
    wanted = ScopeFilter(list(tables.values()), rows).apply(_union_entries(tables))
    if long_lists is None:
        joined = gathering.join(rows, wanted, gathered, entry_count=entry_count)
        joined = joined.withColumns({"part": lit(1), "parts": lit(1)})
    else:
        # Lists that fit their first part need no numbering.
        short = lookup_join(
            wanted, broadcast_if_small(long_lists.ids), "resource_id", "left_anti"
        )
        dealt = union_by_name(
            [short.withColumn("part", lit(1)), _assign_parts(tables, long_lists)]
        )
        counted = lookup_join(rows, long_lists.ids, "resource_id").fillna({"parts": 1})
        parts = counted.withColumn("part", explode(sequence(lit(1), "parts")))
        joined = gathering.join(
            parts, dealt, gathered, also_on=["part"], entry_count=entry_count
        )
    entries = (entry for entry in registry if entry.label in inventory)
    fields = (
        (
            _inventory_column(entry) if entry in tables else missing_table_column(entry)
        ).alias(entry.label)
        for entry in entries
    )
    return joined.select(*map(quoted, rows.columns), "part", "parts", *fields)


def _available_tables(
    inventory: Inventory, registry: Sequence[InventoryTable]
) -> _Tables:
    return {
        entry: inventory[entry.label]
        for entry in registry
        if inventory.get(entry.label) is not None
    }


def _assign_parts(tables: _Tables, long_lists: LongLists) -> DataFrame:
    """The entries of the long lists, each with the ``part`` that it goes to."""
    entries = long_lists.entries
    in_list = col("_label").isin([entry.label for entry in tables if entry.many])
    span = expr(f"row_seq DIV {_ROWS_PER_SPAN}")
    numbered = with_position(
        entries.filter(in_list), ["resource_id", "_label"], ["row_seq"], span
    )
    settings = last_row_per_key(
        entries.filter(~in_list).withColumn("_table", struct("resource_id", "_label")),
        "_table",
    )
    return union_by_name(
        [
            numbered.withColumn(
                "part", ceil(col("position") / long_lists.rows_per_part).cast("int")
            ),
            settings.withColumn("part", explode(sequence(lit(1), "parts"))),
        ]
    ).select("resource_id", "part", *(entry.label for entry in tables))


def _aggregate_entries(entry: InventoryTable) -> Column:
    """Entries start with their ``row_seq``, so they sort in input order and the greatest is the last."""
    return (
        sort_array(collect_list(entry.label)) if entry.many else F.max(entry.label)
    ).alias(entry.label)


def _inventory_column(entry: InventoryTable) -> Column:
    return coalesce(entry.label, array()) if entry.many else col(entry.label)


def _union_entries(tables: _Tables) -> DataFrame:
    """The rows of all ``tables``, each as an entry in the column that has its table's label."""
    return union_by_name(
        _as_entries(entry.label, table) for entry, table in tables.items()
    )


def _as_entries(label: str, table: DataFrame) -> DataFrame:
    """Maps and variants become JSON text, because a list that holds them cannot be sorted."""
    content = (
        (
            f"to_json({quoted(name)}) AS {quoted(name)}"
            if re.search(r"\bmap<|\bvariant\b", kind)
            else quoted(name)
        )
        for name, kind in table.dtypes
        if name not in ("resource_id", "row_seq")
    )
    entry = f"struct({', '.join(('row_seq', *content))}) AS {label}"
    return table.selectExpr("resource_id", "row_seq", f"'{label}' AS _label", entry)
