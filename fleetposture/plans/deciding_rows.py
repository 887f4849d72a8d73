"""Reduce the inventory to the rows and columns that a payload needs, independent of policy.

Only the payload columns are collected, and the rows of a regular id are shuffled once, unaggregated. The logs grow
with every rescan while a record does not, so the rows of a pool (a hot id) are pre-aggregated: software and antivirus
to their first occurrences, and a settings table to its last row. A record lists every service row, including
duplicates, so each distinct service entry is shuffled once, with the sequence numbers of the rows that contain it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from fleetposture.functions.lists import SERVICE_FIELDS, build_app_entries
from fleetposture.functions.text import or_empty
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.hot_keys import transform_with_hot_keys
from fleetposture.plans.evidence import PAYLOAD_COLUMNS_BY_TABLE, Inventory
from fleetposture.plans.gathering import Gathering, ScopeFilter
from fleetposture.sources.cleaning import create_empty_df
from fleetposture.sources.layout import SETTINGS_LABELS, STANDARD_COLUMNS

_SERVICES_IN_ORDER = """transform(
    sort_array(flatten(transform(device_services, (text, place) -> transform(text.rows, row -> struct(row, place))))),
    occurrence -> device_services[occurrence.place].service
)"""


@dataclass(frozen=True)
class DecidingRows:
    """Reduced inventory. ``entries`` has ``resource_id`` and one column per table label; each row populates only one.

    ``entry_count`` is an upper bound on the number of entries, or 0 to use the session's partition count.
    """

    inventory: Inventory
    entries: DataFrame
    entry_count: int = 0

    @classmethod
    def of(cls, inventory: Inventory, scope: DataFrame) -> "DecidingRows":
        """Build from the ``inventory`` tables that a payload reads, covering at least the ids in ``scope``."""
        tables = {
            label: (
                create_empty_df(scope.sparkSession, STANDARD_COLUMNS[label])
                if table is None
                else table
            )
            for label, table in inventory.items()
            if label in PAYLOAD_COLUMNS_BY_TABLE
        }
        scope_filter = ScopeFilter(list(tables.values()), scope)
        return cls(
            inventory,
            union_by_name(
                _entries(label, table, scope_filter) for label, table in tables.items()
            ),
            scope_filter.row_count,
        )

    def attach(self, rows: DataFrame, gathering: Gathering) -> DataFrame:
        """Join the columns that ``read_evidence`` needs from these tables onto ``rows``."""
        labels = [
            label for label in self.inventory if label in PAYLOAD_COLUMNS_BY_TABLE
        ]
        agg_exprs = (
            (F.max if label in SETTINGS_LABELS else collect_list)(label).alias(label)
            for label in labels
        )
        joined = gathering.join(
            rows, self.entries, agg_exprs, entry_count=self.entry_count
        )
        joined = joined.withColumns(
            {
                label: sort_array(label)
                for label in ("installed_software", "antivirus_product")
                if label in labels
            }
        )
        if "installed_software" in labels:
            joined = joined.withColumn(
                "apps", coalesce(build_app_entries("installed_software"), array())
            )
        if "device_services" in labels:
            has_table = lit(self.inventory["device_services"] is not None)
            joined = joined.withColumn(
                "services", when(has_table, coalesce(expr(_SERVICES_IN_ORDER), array()))
            )
        return joined.drop("installed_software", "device_services")


def attach_deciding_rows(
    rows: DataFrame, key: Sequence[str], inventory: Inventory
) -> DataFrame:
    """Reduce ``inventory`` for the materialized ``rows``, uniquely identified by ``key``, and join it onto them."""
    return DecidingRows.of(inventory, rows).attach(rows, Gathering.of(rows, key))


def _entries(label: str, table: DataFrame, scope_filter: ScopeFilter) -> DataFrame:
    payload_cols = PAYLOAD_COLUMNS_BY_TABLE[label]
    rows = scope_filter.apply(table.select("resource_id", "row_seq", *payload_cols))
    if label == "device_services":
        fields = [
            struct(*(or_empty(name).alias(name) for name in SERVICE_FIELDS)).alias(
                "service"
            )
        ]
        seq_col, seq_agg = array("row_seq").alias("rows"), collect_list(
            "row_seq"
        ).alias("rows")
    else:
        fields, seq_col, seq_agg = (
            payload_cols,
            col("row_seq"),
            F.min("row_seq").alias("row_seq"),
        )

    def to_entries(subset: DataFrame) -> DataFrame:
        return subset.select("resource_id", struct(seq_col, *fields).alias(label))

    def pre_aggregate(subset: DataFrame) -> DataFrame:
        if label in SETTINGS_LABELS:
            return (
                to_entries(subset).groupBy("resource_id").agg(F.max(label).alias(label))
            )
        return (
            subset.groupBy("resource_id", *payload_cols)
            .agg(struct(seq_agg, *fields).alias(label))
            .drop(*payload_cols)
        )

    return transform_with_hot_keys(
        rows, scope_filter.pools, ordinary=to_entries, split=pre_aggregate
    )
