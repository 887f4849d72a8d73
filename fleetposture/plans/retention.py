"""Split the growing inventory into live and cold tables to reduce sync reads without losing rows.

A row stays live if it was loaded at or after the cutoff, or if it is required as evidence for its device:

- the latest row of a settings table;
- the first occurrence of each product and version;
- the first and last rows of each registered antivirus or firewall product;
- every service row, since a record lists them all, and every row of a table with no retention rule.

The live tables therefore produce the same payload as the full tables, and splitting them again yields no cold rows.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, count, expr, lit

from fleetposture import storage
from fleetposture.concurrency import run_concurrently
from fleetposture.errors import FleetPostureError, OutputExists
from fleetposture.functions.text import or_empty
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.joins import lookup_join
from fleetposture.sources import Location, Source, Warehouse
from fleetposture.sources.layout import InventoryTable
from fleetposture.sources.scans import deduplicate_apps

log = logging.getLogger(__name__)

RETENTION_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
TIERS = ("live", "cold")

_TIER_COLUMN = "retention_tier"


@dataclass(frozen=True)
class RetentionSplit:
    """The result of splitting ``source``: the output folder and the row ``counts`` by table and tier."""

    source: Warehouse
    folder: str
    counts: dict[str, dict[str, int]]

    def warehouse(self, tier: str = "live") -> Warehouse:
        """Return the source warehouse with each split table replaced by the given tier."""
        locations = {
            label: Location(_path(self.folder, tier, label), "parquet")
            for label in self.counts
        }
        return self.source.with_tables(**locations)


def split_inventory(
    warehouse: Warehouse, folder: str, cut_off: datetime = RETENTION_CUTOFF
) -> RetentionSplit:
    """Write each table's live and cold tiers to ``<folder>/<tier>/<table>.parquet``, preserving columns and values.

    Source tables are not modified and must contain ``row_seq``, ``resource_id`` and ``__loaded_at``. ``folder`` is
    published only after every table's tier row counts reconcile with the source.
    """
    spark = warehouse.spark
    if storage.exists(spark, folder):
        raise OutputExists(f"{folder} already exists")
    inventory = warehouse.inventory()
    entries = [
        entry for entry in warehouse.registry if inventory[entry.label] is not None
    ]
    with storage.drafting(spark, folder) as staging_folder:
        counts = run_concurrently(
            spark,
            *(
                partial(_split_table, warehouse, entry, staging_folder, cut_off)
                for entry in entries
            ),
        )
    return RetentionSplit(
        warehouse,
        folder,
        {entry.label: tier_counts for entry, tier_counts in zip(entries, counts)},
    )


def inventory_retention(
    spark: SparkSession,
    source: Source,
    cut_off: datetime = RETENTION_CUTOFF,
    folder: str = "",
) -> DataFrame:
    """Split the inventory, read the output back, and return the tier and number of copies of each ``row_seq``.

    Tables are written to ``folder``, which defaults to a scratch location.
    """
    folder = folder or f"{storage.create_scratch_folder(spark, 'retention')}/tiers"
    split = split_inventory(Warehouse.of(spark, source), folder, cut_off)
    tiered_df = union_by_name(
        table_df.select(
            lit(label).alias("table_name"),
            "row_seq",
            "resource_id",
            lit(tier).alias("tier"),
        )
        for tier in TIERS
        for label, table_df in split.warehouse(tier).tables(split.counts).items()
    )
    return tiered_df.groupBy(*tiered_df.columns).agg(count("*").alias("copies"))


def _split_table(
    warehouse: Warehouse, entry: InventoryTable, folder: str, cut_off: datetime
) -> dict[str, int]:
    """Write both tiers in a single write. Only old rows are shuffled, and only when the evidence set is large."""
    spark = warehouse.spark
    raw_df = warehouse.raw(entry.label)
    is_old = coalesce(col("__loaded_at") < cut_off, lit(False))
    evidence_df = _evidence_rows_to_retain(
        entry, warehouse.table(entry.label).filter("resource_id IS NOT NULL")
    )
    if evidence_df is None:
        old_df = raw_df.filter(is_old).withColumn(
            _TIER_COLUMN, expr("nvl2(resource_id, 'live', 'cold')")
        )
    else:
        old_df = lookup_join(
            raw_df.filter(is_old),
            evidence_df.withColumn(_TIER_COLUMN, lit("live")),
            "row_seq",
        ).fillna("cold", _TIER_COLUMN)
    staging_path = f"{folder}/_written/{entry.label}"
    old_df.unionByName(
        raw_df.filter(~is_old).withColumn(_TIER_COLUMN, lit("live"))
    ).write.parquet(staging_path, partitionBy=_TIER_COLUMN)

    counts = {}
    for tier in TIERS:
        output_path = _path(folder, tier, entry.label)
        partition_path = f"{staging_path}/{_TIER_COLUMN}={tier}"
        if storage.exists(spark, partition_path):
            storage.publish(spark, partition_path, output_path)
        else:
            raw_df.limit(0).write.parquet(output_path)
        counts[tier] = spark.read.schema(raw_df.schema).parquet(output_path).count()
    if sum(counts.values()) != (expected_count := raw_df.count()):
        raise FleetPostureError(
            f"Table {entry.label} has {expected_count} rows, but its tiers have {counts}"
        )
    log.info("Table %s: %d live and %d cold rows", entry.label, *counts.values())
    return counts


def _evidence_rows_to_retain(
    entry: InventoryTable, rows: DataFrame
) -> DataFrame | None:
    """Return the distinct ``row_seq`` values that must stay live regardless of age, or ``None`` to retain all rows."""
    if not entry.many:
        return (
            rows.groupBy("resource_id")
            .agg(F.max("row_seq").alias("row_seq"))
            .select("row_seq")
        )
    if entry.label == "installed_software":
        return deduplicate_apps(rows).select("row_seq")
    if "display_name0" in entry.readings:
        first_and_last_seq = array_distinct(
            array(F.min("row_seq"), F.max("row_seq"))
        ).alias("ends")
        return (
            rows.groupBy("resource_id", or_empty("display_name0"))
            .agg(first_and_last_seq)
            .selectExpr("explode(ends) AS row_seq")
        )
    return None


def _path(folder: str, tier: str, label: str) -> str:
    return f"{folder}/{tier}/{label}.parquet"
