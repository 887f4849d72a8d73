"""Data quality reports for the source tables."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from fleetposture.functions.text import strip
from fleetposture.functions.times import to_micros, micros_between
from fleetposture.operators.frames import (
    create_literal_df,
    quoted,
    union_by_name,
    union_with_label,
)
from fleetposture.operators.joins import lookup_join
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.cleaning import NULL_TOKENS
from fleetposture.sources.layout import INVENTORY_LABELS, SETTINGS_LABELS

REQUIRED_SOURCES = (
    "directory_users",
    "devices",
    "installed_software",
    "windows_update",
)

# Default reference time for measuring the age of inventory.
REPORT_AS_OF = datetime(2025, 4, 1, tzinfo=UTC)


def inventory_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each inventory table with the device list, counting duplicate rows, orphan rows and missing devices."""
    warehouse = Warehouse.of(spark, source)
    inventory = union_with_label(
        warehouse.tables(INVENTORY_LABELS), "table_name", "resource_id", "row_seq"
    )
    known_ids = warehouse.table("devices").select("resource_id").dropna().distinct()

    # Duplicates share a row number and a scan's row numbers are consecutive, so one 64-bit bitmap covers up to 64 rows.
    bitmap_counts = inventory.groupBy(
        "table_name", "resource_id", shiftright("row_seq", 6)
    ).agg(
        count("*").alias("rows"),
        expr("bit_count(bit_or(shiftleft(1L, int(row_seq & 63)))) AS distinct_rows"),
    )
    per_device = bitmap_counts.groupBy("table_name", "resource_id").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows")
    )
    stats = (
        per_device.join(known_ids.withColumn("known", lit(True)), "resource_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - col("distinct_rows")).alias("repeated_rows"),
            _count_rows_where(isnull("resource_id")).alias("null_id_rows"),
            _count_rows_where(isnotnull("resource_id") & isnull("known")).alias(
                "orphan_rows"
            ),
            count("known").alias("covered_devices"),
        )
    )
    all_tables = create_literal_df(
        spark, ({"table_name": label} for label in INVENTORY_LABELS)
    )
    missing_count = known_ids.selectExpr("count(*)").scalar() - col("covered_devices")
    return (
        all_tables.join(stats, "table_name", "left")
        .fillna(0)
        .withColumn("missing_devices", missing_count)
    )


def stale_devices(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORT_AS_OF,
    max_age: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return devices with no timestamped scan, or whose latest scan was older than ``max_age`` at ``as_of``."""
    warehouse = Warehouse.of(spark, source)
    scans = union_by_name(
        table.select("resource_id", "scanned_at", lit(1 << index).alias("table_bit"))
        for index, table in enumerate(warehouse.tables(INVENTORY_LABELS).values())
    )
    scan_stats = scans.groupBy("resource_id").agg(
        F.max("scanned_at").alias("last_scan"),
        bit_count(bit_or("table_bit")).alias("tables_reporting"),
    )
    scan_age_micros = micros_between("last_scan", lit(as_of))
    return (
        lookup_join(
            warehouse.table("devices").selectExpr(
                "row_seq AS device_seq", "resource_id"
            ),
            scan_stats,
            "resource_id",
        )
        .filter(scan_age_micros.isNull() | (scan_age_micros > to_micros(max_age)))
        .select(
            "device_seq",
            "resource_id",
            "last_scan",
            call_function(
                "div", scan_age_micros, lit(to_micros(timedelta(days=1)))
            ).alias("days_silent"),
            coalesce("tables_reporting", lit(0)).alias("tables_reporting"),
        )
    )


def late_row_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices whose last loaded row in a settings table, which the signals use, is not their latest scan."""
    tables = Warehouse.of(spark, source).tables(SETTINGS_LABELS)
    return (
        union_with_label(tables, "table_name", "resource_id", "row_seq", "scanned_at")
        .filter("resource_id IS NOT NULL")
        .groupBy("table_name", "resource_id")
        .agg(
            F.max("row_seq").alias("chosen_seq"),
            max_by("scanned_at", "row_seq").alias("chosen_scan"),
            max_by("row_seq", struct("scanned_at", "row_seq")).alias("newest_seq"),
            F.max("scanned_at").alias("newest_scan"),
        )
        .filter(~equal_null("chosen_scan", "newest_scan"))
    )


def source_column_profile(
    spark: SparkSession, source: Source, tables: Sequence[str] = REQUIRED_SOURCES
) -> DataFrame:
    """Profile raw string columns in ``tables``: nulls, null tokens, empty and padded values, cardinality and length."""
    raw_tables = Warehouse.of(spark, source).tables(tables, raw=True)
    string_columns = {
        name: [c for c, dtype in df.dtypes if dtype == "string"]
        for name, df in raw_tables.items()
    }
    unpivoted = {
        name: raw_tables[name].unpivot(
            [], [quoted(column) for column in columns], "column_name", "value"
        )
        for name, columns in string_columns.items()
        if columns
    }
    value_counts = (
        union_with_label(unpivoted, "table_name", "column_name", "value")
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("rows"))
    )
    all_columns = create_literal_df(
        spark,
        (
            {"table_name": name, "column_name": c, "rows": 0}
            for name in unpivoted
            for c in string_columns[name]
        ),
    )
    value = col("value")
    return (
        union_by_name([value_counts, all_columns])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_rows"),
            _count_rows_where(value.isin(*NULL_TOKENS)).alias("token_rows"),
            _count_rows_where(value == "").alias("empty_rows"),
            _count_rows_where(value != strip(value)).alias("padded_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))
