"""Metrics computed from fixed-size sketches, so that no task has to hold or shuffle the underlying rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    when,
)

from fleetposture.functions.times import micros_between, utc_month
from fleetposture.operators.frames import union_with_label
from fleetposture.sinks.datasets import read_dataset, write_dataset
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.layout import INVENTORY_LABELS
from fleetposture.sources.scans import read_fleet_installations
from fleetposture.storage import create_scratch_folder

# 2**13 registers give a standard error near 1.1% in at most 8 KB. Sketches of rare products are much smaller.
_REACH_PRECISION = 13

# The relative rank error of a percentile is at most 1 / accuracy.
_LAG_ACCURACY = 10_000


def monthly_reach_sketches(installations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of device ids per product and month. Sketches from later loads can be appended."""
    return (
        installations.filter("scanned_at IS NOT NULL")
        .groupBy(
            col("name").alias("product_name"), utc_month("scanned_at").alias("month")
        )
        .agg(hll_sketch_agg("resource_id", _REACH_PRECISION).alias("devices"))
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into an estimated device count for each product and month, and for the period ``all``."""
    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        sketches.select("product_name", explode(periods).alias("period"), "devices")
        .groupBy("product_name", "period")
        .agg(hll_sketch_estimate(hll_union_agg("devices")).alias("device_estimate"))
    )


def approx_software_reach(
    spark: SparkSession, source: Source, sketch_path: str | None = None
) -> DataFrame:
    """Estimate the distinct devices per product, by month and overall, writing the intermediate sketches to storage."""
    path = sketch_path or f"{create_scratch_folder(spark, 'reach')}/sketches"
    write_dataset(
        monthly_reach_sketches(read_fleet_installations(spark, source)), path, "parquet"
    )
    return reach_from_sketches(read_dataset(spark, path, "parquet"))


def approx_report_lag_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the scan-to-load lag in seconds for each inventory table, to help schedule syncs."""
    tables = Warehouse.of(spark, source).tables(INVENTORY_LABELS, raw=True)
    lag_seconds = micros_between("scanned_at", "__loaded_at") / 1e6
    percentiles = percentile_approx(
        lag_seconds, [percent / 100 for percent in percents], _LAG_ACCURACY
    )
    return (
        union_with_label(tables, "table_name", "scanned_at", "__loaded_at")
        .filter("scanned_at IS NOT NULL")
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            lit(list(percents)).alias("pct"),
            percentiles.alias("lag_seconds"),
        )
        .select("table_name", "row_count", inline(arrays_zip("pct", "lag_seconds")))
        .select("table_name", "pct", "row_count", "lag_seconds")
    )


def approx_noisy_devices(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: ids with at least ``share`` of an inventory table's rows, such as pools of cloned machines.

    The first pass keeps ``2 / share`` counters per table, which guarantees no false negatives. The second counts only
    those candidates, giving exact counts without a per-device shuffle.
    """
    tables = Warehouse.of(spark, source).tables(INVENTORY_LABELS)
    ids = {
        label: table.select("resource_id").dropna() for label, table in tables.items()
    }
    frequent_ids = {
        label: df.freqItems(["resource_id"], share / 2).toDF("ids")
        for label, df in ids.items()
    }
    candidates = union_with_label(frequent_ids, "table_name", "ids").selectExpr(
        "table_name", "explode(ids) AS resource_id", "true AS candidate"
    )
    return (
        union_with_label(ids, "table_name", "resource_id")
        .join(broadcast(candidates), ["table_name", "resource_id"], "left")
        .groupBy(
            "table_name",
            when(col("candidate"), col("resource_id")).alias("resource_id"),
        )
        .agg(count("*").alias("row_estimate"))
        .withColumn(
            "table_rows", F.sum("row_estimate").over(Window.partitionBy("table_name"))
        )
        .filter(
            isnotnull("resource_id")
            & (col("row_estimate") / col("table_rows") >= share)
        )
    )
