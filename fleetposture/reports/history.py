"""History of device settings, ordered by scan time rather than load order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from fleetposture.functions.readings import drive_name, is_encrypted
from fleetposture.functions.text import strip
from fleetposture.functions.times import (
    to_micros,
    micros_between,
    time_bucket,
    utc_day,
    utc_month,
)
from fleetposture.operators.sequences import exact_median, run_length_encode
from fleetposture.policy import UPDATE_OPTIONS
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.scans import filter_dated_reports
from fleetposture.storage import materialize

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)


def daily_encryption_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of known devices that are encrypted as of each scan day, based on their latest report.

    States carry forward without expiry. A cumulative sum of state changes avoids generating a row per device and day.
    """
    daily_states = (
        _drive_encryption_reports(spark, source)
        .groupBy("resource_id", utc_day("scanned_at").alias("scan_day"))
        .agg(
            max_by(col("encrypted").cast("int"), struct("scanned_at", "row_seq")).alias(
                "encrypted"
            )
        )
    )
    previous_state = lag("encrypted").over(
        Window.partitionBy("resource_id").orderBy("scan_day")
    )
    daily_changes = (
        daily_states.withColumn("before", previous_state)
        .groupBy("scan_day")
        .agg(
            count_if(isnull("before")).alias("newly_known"),
            F.sum(col("encrypted") - coalesce("before", lit(0))).alias(
                "newly_encrypted"
            ),
        )
    )
    cumulative_window = Window.orderBy("scan_day")
    return daily_changes.select(
        "scan_day",
        F.sum("newly_known").over(cumulative_window).alias("known_devices"),
        F.sum("newly_encrypted").over(cumulative_window).alias("encrypted_devices"),
    ).withColumn("encrypted_share", col("encrypted_devices") / col("known_devices"))


def update_setting_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device's update setting as contiguous SCD Type 2 versions; the last one is open-ended."""
    option = strip("auoptions0")
    reports = filter_dated_reports(Warehouse.of(spark, source).table("windows_update"))
    settings = reports.withColumn(
        "setting", when(option.isin(*UPDATE_OPTIONS), option).otherwise("Unknown")
    )
    return _value_runs_by_scan_time(settings, ["resource_id"], "setting").selectExpr(
        "resource_id",
        "run AS version",
        "setting",
        "first.scanned_at AS valid_from",
        "after.scanned_at AS valid_to",
        "length AS reports",
    )


def encryption_lapses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each interval in which a drive was reported unencrypted. ``fixed_at`` is null for ongoing lapses."""
    runs = _value_runs_by_scan_time(
        _drive_encryption_reports(spark, source), ["resource_id", "drive"], "encrypted"
    )
    return runs.filter("NOT encrypted").selectExpr(
        "resource_id",
        "drive",
        "first.scanned_at AS began_at",
        "after.scanned_at AS fixed_at",
        "length AS reports",
    )


def encryption_time_to_fix(spark: SparkSession, source: Source) -> DataFrame:
    """Count encryption lapses by start month, with the mean and median duration of those that were fixed."""
    lapses = encryption_lapses(spark, source).select(
        utc_month("began_at").alias("start_month"),
        micros_between("began_at", "fixed_at").alias("duration"),
    )
    lapses = materialize(lapses, "lapses")
    monthly_stats = lapses.groupBy("start_month").agg(
        count("*").alias("lapses"),
        count("duration").alias("fixed_lapses"),
        (avg("duration") / to_micros(_HOUR)).alias("mean_hours"),
    )
    medians = exact_median(
        lapses,
        ["start_month"],
        "duration",
        block=floor(col("duration") / to_micros(_HOUR)),
    )
    median_hours = medians.select(
        "start_month", (col("median") / to_micros(_HOUR)).alias("median_hours")
    )
    return monthly_stats.join(median_hours, "start_month", "left")


def _drive_encryption_reports(spark: SparkSession, source: Source) -> DataFrame:
    return filter_dated_reports(
        Warehouse.of(spark, source).table("bitlocker")
    ).withColumns(
        {
            "drive": drive_name("driveletter"),
            "encrypted": is_encrypted("protectionstatus", "encryptionpercentage"),
        }
    )


def _value_runs_by_scan_time(
    reports: DataFrame, keys: list[str], value: str
) -> DataFrame:
    return run_length_encode(
        reports,
        keys,
        ["scanned_at", "row_seq"],
        value,
        block=time_bucket("scanned_at", _MINUTE),
    )
