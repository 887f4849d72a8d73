"""Streaming jobs for the Windows Update settings feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct
from pyspark.sql.streaming import DataStreamWriter

from fleetposture.functions.readings import update_option_label, is_auto_update_enabled
from fleetposture.functions.times import to_micros, micros_between, time_bucket
from fleetposture.sinks.tables import KeyedTable
from fleetposture.sources import Source
from fleetposture.sources.scans import filter_dated_reports
from fleetposture.streaming.backfill import backfill
from fleetposture.streaming.feeds import FeedJob, deduplicate_stream, upsert_writer

SESSION_GAP = timedelta(days=14)


class LatestUpdateSetting(FeedJob):
    """Maintains each device's latest update setting by ``row_seq``, regardless of arrival order."""

    feeds = ("windows_update",)

    @property
    def settings(self) -> KeyedTable:
        return self.keyed_table("settings", "resource_id")

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        latest = (
            reports.filter("resource_id IS NOT NULL")
            .groupBy("resource_id")
            .agg(F.max(struct("row_seq", "scanned_at", "auoptions0")).alias("report"))
        )
        settings = latest.select(
            "resource_id",
            col("report.row_seq").alias("last_seq"),
            "report.scanned_at",
            is_auto_update_enabled("report.auoptions0").alias("enabled"),
            update_option_label("report.auoptions0").alias("explanation"),
        )
        return upsert_writer(settings, self.settings)

    def result(self) -> DataFrame:
        return self.settings.read()


class ReportingSpells(FeedJob):
    """Sessionizes each device's reports, starting a new session after a gap longer than ``SESSION_GAP``.

    Reports are grouped into time slots of that length. A slot cannot span two sessions, so only its first scan, last
    scan and report count are stored, and a late-arriving report can merge two sessions by updating a single slot.
    """

    feeds = ("windows_update",)

    @property
    def slots(self) -> KeyedTable:
        return self.keyed_table("slots", "resource_id", "slot")

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        slots = (
            deduplicate_stream(
                filter_dated_reports(reports).select(
                    "row_seq", "resource_id", "scanned_at"
                )
            )
            .groupBy(
                "resource_id", time_bucket("scanned_at", SESSION_GAP).alias("slot")
            )
            .agg(
                F.min("scanned_at").alias("first_scan"),
                F.max("scanned_at").alias("last_scan"),
                count("*").alias("reports"),
            )
        )
        return upsert_writer(slots, self.slots)

    def result(self) -> DataFrame:
        device_window = Window.partitionBy("resource_id").orderBy("slot")
        gap_micros = micros_between(lag("last_scan").over(device_window), "first_scan")
        return (
            self.slots.read()
            .withColumn(
                "spell",
                count_if(gap_micros > to_micros(SESSION_GAP)).over(device_window),
            )
            .groupBy("resource_id", "spell")
            .agg(
                F.min("first_scan").alias("first_scan"),
                F.max("last_scan").alias("last_scan"),
                F.sum("reports").alias("reports"),
            )
            .drop("spell")
        )


def stream_latest_update_setting(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``LatestUpdateSetting`` and return the latest setting for each device."""
    return backfill(LatestUpdateSetting, spark, source)


def stream_reporting_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``ReportingSpells`` and return the sessions."""
    return backfill(ReportingSpells, spark, source)
