"""Streaming jobs for the antivirus and firewall product feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct
from pyspark.sql.streaming import DataStreamWriter

from fleetposture.functions.readings import (
    product_enabled,
    product_label,
    product_state_label,
)
from fleetposture.functions.times import to_micros, micros_between, time_bucket, utc_day
from fleetposture.operators.frames import union_with_label
from fleetposture.operators.joins import anti_join
from fleetposture.operators.sequences import with_previous
from fleetposture.operators.tiles import (
    join_tiles,
    explode_tile_pairs,
    group_into_tiles,
)
from fleetposture.sinks.tables import AppendTable, KeyedTable
from fleetposture.sources import Source
from fleetposture.sources.scans import filter_dated_reports
from fleetposture.storage import materialize
from fleetposture.streaming.backfill import backfill
from fleetposture.streaming.feeds import (
    FeedJob,
    foreach_batch_writer,
    deduplicate_stream,
    recall,
    upsert_writer,
)

MAX_PAIRING_GAP = timedelta(hours=1)

_PRODUCT_KEY = ("resource_id", "display_name")
_SLOT_JOIN_KEY = ("resource_id", "slot")


class DailyAntivirusStates(FeedJob):
    """Counts antivirus reports by day, product and decoded state."""

    feeds = ("antivirus_product",)

    @property
    def counts(self) -> KeyedTable:
        return self.keyed_table("counts", "scan_day", "display_name", "decoded")

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        states = reports.filter("scanned_at IS NOT NULL").select(
            "row_seq",
            utc_day("scanned_at").alias("scan_day"),
            product_label("display_name0").alias("display_name"),
            product_state_label(col("product_state0")).alias("decoded"),
        )
        return upsert_writer(
            deduplicate_stream(states)
            .groupBy(*self.counts.key)
            .agg(count("*").alias("reports")),
            self.counts,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class ProtectionLossAlerts(FeedJob):
    """Maintains an alert for every enabled-to-disabled transition between consecutive reports of an antivirus product.

    A late-arriving report can create, update or retract an alert anywhere in the product's history. Each batch
    therefore stores its readings, recomputes the affected products, and commits only the alerts that changed.
    """

    feeds = ("antivirus_product",)

    @property
    def readings(self) -> AppendTable:
        return self.append_table("readings", self.by_device)

    @property
    def alerts(self) -> KeyedTable:
        return self.keyed_table(
            "alerts", *_PRODUCT_KEY, "alert_seq", buckets=self.by_device
        )

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        readings = filter_dated_reports(reports).select(
            "resource_id",
            product_label("display_name0").alias("display_name"),
            "row_seq",
            "scanned_at",
            product_enabled(col("product_state0")).alias("enabled"),
        )
        return foreach_batch_writer(readings.filter("enabled IS NOT NULL"), self._take)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _take(self, readings: DataFrame, batch_id: int) -> None:
        self.readings.append(readings.distinct(), batch_id)
        batch_readings = self.readings.read(batch_id)
        prior_readings = recall(self.readings, batch_readings, _PRODUCT_KEY, batch_id)
        alerts = detect_protection_losses(
            batch_readings
            if prior_readings is None
            else batch_readings.unionByName(prior_readings)
        )
        self.alerts.replace_groups(
            alerts, batch_readings, _PRODUCT_KEY, version=batch_id
        )


def detect_protection_losses(readings: DataFrame) -> DataFrame:
    """Return the enabled-to-disabled transitions of each device and product, comparing readings in scan order.

    A duplicate reading sorts next to its original, so it does not raise an extra alert.
    """
    minute_bucket = time_bucket("scanned_at", timedelta(minutes=1))
    lagged = with_previous(
        readings,
        _PRODUCT_KEY,
        ["scanned_at", "row_seq"],
        "enabled",
        block=minute_bucket,
    )
    return lagged.filter("previous.enabled AND NOT enabled").selectExpr(
        "row_seq AS alert_seq",
        *_PRODUCT_KEY,
        "previous.scanned_at AS last_enabled_at",
        "scanned_at AS disabled_at",
    )


class BothOff(FeedJob):
    """Pairs a device's antivirus-off and firewall-off reports that are at most ``MAX_PAIRING_GAP`` apart.

    A report is compared only with the same device's reports in the same or an adjacent hourly slot. A stream-stream
    join would keep each slot under one state key and skew all pairs of a shared device id into one task. Instead,
    the reports are stored, and each batch matches its new reports against them with a tiled join.
    """

    feeds = ("antivirus_product", "firewall_product")

    @property
    def reports(self) -> AppendTable:
        return self.append_table("reports", self.by_device)

    @property
    def pairs(self) -> AppendTable:
        return self.append_table("pairs")

    def writer(self, antivirus: DataFrame, firewall: DataFrame) -> DataStreamWriter:
        feeds = {"antivirus": antivirus, "firewall": firewall}
        reports = filter_dated_reports(
            union_with_label(
                feeds, "kind", "row_seq", "resource_id", "scanned_at", "product_state0"
            )
        )
        disabled = reports.filter(~product_enabled(col("product_state0"))).drop(
            "product_state0"
        )
        return foreach_batch_writer(
            disabled.withColumn("slot", time_bucket("scanned_at", MAX_PAIRING_GAP)),
            self._take,
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _take(self, reports: DataFrame, batch_id: int) -> None:
        prior_reports = recall(
            self.reports, _explode_adjacent_slots(reports), _SLOT_JOIN_KEY, batch_id
        )
        new_reports = (
            reports
            if prior_reports is None
            else anti_join(reports, prior_reports, ["kind", "row_seq"])
        )
        self.reports.append(
            new_reports.distinct().withColumn("batch", lit(batch_id).cast("bigint")),
            batch_id,
        )

        candidates = (
            self.reports.read(batch_id)
            if prior_reports is None
            else self.reports.read(batch_id).unionByName(prior_reports)
        )
        flagged = candidates.withColumn("is_new", col("batch") == batch_id)
        tiles = materialize(
            group_into_tiles(
                flagged,
                [*_SLOT_JOIN_KEY, "kind", "is_new"],
                struct("row_seq", "scanned_at"),
            ),
            "tiles",
        )
        self.pairs.append(_find_new_pairs(tiles), batch_id)


def _explode_adjacent_slots(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))


def _find_new_pairs(tiles: DataFrame) -> DataFrame:
    antivirus, firewall = (
        tiles.filter(col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("is_new", f"new_{kind}")
        for kind in ("antivirus", "firewall")
    )
    tile_pairs = join_tiles(
        antivirus, _explode_adjacent_slots(firewall), _SLOT_JOIN_KEY
    ).filter("new_antivirus OR new_firewall")
    pairs = explode_tile_pairs(tile_pairs).selectExpr(
        "left.row_seq AS antivirus_seq",
        "right.row_seq AS firewall_seq",
        "resource_id",
        "left.scanned_at AS antivirus_at",
        "right.scanned_at AS firewall_at",
    )
    return pairs.filter(
        F.abs(micros_between("antivirus_at", "firewall_at"))
        <= to_micros(MAX_PAIRING_GAP)
    )


def stream_av_state_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``DailyAntivirusStates`` and return the daily counts."""
    return backfill(DailyAntivirusStates, spark, source)


def stream_protection_loss_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``ProtectionLossAlerts`` and return the final alerts."""
    return backfill(ProtectionLossAlerts, spark, source)


def stream_av_firewall_both_off(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``BothOff`` and return the matched report pairs."""
    return backfill(BothOff, spark, source)
