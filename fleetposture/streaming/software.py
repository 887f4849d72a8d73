"""Streaming jobs for the installed software feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from fleetposture.concurrency import run_concurrently
from fleetposture.sinks.tables import AppendTable, KeyedTable
from fleetposture.sources import Source
from fleetposture.sources.scans import get_installations
from fleetposture.streaming.backfill import backfill
from fleetposture.streaming.feeds import FeedJob, foreach_batch_writer, upsert_writer


class InventoryIngest(FeedJob):
    """Ingests each software row exactly once. Rows without a device id are quarantined.

    Stateful deduplication would keep every row number of the largest table in the state store indefinitely. Instead,
    each batch anti-joins against the target table, reading only the files whose ``row_seq`` range overlaps its own.
    """

    feeds = ("installed_software",)

    @property
    def clean(self) -> AppendTable:
        return self.append_table("clean")

    @property
    def quarantine(self) -> AppendTable:
        return self.append_table("quarantine")

    def writer(self, software: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(software, self._take)

    def result(self) -> DataFrame:
        return self.clean.read()

    def _take(self, software: DataFrame, batch_id: int) -> None:
        in_batch_range = col("row_seq").between(
            *software.agg(F.min("row_seq"), F.max("row_seq")).first()
        )

        def append_new_rows(df: DataFrame, table: AppendTable) -> None:
            df = df.distinct()
            if table.versions():
                df = df.join(
                    table.read().filter(in_batch_range), "row_seq", "left_anti"
                )
            table.append(df, batch_id)

        run_concurrently(
            self.spark,
            lambda: append_new_rows(
                software.filter("resource_id IS NOT NULL"), self.clean
            ),
            lambda: append_new_rows(
                software.filter("resource_id IS NULL"), self.quarantine
            ),
        )


class SoftwareCatalogue(FeedJob):
    """Tracks when each product version was first and last seen. A late-arriving older scan corrects ``first_seen``."""

    feeds = ("installed_software",)

    @property
    def catalogue(self) -> KeyedTable:
        return self.keyed_table("catalogue", "product_name", "version")

    def writer(self, software: DataFrame) -> DataStreamWriter:
        installations = get_installations(software).filter("scanned_at IS NOT NULL")
        versions = installations.groupBy(
            col("name").alias("product_name"), "version"
        ).agg(
            F.min("scanned_at").alias("first_seen"),
            F.max("scanned_at").alias("last_seen"),
            min_by("resource_id", struct("scanned_at", "row_seq")).alias(
                "first_resource_id"
            ),
        )
        return upsert_writer(versions, self.catalogue)

    def result(self) -> DataFrame:
        return self.catalogue.read()


def stream_inventory_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``InventoryIngest`` and return the clean software table."""
    return backfill(InventoryIngest, spark, source, min_batches=3)


def stream_new_software(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``SoftwareCatalogue`` and return the catalogue."""
    return backfill(SoftwareCatalogue, spark, source)
