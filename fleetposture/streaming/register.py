"""Update the device register incrementally as software inventory arrives, instead of rerunning the full sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from fleetposture.concurrency import run_concurrently
from fleetposture.functions.identity import (
    DEVICE,
    USER,
    get_device_identity,
    personnel_id,
)
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.joins import semi_join, lookup_join
from fleetposture.plans.deciding_rows import DecidingRows
from fleetposture.plans.evidence import PAYLOAD_COLUMNS_BY_TABLE
from fleetposture.plans.gates import record_level_rejection_reason
from fleetposture.plans.gathering import Gathering
from fleetposture.plans.payload import as_records, record_features
from fleetposture.plans.register import (
    REGISTER_SUMMARY_EXPRS,
    open_register,
    register_entries,
)
from fleetposture.plans.sync import SyncPlan
from fleetposture.sinks.tables import AppendTable, KeyedTable
from fleetposture.sources import Source
from fleetposture.sources.scans import deduplicate_apps
from fleetposture.storage import materialize
from fleetposture.streaming.backfill import backfill
from fleetposture.streaming.feeds import FeedJob, foreach_batch_writer, recall

_APP_KEY = ["resource_id", "product_name_0", "product_version_0"]
_CLAIM_COLUMNS = ["delivery_key", "resource_id", "user_seq", "device_seq"]


class LiveRegister(FeedJob):
    """Rebuilds the records affected by each batch of software rows; all other tables are read once per process.

    A record is inserted when its device reports its first app. It is deleted when another device with the same
    external id also reports an app, so each batch checks all user-device pairs that share an id with its devices.
    A rescan with no new data changes no record. The known apps of the affected devices are read once per batch.
    """

    feeds = ("installed_software",)
    _candidates: DataFrame | None = None
    _rivals: DataFrame
    _gathering: Gathering

    @property
    def register(self) -> KeyedTable:
        return open_register(self.spark, f"{self.folder}/register")

    @property
    def apps(self) -> AppendTable:
        """Software rows that, on arrival, were the first occurrence of a product version on their device."""
        return self.append_table("apps", self.by_device)

    def prepare(self) -> None:
        """Materialize the user-device pairs that are valid except for missing software, with their static inventory."""
        if self._candidates is not None:
            return
        plan = SyncPlan.from_reply_log(self.spark, self.warehouse)
        pairs = plan.pairs.withColumns(
            {
                "owner": personnel_id(USER),
                "delivery_key": get_device_identity(DEVICE)["external_id"],
            }
        )
        valid_pairs = materialize(
            pairs.filter(
                record_level_rejection_reason(
                    "owner", "delivery_key", lit(True)
                ).isNull()
            ),
            "pairs",
        )
        self._gathering = Gathering.of(valid_pairs, plan.record_key)
        static_inventory = DecidingRows.of(
            self.warehouse.inventory(PAYLOAD_COLUMNS_BY_TABLE.keys() - self.feeds),
            valid_pairs,
        )
        duplicate_keys = valid_pairs.groupBy("delivery_key").count().filter("count > 1")
        self._rivals, self._candidates = run_concurrently(
            self.spark,
            lambda: materialize(
                semi_join(
                    valid_pairs.select(*_CLAIM_COLUMNS), duplicate_keys, "delivery_key"
                ),
                "rivals",
            ),
            lambda: materialize(
                self.by_device.deal(
                    static_inventory.attach(valid_pairs, self._gathering)
                ),
                "candidates",
                "bucket",
            ),
        )

    def writer(self, software: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(software, self._take)

    def result(self) -> DataFrame:
        return self.register.read().selectExpr(*REGISTER_SUMMARY_EXPRS)

    def _take(self, software: DataFrame, batch_id: int) -> None:
        buckets = self.by_device.of(software)
        candidates = (
            self._candidates
            if buckets is None
            else self._candidates.filter(col("bucket").isin(buckets))
        )
        batch_pairs = semi_join(
            candidates.select(*_CLAIM_COLUMNS), software, "resource_id"
        )
        affected_pairs = batch_pairs.unionByName(
            semi_join(self._rivals, batch_pairs, "delivery_key")
        ).distinct()
        affected_pairs = materialize(affected_pairs, "claimants")

        known_apps = recall(self.apps, affected_pairs, ["resource_id"], batch_id)
        self.apps.append(_find_new_apps(software, affected_pairs, known_apps), batch_id)
        new_apps = self.apps.read(batch_id)
        all_apps = new_apps if known_apps is None else new_apps.unionByName(known_apps)
        key_counts = _aggregate_claims(affected_pairs, new_apps, all_apps)

        unique_keys = key_counts.filter("pairs = 1")
        pairs = lookup_join(
            candidates, unique_keys, ["delivery_key", "resource_id"], "left_semi"
        )
        app_inventory = DecidingRows.of({"installed_software": all_apps}, unique_keys)
        records = as_records(
            record_features(
                app_inventory.attach(pairs, self._gathering), self.warehouse.policy
            )
        )
        duplicate_keys = key_counts.filter("pairs > 1").selectExpr(
            "delivery_key AS externalId"
        )
        self.register.commit(
            register_entries(records), duplicate_keys, version=batch_id
        )


def _find_new_apps(
    software: DataFrame, affected_pairs: DataFrame, known_apps: DataFrame | None
) -> DataFrame:
    """Return unseen apps, plus known apps with a lower row number, since that moves them up the device's app list."""
    batch_apps = semi_join(
        deduplicate_apps(software), affected_pairs, "resource_id"
    ).toDF(*_APP_KEY, "row_seq")
    if known_apps is None:
        return batch_apps
    join_condition = [
        *(batch_apps[name] == known_apps[name] for name in _APP_KEY),
        known_apps.row_seq <= batch_apps.row_seq,
    ]
    return batch_apps.join(known_apps, join_condition, "left_anti")


def _aggregate_claims(
    affected_pairs: DataFrame, new_apps: DataFrame, all_apps: DataFrame
) -> DataFrame:
    """For each delivery key with new apps, return the number of pairs that have apps and their lowest device id."""
    flagged = union_by_name(
        df.select("resource_id", lit(df is new_apps).alias("changed"))
        for df in (new_apps, all_apps)
    )
    devices_with_apps = flagged.groupBy("resource_id").agg(
        F.max("changed").alias("changed")
    )
    valid_pairs = lookup_join(affected_pairs, devices_with_apps, "resource_id", "inner")
    agg_exprs = (
        count("*").alias("pairs"),
        F.min("resource_id").alias("resource_id"),
        F.max("changed").alias("changed"),
    )
    return materialize(
        valid_pairs.groupBy("delivery_key").agg(*agg_exprs).filter("changed"), "claims"
    )


def stream_device_sync(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``LiveRegister`` from the software history and return a summary of the final register."""
    return backfill(LiveRegister, spark, source, min_batches=3)
