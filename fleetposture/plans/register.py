"""The device register: the latest valid record for each external id, upserted by successive syncs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, sha2, when

from fleetposture.concurrency import run_concurrently
from fleetposture.plans.gates import filter_valid
from fleetposture.plans.payload import RECORD_FIELDS, record_summary_exprs, record_json
from fleetposture.plans.sync import SyncPlan
from fleetposture.sinks.tables import KeyedTable
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import create_scratch_folder

# Default baseline snapshot for comparisons.
EARLIER_SNAPSHOT = datetime(2025, 3, 1, tzinfo=UTC)

REGISTER_SUMMARY_EXPRS = tuple(
    record_summary_exprs("external_id", "personnel_id", "alias")
)


def open_register(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["externalId"])


def register_entries(records: DataFrame) -> DataFrame:
    """Add a ``digest`` hash to valid ``records`` so that runs can be compared without shuffling full records."""
    return records.selectExpr(*RECORD_FIELDS).withColumn(
        "digest", sha2(record_json(), 256)
    )


def with_change_type(
    register: KeyedTable, version: int, *select_exprs: str
) -> DataFrame:
    """Return the register as of ``version``, with each entry's change type in that commit.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``, or ``retained`` if the run had no valid record for the id.
    If ``select_exprs`` are given, only those expressions are selected from each record, along with its id and digest.
    """
    current = register.read_versioned(
        version, values=(*select_exprs, "digest") if select_exprs else ()
    )
    previous = (
        register.read(version - 1)
        if version > min(register.versions())
        else current.limit(0)
    )
    change_type = (
        when(col("_version") < version, "retained")
        .when(isnull("former_digest"), "inserted")
        .when(col("former_digest") != col("digest"), "updated")
        .otherwise("unchanged")
    )
    joined = current.join(
        previous.selectExpr("externalId", "digest AS former_digest"),
        "externalId",
        "left",
    )
    return joined.withColumn("change", change_type).drop("_version", "former_digest")


def device_register_upsert(
    spark: SparkSession, source: Source, earlier: datetime = EARLIER_SNAPSHOT
) -> DataFrame:
    """Upsert the ``earlier`` and current snapshots into a new register, and report the second upsert's changes."""
    warehouse = Warehouse.of(spark, source)
    register = open_register(spark, create_scratch_folder(spark, "register"))

    def build_entries(snapshot: Warehouse) -> DataFrame:
        plan = SyncPlan.from_reply_log(spark, snapshot)
        return register_entries(plan.records(filter_valid(plan.gated_pairs)))

    _, latest_entries = run_concurrently(
        spark,
        lambda: register.commit(build_entries(warehouse.as_of(earlier))),
        lambda: build_entries(warehouse),
    )
    return with_change_type(
        register, register.commit(latest_entries), *REGISTER_SUMMARY_EXPRS
    ).drop("externalId", "digest")
