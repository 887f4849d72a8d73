"""Operational log for a sync run, stored as a table with one row per ``kind`` and ``subject``.

==================  ======================  ================================  ====================
``kind``            ``subject``             ``total``                         ``detail``
==================  ======================  ================================  ====================
``table_read``      inventory table         row count for in-scope devices
``table_absent``    unreadable table
``no_resource_id``  paired ``device_seq``   pair count                        device alias
``push_failed``     external ID             attempt count                     last error
``delivered``       ``receiver``            accepted record count
==================  ======================  ================================  ====================

The log folder also holds the state needed to resume an interrupted run: settings, personnel lookups and progress.
"""

import json
import logging
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count_if, lit, struct, when

from fleetposture import storage
from fleetposture.errors import UnknownRun
from fleetposture.functions.identity import DEVICE, get_device_identity
from fleetposture.functions.text import string_array_literal
from fleetposture.operators.frames import union_by_name
from fleetposture.plans.progress import PROGRESS_INTERVAL, ProgressLog
from fleetposture.plans.sync import SyncOptions, SyncPlan
from fleetposture.sinks.tables import AppendTable

log = logging.getLogger(__name__)


class RunLog:
    """The log of a sync run. Rerunning a step replaces its entries, so resumed and uninterrupted logs match."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._sources = AppendTable(spark, f"{path}/sources")
        self._delivery = AppendTable(spark, f"{path}/delivery")

    def start(self, plan: SyncPlan) -> None:
        """Record a new run with empty lookup results and progress, ignoring any earlier run's state in this folder."""
        settings = {**asdict(plan.options), "policy": asdict(plan.warehouse.policy)}
        storage.write_text(
            self._spark,
            f"{self._path}/start-{len(self._starts()):06d}.json",
            json.dumps(settings),
        )
        log.info("This run is recorded under %s", self._path)

    def as_started(self, plan: SyncPlan) -> SyncPlan:
        """Return ``plan`` with the options and policy saved at the start of the run."""
        settings = json.loads(storage.read_text(self._spark, f"{self._current()}.json"))
        saved_policy = settings.pop("policy", {})
        policy_fields = {
            name: value if isinstance(value, str) else tuple(value)
            for name, value in saved_policy.items()
        }
        warehouse = replace(
            plan.warehouse, policy=replace(plan.warehouse.policy, **policy_fields)
        )
        return replace(plan, warehouse=warehouse, options=SyncOptions(**settings))

    def answers(self) -> AppendTable:
        """Return the table of personnel lookup results saved so far."""
        return AppendTable(self._spark, f"{self._current()}/answers")

    def progress(self, interval: int = PROGRESS_INTERVAL) -> ProgressLog:
        return ProgressLog(self._spark, f"{self._current()}/progress", interval)

    def read(self) -> DataFrame:
        return union_by_name(
            table.read(latest_version)
            for table in (self._sources, self._delivery)
            for latest_version in table.versions()[-1:]
        )

    def note_sources(self, plan: SyncPlan, row_counts_df: DataFrame) -> None:
        """Record and log row counts per table, unreadable tables, and paired devices with no resource ID."""
        available_tables = [
            label
            for label, table_df in plan.warehouse.inventory().items()
            if table_df is not None
        ]
        all_counts_df = union_by_name(
            [
                self._listed(available_tables),
                row_counts_df.selectExpr("label AS name", "row_count"),
            ]
        ).fillna({"row_count": 0})
        missing_id_df = plan.stored_pairs.filter("resource_id IS NULL")
        missing_id_counts_df = missing_id_df.groupBy(
            "device_seq", get_device_identity(DEVICE)["alias"].alias("alias")
        ).count()
        _commit(
            self._sources,
            table_read=_entries(
                all_counts_df.groupBy("name").sum("row_count"),
                "name",
                col("sum(row_count)"),
            ),
            table_absent=_entries(
                self._listed(sorted(plan.warehouse.lost_tables)), "name"
            ),
            no_resource_id=_entries(
                missing_id_counts_df, "device_seq", col("count"), col("alias")
            ),
        )

        table_counts = collect_list(
            when(col("kind") == "table_read", struct("subject", "total"))
        )
        table_counts, missing_id_count = (
            self.read()
            .select(table_counts, count_if(col("kind") == "no_resource_id"))
            .first()
        )
        for label, row_count in sorted(
            table_counts, key=lambda row: available_tables.index(row.subject)
        ):
            if row_count:
                log.info("Read %d rows of table %s", row_count, label)
            else:
                log.warning("Table %s has no rows for the devices in scope", label)
        if missing_id_count:
            log.warning(
                "%d paired devices have no readable id, and so no inventory",
                missing_id_count,
            )

    def note_delivery(self, outcomes_df: DataFrame) -> None:
        accepted_count_df = outcomes_df.selectExpr(
            "'receiver' AS name", "count_if(ok) AS accepted"
        )
        _commit(
            self._delivery,
            push_failed=_entries(
                outcomes_df.filter("NOT ok"),
                "external_id",
                col("attempts"),
                col("error"),
            ),
            delivered=_entries(accepted_count_df, "name", col("accepted")),
        )

    def _current(self) -> str:
        """Return the path prefix shared by all files of the latest run."""
        if not (start_files := self._starts()):
            raise UnknownRun(f"There is no run to resume or follow under {self._path}")
        return start_files[-1].removesuffix(".json")

    def _starts(self) -> list[str]:
        return storage.find(self._spark, f"{self._path}/start-*.json")

    def _listed(self, names: list[str]) -> DataFrame:
        return self._spark.tvf.explode(string_array_literal(names)).toDF("name")


def _commit(table: AppendTable, **entries_by_kind: DataFrame) -> None:
    entries_df = union_by_name(
        df.select(lit(kind).alias("kind"), "*") for kind, df in entries_by_kind.items()
    )
    table.append(entries_df, len(table.versions()))


def _entries(
    df: DataFrame,
    subject_column: str,
    total: Column | None = None,
    detail: Column | None = None,
) -> DataFrame:
    return df.select(
        col(subject_column).cast("string").alias("subject"),
        lit(total).cast("bigint").alias("total"),
        lit(detail).cast("string").alias("detail"),
    )
