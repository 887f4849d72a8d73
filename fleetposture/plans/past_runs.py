"""Backfill what past syncs would have reported over an audit period, using row load timestamps.

All runs are computed together, and each source is read once. A row's ``arrival`` is the first run in which it is
visible, and the inventory is reduced to the rows that can affect a signal in some run. Users, devices, pairs and
records carry the span of runs in which they are valid, so the cost scales with the number of changes in the fleet
rather than the number of runs.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from fleetposture.concurrency import run_concurrently
from fleetposture.functions.identity import DEVICE, USER
from fleetposture.functions.readings import is_firewall_service
from fleetposture.functions.text import contains_word, or_empty
from fleetposture.functions.times import to_micros, micros_between
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.input_order import first_occurrences
from fleetposture.operators.joins import lookup_join
from fleetposture.operators.spans import SPAN_COLUMNS, split_spans, merge_adjacent_spans
from fleetposture.plans import scope
from fleetposture.plans.evidence import (
    NO_FIREWALL_SERVICE,
    PAYLOAD_COLUMNS_BY_TABLE,
    security_software_by_kind,
    tables_for_controls,
)
from fleetposture.plans.gates import validate_records, filter_valid
from fleetposture.plans.matching import pair_users
from fleetposture.plans.payload import with_features
from fleetposture.plans.sync import SyncPlan
from fleetposture.policy import CONTROLS
from fleetposture.sinks.datasets import read_dataset, write_dataset
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.cleaning import create_empty_df
from fleetposture.sources.layout import STANDARD_COLUMNS
from fleetposture.sources.scans import get_installations
from fleetposture.storage import materialize, create_scratch_folder, scratch_scope

FIRST_RUN = datetime(2025, 1, 6, tzinfo=UTC)
LAST_RUN = datetime(2025, 4, 28, tzinfo=UTC)
WEEK = timedelta(days=7)

_LOAD_TIME_COLUMN = "load_time"
_SETTINGS_TABLES = ("windows_update", "bitlocker", "screensaver")
_STATE_COLUMNS = (
    "personnel_id",
    "alias",
    *(f"{control}_enabled" for control in CONTROLS),
)


@dataclass(frozen=True)
class Schedule:
    """A schedule of runs, numbered from 0, from ``first`` to ``last`` inclusive at intervals of ``every``."""

    first: datetime
    last: datetime
    every: timedelta

    def __post_init__(self) -> None:
        if self.every <= timedelta(0) or self.last < self.first:
            raise ValueError(
                "A schedule needs a positive interval, and its last run cannot come before its first"
            )

    @property
    def final_run(self) -> int:
        return (self.last - self.first) // self.every

    def moment(self, run: Column) -> Column:
        return timestamp_micros(
            unix_micros(lit(self.first)) + run * to_micros(self.every)
        )

    def with_arrival(self, rows: DataFrame, loaded_at: str) -> DataFrame:
        """Add ``arrival``, the first run strictly after each row's load time, and drop rows with no such run."""
        elapsed = micros_between(lit(self.first), loaded_at)
        arrival = when(elapsed < 0, 0).otherwise(
            call_function("div", elapsed, lit(to_micros(self.every))) + 1
        )
        return rows.withColumn("arrival", arrival).filter(
            col("arrival") <= self.final_run
        )

    def with_span(self, rows: DataFrame, loaded_at: str) -> DataFrame:
        """Add the span of runs in which each row is visible, and drop rows that are never visible."""
        visible_rows = self.with_arrival(rows, loaded_at).withColumnRenamed(
            "arrival", "since"
        )
        return visible_rows.withColumn("until", lit(self.final_run + 1).cast("bigint"))


def compliance_history_backfill(
    spark: SparkSession,
    source: Source,
    first: datetime = FIRST_RUN,
    last: datetime = LAST_RUN,
    every: timedelta = WEEK,
    table: str = "",
) -> DataFrame:
    """Backfill each external id's owner and controls as validity intervals (SCD Type 2). Nothing is delivered.

    An interval is a maximal sequence of consecutive runs in which the id has a valid record with the same owner, alias
    and flags. ``valid_to`` is the time of the next run, or null if the interval includes the final run. The history is
    written to the path ``table`` (scratch space by default) and read back. Every run uses current employment statuses.
    """
    schedule = Schedule(first, last, every)
    warehouse = replace(Warehouse.of(spark, source), load_time_as=_LOAD_TIME_COLUMN)
    path = table or f"{create_scratch_folder(spark, 'history')}/intervals"
    with scratch_scope(spark):
        plan = SyncPlan.from_reply_log(spark, warehouse)
        records = warehouse.despite_lost_tables(lambda: _valid_records(plan, schedule))
        write_dataset(_build_validity_intervals(records, schedule), path, "parquet")
    return read_dataset(spark, path, "parquet")


def _valid_records(plan: SyncPlan, schedule: Schedule) -> DataFrame:
    """Return each valid record's ``external_id`` and state, with the span of runs that would have delivered it."""
    warehouse = plan.warehouse

    def build_pairs() -> DataFrame:
        users = schedule.with_span(plan.active_users, USER + _LOAD_TIME_COLUMN)
        is_in_scope = scope.passes(*scope.ELIGIBILITY_RULES) & scope.has_name_prefix(
            warehouse.policy.device_name_prefixes
        )
        devices = schedule.with_span(
            plan.devices.filter(is_in_scope), DEVICE + _LOAD_TIME_COLUMN
        )
        scoped_devices = materialize(
            scope.filter_by_last_user(devices, users, over_time=True), "devices"
        )
        return pair_users(users, scoped_devices, over_time=True)

    pairs, timelines = run_concurrently(
        warehouse.spark, build_pairs, lambda: _build_timelines(warehouse, schedule)
    )
    arrivals = (
        col(label)["arrival"] for label in timelines.drop("resource_id").columns
    )
    split_pairs = split_spans(lookup_join(pairs, timelines, "resource_id"), *arrivals)
    features = with_features(_with_evidence_as_of_run(split_pairs, warehouse))
    states = merge_adjacent_spans(
        features.select(
            *plan.record_key, "external_id", "has_apps", *_STATE_COLUMNS, *SPAN_COLUMNS
        )
    )
    findings = materialize(states.drop(*plan.record_key), "findings")
    return filter_valid(
        validate_records(
            _align_spans_by_external_id(findings),
            "personnel_id",
            "external_id",
            col("has_apps"),
            ["since"],
        )
    )


def _align_spans_by_external_id(findings: DataFrame) -> DataFrame:
    """Split spans so that any two with the same external id are identical or disjoint, and materialize the result."""
    bounds = findings.select("external_id", explode(array(*SPAN_COLUMNS)).alias("run"))
    split_points = bounds.groupBy("external_id").agg(
        collect_set("run").alias("changes")
    )
    return materialize(
        split_spans(
            lookup_join(findings, split_points, "external_id"), col("changes")
        ).drop("changes"),
        "findings",
    )


def _build_timelines(warehouse: Warehouse, schedule: Schedule) -> DataFrame:
    """Collect the ``row_seq``, ``arrival`` and ``value`` of relevant rows per id and table, in input order."""
    tables = {}
    for label, table in warehouse.inventory(tables_for_controls(CONTROLS)).items():
        rows = (
            create_empty_df(
                warehouse.spark,
                {**STANDARD_COLUMNS[label], _LOAD_TIME_COLUMN: "timestamp"},
            )
            if table is None
            else table
        )
        tables[label] = schedule.with_arrival(
            rows.filter("resource_id IS NOT NULL"), _LOAD_TIME_COLUMN
        )

    def get_first_entries(label: str, rows: DataFrame, value: Column) -> DataFrame:
        deduplicated = first_occurrences(
            rows, "resource_id", "arrival", value.alias("value")
        )
        return deduplicated.select(
            "resource_id", struct("row_seq", "arrival", "value").alias(label)
        )

    def get_last_entries(label: str) -> DataFrame:
        entry = struct(
            "row_seq",
            "arrival",
            struct(*PAYLOAD_COLUMNS_BY_TABLE[label]).alias("value"),
        )
        return (
            tables[label]
            .groupBy("resource_id", "arrival")
            .agg(F.max(entry).alias(label))
            .drop("arrival")
        )

    security_app_name = when(
        contains_word("name", warehouse.policy.signatures), col("name")
    )
    entries = union_by_name(
        [
            get_first_entries(
                "installed_software",
                get_installations(tables["installed_software"]),
                security_app_name,
            ),
            get_first_entries(
                "antivirus_product", tables["antivirus_product"], lit("")
            ),
            get_first_entries(
                "device_services",
                tables["device_services"].filter(is_firewall_service("name")),
                or_empty("status"),
            ),
            *map(get_last_entries, _SETTINGS_TABLES),
        ]
    )
    agg_exprs = (sort_array(collect_list(label)).alias(label) for label in tables)
    return materialize(entries.groupBy("resource_id").agg(*agg_exprs), "timelines")


def _with_evidence_as_of_run(pairs: DataFrame, warehouse: Warehouse) -> DataFrame:
    def get_visible_values(label: str) -> Column:
        return coalesce(
            F.filter(label, lambda entry: entry["arrival"] <= col("since"))["value"],
            array(),
        )

    has_services = (
        warehouse.inventory(["device_services"])["device_services"] is not None
    )
    default_firewall_status = lit(NO_FIREWALL_SERVICE if has_services else None)
    return pairs.withColumns(
        {
            **{
                label: try_element_at(get_visible_values(label), lit(-1))
                for label in _SETTINGS_TABLES
            },
            "security_software": get_visible_values("installed_software"),
            "has_apps": size(get_visible_values("installed_software")) > 0,
            "registered_antivirus": get_visible_values("antivirus_product"),
            "firewall_status": coalesce(
                get(get_visible_values("device_services"), 0), default_firewall_status
            ),
        }
    ).withColumns(security_software_by_kind(warehouse.policy))


def _build_validity_intervals(records: DataFrame, schedule: Schedule) -> DataFrame:
    """Merge spans into validity intervals. An id is valid at most once per run, so it has no more spans than runs."""
    since, until = map(col, SPAN_COLUMNS)
    return merge_adjacent_spans(
        records.select("external_id", *_STATE_COLUMNS, *SPAN_COLUMNS)
    ).select(
        "external_id",
        schedule.moment(since).alias("valid_from"),
        when(until <= schedule.final_run, schedule.moment(until)).alias("valid_to"),
        (until - since).alias("runs"),
        *_STATE_COLUMNS,
    )
