"""Build an audit evidence pack that traces each control result a sync would deliver to its deciding source row.

====================  ========================================================================================
Control               Deciding row, in order of precedence
====================  ========================================================================================
``antivirus``         the first matching software row; the device, if it has a sensor; the first registration
``auto_update``       the device, if a policy disables updates; the last update report
``password_manager``  the first matching software row
``encryption``        the last drive report
``screen_lock``       the last screen saver report
``firewall``          the first firewall service row
====================  ========================================================================================

A pack is a folder containing the audit ``trail`` and one unmodified copy of each referenced source row in
``rows/<table>.parquet``. The trail's results are computed by applying the sync's rules to the deciding rows alone, so
the pack is guaranteed to support them and remains valid when the sources change.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fleetposture import storage
from fleetposture.concurrency import run_concurrently
from fleetposture.errors import OutputExists
from fleetposture.functions.readings import is_firewall_service
from fleetposture.functions.signals import has_sensor, updates_blocked
from fleetposture.functions.text import contains_word
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.operators.joins import semi_join, lookup_join
from fleetposture.plans.evidence import attach_evidence, tables_for_controls
from fleetposture.plans.gates import filter_valid
from fleetposture.plans.payload import with_features
from fleetposture.plans.sync import SyncPlan
from fleetposture.policy import CONTROLS, Policy
from fleetposture.sinks.datasets import write_data_and_schema, read_dataset
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.layout import SETTINGS_LABELS

_DEVICES = "devices"


class _EvidenceRule(NamedTuple):
    """A rule under which rows of ``table`` that match the ``counts`` predicate can decide ``control``."""

    control: str
    table: str
    counts: Column

    @property
    def name(self) -> str:
        return f"{self.control}_by_{self.table}"


def write_evidence_pack(plan: SyncPlan, folder: str) -> DataFrame:
    """Write the pack for the valid records of ``plan`` to a new ``folder`` and return its audit trail. Nothing is sent.

    The trail has six rows per record, with columns ``external_id``, ``control``, ``personnel_id`` and ``enabled``, plus
    the deciding row's ``source_table``, ``source_seq``, ``scanned_at`` and ``loaded_at`` (null if there is no such row).
    """
    spark = plan.warehouse.spark
    if storage.exists(spark, folder):
        raise OutputExists(f"{folder} already exists")
    with storage.scratch_scope(spark), storage.drafting(
        spark, folder
    ) as staging_folder:
        devices = plan.warehouse.numbered(_DEVICES)
        warehouse = plan.warehouse.with_tables(
            devices=devices.withColumn("loaded_at", _load_time(devices))
        )
        rules = _build_evidence_rules(warehouse.policy)
        pairs, deciding_rows = run_concurrently(
            spark,
            lambda: storage.materialize(
                filter_valid(replace(plan, warehouse=warehouse).gated_pairs), "pairs"
            ),
            lambda: _select_deciding_rows(warehouse, rules),
        )
        _write_parquet(
            _build_audit_trail(pairs, deciding_rows, rules, warehouse.policy),
            f"{staging_folder}/trail",
        )

        candidates = {
            label: rows.select("as_stored.*")
            for label, rows in deciding_rows.items()
            if rows is not None
        }
        write_rows = partial(
            _write_referenced_rows,
            read_audit_trail(spark, staging_folder),
            staging_folder,
        )
        run_concurrently(
            spark,
            *(
                partial(write_rows, label, rows)
                for label, rows in {_DEVICES: devices, **candidates}.items()
            ),
        )
    return read_audit_trail(spark, folder)


def read_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, f"{folder}/trail", "parquet")


def control_evidence_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each control of every record that a full sync would deliver to its deciding source row."""
    folder = f"{storage.create_scratch_folder(spark, 'evidence')}/pack"
    return write_evidence_pack(SyncPlan.from_reply_log(spark, source), folder)


def _build_evidence_rules(policy: Policy) -> list[_EvidenceRule]:
    """Return the evidence rules, in order of precedence within each control."""
    match_all = lit(True)
    matches_signature = {
        control: contains_word("product_name_0", words)
        for control, words in policy.signatures_by_control.items()
    }
    return [
        _EvidenceRule(
            "antivirus", "installed_software", matches_signature["antivirus"]
        ),
        _EvidenceRule("antivirus", _DEVICES, has_sensor()),
        _EvidenceRule("antivirus", "antivirus_product", match_all),
        _EvidenceRule("auto_update", _DEVICES, updates_blocked()),
        _EvidenceRule("auto_update", "windows_update", match_all),
        _EvidenceRule(
            "password_manager",
            "installed_software",
            matches_signature["password_manager"],
        ),
        _EvidenceRule("encryption", "bitlocker", match_all),
        _EvidenceRule("screen_lock", "screensaver", match_all),
        _EvidenceRule("firewall", "device_services", is_firewall_service("name")),
    ]


def _select_deciding_rows(
    warehouse: Warehouse, rules: list[_EvidenceRule]
) -> dict[str, DataFrame | None]:
    """Select one cleaned row per id and rule (``ground``) from each table, keeping the raw row in ``as_stored``.

    Each table is read once, and each task emits only its local first or last row per id and rule.
    """

    def read_with_raw_row(label: str) -> DataFrame:
        rows = warehouse.numbered(label)
        return rows.withColumns(
            {"as_stored": struct("*"), "loaded_at": _load_time(rows)}
        )

    def reduce_table(label: str, rows: DataFrame | None) -> DataFrame | None:
        if rows is None:
            return None
        matched_rules = array(
            *(when(rule.counts, rule.name) for rule in rules if rule.table == label)
        )
        matched_rows = rows.withColumn("ground", explode(matched_rules)).dropna(
            subset=["resource_id", "ground"]
        )
        order = desc("row_seq") if label in SETTINGS_LABELS else asc("row_seq")
        return storage.materialize(
            top_n_per_key(matched_rows, ["resource_id", "ground"], order),
            "deciding-rows",
        )

    def reduce_all_tables() -> dict[str, DataFrame | None]:
        tables = warehouse_with_raw.inventory(labels)
        return dict(
            zip(
                tables,
                run_concurrently(
                    warehouse.spark,
                    *(partial(reduce_table, *item) for item in tables.items()),
                ),
            )
        )

    labels = tables_for_controls(CONTROLS)
    available_labels = (
        label for label in labels if warehouse.location(label) is not None
    )
    warehouse_with_raw = warehouse.with_tables(
        **{label: partial(read_with_raw_row, label) for label in available_labels}
    )
    return warehouse_with_raw.despite_lost_tables(reduce_all_tables)


def _build_audit_trail(
    pairs: DataFrame,
    deciding_rows: Mapping[str, DataFrame | None],
    rules: list[_EvidenceRule],
    policy: Policy,
) -> DataFrame:
    references = union_by_name(
        rows.select(
            "resource_id",
            "ground",
            _source_row_reference(label, "row_seq", "scanned_at", "loaded_at").alias(
                "citation"
            ),
        )
        for label, rows in deciding_rows.items()
        if rows is not None
    )
    inventory_rule_names = [rule.name for rule in rules if rule.table != _DEVICES]
    references_by_id = (
        references.groupBy("resource_id")
        .pivot("ground", inventory_rule_names)
        .agg(F.max("citation"))
    )
    evaluated = with_features(
        lookup_join(
            attach_evidence(pairs, deciding_rows, policy),
            references_by_id,
            "resource_id",
        )
    )
    device_reference = _source_row_reference(
        _DEVICES, "device_seq", "timestamp(NULL)", "device__loaded_at"
    )

    def build_result(control: str) -> Column:
        candidate_references = (
            (
                when(rule.counts, device_reference)
                if rule.table == _DEVICES
                else col(rule.name)
            )
            for rule in rules
            if rule.control == control
        )
        enabled = col(f"{control}_enabled").alias("enabled")
        return struct(
            lit(control).alias("control"),
            enabled,
            coalesce(*candidate_references).alias("cited"),
        )

    results = evaluated.select(
        "external_id", "personnel_id", inline(array(*map(build_result, CONTROLS)))
    )
    return results.select(
        "external_id", "control", "personnel_id", "enabled", "cited.*"
    )


def _source_row_reference(
    table: str, row_seq: str, scanned_at: str, loaded_at: str
) -> Column:
    fields = f"'{table}' AS source_table, {row_seq} AS source_seq, {scanned_at} AS scanned_at, {loaded_at} AS loaded_at"
    return expr(f"struct({fields})")


def _load_time(rows: DataFrame) -> Column:
    return (
        col("__loaded_at") if "__loaded_at" in rows.columns else lit(None)
    ).try_cast("timestamp")


def _write_referenced_rows(
    trail: DataFrame, pack: str, label: str, rows: DataFrame
) -> None:
    referenced_keys = trail.filter(col("source_table") == label).selectExpr(
        "source_seq AS row_seq"
    )
    _write_parquet(
        semi_join(rows, referenced_keys, "row_seq").dropDuplicates(["row_seq"]),
        f"{pack}/rows/{label}.parquet",
    )


def _write_parquet(rows: DataFrame, folder: str) -> None:
    write_data_and_schema(rows, folder, "parquet", rows.schema)
