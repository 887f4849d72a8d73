"""End-to-end syncs without external side effects, for previewing what a real sync would do.

Each runs the real job, but reads statuses from the reply log, writes files to scratch space and sends records to an
in-process receiver. The result is a summary of every record, with its rejection reason if it has one.
"""

import logging
import math
from dataclasses import replace
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetposture.concurrency import run_concurrently
from fleetposture.operators.frames import union_with_label
from fleetposture.plans.delivery import open_ledger, push_records
from fleetposture.plans.gates import rejected, filter_valid
from fleetposture.plans.job import (
    SyncOutputs,
    deliver,
    quarantine,
    run_sync,
    write_outputs,
    write_payload,
)
from fleetposture.plans.payload import (
    RECORD_SCHEMA,
    render_records,
    parse_rendered_records,
)
from fleetposture.plans.register import EARLIER_SNAPSHOT, REGISTER_SUMMARY_EXPRS
from fleetposture.plans.sync import PILOT_USERS, SyncPlan
from fleetposture.remote.service import ComplianceService
from fleetposture.remote.stand_ins import (
    AcceptingReceiver,
    InterruptingReceiver,
    StoringReceiver,
    read_stored_records,
)
from fleetposture.sinks.datasets import is_complete, read_dataset
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

_ACCEPTING_SERVICE = ComplianceService(AcceptingReceiver())


def device_sync(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Simulate the production sync of all current employees' devices and inventory. ``options`` are ``SyncOptions``."""
    return _run_scratch_sync(
        SyncPlan.from_reply_log(spark, source, **options), _ACCEPTING_SERVICE
    ).drop("body")


def device_sync_pilot(
    spark: SparkSession, source: Source, limit: int = PILOT_USERS
) -> DataFrame:
    """Sync only the first ``limit`` users. Ids that collide in the full run may be valid here."""
    return device_sync(spark, source, limit=limit)


def device_sync_roster_file(spark: SparkSession, source: Source) -> DataFrame:
    """Sync the users and devices listed in roster files instead of the directory."""
    return device_sync(spark, source, user_source="roster")


def device_sync_sandbox_test(spark: SparkSession, source: Source) -> DataFrame:
    """Run a sandbox sync with the monitored controls forced to pass, and return the full records."""
    plan = SyncPlan.from_reply_log(spark, source, sandbox=True, test_mode=True)
    return parse_rendered_records(_run_scratch_sync(plan, _ACCEPTING_SERVICE))


def device_sync_offline(spark: SparkSession, source: Source) -> DataFrame:
    """Sync a site with no service credentials and only the required tables. Writes files but skips delivery."""
    warehouse = Warehouse.of(spark, source)
    omitted_tables = {
        spec.label: None for spec in warehouse.registry if not spec.required
    }
    return _run_scratch_sync(
        SyncPlan.unchecked(spark, warehouse.with_tables(**omitted_tables)), service=None
    ).drop("body")


def device_sync_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Test failure recovery: interrupt a sync mid-delivery, resume it, and return the records the receiver stored."""
    plan = SyncPlan.from_reply_log(spark, source)
    outputs = _scratch_outputs(plan)
    receiver = StoringReceiver(create_scratch_folder(spark, "receiver"))
    service = ComplianceService(receiver)

    first_run = write_outputs(plan, outputs, allow_empty=True)
    try:
        deliver(
            first_run.records,
            outputs,
            with_midway_failure(service, first_run.counts["records_valid"]),
        )
    except (PySparkException, Py4JJavaError) as error:
        if InterruptingReceiver.MESSAGE not in str(error):
            raise
        log.info("The first run stopped during its delivery")

    run_sync(SyncPlan.from_reply_log(spark, source), outputs, service, resume=True)
    return read_stored_records(spark, receiver, RECORD_SCHEMA, *REGISTER_SUMMARY_EXPRS)


def with_midway_failure(service: ComplianceService, records: int) -> ComplianceService:
    """Return a copy of ``service`` that fails partway through a delivery of two or more ``records``.

    The task count is capped at half the record count, so the busiest task always exceeds its send limit. Each batch
    runs its own tasks, so the limit is half of a task's share of one batch.
    """
    num_tasks = max(1, min(service.push_concurrency, records // 2))
    send_limit = math.ceil(
        records // (2 * num_tasks) / service.waves_for(records, num_tasks)
    )
    return replace(
        service,
        transport=InterruptingReceiver(service.transport, send_limit),
        push_concurrency=num_tasks,
    )


def device_sync_incremental(
    spark: SparkSession, source: Source, earlier: datetime = EARLIER_SNAPSHOT
) -> DataFrame:
    """Deliver the ``earlier`` and current snapshots with one ledger, and flag the records ``sent`` by the second run.

    The service allows only a few concurrent requests, so on a large fleet the run time depends on how many records
    can be skipped.
    """
    warehouse = Warehouse.of(spark, source)
    ledger_path = create_scratch_folder(spark, "ledger")
    ledger = open_ledger(spark, ledger_path)

    def render_valid_records(snapshot: Warehouse) -> DataFrame:
        plan = SyncPlan.from_reply_log(spark, snapshot)
        return render_records(plan.records(filter_valid(plan.gated_pairs)))

    _, records = run_concurrently(
        spark,
        lambda: push_records(
            render_valid_records(warehouse.as_of(earlier)),
            _ACCEPTING_SERVICE,
            ledger_path,
        ),
        lambda: render_valid_records(warehouse),
    )
    was_sent = col("_version") > max(ledger.versions())
    push_records(records, _ACCEPTING_SERVICE, ledger_path)
    outcomes = ledger.read_versioned().join(records, "external_id", "left_semi")
    return outcomes.select(
        "external_id", "personnel_id", "alias", was_sent.alias("sent")
    )


def device_payload(spark: SparkSession, source: Source) -> DataFrame:
    """Write the full record of every user-device pair as JSON, before validation, and return the records.

    The JSON is the only persisted copy and omits the pair's key, so the returned DataFrame is recomputed when read.
    """
    plan = SyncPlan.from_reply_log(spark, source)
    records = plan.records(plan.stored_pairs)
    write_payload(records, _scratch_outputs(plan).payload)
    return records


def rejected_records(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the records that cannot be delivered safely, and read them back in full with their rejection reason."""
    plan = SyncPlan.from_reply_log(spark, source)
    path = _scratch_outputs(plan).rejected
    records = plan.records(rejected(plan.gated_pairs))
    with scratch_scope(spark):
        return (
            read_dataset(spark, path)
            if quarantine(render_records(records, plan.record_key), path)
            else records.limit(0)
        )


def output_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Perform a dry run and count the records that can be read back from each JSON output."""
    plan = SyncPlan.from_reply_log(spark, source)
    outputs = _scratch_outputs(plan)
    run_sync(plan, outputs, dry_run=True, allow_empty=True)
    paths = {
        "merged": outputs.merged,
        "payload": outputs.payload,
        "rejected": outputs.rejected,
    }
    datasets = {
        name: read_dataset(spark, path)
        for name, path in paths.items()
        if is_complete(spark, path)
    }
    datasets["merged"] = datasets["merged"].filter("part = 1")
    record_counts = {
        name: records.selectExpr("count(*) AS records")
        for name, records in datasets.items()
    }
    return union_with_label(record_counts, "output", "records")


def _scratch_outputs(plan: SyncPlan) -> SyncOutputs:
    return SyncOutputs.under(
        create_scratch_folder(plan.warehouse.spark, "sync"),
        test_mode=plan.options.test_mode,
    )


def _run_scratch_sync(plan: SyncPlan, service: ComplianceService | None) -> DataFrame:
    return run_sync(plan, _scratch_outputs(plan), service, allow_empty=True).records
