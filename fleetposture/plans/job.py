"""The sync job: write the merged, payload and rejected records, then deliver the valid ones."""

import copy
import logging
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from fleetposture import storage
from fleetposture.concurrency import run_concurrently
from fleetposture.errors import NothingToSync, OutputExists
from fleetposture.plans.archive import pairs_from_archive
from fleetposture.plans.assembly import (
    AssembledRecords,
    assemble_records,
    find_long_lists,
    count_inventory_rows,
)
from fleetposture.plans.delivery import push_records, summarize_push
from fleetposture.plans.diagnostics import (
    antivirus_states,
    most_common_states,
    stage_counts,
)
from fleetposture.plans.gates import validate_records, rejected, filter_valid
from fleetposture.plans.payload import (
    RECORD_FIELDS,
    RECORD_SCHEMA,
    as_records,
    render_records,
    full_record_json,
    parse_rendered_records,
)
from fleetposture.plans.people import is_current
from fleetposture.plans.progress import PROGRESS_INTERVAL, Tally, tally_columns
from fleetposture.plans.run_log import RunLog
from fleetposture.plans.sync import SyncPlan
from fleetposture.remote.personnel import PersonnelLookup
from fleetposture.remote.service import ComplianceService
from fleetposture.sinks.datasets import (
    is_complete,
    read_dataset,
    utc_stamp,
    write_dataset,
    write_json_lines,
)

log = logging.getLogger(__name__)

OUTPUT_COMPRESSION = "gzip"


@dataclass(frozen=True)
class SyncOutputs:
    """Output folders for a run. ``deliveries`` is the ledger of sent records and may be shared between runs.

    The three JSON outputs repeat their field names on every line, so they are compressed unless ``compression`` is
    ``None``. Progress is written to the run log every ``progress_every`` accounts checked or records sent.
    """

    merged: str
    payload: str
    rejected: str
    deliveries: str
    compression: str | None = OUTPUT_COMPRESSION
    progress_every: int = PROGRESS_INTERVAL

    def __post_init__(self) -> None:
        if len({self.merged, self.payload, self.rejected, self.deliveries}) < 4:
            raise ValueError("Each output needs a path of its own")

    @classmethod
    def under(
        cls, folder: str, *, test_mode: bool = False, stamp: str | None = None
    ) -> "SyncOutputs":
        """Build output paths in ``folder`` named with the run timestamp, plus ``_test`` for runs on test data."""
        prefix = (
            f"{folder}/devices_{stamp or utc_stamp()}{'_test' if test_mode else ''}"
        )
        return cls(
            f"{prefix}_raw.json",
            f"{prefix}_payload.json",
            f"{prefix}_rejected.json",
            f"{prefix}_deliveries",
        )

    @property
    def log(self) -> str:
        """The run's ``RunLog`` folder, next to its payload."""
        return f"{self.payload.removesuffix('_payload.json')}_log"


@dataclass(frozen=True)
class SyncReport:
    """A run's validated and rendered ``records``, per-stage counts, most common antivirus states and delivery summary."""

    records: DataFrame
    counts: dict[str, int]
    antivirus_states: list[Row] = field(default_factory=list)
    delivery: Row | None = None


def run_sync(
    plan: SyncPlan,
    outputs: SyncOutputs,
    service: ComplianceService | None = None,
    *,
    dry_run: bool = False,
    resume: bool = False,
    allow_empty: bool = False,
    context: Column | None = None,
) -> SyncReport:
    """Run ``plan`` end to end. On a ``dry_run`` or without a ``service``, only the delivery is skipped.

    With ``resume``, a run interrupted at any point continues with its original options and policy. It looks up only
    people without a stored response, keeps completed outputs, builds the remaining ones from them, and sends the
    records not confirmed as accepted. The service upserts, so resending a record does not create a duplicate.
    Unless ``allow_empty`` is set, a run with no users or records fails before writing any output.
    ``context`` is an expression over a record's key and outline that is passed to the transport with its request.
    """
    report = (_finish_outputs if resume else write_outputs)(
        plan, outputs, allow_empty=allow_empty
    )
    if dry_run or service is None:
        skip_reason = "Dry run" if dry_run else "No compliance service is set"
        log.info(
            "%s: %d records would be sent", skip_reason, report.counts["records_valid"]
        )
        return report
    records = (
        report.records
        if context is None
        else report.records.withColumn("context", context)
    )
    return replace(report, delivery=deliver(records, outputs, service))


def write_outputs(
    plan: SyncPlan,
    outputs: SyncOutputs,
    *,
    allow_empty: bool = False,
    recorded: bool = False,
) -> SyncReport:
    """Build and write the records of ``plan`` and return a report. All scratch tables except the records are removed.

    ``recorded`` means that the run is already in its run log and resumes from the state stored there.
    """
    spark = plan.warehouse.spark
    run_log = RunLog(plan.warehouse.spark, outputs.log)
    for path in (outputs.merged, outputs.payload, outputs.rejected):
        if storage.exists(spark, path):
            raise OutputExists(f"{path} already exists")

    # Fail fast on a missing table, rather than after hours of personnel lookups.
    run_concurrently(
        spark,
        lambda: plan.read_once().users,
        lambda: plan.devices,
        plan.warehouse.inventory,
    )
    records_folder = storage.create_scratch_folder(spark, "records")
    with storage.scratch_scope(spark):
        # Stages materialized below are removed when the scope exits, so they must not be cached on the caller's plan.
        plan = copy.copy(plan)
        if isinstance(plan.personnel, PersonnelLookup):
            if not recorded:
                run_log.start(plan)
            plan, recorded = (
                _with_stored_statuses(plan, run_log, outputs.progress_every),
                True,
            )
        if not allow_empty:
            _require_records(plan)
        if not recorded:
            run_log.start(plan)
        assembled, report = plan.warehouse.despite_lost_tables(
            lambda: _process_inventory(plan, run_log, records_folder)
        )
    write_json_lines(
        assembled.lines, outputs.merged, assembled.line_schema, outputs.compression
    )
    _write_from_rendered(report.records, outputs)

    log.info(
        "Wrote merged records to %s and the payload to %s",
        outputs.merged,
        outputs.payload,
    )
    log.info("Counts per stage: %s", report.counts)
    for state in report.antivirus_states:
        log.info(
            "Antivirus %(display_name)r in state %(product_state)s (%(decoded)s): %(row_count)d",
            state.asDict(),
        )
    return report


def write_payload(
    records: DataFrame, path: str, compression: str | None = OUTPUT_COMPRESSION
) -> int:
    return write_dataset(
        records.selectExpr(*RECORD_FIELDS), path, compression=compression
    )


def quarantine(
    rendered: DataFrame, path: str, compression: str | None = OUTPUT_COMPRESSION
) -> dict[str, int]:
    """Write any rejected records in full with their rejection reason, and return the count per reason."""
    rejected_records = rejected(rendered)
    reason_counts = dict(rejected_records.groupBy("rejection_reason").count().collect())
    if reason_counts:
        write_json_lines(
            rejected_records.select(full_record_json(rejected_records)),
            path,
            parse_rendered_records(rejected_records).schema,
            compression,
        )
        log.warning("Rejected records were written to %s: %s", path, reason_counts)
    return reason_counts


def deliver(
    rendered: DataFrame, outputs: SyncOutputs, service: ComplianceService
) -> Row:
    """Send the valid records and return a summary. Records the service rejects are reported but do not fail the run."""
    spark = rendered.sparkSession
    run_log = RunLog(rendered.sparkSession, outputs.log)
    with storage.scratch_scope(spark):
        outcomes = push_records(
            filter_valid(rendered),
            service,
            outputs.deliveries,
            run_log.progress(outputs.progress_every),
        )
    summary, _ = run_concurrently(
        spark,
        summarize_push(outcomes, with_errors=True).first,
        lambda: run_log.note_delivery(outcomes),
    )
    log.info("The service holds %d of %d valid records", summary.pushed, summary.total)
    for failure in summary.failures:
        log.warning("Not delivered: %s", failure.asDict())
    if summary.more_failures:
        log.warning(
            "%d more failures are listed under %s", summary.more_failures, outputs.log
        )
    return summary


def _with_stored_statuses(
    plan: SyncPlan, run_log: RunLog, progress_every: int
) -> SyncPlan:
    """Complete the run's personnel lookups and return a plan that reads its statuses from the stored responses.

    Progress is measured in accounts. Those without an email count as done immediately, the rest on getting a response.
    """
    responses = run_log.answers()
    progress = run_log.progress(progress_every)
    people = storage.materialize(
        plan.addressed_users.groupBy("email").agg(count("*").alias("accounts")),
        "people",
    )
    total, no_email_count = (
        people.selectExpr("sum(accounts)", "sum(IF(email IS NULL, accounts, 0))")
        .fillna(0)
        .first()
    )

    def tally_responses(batch: DataFrame) -> Tally:
        return Tally(
            *batch.select(
                *tally_columns(is_current(), col("lookup_error"), col("accounts"))
            ).first()
        )

    initial_tally = Tally(no_email_count)
    if responses.latest() is not None:
        initial_tally += tally_responses(
            people.join(responses.read().drop("accounts"), "email")
        )
    batches = plan.personnel.complete(people.dropna(), responses)
    for tally in accumulate(map(tally_responses, batches), initial=initial_tally):
        progress.advance("personnel", tally, total)
    return replace(plan, personnel=lambda emails: responses.read())


def _require_records(plan: SyncPlan) -> None:
    if plan.stored_pairs.isEmpty():
        if plan.active_users.isEmpty():
            raise NothingToSync(
                "No users remain: check the user source and the personnel service"
            )
        raise NothingToSync(
            "No records result: check that user and machine names agree with the devices table"
        )


def _process_inventory(
    plan: SyncPlan, run_log: RunLog, records_folder: str
) -> tuple[AssembledRecords, SyncReport]:
    """Build the records and report from the inventory, reading it once to count rows and once to aggregate them."""
    spark = plan.warehouse.spark
    scope = plan.scoped_devices
    inventory = plan.warehouse.inventory()

    def collect_common_states() -> list[Row]:
        has_table = inventory.get("antivirus_product") is not None
        return most_common_states(antivirus_states(plan)).collect() if has_table else []

    _, inventory_counts = run_concurrently(
        spark, lambda: plan.gathering, lambda: count_inventory_rows(inventory, scope)
    )
    validated, long_lists = run_concurrently(
        spark,
        lambda: plan.gated_by(inventory_counts.filter("has_apps")),
        lambda: find_long_lists(plan, inventory_counts),
    )
    assembled, counts, states = run_concurrently(
        spark,
        lambda: assemble_records(
            plan, validated, long_lists, under=records_folder, census=inventory_counts
        ),
        lambda: dict(stage_counts(plan, validated).collect()),
        collect_common_states,
    )
    # Spark skips the scans when there are no pairs, so a corrupt table would be mistaken for an empty one.
    if not counts["records_assembled"] and plan.warehouse.find_lost_tables():
        return _process_inventory(plan, run_log, records_folder)
    run_log.note_sources(plan, inventory_counts)
    return assembled, SyncReport(assembled.records, counts, states)


def _write_from_rendered(rendered: DataFrame, outputs: SyncOutputs) -> None:
    """Write the payload and rejected outputs, skipping any that is already complete. Records are not re-rendered."""
    spark = rendered.sparkSession
    compression = outputs.compression
    schema = StructType.fromDDL(RECORD_SCHEMA)
    writers = {
        outputs.payload: lambda: write_json_lines(
            rendered.select("body"), outputs.payload, schema, compression
        ),
        outputs.rejected: lambda: quarantine(rendered, outputs.rejected, compression),
    }
    run_concurrently(
        spark,
        *(write for path, write in writers.items() if not is_complete(spark, path)),
    )


def _finish_outputs(
    plan: SyncPlan, outputs: SyncOutputs, *, allow_empty: bool
) -> SyncReport:
    """Resume writing outputs, archive first. Once it is complete the sources, which may have changed, are not reread."""
    spark = plan.warehouse.spark
    plan = RunLog(spark, outputs.log).as_started(plan)
    if not is_complete(spark, outputs.merged):
        return write_outputs(plan, outputs, allow_empty=allow_empty, recorded=True)

    log.info("Resuming from %s", outputs.merged)
    records = as_records(
        plan.judged(pairs_from_archive(read_dataset(spark, outputs.merged))),
        plan.record_key,
    )
    rendered = render_records(records, plan.record_key)
    validated = validate_records(
        rendered,
        "personnel_id",
        "external_id",
        col("app_count") > 0,
        store_shared_ids=True,
    )
    _write_from_rendered(validated, outputs)
    return SyncReport(validated, {"records_valid": filter_valid(validated).count()})
