"""Deliver compliance records and track the outcomes."""

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from fleetposture.plans.progress import ProgressLog, Tally, tally_columns
from fleetposture.remote.service import ComplianceService
from fleetposture.sinks.tables import KeyedTable
from fleetposture.storage import LONG_TEXT_WRITE_OPTIONS, materialize

MAX_LISTED_FAILURES = 20

_IDENTITY_COLUMNS = ("external_id", "personnel_id", "alias")


def open_ledger(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table holding the latest delivery outcome per external id, with a ``digest`` of the record sent."""
    return KeyedTable(spark, path, ["external_id"])


def push_records(
    records: DataFrame,
    service: ComplianceService,
    ledger_path: str,
    progress: ProgressLog | None = None,
) -> DataFrame:
    """Send the rendered, materialized ``records``, one request each, and return the stored outcome of every record.

    A failed record does not block the others. Records that the ledger shows as accepted with the same digest are
    skipped, so a resumed run sends only the remainder, and runs that share a ledger send only changes. An optional
    ``context`` column is passed to the transport. Each batch is reported to ``progress`` under the ``push`` phase.
    """
    ledger = open_ledger(records.sparkSession, ledger_path)
    context_cols = ["context"] if "context" in records.columns else []
    requests = records.selectExpr(
        *_IDENTITY_COLUMNS, "xxhash64(body) AS digest", "body", *context_cols
    )
    total = requests.count()
    is_first_run = not ledger.exists()
    queues, failed_count, unsent_count = (
        ([requests], 0, total)
        if is_first_run
        else _get_pending_requests(requests, ledger)
    )

    accepted_count = total - failed_count - unsent_count
    batch_tallies = (
        tally for queue in queues for tally in _send_requests(queue, service, ledger)
    )
    for tally in accumulate(
        batch_tallies, initial=Tally(accepted_count, accepted_count)
    ):
        if progress is not None:
            progress.advance(
                "push",
                tally,
                total,
                retrying=tally.done < accepted_count + failed_count,
            )
    outcomes = ledger.read().drop("digest")
    return (
        outcomes if is_first_run else outcomes.join(records, "external_id", "left_semi")
    )


def summarize_push(
    outcomes: DataFrame, listed: int = MAX_LISTED_FAILURES, with_errors: bool = False
) -> DataFrame:
    """Return one row with the total, pushed and failed record counts and the first ``listed`` failures by id."""
    failure = struct(
        *_IDENTITY_COLUMNS, "last_status", *(["error"] if with_errors else [])
    )
    first_failures = (
        outcomes.filter("NOT ok")
        .orderBy("external_id")
        .limit(listed)
        .agg(sort_array(collect_list(failure)))
    )
    return (
        outcomes.selectExpr(
            "count(*) AS total", "count_if(ok) AS pushed", "count_if(NOT ok) AS failed"
        )
        .withColumn("failures", first_failures.scalar())
        .withColumn("more_failures", greatest(col("failed") - listed, lit(0)))
    )


def _get_pending_requests(
    requests: DataFrame, ledger: KeyedTable
) -> tuple[list[DataFrame], int, int]:
    """Return the queues of requests that the service has not accepted, plus the failed and unsent counts.

    Previously failed records go first. They were already counted as done, so this keeps progress from decreasing.
    """
    with_status = requests.join(
        ledger.read().select("external_id", "digest", "ok"),
        ["external_id", "digest"],
        "left",
    )
    pending = materialize(
        with_status.filter("ok IS NOT TRUE"), "pending", **LONG_TEXT_WRITE_OPTIONS
    )
    status_counts = dict(pending.groupBy("ok").count().collect())
    queues = [
        pending.filter(col("ok").eqNullSafe(ok)).drop("ok")
        for ok in (False, None)
        if ok in status_counts
    ]
    return queues, status_counts.get(False, 0), status_counts.get(None, 0)


def _send_requests(
    requests: DataFrame, service: ComplianceService, ledger: KeyedTable
) -> Iterator[Tally]:
    """Send requests in batches, yielding each batch's tally after its outcomes are committed to the ledger."""
    status = col("last_status")
    ok = coalesce(status < 400, lit(False))
    error = when(
        ~ok, concat_ws(": ", concat(lit("HTTP "), status.cast("string")), "reply")
    )
    outcome_cols = (
        ok.alias("ok"),
        "attempts",
        "last_status",
        "wait_seconds",
        error.alias("error"),
    )
    for responses in service.call_in_waves(
        requests, "POST", service.devices_path, service.push_concurrency
    ):
        observation = Observation()
        ledger.commit(
            responses.observe(observation, *tally_columns(ok, ~ok)).select(
                *_IDENTITY_COLUMNS, "digest", *outcome_cols
            )
        )
        yield Tally(**observation.get)
