"""Fetch employment statuses from the compliance service, or derive them from its reply log.

Both return ``email``, ``status`` and ``lookup_error``, with at most one row per email.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    from_json,
    json_object_keys,
    lit,
    lower,
    row_number,
    when,
)

from fleetposture.functions.identity import email
from fleetposture.operators.input_order import entries, top_n_per_key, values_in_order
from fleetposture.operators.joins import anti_join, lookup_join
from fleetposture.remote.service import RETRY_BACKOFF_SECONDS, ComplianceService
from fleetposture.remote.stand_ins import ReplayReceiver
from fleetposture.remote.transport import RATE_LIMITED
from fleetposture.sinks.tables import AppendTable
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import materialize, create_scratch_folder

NOT_FOUND = 404
MAX_ATTEMPTS = len(RETRY_BACKOFF_SECONDS) + 1

# When results are not saved for resuming, waves only limit the work repeated after executor loss, so they can be large.
LOOKUPS_PER_TASK = 10_000


@dataclass(frozen=True)
class PersonnelLookup:
    """A personnel check that queries ``service``. A sync that uses it saves the results and can resume from them.

    ``contexts`` optionally maps each ``email`` to a ``context`` for the transport.
    """

    service: ComplianceService
    contexts: DataFrame | None = None

    @classmethod
    def played_back(cls, replies_df: DataFrame) -> "PersonnelLookup":
        """Create a lookup that replays the reply log in ``replies_df``, including retries."""
        attempts_df = top_n_per_key(replies_df, "email", asc("row_seq"), MAX_ATTEMPTS)
        context_entries_df = entries(
            attempts_df,
            "email",
            "struct(http_status, retry_after, employment_status)",
            "context",
        )
        return cls(
            ComplianceService(ReplayReceiver()),
            context_entries_df.groupBy("email").agg(values_in_order("context")),
        )

    def __call__(self, people_df: DataFrame) -> DataFrame:
        return fetch_statuses(self._with_context(people_df), self.service)

    def complete(
        self, people_df: DataFrame, results_table: AppendTable
    ) -> Iterator[DataFrame]:
        """Look up the people not yet in ``results_table``, and yield each wave of results after appending it.

        Each result has the input columns plus ``status``, ``lookup_error``, ``attempts`` and ``wait_seconds``. Unknown
        people have a null status. A rejected request, malformed reply or missing reply is a lookup error.
        """
        http_status = col("last_status")
        is_success = http_status < 400
        status = when(
            is_success,
            from_json("reply", "employmentStatus string")["employmentStatus"],
        )
        is_lookup_error = _is_error(http_status) | (
            is_success & json_object_keys("reply").isNull()
        )
        result_columns = (
            status.alias("status"),
            is_lookup_error.alias("lookup_error"),
            "attempts",
            "wait_seconds",
        )

        latest_version = results_table.latest()
        service = self.service
        pending_df = (
            people_df
            if latest_version is None
            else anti_join(people_df, results_table.read(), "email")
        )
        requests_df = materialize(self._with_context(pending_df), "people").withColumn(
            "resource", col("email")
        )
        waves = service.call_in_waves(
            requests_df, "GET", service.personnel_path, service.lookup_concurrency
        )
        for version, wave_df in enumerate(
            waves, 0 if latest_version is None else latest_version + 1
        ):
            results_table.append(
                wave_df.select(*people_df.drop("context").columns, *result_columns),
                version,
            )
            results_table.compact()
            yield results_table.read(version)

    def _with_context(self, people_df: DataFrame) -> DataFrame:
        return (
            people_df
            if self.contexts is None
            else lookup_join(people_df, self.contexts, "email")
        )


def fetch_statuses(people_df: DataFrame, service: ComplianceService) -> DataFrame:
    """Look up each row's ``email`` once. Results are saved to scratch storage, so reading them sends no requests."""
    results_table = AppendTable(
        people_df.sparkSession,
        create_scratch_folder(people_df.sparkSession, "statuses"),
    )
    for _ in PersonnelLookup(
        replace(service, requests_per_task=LOOKUPS_PER_TASK)
    ).complete(people_df, results_table):
        pass
    return results_table.read()


def statuses_from_reply_log(replies_df: DataFrame) -> DataFrame:
    """Derive lookup results from a reply log without sending any requests.

    A lookup ends at the first non-retryable reply or the last allowed attempt. People whose logged replies end
    before either are treated as unknown and omitted.
    """
    http_status = col("http_status")
    is_terminal = coalesce(
        (http_status != RATE_LIMITED) & (http_status < 500), lit(False)
    )
    attempt = row_number().over(Window.partitionBy("email").orderBy("row_seq"))
    attempts_df = replies_df.withColumn("attempt", attempt).filter(
        col("attempt") <= MAX_ATTEMPTS
    )
    final_attempts_df = top_n_per_key(
        attempts_df.filter(is_terminal | (col("attempt") == MAX_ATTEMPTS)),
        "email",
        asc("row_seq"),
    )
    return final_attempts_df.select(
        "email",
        when(http_status < 400, col("employment_status")).alias("status"),
        _is_error(http_status).alias("lookup_error"),
    )


def personnel_status_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up every directory email by replaying the reply log, including retries."""
    warehouse = Warehouse.of(spark, source)
    emails_df = (
        warehouse.table("directory_users")
        .select(lower(email()).alias("email"))
        .dropna()
        .distinct()
    )
    return PersonnelLookup.played_back(warehouse.raw("personnel_replies"))(emails_df)


def _is_error(last_status: Column) -> Column:
    return last_status.isNull() | ((last_status >= 400) & (last_status != NOT_FOUND))
