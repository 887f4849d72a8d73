"""Snapshot all tables that a sync reads from an unreliable warehouse.

A sync reads its sources several times over a period of hours. A snapshot returns the same typed rows on every read,
and a dropped connection retries a single table instead of failing the run.
"""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    xxhash64,
)

from fleetposture import storage
from fleetposture.concurrency import run_concurrently
from fleetposture.errors import OutputExists, SourceUnavailable
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.hot_keys import find_hot_keys, transform_with_hot_keys
from fleetposture.operators.joins import fits_broadcast
from fleetposture.sinks.datasets import write_dataset
from fleetposture.sources.cleaning import (
    rename_columns_by_position,
    drop_loader_columns,
    replace_null_tokens,
)
from fleetposture.sources.failures import (
    is_source_error,
    check_spark_health,
    summarize_error,
)
from fleetposture.sources.locations import Location
from fleetposture.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Seconds to wait before the second and third attempts to pull a table.
PULL_RETRY_DELAYS = (5, 15)

_MANIFEST_FILE = "_pulls.json"


@dataclass(frozen=True)
class Pull:
    """The result of pulling one table. If ``error`` is set, the table is not in the snapshot."""

    table_name: str
    attempts: int
    wait_seconds: int
    error: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A ``folder`` that holds each loaded table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    pulls: Sequence[Pull]

    @classmethod
    def take(
        cls,
        warehouse: Warehouse,
        folder: str,
        waits: Sequence[int] = PULL_RETRY_DELAYS,
        pause: Callable[[int], None] = time.sleep,
    ) -> "Snapshot":
        """Pull the users, the devices and every inventory table that has a location into a new ``folder``.

        Column types and all rows are preserved. Null tokens become null and loader columns are dropped. A failed pull
        never leaves partial output and is retried after each delay in ``waits``. Once retries are exhausted, an
        optional table is treated as missing and a required table raises ``SourceUnavailable``.
        """
        spark = warehouse.spark
        if storage.exists(spark, folder):
            raise OutputExists(f"{folder} already exists")
        is_required = {"directory_users": True, "devices": True} | {
            entry.label: entry.required for entry in warehouse.registry
        }
        table_names = [
            name for name in is_required if warehouse.location(name) is not None
        ]
        if missing := [
            name
            for name, required in is_required.items()
            if required and name not in table_names
        ]:
            raise SourceUnavailable(
                f"A snapshot needs a location for {', '.join(missing)}"
            )

        # Fail fast on an unwritable folder, so that the failure is not mistaken for a source error.
        storage.write_text(spark, f"{folder}/_started", "")
        pulls = run_concurrently(
            spark,
            *(
                partial(_pull_with_retries, warehouse, name, folder, waits, pause)
                for name in table_names
            ),
        )
        for pull in (pull for pull in pulls if pull.error):
            check_spark_health(spark)
            message = (
                f"Table {pull.table_name} failed {pull.attempts} times: {pull.error}"
            )
            if is_required[pull.table_name]:
                raise SourceUnavailable(message)
            log.warning("%s; treating it as absent", message)
        storage.write_text(
            spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(list(map(asdict, pulls)))
        )
        return cls(spark, folder, pulls)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        manifest_path = f"{folder}/{_MANIFEST_FILE}"
        if not storage.exists(spark, manifest_path):
            raise SourceUnavailable(f"{folder} is not a finished snapshot")
        return cls(
            spark,
            folder,
            [
                Pull(**entry)
                for entry in json.loads(storage.read_text(spark, manifest_path))
            ],
        )

    def in_place_of(self, warehouse: Warehouse) -> Warehouse:
        """Return a copy of ``warehouse`` that reads the pulled tables from this snapshot.

        Reading a table whose pull failed raises the recorded error, so that a sync logs it.
        """

        def get_table_source(pull: Pull) -> Location | Callable:
            location = Location(_path(self.folder, pull.table_name), "parquet")
            return partial(_raise_pull_error, pull) if pull.error else location

        return warehouse.with_tables(
            **{pull.table_name: get_table_source(pull) for pull in self.pulls}
        )

    def report(self) -> DataFrame:
        """Return one row per table with its pull status and control totals for reconciliation against the source."""
        return union_by_name(
            run_concurrently(
                self.spark, *(partial(self._described, pull) for pull in self.pulls)
            )
        ).select(
            "table_name",
            "state",
            "attempts",
            "wait_seconds",
            "row_count",
            "distinct_rows",
            "null_cells",
            "empty_cells",
            "text_length",
            "error",
        )

    def _described(self, pull: Pull) -> DataFrame:
        path = _path(self.folder, pull.table_name)
        totals = (
            self.spark.range(1, numPartitions=1)
            if pull.error
            else _totals(self.spark.read.parquet(path))
        )
        return totals.withColumns(
            {
                "table_name": lit(pull.table_name),
                "state": lit("absent" if pull.error else "loaded"),
                "attempts": lit(pull.attempts),
                "wait_seconds": lit(pull.wait_seconds).cast("bigint"),
                "error": lit(pull.error).cast("string"),
            }
        )


def _pull_with_retries(
    warehouse: Warehouse,
    name: str,
    folder: str,
    waits: Sequence[int],
    pause: Callable[[int], None],
) -> Pull:
    for attempt, delay in enumerate([*waits, None], 1):
        error = _try_pull(warehouse, name, folder)
        if error is None or delay is None:
            break
        log.warning(
            "Pull %d of table %s failed: %s; trying again in %d s",
            attempt,
            name,
            error,
            delay,
        )
        pause(delay)
    return Pull(name, attempt, sum(waits[: attempt - 1]), error)


def _try_pull(warehouse: Warehouse, name: str, folder: str) -> str | None:
    """Write the table atomically. Return the source's error message, or ``None`` on success."""
    try:
        with storage.scratch_scope(warehouse.spark):
            cleaned_df = drop_loader_columns(
                replace_null_tokens(warehouse.numbered(name))
            )
            log.info(
                "Retrieved %d rows of table %s",
                write_dataset(cleaned_df, _path(folder, name), "parquet"),
                name,
            )
        return None
    except SourceUnavailable as error:
        return summarize_error(error.__cause__ or error)
    except Exception as error:
        if not is_source_error(error):
            raise
        return summarize_error(error)


def _totals(table: DataFrame) -> DataFrame:
    df = rename_columns_by_position(table)
    string_columns = [col(name) for name, dtype in df.dtypes if dtype == "string"]
    row_metrics = {
        "row_count": [lit(1)],
        "null_cells": [isnull(name) for name in df.columns],
        "empty_cells": [column.eqNullSafe("") for column in string_columns],
        "text_length": [coalesce(length(column), lit(0)) for column in string_columns],
    }
    totals = (
        coalesce(
            F.sum(col("count") * sum(expr.cast("bigint") for expr in exprs)), lit(0)
        ).alias(name)
        for name, exprs in row_metrics.items()
    )
    return _count_duplicates(df).agg(count("*").alias("distinct_rows"), *totals)


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``. Rows with a unique hash can skip the full-row shuffle."""

    def group_and_count(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).count()

    def count_as_unique(subset_df: DataFrame) -> DataFrame:
        return subset_df.selectExpr(*df.columns, "1L AS count")

    hashed_df = df.withColumn("row_hash", xxhash64(*df.columns))
    duplicate_hashes = find_hot_keys(hashed_df, ["row_hash"], more_than=1)
    if duplicate_hashes is None:
        return count_as_unique(df)
    if not fits_broadcast(duplicate_hashes):
        return group_and_count(df)
    return transform_with_hot_keys(
        hashed_df,
        broadcast(duplicate_hashes),
        ordinary=count_as_unique,
        split=group_and_count,
    )


def _path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def _raise_pull_error(pull: Pull) -> NoReturn:
    raise ConnectionError(f"its last pull failed: {pull.error}")
