"""Locate and read the source tables."""

import logging
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetposture import storage
from fleetposture.concurrency import run_concurrently
from fleetposture.errors import SourceUnavailable
from fleetposture.operators.joins import lookup_join
from fleetposture.policy import DEFAULT_POLICY, Policy
from fleetposture.sources.cleaning import (
    conform_to_schema,
    drop_loader_columns,
    add_row_seq,
    replace_null_tokens,
)
from fleetposture.sources.csv_chunks import POSITION_COLUMN
from fleetposture.sources.failures import (
    is_source_error,
    check_spark_health,
    summarize_error,
)
from fleetposture.sources.layout import (
    INVENTORY_REGISTRY,
    STANDARD_COLUMNS,
    InventoryTable,
)
from fleetposture.sources.locations import Location

log = logging.getLogger(__name__)

Result = TypeVar("Result")

TableSource = Location | DataFrame | Callable[[], DataFrame] | None
"""A table's location, its DataFrame, a function that reloads it on each call, or ``None`` if it has no source."""


@dataclass(frozen=True)
class Warehouse:
    """A site's source tables by name, and the ``policy`` that every job evaluates them against.

    A table is looked up in ``locations`` first, where ``None`` disables it, and otherwise read from
    ``<folder>/<name>.parquet``. ``loaded_before`` restricts cleaned tables to rows loaded before that timestamp.
    ``load_time_as`` keeps the load timestamp under that column name. ``lost_tables`` tracks the optional tables that
    were found to be unreadable.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, TableSource] = field(default_factory=dict)
    registry: Sequence[InventoryTable] = INVENTORY_REGISTRY
    policy: Policy = DEFAULT_POLICY
    loaded_before: datetime | None = None
    load_time_as: str | None = None
    lost_tables: set[str] = field(default_factory=set, init=False, repr=False)
    _cleaned: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _cleaning: dict[str, Lock] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Warehouse":
        """Return ``source`` if it is already a warehouse, otherwise create one for that folder path."""
        return source if isinstance(source, cls) else cls(spark, os.fspath(source))

    def with_tables(self, **locations: TableSource) -> "Warehouse":
        return replace(self, locations={**self.locations, **locations})

    def with_policy(self, **policy_lists: Iterable[str] | None) -> "Warehouse":
        """Return a copy with the policy's signatures or name prefixes overridden. ``None`` leaves a list unchanged."""
        overrides = {
            name: tuple(values)
            for name, values in policy_lists.items()
            if values is not None
        }
        return replace(self, policy=replace(self.policy, **overrides))

    def as_of(self, timestamp: datetime) -> "Warehouse":
        return replace(self, loaded_before=timestamp)

    def location(self, name: str) -> TableSource:
        if name in self.locations or not self.folder:
            return self.locations.get(name)
        path = f"{self.folder}/{name}.parquet"
        return Location(path, "parquet") if storage.exists(self.spark, path) else None

    def raw(self, name: str) -> DataFrame:
        """Read the table exactly as it is stored."""
        return self._open(name).drop(POSITION_COLUMN)

    def numbered(self, name: str) -> DataFrame:
        """Return the same rows as ``table`` without cleaning them, adding ``row_seq`` if it is missing."""
        return self._with_row_seq(name, self._landed(name)).drop(POSITION_COLUMN)

    def table(self, name: str) -> DataFrame:
        """Return the table in the standard schema, with null tokens replaced, no loader columns and a ``row_seq``."""
        with self._cleaning.setdefault(name, Lock()):
            if name not in self._cleaned:
                self._cleaned[name] = self.scan(name)
            return self._cleaned[name]

    def tables(
        self, names: Iterable[str], *, raw: bool = False
    ) -> dict[str, DataFrame]:
        """Read several tables concurrently. All of them must be available."""
        names = list(names)
        readers = (partial(self.raw if raw else self.table, name) for name in names)
        return dict(zip(names, run_concurrently(self.spark, *readers)))

    def scan(
        self, name: str, where: Column | str | None = None, limit: int | None = None
    ) -> DataFrame:
        """Like ``table``, but filter the raw rows by ``where`` and return only the first ``limit`` rows."""
        df = self._landed(name)
        if where is not None:
            df = df.filter(where)
        entry = next((entry for entry in self.registry if entry.label == name), None)
        df = conform_to_schema(
            replace_null_tokens(df),
            entry.columns if entry else STANDARD_COLUMNS.get(name, {}),
        )
        df = self._with_row_seq(name, df)
        if entry and entry.by_machine_name:
            device_ids = (
                self.table("devices").select("netbios_name0", "resource_id").distinct()
            )
            df = lookup_join(
                df.drop("resource_id"), device_ids, "netbios_name0", "inner"
            )
        if self.load_time_as:
            df = df.withColumnRenamed("__loaded_at", self.load_time_as)
        df = drop_loader_columns(df)
        return df if limit is None else df.orderBy("row_seq").limit(limit)

    def inventory(
        self, labels: Iterable[str] | None = None
    ) -> dict[str, DataFrame | None]:
        """Return all registered tables, or only those in ``labels``. Unavailable optional tables map to ``None``."""
        requested = None if labels is None else set(labels)
        entries = [
            entry
            for entry in self.registry
            if requested is None or entry.label in requested
        ]
        tables = run_concurrently(
            self.spark, *(partial(self._registered, entry) for entry in entries)
        )
        return {entry.label: table for entry, table in zip(entries, tables)}

    def despite_lost_tables(self, action: Callable[[], Result]) -> Result:
        """Run ``action``, which calls ``inventory``, and retry it without any optional tables that are unreadable.

        A corrupt file, a broken view or a dropped connection only surfaces mid-job. After a failure, each optional
        table is scanned separately. One that fails is excluded entirely, so partial data is never treated as complete.
        """
        while True:
            try:
                return action()
            except (PySparkException, Py4JJavaError):
                if not self.find_lost_tables():
                    raise

    def find_lost_tables(self) -> bool:
        """Fully scan every optional table and return whether any were added to ``lost_tables``."""
        optional = self.inventory(
            entry.label for entry in self.registry if not entry.required
        )
        checks = (
            partial(self._fails, label, table)
            for label, table in optional.items()
            if table is not None
        )
        return any(run_concurrently(self.spark, *checks))

    def _open(self, name: str) -> DataFrame:
        location = self.location(name)
        if location is None:
            folder_searched = self.folder and name not in self.locations
            raise SourceUnavailable(
                f"Table {name} "
                + (f"is not in {self.folder}" if folder_searched else "has no location")
            )
        if isinstance(location, DataFrame):
            return location
        try:
            return (
                location.read_placed(self.spark)
                if isinstance(location, Location)
                else location()
            )
        except Exception as error:
            if not is_source_error(error):
                raise
            origin = (
                f" from {location.address}" if isinstance(location, Location) else ""
            )
            raise SourceUnavailable(
                f"Table {name} cannot be read{origin}: {summarize_error(error)}"
            ) from error

    def _landed(self, name: str) -> DataFrame:
        df = self._open(name)
        return (
            df
            if self.loaded_before is None
            else df.filter(col("__loaded_at") < self.loaded_before)
        )

    def _with_row_seq(self, name: str, df: DataFrame) -> DataFrame:
        if "row_seq" in df.columns:
            return df
        location = self.location(name)
        order_by = location.order_by if isinstance(location, Location) else ()
        return add_row_seq(
            df,
            [*order_by, POSITION_COLUMN] if POSITION_COLUMN in df.columns else order_by,
        )

    def _fails(self, label: str, table: DataFrame) -> bool:
        try:
            table.write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            if not is_source_error(error):
                raise
            self._lose(
                label,
                f"Table {label} cannot be read to its end: {summarize_error(error)}",
            )
        return label in self.lost_tables

    def _registered(self, entry: InventoryTable) -> DataFrame | None:
        try:
            return None if entry.label in self.lost_tables else self.table(entry.label)
        except SourceUnavailable as error:
            if entry.required:
                raise
            if error.__cause__:
                self._lose(entry.label, str(error))
            else:
                log.info("%s; treating it as absent", error)
            return None

    def _lose(self, label: str, reason: str) -> None:
        check_spark_health(self.spark)
        self.lost_tables.add(label)
        log.warning("%s; treating it as absent", reason)


Source = Warehouse | str | os.PathLike
