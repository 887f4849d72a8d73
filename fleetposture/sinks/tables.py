"""Versioned tables backed by append-only commits.

A commit is a Parquet folder that becomes visible once it is complete. Committing an existing version is a no-op, so an
interrupted job can safely retry its last step. Concurrent writers to a table are not supported.

Compaction copies a range of commits into one folder, which readers use instead of the originals. Nothing is deleted.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_set,
    desc,
    equal_null,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from fleetposture import storage
from fleetposture.errors import SourceUnavailable
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.joins import semi_join
from fleetposture.sinks.datasets import (
    SCHEMA_FILE,
    dataset_schema,
    write_data_and_schema,
    is_complete,
)

MAX_FOLDERS = 16


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions each commit by ``column`` into ``count`` folders to enable bucket pruning."""

    column: str
    count: int

    @property
    def number(self) -> Column:
        return pmod(xxhash64(self.column), self.count)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``bucket``, then rebalance and sort to produce few, sorted files. Skewed buckets span several tasks."""
        bucketed = df.withColumn("bucket", self.number).hint("rebalance", "bucket")
        return bucketed.sortWithinPartitions("bucket", self.column)

    def of(self, df: DataFrame) -> list[int] | None:
        """Return the ids of the buckets that ``df`` hashes to, or ``None`` if it covers all of them."""
        bucket_ids = df.select(collect_set(self.number)).first()[0]
        return None if len(bucket_ids) == self.count else bucket_ids


class _Stretch(NamedTuple):
    """A table segment: one folder holding the commits from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    folder: str

    @classmethod
    def at(cls, folder: str) -> "_Stretch":
        *versions, _ = folder.rpartition("/")[2].split("-")
        return cls(int(versions[0]), int(versions[-1]), folder)


@dataclass(frozen=True)
class AppendTable:
    """A versioned, append-only table."""

    spark: SparkSession
    path: str
    buckets: BucketSpec | None = None

    def versions(self) -> list[int]:
        return sorted(self._commits())

    def latest(self, up_to: int | None = None) -> int | None:
        """Return the latest version, optionally at or before ``up_to``, or ``None`` if there is none."""
        return max((segment.last for segment in self._stretches(up_to)), default=None)

    def folders(self, up_to: int | None = None) -> list[str]:
        """Return the fewest folders that cover all commits, or those ``up_to`` a version, oldest first."""
        return [segment.folder for segment in self._stretches(up_to)]

    def append(self, df: DataFrame, version: int) -> None:
        if not self._commits(version):
            self._write(df, f"{self.path}/{version:010d}")

    def read(
        self,
        *versions: int,
        up_to: int | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read ``versions``, or else all commits (through ``up_to`` if set), optionally pruned to ``buckets``."""
        return self._read(
            (
                list(self._commits(*versions).values())
                if versions
                else self.folders(up_to)
            ),
            buckets,
        )

    def compact(
        self,
        max_folders: int = MAX_FOLDERS,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        up_to: int | None = None,
    ) -> None:
        """Merge the newest folders so readers scan at most ``max_folders``. ``merge_fn`` selects the rows to keep."""
        segments = self._stretches(up_to)
        if len(segments) > max_folders:
            sizes = [storage.size(self.spark, segment.folder) for segment in segments]
            to_merge = segments[count_folders_to_keep(sizes, max_folders) :]
            compacted = merge_fn(self._read([segment.folder for segment in to_merge]))
            self._write(
                compacted,
                f"{self.path}/merged/{to_merge[0].first:010d}-{to_merge[-1].last:010d}",
            )

    def _write(self, df: DataFrame, path_prefix: str) -> None:
        """Write to a unique folder so that partial output from a failed attempt never blocks a retry."""
        folder = f"{path_prefix}-{uuid.uuid4().hex}"
        if self.buckets is None:
            write_data_and_schema(df, folder, "parquet", df.schema)
        else:
            write_data_and_schema(
                self.buckets.deal(df),
                folder,
                "parquet",
                df.schema,
                partitionBy="bucket",
            )

    def _read(
        self, folders: list[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not folders:
            raise SourceUnavailable(f"Nothing has been committed to {self.path}")
        reader = self.spark.read.schema(dataset_schema(self.spark, folders[-1])).option(
            "recursiveFileLookup", True
        )
        if buckets is not None:
            bucket_glob = f"bucket={_glob_any_of(map(str, buckets))}"
            folders = [
                path
                for folder in folders
                for path in storage.find(self.spark, f"{folder}/{bucket_glob}")
            ]
        return reader.parquet(*folders)

    def _commits(self, *versions: int) -> dict[int, str]:
        """Map ``versions`` (all by default) to their completed folders, without listing any other folder's contents."""
        version_glob = (
            _glob_any_of(f"{version:010d}" for version in versions) if versions else "*"
        )
        markers = storage.find(
            self.spark, f"{self.path}/{version_glob}-*/{SCHEMA_FILE}"
        )
        segments = (
            _Stretch.at(marker.removesuffix(f"/{SCHEMA_FILE}")) for marker in markers
        )
        return {segment.last: segment.folder for segment in segments}

    def _stretches(self, up_to: int | None = None) -> list[_Stretch]:
        """Select the complete segments to read by folder name. Folders superseded by compaction are never opened."""
        paths = (
            path
            for subdir in ("", "/merged")
            for path in storage.find(self.spark, f"{self.path}{subdir}/[0-9]*-*")
        )
        selected: list[_Stretch] = []
        for segment in sorted(
            map(_Stretch.at, paths), key=lambda segment: (segment.first, -segment.last)
        ):
            is_needed = (not selected or segment.first > selected[-1].last) and (
                up_to is None or segment.last <= up_to
            )
            if is_needed and is_complete(self.spark, segment.folder):
                selected.append(segment)
        return selected


def count_folders_to_keep(sizes: Sequence[int], max_folders: int) -> int:
    """Return how many of the oldest folders to exclude from compaction when there are more than ``max_folders``.

    A folder is kept while it is larger than all newer ones combined. This limits write amplification: each row is
    rewritten only a few times as the table grows, whereas periodic full rewrites would take quadratic work.
    """
    return next(
        (i for i in range(max_folders) if sizes[i] <= sum(sizes[i + 1 :])),
        max_folders - 1,
    )


class KeyedTable:
    """A merge-on-read table with one row per ``key``, supporting upserts and deletes.

    A commit writes only the changed rows, and readers resolve the latest change per key from at most ``max_folders``
    folders. The bucketing column in ``buckets`` must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_folders: int = MAX_FOLDERS,
        buckets: BucketSpec | None = None,
    ) -> None:
        self.key = list(key)
        self.changes = AppendTable(spark, f"{path}/changes", buckets)
        self._max_folders = max_folders

    def versions(self) -> list[int]:
        return self.changes.versions()

    def exists(self) -> bool:
        return self.changes.latest() is not None

    def commit(
        self,
        upserts: DataFrame,
        withdrawals: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Apply ``upserts``, delete the keys in ``withdrawals`` and return the version, by default the next one.

        Keys must be unique across both inputs.
        """
        changes = upserts.withColumn("_withdrawn", lit(False))
        if withdrawals is not None:
            changes = union_by_name(
                [changes, withdrawals.select(*self.key, lit(True).alias("_withdrawn"))]
            )
        return self._commit(changes, version)

    def replace_groups(
        self,
        df: DataFrame,
        groups: DataFrame,
        on: Sequence[str],
        version: int | None = None,
    ) -> int:
        """Replace the rows matching ``groups`` on the join keys ``on`` with ``df``. Only differences are written."""
        if not self.exists():
            return self.commit(df, version=version)
        values = struct(*df.drop(*self.key).columns)
        buckets = self.changes.buckets and self.changes.buckets.of(groups)
        existing = semi_join(self.read(buckets=buckets), groups, on).select(
            *self.key, values.alias("_former")
        )
        joined = df.withColumn("_current", values).join(existing, self.key, "full")
        changes = joined.filter(~equal_null("_current", "_former"))
        return self._commit(
            changes.select(*df.columns, isnull("_current").alias("_withdrawn")), version
        )

    def read(
        self, version: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``, optionally pruned to ``buckets``."""
        return self.read_versioned(version, buckets).drop("_version")

    def read_versioned(
        self,
        version: int | None = None,
        buckets: Collection[int] | None = None,
        values: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``read``, but include ``_version``, the commit that last wrote each row.

        If given, the ``values`` expressions replace the non-key columns before any shuffle.
        """
        changes = self.changes.read(up_to=version, buckets=buckets)
        if values:
            changes = changes.selectExpr(*self.key, *values, "_withdrawn", "_version")
        latest = (
            self._latest_changes(changes)
            if len(self.changes.folders(version)) > 1
            else changes
        )
        return latest.filter("NOT _withdrawn").drop("_withdrawn")

    def _commit(self, changes: DataFrame, version: int | None) -> int:
        latest_version = self.changes.latest()
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version >= next_version:
            self.changes.append(
                changes.withColumn("_version", lit(version).cast("bigint")), version
            )
            self.changes.compact(self._max_folders, self._latest_changes)
        return version

    def _latest_changes(self, changes: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _glob_any_of(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"
