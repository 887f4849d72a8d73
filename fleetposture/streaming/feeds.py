"""Stream readers, writers and the base class for streaming jobs over inventory feeds."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetposture.operators.joins import semi_join
from fleetposture.session import unless_set
from fleetposture.sinks.tables import AppendTable, BucketSpec, KeyedTable
from fleetposture.sources import Warehouse
from fleetposture.sources.cleaning import replace_null_tokens
from fleetposture.sources.layout import STANDARD_COLUMNS
from fleetposture.storage import (
    exists,
    materialize,
    read_text,
    scratch_scope,
    write_text,
)

DEVICE_BUCKETS = 16

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_feed_schema(label: str) -> str:
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"row_seq": "bigint", **STANDARD_COLUMNS[label]}.items()
    )


def read_feed(
    spark: SparkSession,
    label: str,
    folder: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    files: Column | None = None,
) -> DataFrame:
    """Stream the Parquet files of inventory table ``label`` from ``folder``, using the standard schema.

    ``files`` is an optional predicate on ``_metadata``. Files that do not match are skipped without being opened.
    """
    rate_limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.options(
        **{name: limit for name, limit in rate_limits.items() if limit}
    )
    df = reader.schema(get_feed_schema(label)).parquet(folder)
    return replace_null_tokens(df if files is None else df.filter(files))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate on ``row_seq`` without a watermark, so redelivered rows are dropped however late they arrive."""
    return df.dropDuplicates(["row_seq"])


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and then cleans up its scratch tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def upsert_writer(updates_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch, using the batch id as the version to make replays idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # A replayed batch must still be computed, or the state store would not advance to the next version.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_df, version=batch_id)

    return updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def recall(
    history: AppendTable, keys_df: DataFrame, on: Sequence[str], batch_id: int
) -> DataFrame | None:
    """Return rows from earlier batches that match ``keys_df`` on the join keys ``on``, or ``None`` for the first batch.

    This is a batch's only scan of the bucketed history. It reads just the relevant buckets from a bounded number of
    folders, and materializes the matching rows so that the batch can reuse them.
    """
    if history.latest(up_to=batch_id - 1) is None:
        return None
    history.compact(up_to=batch_id - 1)
    history_df = history.read(up_to=batch_id - 1, buckets=history.buckets.of(keys_df))
    return materialize(semi_join(history_df, keys_df, on), "recalled")


class FeedJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``folder``.

    ``feeds`` names the inventory tables that are read as streams; all other tables come from ``warehouse``. Jobs that
    need per-device history store it in ``device_buckets`` buckets, and each batch reads only the buckets it affects.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(
        self, warehouse: Warehouse, folder: str, device_buckets: int = DEVICE_BUCKETS
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = folder
        self._wanted_buckets = device_buckets

    @cached_property
    def by_device(self) -> BucketSpec:
        """Bucket spec on device id. The bucket count is fixed by the first run, since stored tables depend on it."""
        path = f"{self.folder}/device_buckets"
        if not exists(self.spark, path):
            write_text(self.spark, path, str(self._wanted_buckets))
        return BucketSpec("resource_id", int(read_text(self.spark, path)))

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from one input stream per feed, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def prepare(self) -> None:
        """Precompute whatever the job needs from the static tables before the first batch."""

    def append_table(self, name: str, buckets: BucketSpec | None = None) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", buckets)

    def keyed_table(
        self, name: str, *key: str, buckets: BucketSpec | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", key, buckets=buckets)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval ``every``, it processes available data and stops."""
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the defaults only need to be set for this call.
        with unless_set(self.spark, STATE_STORE_DEFAULTS):
            return writer.start()
