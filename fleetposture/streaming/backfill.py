"""Backfill a streaming job from the historical data in its source tables."""

import math
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetposture.concurrency import run_concurrently
from fleetposture.session import unless_set
from fleetposture.sources import Location, Source, Warehouse
from fleetposture.storage import get_input_file_sizes, is_file, create_scratch_folder
from fleetposture.streaming.feeds import FeedJob, read_feed

BYTES_PER_BATCH = 8 << 30


def backfill(
    job_class: type[FeedJob],
    spark: SparkSession,
    source: Source,
    bytes_per_batch: int = BYTES_PER_BATCH,
    min_batches: int = 1,
) -> DataFrame:
    """Run a job once over the historical data of its feeds and return the result.

    Each micro-batch reads at most ``bytes_per_batch`` per feed, and at most ``1 / min_batches`` of that feed.
    Files are streamed in place. Files larger than a batch are split first, then read as a separate stream and
    unioned with the rest. A whole table is rewritten only if it is not Parquet in the standard layout.
    """
    warehouse = Warehouse.of(spark, source)
    job = job_class(warehouse, create_scratch_folder(spark, "backfill"))
    feed_readers = (
        partial(_read_history_as_feed, job, label, bytes_per_batch, min_batches)
        for label in job.feeds
    )
    _, *streams = run_concurrently(spark, job.prepare, *feed_readers)

    # AQE does not tune shuffle partitions for stateful queries, so derive the count from the input size.
    input_partitions = sum(
        df.rdd.getNumPartitions() for df in warehouse.tables(job.feeds).values()
    )
    with unless_set(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(input_partitions, spark.sparkContext.defaultParallelism)
            )
        },
    ):
        query = job.start(*streams)
    query.awaitTermination()
    return job.result()


def _read_history_as_feed(
    job: FeedJob, label: str, bytes_per_batch: int, min_batches: int
) -> DataFrame:
    spark, warehouse = job.spark, job.warehouse
    location = warehouse.location(label)
    history_df = warehouse.table(label)
    if (
        isinstance(location, Location)
        and location.format == "parquet"
        and warehouse.loaded_before is None
    ):
        raw_df = warehouse.raw(label)
        file_sizes = get_input_file_sizes(raw_df)
        max_bytes = min(bytes_per_batch, math.ceil(sum(file_sizes) / min_batches))
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        path = location.address
        stream_path = (
            re.sub("[^/]+$", r"{\g<0>}", path) if is_file(spark, path) else path
        )
        fits_in_batch = col("_metadata.file_size") <= max_bytes
        direct_stream = read_feed(
            spark, label, stream_path, bytes_per_batch=max_bytes, files=fits_in_batch
        )
        if set(direct_stream.dtypes) <= set(raw_df.dtypes):
            oversized = [size for size in file_sizes if size > max_bytes]
            if not oversized:
                return direct_stream
            split_stream = _rewrite_as_feed(
                job,
                label,
                raw_df.filter(~fits_in_batch),
                bytes_per_batch,
                math.ceil(sum(oversized) / max_bytes),
            )
            return (
                split_stream
                if oversized == file_sizes
                else direct_stream.unionByName(split_stream)
            )
    return _rewrite_as_feed(job, label, history_df, bytes_per_batch, min_batches)


def _rewrite_as_feed(
    job: FeedJob, label: str, df: DataFrame, bytes_per_batch: int, min_batches: int
) -> DataFrame:
    """Rewrite ``df`` as smaller files without a shuffle, and stream them in at least ``min_batches`` batches."""
    folder = f"{job.folder}/feeds/{label}"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_batches)).parquet(
        folder
    )
    bytes_written = sum(
        get_input_file_sizes(job.spark.read.schema(df.schema).parquet(folder))
    )
    return read_feed(
        job.spark,
        label,
        folder,
        bytes_per_batch=min(bytes_per_batch, bytes_written // min_batches),
    )
