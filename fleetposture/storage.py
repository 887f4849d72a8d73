"""Shared storage for intermediate results, and file system utilities for jobs.

Paths go through the Hadoop FileSystem API, so any storage that Spark can write to is supported.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fleetposture.errors import FleetPostureError
from fleetposture.session import unless_set

# Parquet options for tables of rendered text. Values are unique, so dictionary encoding does not help, but zstd
# compresses the words repeated across rows. Small row groups limit reader memory usage.
LONG_TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder on storage shared by all executors.

    It is deleted at the end of the enclosing ``scratch_scope``, or on application exit if there is no scope.
    """
    folder = f"{_shared_root(spark)}/fleetposture-{label}-{uuid.uuid4().hex}"
    fs, path = _open(spark, folder)
    fs.mkdirs(path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        fs.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in a long-running job."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, path = _open(spark, folder)
            fs.delete(path, True)


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    under: str | None = None,
    **parquet_options: str,
) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, enables column pruning and gives
    the planner accurate size statistics, so it is broadcast only when it really is small. To keep it beyond the
    current scope, pass a previously created scratch folder as ``under``.
    """
    spark = rows.sparkSession
    path = (
        f"{under}/{label}-{uuid.uuid4().hex}"
        if under
        else f"{create_scratch_folder(spark, label)}/rows"
    )
    rows.write.save(path, "parquet", partitionBy=partition_by, **parquet_options)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``compute`` like ``materialize``, then delete its scratch tables and shuffle files.

    Peak disk usage for a chain of these steps is that of the largest step rather than the sum of all steps.
    """
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(spark), unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but also preserve partitioning and row order for the rare callers that need them."""
    sc = rows.sparkSession.sparkContext
    root = _shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _open(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _open(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. They are fetched as one string to avoid a Py4J call per path."""
    fs, path = _open(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(path)
    )
    if not paths:
        return []
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _open(spark, folder)
    return fs.getContentSummary(path).getLength()


def get_input_file_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each input file of ``rows``."""
    resolved_paths = (
        _open(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )
    return [fs.getFileStatus(path).getLen() for fs, path in resolved_paths]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small new file atomically, so that readers never see partial content."""
    draft = f"{location}.{uuid.uuid4().hex}"
    fs, path = _open(spark, draft)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, draft, location)


@contextmanager
def drafting(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging folder path next to ``location``, and rename it to ``location`` when the block succeeds.

    The staging folder is deleted if the block fails. One left by a killed application does not affect later runs.
    """
    draft = f"{location.rstrip('/')}.attempt-{uuid.uuid4().hex}"
    try:
        yield draft
    except BaseException:
        fs, path = _open(spark, draft)
        fs.delete(path, True)
        raise
    publish(spark, draft, location)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Rename the staged file or folder ``draft`` to its final ``location``."""
    fs, path = _open(spark, location)
    fs.mkdirs(fs.makeQualified(path).getParent())
    if fs.exists(path) or not fs.rename(_open(spark, draft)[1], path):
        raise FleetPostureError(f"Could not publish {location}")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise FleetPostureError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetposture-"))
    return sc.getCheckpointDir()


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
