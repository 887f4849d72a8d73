"""Distinguish source read errors from job-level failures."""

from py4j.protocol import Py4JJavaError, Py4JNetworkError
from pyspark.errors import PythonException
from pyspark.sql import SparkSession

from fleetposture.errors import FleetPostureError
from fleetposture.storage import materialize, scratch_scope

# Spark error substrings that indicate a cancelled action or a cluster failure rather than a data problem.
JOB_FAILURE_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "SparkContext was shut down",
    "stopped SparkContext",
    "java.lang.InterruptedException",
    "ExecutorLostFailure",
    "FetchFailedException",
    "Python worker exited unexpectedly",
    "MemoryError",
    "No space left on device",
)


def is_source_error(error: Exception) -> bool:
    """Return whether ``error``, raised by an action that only reads one source, was caused by that source.

    A source may be a file, a view or a connector, so it can raise arbitrary errors. Job-level failure modes are few,
    so those are matched instead. They must never cause a table to be treated as missing.
    """
    if isinstance(error, FleetPostureError | Py4JNetworkError | MemoryError):
        return False
    message = f"{type(error).__name__}: {error}"
    return not any(marker in message for marker in JOB_FAILURE_MARKERS)


def check_spark_health(spark: SparkSession) -> None:
    """Shuffle, write and read back one synthetic row, and raise if that fails.

    Reading a source may involve scratch storage, whose errors can look identical to source errors. This health check
    distinguishes the two without relying on the error message.
    """
    try:
        with scratch_scope(spark):
            materialize(
                spark.range(1, numPartitions=1).repartition(2), "control"
            ).first()
    except Exception as error:
        raise FleetPostureError(
            f"The job fails even without its sources: {summarize_error(error)}"
        ) from error


def summarize_error(error: Exception) -> str:
    """Return a one-line summary of ``error`` without the stack trace."""
    message = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    lines = str(message).partition("\nJVM stacktrace:")[0].strip().splitlines() or [
        type(error).__name__
    ]
    return lines[-1] if isinstance(error, PythonException) else lines[0]
