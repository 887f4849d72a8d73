"""Read and write self-describing datasets.

A dataset is a folder of JSON Lines or Parquet files plus ``_schema.json``. The schema file preserves the exact nested
types for readers and is written last, so it also serves as a success marker. Output is staged and only then renamed
to its final path, so a job that fails mid-write can safely be rerun.
"""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from fleetposture import storage
from fleetposture.errors import OutputExists, SourceUnavailable

SCHEMA_FILE = "_schema.json"

# A compressed text file is read by a single task, so cap its size regardless of the dataset's size.
LINES_PER_PACKED_FILE = 20_000

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def utc_stamp() -> str:
    """Return the current UTC timestamp, formatted for output names."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S")


def write_dataset(
    df: DataFrame, path: str, file_format: str = "json", compression: str | None = None
) -> int:
    """Write ``df`` to a new folder and return the row count."""
    with storage.drafting(
        df.sparkSession, _require_new_path(df.sparkSession, path)
    ) as staging_path:
        return write_data_and_schema(
            df, staging_path, file_format, df.schema, compression=compression
        )


def write_json_lines(
    lines: DataFrame, path: str, schema: StructType, compression: str | None = None
) -> int:
    """Like ``write_dataset``, but for a single column of serialized JSON records matching ``schema``."""
    with storage.drafting(
        lines.sparkSession, _require_new_path(lines.sparkSession, path)
    ) as staging_path:
        return write_data_and_schema(
            lines, staging_path, "text", schema, compression=compression
        )


def write_data_and_schema(
    df: DataFrame,
    folder: str,
    file_format: str,
    schema: StructType,
    **options: str | None,
) -> int:
    """Write ``df`` and then ``schema`` to ``folder`` without staging, and return the row count."""
    write_options = {
        name: value for name, value in options.items() if value is not None
    }
    if file_format != "parquet" and write_options.get("compression", "none") != "none":
        write_options["maxRecordsPerFile"] = str(LINES_PER_PACKED_FILE)
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.save(
        folder,
        file_format,
        **(JSON_OPTIONS if file_format == "json" else {}),
        **write_options,
    )
    storage.write_text(df.sparkSession, f"{folder}/{SCHEMA_FILE}", schema.json())
    return observation.get["rows"]


def is_complete(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/{SCHEMA_FILE}")


def read_dataset(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read a dataset with its stored schema. Malformed JSON raises an error instead of producing a row of nulls."""
    return spark.read.load(
        path, file_format, dataset_schema(spark, path), mode="FAILFAST"
    )


def dataset_schema(spark: SparkSession, path: str) -> StructType:
    if not is_complete(spark, path):
        raise SourceUnavailable(f"{path} is not a finished output")
    return StructType.fromJson(
        json.loads(storage.read_text(spark, f"{path}/{SCHEMA_FILE}"))
    )


def _require_new_path(spark: SparkSession, path: str) -> str:
    if storage.exists(spark, path):
        raise OutputExists(f"{path} already exists")
    return path
