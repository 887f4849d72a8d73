"""Preview source tables after each cleaning step to inspect its effect on a new source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from fleetposture.sources.cleaning import drop_loader_columns, replace_null_tokens
from fleetposture.sources.csv_files import parse_chunk_rows, get_files_by_kind
from fleetposture.sources.warehouse import Source, Warehouse


def without_loader_columns(
    spark: SparkSession, source: Source, table: str = "directory_users"
) -> DataFrame:
    """Return the raw table without the loader's metadata columns."""
    return drop_loader_columns(Warehouse.of(spark, source).raw(table))


def without_null_tokens(
    spark: SparkSession, source: Source, table: str = "directory_users"
) -> DataFrame:
    """Return the raw table with null tokens replaced by nulls."""
    return replace_null_tokens(Warehouse.of(spark, source).raw(table))


def table_scan(
    spark: SparkSession, source: Source, table: str = "installed_software", **selection
) -> DataFrame:
    """Return the cleaned table that the jobs read. ``selection`` accepts ``where`` and ``limit``."""
    return Warehouse.of(spark, source).scan(table, **selection)


def chunk_id_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count the records, parseable device ids and distinct device ids in each non-empty export chunk."""
    ids_df = parse_chunk_rows(
        get_files_by_kind(Warehouse.of(spark, source), "software_chunk"), columns=()
    )
    return ids_df.groupBy("file_seq").agg(
        count("*").alias("records"),
        count("resource_id").alias("readable_ids"),
        count_distinct("resource_id").alias("devices"),
    )
