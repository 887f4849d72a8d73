"""Select valid rows from the inventory logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetposture.functions.text import first_non_empty
from fleetposture.operators.input_order import first_occurrences
from fleetposture.sources.warehouse import Source, Warehouse


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Keep rows that have both a device id and a scan timestamp."""
    return reports.filter("resource_id IS NOT NULL AND scanned_at IS NOT NULL")


def get_installations(software: DataFrame) -> DataFrame:
    """Return software rows that have a device id and a product name, adding ``name`` and ``version`` columns."""
    product_columns = {
        "name": col("product_name_0"),
        "version": first_non_empty("product_version_0", default="Unknown"),
    }
    valid_df = software.filter(
        "resource_id IS NOT NULL AND product_name_0 IS NOT NULL AND product_name_0 <> ''"
    )
    return valid_df.withColumns(product_columns)


def read_fleet_installations(spark: SparkSession, source: Source) -> DataFrame:
    return get_installations(Warehouse.of(spark, source).table("installed_software"))


def deduplicate_apps(software: DataFrame) -> DataFrame:
    """Deduplicate by device, product and version across all scans, keeping the first occurrence's ``row_seq``."""
    return first_occurrences(
        get_installations(software), "resource_id", "name", "version"
    )
