"""Reports showing how each rule evaluates the values found in the source data.

A new source can introduce new spellings. These reports list a rule's distinct inputs with their results and row
counts, so that the rule can be reviewed manually before a sync relies on it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from fleetposture.functions import identity, readings, text
from fleetposture.operators.frames import named, union_with_label
from fleetposture.plans.scope import all_devices
from fleetposture.sources import Source, Warehouse

FLAG_COLUMNS = {
    "devices": ("disable_windows_update_access", "do_not_connect_to_wu_locations"),
    "screensaver": ("isenabled", "issecure"),
}
NUMBER_COLUMNS = {
    "bitlocker": ("encryptionpercentage",),
    "screensaver": ("waitinterval",),
}
STATE_COLUMNS = {
    "antivirus_product": ("product_state0",),
    "firewall_product": ("product_state0",),
}

# Fields that can come from either of two columns, as (table, preferred column, fallback column).
FALLBACK_COLUMNS = {
    "email": ("directory_users", "user_princiipal_name0", "user_principal_name0"),
    "device_name": ("devices", "netbios_name0", "name0"),
    "platform_version": ("devices", "build01", "buildext"),
    "mac_address": ("network_adapter", "macaddress0", "macaddress"),
}


def flag_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct value in the flag columns and whether it parses as true."""
    return _count_values_across_tables(spark, source, FLAG_COLUMNS).withColumn(
        "is_true", text.is_true("value")
    )


def number_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct value in the numeric string columns and the integer it parses to, if any."""
    return _count_values_across_tables(spark, source, NUMBER_COLUMNS).withColumn(
        "number", text.whole_number("value")
    )


def product_state_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List each state code of the registered security products and whether it means enabled, disabled or unknown."""
    return _count_values_across_tables(spark, source, STATE_COLUMNS).withColumn(
        "enabled", readings.product_enabled(col("value"))
    )


def system_platforms(spark: SparkSession, source: Source) -> DataFrame:
    """List each operating system name and the platform it maps to."""
    os_counts = _count_column_values(
        spark, source, "devices", "operating_system_name_and0"
    )
    return os_counts.withColumn(
        "platform_name", identity.platform_name("operating_system_name_and0")
    )


def serial_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """List each serial number and whether it is valid. A valid serial on many rows indicates a new placeholder."""
    serial_counts = _count_column_values(spark, source, "devices", "serial_number")
    return serial_counts.withColumn(
        "is_real", identity.valid_serial("serial_number").isNotNull()
    )


def signature_matches(spark: SparkSession, source: Source) -> DataFrame:
    """List each product name and whether it matches an antivirus or password manager signature."""
    policy = Warehouse.of(spark, source).policy
    return _count_column_values(
        spark, source, "installed_software", "product_name_0"
    ).withColumns(
        {
            "is_antivirus": text.contains_word(
                "product_name_0", policy.antivirus_signatures
            ),
            "is_password_manager": text.contains_word(
                "product_name_0", policy.password_manager_signatures
            ),
        }
    )


def fallback_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows by the column that supplies each field with a fallback. ``column_name`` is null if both are empty."""
    warehouse = Warehouse.of(spark, source)
    usage_by_field = {
        field_name: warehouse.table(table).select(
            coalesce(
                *(when(text.non_empty(name).isNotNull(), name) for name in columns)
            ).alias("column_name")
        )
        for field_name, (table, *columns) in FALLBACK_COLUMNS.items()
    }
    return _count_by(
        union_with_label(usage_by_field, "value_name", "column_name"),
        "value_name",
        "column_name",
    )


def personnel_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List each directory account with the personnel id its devices would be reported under, or null."""
    users = Warehouse.of(spark, source).table("directory_users")
    return users.select(
        col("row_seq").alias("user_seq"), identity.personnel_id().alias("personnel_id")
    )


def external_id_origins(spark: SparkSession, source: Source) -> DataFrame:
    """List each device row's external id and its source column. Only a serial number is stable across rebuilds."""
    origin = (
        when(isnotnull("serial_number"), "serial_number")
        .when(col("device__aad_device_id") != "", "aad_device_id")
        .when(isnotnull("resource_id"), "resource_id")
    )
    return _devices_with_descriptors(spark, source).select(
        "device_seq", "external_id", origin.alias("origin")
    )


def device_descriptors(spark: SparkSession, source: Source) -> DataFrame:
    """List the name, model and OS version that would be reported for each device row."""
    return _devices_with_descriptors(spark, source).select(
        "device_seq", "alias", "model", "platform_version"
    )


def _devices_with_descriptors(spark: SparkSession, source: Source) -> DataFrame:
    return all_devices(Warehouse.of(spark, source)).select(
        "*", *named(identity.get_device_identity(identity.DEVICE))
    )


def _count_values_across_tables(
    spark: SparkSession, source: Source, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    tables = Warehouse.of(spark, source).tables(columns)
    unpivoted = {
        name: table.unpivot([], list(columns[name]), "column_name", "value")
        for name, table in tables.items()
    }
    return _count_by(
        union_with_label(unpivoted, "table_name", "column_name", "value"),
        "table_name",
        "column_name",
        "value",
    )


def _count_column_values(
    spark: SparkSession, source: Source, table: str, column: str
) -> DataFrame:
    return _count_by(Warehouse.of(spark, source).table(table), column)


def _count_by(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("row_count"))
