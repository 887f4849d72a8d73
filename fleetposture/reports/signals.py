"""Per-device reports covering every discovered device, regardless of its user or sync scope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, coalesce, expr, row_number, size

from fleetposture.functions.identity import DEVICE, get_device_identity, get_mac_address
from fleetposture.functions.signals import SIGNALS
from fleetposture.operators.frames import named, union_by_name
from fleetposture.operators.hot_keys import find_hot_keys, transform_with_hot_keys
from fleetposture.operators.input_order import entries, last_value
from fleetposture.operators.sequences import with_position
from fleetposture.plans.deciding_rows import attach_deciding_rows
from fleetposture.plans.evidence import attach_evidence, devices_with_evidence
from fleetposture.plans.scope import all_devices
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.layout import INVENTORY_TABLES
from fleetposture.sources.scans import deduplicate_apps

_SEQ_COLUMNS = {
    "windows_update": "update_seq",
    "bitlocker": "bitlocker_seq",
    "screensaver": "screensaver_seq",
    "network_adapter": "adapter_seq",
}

# Apps of a hot key are numbered in blocks of this many source rows to limit how much a single task sorts.
_ROWS_PER_SPAN = 250_000


def device_signal(spark: SparkSession, source: Source, control: str) -> DataFrame:
    """Return the signal fields of ``control`` for every device row."""
    devices = devices_with_evidence(Warehouse.of(spark, source), control)
    return devices.select("device_seq", "resource_id", *named(SIGNALS[control]()))


def antivirus_signal(
    spark: SparkSession, source: Source, signatures: Sequence[str] | None = None
) -> DataFrame:
    """Report whether antivirus is present, based on installed software, the sensor and registered products."""
    warehouse = Warehouse.of(spark, source).with_policy(antivirus_signatures=signatures)
    return device_signal(spark, warehouse, "antivirus")


def password_manager_signal(
    spark: SparkSession, source: Source, signatures: Sequence[str] | None = None
) -> DataFrame:
    """Report which password manager is installed, if any."""
    warehouse = Warehouse.of(spark, source).with_policy(
        password_manager_signatures=signatures
    )
    return device_signal(spark, warehouse, "password_manager")


def auto_update_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether updates install automatically, taking blocking policies into account."""
    return device_signal(spark, source, "auto_update")


def encryption_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the disk is fully encrypted and protected."""
    return device_signal(spark, source, "encryption")


def screen_lock_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the screen locks with a password, and the lock timeout."""
    return device_signal(spark, source, "screen_lock")


def firewall_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the firewall service is running."""
    return device_signal(spark, source, "firewall")


def windows_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return all services each device has ever reported, in input order, using the compliance record schema."""
    warehouse = Warehouse.of(spark, source)
    devices = attach_deciding_rows(
        all_devices(warehouse), ["device_seq"], warehouse.inventory(["device_services"])
    )
    services = devices.select(
        "device_seq", "resource_id", coalesce("services", array()).alias("services")
    )
    return services.withColumn("service_count", size("services").cast("bigint"))


def device_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the real serial number, delivery key, name, platform and MAC address for each device row."""
    warehouse = Warehouse.of(spark, source)
    devices = attach_evidence(
        all_devices(warehouse), warehouse.inventory(["network_adapter"])
    )
    mac_address = get_mac_address("network_adapter.").alias("mac_address")
    return devices.select(
        "device_seq", "resource_id", *named(get_device_identity(DEVICE)), mac_address
    )


def app_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct applications and versions per ``resource_id``, numbered in first-seen order."""
    software = Warehouse.of(spark, source).table("installed_software")
    position = (
        row_number()
        .over(Window.partitionBy("resource_id").orderBy("row_seq"))
        .cast("bigint")
    )
    block_id = expr(f"row_seq DIV {_ROWS_PER_SPAN}")
    numbered_apps = transform_with_hot_keys(
        deduplicate_apps(software),
        find_hot_keys(software, ["resource_id"]),
        ordinary=lambda apps: apps.withColumn("position", position),
        split=lambda apps: with_position(
            apps, ["resource_id"], ["row_seq"], block_id
        ).drop("group_size"),
    )
    return numbered_apps.selectExpr(
        "resource_id", "position", "name", "version", "name AS description"
    )


def latest_device_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the latest row per ``resource_id`` from the four settings logs, without forward-filling nulls."""
    tables = Warehouse.of(spark, source).tables(_SEQ_COLUMNS)
    value_columns = {
        table.label: ", ".join(table.readings) for table in INVENTORY_TABLES
    }
    settings = union_by_name(
        entries(
            tables[label],
            "resource_id",
            f"struct(row_seq AS {seq_column}, {value_columns[label]})",
            label,
        )
        for label, seq_column in _SEQ_COLUMNS.items()
    )
    latest = (
        settings.filter("resource_id IS NOT NULL")
        .groupBy("resource_id")
        .agg(*map(last_value, tables))
    )
    return latest.select("resource_id", *(f"{label}.*" for label in tables))
