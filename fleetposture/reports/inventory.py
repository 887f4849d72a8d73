"""Inventory reports by resource id, including ids that do not match a known device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_remove, col, posexplode, when

from fleetposture.functions import signals
from fleetposture.functions.identity import get_mac_address
from fleetposture.operators.input_order import last_row_per_key
from fleetposture.plans.evidence import device_evidence, devices_with_evidence
from fleetposture.plans.merging import merge_inventory
from fleetposture.policy import SENSOR_PRODUCT
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import materialize


def last_reports(
    spark: SparkSession, source: Source, label: str = "bitlocker"
) -> DataFrame:
    """Return the last row for each id in an inventory table, with all columns."""
    return last_row_per_key(Warehouse.of(spark, source).table(label), "resource_id")


def report_lists(
    spark: SparkSession, source: Source, label: str = "antivirus_product"
) -> DataFrame:
    """Collect each id's rows of an inventory table in input order, split into numbered parts as in the archive."""
    warehouse = Warehouse.of(spark, source)
    inventory = warehouse.table(label)
    ids = materialize(inventory.select("resource_id").dropna().distinct(), "ids")
    return merge_inventory(ids, ["resource_id"], {label: inventory}, warehouse.registry)


def mac_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the MAC address from each id's last network adapter row."""
    return last_reports(spark, source, "network_adapter").select(
        "resource_id", get_mac_address().alias("mac_address")
    )


def security_apps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the antivirus products and password managers of each id with installed software, in first-seen order."""
    warehouse = Warehouse.of(spark, source)
    evidence = device_evidence(
        warehouse.tables(["installed_software"]), warehouse.policy
    )
    return evidence.select("resource_id", "antivirus_software", "password_managers")


def registered_antivirus(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct product names of each id with a registered antivirus product, in first-seen order."""
    evidence = device_evidence(
        Warehouse.of(spark, source).tables(["antivirus_product"])
    )
    return evidence.select(
        "resource_id", array_remove("registered_antivirus", "").alias("names")
    )


def antivirus_name_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product name in a device's antivirus signal, with its position and first evidence source."""
    devices = devices_with_evidence(Warehouse.of(spark, source), "antivirus")
    evidence_type = (
        when(array_contains("antivirus_software", col("name")), "software")
        .when(signals.has_sensor() & (col("name") == SENSOR_PRODUCT), "sensor")
        .otherwise("registration")
    )
    names = devices.select(
        "*", posexplode(signals.antivirus()["apps"]).alias("place", "name")
    )
    return names.select(
        "device_seq",
        (col("place") + 1).alias("position"),
        "name",
        evidence_type.alias("source"),
    )
