"""Detect device ids that belong to the same physical machine or to clones of the same disk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    translate,
    when,
)

from fleetposture.functions.identity import get_mac_address, valid_serial
from fleetposture.functions.text import normalize_text
from fleetposture.operators.components import connected_components
from fleetposture.operators.joins import semi_join, lookup_join
from fleetposture.operators.similar_sets import set_fingerprints, find_similar_sets
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.scans import read_fleet_installations
from fleetposture.storage import materialize

# Smaller inventories are excluded because they can match by chance.
MIN_INVENTORY_ENTRIES = 10


def hardware_identifiers(warehouse: Warehouse) -> DataFrame:
    """Return the distinct serials, directory ids and MAC addresses of each known device id, prefixed by type."""

    def add_type_prefix(id_type: str, value: Column) -> Column:
        return when(value != "", concat(lit(f"{id_type}:"), value))

    devices = warehouse.table("devices")
    device_identifiers = array(
        add_type_prefix("serial", normalize_text(valid_serial("serial_number"))),
        add_type_prefix(
            "directory", nullif(normalize_text("aad_device_id"), lit("none"))
        ),
    )
    mac = add_type_prefix(
        "mac", translate(normalize_text(get_mac_address()), "-", ":")
    ).alias("identifier")
    adapters = semi_join(
        warehouse.table("network_adapter").select("resource_id", mac),
        devices,
        "resource_id",
    )
    identifiers = devices.select(
        "resource_id", explode(device_identifiers).alias("identifier")
    ).unionByName(adapters)
    return identifiers.filter(
        "resource_id IS NOT NULL AND identifier IS NOT NULL"
    ).distinct()


def device_identity_clusters(
    spark: SparkSession, source: Source, generic_above: int = 20
) -> DataFrame:
    """Assign each device id to a cluster of ids linked, directly or transitively, by shared hardware identifiers.

    Identifiers on more than ``generic_above`` ids are ignored: they identify an image or tunnel adapter, not a machine.
    """
    warehouse = Warehouse.of(spark, source)
    identifiers = hardware_identifiers(warehouse)
    shared = (
        identifiers.groupBy("identifier")
        .agg(count("*").alias("holders"), F.min("resource_id").alias("first_holder"))
        .filter(col("holders").between(2, generic_above))
    )
    non_roots = connected_components(
        lookup_join(identifiers, shared, "identifier", "inner"),
        "resource_id",
        "first_holder",
    )
    non_roots = non_roots.toDF("resource_id", "cluster_id")

    cluster_sizes = non_roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = lookup_join(
        non_roots, cluster_sizes, "cluster_id", "inner"
    ).unionByName(cluster_sizes.withColumn("resource_id", col("cluster_id")))
    device_ids = warehouse.table("devices").select("resource_id").dropna().distinct()
    return device_ids.join(clustered, "resource_id", "left").selectExpr(
        "resource_id",
        "coalesce(cluster_id, resource_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def similar_device_inventories(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Find device pairs that share at least ``threshold`` of their products and versions, a sign of cloned disks."""
    pairs = find_similar_sets(
        _inventory_tokens(spark, source), threshold, min_size=MIN_INVENTORY_ENTRIES
    )
    return pairs.withColumnRenamed("shared", "shared_entries")


def cloned_inventory_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group devices with identical inventories. Unlike pairwise output, the result is linear in group size."""
    devices = set_fingerprints(_inventory_tokens(spark, source))
    devices = materialize(
        devices.filter(col("size") >= MIN_INVENTORY_ENTRIES), "inventories"
    )
    groups = devices.groupBy("fingerprint").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    clones = lookup_join(
        devices, groups.filter("group_size > 1"), "fingerprint", "inner"
    )
    return clones.selectExpr(
        "id AS resource_id", "group_id", "group_size", "size AS entries"
    )


def _inventory_tokens(spark: SparkSession, source: Source) -> DataFrame:
    return read_fleet_installations(spark, source).selectExpr(
        "resource_id AS id", "xxhash64(name, version) AS token"
    )
