"""Market basket analysis of products that are frequently installed together."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    xxhash64,
)

from fleetposture.functions.text import string_array_literal
from fleetposture.operators.itemsets import frequent_itemsets
from fleetposture.sources import Source
from fleetposture.sources.scans import read_fleet_installations
from fleetposture.storage import checkpoint, materialize

_DEVICES_PER_TASK = 200_000
_MIN_TASKS = 8


@dataclass(frozen=True)
class Baskets:
    """One basket per device. Its sorted ``items`` index ``common``, the products on at least ``min_devices`` devices.

    The number of common products is at most ``1 / min_share`` times the average product count per device. This bounds
    both the list, which is collected and broadcast, and each basket, regardless of fleet or device inventory size.
    """

    rows: DataFrame
    common: list[str]
    devices: int
    min_devices: int

    @classmethod
    def of(
        cls, installs: DataFrame, min_share: Fraction, min_count: int = 1
    ) -> "Baskets":
        device_products = installs.select("resource_id", "name")
        num_devices = device_products.select("resource_id").distinct().count()
        min_devices = max(min_count, math.ceil(num_devices * min_share))
        device_counts = device_products.distinct().groupBy("name").count()
        common_products = sorted(
            row.name
            for row in device_counts.filter(col("count") >= min_devices).collect()
        )

        item_lookup = installs.sparkSession.tvf.posexplode(
            string_array_literal(common_products)
        ).toDF("item", "name")
        items = sort_array(collect_set("item")).alias("items")
        baskets = (
            device_products.join(broadcast(item_lookup), "name", "left")
            .groupBy("resource_id")
            .agg(items)
        )
        return cls(baskets, common_products, num_devices, min_devices)


def frequent_software_bundles(
    spark: SparkSession,
    source: Source,
    min_share: Fraction = Fraction(5, 100),
    min_devices: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more products, as candidates for a standard image."""
    baskets = Baskets.of(
        read_fleet_installations(spark, source), min_share, min_devices
    )
    bundles = frequent_itemsets(
        materialize(baskets.rows, "baskets"), len(baskets.common), baskets.min_devices
    )
    return bundles.select(
        transform(
            "items", lambda item: get(string_array_literal(baskets.common), item)
        ).alias("products"),
        size("items").alias("product_count"),
        col("count").alias("device_count"),
        (col("count") / baskets.devices).alias("support"),
    )


def software_profile_clusters(
    spark: SparkSession,
    source: Source,
    profiles: int = 8,
    min_share: Fraction = Fraction(2, 100),
    seed: int = 0,
) -> DataFrame:
    """Assign each device a software ``profile`` using k-means over the common products.

    ``distance`` is the squared Euclidean distance to the centroid of the devices in that profile.
    """
    baskets = Baskets.of(read_fleet_installations(spark, source), min_share)
    assignments = materialize(_assign_profiles(baskets, profiles, seed), "profiles")

    cluster_sizes = assignments.groupBy("profile").agg(count("*").alias("devices"))
    item_counts = (
        assignments.select("profile", explode("items").alias("item"))
        .groupBy("profile", "item")
        .count()
    )
    centroids = (
        item_counts.join(cluster_sizes, "profile")
        .groupBy("profile")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(item, count / devices)))) AS mean"
            )
        )
    )
    # For a binary vector x, |x - m|^2 is |m|^2 plus 1 - 2m[i] for each x[i] = 1. A centroid with no items is zero.
    centroids = centroids.withColumn(
        "norm",
        expr("aggregate(map_values(mean), 0D, (sum, share) -> sum + share * share)"),
    )
    distance = expr(
        "aggregate(items, coalesce(norm, 0D), (sum, item) -> sum + 1 - 2 * mean[item])"
    )
    return assignments.join(broadcast(centroids), "profile", "left").select(
        "resource_id", "profile", greatest(distance, lit(0.0)).alias("distance")
    )


def _assign_profiles(baskets: Baskets, profiles: int, seed: int) -> DataFrame:
    if not baskets.common or profiles == 1:
        return baskets.rows.withColumn("profile", lit(0))
    # K-means initialization samples each partition in row order, so partitioning and order must depend only on the data.
    num_partitions = max(_MIN_TASKS, math.ceil(baskets.devices / _DEVICES_PER_TASK))
    partitioned = baskets.rows.repartition(
        num_partitions, xxhash64("resource_id")
    ).sortWithinPartitions("resource_id")
    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, range(len(baskets.common)))), "terms", "features"
    )
    terms = partitioned.withColumn("terms", col("items").cast("array<string>"))
    vectors = checkpoint(encoder.transform(terms).drop("terms"))
    model = KMeans(
        k=profiles, seed=seed, maxIter=50, tol=0.01, predictionCol="profile"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
