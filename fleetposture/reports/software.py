"""Fleet-wide software reports. Product names and versions are matched exactly unless a report says otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    ln,
    lower,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetposture.functions.product_names import family_key
from fleetposture.functions.readings import version_number, format_version
from fleetposture.functions.text import (
    contains_any,
    contains_word,
    string_array_literal,
)
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.operators.joins import lookup_join
from fleetposture.operators.sequences import with_position
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.scans import read_fleet_installations
from fleetposture.storage import materialize


def software_prevalence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's device count, version count, most common version and fleet share."""
    installs = read_fleet_installations(spark, source)
    product_keys = ("resource_id", "name")
    version_keys = ("resource_id", "name", "version")
    # Grouping sets count devices per version and per product (the rows with a null version) in one shuffle.
    counts = (
        installs.groupingSets([version_keys, product_keys], *version_keys)
        .agg({})
        .groupBy("name", "version")
        .count()
    )
    sort_key = when(isnotnull("version"), struct(-col("count"), "version"))
    return (
        counts.groupBy(col("name").alias("product_name"))
        .agg(
            F.max("count").alias("device_count"),
            count("version").alias("version_count"),
            min_by("version", sort_key).alias("top_version"),
            min_by("count", sort_key).alias("top_version_devices"),
        )
        .withColumn("fleet_share", col("device_count") / _fleet_size(installs))
    )


def outdated_software(spark: SparkSession, source: Source) -> DataFrame:
    """Return installations whose highest version is behind the fleet's newest. Only numeric versions are compared."""
    installs = read_fleet_installations(spark, source)
    releases = materialize(_rank_versions(installs), "releases")
    outdated = (
        lookup_join(
            installs,
            releases.select("name", "version", "versions_behind"),
            ["name", "version"],
            "inner",
        )
        .groupBy("resource_id", "name")
        .agg(F.min("versions_behind").alias("versions_behind"))
        .filter("versions_behind > 0")
    )
    return lookup_join(
        outdated,
        releases.drop("version").distinct(),
        ["name", "versions_behind"],
        "inner",
    ).selectExpr(
        "resource_id",
        "name AS product_name",
        "installed_version",
        "newest_version",
        "versions_behind",
    )


def _rank_versions(installs: DataFrame) -> DataFrame:
    """Parse each product's distinct version strings once and rank the numeric ones within the product."""
    versions = (
        installs.select("name", "version")
        .distinct()
        .withColumn("number", version_number("version"))
        .groupBy("name", "number")
        .agg(collect_list(when(isnotnull("number"), col("version"))).alias("spellings"))
    )
    versions = materialize(versions, "versions").dropna()
    latest_versions = versions.groupBy("name").agg(
        format_version(F.max("number")).alias("newest_version")
    )
    ranked = with_position(
        versions, ["name"], ["number"], block=F.slice("number", 1, 3)
    )
    return lookup_join(ranked, latest_versions, "name", "inner").select(
        "name",
        explode("spellings").alias("version"),
        format_version(col("number")).alias("installed_version"),
        "newest_version",
        (col("group_size") - col("position")).alias("versions_behind"),
    )


def software_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products that were added, removed or changed version between each device's two latest scans."""
    installs = read_fleet_installations(spark, source).filter("scanned_at IS NOT NULL")
    scans = installs.select("resource_id", "scanned_at").distinct()
    latest_scans = (
        top_n_per_key(scans, "resource_id", desc("scanned_at"), 2)
        .groupBy("resource_id")
        .agg(
            collect_list("scanned_at").alias("scans"),
            F.max("scanned_at").alias("changed_at"),
        )
        .filter("size(scans) = 2")
        .select("resource_id", explode("scans").alias("scanned_at"), "changed_at")
    )

    def collect_versions(in_scan: Column) -> Column:
        return sort_array(collect_set(when(in_scan, col("version"))))

    is_latest = col("scanned_at") == col("changed_at")
    change_type = when(size("old_versions") == 0, "added").when(
        size("new_versions") == 0, "removed"
    )
    return (
        lookup_join(installs, latest_scans, ["resource_id", "scanned_at"], "inner")
        .groupBy("resource_id", col("name").alias("product_name"), "changed_at")
        .agg(
            collect_versions(~is_latest).alias("old_versions"),
            collect_versions(is_latest).alias("new_versions"),
        )
        .filter("old_versions <> new_versions")
        .withColumn("change", change_type.otherwise("version_changed"))
        .select(
            "resource_id",
            "product_name",
            "change",
            "old_versions",
            "new_versions",
            "changed_at",
        )
    )


def signature_near_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Return product names that match a signature list by substring but not by whole word, for reviewing the lists."""
    policy = Warehouse.of(spark, source).policy
    signatures = policy.signatures_by_control
    installs = read_fleet_installations(spark, source)
    # Materialize so the filter runs once per distinct name instead of being pushed down to every row.
    names = materialize(installs.select("name").distinct(), "names")
    candidates = names.filter(contains_any("name", policy.signatures))
    products = (
        lookup_join(installs, candidates, "name", "left_semi")
        .groupBy(col("name").alias("product_name"))
        .agg(count_distinct("resource_id").alias("device_count"))
    )

    def find_near_misses(control: str) -> Column:
        no_word_match = ~contains_word("product_name", signatures[control])
        lower_name = lower("product_name")
        matches = F.filter(
            string_array_literal(signatures[control]),
            lambda sig: lower_name.contains(lower(sig)) & no_word_match,
        )
        return transform(
            matches,
            lambda sig: struct(
                sig.alias("signature"), lit(control).alias("signature_list")
            ),
        )

    return products.select(
        "product_name",
        inline(concat(*map(find_near_misses, signatures))),
        "device_count",
    )


def rare_software_scores(
    spark: SparkSession, source: Source, rare_up_to: int = 3
) -> DataFrame:
    """Score each device's software rarity as the mean of ``ln(fleet size / devices with the product)``."""
    installs = read_fleet_installations(spark, source)
    device_products = installs.select("resource_id", "name").distinct()
    device_counts = device_products.groupBy("name").agg(count("*").alias("reach"))
    product_scores = device_counts.withColumn(
        "surprise", ln(_fleet_size(installs) / col("reach"))
    )
    return (
        lookup_join(device_products, product_scores, "name", "inner")
        .groupBy("resource_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("reach") <= rare_up_to).alias("rare_count"),
            avg("surprise").alias("score"),
            min_by("name", struct("reach", "name")).alias("rarest_product"),
        )
    )


def software_name_families(spark: SparkSession, source: Source) -> DataFrame:
    """Map each product name to its family of name variants, for licence counts and signature maintenance.

    A family is named after its most widely installed variant. ``family_devices`` counts distinct devices across all
    variants in the family.
    """
    device_products = (
        read_fleet_installations(spark, source).select("resource_id", "name").distinct()
    )
    variants = device_products.groupBy("name").agg(count("*").alias("device_count"))
    variants = materialize(
        variants.withColumn("family_key", family_key("name")), "spellings"
    )
    device_counts = (
        lookup_join(device_products, variants, "name", "inner")
        .groupBy("family_key")
        .agg(count_distinct("resource_id").alias("family_devices"))
    )
    families = variants.groupBy("family_key").agg(
        min_by("name", struct(-col("device_count"), length("name"), "name")).alias(
            "family_name"
        ),
        count("*").alias("family_spellings"),
    )
    return lookup_join(
        variants, families.join(device_counts, "family_key"), "family_key", "inner"
    ).selectExpr(
        "name AS product_name",
        "family_key",
        "family_name",
        "family_spellings",
        "device_count",
        "family_devices",
    )


def _fleet_size(installs: DataFrame) -> Column:
    return installs.agg(count_distinct("resource_id")).scalar()
