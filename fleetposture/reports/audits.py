"""Audit reports that cross-check the signals against other evidence."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
    xxhash64,
)

from fleetposture.functions import signals
from fleetposture.functions.identity import platform_name
from fleetposture.functions.readings import (
    drive_name,
    is_encrypted,
    is_firewall_service,
    is_running,
    product_enabled,
)
from fleetposture.functions.text import contains_word, or_empty
from fleetposture.operators.joins import lookup_join
from fleetposture.operators.sequences import with_position
from fleetposture.plans.evidence import attach_evidence, devices_with_evidence
from fleetposture.plans.scope import all_devices
from fleetposture.policy import SYSTEM_DRIVE
from fleetposture.sources import Source, Warehouse
from fleetposture.sources.scans import filter_dated_reports, get_installations
from fleetposture.storage import materialize

# Each stratum is split into 2**12 blocks by the leading bits of the sampling hash.
_SAMPLING_BLOCK_BITS = 12


def product_verdicts(registrations: DataFrame) -> DataFrame:
    """Count each device's distinct ``products`` and aggregate their last reported states into one verdict.

    ``product_verdict`` is ``ENABLED`` if any is enabled, ``DISABLED`` if all are disabled, and ``UNKNOWN`` otherwise.
    """
    products = registrations.groupBy("resource_id", or_empty("display_name0")).agg(
        max_by(product_enabled(col("product_state0")), "row_seq").alias("enabled")
    )
    verdict = (
        when(bool_or("enabled"), "ENABLED")
        .when(count("enabled") == count("*"), "DISABLED")
        .otherwise("UNKNOWN")
    )
    return products.groupBy("resource_id").agg(
        count("*").alias("products"), verdict.alias("product_verdict")
    )


def antivirus_evidence_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices that pass the antivirus check with all registered products disabled, flagging other evidence."""
    warehouse = Warehouse.of(spark, source)
    disabled = product_verdicts(warehouse.table("antivirus_product")).filter(
        "product_verdict = 'DISABLED'"
    )
    installed = (
        get_installations(warehouse.table("installed_software"))
        .filter(contains_word("name", warehouse.policy.antivirus_signatures))
        .select("resource_id")
        .distinct()
        .withColumn("installed", lit(True))
    )
    flagged_devices = disabled.join(installed, "resource_id", "left")
    return lookup_join(
        all_devices(warehouse), flagged_devices, "resource_id", "inner"
    ).select(
        "device_seq",
        "resource_id",
        "products",
        isnotnull("installed").alias("by_software"),
        signals.has_sensor().alias("by_sensor"),
    )


def removed_security_software(spark: SparkSession, source: Source) -> DataFrame:
    """Return security products missing from an id's latest scan that still make it pass because of an earlier scan.

    ``replaced`` indicates whether the latest scan has another product for the same control.
    """
    warehouse = Warehouse.of(spark, source)
    policy = warehouse.policy
    # Group all other products under a null name, so they still count towards the device's latest scan time.
    name = when(contains_word("name", policy.signatures), col("name")).alias(
        "product_name"
    )
    controls = (
        when(contains_word("product_name", words), c)
        for c, words in policy.signatures_by_control.items()
    )
    in_latest_scan = col("last_seen") == col("latest_scan")
    return (
        filter_dated_reports(get_installations(warehouse.table("installed_software")))
        .groupBy("resource_id", name)
        .agg(F.max("scanned_at").alias("last_seen"))
        .withColumn(
            "latest_scan", F.max("last_seen").over(Window.partitionBy("resource_id"))
        )
        .withColumn("control", explode(array_compact(array(*controls))))
        .withColumn(
            "replaced",
            bool_or(in_latest_scan).over(Window.partitionBy("resource_id", "control")),
        )
        .filter(~in_latest_scan)
        .select(
            "resource_id",
            "control",
            "product_name",
            "last_seen",
            "latest_scan",
            "replaced",
        )
    )


def encryption_evidence_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return ids with both encrypted and unencrypted drives, whose signal depends on which drive was reported last."""
    drives = (
        Warehouse.of(spark, source)
        .table("bitlocker")
        .filter("resource_id IS NOT NULL")
        .groupBy("resource_id", drive_name("driveletter").alias("drive"))
        .agg(
            F.max("row_seq").alias("row_seq"),
            max_by(
                is_encrypted("protectionstatus", "encryptionpercentage"), "row_seq"
            ).alias("encrypted"),
        )
    )
    devices = drives.groupBy("resource_id").agg(
        max_by("encrypted", "row_seq").alias("enabled"),
        max_by("drive", "row_seq").alias("judged_drive"),
        bool_and(when(col("drive") == SYSTEM_DRIVE, col("encrypted"))).alias(
            "system_drive_encrypted"
        ),
        count_if("encrypted").alias("encrypted_drives"),
        count_if(~col("encrypted")).alias("unencrypted_drives"),
    )
    return devices.filter("encrypted_drives > 0 AND unencrypted_drives > 0")


def outdated_firewall_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Return ids whose firewall service started or stopped after its first report, the only one the signal uses."""
    services = Warehouse.of(spark, source).table("device_services")
    status = or_empty("status")
    return (
        services.filter(isnotnull("resource_id") & is_firewall_service("name"))
        .groupBy("resource_id")
        .agg(
            min_by(status, "row_seq").alias("first_status"),
            max_by(status, "row_seq").alias("last_status"),
        )
        .withColumn("running_now", is_running("last_status"))
        .filter(col("running_now") != is_running("first_status"))
    )


def firewall_evidence_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count device rows by the service-based firewall signal and the verdict on their registered firewall products."""
    warehouse = Warehouse.of(spark, source)
    devices = warehouse.table("devices").groupBy("resource_id").count()
    device_verdicts = devices.join(
        product_verdicts(warehouse.table("firewall_product")), "resource_id", "left"
    )
    combinations = (
        attach_evidence(device_verdicts, warehouse.tables(["device_services"]))
        .groupBy(
            signals.firewall()["enabled"].alias("service_enabled"),
            coalesce("product_verdict", lit("NONE")).alias("product_verdict"),
        )
        .agg(F.sum("count").alias("device_rows"))
    )
    return combinations.withColumn(
        "share", col("device_rows") / F.sum("device_rows").over(Window.partitionBy())
    )


def audit_sample(
    spark: SparkSession, source: Source, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` devices, stratified by platform and encryption result, with at least one per stratum.

    Each device's row number is hashed with ``seed`` and the lowest hashes are selected, so the sample is
    reproducible regardless of storage order. ``weight`` is the number of devices each sampled device represents.
    """
    devices = devices_with_evidence(Warehouse.of(spark, source), "encryption").select(
        "device_seq",
        "resource_id",
        platform_name("device__operating_system_name_and0").alias("platform_name"),
        signals.encryption()["enabled"].alias("encryption_enabled"),
    )

    def get_sample_size(stratum_size: Column) -> Column:
        return ceil(stratum_size / one_in)

    sampled = with_position(
        materialize(devices, "strata").withColumn(
            "lot", xxhash64("device_seq", lit(seed))
        ),
        keys=["platform_name", "encryption_enabled"],
        order=["lot", "device_seq"],
        block=shiftright("lot", 64 - _SAMPLING_BLOCK_BITS),
        keep=lambda first, last, size: first <= get_sample_size(size),
    )
    size = col("group_size")
    return sampled.select(
        *devices.columns,
        size.alias("stratum_size"),
        (size / get_sample_size(size)).alias("weight")
    )
