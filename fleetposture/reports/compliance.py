"""Fleet compliance reports by department, by employee, by device and over time."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from fleetposture.functions.signals import SIGNALS
from fleetposture.functions.text import first_non_empty
from fleetposture.plans.evidence import attach_evidence, tables_for_controls
from fleetposture.plans.gates import filter_valid
from fleetposture.plans.register import EARLIER_SNAPSHOT
from fleetposture.plans.scope import all_devices
from fleetposture.plans.sync import SyncPlan
from fleetposture.policy import CONTROLS, MONITORED_CONTROLS
from fleetposture.sources import Source, Warehouse

# The column with remediation details for each failed control, where one exists.
_FAILURE_DETAILS = {
    "auto_update": "auto_update_explanation",
    "encryption": "encryption_drive",
    "screen_lock": "screen_lock_explanation",
    "firewall": "firewall_explanation",
}


def fleet_compliance_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up pass counts of the delivered records by department and platform, by department, and overall.

    An unknown flag counts as neither a pass nor a failure.
    """
    verdicts = SyncPlan.from_reply_log(spark, source).verdicts(
        MONITORED_CONTROLS, "user__department0", "platform_name"
    )
    counts = (
        filter_valid(verdicts)
        .withColumn(
            "department", first_non_empty("user__department0", default="Unknown")
        )
        .rollup("department", "platform_name")
        .agg(
            count("*").alias("records"),
            *(
                count_if(f"{control}_enabled").alias(f"{control}_pass")
                for control in MONITORED_CONTROLS
            ),
            count_if(_is_compliant()).alias("all_pass"),
            count_if(~_is_compliant()).alias("any_fail"),
        )
    )
    grain = (
        when(isnull("department"), "all")
        .when(isnull("platform_name"), "department")
        .otherwise("platform")
    )
    return counts.select(
        grain.alias("grain"), "*", (col("all_pass") / col("records")).alias("pass_rate")
    )


def employee_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Return one compliance verdict per current employee, aggregated over all their accounts and devices.

    ``incomplete`` means that nothing fails, but a record was rejected or a control is unknown.
    """
    plan = SyncPlan.from_reply_log(spark, source)
    account_counts = plan.active_users.groupBy("email").agg(
        count("*").alias("accounts")
    )
    is_valid = isnull("rejection_reason")
    record_counts = (
        plan.verdicts(MONITORED_CONTROLS, "email")
        .groupBy("email")
        .agg(
            count_if(is_valid).alias("valid_records"),
            count_if(~is_valid).alias("rejected_records"),
            count_if(is_valid & ~_is_compliant()).alias("failing_records"),
            bool_or(~is_valid | _is_compliant().isNull()).alias("has_gaps"),
        )
    )
    verdict = (
        when(isnull("has_gaps"), "no_device")
        .when(col("failing_records") > 0, "failing")
        .when(col("has_gaps"), "incomplete")
        .otherwise("passing")
    )
    return (
        account_counts.join(record_counts, "email", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
        .drop("has_gaps")
    )


def remediation_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return a work item for each failed control of each delivered device, with its owner and failure details."""
    verdicts = SyncPlan.from_reply_log(spark, source).verdicts(
        CONTROLS, "alias", *_FAILURE_DETAILS.values()
    )

    def build_work_item(control: str) -> Column:
        detail = (
            col(_FAILURE_DETAILS[control])
            if control in _FAILURE_DETAILS
            else lit(None).cast("string")
        )
        return when(
            ~col(f"{control}_enabled"),
            struct(lit(control).alias("control"), detail.alias("detail")),
        )

    return (
        filter_valid(verdicts)
        .withColumn("items", array_compact(array(*map(build_work_item, CONTROLS))))
        .select(
            "external_id",
            "personnel_id",
            "alias",
            size("items").alias("failed_controls"),
            inline("items"),
        )
        .select(
            "external_id",
            "control",
            "personnel_id",
            "alias",
            "detail",
            "failed_controls",
        )
    )


def compliance_drift(
    spark: SparkSession, source: Source, since: datetime = EARLIER_SNAPSHOT
) -> DataFrame:
    """Return monitored controls changed by inventory loaded at or after ``since``, for devices known before then."""
    current = Warehouse.of(spark, source)
    baseline = current.as_of(since)
    devices = all_devices(baseline)
    flags = array(*(SIGNALS[control]()["enabled"] for control in MONITORED_CONTROLS))

    def get_flags(warehouse: Warehouse, output_column: str) -> DataFrame:
        evidence = attach_evidence(
            devices,
            warehouse.inventory(tables_for_controls(MONITORED_CONTROLS)),
            warehouse.policy,
        )
        return evidence.select("device_seq", "resource_id", flags.alias(output_column))

    joined = get_flags(baseline, "was_enabled").join(
        get_flags(current, "is_enabled").drop("resource_id"), "device_seq"
    )
    by_control = arrays_zip(
        lit(list(MONITORED_CONTROLS)).alias("control"), "was_enabled", "is_enabled"
    )
    change = (
        when(isnull("was_enabled"), "first_report")
        .when(col("is_enabled"), "fixed")
        .otherwise("regressed")
    )
    return (
        joined.select("device_seq", "resource_id", inline(by_control))
        .filter(~equal_null("was_enabled", "is_enabled"))
        .withColumn("change", change)
    )


def _is_compliant() -> Column:
    """Return true if all monitored controls pass, false if any fails, and null otherwise."""
    return reduce(and_, (col(f"{control}_enabled") for control in MONITORED_CONTROLS))
