"""Expose each stage of a full sync as a separate table, for tracing a user or device through the pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetposture.functions.identity import DEVICE, USER, get_device_identity, email
from fleetposture.functions.signals import SIGNALS
from fleetposture.operators.joins import semi_join
from fleetposture.plans import gates, matching, scope
from fleetposture.plans.merging import merge_inventory
from fleetposture.plans.payload import with_sandbox_accounts, with_features
from fleetposture.plans.sync import PILOT_USERS, SyncPlan
from fleetposture.sources import Source, Warehouse

_PAIR_COLUMNS = ("user_seq", "device_seq", "resource_id")
_DEVICE_COLUMNS = ("device_seq", "resource_id", "device_name", "user_name")


def limit_users(
    spark: SparkSession, source: Source, limit: int = PILOT_USERS
) -> DataFrame:
    """Return the accounts included in a pilot run, before the personnel check."""
    users_df = SyncPlan.from_reply_log(spark, source, limit=limit).read_once().users
    return users_df.select(
        "user_seq",
        col("user__user_name0").alias("user_name"),
        email(USER).alias("email"),
    )


def active_personnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the directory accounts of current employees and contractors."""
    users_df = SyncPlan.from_reply_log(spark, source).read_once().active_users
    return users_df.selectExpr(
        "user_seq", "user__user_name0 AS user_name", "email", "status"
    )


def eligible_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the personal workstations in service, regardless of user."""
    return (
        scope.all_devices(Warehouse.of(spark, source))
        .filter(scope.passes(*scope.ELIGIBILITY_RULES))
        .select(*_DEVICE_COLUMNS)
    )


def device_name_prefix(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices whose name starts with a configured prefix, with no other filters applied."""
    plan = SyncPlan.from_reply_log(spark, source)
    return plan.devices.filter(
        scope.has_name_prefix(plan.warehouse.policy.device_name_prefixes)
    ).select(*_DEVICE_COLUMNS)


def scope_by_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices last used by current personnel, before the eligibility and name prefix filters."""
    plan = SyncPlan.from_reply_log(spark, source).read_once()
    return scope.filter_by_last_user(plan.devices, plan.active_users).select(
        *_DEVICE_COLUMNS
    )


def scoped_devices(
    spark: SparkSession, source: Source, prefixes: Sequence[str] | None = None
) -> DataFrame:
    """Return the personal workstations of current personnel, filtered by the site's device name ``prefixes``."""
    warehouse = Warehouse.of(spark, source).with_policy(device_name_prefixes=prefixes)
    return (
        SyncPlan.from_reply_log(spark, warehouse)
        .read_once()
        .scoped_devices.select(*_DEVICE_COLUMNS)
    )


def scope_by_ids(
    spark: SparkSession, source: Source, label: str = "installed_software"
) -> DataFrame:
    """Return the cleaned rows of an inventory table for in-scope devices."""
    plan = SyncPlan.from_reply_log(spark, source).read_once()
    return semi_join(plan.warehouse.table(label), plan.scoped_devices, "resource_id")


def match_by_machine_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return user-device pairs matched by assigned machine name."""
    plan = SyncPlan.from_reply_log(spark, source)
    return matching.pair_by_machine_name(plan.active_users, plan.scoped_devices).select(
        *_PAIR_COLUMNS
    )


def match_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return user-device pairs matched by account, ignoring the precedence of machine name matches."""
    plan = SyncPlan.from_reply_log(spark, source)
    return matching.pair_by_account(plan.active_users, plan.scoped_devices).select(
        *_PAIR_COLUMNS
    )


def match_users_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Match current personnel to their devices by machine name, falling back to account."""
    return SyncPlan.from_reply_log(spark, source).pairs.select(
        *_PAIR_COLUMNS, "matched_by"
    )


def unmatched_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return in-scope devices with no matching user."""
    plan = SyncPlan.from_reply_log(spark, source)
    unmatched_df = matching.unpaired_devices(plan.scoped_devices, plan.pairs)
    return unmatched_df.selectExpr(
        *_DEVICE_COLUMNS, "device__user_domain0 AS user_domain"
    )


def attach_single_row(spark: SparkSession, source: Source) -> DataFrame:
    """Join each pair to its device's latest row from every settings table."""
    return _pairs_with_inventory(
        SyncPlan.from_reply_log(spark, source), many=False
    ).drop("part", "parts")


def attach_row_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Join each pair to all of its device's rows from the multi-row inventory tables, split into numbered parts."""
    return _pairs_with_inventory(SyncPlan.from_reply_log(spark, source), many=True)


def merged_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair's user, device and full inventory in the archive format, split into numbered parts."""
    return SyncPlan.from_reply_log(spark, source).archive()


def device_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair's identity, signals and lists as flat columns, before conversion to a payload record."""
    signal_columns = (
        f"{control}_{field}"
        for control, signal in SIGNALS.items()
        for field in signal()
    )
    identity_columns = ("personnel_id", *get_device_identity(DEVICE), "mac_address")
    plan = SyncPlan.from_reply_log(spark, source)
    features_df = plan.features(plan.stored_pairs)
    return features_df.selectExpr(
        *_PAIR_COLUMNS, *identity_columns, *signal_columns, "apps", "services"
    )


def override_passing(spark: SparkSession, source: Source) -> DataFrame:
    """Return records with only test mode enabled: real users and devices, with monitored controls forced to pass."""
    plan = SyncPlan.from_reply_log(spark, source, test_mode=True)
    return plan.records(plan.stored_pairs)


def override_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair's personnel ID before and after the sandbox rewrite. Unchanged IDs would reach real accounts."""
    plan = SyncPlan.from_reply_log(spark, source)
    original_df = with_features(plan.pairs, controls=()).withColumn(
        "real_id", col("personnel_id")
    )
    sandbox_df = with_sandbox_accounts(original_df, plan.warehouse.policy.email_domain)
    return sandbox_df.selectExpr(
        *plan.record_key, "real_id", "personnel_id AS sandbox_id"
    )


def gate_personnel_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs whose user has no usable email. They reach validation only when the personnel check is skipped."""
    return _pairs_rejected_for(gates.NO_PERSON, SyncPlan.unchecked(spark, source))


def gate_app_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs rejected because their device has no software inventory."""
    return _pairs_rejected_for(gates.NO_APPS, SyncPlan.from_reply_log(spark, source))


def gate_external_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs rejected because their device has no external ID."""
    return _pairs_rejected_for(gates.NO_ID, SyncPlan.from_reply_log(spark, source))


def gate_duplicate_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs rejected because another otherwise valid record has the same external ID."""
    return _pairs_rejected_for(gates.SHARED_ID, SyncPlan.from_reply_log(spark, source))


def _pairs_with_inventory(plan: SyncPlan, *, many: bool) -> DataFrame:
    registry = plan.warehouse.registry
    inventory = plan.warehouse.inventory(
        entry.label for entry in registry if entry.many == many
    )
    return merge_inventory(
        plan.stored_pairs.select(*_PAIR_COLUMNS), plan.record_key, inventory, registry
    )


def _pairs_rejected_for(reason: str, plan: SyncPlan) -> DataFrame:
    validated_df = plan.verdicts((), *_PAIR_COLUMNS)
    return validated_df.filter(col("rejection_reason") == reason).select(
        *_PAIR_COLUMNS, "personnel_id", "external_id"
    )
