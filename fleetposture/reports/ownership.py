"""Reports on devices with uncertain ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from fleetposture.functions.identity import USER, email
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.operators.joins import anti_join, lookup_join
from fleetposture.operators.near_names import match_one_edit_apart
from fleetposture.plans.matching import ACCOUNT_KEY, device_account, user_account
from fleetposture.plans.people import (
    ROSTER_KEY,
    directory_users,
    is_current,
    roster_users,
)
from fleetposture.plans.scope import IN_SERVICE_CHECKS, all_devices, passes
from fleetposture.plans.sync import SyncPlan
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import materialize


def leaver_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return in-service devices last used by a former employee, unless a current employee has the same account."""
    plan = SyncPlan.from_reply_log(spark, source)
    leaver_seq = when(col("status").startswith("FORMER"), col("user_seq"))
    leaver_accounts = (
        plan.checked_users.withColumns(user_account())
        .groupBy(*ACCOUNT_KEY)
        .agg(
            min_by(struct("email", "status"), leaver_seq).alias("leaver"),
            count_if(is_current()).alias("staff"),
        )
        .filter("leaver IS NOT NULL AND staff = 0")
    )
    in_service_devices = plan.devices.filter(passes(*IN_SERVICE_CHECKS)).withColumns(
        device_account()
    )
    orphaned_devices = lookup_join(
        in_service_devices, leaver_accounts, ACCOUNT_KEY, "inner"
    )
    return orphaned_devices.select(
        "device_seq", "resource_id", "device_name", "leaver.*"
    )


def owner_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest same-domain accounts at edit distance 1 for devices whose last account is not in the directory."""
    warehouse = Warehouse.of(spark, source)
    users = (
        directory_users(warehouse)
        .withColumns(user_account())
        .select("user_seq", *ACCOUNT_KEY)
        .dropna()
    )
    devices = (
        all_devices(warehouse)
        .withColumns(device_account())
        .select("device_seq", *ACCOUNT_KEY)
        .dropna()
    )
    unmatched_devices = materialize(anti_join(devices, users, ACCOUNT_KEY), "ownerless")

    fuzzy_matches = match_one_edit_apart(
        unmatched_devices, users, "account_name", within="account_domain"
    )
    suggestions = lookup_join(unmatched_devices, fuzzy_matches, ACCOUNT_KEY, "inner")
    accounts = users.withColumnRenamed("account_name", "neighbour")
    return lookup_join(
        suggestions, accounts, ["neighbour", "account_domain"], "inner"
    ).selectExpr(
        "device_seq",
        "user_seq",
        "account_name AS device_user",
        "neighbour AS suggested_user",
    )


def roster_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each roster row against the directory and the devices, since a roster sync does not verify it.

    ``verdict`` is the first of ``no_email``, ``unknown_person``, ``unknown_machine`` and ``other_user`` that applies,
    or ``confirmed`` if one of the person's accounts was the last to log on to the device.
    """
    warehouse = Warehouse.of(spark, source)
    email_col = lower(email(USER)).alias("email")
    accounts = (
        directory_users(warehouse)
        .withColumns(user_account())
        .select(email_col, *ACCOUNT_KEY)
    )
    logons = (
        all_devices(warehouse)
        .withColumns(device_account())
        .select("device_name", "device_seq", *ACCOUNT_KEY)
    )

    roster = roster_users(warehouse).select(
        *ROSTER_KEY, email_col, col("user__netbios_name0").alias("device_name")
    )
    roster = lookup_join(
        roster, top_n_per_key(logons, "device_name", desc("device_seq")), "device_name"
    )
    roster = lookup_join(
        roster, accounts.selectExpr("email", "true AS is_known").distinct(), "email"
    )
    roster = lookup_join(
        roster,
        accounts.withColumn("is_owner", lit(True)).distinct(),
        ["email", *ACCOUNT_KEY],
    )
    verdict = (
        when(isnull("email"), "no_email")
        .when(isnull("is_known"), "unknown_person")
        .when(isnull("device_seq"), "unknown_machine")
        .when(isnull("is_owner"), "other_user")
        .otherwise("confirmed")
    )
    last_user = col("account_name").alias("last_user")
    return roster.select(
        *ROSTER_KEY,
        "email",
        "device_name",
        "device_seq",
        last_user,
        verdict.alias("verdict")
    )
