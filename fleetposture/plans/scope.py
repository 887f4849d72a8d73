"""Filters that select the devices in scope for a sync.

A device row contains ``device_seq``, ``resource_id``, the other source columns prefixed with ``device__``, and two
join keys for matching users: ``device_name`` and ``user_name``.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, upper

from fleetposture.functions.identity import DEVICE, get_device_name
from fleetposture.functions.text import non_empty, or_empty
from fleetposture.operators.frames import prefix_columns
from fleetposture.operators.joins import semi_join, lookup_join
from fleetposture.operators.spans import clip_spans
from fleetposture.sources import Warehouse

# Conditions a personal workstation must meet, keyed by exclusion reason. Null values pass.
ELIGIBILITY_RULES = {
    "unassigned": ("is_assigned_to_user0", "= true"),
    "virtual": ("is_virtual_machine0", "= false"),
    "decommissioned": ("decommissioned0", "= 0"),
    "obsolete": ("obsolete0", "= 0"),
    "inactive": ("active0", "<> 0"),
    "server": ("operating_system_name_and0", "NOT LIKE '%Server%'"),
}
IN_SERVICE_CHECKS = ("decommissioned", "obsolete", "inactive")


def all_devices(warehouse: Warehouse) -> DataFrame:
    source_df = warehouse.table("devices")
    attribute_columns = (
        name
        for name in source_df.columns
        if name.lower() not in ("row_seq", "resource_id", "resourcetype")
    )
    devices_df = source_df.selectExpr(
        "row_seq AS device_seq",
        "resource_id",
        *prefix_columns(attribute_columns, DEVICE),
    )
    return devices_df.withColumns(
        {
            "device_name": get_device_name(DEVICE),
            "user_name": non_empty("device__user_name0"),
        }
    )


def passes(*rule_names: str) -> Column:
    """Return a predicate for devices that pass all the named eligibility rules. Never evaluates to null."""
    conditions = (ELIGIBILITY_RULES[rule_name] for rule_name in rule_names)
    return reduce(
        and_,
        (
            expr(f"device__{field} IS NULL OR device__{field} {rule}")
            for field, rule in conditions
        ),
    )


def has_name_prefix(prefixes: Iterable[str]) -> Column:
    """Return whether the device name starts with any of ``prefixes``, ignoring case. Unnamed devices do not match."""
    name = upper(or_empty("device_name"))
    return reduce(
        or_, (name.startswith(prefix.upper()) for prefix in prefixes), lit(False)
    )


def filter_by_last_user(
    devices_df: DataFrame, users_df: DataFrame, over_time: bool = False
) -> DataFrame:
    """Return devices whose last user name exactly matches one in ``users_df``, ignoring the domain.

    With ``over_time``, both inputs have validity spans that extend to the end of a series of syncs, and each device's
    span is clipped to start no earlier than that of its first matching user.
    """
    keyed_users_df = users_df.withColumn("user_name", col("user__user_name0"))
    if not over_time:
        return semi_join(devices_df, keyed_users_df, "user_name")
    first_seen_df = keyed_users_df.groupBy("user_name").agg(
        F.min("since").alias("_known")
    )
    return clip_spans(
        lookup_join(devices_df, first_seen_df, "user_name", "inner"), since="_known"
    )


def filter_by_assigned_machine(devices_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return devices whose NetBIOS name exactly matches an assigned machine in ``users_df``."""
    keyed_devices_df = devices_df.withColumn("machine", col("device__netbios_name0"))
    return semi_join(
        keyed_devices_df,
        users_df.selectExpr("user__netbios_name0 AS machine"),
        "machine",
    ).drop("machine")
