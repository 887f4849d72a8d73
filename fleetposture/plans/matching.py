"""Match users to devices.

Each pair has the user columns, the device columns and ``matched_by``. With ``over_time``, a series of syncs is matched
at once. Users and devices then carry a validity interval from their first sync to the end of the series, and each pair
gets the interval of the syncs that would produce it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from fleetposture.functions.identity import account
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.operators.joins import anti_join, lookup_join, salted_join
from fleetposture.operators.spans import clip_spans

ACCOUNT_KEY = ("account_name", "account_domain")

_DEVICE_SPAN = {"since": "_device_since", "until": "_device_until"}


def user_account() -> dict[str, Column]:
    return account("user__user_name0", "user__windows_nt_domain0")


def device_account() -> dict[str, Column]:
    return account("device__user_name0", "device__user_domain0")


def pair_by_machine_name(
    users: DataFrame, devices: DataFrame, over_time: bool = False
) -> DataFrame:
    """Join each user to the latest device whose name exactly matches their assigned machine."""
    if over_time:
        latest_devices = _latest_device_spans(devices).withColumnsRenamed(_DEVICE_SPAN)
    else:
        latest_devices = top_n_per_key(devices, "device_name", desc("device_seq"))
    pairs = lookup_join(
        _with_assigned_device_name(users), latest_devices, "device_name", "inner"
    ).withColumn("matched_by", lit("machine_name"))
    return clip_spans(pairs, **_DEVICE_SPAN) if over_time else pairs


def pair_by_account(
    users: DataFrame, devices: DataFrame, over_time: bool = False
) -> DataFrame:
    """Join each user to every device on which their account was the last to log on."""
    logons = devices.withColumns(device_account()).withColumnsRenamed(
        _DEVICE_SPAN if over_time else {}
    )
    joined = salted_join(
        users.withColumns(user_account()), logons, ACCOUNT_KEY, spread_by="device_seq"
    )
    pairs = joined.drop(*ACCOUNT_KEY).withColumn("matched_by", lit("account"))
    return clip_spans(pairs, **_DEVICE_SPAN) if over_time else pairs


def pair_users(
    users: DataFrame, devices: DataFrame, over_time: bool = False
) -> DataFrame:
    """Match each user to their assigned machine, falling back to matching by account only if it is not found."""
    if over_time:
        first_seen = devices.groupBy("device_name").agg(F.min("since").alias("_found"))
        unmatched_users = clip_spans(
            lookup_join(_with_assigned_device_name(users), first_seen, "device_name"),
            until="_found",
        )
    else:
        unmatched_users = anti_join(
            _with_assigned_device_name(users), devices, "device_name"
        )
    account_pairs = pair_by_account(
        unmatched_users.drop("device_name"), devices, over_time
    )
    return pair_by_machine_name(users, devices, over_time).unionByName(account_pairs)


def machine_key() -> Column:
    """Return the key that identifies a machine: its id, or its name if the id is null."""
    return struct(
        "resource_id", when(isnull("resource_id"), col("device_name")).alias("name")
    )


def unpaired_devices(devices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows of ``devices`` whose machine key does not appear in ``pairs``."""
    join_key = machine_key().alias("machine")
    return anti_join(
        devices.select("*", join_key), pairs.select(join_key), "machine"
    ).drop("machine")


def _with_assigned_device_name(users: DataFrame) -> DataFrame:
    return users.withColumn("device_name", col("user__netbios_name0"))


def _latest_device_spans(devices: DataFrame) -> DataFrame:
    """Clip each device's span to when it is the latest for its name. Window partitions have at most one row per sync."""
    latest_per_sync = top_n_per_key(
        devices, ["device_name", "since"], desc("device_seq")
    )
    latest_first_window = Window.partitionBy("device_name").orderBy(
        desc("device_seq"), "since"
    )
    superseded_at = F.min("since").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return clip_spans(
        latest_per_sync.withColumn("_replaced", superseded_at), until="_replaced"
    )
