"""Load the users for a sync and look up their employment status.

A user row consists of its key and the source columns prefixed with ``user__``. The key is ``user_seq`` for a directory
account and (``file_seq``, ``line_no``) for a roster line. Both keys sort in input order.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from fleetposture.functions.identity import USER, email, in_sandbox
from fleetposture.operators.frames import prefix_columns
from fleetposture.operators.joins import lookup_join
from fleetposture.policy import CURRENT_STATUSES
from fleetposture.sources import Warehouse
from fleetposture.sources.csv_files import (
    ROSTER_HEADERS,
    get_files_by_kind,
    parse_roster_rows,
)

DIRECTORY_KEY = ("user_seq",)
ROSTER_KEY = ("file_seq", "line_no")

# Matches the default name that Spark's CSV reader gives a column without a header.
_UNNAMED_COLUMN = re.compile(r"_c[0-9]+")

PersonnelCheck = Callable[[DataFrame], DataFrame]
"""Takes distinct ``email`` values and returns their ``status`` and ``lookup_error``. May omit unknown users."""


def directory_users(warehouse: Warehouse) -> DataFrame:
    accounts = warehouse.table("directory_users")
    return accounts.selectExpr(
        "row_seq AS user_seq", *prefix_columns(accounts.drop("row_seq").columns, USER)
    )


def roster_users(warehouse: Warehouse) -> DataFrame:
    """Read users from the ``roster`` table, in any format, if configured, or else from the landed roster files."""
    if "roster" not in warehouse.locations:
        roster_rows = parse_roster_rows(get_files_by_kind(warehouse, "roster"))
        return roster_rows.selectExpr(
            *ROSTER_KEY, *prefix_columns(ROSTER_HEADERS, USER)
        )
    roster = warehouse.table("roster")
    named_columns = (
        name
        for name in roster.drop("row_seq").columns
        if not _UNNAMED_COLUMN.fullmatch(name)
    )
    return roster.selectExpr(
        "0L AS file_seq", "row_seq AS line_no", *prefix_columns(named_columns, USER)
    )


def with_email(users: DataFrame, sandbox_domain: str | None = None) -> DataFrame:
    """Add the ``email`` lookup key, mapping addresses in ``sandbox_domain`` to their sandbox accounts."""
    address = lower(email(USER))
    return users.withColumn(
        "email", in_sandbox(address, sandbox_domain) if sandbox_domain else address
    )


def with_status(users: DataFrame, personnel_check: PersonnelCheck) -> DataFrame:
    """Look up each user by ``email`` and add the ``status`` and ``lookup_error`` columns."""
    statuses = personnel_check(users.select("email").dropna().distinct())
    return lookup_join(
        users, statuses.select("email", "status", "lookup_error"), "email"
    )


def is_current() -> Column:
    return col("status").isin(*CURRENT_STATUSES)
