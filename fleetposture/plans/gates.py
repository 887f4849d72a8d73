"""Validation checks that a record must pass before delivery.

The service upserts on the external id. A record without one would be duplicated on every run, and two records with the
same id would overwrite each other, so both cases are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, isnotnull, lit, when

from fleetposture.functions.text import or_empty, strip
from fleetposture.operators.joins import broadcast_if_small, lookup_join
from fleetposture.storage import materialize

REJECTION_REASONS = (
    "missing_personnelId",
    "empty_applist",
    "missing_externalId",
    "duplicate_externalId",
)
NO_PERSON, NO_APPS, NO_ID, SHARED_ID = REJECTION_REASONS


def is_usable_id(external_id_col: str) -> Column:
    """Check that the id is not null, empty or the string ``None``, which some agents report for a missing directory id."""
    return ~or_empty(external_id_col).isin("", "None")


def record_level_rejection_reason(
    personnel_id_col: str, external_id_col: str, has_apps: Column
) -> Column:
    """Return the rejection reason for the first failed row-level check, or null if all pass."""
    return (
        when(or_empty(strip(personnel_id_col)) == "", NO_PERSON)
        .when(~coalesce(has_apps, lit(False)), NO_APPS)
        .when(~is_usable_id(external_id_col), NO_ID)
    )


def validate_records(
    records: DataFrame,
    personnel_id_col: str,
    external_id_col: str,
    has_apps: Column,
    group_cols: Sequence[str] = (),
    store_shared_ids: bool = False,
) -> DataFrame:
    """Add ``rejection_reason``, null for valid records. ``records`` is read twice, so it should be materialized.

    Otherwise valid records with the same external id and ``group_cols`` are all rejected as duplicates. Ids are counted
    with an aggregation rather than a window to avoid skew: one cloned serial can cover a large part of the fleet.
    ``store_shared_ids`` materializes the duplicate ids so that Spark knows their count up front and does not shuffle
    wide records to join a small table.
    """
    validated = records.withColumn(
        "rejection_reason",
        record_level_rejection_reason(personnel_id_col, external_id_col, has_apps),
    )
    duplicate_ids = (
        filter_valid(validated)
        .groupBy(external_id_col, *group_cols)
        .agg(count("*").alias("_holders"))
        .filter("_holders > 1")
    )
    if store_shared_ids:
        duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "shared-ids"))
    reason = coalesce("rejection_reason", when(isnotnull("_holders"), SHARED_ID))
    return (
        lookup_join(validated, duplicate_ids, [external_id_col, *group_cols])
        .withColumn("rejection_reason", reason)
        .drop("_holders")
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter("rejection_reason IS NULL").drop("rejection_reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("rejection_reason IS NOT NULL")
