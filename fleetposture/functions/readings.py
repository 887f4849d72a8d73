"""Column expressions that parse and classify the values of a single inventory row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    equal_null,
    lit,
    lower,
    regexp_substr,
    split,
    try_element_at,
    when,
)

from fleetposture.functions.text import (
    ColumnOrName,
    contains_any,
    first_non_empty,
    strip,
    whole_number,
)
from fleetposture.policy import (
    AUTOMATIC_UPDATE_OPTION,
    DISABLED_PRODUCT_STATES,
    ENABLED_PRODUCT_STATES,
    FIREWALL_SERVICE_NAMES,
    SYSTEM_DRIVE,
    UPDATE_OPTIONS,
)


def product_enabled(state: Column) -> Column:
    """Return whether a registered security product is enabled, or null for an unknown code. Bits are not decoded."""
    return when(state.isin(*ENABLED_PRODUCT_STATES), True).when(
        state.isin(*DISABLED_PRODUCT_STATES), False
    )


def product_state_label(state: Column) -> Column:
    enabled = product_enabled(state)
    return when(enabled, "ENABLED").when(~enabled, "DISABLED").otherwise("UNKNOWN")


def product_label(display_name: ColumnOrName) -> Column:
    return first_non_empty(display_name, default="(no name)")


def is_auto_update_enabled(option: ColumnOrName) -> Column:
    return equal_null(strip(option), lit(AUTOMATIC_UPDATE_OPTION))


def update_option_label(option: ColumnOrName) -> Column:
    labels = create_map(
        *(lit(text) for entry in UPDATE_OPTIONS.items() for text in entry)
    )
    return coalesce(try_element_at(labels, strip(option)), lit("Unknown"))


def is_encrypted(protection_status: ColumnOrName, percentage: ColumnOrName) -> Column:
    """Return whether a drive is protected and fully encrypted. Null or unparseable values return false."""
    return coalesce(
        (strip(protection_status) == "1") & (whole_number(percentage) == 100),
        lit(False),
    )


def drive_name(drive_letter: ColumnOrName) -> Column:
    return first_non_empty(drive_letter, default=SYSTEM_DRIVE)


def is_firewall_service(name: ColumnOrName) -> Column:
    return contains_any(name, FIREWALL_SERVICE_NAMES)


def is_running(status: ColumnOrName) -> Column:
    """Return whether ``status`` is ``running``, ignoring case. Whitespace is not trimmed."""
    return lower(status) == "running"


def version_number(version: ColumnOrName) -> Column:
    """Parse a version with one to four numeric parts into a sortable array of four integers, or null if invalid."""
    valid_version = regexp_substr(
        strip(version), lit(r"\A[0-9]{1,9}(?:\.[0-9]{1,9}){0,3}\z")
    )
    return F.slice(split(concat(valid_version, lit(".0.0.0")), r"\."), 1, 4).cast(
        "array<int>"
    )


def format_version(version_parts: Column) -> Column:
    return array_join(version_parts.cast("array<string>"), ".")
