"""Build the evidence columns used to compute a device's signals.

====================  ====================================================================================
Table                 Evidence columns
====================  ====================================================================================
installed_software    ``has_apps``, ``antivirus_software`` and ``password_managers``
antivirus_product     ``registered_antivirus``: distinct product names, with ``''`` for a missing name
device_services       ``firewall_status``, null only if the table is missing
a settings table      a struct named after the table: the last row's readings, or null if there is no row
====================  ====================================================================================

Jobs that build full records already collect each device's rows into arrays and derive the evidence from them. Reports
do not need the arrays, so they reduce the logs to evidence with map-side aggregation before joining to the devices.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from fleetposture.functions.readings import is_firewall_service
from fleetposture.functions.text import contains_word, or_empty
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.input_order import (
    entries,
    first_occurrences,
    first_value,
    last_value,
    values_in_order,
)
from fleetposture.operators.joins import semi_join_aggregated, lookup_join
from fleetposture.plans.scope import all_devices
from fleetposture.policy import DEFAULT_POLICY, Policy
from fleetposture.sources import Warehouse
from fleetposture.sources.cleaning import create_empty_df
from fleetposture.sources.layout import INVENTORY_TABLES, STANDARD_COLUMNS
from fleetposture.sources.scans import get_installations

Inventory = Mapping[str, DataFrame | None]
"""Inventory tables keyed by label; ``None`` marks a table that the site does not have."""

NO_FIREWALL_SERVICE = "Service not found"

# Columns required from each table to build the payload.
PAYLOAD_COLUMNS_BY_TABLE = {
    **{
        table.label: tuple(table.readings)
        for table in INVENTORY_TABLES
        if not table.many
    },
    "installed_software": ("product_name_0", "product_version_0"),
    "antivirus_product": ("display_name0",),
    "device_services": ("name", "description", "starttype", "status"),
}

_TABLES_BY_CONTROL = {
    "antivirus": ("installed_software", "antivirus_product"),
    "auto_update": ("windows_update",),
    "password_manager": ("installed_software",),
    "encryption": ("bitlocker",),
    "screen_lock": ("screensaver",),
    "firewall": ("device_services",),
}

_EVIDENCE_DEFAULTS = {
    "has_apps": "false",
    "antivirus_software": "array()",
    "password_managers": "array()",
    "registered_antivirus": "array()",
}


def tables_for_controls(controls: Iterable[str]) -> tuple[str, ...]:
    """Return the labels of the tables needed to evaluate ``controls``."""
    return tuple(
        dict.fromkeys(
            label for control in controls for label in _TABLES_BY_CONTROL[control]
        )
    )


def read_evidence(pairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add evidence columns to ``pairs`` from its ``apps``, ``antivirus_product`` and ``services`` arrays.

    ``services`` is null on input if the site has no such table, and is replaced with an empty array in the output.
    """
    security_software = F.filter(
        "apps.name", lambda name: contains_word(name, policy.signatures)
    )
    with_software = pairs.withColumn(
        "security_software", array_distinct(security_software)
    )
    firewall = get(
        F.filter("services", lambda service: is_firewall_service(service["name"])), 0
    )
    registered_antivirus = array_distinct(
        transform("antivirus_product.display_name0", or_empty)
    )
    return with_software.withColumns(
        {
            "has_apps": size("apps") > 0,
            **security_software_by_kind(policy),
            "registered_antivirus": coalesce(registered_antivirus, array()),
            "firewall_status": when(
                isnotnull("services"),
                coalesce(firewall["status"], lit(NO_FIREWALL_SERVICE)),
            ),
            "services": coalesce("services", array()),
        }
    )


def device_evidence(
    tables: Mapping[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Aggregate evidence per id from ``tables`` in one shuffle, optionally limited to the materialized ``scope``."""
    sources: list[DataFrame] = []
    agg_exprs: list[Column] = []

    def add_aggregation(
        df: DataFrame, value_expr: str, column: str, agg_func: Callable[[str], Column]
    ) -> None:
        sources.append(entries(df, "resource_id", value_expr, column))
        agg_exprs.append(agg_func(column))

    for table in INVENTORY_TABLES:
        if not table.many and table.label in tables:
            add_aggregation(
                tables[table.label],
                f"struct({', '.join(table.readings)})",
                table.label,
                last_value,
            )

    if "installed_software" in tables:
        # Non-matching products are reduced to one null-named entry per device before the shuffle.
        name = when(contains_word("name", policy.signatures), col("name")).alias("name")
        products = first_occurrences(
            get_installations(tables["installed_software"]), "resource_id", name
        )
        add_aggregation(products, "name", "security_software", values_in_order)
        agg_exprs.append((count("security_software") > 0).alias("has_apps"))

    if "antivirus_product" in tables:
        products = first_occurrences(
            tables["antivirus_product"],
            "resource_id",
            or_empty("display_name0").alias("name"),
        )
        add_aggregation(products, "name", "registered_antivirus", values_in_order)

    if "device_services" in tables:
        firewalls = tables["device_services"].filter(is_firewall_service("name"))
        add_aggregation(
            firewalls, "coalesce(status, '')", "firewall_status", first_value
        )

    evidence = (
        union_by_name(sources)
        .filter("resource_id IS NOT NULL")
        .groupBy("resource_id")
        .agg(*agg_exprs)
    )
    if scope is not None:
        evidence = semi_join_aggregated(
            evidence, scope.select("resource_id").distinct()
        )
    return (
        evidence.withColumns(security_software_by_kind(policy))
        if "installed_software" in tables
        else evidence
    )


def attach_evidence(
    df: DataFrame,
    inventory: Inventory,
    policy: Policy = DEFAULT_POLICY,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Join the evidence columns of the ``inventory`` tables to ``df`` on ``resource_id``.

    ``scope`` is a materialized table containing at least the ids in ``df``. Ids outside it are skipped to save work.
    """
    tables = {
        label: (
            create_empty_df(df.sparkSession, STANDARD_COLUMNS[label])
            if table is None
            else table
        )
        for label, table in inventory.items()
    }
    evidence = device_evidence(tables, policy, scope)
    defaults = {
        name: expr(value)
        for name, value in _EVIDENCE_DEFAULTS.items()
        if name in evidence.columns
    }
    if inventory.get("device_services") is not None:
        defaults["firewall_status"] = lit(NO_FIREWALL_SERVICE)
    joined = lookup_join(df, evidence, "resource_id")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def devices_with_evidence(warehouse: Warehouse, control: str) -> DataFrame:
    """Return every device row with the evidence for one control, reading only the tables that the control needs."""
    inventory = warehouse.inventory(tables_for_controls([control]))
    return attach_evidence(
        all_devices(warehouse), inventory, warehouse.policy.limited_to([control])
    )


def security_software_by_kind(policy: Policy) -> dict[str, Column]:
    def filter_by_signatures(signatures: tuple[str, ...]) -> Column:
        return F.filter(
            "security_software", lambda name: contains_word(name, signatures)
        )

    return {
        "antivirus_software": filter_by_signatures(policy.antivirus_signatures),
        "password_managers": filter_by_signatures(policy.password_manager_signatures),
    }
