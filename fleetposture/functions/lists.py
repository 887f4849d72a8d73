"""Build the list fields of a compliance record from arrays of a device's inventory rows, in input order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# These bytes are not valid UTF-8, so the delimiter cannot collide with text values.
_DELIMITER = "string(X'FFFE')"

SERVICE_FIELDS = ("description", "name", "startType", "status")


def build_app_entries(software_column: str) -> Column:
    """Return distinct product name and version pairs in first-seen order, skipping rows with no product name.

    ``array_distinct`` hashes strings but compares structs pairwise, which is quadratic. Each name and version pair
    is therefore packed into a single string for deduplication.
    """
    version_expr = "IF(row.product_version_0 <> '', row.product_version_0, 'Unknown')"
    packed_expr = f"IF(row.product_name_0 <> '', concat(row.product_name_0, {_DELIMITER}, {version_expr}), '')"
    distinct_expr = f"array_remove(array_distinct(transform({software_column}, row -> {packed_expr})), '')"
    name, version = (
        f"substring_index(app, {_DELIMITER}, {index})" for index in (1, -1)
    )
    return expr(
        f"transform({distinct_expr}, app -> struct({name} AS name, {version} AS version, {name} AS description))"
    )


def build_service_entries(services_column: str) -> Column:
    """Return one entry per service row, keeping duplicates and replacing null fields with ``''``."""
    fields = ", ".join(f"coalesce(row.{name}, '') AS {name}" for name in SERVICE_FIELDS)
    return expr(f"transform({services_column}, row -> struct({fields}))")
