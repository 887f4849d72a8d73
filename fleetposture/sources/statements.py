"""Use a caller-supplied SQL statement as a source."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetposture.errors import StatementFailed
from fleetposture.sources.cleaning import (
    rename_columns_by_position,
    replace_null_tokens,
)
from fleetposture.sources.layout import STANDARD_COLUMNS
from fleetposture.sources.warehouse import Source, Warehouse

FIREWALL_PRODUCTS_BY_DEVICE = """
    SELECT d.resource_id, d.netbios_name0, d.is_virtual_machine0, p.display_name0, p.product_state0
    FROM devices AS d
    JOIN firewall_product AS p ON p.resource_id = d.resource_id
"""

# Temp views and the default namespace are session state, so only one statement is analysed at a time.
_NAME_RESOLUTION_LOCK = Lock()


def run_statement(
    spark: SparkSession,
    statement: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run ``statement``, casting every result column to string and replacing null tokens with null.

    Unqualified names resolve against ``tables`` first, then in ``catalog`` and ``schema``. These bindings apply to
    this statement only. The SQL text is passed to Spark unchanged.
    """
    try:
        with _NAME_RESOLUTION_LOCK, _default_namespace(
            spark, catalog, schema
        ), _temp_views(spark, tables):
            result = spark.sql(statement)
    except PySparkException as error:
        raise StatementFailed(str(error)) from error
    renamed_df = rename_columns_by_position(result)
    string_df = renamed_df.selectExpr(
        *(f"CAST({name} AS STRING)" for name in renamed_df.columns)
    )
    return replace_null_tokens(string_df).toDF(*result.columns)


def sql_source(
    spark: SparkSession,
    source: Source,
    statement: str = FIREWALL_PRODUCTS_BY_DEVICE,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run a ``statement`` that may reference the site's tables, and return its result as string columns.

    The default statement lists each device's firewall products.
    """
    warehouse = Warehouse.of(spark, source)
    known_tables = {
        *STANDARD_COLUMNS,
        "personnel_replies",
        "csv_files",
        *warehouse.locations,
    }
    known_tables |= {entry.label for entry in warehouse.registry}
    referenced_tables = known_tables & set(re.findall(r"\w+", statement.lower()))
    tables = warehouse.tables(
        (name for name in referenced_tables if warehouse.location(name) is not None),
        raw=True,
    )
    return run_statement(spark, statement, catalog=catalog, schema=schema, **tables)


@contextmanager
def _temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register ``tables`` as temp views for the block, then restore any existing views with the same names."""
    catalog = spark.catalog
    existing_names = (
        name
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    )
    previous_views = {name: spark.table(name) for name in existing_names}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            catalog.dropTempView(name)
        for name, df in previous_views.items():
            df.createTempView(name)


@contextmanager
def _default_namespace(
    spark: SparkSession, catalog: str | None, schema: str | None
) -> Iterator[None]:
    """Temporarily set the session's default catalog and schema.

    Names are resolved when a statement is analysed, so the defaults can be restored before it runs.
    """
    if not catalog and not schema:
        yield
        return
    previous_catalog = spark.catalog.currentCatalog()
    previous_schema = spark.catalog.currentDatabase()
    try:
        if catalog:
            spark.catalog.setCurrentCatalog(catalog)
        if schema:
            spark.catalog.setCurrentDatabase(schema)
        yield
    finally:
        spark.catalog.setCurrentCatalog(previous_catalog)
        spark.catalog.setCurrentDatabase(previous_schema)
