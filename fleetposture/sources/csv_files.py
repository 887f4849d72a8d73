"""Parse landed CSV files whose schema varies by file: export chunks and rosters.

The input has one row per file: ``row_seq``, ``csv_text`` and, for chunks, ``column_names``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from fleetposture.functions.text import first_non_empty, whole_number
from fleetposture.operators.joins import lookup_join
from fleetposture.sources.cleaning import (
    drop_loader_columns,
    add_row_seq,
    replace_null_tokens,
)
from fleetposture.sources.csv_text import (
    cell_under,
    parse_headerless_records,
    parse_records_with_header,
    read_texts,
)
from fleetposture.sources.layout import COLUMN_ALIASES
from fleetposture.sources.warehouse import Source, Warehouse

SOFTWARE_CHUNK_COLUMNS = ("product_name_0", "product_version_0", "publisher_0")

# Accepted roster header names for each standard user column, in order of preference.
ROSTER_HEADERS = {
    "netbios_name0": ("Netbios_Name0", "netbios_name0"),
    "user_princiipal_name0": ("User_Princiipal_Name0",),
    "user_principal_name0": ("User_Principal_Name0", "user_principal_name0"),
    "user_name0": ("user_name0",),
    "windows_nt_domain0": ("windows_nt_domain0",),
    "full_user_name0": ("Full_User_Name0", "full_user_name0"),
    "department0": ("Department0", "department0"),
}
ALLOW_LIST_HEADER = "Netbios_Name0"


def read_files(
    spark: SparkSession,
    path: str,
    file_kind: str,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read the CSV files under ``path`` as a ``csv_files`` table, numbered in file name order."""
    files = read_texts(spark, path).select(
        lit(file_kind).alias("file_kind"),
        lit(column_names and list(column_names))
        .cast("array<string>")
        .alias("column_names"),
        "csv_text",
    )
    return add_row_seq(files)


def parse_chunk_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse headerless export chunks into ``file_seq``, ``line_no``, ``resource_id`` and ``columns``.

    A first record that matches the chunk's column names is skipped. Empty cells stay ``''``; missing cells and null
    tokens become null. The id comes from the first column alias that has a cell, even if its value cannot be parsed.
    """
    chunks = files.filter(isnotnull("column_names")).withColumnRenamed(
        "row_seq", "file_seq"
    )
    records = parse_headerless_records(chunks, col("column_names"), "file_seq")
    device_id = whole_number(coalesce(*map(cell_under, COLUMN_ALIASES["resource_id"])))
    value_columns = (cell_under(name).alias(name) for name in columns)
    parsed_df = records.select(
        "file_seq", "line_no", device_id.alias("resource_id"), *value_columns
    )
    return drop_loader_columns(replace_null_tokens(parsed_df))


def parse_roster_rows(files: DataFrame) -> DataFrame:
    """Parse roster files into user rows, using each file's own header. Empty cells become null."""
    records = parse_records_with_header(
        files.withColumnRenamed("row_seq", "file_seq"), "file_seq"
    )
    return records.select(
        "file_seq",
        "line_no",
        *(
            first_non_empty(*map(cell_under, headers)).alias(name)
            for name, headers in ROSTER_HEADERS.items()
        ),
        first_non_empty(cell_under(ALLOW_LIST_HEADER)).alias("listed_machine"),
    )


def get_files_by_kind(warehouse: Warehouse, file_kind: str) -> DataFrame:
    return warehouse.raw("csv_files").filter(col("file_kind") == file_kind)


def csv_chunk_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the chunks of the separate software export into one cleaned table with integer device ids."""
    return parse_chunk_rows(
        get_files_by_kind(Warehouse.of(spark, source), "software_chunk"),
        SOFTWARE_CHUNK_COLUMNS,
    )


def roster_scan(
    spark: SparkSession, source: Source, *, only_allowed: bool = False
) -> DataFrame:
    """Combine all rosters into one user list. A row is ``allowed`` if its machine is in the devices table."""
    warehouse = Warehouse.of(spark, source)
    machines = (
        warehouse.raw("devices")
        .selectExpr("netbios_name0 AS listed_machine", "true AS known")
        .distinct()
    )
    users = lookup_join(
        parse_roster_rows(get_files_by_kind(warehouse, "roster")),
        machines,
        "listed_machine",
    ).select(
        "file_seq",
        "line_no",
        col("netbios_name0").alias("machine_name"),
        coalesce("user_princiipal_name0", "user_principal_name0").alias("email"),
        "user_name0",
        "windows_nt_domain0",
        isnotnull("known").alias("allowed"),
    )
    return users.filter("allowed") if only_allowed else users
