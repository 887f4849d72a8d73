"""Split the full text of CSV files into records and cells.

Parsing uses regexes because Spark's CSV reader needs one schema for all files and treats empty cells as missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

# Possessive quantifiers prevent backtracking, so long cells cannot overflow the stack.
_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_texts(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read each file under ``path`` into one ``csv_text`` row, stripping any byte-order mark."""
    files = spark.read.options(**options).text(path, wholetext=True)
    return files.select(regexp_replace("value", r"\A\uFEFF", "").alias("csv_text"))


def parse_headerless_records(
    files: DataFrame, column_names: Column, *keep_columns: str
) -> DataFrame:
    """Like ``parse_records_with_header`` for headerless files. Skip the first record if it equals ``column_names``."""
    records_df = _with_records(files).withColumn("header", column_names)
    return _explode_records(
        records_df,
        when(parse_cell_values(get("records", 0)) == col("header"), 1).otherwise(0),
        keep_columns,
    )


def parse_records_with_header(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per data record: ``keep_columns``, ``header``, ``line_no`` and ``cells`` with quotes intact."""
    return _explode_records(
        _with_records(files).withColumn("header", parse_cell_values(get("records", 0))),
        lit(1),
        keep_columns,
    )


def cell_at(index: Column | int) -> Column:
    """Return the cell value at the zero-based ``index``, or null if the record is too short."""
    return _unquote(get("cells", index))


def cell_under(name: str) -> Column:
    """Return the value of column ``name``, or null if the header has no such column or the record is too short."""
    return cell_at(array_position("header", name).cast("int") - 1)


def split_records(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_cells(record: Column | str) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)


def parse_cell_values(record: Column | str) -> Column:
    return transform(split_cells(record), _unquote)


def _with_records(files: DataFrame) -> DataFrame:
    return files.withColumn("records", split_records("csv_text"))


def _explode_records(
    files: DataFrame, skip_count: Column, keep_columns: tuple[str, ...]
) -> DataFrame:
    data_records = F.slice("records", skip_count + 1, size("records"))
    return files.select(
        *keep_columns, "header", posexplode(data_records).alias("place", "record")
    ).select(
        *keep_columns,
        "header",
        (col("place") + 1).cast("bigint").alias("line_no"),
        split_cells("record").alias("cells"),
    )


def _unquote(cell: Column) -> Column:
    stripped = regexp_replace(cell, r'\A"|"\z', "")
    return when(cell.startswith('"'), replace(stripped, lit('""'), lit('"'))).otherwise(
        cell
    )
