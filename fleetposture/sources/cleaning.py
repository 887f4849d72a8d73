"""Clean raw source tables and conform them to the standard schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from fleetposture.functions.text import non_empty, whole_number
from fleetposture.operators.frames import quoted
from fleetposture.operators.joins import broadcast_if_small, lookup_join
from fleetposture.sources.layout import COLUMN_ALIASES, Columns
from fleetposture.storage import materialize

# Strings that exports use to represent null.
NULL_TOKENS = ("null", "NULL", "Null")

LOADER_PREFIX = "__"

# Wide enough for a nanosecond timestamp.
_NUMBER_WIDTH = 19


def drop_loader_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(LOADER_PREFIX)))


def replace_null_tokens(df: DataFrame) -> DataFrame:
    """Replace null tokens with null in every string column."""
    if len({name.lower() for name in df.columns}) < len(df.columns):
        return replace_null_tokens(rename_columns_by_position(df)).toDF(*df.columns)
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    columns = ((quoted(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *(
            (
                f"IF({name} IN ({tokens}), NULL, {name}) AS {name}"
                if dtype == "string"
                else name
            )
            for name, dtype in columns
        )
    )


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``_0``, ``_1`` and so on, since names that differ only by case are ambiguous."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Rename and cast the source columns of ``df`` to match the standard ``columns``.

    Missing columns are filled with null. A string column with several aliases takes the first non-empty value; other
    types use the first alias present, even if its value fails to cast. Extra columns pass through.
    """
    source_dtypes = df.dtypes
    indices = {name: _find_column_indices(name, df.columns) for name in columns}
    if all(
        [source_dtypes[i] for i in indices[name]] == [(name, dtype)]
        for name, dtype in columns.items()
    ):
        return df

    matched_indices = {i for matches in indices.values() for i in matches}
    extra_cols = [
        col(f"_{i}").alias(name)
        for i, (name, _) in enumerate(source_dtypes)
        if i not in matched_indices
    ]
    renamed = rename_columns_by_position(df)
    standard_cols = [
        _coalesce_and_cast([renamed.dtypes[i] for i in indices[name]], dtype).alias(
            name
        )
        for name, dtype in columns.items()
    ]
    return renamed.select(*standard_cols, *extra_cols)


def find_missing_columns(df: DataFrame, columns: Columns) -> list[str]:
    return [name for name in columns if not _find_column_indices(name, df.columns)]


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with ``row_seq`` and the standard ``columns``."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in {"row_seq": "bigint", **columns}.items()
    )
    return spark.range(0).filter("false").selectExpr(*null_exprs)


def with_file_order(files: DataFrame, *then_by: str) -> DataFrame:
    """Materialize ``files`` with a sequence number, ``turn``, ordered by the ``file`` path and then by ``then_by``.

    Paths use natural sort order, so ``chunk_2`` precedes ``chunk_10``. Exports rarely zero-pad numbers, and file order
    determines which of a device's rows is the latest. The sort key is too expensive to compute for every row of a file.
    """
    padded = regexp_replace("file", "[0-9]+", f"{'0' * (_NUMBER_WIDTH - 1)}$0")
    sort_key = regexp_replace(padded, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "$1")
    ordered = (
        files.withColumn("aligned", sort_key)
        .orderBy("aligned", "file", *then_by)
        .drop("aligned")
    )
    return materialize(
        ordered.withColumn("turn", monotonically_increasing_id()), "turns"
    )


def add_row_seq(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Add ``row_seq`` to a source that lacks it, ordering by ``order_by``, file order and position within the file.

    The generated ids depend on partitioning, so the result is materialized to keep them stable across reads.
    """
    try:
        source_df = df.withColumns(
            {"_file": input_file_name(), "_split": input_file_block_start()}
        )
        sort_cols, paths = ["_file", "_split", "_count"], df.inputFiles()
    except AnalysisException:
        # Input file metadata is unavailable for a view over multiple tables.
        source_df, sort_cols, paths = df, ["_count"], []
    indexed = source_df.withColumn("_count", monotonically_increasing_id())
    if len(paths) > 1:
        file_order = with_file_order(
            df.sparkSession.createDataFrame(pa.table({"file": paths}))
        ).toDF("_file", "_turn")
        indexed = lookup_join(indexed, broadcast_if_small(file_order), "_file")
        sort_cols = ["_turn", *sort_cols]
    ordered = indexed.orderBy(*order_by, *sort_cols).drop(*sort_cols)
    return materialize(
        ordered.select(monotonically_increasing_id().alias("row_seq"), "*"), "numbered"
    )


def _find_column_indices(name: str, source_columns: Sequence[str]) -> list[int]:
    """Return the indices of source columns matching ``name``: listed aliases first, then mixed case before lower."""
    aliases = COLUMN_ALIASES.get(name, ())
    accepted_names = {alias.lower() for alias in (name, *aliases)}

    def sort_key(index: int) -> tuple[int, str]:
        column = source_columns[index]
        return aliases.index(column) if column in aliases else len(aliases), column

    return sorted(
        (
            i
            for i, column in enumerate(source_columns)
            if column.lower() in accepted_names
        ),
        key=sort_key,
    )


def _coalesce_and_cast(
    candidates: Sequence[tuple[str, str]], target_type: str
) -> Column:
    """Build a column of ``target_type`` from candidate source columns, given as ``(name, type)`` pairs."""
    if not candidates:
        return lit(None).cast(target_type)
    if target_type == "string":
        *preferred, fallback = (col(name).cast("string") for name, _ in candidates)
        return coalesce(*map(non_empty, preferred), fallback)
    name, source_type = candidates[0]
    value = (
        whole_number(name)
        if source_type == "string" and target_type in ("int", "bigint")
        else col(name)
    )
    return value.try_cast(target_type)
