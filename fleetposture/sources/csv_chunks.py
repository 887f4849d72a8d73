"""Parallel reader for the headerless CSV chunks of a warehouse export, regardless of file size.

Quoted cells may contain line breaks, so a task that starts mid-file cannot find record boundaries. Spark's CSV reader
therefore reads a multiline file in a single task, and it also cannot distinguish empty cells from missing ones.
This module reads files as lines, with any number of input splits. Each task numbers the records in its split twice:
once assuming the split starts inside a quoted cell and once assuming it does not. One summary row per split then
resolves the actual start state, and only the lines of multiline records are shuffled for reassembly.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from fleetposture.functions.text import string_array_literal
from fleetposture.operators.joins import broadcast_if_small
from fleetposture.sources.cleaning import NULL_TOKENS, with_file_order
from fleetposture.sources.csv_text import (
    cell_at,
    parse_cell_values,
    split_cells,
    split_records,
)
from fleetposture.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sort key that restores the input order of records.
POSITION_COLUMN = "__place"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r]*+[,\r])*+"{_QUOTED_CONTENT_PATTERN}\z'

# Per-line state: whether it starts inside quotes, whether it ends inside quotes, and its record number in the split.
_PARSE_STATE_SCHEMA = "struct<continues: boolean, unfinished: boolean, record: bigint>"


def read_chunks(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Eagerly read all files under ``path`` into a DataFrame with ``column_names`` and ``POSITION_COLUMN``.

    Exports write nulls as tokens, so an empty cell is ``''`` and only a missing one is null. Extra cells and blank
    lines are skipped, as is a file's first record if it matches the column names. Columns are strings unless
    ``schema`` specifies a type. A file that ends inside a quoted cell is truncated and raises ``EOFError``.
    """
    lines = _with_parse_states(spark.read.options(**options).text(path, lineSep="\n"))
    records = _assemble_records(lines, _compute_split_start_states(lines))

    text = rtrim("text", lit("\r"))
    record_texts = when(text.contains("\r"), split_records(text)).otherwise(array(text))
    cells = records.select("turn", "record", posexplode(record_texts)).withColumn(
        "cells", split_cells("col")
    )
    is_header = expr("record = 1 AND pos = 0") & (
        parse_cell_values("col") == string_array_literal(column_names)
    )

    dtypes = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    columns = (
        _cast_cell(cell_at(i), dtypes.get(name, StringType()))
        for i, name in enumerate(column_names)
    )
    return (
        cells.filter(~is_header)
        .select(*columns, struct("turn", "record", "pos"))
        .toDF(*column_names, POSITION_COLUMN)
    )


def _with_parse_states(lines: DataFrame) -> DataFrame:
    """Add the ``if_outside`` and ``if_inside`` parse states and materialize, since splits may differ between reads."""
    line = col("value")
    has_quote = col("value").contains('"')
    opens = has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN)
    closes = has_quote & ~concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
    file_path = col("_metadata.file_path")
    split_offset = col("_metadata.file_block_start")
    state_udf = arrow_udf(
        _track_quote_state,
        f"if_outside {_PARSE_STATE_SCHEMA}, if_inside {_PARSE_STATE_SCHEMA}",
    ).asNondeterministic()
    parse_states = state_udf(
        xxhash64(file_path, split_offset), opens, closes, rtrim(line, lit("\r")) != ""
    )
    indexed = lines.select(
        file_path, split_offset, line, monotonically_increasing_id(), parse_states
    )
    indexed = (
        indexed.toDF("file", "split", "text", "line", "readings")
        .select("*", "readings.*")
        .drop("readings")
    )
    return materialize(
        indexed,
        "chunk-lines",
        compression="zstd",
        **{"parquet.block.size": str(16 << 20)},
    )


def _track_quote_state(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield both parse states for each line. A split's lines arrive in order, so state carries over between batches."""
    current_split, start_states = None, []
    for batch in batches:
        split_ids, *flags = (column.to_numpy(zero_copy_only=False) for column in batch)
        results = []
        for indices in np.split(
            np.arange(len(split_ids)),
            np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
        ):
            if split_ids[indices[0]] != current_split:
                current_split, start_states = split_ids[indices[0]], [
                    (False, 0),
                    (True, 0),
                ]
            states = [
                _compute_parse_state(*(flag[indices] for flag in flags), *state)
                for state in start_states
            ]
            start_states = [
                (ends_in_quotes[-1], record_numbers[-1])
                for _, ends_in_quotes, record_numbers in states
            ]
            structs = [
                pa.StructArray.from_arrays(
                    arrays, ["continues", "unfinished", "record"]
                )
                for arrays in states
            ]
            results.append(
                pa.StructArray.from_arrays(structs, ["if_outside", "if_inside"])
            )
        yield pa.concat_arrays(results)


def _compute_parse_state(
    opens: np.ndarray,
    closes: np.ndarray,
    non_blank: np.ndarray,
    in_quotes: bool,
    record_offset: int,
) -> tuple:
    """Compute per-line parse states. A line that only opens or only closes sets the quote state; both toggles it."""
    toggles = np.cumsum(opens & closes)
    last_reset = np.maximum.accumulate(
        np.where(opens != closes, np.arange(len(opens)), -1)
    )
    ends_in_quotes = (
        np.where(last_reset < 0, in_quotes, opens[last_reset] + toggles[last_reset])
        + toggles
    ) % 2 == 1
    starts_in_quotes = np.append(in_quotes, ends_in_quotes[:-1])
    return (
        starts_in_quotes,
        ends_in_quotes,
        record_offset + np.cumsum(non_blank & ~starts_in_quotes),
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``inside``) and record offset (``records_before``).

    Splits follow the same state transitions as lines. ``turn`` numbers them in input order, so records can be sorted
    without shuffling their file paths.
    """
    summaries = lines.groupBy("file", "split").agg(
        max_by("if_outside.unfinished", "line").alias("opens"),
        max_by(~col("if_inside.unfinished"), "line").alias("closes"),
        F.max("if_outside.record").alias("records_if_outside"),
        F.max("if_inside.record").alias("records_if_inside"),
    )
    window = Window.partitionBy("file").orderBy("split")
    reset_state = last(
        expr("IF(opens <> closes, int(opens) + reversals, NULL)"), ignorenulls=True
    ).over(window)
    record_count = expr("IF(inside, records_if_inside, records_if_outside)")
    states = (
        summaries.withColumn(
            "reversals", count_if(expr("opens AND closes")).over(window)
        )
        .withColumn(
            "unfinished", (coalesce(reset_state, lit(0)) + col("reversals")) % 2 == 1
        )
        .withColumn("inside", lag("unfinished", default=False).over(window))
        .withColumn("records_before", F.sum(record_count).over(window) - record_count)
        .withColumn(
            "cut_short", col("unfinished") & lead("split").over(window).isNull()
        )
    )
    start_states = with_file_order(
        states.select("file", "split", "inside", "records_before", "cut_short"), "split"
    )
    if truncated := start_states.filter("cut_short").first():
        raise EOFError(f"{truncated.file} ends inside a quoted cell")
    return start_states


def _assemble_records(lines: DataFrame, start_states: DataFrame) -> DataFrame:
    """Assemble lines into records with their first split's ``turn``, ``record`` (1-based per file) and ``text``."""
    joined = lines.join(broadcast_if_small(start_states), ["file", "split"])
    resolved = joined.withColumn(
        "reading", expr("IF(inside, if_inside, if_outside)")
    ).withColumns(
        {
            "record": expr("records_before + reading.record"),
            "part": expr("reading.continues OR reading.unfinished"),
        }
    )
    single_line = resolved.filter(
        ~col("part") & (rtrim("text", lit("\r")) != "")
    ).select("turn", "record", "text")
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))["text"]
    agg_exprs = (
        F.min("turn").alias("turn"),
        array_join(sorted_lines, "\n").alias("text"),
    )
    return single_line.unionByName(
        resolved.filter("part").groupBy("file", "record").agg(*agg_exprs).drop("file")
    )


def _cast_cell(cell: Column, dtype: DataType) -> Column:
    return (
        cell
        if dtype == StringType()
        else when(~cell.isin("", *NULL_TOKENS), cell).cast(dtype)
    )
