"""Skew-tolerant ranking, lag and run-length encoding within groups.

A window partitioned only by the group keys would sort a hot group in a single task. These operators take a ``block``:
an expression that is non-decreasing in the group's sort order, such as a timestamp truncated to the minute. A large
group is sorted only within each block, and the results are combined using one summary row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from fleetposture.operators.hot_keys import (
    HOT_KEY_THRESHOLD,
    find_hot_keys,
    transform_with_hot_keys,
)

PositionPredicate = Callable[[Column, Column, Column], Column]


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    *,
    weight: Column | None = None,
    keep: PositionPredicate | None = None,
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``position`` within each group of ``keys``, sorted by ``order``.

    A row with a ``weight`` represents that many identical rows and gets the position of the last one.
    ``keep(first, last, group_size)`` tests whether a range contains a position to keep. Only matching rows are
    returned, and blocks with no match are pruned before sorting. Null keys are treated as regular keys.
    """
    weight = lit(1) if weight is None else weight
    df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    blocks = (
        df.groupBy(*keys, "_block")
        .agg(F.sum(weight).alias("_block_size"))
        .withColumns(
            {
                "_before": F.sum("_block_size").over(group_window.orderBy("_block"))
                - col("_block_size"),
                "group_size": F.sum("_block_size").over(group_window),
            }
        )
    )
    offset = col("_before")
    group_size = col("group_size")
    position = col("position")
    if keep:
        blocks = blocks.filter(
            keep(offset + 1, offset + col("_block_size"), group_size)
        )

    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_key = struct(*keys, "_block").alias("_cell")
    ranked = (
        df.select("*", block_key)
        .join(blocks.select(block_key, "_before", "group_size"), "_cell")
        .withColumn("position", offset + F.sum(weight).over(running_window))
        .drop("_cell", "_block", "_before")
    )
    return (
        ranked.filter(keep(position - weight + 1, position, group_size))
        if keep
        else ranked
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Return the ``median`` of each group's non-null values, averaging the middle two when the count is even."""

    def contains_median(first: Column, last: Column, group_size: Column) -> Column:
        return (2 * first <= group_size + 2) & (2 * last >= group_size)

    value_counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    median_rows = with_position(
        value_counts,
        keys,
        [value_col],
        block,
        weight=col("count"),
        keep=contains_median,
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias("median"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    block: Column,
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` columns and ``value_col`` of the group's preceding row, if any."""
    row_struct = struct(*order, value_col)

    def lag_within_group(
        subset: DataFrame, partition_cols: Sequence[str] = keys
    ) -> DataFrame:
        return subset.withColumn(
            "previous",
            lag(row_struct).over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )

    def lag_across_blocks(subset: DataFrame) -> DataFrame:
        block_keys = [*keys, "_block"]
        subset = subset.withColumn("_block", block)
        prev_block_last = lag(F.max(row_struct)).over(
            Window.partitionBy(*keys).orderBy("_block")
        )
        joined = lag_within_group(subset, block_keys).join(
            subset.groupBy(*block_keys).agg(prev_block_last.alias("_carried")),
            block_keys,
        )
        return joined.withColumn("previous", coalesce("previous", "_carried")).drop(
            "_block", "_carried"
        )

    return transform_with_hot_keys(
        df,
        find_hot_keys(df, keys, hot_above),
        ordinary=lag_within_group,
        split=lag_across_blocks,
    )


def run_length_encode(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    block: Column,
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Collapse each group's consecutive rows with the same ``value_col`` into runs. Duplicate rows count once.

    Returns ``keys``, ``run`` (1-based), ``value_col``, ``length`` and two structs of the ``order`` columns:
    ``first`` for the run's first row and ``after`` for the row that follows the run, if any. Keys, order columns and
    values must not be null.
    """

    def encode_across_blocks(subset: DataFrame) -> DataFrame:
        deduplicated = subset.select(
            *keys, *order, value_col, block.alias("_block")
        ).distinct()
        return _merge_block_runs(
            _find_runs_in_group(deduplicated, [*keys, "_block"], order, value_col),
            keys,
            value_col,
        )

    hot_keys = find_hot_keys(df, keys, hot_above)
    return transform_with_hot_keys(
        df,
        hot_keys,
        ordinary=lambda subset: _find_runs_in_group(subset, keys, order, value_col),
        split=encode_across_blocks,
    )


def _find_runs_in_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Summarize each run on its first row. Duplicates share a dense rank, so they count once toward the length."""
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy(*order)
    return (
        df.withColumns(
            {
                "_rank": dense_rank().over(ordered_window),
                "_before": lag(value_col).over(ordered_window),
            }
        )
        .withColumn("_end", F.max("_rank").over(group_window) + 1)
        .filter(~equal_null("_before", value_col))
        .select(
            *group,
            row_number().over(ordered_window).cast("bigint").alias("run"),
            value_col,
            (coalesce(lead("_rank").over(ordered_window), "_end") - col("_rank"))
            .cast("bigint")
            .alias("length"),
            struct(*order).alias("first"),
            lead(struct(*order)).over(ordered_window).alias("after"),
        )
    )


def _merge_block_runs(
    block_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber per-block runs across each group and merge the runs that cross a block boundary."""
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*keys).orderBy("_block")
    continues_run = equal_null(
        lag("closing_value").over(block_window), "opening_value"
    ).cast("int")
    block_offsets = (
        block_runs.groupBy(*block_keys)
        .agg(
            count("*").alias("runs"),
            min_by(value_col, "run").alias("opening_value"),
            max_by(value_col, "run").alias("closing_value"),
            F.min("first").alias("first"),
        )
        .select(
            *block_keys,
            (F.sum(col("runs") - continues_run).over(block_window) - col("runs")).alias(
                "runs_before"
            ),
            lead("first").over(block_window).alias("after_block"),
        )
    )
    return (
        block_runs.join(block_offsets, block_keys)
        .groupBy(*keys, (col("runs_before") + col("run")).alias("run"), value_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            max_by(coalesce("after", "after_block"), "_block").alias("after"),
        )
    )
