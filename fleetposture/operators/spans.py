"""Operators for rows that are valid over a span: the half-open interval of steps ``[since, until)``.

A row with a span represents one copy of itself per step, at a cost independent of the span's length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    sort_array,
)

SPAN_COLUMNS = ("since", "until")


def clip_spans(
    rows: DataFrame, since: str | None = None, until: str | None = None
) -> DataFrame:
    """Clip each span to the bounds in the named columns, then drop those columns. A null bound is ignored."""
    if since:
        rows = rows.withColumn("since", greatest("since", since)).drop(since)
    if until:
        rows = rows.withColumn("until", least("until", until)).drop(until)
    return rows.filter("since < until")


def split_spans(rows: DataFrame, *split_points: Column) -> DataFrame:
    """Split each span at the steps in the ``split_points`` arrays, one row per segment. Null arrays are ignored."""
    all_points = array_distinct(
        concat(*(coalesce(array, F.array()) for array in split_points))
    )
    interior_points = sort_array(
        F.filter(all_points, lambda step: (step > col("since")) & (step < col("until")))
    )
    with_starts = rows.withColumn(
        "_starts", concat(F.array("since"), interior_points)
    ).drop("since")
    segments = with_starts.select("*", posexplode("_starts").alias("_piece", "since"))
    return segments.withColumn(
        "until", expr("coalesce(get(_starts, _piece + 1), until)")
    ).drop("_starts", "_piece")


def merge_adjacent_spans(rows: DataFrame) -> DataFrame:
    """Merge adjacent spans of otherwise identical rows, preserving the row count at every step."""
    group_cols = rows.drop(*SPAN_COLUMNS).columns
    bounds = rows.groupBy(*group_cols).agg(
        *(sort_array(collect_list(name)).alias(f"_{name}") for name in SPAN_COLUMNS)
    )
    merged_bounds = bounds.withColumns(
        {
            "since": expr(
                "filter(_since, (step, place) -> NOT step <=> get(_until, place - 1))"
            ),
            "until": expr(
                "filter(_until, (step, place) -> NOT step <=> get(_since, place + 1))"
            ),
        }
    )
    return merged_bounds.select(*group_cols, inline(arrays_zip(*SPAN_COLUMNS))).filter(
        "since < until"
    )
