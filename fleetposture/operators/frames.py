"""Helpers for building and combining DataFrames and aliasing columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union the given ``columns`` of ``dfs``, recording each row's source name in ``label_col``."""
    return union_by_name(
        df.select(lit(name).alias(label_col), *columns) for name, df in dfs.items()
    )


def named(columns: Mapping[str, Column], prefix: str = "") -> list[Column]:
    return [column.alias(prefix + name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def prefix_columns(names: Iterable[str], prefix: str) -> list[str]:
    """Return SQL expressions that add ``prefix`` to each of ``names``, to avoid name collisions in a join.

    Prefixed columns are cheap to prune and filter. In contrast, filtering on a field of a wide struct makes the
    optimizer infer a number of constraints that is exponential in the struct's width.
    """
    return [f"{quoted(name)} AS {quoted(prefix + name)}" for name in names]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few configuration rows without starting Python workers."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
