"""Aggregations in input order, as defined by ``row_seq`` rather than by Spark's processing order.

An entry is a struct of ``row_seq`` and a value. Aggregates ignore null entries, so several tables can be unioned,
each populating its own column, and reduced to one row per key in a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull


def entries(df: DataFrame, key: str, value_expr: str, column: str) -> DataFrame:
    """Select ``key`` and an entry struct named ``column`` that holds ``row_seq`` and ``value_expr``."""
    return df.selectExpr(key, f"struct(row_seq, {value_expr} AS value) AS {column}")


def first_value(column: str) -> Column:
    return expr(f"min({column}).value AS {column}")


def last_value(column: str) -> Column:
    return expr(f"max({column}).value AS {column}")


def values_in_order(column: str) -> Column:
    """Collect a group's entry values in input order. Pre-aggregate the group unless the full list is the result."""
    return expr(f"sort_array(collect_list({column})).value AS {column}")


def first_occurrences(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct combinations of ``columns``, each with the ``row_seq`` of its first occurrence."""
    return df.groupBy(*columns).agg(F.min("row_seq").alias("row_seq"))


def top_n_per_key(
    df: DataFrame, key: str | list[str], order_by: Column, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    For limits up to 1,000, Spark applies the limit within each input partition first, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def last_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the last row in input order for each non-null key."""
    return top_n_per_key(df.filter(isnotnull(key)), key, desc("row_seq"))
