"""Tiled many-to-many joins, where a single key produces the Cartesian product of two large groups.

Adaptive query execution detects skew by input size, so it leaves such a product in one task. These operators split
each group into tiles of bounded size, join tiles instead of rows, and repartition the tile pairs before exploding them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    pmod,
    sqrt,
    xxhash64,
)

from fleetposture.operators.joins import lookup_join

TILE_ROWS = 32


def group_into_tiles(df: DataFrame, group: Sequence[str], member: Column) -> DataFrame:
    """Collect ``member`` into tiles of about ``TILE_ROWS`` or more, returning ``group``, ``tile`` and ``members``.

    A very large group of n rows gets sqrt(n) tiles, which keeps the number of tile pairs linear in n. ``df`` is
    read twice, and members should be distinct within their group.
    """
    with_size = lookup_join(
        df, df.groupBy(*group).agg(count("*").alias("_size")), group, "inner"
    )
    tile_id = pmod(
        xxhash64(member), ceil(least(col("_size") / TILE_ROWS, sqrt("_size")))
    )
    return with_size.groupBy(*group, tile_id.alias("tile")).agg(
        collect_list(member).alias("members")
    )


def join_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pair every ``left`` tile with every ``right`` tile that matches on the join keys ``on``."""
    return lookup_join(
        rename_for_side(left, "left"), rename_for_side(right, "right"), on, "inner"
    )


def rename_for_side(tiles: DataFrame, side: str) -> DataFrame:
    return tiles.withColumnsRenamed({"tile": f"{side}_tile", "members": side})


def explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Return one row per ``left``/``right`` member pair. The explicit partition count prevents AQE coalescing."""
    num_partitions = int(
        tile_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = tile_pairs.repartition(num_partitions)
    return repartitioned.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
