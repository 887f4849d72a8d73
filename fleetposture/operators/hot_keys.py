"""Detect hot keys, which have too many rows for one task, and process them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize

HOT_KEY_THRESHOLD = 10_000

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], more_than: int = HOT_KEY_THRESHOLD
) -> DataFrame | None:
    """Materialize and return the non-null keys whose row count exceeds ``more_than``, or ``None`` if there are none."""
    counts = df.select(*keys).dropna().groupBy(*keys).count()
    hot_keys = materialize(
        counts.filter(col("count") > more_than).drop("count"), "hot-keys"
    )
    return None if hot_keys.isEmpty() else hot_keys


def transform_with_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None, *, ordinary: Transform, split: Transform
) -> DataFrame:
    """Apply ``split`` to rows matching ``hot_keys`` and ``ordinary`` to the rest, then union the results."""
    if hot_keys is None:
        return ordinary(df)
    regular_df, hot_df = (
        lookup_join(df, hot_keys, hot_keys.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df).unionByName(split(hot_df))
