"""Fuzzy matching of names at edit distance 1, without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein


def match_one_edit_apart(
    df: DataFrame, other: DataFrame, name_col: str, within: str
) -> DataFrame:
    """Pair each distinct ``name_col`` value in ``df`` with every ``neighbour`` in ``other`` at Levenshtein distance 1.

    Both names must share the blocking key ``within``. An edit inserts, deletes or replaces one character, so the names
    match once a wildcard takes that position. Names are therefore joined on all their wildcard patterns, about two per
    character. The join only pairs names within one edit of each other, regardless of group size.
    """
    left = _wildcard_patterns(df, name_col, within)
    right = _wildcard_patterns(other, name_col, within).withColumnRenamed(
        name_col, "neighbour"
    )
    pairs = left.join(right, [within, "form"]).filter(
        levenshtein(name_col, "neighbour", threshold=1) == 1
    )
    return pairs.select(within, name_col, "neighbour").distinct()


def _wildcard_patterns(df: DataFrame, name_col: str, within: str) -> DataFrame:
    """Hash each name's wildcard patterns. Even positions insert the wildcard; odd positions replace a character."""
    prefix = f"left({name_col}, place DIV 2)"
    suffix = f"substring({name_col}, (place + 1) DIV 2 + 1)"
    return (
        df.select(within, name_col)
        .distinct()
        .selectExpr(
            within, name_col, f"explode(sequence(0, 2 * length({name_col}))) AS place"
        )
        .selectExpr(within, name_col, f"xxhash64({prefix}, {suffix}) AS form")
    )
