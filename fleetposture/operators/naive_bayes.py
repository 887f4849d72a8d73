"""A naive Bayes classifier that stores its model as a DataFrame.

Training is one aggregation and scoring is one join, so the vocabulary scales with the data and is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    explode,
    floor,
    lit,
    ln,
    log1p,
    sort_array,
    struct,
    when,
)

from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize

# Added to every row. Its weights are the log priors, and it ensures that every label gets a score.
_BIAS_FEATURE = ""

# Weights are integer multiples of this unit, so their sums do not depend on the order in which Spark adds them.
_FIXED_POINT_UNIT = 1e-9


def fit_weights(train_df: DataFrame, smoothing: float) -> DataFrame:
    """Fit a ``weight`` per ``feature`` and ``label`` from rows with a ``label`` and non-empty string ``features``.

    Each feature gets ``smoothing`` pseudo-counts, distributed across labels in proportion to their priors.
    Unseen (feature, label) pairs therefore have zero weight and need no row.
    """
    counts = materialize(
        _explode_features(train_df, "label").groupBy("feature", "label").count(),
        "counts",
    )
    label_counts = counts.filter(col("feature") == _BIAS_FEATURE)
    priors = label_counts.select(
        "label",
        (col("count") / label_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    feature_weight = log1p(col("count") / (col("prior") * smoothing))
    weight = when(col("feature") == _BIAS_FEATURE, ln("prior")).otherwise(
        feature_weight
    )
    return lookup_join(counts, priors, "label", "inner").select(
        "feature", "label", floor(weight / _FIXED_POINT_UNIT).alias("weight")
    )


def predict_probabilities(df: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Return ``chances`` per distinct ``key``: each ``label`` with its probability (``chance``), most likely first.

    The result is empty if ``weights`` is empty.
    """
    scores = (
        lookup_join(_explode_features(df, key), weights, "feature", "inner")
        .groupBy(key, "label")
        .agg((F.sum("weight") * -_FIXED_POINT_UNIT).alias("cost"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("cost", "label"))).alias("ranked"))
    )
    odds = "exp(ranked[0].cost - entry.cost)"
    return scores.selectExpr(
        key, "ranked", f"aggregate(ranked, 0D, (sum, entry) -> sum + {odds}) AS total"
    ).selectExpr(
        key,
        f"transform(ranked, entry -> struct(entry.label AS label, {odds} / total AS chance)) AS chances",
    )


def _explode_features(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key, explode(array_union("features", lit([_BIAS_FEATURE]))).alias("feature")
    )
