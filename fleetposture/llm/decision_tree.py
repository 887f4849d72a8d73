"""A small decision tree classifier, trained by information gain and evaluated as a column expression.

Unlike a Spark ML model, an expression can classify array elements without exploding the array.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_depth: int
) -> Tree:
    """Fit a tree by splitting greedily until nodes are pure or ``max_depth`` is reached.

    Ties between splits go to the first feature. An empty or evenly balanced leaf predicts false.
    """
    majority = bool(2 * labels.sum() > len(labels))
    splits = [
        (
            _weighted_entropy(labels[values <= threshold])
            + _weighted_entropy(labels[values > threshold]),
            name,
            float(threshold),
        )
        for name, values in features.items()
        for threshold in (np.unique(values)[1:] + np.unique(values)[:-1]) / 2
    ]
    if max_depth == 0 or not splits or _weighted_entropy(labels) == 0:
        return majority
    _, name, threshold = min(splits, key=lambda split: split[0])
    low, high = (
        fit_tree(
            {key: values[mask] for key, values in features.items()},
            labels[mask],
            max_depth - 1,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return low if low == high else Split(name, threshold, low, high)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict_tree(tree.low, features)).otherwise(
        predict_tree(tree.high, features)
    )


def _weighted_entropy(labels: np.ndarray) -> float:
    """Return the entropy of ``labels`` multiplied by the number of labels."""
    counts = np.unique(labels, return_counts=True)[1]
    return float(counts @ np.log(len(labels) / counts))
