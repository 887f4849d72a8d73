"""Train online learners on Spark with iterative parameter mixing (McDonald, Hall and Mann, 2010).

Examples are partitioned into shards of bounded size. In each pass, every shard trains from the same initial state and
Spark averages the updates. Shard assignment and ordering depend only on the examples, so neither input partitioning
nor task retries affect the model.
"""

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod

from fleetposture.sinks.datasets import read_dataset, write_dataset
from fleetposture.storage import scratch_scope, materialize_and_clean_up

EXAMPLES_PER_SHARD = 2_500

Learner = Callable[[np.ndarray, pa.Table], None]


def train_with_parameter_mixing(
    examples: DataFrame, state: np.ndarray, learner: Learner, passes: int
) -> np.ndarray:
    """Train ``state`` (float32, one row per feature) on materialized ``examples`` with a random long ``draw`` column.

    ``learner`` updates a copy of the state in place from one shard, sorted by ``draw``. Each row is averaged only over
    the shards that updated it, so rare features are not diluted by shards that never saw them. Broadcast and collected
    data is bounded by the size of ``state``.
    """
    n_shards = max(math.ceil(examples.count() / EXAMPLES_PER_SHARD), 1)
    by_shard = (
        examples.withColumn("shard", pmod("draw", n_shards))
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
    )
    mean_delta = expr(
        f"array({', '.join(f'float(avg(change[{i}]))' for i in range(state.shape[1]))}) AS change"
    )
    spark, state = examples.sparkSession, state.copy()
    for _ in range(passes):
        with scratch_scope(spark), _broadcast_state(spark, state) as start:
            deltas = by_shard.applyInArrow(
                _make_shard_trainer(start, learner), "feature long, change array<float>"
            )
            averaged = materialize_and_clean_up(
                spark, "changes", partial(deltas.groupBy("feature").agg, mean_delta)
            ).toArrow()
        delta = averaged["change"].combine_chunks().flatten().to_numpy()
        state[averaged["feature"].to_numpy()] += delta.reshape(-1, state.shape[1])
    return state


def save_arrays(spark: SparkSession, folder: str, **arrays: np.ndarray) -> None:
    """Atomically save a model's arrays to a new ``folder`` on any storage that Spark can write to."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    write_dataset(
        spark.createDataFrame(pa.table({"npz": [archive.getvalue()]})),
        folder,
        "parquet",
    )


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(read_dataset(spark, folder, "parquet").first().npz)))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    combined = lists.combine_chunks()
    return np.split(
        combined.flatten().to_numpy(),
        np.cumsum(combined.value_lengths().to_numpy())[:-1],
    )


def _make_shard_trainer(
    start: Broadcast, learner: Learner
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(shard: pa.Table) -> pa.Table:
        state = start.value.copy()
        learner(state, shard.sort_by("draw"))
        state -= start.value
        updated_features = np.flatnonzero(state.any(axis=1))
        offsets = np.arange(len(updated_features) + 1) * state.shape[1]
        return pa.table(
            {
                "feature": updated_features,
                "change": to_list_array(state[updated_features].ravel(), offsets),
            }
        )

    return train_shard


@contextmanager
def _broadcast_state(spark: SparkSession, state: np.ndarray) -> Iterator[Broadcast]:
    broadcast = spark.sparkContext.broadcast(state)
    try:
        yield broadcast
    finally:
        broadcast.unpersist()
