"""Sharded top-k search over a table of vectors.

Rows are hash-partitioned by id into shards of bounded size, so frequent vectors or labels cannot cause skew. Each task
indexes one shard and searches it for one block of queries. Shards are processed in waves of increasing size, and each
wave uses the scores from earlier waves as thresholds. Later searches therefore prune more and return few rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fleetposture.llm.corpus import deduplicate_by_id
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.storage import materialize, materialize_and_clean_up

SHARD_ROWS = 1 << 15
SHARD_COMPONENTS = 1 << 22

# Small tables are still split into this many shards, provided each has enough rows to justify a task.
MIN_SHARDS = 16
MIN_SHARD_ROWS = 256

FIRST_WAVE_SHARDS = 4
WAVE_GROWTH_FACTOR = 8
TASKS_PER_WAVE = 1 << 14

# Limits the query batch size so that a full query-by-row score matrix would fit in a task's memory.
PAIRS_PER_BATCH = 1 << 20


class TopKBuffer:
    """Tracks the top ``keep`` rows per query in a batch, by row index within a shard. Ties go to the lower index.

    ``floors`` holds each query's minimum score. Once a query is ``full``, this is the score of its lowest-ranked row.
    """

    def __init__(self, min_scores: np.ndarray, full: np.ndarray, keep: int):
        self.floors = min_scores.copy()
        self.full = full.copy()
        self._keep = keep
        self.queries = np.empty(0, np.int64)
        self.rows = np.empty(0, np.int64)
        self.scores = min_scores[:0]

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate (query, row) pairs into the buffer. Each pair must be offered at most once."""
        mask = scores >= self.floors[query_idx]
        merged = zip(
            (self.queries, self.rows, self.scores),
            (query_idx[mask], row_idx[mask], scores[mask]),
        )
        query_idx, row_idx, scores = map(np.concatenate, merged)
        order = np.lexsort((row_idx, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self._keep]
        kth = order[ranks == self._keep - 1]
        self.queries, self.rows, self.scores = (
            query_idx[top_k],
            row_idx[top_k],
            scores[top_k],
        )
        self.floors[query_idx[kth]], self.full[query_idx[kth]] = scores[kth], True


Search = Callable[[pa.Table, TopKBuffer], None]
"""Searches a shard for a batch of queries and adds the candidates to their top-k buffer."""


@dataclass(frozen=True)
class Shards:
    """Materialized ``rows`` with ``vec_id`` and ``vector``, in ``count`` shards of up to about ``capacity`` rows."""

    rows: DataFrame
    count: int
    capacity: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame, max_copies: int, max_rows: int = SHARD_ROWS) -> "Shards":
        """Build shards, keeping only the first ``max_copies`` of any rows that are identical except for their id."""
        capped = top_n_per_key(df, df.drop("vec_id").columns, asc("vec_id"), max_copies)
        materialized = materialize_and_clean_up(
            df.sparkSession, "shards", lambda: capped
        )
        num_rows, dimensions = get_matrix_shape(materialized)
        capacity = max(min(max_rows, SHARD_COMPONENTS // dimensions), 1)
        num_shards = max(
            math.ceil(num_rows / capacity),
            min(math.ceil(num_rows / MIN_SHARD_ROWS), MIN_SHARDS),
            1,
        )
        return cls(materialized, num_shards, capacity, dimensions)

    def best_rows(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        index_shard: Callable[[pa.Table], Search],
        keep: int,
    ) -> DataFrame:
        """Return ``keys``, ``vec_id``, ``score`` and 1-based ``rank`` for the top ``keep`` rows of each query.

        Ties go to the smaller id. The ``floor`` column of ``queries`` sets the minimum score and the score data type.
        """
        queries = materialize(queries.withColumn("full", lit(False)), "queries")
        num_blocks = max(math.ceil(queries.count() / self.capacity), 1)
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("score"), "vec_id")
        )

        def run_wave(wave: range, previous: DataFrame | None) -> DataFrame:
            if previous is None:
                matches = self._search(
                    wave, queries, num_blocks, keys, index_shard, keep
                )
            else:
                kth_scores = previous.filter(col("rank") == keep).select(*keys, "score")
                thresholds = {
                    "floor": coalesce("score", "floor"),
                    "full": isnotnull("score"),
                }
                narrowed = (
                    queries.join(kth_scores, list(keys), "left")
                    .withColumns(thresholds)
                    .drop("score")
                )
                matches = self._search(
                    wave, narrowed, num_blocks, keys, index_shard, keep
                ).union(previous.drop("rank"))
            return matches.withColumn("rank", rank).filter(col("rank") <= keep)

        top_k = None
        for wave in _plan_waves(self.count, num_blocks):
            top_k = materialize_and_clean_up(
                queries.sparkSession, "best-rows", partial(run_wave, wave, top_k)
            )
        return top_k

    def _search(
        self,
        wave: range,
        queries: DataFrame,
        num_blocks: int,
        keys: Sequence[str],
        index_shard: Callable,
        keep: int,
    ) -> DataFrame:
        """Search the shards in ``wave``, using one task per (shard, query block) pair."""
        num_tasks = len(wave) * num_blocks
        shard = (pmod(xxhash64("vec_id"), self.count) - wave.start).cast("int")
        block = pmod(F.hash(keys[0]), num_blocks)
        vectors = self.rows.filter(shard.between(0, len(wave) - 1))
        sides = (
            queries.withColumn(
                "task", explode(sequence(block, lit(num_tasks - 1), lit(num_blocks)))
            ),
            vectors.withColumn(
                "task",
                explode(
                    sequence(shard * num_blocks, shard * num_blocks + (num_blocks - 1))
                ),
            ),
        )
        query_groups, shard_groups = (
            side.repartitionById(num_tasks, col("task")).groupBy("task")
            for side in sides
        )
        template = queries.select(
            *keys, lit(0).cast("long").alias("vec_id"), col("floor").alias("score")
        )
        return query_groups.cogroup(shard_groups).applyInArrow(
            _make_search_task(list(keys), index_shard, keep),
            template.schema.toNullable(),
        )


def select_finite_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``extra_cols`` where ``embedding`` is non-null and has only finite values.

    Ids are handled by ``deduplicate_by_id``.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector"), *extra_cols
    )
    return deduplicate_by_id(vectors, "vec_id").filter(
        forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length (at least 1)."""
    return tuple(
        df.select(F.count("*"), greatest(F.max(size("vector")), lit(1))).first()
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type
) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    fixed_size = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return (
        pc.list_flatten(fixed_size)
        .fill_null(0)
        .to_numpy()
        .astype(dtype)
        .reshape(-1, dimensions)
    )


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot products of ``left[left_idx]`` and ``right[right_idx]``, summed in order so equal vectors tie."""
    sums = np.zeros(len(left_idx), left.dtype)
    for left_col, right_col in zip(left.T, right.T):
        sums += left_col[left_idx] * right_col[right_idx]
    return sums


def _plan_waves(num_shards: int, num_blocks: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        end = min(
            max(start * WAVE_GROWTH_FACTOR, FIRST_WAVE_SHARDS),
            start + math.ceil(TASKS_PER_WAVE / num_blocks),
            num_shards,
        )
        yield range(start, end)
        start = end


def _make_search_task(
    keys: list[str], index_shard: Callable[[pa.Table], Search], keep: int
) -> Callable:
    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        def build_result(
            matched_queries: pa.Table, ids: pa.ChunkedArray, scores: pa.Array
        ) -> pa.Table:
            return (
                matched_queries.select(keys)
                .append_column("vec_id", ids)
                .append_column("score", scores)
            )

        if not len(queries) or not len(shard):
            return build_result(queries[:0], shard["vec_id"][:0], queries["floor"][:0])
        queries = queries.sort_by(keys[0])
        shard = shard.sort_by("vec_id")
        search = index_shard(shard)
        batch_size = math.ceil(PAIRS_PER_BATCH / len(shard))
        results = []
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            top_k = TopKBuffer(
                batch["floor"].to_numpy(), batch["full"].to_numpy(), keep
            )
            search(batch, top_k)
            matched_queries = batch.select(keys).take(top_k.queries)
            results.append(
                build_result(
                    matched_queries,
                    shard["vec_id"].take(top_k.rows),
                    pa.array(top_k.scores),
                )
            )
        return pa.concat_tables(results)

    return search_shard
