"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is encoded as a binary code. A search expands the Hamming radius around the query's code one bit at a time,
looks up candidates in hash tables keyed by code substrings, and scores their original vectors. It stops once a vector
scoring as high as the current k-th neighbour would fall within the radius with the requested confidence. The radius
therefore adapts to each query, and buckets and candidate lists are never truncated.

Vectors that are null, empty or all zero, or that contain a null or non-finite value, are excluded from both the index
and the queries. Shorter vectors are zero-padded. Rows without a ``vec_id`` are dropped, the rest are deduplicated by
``vec_id``, and other columns are ignored.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from fleetposture.llm.binary_codes import (
    Rotation,
    MultiIndexHashTables,
    hamming_distance,
    lengths,
    compute_radius_by_angle,
)
from fleetposture.llm.training import load_arrays, save_arrays
from fleetposture.llm.vector_shards import (
    SHARD_ROWS,
    TopKBuffer,
    Shards,
    select_finite_vectors,
    to_matrix,
    get_matrix_shape,
    paired_dot_products,
)
from fleetposture.operators.joins import anti_join
from fleetposture.sinks.datasets import read_dataset, write_dataset
from fleetposture.storage import materialize, materialize_and_clean_up

NUM_NEIGHBOURS = 20
CONFIDENCE = 0.9


@dataclass(frozen=True)
class CodeTrainingSettings:
    """Settings for fitting the rotation on at most ``max_sample`` vectors. ``bits`` must be a multiple of 64."""

    bits: int = 128
    max_sample: int = 10_000
    iterations: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if self.bits <= 0 or self.bits % 64:
            raise ValueError("bits must be a positive multiple of 64")


@dataclass(frozen=True)
class HashIndex:
    """A vector index: a fitted ``rotation`` and materialized ``rows`` of ``vec_id``, ``vector`` and ``code``."""

    rotation: Rotation
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        settings: CodeTrainingSettings = CodeTrainingSettings(),
    ) -> "HashIndex":
        """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``). Empty input gives an empty index."""
        vectors = _select_nonzero_vectors(embeddings)
        num_vectors, dimensions = get_matrix_shape(vectors)
        id_hash = xxhash64(lit(settings.seed), "vec_id")
        downsampled = vectors.filter(
            pmod(id_hash, max(num_vectors // settings.max_sample, 1)) == 0
        )
        sample = (
            downsampled.orderBy(id_hash, "vec_id")
            .limit(settings.max_sample)
            .toArrow()["vector"]
        )
        rotation = Rotation.fit(
            to_matrix(sample, dimensions, float),
            settings.bits,
            settings.iterations,
            settings.seed,
        )
        return cls(
            rotation, materialize(_with_binary_codes(vectors, rotation), "codes")
        )

    def updated(self, embeddings: DataFrame) -> "HashIndex":
        """Return a new index with ``embeddings`` upserted by ``vec_id``. Only the incoming rows are encoded.

        An id with no valid vector, such as a null, is deleted from the index. The rotation is not refitted, so use
        ``recall`` to detect when drift calls for a new ``build``. Vectors with more dimensions are rejected.
        """
        vectors = _select_nonzero_vectors(embeddings)
        dimensions = len(self.rotation.centre)
        if get_matrix_shape(vectors)[1] > dimensions:
            raise ValueError(
                f"The index was built for vectors of at most {dimensions} dimensions"
            )
        unchanged = anti_join(
            self.rows, embeddings.select(col("vec_id").cast("long")), "vec_id"
        )
        return HashIndex(
            self.rotation,
            materialize(
                unchanged.unionByName(_with_binary_codes(vectors, self.rotation)),
                "codes",
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        confidence: float = CONFIDENCE,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has ``vec_id`` and ``embedding``, and a query never matches the row with its own id. The score is
        the inner product of the original vectors in double precision; ties go to the smaller id. If there are fewer
        than ``k`` other rows, all are returned.
        """
        if not 0 < confidence < 1:
            raise ValueError("confidence must lie between 0 and 1")
        radii = compute_radius_by_angle(self.rotation.axes.shape[1], confidence)
        return _find_nearest(
            self.rows,
            queries,
            partial(_HashedShard, rotation=self.rotation, radii=radii),
            k,
            shard_rows,
        )

    def search_exactly(self, queries: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
        """Like ``search``, but return the exact neighbours by scoring every row against every query."""
        return _find_nearest(
            self.rows,
            queries,
            partial(_BruteForceShard, dimensions=len(self.rotation.centre)),
            k,
            SHARD_ROWS,
        )

    def recall(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        confidence: float = CONFIDENCE,
    ) -> float:
        """Return the fraction of the exact neighbours of ``queries`` that ``search`` finds, or 1 if there are none."""
        retrieved = self.search(queries, k, confidence).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined = self.search_exactly(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.select(
            coalesce(try_divide(count("found"), count("*")), lit(1.0))
        ).first()[0]

    def save(self, folder: str) -> None:
        """Save the index to a new ``folder`` for later searches."""
        write_dataset(self.rows, f"{folder}/rows", "parquet")
        save_arrays(self.rows.sparkSession, f"{folder}/rotation", **vars(self.rotation))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HashIndex":
        rotation = Rotation(**load_arrays(spark, f"{folder}/rotation"))
        return cls(rotation, read_dataset(spark, f"{folder}/rows", "parquet"))


def _select_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return select_finite_vectors(embeddings).filter(
        exists("vector", lambda component: component != 0)
    )


def _with_binary_codes(vectors: DataFrame, rotation: Rotation) -> DataFrame:
    def encode(batch: pa.Array) -> pa.Array:
        codes = rotation.encode(to_matrix(batch, len(rotation.centre), float)).view(
            np.int64
        )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return vectors.withColumn("code", arrow_udf(encode, "array<long>")("vector"))


def _find_nearest(
    rows: DataFrame, queries: DataFrame, shard_factory: partial, k: int, shard_rows: int
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")

    def compute_top_k() -> DataFrame:
        query_vectors = _select_nonzero_vectors(queries).select(
            col("vec_id").alias("query_id"), "vector", lit(-math.inf).alias("floor")
        )
        top_k = Shards.of(rows, k + 1, shard_rows).best_rows(
            query_vectors, ["query_id"], shard_factory, k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    return materialize_and_clean_up(rows.sparkSession, "neighbours", compute_top_k)


class _HashedShard:
    def __init__(self, shard: pa.Table, rotation: Rotation, radii: np.ndarray):
        self._rotation = rotation
        self._radii = radii
        self._ids = shard["vec_id"].to_numpy()
        self._vectors = np.asfortranarray(
            to_matrix(shard["vector"], len(rotation.centre), float)
        )
        self._codes = to_matrix(shard["code"], rotation.axes.shape[1] // 64, np.uint64)
        self._tables = MultiIndexHashTables(self._codes)
        self._length_range = np.sort(lengths(self._vectors))[[0, -1]]
        self._offset_range = np.sort(lengths(rotation.offsets(self._vectors)))[[0, -1]]

    def __call__(self, queries: pa.Table, top_k: TopKBuffer) -> None:
        vectors = np.asfortranarray(
            to_matrix(queries["vector"], self._vectors.shape[1], float)
        )
        codes = self._rotation.encode(vectors)
        keys = self._tables.keys(codes)
        radius_for = partial(
            self._radius_for, lengths(vectors), lengths(self._rotation.offsets(vectors))
        )
        visited = queries["query_id"].to_numpy()[:, None] == self._ids

        radius, max_radii = 0, radius_for(top_k.floors)
        while len(active_queries := np.flatnonzero(max_radii >= radius)):
            active_idx, row_idx = self._tables.probe(keys[:, active_queries], radius)
            query_idx = active_queries[active_idx]
            in_radius = np.flatnonzero(
                hamming_distance(codes, query_idx, self._codes, row_idx)
                <= max_radii[query_idx]
            )
            unvisited = in_radius[~visited[query_idx[in_radius], row_idx[in_radius]]]
            query_idx = query_idx[unvisited]
            row_idx = row_idx[unvisited]
            visited[query_idx, row_idx] = True
            top_k.offer(
                query_idx,
                row_idx,
                paired_dot_products(vectors, query_idx, self._vectors, row_idx),
            )
            radius = radius + 1
            max_radii = radius_for(top_k.floors)

    def _radius_for(
        self, norms: np.ndarray, offset: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return the Hamming radius for the largest centred angle between a query and a row meeting its min score."""
        min_norm, max_norm = self._length_range
        with np.errstate(all="ignore"):
            cosine = np.nan_to_num(
                min_scores / norms / np.where(min_scores > 0, max_norm, min_norm),
                nan=-1,
            )
            sq_dist = 2 - 2 * cosine.clip(-1, 1)
            # Apply the law of cosines to the row whose distance from the centre maximises the angle.
            row_offset = np.sqrt(np.maximum(offset**2 - sq_dist, 0)).clip(
                *self._offset_range
            )
            centred_cos = np.where(
                offset * row_offset > 1e-9,
                (offset**2 + row_offset**2 - sq_dist) / (2 * offset * row_offset),
                -1,
            )
        return self._radii[
            np.ceil(
                np.arccos(centred_cos.clip(-1, 1)) / np.pi * (len(self._radii) - 1)
            ).astype(int)
        ]


class _BruteForceShard:
    def __init__(self, shard: pa.Table, dimensions: int):
        self._ids = shard["vec_id"].to_numpy()
        self._vectors = np.asfortranarray(to_matrix(shard["vector"], dimensions, float))

    def __call__(self, queries: pa.Table, top_k: TopKBuffer) -> None:
        vectors = to_matrix(queries["vector"], self._vectors.shape[1], float)
        scores = sum(map(np.outer, vectors.T, self._vectors.T))
        query_idx, row_idx = np.nonzero(
            queries["query_id"].to_numpy()[:, None] != self._ids
        )
        top_k.offer(query_idx, row_idx, scores[query_idx, row_idx])
