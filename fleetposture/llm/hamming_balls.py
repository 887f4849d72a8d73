"""Link 64-bit fingerprints within a small Hamming distance, using a meet-in-the-middle search.

Each fingerprint emits all its variants within half the radius, rounded down, so nearby fingerprints collide on a shared
variant. An odd radius leaves one more bit to cover. In that case most of the differing bits lie in one 32-bit half, and
exactly one of the two fingerprints has the lowest of those bits set. Each fingerprint therefore also emits the variants
with one extra flipped bit where all flips lie in the same half and the lowest one clears a bit. At radius 3 this gives
about 561 variants, compared with 2,081 for the full Hamming ball of radius 2, without missing any pair.

Each variant comes from a bounded number of distinct fingerprints, so there are no hot keys. Variants are shuffled by
hash at ten bytes each, packed into one row per batch and destination task. With very many tasks these rows would be
nearly empty, so the shuffle then runs in two stages: first to one of a few task groups, then to a task in that group.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from fleetposture.llm.word_arrays import changes

MAX_RADIUS = 5
VARIANTS_PER_TASK = 1 << 21

# Slightly above VARIANTS_PER_TASK, so that a task's entire input is packed in one batch.
VARIANTS_PER_BATCH = VARIANTS_PER_TASK * 9 // 8

# Maximum number of tasks that a batch is split across in a single shuffle.
MAX_FAN_OUT = 1 << 15

_PACKED_SCHEMA = "task int, variants binary, flips binary"
_HALVES = (range(32), range(32, 64))
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return distinct, verified edges (``left``, ``right``) between fingerprints within Hamming distance ``radius``.

    ``fingerprints`` must be a materialized column of distinct longs. Any two within the radius are linked directly or
    through a third. Fingerprints that share a variant are linked to the one nearest that variant rather than pairwise,
    which gives the same connected components.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    flips, required = _build_flip_masks(radius)
    # Set the task count explicitly: AQE cannot predict that each 8-byte fingerprint expands to thousands of bytes.
    tasks = math.ceil(max(fingerprints.count(), 1) * len(flips) / VARIANTS_PER_TASK)
    group_size = tasks_per_group(tasks)

    def repack_by_task(packed: pa.Table) -> pa.Table:
        variants, flip_indices = _unpack_variants(packed)
        return pa.Table.from_batches(
            [_pack_by_task(variants, flip_indices, _assign_partitions(variants, tasks))]
        )

    def find_edges(packed: pa.Table) -> pa.Table:
        return _find_collisions(*_unpack_variants(packed), flips, radius)

    def group_by_task(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(tasks, col("task")).groupBy("task")

    repartitioned = fingerprints.toDF("fingerprint").repartition(tasks, "fingerprint")
    packed = repartitioned.mapInArrow(
        partial(
            _generate_variants,
            flips=flips,
            required=required,
            tasks=tasks,
            group=group_size,
        ),
        _PACKED_SCHEMA,
    )
    if group_size > 1:
        packed = group_by_task(packed).applyInArrow(repack_by_task, _PACKED_SCHEMA)
    return (
        group_by_task(packed)
        .applyInArrow(find_edges, "left long, right long")
        .distinct()
    )


def tasks_per_group(tasks: int) -> int:
    """Return 1 if a single shuffle is enough, else the square root of ``tasks`` to balance both stages' fan-out."""
    return 1 if tasks <= MAX_FAN_OUT else math.isqrt(tasks)


def _build_flip_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XOR masks, fewest bits first, and the bit each requires a fingerprint to have set (0 if none)."""
    half_radius = radius // 2
    masks = [
        (_build_bitmask(bits), 0)
        for size in range(half_radius + 1)
        for bits in combinations(range(64), size)
    ]
    if radius % 2:
        masks += [
            (_build_bitmask(bits), 1 << bits[0])
            for half in _HALVES
            for bits in combinations(half, half_radius + 1)
        ]
    return tuple(np.array(column, np.uint64) for column in zip(*masks))


def _build_bitmask(bits: tuple[int, ...]) -> int:
    return sum(1 << bit for bit in bits)


def _generate_variants(
    batches: Iterator[pa.RecordBatch],
    flips: np.ndarray,
    required: np.ndarray,
    tasks: int,
    group: int,
) -> Iterator[pa.RecordBatch]:
    """Yield variants packed by destination task. If ``group > 1``, each batch picks one intermediate task per group."""
    for batch in batches:
        num_chunks = math.ceil(len(batch) * len(flips) / VARIANTS_PER_BATCH)
        for fingerprints in np.array_split(
            batch["fingerprint"].to_numpy().view(np.uint64)[:, None], num_chunks
        ):
            is_applicable = fingerprints & required == required
            variants = (fingerprints ^ flips)[is_applicable]
            flip_indices = np.broadcast_to(
                np.arange(len(flips), dtype=np.uint16), is_applicable.shape
            )[is_applicable]
            yield _pack_by_task(
                variants,
                flip_indices,
                _assign_partitions(variants, tasks) // group * group
                + _assign_partitions(fingerprints[0], group),
            )


def _assign_partitions(variants: np.ndarray, tasks: int) -> np.ndarray:
    return ((variants ^ variants >> 32) * _HASH_MULTIPLIER >> 24) % tasks


def _pack_by_task(
    variants: np.ndarray, flip_indices: np.ndarray, tasks: np.ndarray
) -> pa.RecordBatch:
    tasks = tasks.astype(np.min_scalar_type(tasks.max()))
    order = np.argsort(tasks, kind="stable")
    group_starts = np.flatnonzero(changes(tasks[order]))
    packed = {
        "variants": _pack_values(variants[order], group_starts),
        "flips": _pack_values(flip_indices[order], group_starts),
    }
    return pa.record_batch(
        {"task": tasks[order[group_starts]].astype(np.int32), **packed}
    )


def _find_collisions(
    variants: np.ndarray, flip_indices: np.ndarray, flips: np.ndarray, radius: int
) -> pa.Table:
    order = np.argsort(variants)
    is_group_start = changes(variants[order])
    collisions = order[~(is_group_start & np.roll(is_group_start, -1))]
    collisions = collisions[
        np.lexsort((flip_indices[collisions], variants[collisions]))
    ]
    fingerprints = variants[collisions] ^ flips[flip_indices[collisions]]
    is_group_start = changes(variants[collisions])
    nearest = fingerprints[is_group_start][np.cumsum(is_group_start) - 1]
    is_edge = ~is_group_start & (np.bitwise_count(fingerprints ^ nearest) <= radius)
    edges = np.unique(
        np.sort(
            np.stack([nearest[is_edge], fingerprints[is_edge]]).view(np.int64), axis=0
        ),
        axis=1,
    )
    return pa.table({"left": edges[0], "right": edges[1]})


def _pack_values(values: np.ndarray, group_starts: np.ndarray) -> pa.Array:
    offsets = (np.append(group_starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(group_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack_variants(packed: pa.Table) -> tuple[np.ndarray, ...]:
    dtypes = {"variants": np.uint64, "flips": np.uint16}
    return tuple(
        np.frombuffer(b"".join(packed[name].to_numpy()), dtype)
        for name, dtype in dtypes.items()
    )
