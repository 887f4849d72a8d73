"""Set similarity self-join that avoids comparing all pairs.

Identical sets are deduplicated first, so a large group of duplicates adds no search cost. The distinct sets are
bucketed by MinHash bands (Broder, 1997), and exact similarity is computed only for sets that share a bucket. Oversized
buckets of loosely related sets are split by prefix filtering (Bayardo et al., 2007), which adds no false negatives.

A set too large for one row is never collected into an array. It can only match other very large sets, and those few
are compared by joining on token. All pairwise expansion within a group is tiled to spread it over many tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    md5,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from fleetposture.operators.hot_keys import find_hot_keys
from fleetposture.operators.joins import anti_join, semi_join, lookup_join
from fleetposture.operators.tiles import (
    rename_for_side,
    join_tiles,
    explode_tile_pairs,
    group_into_tiles,
)
from fleetposture.storage import materialize

HASHES_PER_BAND = 8
LARGE_BUCKET_THRESHOLD = 100
TOKENS_PER_ROW = 100_000


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    *,
    min_size: int = 1,
    false_negative_rate: float = 0.005,
    crowded: int = LARGE_BUCKET_THRESHOLD,
    tokens_per_row: int = TOKENS_PER_ROW,
) -> DataFrame:
    """Find pairs of sets with Jaccard similarity of at least ``threshold``, given rows of ``id`` and 64-bit ``token``.

    Returns ``left_id`` < ``right_id``, the number of ``shared`` tokens and the exact ``similarity``. A pair exactly at
    the threshold is missed with probability ``false_negative_rate``. More similar pairs are missed less often, and
    identical sets are always found. Tokens must be hashes, so that their bits are well mixed.
    """
    large_sets = _large_sets(members, more_than=math.floor(tokens_per_row * threshold))
    if large_sets is None:
        return _find_small_set_pairs(
            members, threshold, min_size, false_negative_rate, crowded
        )
    small_sets = anti_join(
        members, large_sets.filter(col("size") > tokens_per_row), "id"
    )
    pairs = _find_small_set_pairs(
        small_sets, threshold, min_size, false_negative_rate, crowded
    )
    return pairs.unionByName(
        _find_large_set_pairs(
            large_sets.filter(col("size") >= min_size), threshold, tokens_per_row
        )
    )


def set_fingerprints(members: DataFrame) -> DataFrame:
    """Return each ``id`` with its set ``size`` and a 128-bit ``fingerprint`` that is the same for identical sets."""
    fingerprint = array(bit_xor("token"), bit_xor(xxhash64("token")))
    return (
        members.distinct()
        .groupBy("id")
        .agg(count("*").alias("size"), fingerprint.alias("fingerprint"))
    )


def _large_sets(members: DataFrame, more_than: int) -> DataFrame | None:
    """Return the distinct members and ``size`` of the sets larger than ``more_than``, or None if there are none."""
    hot_ids = find_hot_keys(members, ["id"], more_than)
    if hot_ids is None:
        return None
    tokens = materialize(semi_join(members, hot_ids, "id").distinct(), "members")
    sizes = (
        tokens.groupBy("id")
        .agg(count("*").alias("size"))
        .filter(col("size") > more_than)
    )
    return None if sizes.isEmpty() else lookup_join(tokens, sizes, "id", "inner")


def _find_large_set_pairs(
    large_sets: DataFrame, threshold: float, tokens_per_row: int
) -> DataFrame:
    token_matches = _size_filtered_pairs(large_sets, "token", "id", threshold)
    token_matches = token_matches.filter(
        greatest("left_size", "right_size") > tokens_per_row
    )
    overlaps = token_matches.groupBy(
        "left_id", "right_id", "left_size", "right_size"
    ).agg(count("*").alias("shared"))
    return _filter_by_similarity(overlaps, threshold).select(
        "left_id", "right_id", "shared", "similarity"
    )


def _find_small_set_pairs(
    members: DataFrame,
    threshold: float,
    min_size: int,
    false_negative_rate: float,
    crowded: int,
) -> DataFrame:
    token_sets = members.groupBy("id").agg(
        sort_array(collect_set("token")).alias("tokens")
    )
    fingerprint = unhex(md5(col("tokens").cast("string")))
    sets_by_id = materialize(
        token_sets.filter(size("tokens") >= min_size).withColumn(
            "fingerprint", fingerprint
        ),
        "sets",
    )
    distinct_sets = materialize(
        sets_by_id.groupBy("fingerprint").agg(
            any_value("tokens").alias("tokens"), count("*").alias("copies")
        ),
        "sets",
    )
    similar_pairs = _verify_candidates(
        _candidates(distinct_sets, threshold, false_negative_rate, crowded),
        distinct_sets,
        threshold,
    )
    identical_pairs = distinct_sets.filter("copies > 1").selectExpr(
        "fingerprint AS left_set",
        "fingerprint AS right_set",
        "bigint(size(tokens)) AS shared",
        "1D AS similarity",
    )

    id_tiles = materialize(
        group_into_tiles(
            sets_by_id.select("fingerprint", "id"), ["fingerprint"], col("id")
        ),
        "tiles",
    )
    pairs = similar_pairs.unionByName(identical_pairs)
    for side in ("left", "right"):
        tiles = rename_for_side(id_tiles, side).withColumnRenamed(
            "fingerprint", f"{side}_set"
        )
        pairs = lookup_join(pairs, tiles, f"{side}_set", "inner")
    return (
        explode_tile_pairs(pairs)
        .filter("left_set <> right_set OR left < right")
        .selectExpr(
            "least(left, right) AS left_id",
            "greatest(left, right) AS right_id",
            "shared",
            "similarity",
        )
    )


def _candidates(
    sets: DataFrame, threshold: float, false_negative_rate: float, crowded: int
) -> DataFrame:
    band_match_prob = threshold**HASHES_PER_BAND
    num_bands = (
        1
        if band_match_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
    )
    entries = sets.select(
        "fingerprint",
        size("tokens").alias("size"),
        explode(_band_keys(num_bands)).alias("bucket"),
    )
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("occupants"))
        .filter("occupants > 1")
    )
    entries = materialize(
        lookup_join(entries, bucket_sizes, "bucket", "inner"), "buckets"
    )

    large_bucket_entries = entries.filter(col("occupants") > crowded)
    if not large_bucket_entries.isEmpty():
        prefix_tokens = _prefix_filter_tokens(
            semi_join(sets, large_bucket_entries, "fingerprint"), threshold
        )
        rebucketed = (
            large_bucket_entries.join(prefix_tokens, "fingerprint")
            .withColumn("bucket", xxhash64("bucket", "token"))
            .drop("token")
        )
        entries = entries.filter(col("occupants") <= crowded).unionByName(rebucketed)

    pairs = _size_filtered_pairs(
        entries.withColumnRenamed("fingerprint", "set"), "bucket", "set", threshold
    )
    return pairs.select("left_set", "right_set").distinct()


def _size_filtered_pairs(
    df: DataFrame, group: str, id_col: str, threshold: float
) -> DataFrame:
    """Pair a group's rows whose sizes allow a match, prefixing ``id_col`` and ``size`` with ``left_``/``right_``."""
    tiles = group_into_tiles(
        df.select(group, id_col, "size"), [group], struct(id_col, "size")
    )
    fields = (
        f"{side}.{field} AS {side}_{field}"
        for side in ("left", "right")
        for field in (id_col, "size")
    )
    pairs = explode_tile_pairs(join_tiles(tiles, tiles, [group])).selectExpr(*fields)
    sizes_compatible = (
        least("left_size", "right_size") / greatest("left_size", "right_size")
        >= threshold
    )
    return pairs.filter(
        (col(f"left_{id_col}") < col(f"right_{id_col}")) & sizes_compatible
    )


def _band_keys(num_bands: int) -> Column:
    """Hash ``tokens`` to one LSH bucket key per band. A MinHash's collision probability is the Jaccard similarity."""
    hash_params = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, HASHES_PER_BAND, 2), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        tokens = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((num_bands, len(sets)), dtype=np.uint64)
        for key, band_params in zip(keys, hash_params):
            for mask, multiplier in band_params:
                key += np.minimum.reduceat((tokens ^ mask) * multiplier, starts)
        output_offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(output_offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys("tokens")


def _prefix_filter_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: enough of its rarest tokens that two sets meeting ``threshold`` must share one."""
    members = sets.select("fingerprint", explode("tokens").alias("token"))
    with_counts = lookup_join(
        members, members.groupBy("token").count(), "token", "inner"
    )
    sorted_tokens = with_counts.groupBy("fingerprint").agg(
        sort_array(collect_list(struct("count", "token"))).alias("all")
    )
    prefix_length = size("all") - ceil(size("all") * threshold - 1e-9).cast("int") + 1
    return sorted_tokens.select(
        "fingerprint", explode(F.slice("all.token", 1, prefix_length)).alias("token")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    for side in ("left", "right"):
        token_lookup = sets.selectExpr(
            f"fingerprint {side}_set",
            f"tokens {side}_tokens",
            f"size(tokens) {side}_size",
        )
        candidates = lookup_join(candidates, token_lookup, f"{side}_set", "inner")
    overlaps = candidates.withColumn(
        "shared", size(array_intersect("left_tokens", "right_tokens")).cast("bigint")
    )
    return _filter_by_similarity(overlaps, threshold).select(
        "left_set", "right_set", "shared", "similarity"
    )


def _filter_by_similarity(overlaps: DataFrame, threshold: float) -> DataFrame:
    similarity = expr("shared / (left_size + right_size - shared)")
    return overlaps.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )
