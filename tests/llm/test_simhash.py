import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from fleetposture.llm import hamming_balls
from fleetposture.llm.hamming_balls import find_hamming_edges
from fleetposture.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    table,
)

MASK_64 = (1 << 64) - 1


def signed(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        )
    )


def hamming_distance(left, right):
    return ((left ^ right) & MASK_64).bit_count()


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "é é é",
        "É É É",
        "a b c d",
        " ".join(generate_words(rng, 70_000, vocabulary=3)),
    ]
    for _ in range(4):
        words = generate_words(rng, 300)
        for _ in range(12):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = find_component_roots(fingerprints, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root_id]) > 3
        for doc_id, root_id in roots.items()
    )

    actual = collect_by_id(find_near_duplicate_groups(make_documents(spark, texts)))
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        doc_id: (fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints
    }


@pytest.mark.parametrize("radius", range(6))
def test_hamming_edges_form_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, MASK_64}
    for _ in range(150):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([radius, radius + 1, 1]))
            ),
        }
    fingerprints = sorted(
        map(
            signed,
            fingerprints
            | {0x5555 << 30 ^ rng.getrandbits(9) << 28 for _ in range(100)},
        )
    )
    edges = find_hamming_edges(
        table(
            spark, [(fingerprint,) for fingerprint in fingerprints], fingerprint="int64"
        ),
        radius,
    ).collect()
    pairs_within_radius = {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    }
    assert len(set(edges)) == len(edges)
    assert set(edges) <= pairs_within_radius
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, pairs_within_radius
    )


def test_two_stage_shuffle_finds_same_edges_as_single_stage(spark, monkeypatch):
    rng = random.Random(6)
    centres = [rng.getrandbits(63) for _ in range(60)]
    fingerprints = {centre ^ 7 << rng.randrange(60) for centre in centres} | set(
        centres
    )
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], fingerprint="int64"
    )
    single_stage_edges = sorted(find_hamming_edges(fingerprints_df, 3).collect())
    monkeypatch.setattr(hamming_balls, "VARIANTS_PER_TASK", 12_000)
    monkeypatch.setattr(hamming_balls, "MAX_FAN_OUT", 4)
    assert (
        sorted(find_hamming_edges(fingerprints_df, 3).collect()) == single_stage_edges
        and len(single_stage_edges) == 60
    )


@pytest.mark.parametrize(
    ("fingerprints", "per_row"), [(250_000, 8_000), (14_000_000, 150), (10**9, 1_500)]
)
def test_shuffle_rows_pack_many_variants_at_scale(fingerprints, per_row):
    flip_masks, required_bits = hamming_balls._build_flip_masks(3)
    fingerprints_per_task = hamming_balls.VARIANTS_PER_TASK // len(flip_masks)
    n_tasks = fingerprints // fingerprints_per_task
    input_batch = pa.record_batch(
        {
            "fingerprint": np.random.default_rng(1).integers(
                -(2**63), 2**63, fingerprints_per_task
            )
        }
    )
    (packed_batch,) = hamming_balls._generate_variants(
        [input_batch],
        flip_masks,
        required_bits,
        n_tasks,
        hamming_balls.tasks_per_group(n_tasks),
    )
    assert (
        packed_batch["variants"].total_values_length / 8 / len(packed_batch) > per_row
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = make_documents(
        spark,
        ["a b c"] * 3 + ["A  b c", "x y z", None, "", "p q r"],
        ids=[5, 5, 6, 7, 8, 9, 10, None],
    )
    deduplicated = drop_near_duplicates(
        docs.withColumns({"fingerprint": lit("own"), "component_id": create_map()})
    )
    assert sorted(deduplicated.collect()) == [
        (5, "a b c", "own", {}),
        (8, "x y z", "own", {}),
        (9, None, "own", {}),
    ]
