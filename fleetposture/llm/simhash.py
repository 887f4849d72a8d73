"""Near-duplicate detection with SimHash (Charikar, 2002): texts sharing most shingles have similar 64-bit hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fleetposture.llm.corpus import deduplicate_by_id
from fleetposture.llm.hamming_balls import find_hamming_edges
from fleetposture.llm.word_arrays import (
    TokenizedTexts,
    concat_ranges,
    make_text_udf,
    xxh64,
)
from fleetposture.operators.components import connected_components
from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize, materialize_and_clean_up

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a signed long: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text with
    fewer than ``shingle`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return make_text_udf(partial(_compute_simhash_batch, shingle=shingle), "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (lowest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so a group of exact duplicates costs the same as one document. Null and blank texts are duplicates of each
    other. Ids are handled by ``deduplicate_by_id``; other columns are ignored.
    """

    def compute() -> DataFrame:
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        fingerprints = materialize(
            texts.select(
                "doc_id", compute_simhash(col("text"), shingle).alias("fingerprint")
            ),
            "prints",
        )
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
            "classes",
        )
        edges = find_hamming_edges(nodes.select("fingerprint"), max_distance)
        components = connected_components(edges, "left", "right").withColumnRenamed(
            "node", "fingerprint"
        )
        component = coalesce("component", "fingerprint")
        labelled_nodes = nodes.join(components, "fingerprint", "left").withColumn(
            "component", component
        )
        component_ids = labelled_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = lookup_join(labelled_nodes, component_ids, "component").select(
            "fingerprint", "component_id"
        )
        return lookup_join(fingerprints, assignments, "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )

    return materialize_and_clean_up(docs.sparkSession, "near-duplicates", compute)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group: the document with the lowest id, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, **options).filter(
        "doc_id <> component_id"
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")


def _compute_simhash_batch(texts: pa.Array, shingle: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    hashes = xxh64(
        words.joined(
            concat_ranges(words.bounds[:-1], n_shingles), np.repeat(widths, n_shingles)
        ),
        SEED,
    )
    # Per-text byte histograms take eight passes, whereas counting individual bits would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )
