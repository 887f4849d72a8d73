"""Build the compacted De Bruijn graph of a table of passages.

Each sequence of ``k`` consecutive words is an edge from the node for its first ``k - 1`` words to the node for its last
``k - 1``. A junction is a node with multiple distinct incoming or outgoing edges, or one at a passage boundary. The
graph does not branch between junctions, so any passage that enters such a path follows it to the end. Splitting all
passages at the junctions therefore compacts every path with a single join, regardless of its length (Minkin, Pham and
Medvedev, "TwoPaCo", 2017).

Nodes are identified by hash. A collision can only add junctions, which splits paths further but never loses one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from fleetposture.llm.word_arrays import (
    TokenizedTexts,
    make_chunked_mapper,
    changes,
    window_hashes,
)
from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize_and_clean_up

# Strategy for joining offset arrays to their texts. It avoids sorting the texts and broadcasting the arrays, which grow
# with the corpus and take more memory than the planner estimates.
TEXT_JOIN_HINT = "shuffle_hash"

_PASSAGE_END = 0
_IN_EDGE_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def find_compacted_paths(passages: DataFrame, k: int) -> DataFrame:
    """Split ``passages`` (``passage``, a long; ``text``, at least ``k`` words) into walks along non-branching paths.

    Returns ``passage``, the word offsets ``start`` and ``end`` within it, and ``spelling``: the SHA-256 of the words
    in that range. Two walks follow the same path if and only if they have the same ``spelling``.
    """
    texts = passages.select("passage", "text")
    node_edges = texts.mapInArrow(
        make_chunked_mapper(partial(_hash_node_edges, k=k)), "node long, shape long"
    )
    is_junction = expr(f"min(shape) <> max(shape) OR min(shape) = {_PASSAGE_END}")
    junctions = (
        node_edges.groupBy("node")
        .agg(is_junction.alias("branches"))
        .filter("branches")
        .select("node")
    )
    visits = texts.mapInArrow(
        make_chunked_mapper(partial(_list_node_visits, k=k)),
        "node long, passage long, position int",
    )
    junction_visits = lookup_join(visits, junctions, "node", "left_semi").groupBy(
        "passage"
    )
    split_points = materialize_and_clean_up(
        texts.sparkSession,
        "cuts",
        lambda: junction_visits.agg(sort_array(collect_list("position")).alias("cuts")),
    )
    return texts.join(split_points.hint(TEXT_JOIN_HINT), "passage").mapInArrow(
        make_chunked_mapper(partial(_split_into_walks, k=k)),
        "passage long, start int, end int, spelling binary",
    )


def _hash_node_edges(passages: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return a hash of each distinct pair of incoming and outgoing edges that the passages take through each node."""
    words = TokenizedTexts(passages["text"])
    hashes = words.hashes()
    starts = words.window_starts(k - 1)
    passage_indices = words.owners[starts]
    ends = starts + k - 1
    edge_hashes = hashes.take(
        starts - 1, mode="clip"
    ) * _IN_EDGE_MULTIPLIER + hashes.take(ends, mode="clip")
    edge_hashes[
        (starts == words.bounds[passage_indices])
        | (ends == words.bounds[passage_indices + 1])
    ] = _PASSAGE_END
    nodes = window_hashes(hashes, k - 1)[starts]
    order = np.argsort(nodes)
    distinct = order[changes(nodes[order], edge_hashes[order])]
    return pa.record_batch(
        {
            "node": nodes[distinct].view(np.int64),
            "shape": edge_hashes[distinct].view(np.int64),
        }
    )


def _list_node_visits(passages: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return every node that each passage visits, with its word offset."""
    words = TokenizedTexts(passages["text"])
    starts = words.window_starts(k - 1)
    passage_indices = words.owners[starts]
    return pa.record_batch(
        {
            "node": window_hashes(words.hashes(), k - 1)[starts].view(np.int64),
            "passage": passages["passage"].take(passage_indices),
            "position": (starts - words.bounds[passage_indices]).astype(np.int32),
        }
    )


def _split_into_walks(passages: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the spans between consecutive split points of each passage."""
    words = TokenizedTexts(passages["text"])
    split_points = passages["cuts"].flatten().to_numpy()
    passage_indices = passages["cuts"].value_parent_indices().to_numpy()
    pair_indices = np.flatnonzero(passage_indices[:-1] == passage_indices[1:])
    passage_indices = passage_indices[pair_indices]
    starts = split_points[pair_indices]
    ends = split_points[pair_indices + 1] + (k - 1)
    return pa.record_batch(
        {
            "passage": passages["passage"].take(passage_indices),
            "start": starts,
            "end": ends,
            "spelling": words.digests(
                words.bounds[passage_indices] + starts, ends - starts
            ),
        }
    )
