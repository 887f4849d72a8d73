"""Tokenize batches of texts into flat arrays, so tasks can process words without a per-word Python loop."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """The words of ``texts``, split on ASCII whitespace. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        self.values = tokens.filter(is_word).cast(pa.binary())
        self.owners = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.bounds = bounds_of(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        return xxh64(encoded.dictionary)[encoded.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within a single text."""
        end_text_idx = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each (start, length) span with single spaces."""
        spans = pa.LargeListArray.from_arrays(
            bounds_of(lengths), self.values.take(concat_ranges(starts, lengths))
        )
        return pc.binary_join(spans, pa.scalar(b" "))

    def digests(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the SHA-256 digest of each ``joined`` span, without copying the words for every overlapping span."""
        buffer = memoryview(
            self.joined(np.array([0]), np.array([len(self.values)]))[0].as_py()
        )
        offsets = bounds_of(pc.binary_length(self.values).to_numpy() + 1)
        spans = zip(offsets[starts].tolist(), (offsets[starts + lengths] - 1).tolist())
        return pa.array(
            [hashlib.sha256(buffer[start:end]).digest() for start, end in spans],
            pa.binary(),
        )


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    hashes = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash over windows of ``width`` hashes, using prefix sums modulo 2**64."""
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64), num_windows
    )


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = bounds_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries, so memory use scales with ``CHUNK_BYTES`` plus the longest text."""
    byte_offsets = bounds_of(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(
        changes(byte_offsets // CHUNK_BYTES, np.arange(len(texts)) // CHUNK_ROWS)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_chunked_mapper(func: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Create a ``mapInArrow`` function that applies ``func`` to small chunks, sized by the ``text`` column."""
    return lambda batches: (
        func(batch[chunk])
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to small chunks of texts. ``func`` must return one value per text.

    Spark allows invalid UTF-8 in strings, so such bytes are converted to replacement characters first.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(make_valid_utf8(text))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
