"""Find words at edit distance 1 using a permuterm index (Garfield, 1976).

Each word is suffixed with a terminator and rotated. The rotation ending in a given letter is ``tail $ head letter``,
so dropping that letter leaves the prefix ``tail $ head``. The sorted range for that prefix contains every word with a
substitution at that position, plus the word with that letter deleted, whose own rotation equals the prefix. Each range
is scanned once, with no pairwise comparisons. It holds at most one word per alphabet letter plus one, so there are no
hot keys.
"""

import hashlib
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, nth_value, when

# Storing all rotations is quadratic in word length, so full blocks away from the split point are replaced by a digest.
BLOCK_LETTERS = 32

# These bytes never occur in UTF-8, so they cannot appear in a word.
_TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"

_ROTATION_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "prefix": pa.binary(),
        "skips": pa.bool_(),
        "opens_run": pa.bool_(),
    }
)
_ROTATIONS_PER_BATCH = 1 << 16


def find_edit_neighbours(words: DataFrame) -> DataFrame:
    """Return each word's ``id``, neighbour count ``n_near`` and smallest neighbour id ``nearest``.

    ``words`` must have distinct ``word`` values and an ``id`` of type long. Two words are neighbours if they differ by
    exactly one inserted, deleted or substituted code point. Words without neighbours are omitted.
    """
    rotations = words.select("id", "word").mapInArrow(
        _generate_rotation_batches,
        "id long, prefix binary, skips boolean, opens_run boolean",
    )
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    prefix_window = (
        Window.partitionBy("prefix").orderBy("id").rowsBetween(*unbounded_frame)
    )
    longer_word_id = when(col("skips"), col("id"))
    prefix_stats = rotations.withColumns(
        {
            "n_longer": count(longer_word_id).over(prefix_window),
            "n_insertions": count_if("opens_run").over(prefix_window),
            "first": nth_value(longer_word_id, 1, ignoreNulls=True).over(prefix_window),
            "second": nth_value(longer_word_id, 2, ignoreNulls=True).over(
                prefix_window
            ),
            "shorter": F.min(when(~col("skips"), col("id"))).over(prefix_window),
        }
    )
    # Deleting any letter in a run of repeats gives the same word, so count the pair only at the run's first letter.
    matches = prefix_stats.selectExpr(
        "id",
        "IF(skips, n_longer - 1 + int(opens_run AND shorter IS NOT NULL), n_insertions) AS n_near",
        "IF(skips, least(IF(id = first, second, first), shorter), first) AS nearest",
    )
    by_word = matches.filter("nearest IS NOT NULL").groupBy("id")
    return by_word.agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    )


def generate_rotations(word: str) -> Iterator[tuple[bytes, bool, bool]]:
    """Yield ``(prefix, skips, opens_run)`` for each rotation of ``word``, with and without its last letter."""
    heads = _encode_prefixes(word, 1)
    tails = _encode_prefixes(word[::-1], -1)[::-1]
    for split, (head, tail) in enumerate(zip(heads, tails)):
        yield tail + _TERMINATOR + head, False, False
        if split:
            yield tail + _TERMINATOR + heads[split - 1], True, split == 1 or word[
                split - 1
            ] != word[split - 2]


def _encode_prefixes(letters: str, direction: int) -> list[bytes]:
    """Encode each prefix of ``letters`` as a digest of its full blocks plus the remainder, read in ``direction``."""

    def chain_digest(digest: bytes, block: str) -> bytes:
        return (
            _DIGEST_MARK
            + hashlib.blake2b(digest + block.encode(), digest_size=16)
            .hexdigest()
            .encode()
        )

    blocks = [
        letters[start : start + BLOCK_LETTERS]
        for start in range(0, len(letters) + 1, BLOCK_LETTERS)
    ]
    return [
        digest + block[:length][::direction].encode()
        for block, digest in zip(blocks, accumulate(blocks, chain_digest, initial=b""))
        for length in range(min(len(block) + 1, BLOCK_LETTERS))
    ]


def _generate_rotation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (word_id, *rotation)
        for batch in batches
        for word_id, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist())
        for rotation in generate_rotations(word)
    )
    while chunk := list(islice(rows, _ROTATIONS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ROTATION_SCHEMA)
