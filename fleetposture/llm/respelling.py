"""Normalize spelling in a corpus by replacing each variant with its root form.

The variants table grows with the corpus, so it is joined without a broadcast. Each document is joined on its distinct
words, so it receives only its own corrections, whose number is bounded by the document's length.
"""

import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    make_valid_utf8,
    struct,
    when,
)

from fleetposture.llm.corpus import ascii_lower, deduplicate_by_id, words
from fleetposture.llm.spelling_variants import LATIN_WORD_PATTERN
from fleetposture.operators.joins import lookup_join

_WORD_PATTERN = re.compile(LATIN_WORD_PATTERN)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def correct_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return ``docs`` with whole-word matches of each variant ``word`` in ``text`` replaced by its ``root``.

    A rare word may be correct despite resembling a common one, so filter ``variants`` first, for example by ``n`` and
    ``form_n``. All caps and initial capitals are preserved for ASCII letters. If a word has several roots, the first
    in code-point order is used. Variants with a null word or root are ignored.

    Texts without variants, including null and empty ones, are unchanged. In all others, invalid UTF-8 bytes become
    U+FFFD. Ids are handled by ``deduplicate_by_id``, other columns pass through, and empty input returns no rows. Each
    text is rewritten in full, in time linear in its length.
    """
    docs = deduplicate_by_id(docs)
    valid_text = make_valid_utf8("text")
    roots = (
        variants.filter("word <> root").groupBy("word").agg(F.min("root").alias("root"))
    )
    doc_words = docs.select(
        "doc_id",
        explode(
            array_distinct(words(ascii_lower(valid_text), LATIN_WORD_PATTERN))
        ).alias("word"),
    )
    matches_by_doc = lookup_join(doc_words, roots, "word", "inner").groupBy("doc_id")
    corrections = matches_by_doc.agg(
        collect_list(array("word", "root")).alias("corrections")
    )

    # Force a sort-merge join: the planner's size estimate ignores array lengths, so a broadcast is unsafe.
    packed = docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    joined = packed.join(corrections.hint("merge"), "doc_id", "left")
    corrected = arrow_udf(_apply_corrections, "string")(
        when(isnotnull("corrections"), valid_text), "corrections"
    )
    text = coalesce(corrected, "text")
    return joined.select(
        [
            (text if name == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _apply_corrections(texts: pa.Array, corrections: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), corrections.to_pylist())
    return pa.array(
        [
            text and _WORD_PATTERN.sub(partial(_correct_word, dict(roots)), text)
            for text, roots in pairs
        ],
        pa.string(),
    )


def _correct_word(roots: dict[str, str], run: re.Match) -> str:
    original = run[0]
    word = original.translate(_LOWER)
    if word not in roots:
        return original
    root = roots[word]
    if word != original == original.translate(_UPPER):
        return root.translate(_UPPER)
    return root if original[0] == word[0] else root[:1].translate(_UPPER) + root[1:]
