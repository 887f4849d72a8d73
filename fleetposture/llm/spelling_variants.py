"""Group the spelling variants in a corpus under their most frequent (canonical) form."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
)

from fleetposture.llm.corpus import ascii_lower, words
from fleetposture.llm.permuterm import find_edit_neighbours
from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize, materialize_and_clean_up

# ASCII letters and the upper range of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for detecting spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its canonical form must be at least
    ``dominance`` times as frequent.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "dominance must be above 1, or two words could be each other's form"
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every match of ``pattern`` in the full ``text``.

    Null and empty texts produce no rows. Duplicate rows count each time, and other columns are ignored.
    """
    tokens = docs.select("doc_id", explode(words(col("text"), pattern)).alias("word"))
    return tokens.withColumn("word", ascii_lower(col("word")))


def find_spelling_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return one row for each ``word`` in ``occurrences`` that meets the length and frequency thresholds.

    ``n`` is the word's frequency and ``n_near`` its number of neighbours at edit distance 1 (one code point inserted,
    deleted or substituted). ``form`` is the most frequent neighbour if it meets the dominance ratio, otherwise null;
    ``form_n`` is its frequency. Ties go to the first in code-point order. ``root`` is the result of following ``form``
    transitively, and may be the word itself.

    Null words and other columns are ignored. Empty input returns no rows. Cost is linear in word length, even for very
    long words.
    """

    def compute() -> DataFrame:
        vocabulary = _build_vocabulary(occurrences, rules)
        with_neighbours = vocabulary.join(
            find_edit_neighbours(vocabulary), "id", "left"
        )
        candidates = lookup_join(
            with_neighbours,
            vocabulary.selectExpr("id AS nearest", "word AS form", "n AS form_n"),
            "nearest",
        )
        is_dominant = col("form_n") >= col("n") * rules.dominance
        form_cols = {name: when(is_dominant, col(name)) for name in ("form", "form_n")}
        word_forms = materialize(
            candidates.withColumns(form_cols).fillna({"n_near": 0}), "forms"
        )
        with_roots = lookup_join(
            word_forms, _resolve_roots(word_forms), "word"
        ).withColumn("root", coalesce("root", "word"))
        return with_roots.select("word", "form", "root", "n", "n_near", "form_n")

    return materialize_and_clean_up(
        occurrences.sparkSession, "spelling-variants", compute
    )


def _build_vocabulary(occurrences: DataFrame, rules: VariantRules) -> DataFrame:
    """Materialize ``word``, ``n`` and ``id``, where lower ids are better canonical forms (by frequency, then word)."""
    valid_words = occurrences.select(make_valid_utf8("word").alias("word"))
    eligible_words = valid_words.filter(length("word") >= rules.min_length)
    counts = (
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= rules.min_count)
    )
    # Each word expands into many rotations, so set the partition count explicitly instead of relying on table size.
    num_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_keys = (desc("n"), asc("word"))
    ranked = counts.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(
        ranked.withColumn("id", monotonically_increasing_id()), "vocabulary"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words with a form. Pointer jumping doubles the links followed on each pass."""
    roots = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS further"), "root"
        )
        next_hops = materialize(next_hops, "roots")
        roots = next_hops.selectExpr("word", "coalesce(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots
