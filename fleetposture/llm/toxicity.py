"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a latent vector, and each pair of terms in a text adds the dot product of their vectors to
the score. This captures interactions, such as an insult and a group name that are toxic only in combination.

A few words can make a long text toxic, so features use term presence rather than frequency. A fixed base value is split
evenly across the terms, so any of them can contribute to an interaction. Terms significantly associated with the label
get a boost (``emphasis``) of up to 1, which keeps them from being diluted in long texts.

Terms are hashed into a fixed-size table, so rare terms are never out of vocabulary.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    first,
    greatest,
    lit,
    log,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetposture.llm.training import (
    to_numpy_arrays,
    to_list_array,
    load_arrays,
    train_with_parameter_mixing,
    save_arrays,
)
from fleetposture.llm.word_arrays import (
    TokenizedTexts,
    bounds_of,
    changes,
    make_text_udf,
    xxh64,
)
from fleetposture.storage import scratch_scope, materialize_and_clean_up

THRESHOLD = 0.5

# Word prefixes are also used as terms, so the model generalizes across inflected forms of an insult.
STEM_LENGTHS = (5, 7)

# Base feature value split evenly across a text's terms, before emphasis is added.
SHARED_VALUE = 3

_TERM_HASH_BITS = 31
_NON_TERM_CHARS = r"[^\pL\pM\pN ]+"


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Hyperparameters for fitting ``2 ** feature_bits`` features on at most ``max_examples`` labelled documents.

    A term is significant if the G statistic between its presence and the label exceeds ``significance``. In each of the
    ``passes``, every shard runs AdaGrad over its examples ``epochs`` times.
    """

    max_examples: int = 50_000
    feature_bits: int = 18
    significance: float = 12.0
    factors: int = 8
    passes: int = 2
    epochs: int = 2
    weight_rate: float = 2.0
    factor_rate: float = 0.1
    l2: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class FeatureTable:
    """Maps term hashes to features. Each feature stores the full hash and ``emphasis`` of its most predictive term.

    The full hash keeps a harmless term from inheriting the emphasis of an insult in the same hash bucket.
    """

    terms: np.ndarray
    emphasis: np.ndarray

    def encode(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a text's sorted, distinct ``terms`` as feature indices and values. The last is the bias, with value 1."""
        features = terms // ((1 << _TERM_HASH_BITS) // len(self.terms))
        emphasis = self.emphasis[features] * (self.terms[features] == terms)
        values = emphasis + SHARED_VALUE / max(len(terms), SHARED_VALUE)
        run_starts = np.flatnonzero(changes(features))
        return np.append(features[run_starts], len(self.terms)), np.append(
            np.add.reduceat(values, run_starts), np.float32(1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``parameters`` has one row per feature in ``table``: its weight, then its latent vector."""

    table: FeatureTable
    parameters: np.ndarray

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the whole ``text`` is toxic. Null and empty texts are scored as having no terms."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.table.terms, self.table.emphasis, self.parameters)
        )
        return make_text_udf(
            lambda texts: _predict_probabilities(texts, *broadcast_model.value),
            "double",
        )(text)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 or 0) for each row of ``docs``, without a shuffle.

        Null and duplicate ids pass through, and the score depends only on ``text``. Empty input returns no rows.
        """
        scored = docs.select(
            "doc_id", self.probability(docs.sparkSession, col("text")).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.filter(self.probability(docs.sparkSession, col("text")) < threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new ``folder``, so later crawls can be scored consistently and without labels."""
        save_arrays(spark, folder, **vars(self.table), parameters=self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        arrays = load_arrays(spark, folder)
        return cls(
            FeatureTable(arrays["terms"], arrays["emphasis"]), arrays["parameters"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored, conflicting labels resolve to toxic, and texts with the same terms are deduplicated.
    With no training examples, the model predicts non-toxic for every text.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        examples = materialize_and_clean_up(
            spark,
            "toxicity-examples",
            partial(_sample_examples, docs, labels, settings),
        )
        n_total, n_toxic = examples.select(F.count("*"), count_if("toxic")).first()
        table = _build_feature_table(examples, n_total, n_toxic, settings)

        width = 1 + settings.factors
        state = np.zeros((len(table.terms) + 1, 2 * width), np.float32)
        state[:-1, 1:width] = np.random.default_rng(settings.seed).normal(
            0, 0.02, (len(state) - 1, settings.factors)
        )
        state[-1, 0] = np.log((n_toxic + 0.1) / (n_total - n_toxic + 0.9))
        learner = partial(_apply_adagrad_updates, table=table, settings=settings)
        return ToxicityModel(
            table,
            train_with_parameter_mixing(examples, state, learner, settings.passes)[
                :, :width
            ].copy(),
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicityTrainingSettings
) -> DataFrame:
    """Sample training examples (``terms``, ``toxic``, ``draw``). The size limit makes the labels safe to broadcast."""
    labels_by_doc = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    shuffled_labels = labels_by_doc.agg(F.max("toxic").alias("toxic")).orderBy(
        xxhash64(lit(settings.seed), "doc_id"), "doc_id"
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(shuffled_labels.limit(settings.max_examples)), "doc_id"
    )
    hashed = sample.select(
        make_text_udf(_hash_terms, "array<int>")(col("text")).alias("terms"), "toxic"
    )
    by_terms = hashed.groupBy(xxhash64(lit(settings.seed), "terms").alias("draw"))
    return by_terms.agg(first("terms").alias("terms"), F.max("toxic").alias("toxic"))


def _build_feature_table(
    examples: DataFrame, n_total: int, n_toxic: int, settings: ToxicityTrainingSettings
) -> FeatureTable:
    """Select the term with the highest emphasis per feature. At most one term per feature is collected to the driver."""
    counts = examples.select(explode("terms").alias("term"), "toxic").groupBy("term")
    counts = counts.agg(
        F.count("*").alias("seen"), count_if("toxic").alias("toxic")
    ).filter("seen > 1")
    doc_freq = col("seen")
    toxic_freq = col("toxic")
    g_stat = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_freq, n_total - doc_freq)
        - _log_likelihood(lit(n_toxic), lit(n_total))
    )
    emphasis = when(
        g_stat > settings.significance, 1 - settings.significance / g_stat
    ).otherwise(0)
    # The toxic rate of texts containing the term, rescaled so that the base rate is 0 and all-toxic is 1.
    effect_size = greatest(
        try_divide(toxic_freq / doc_freq * n_total - n_toxic, lit(n_total - n_toxic)),
        lit(0),
    )
    scored_terms = counts.withColumn(
        "emphasis", (sqrt(emphasis) * effect_size**2).cast("float")
    )
    by_feature = scored_terms.filter("emphasis > 0").groupBy(
        shiftright("term", _TERM_HASH_BITS - settings.feature_bits).alias("at")
    )
    top_terms = (
        by_feature.agg(F.max(struct("emphasis", "term")).alias("best"))
        .select("at", "best.*")
        .toArrow()
    )
    table = FeatureTable(
        *(
            np.zeros(1 << settings.feature_bits, dtype)
            for dtype in (np.int32, np.float32)
        )
    )
    table.terms[top_terms["at"].to_numpy()] = top_terms["term"].to_numpy()
    table.emphasis[top_terms["at"].to_numpy()] = top_terms["emphasis"].to_numpy()
    return table


def _log_likelihood(n_toxic: Column, n_total: Column) -> Column:
    """Compute the log-likelihood of a group's labels under its observed toxic rate."""
    counts = (n_toxic, n_total - n_toxic)
    return sum(
        when(count > 0, count * log(try_divide(count, n_total))).otherwise(0)
        for count in counts
    )


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return the sorted, distinct 31-bit hashes of each text's lowercased alphanumeric tokens and their stems."""
    words = TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_TERM_CHARS, " ")
    )
    encoded = words.values.view(pa.string()).dictionary_encode()
    stems = (
        pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
        for length in STEM_LENGTHS
    )
    hashes = np.stack(
        [
            xxh64(tokens, seed) >> 33
            for seed, tokens in enumerate((encoded.dictionary, *stems))
        ],
        axis=1,
    )
    # Fall back to the full word's hash when the word is shorter than the stem length.
    is_long_enough = pc.utf8_length(encoded.dictionary).to_numpy()[:, None] >= (
        0,
        *STEM_LENGTHS,
    )
    hashes = np.where(is_long_enough, hashes, hashes[:, :1]).view(np.int64)
    doc_indices, word_indices = _distinct_pairs(
        words.owners, encoded.indices.to_numpy()
    )
    doc_indices, terms = _distinct_pairs(doc_indices[:, None], hashes[word_indices])
    return to_list_array(
        terms.astype(np.int32),
        bounds_of(np.bincount(doc_indices, minlength=len(texts))),
    )


def _distinct_pairs(
    doc_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(doc_indices << 31 | values, axis=None)
    keys = keys[changes(keys)]
    return keys >> 31, keys & (1 << 31) - 1


def _compute_margin(
    parameters: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a text's log-odds and weighted parameter sums. Rendle's identity sums all interactions in linear time."""
    sums = values @ parameters
    self_interactions = (values * values) @ np.square(parameters)
    return sums[0] + (sums[1:] @ sums[1:] - self_interactions[1:].sum()) / 2, sums


def _sigmoid(margin: float) -> float:
    return (1 + np.tanh(margin / 2)) / 2


def _apply_adagrad_updates(
    state: np.ndarray,
    shard: pa.Table,
    table: FeatureTable,
    settings: ToxicityTrainingSettings,
) -> None:
    """Run AdaGrad on the logistic loss. A state row holds a feature's parameters, then their summed squared gradients."""
    examples = list(
        zip(
            map(table.encode, to_numpy_arrays(shard["terms"])),
            shard["toxic"].to_pylist(),
        )
    )
    learning_rates = np.array(
        [settings.weight_rate] + [settings.factor_rate] * settings.factors, np.float32
    )
    for (features, values), label in examples * settings.epochs:
        parameters, grad_sq_sums = np.hsplit(state[features], 2)
        margin, sums = _compute_margin(parameters, values)
        grad_coeffs = sums - values[:, None] * parameters
        grad_coeffs[:, 0] = 1
        gradient = (_sigmoid(margin) - label) * values[
            :, None
        ] * grad_coeffs + settings.l2 * parameters
        grad_sq_sums = grad_sq_sums + gradient * gradient
        state[features] = np.hstack(
            [
                parameters - learning_rates * gradient / np.sqrt(grad_sq_sums + 0.05),
                grad_sq_sums,
            ]
        )


def _predict_probabilities(
    texts: pa.Array, terms: np.ndarray, emphasis: np.ndarray, parameters: np.ndarray
) -> pa.Array:
    encoded = map(
        FeatureTable(terms, emphasis).encode,
        to_numpy_arrays(pa.chunked_array([_hash_terms(texts)])),
    )
    margins = [
        _compute_margin(parameters[features], values)[0] for features, values in encoded
    ]
    return pa.array(_sigmoid(np.array(margins, np.float64)))
