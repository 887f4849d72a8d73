"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained by FTRL-Proximal with L1 and L2 penalties (McMahan et al., 2013), which leaves most of them
exactly zero. Scores are then calibrated by temperature scaling on held-out examples (Guo et al., 2017). N-grams are
hashed, so the model has ``NUM_FEATURES`` weights per language regardless of corpus size.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    exp,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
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
    bounds_of,
    changes,
    iter_chunk_slices,
    make_text_udf,
)
from fleetposture.operators.sequences import with_position
from fleetposture.storage import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256

_SAMPLING_BUCKET_BITS = 12
_HAS_LETTER = r"\p{L}"
_TEMPERATURES = np.geomspace(0.02, 50, 161)


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Hyperparameters for training the language classifier.

    Document frequencies use all labelled documents. The weights and temperature use at most ``max_examples``, split
    equally across languages so that rare ones are learned too. One in ``calibration_folds`` examples is held out to
    fit the temperature. ``alpha`` and ``beta`` set the learning rates.
    """

    max_examples: int = 20_000
    calibration_folds: int = 5
    passes: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has a row per language and a column per hashed n-gram; ``idf`` is 0 for unseen n-grams.
    """

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row of ``docs``, without a shuffle.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
        Ties go to the language that sorts first. Null and duplicate ids pass through; prediction uses only ``text``.
        """
        if not self.languages:
            return docs.select(
                "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
            )
        logits = self.logits(docs.sparkSession, col("text"))
        scored = docs.select(
            "doc_id",
            col("text").rlike(_HAS_LETTER).alias("readable"),
            logits.alias("logits"),
        )
        max_logit = array_max("logits")
        language = element_at(
            lit(self.languages), array_position("logits", max_logit).cast("int")
        )
        sum_exp = aggregate(
            "logits",
            lit(0.0),
            lambda acc, x: acc + exp((x - max_logit) / self.temperature),
        )
        return scored.select(
            "doc_id",
            when(col("readable"), language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(col("readable"), 1 / sum_exp).otherwise(0.0).alias("score"),
        )

    def logits(self, spark: SparkSession, text: Column) -> Column:
        """Return the uncalibrated score of the full ``text`` for each of the ``languages``."""
        broadcast_params = spark.sparkContext.broadcast((self.idf, self.weights))
        return make_text_udf(
            lambda texts: _compute_logits(texts, *broadcast_params.value),
            "array<double>",
        )(text)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new ``folder`` for use on corpora without ``lang`` labels."""
        save_arrays(
            spark,
            folder,
            **{name: np.asarray(value) for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        arrays = load_arrays(spark, folder)
        return cls(
            arrays["languages"].tolist(),
            arrays["idf"],
            arrays["weights"],
            float(arrays["temperature"]),
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageTrainingSettings = LanguageTrainingSettings()
) -> LanguageModel:
    """Train on the rows of ``docs`` with a ``lang`` and a ``text`` containing a letter. Duplicate examples count once.

    Invalid UTF-8 bytes in either column are treated as replacement characters.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_HAS_LETTER))
    labelled = labelled.select(
        *(make_valid_utf8(name).alias(name) for name in ("text", "lang"))
    )
    with scratch_scope(docs.sparkSession):
        hashed_docs = labelled.withColumn("draw", xxhash64("text", "lang"))
        hashes = materialize(hashed_docs.select("lang", "draw").distinct(), "draws")
        languages = sorted(
            row.lang for row in hashes.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not languages:
            return LanguageModel(
                [],
                np.zeros(NUM_FEATURES, np.float32),
                np.zeros((0, NUM_FEATURES), np.float32),
            )

        idf = _compute_idf(labelled)
        sample = _sample_per_language(
            hashed_docs, hashes, max(settings.max_examples // len(languages), 1)
        )
        sample = sample.withColumn(
            "label", array_position(lit(languages), col("lang")) - 1
        )
        is_holdout = pmod(xxhash64("draw"), settings.calibration_folds) == 0
        vectorise = make_text_udf(
            partial(_vectors, idf=idf), "features array<int>, values array<float>"
        )
        examples = sample.filter(~is_holdout).select(
            "draw", "label", vectorise(col("text")).alias("vector")
        )
        examples = materialize(
            examples.select("draw", "label", "vector.*"), "language-examples"
        )
        initial_state = np.zeros((NUM_FEATURES, 2 * len(languages)), np.float32)
        state = train_with_parameter_mixing(
            examples,
            initial_state,
            partial(_apply_ftrl_updates, settings=settings),
            settings.passes,
        )
        model = LanguageModel(
            languages,
            idf,
            _compute_ftrl_weights(*np.hsplit(state, 2), settings).T.copy(),
        )
        return replace(
            model, temperature=_calibrate_temperature(model, sample.filter(is_holdout))
        )


def _sample_per_language(
    hashed_docs: DataFrame, hashes: DataFrame, max_per_language: int
) -> DataFrame:
    """Materialize each language's distinct examples with the lowest hashes. Only hashes are ranked, not the texts."""
    bucket = shiftright("draw", 64 - _SAMPLING_BUCKET_BITS)
    ranked = with_position(
        hashes,
        ["lang"],
        ["draw"],
        bucket,
        keep=lambda first, last, size: first <= max_per_language,
    )
    thresholds = broadcast(ranked.groupBy("lang").agg(F.max("draw").alias("highest")))
    sample = (
        hashed_docs.join(thresholds, "lang").filter("draw <= highest").drop("highest")
    )
    return materialize(sample.dropDuplicates(["draw"]), "language-sample")


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches):
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[NUM_FEATURES] += len(batch)
            for chunk in iter_chunk_slices(batch["text"]):
                counts += np.bincount(
                    _count_ngrams(batch["text"][chunk])[1], minlength=NUM_FEATURES + 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), NUM_FEATURES + 1
    )
    doc_freqs = counts[:NUM_FEATURES]
    num_docs = counts[NUM_FEATURES]
    return np.where(
        doc_freqs > 0, 1 + np.log((1 + num_docs) / (1 + doc_freqs)), 0
    ).astype(np.float32)


def _calibrate_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    """Return the temperature that minimises cross-entropy on ``holdout``.

    Targets use Platt's label smoothing; otherwise a perfectly classified set would drive the temperature to zero.
    """
    scored = holdout.select(
        "label", model.logits(holdout.sparkSession, col("text")).alias("logits")
    ).toArrow()
    num_examples = len(scored)
    num_languages = len(model.languages)
    if num_examples == 0:
        return 1.0
    logits = (
        scored["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(num_examples, num_languages)
    )
    targets = (1 + num_examples * np.eye(num_languages)[scored["label"].to_numpy()]) / (
        num_examples + num_languages
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _apply_ftrl_updates(
    state: np.ndarray, shard: pa.Table, settings: LanguageTrainingSettings
) -> None:
    """Update ``state`` in place with one FTRL step per example.

    Each state row holds an n-gram's adjusted gradient sums, followed by its sums of squared gradients.
    """
    examples = zip(
        to_numpy_arrays(shard["features"]),
        to_numpy_arrays(shard["values"]),
        shard["label"].to_numpy(),
    )
    for features, values, label in examples:
        grad_sums, grad_sq_sums = np.hsplit(state[features], 2)
        weights = _compute_ftrl_weights(grad_sums, grad_sq_sums, settings)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_grad_sq_sums = grad_sq_sums + gradient**2
        sigma = (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums)) / settings.alpha
        state[features] = np.hstack(
            [grad_sums + gradient - sigma * weights, new_grad_sq_sums]
        )


def _compute_ftrl_weights(
    grad_sums: np.ndarray, grad_sq_sums: np.ndarray, settings: LanguageTrainingSettings
) -> np.ndarray:
    soft_thresholded = np.clip(grad_sums, -settings.l1, settings.l1) - grad_sums
    return soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sums)) / settings.alpha + settings.l2
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams in lowercased, space-padded ``texts``.

    Return arrays of text indices, features and counts, sorted by text index and then feature.
    """
    padded = [f" {text.lower()} " if text else "" for text in texts.to_pylist()]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    text_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (text_keys[offset:] | hashes >> 32 - FEATURE_BITS)[
                text_keys[: len(hashes)] == text_keys[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(changes(keys))
    return *np.divmod(keys[run_starts].astype(np.int32), NUM_FEATURES), np.diff(
        run_starts, append=len(keys)
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_count_ngrams``, but return sublinear TF-IDF values, L2-normalised per text, instead of counts."""
    text_idx, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(
        np.bincount(text_idx, values**2, len(texts)), dtype=np.float64
    ).clip(min=1e-9)
    return text_idx, features, (values / norms[text_idx]).astype(np.float32)


def _vectors(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    text_idx, features, values = _compute_tf_idf(texts, idf)
    offsets = bounds_of(np.bincount(text_idx, minlength=len(texts)))
    return pa.StructArray.from_arrays(
        [to_list_array(features, offsets), to_list_array(values, offsets)],
        ["features", "values"],
    )


def _compute_logits(texts: pa.Array, idf: np.ndarray, weights: np.ndarray) -> pa.Array:
    text_idx, features, values = _compute_tf_idf(texts, idf)
    logits = np.stack(
        [np.bincount(text_idx, values * row[features], len(texts)) for row in weights],
        1,
        dtype=np.float64,
    )
    return to_list_array(logits.ravel(), np.arange(len(texts) + 1) * len(weights))
