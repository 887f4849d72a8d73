import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, when, xxhash64

from fleetposture.errors import OutputExists
from fleetposture.llm import language_id, training
from fleetposture.llm.corpus import assign_fold, read_table
from fleetposture.llm.language_id import (
    NUM_FEATURES,
    LanguageModel,
    LanguageTrainingSettings,
    fit_language_model,
)
from tests.llm.corpora import make_documents


@pytest.fixture(scope="module")
def docs(spark, sample_data):
    return read_table(spark, str(sample_data / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter(assign_fold(3) != 1))


def evaluate_on_held_out(model, docs):
    predictions_df = model.identify(docs.filter(assign_fold(3) == 1)).join(
        docs, "doc_id"
    )
    return predictions_df.selectExpr("avg(int(lang_pred = lang))", "avg(score)").first()


def test_model_is_sparse_and_accurate_on_held_out_documents(model, docs):
    accuracy, confidence = evaluate_on_held_out(model, docs)
    assert accuracy > 0.98
    assert confidence > 0.95
    assert 0.2 < (model.weights[:, model.idf > 0] == 0).mean() < 1


def test_temperature_scaling_calibrates_confidence_under_label_noise(docs, monkeypatch):
    monkeypatch.setattr(training, "EXAMPLES_PER_SHARD", 200)
    random_language = get(lit(["de", "en", "es", "fr"]), pmod(F.hash("doc_id"), 4))
    noisy_df = docs.withColumn(
        "lang",
        when(pmod(xxhash64("doc_id"), 3) == 0, random_language).otherwise(col("lang")),
    )
    model = fit_language_model(noisy_df.filter(assign_fold(3) != 1))
    accuracy, confidence = evaluate_on_held_out(model, noisy_df)
    assert 0.65 < accuracy < 0.85
    assert confidence == pytest.approx(accuracy, abs=0.08)
    assert np.allclose(
        fit_language_model(noisy_df.filter(assign_fold(3) != 1).repartition(5)).weights,
        model.weights,
        atol=1e-4,
    )


def test_handles_edge_case_texts_and_null_ids(spark, model, docs):
    english, german = (
        docs.filter(col("lang") == lang).filter("n_chars > 2000").first().text
        for lang in ("en", "de")
    )
    texts = [None, "", " 12 ?! 😀", "語", english + german * 300, english, english]
    input_df = make_documents(
        spark, texts, ids=[1, 2, 3, 4, 5, None, None]
    ).withColumns({"score": lit(0), "logits": lit(0)})
    predictions = model.identify(input_df).collect()
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in model.languages
    assert [row.lang_pred for row in predictions[4:]] == ["de", "en", "en"]


def test_training_with_one_language_or_none(spark):
    docs = make_documents(spark, ["some text", None, "more text"])
    monolingual_model = fit_language_model(
        docs.withColumn("lang", lit("en")),
        LanguageTrainingSettings(max_examples=1, passes=1),
    )
    assert [row[1:] for row in monolingual_model.identify(docs).collect()] == [
        ("en", 1.0),
        ("und", 0.0),
        ("en", 1.0),
    ]
    empty_model = fit_language_model(docs.withColumn("lang", lit(None).cast("string")))
    assert {row.lang_pred for row in empty_model.identify(docs).collect()} == {"und"}


def test_rare_language_is_represented_in_small_sample(docs):
    imbalanced_df = docs.filter("lang = 'en' OR lang = 'es' AND doc_id < 100")
    model = fit_language_model(imbalanced_df, LanguageTrainingSettings(max_examples=20))
    assert (
        evaluate_on_held_out(model, docs.filter("lang = 'es' AND doc_id >= 100"))[0]
        > 0.9
    )


def test_training_handles_invalid_utf8(spark):
    # Deliberately corrupted texts and labels.
    text_expr = (
        "concat(repeat(IF(id % 2 = 0, 'aaa ', 'zzz '), int(id) + 1), string(X'FF'))"
    )
    docs = spark.range(20).selectExpr(
        "id AS doc_id",
        f"{text_expr} AS text",
        "IF(id % 2 = 0, string(X'61FF'), 'z') AS lang",
    )
    predictions_df = fit_language_model(
        docs, LanguageTrainingSettings(passes=1)
    ).identify(docs)
    assert [row.lang_pred for row in predictions_df.collect()] == ["a\ufffd", "z"] * 10


def test_saved_model_preserves_predictions_and_rejects_overwrite(
    spark, model, docs, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    assert (
        LanguageModel.load(spark, f"{tmp_path}/model").identify(docs).collect()
        == model.identify(docs).collect()
    )
    with pytest.raises(OutputExists):
        model.save(spark, f"{tmp_path}/model")


def test_breaks_language_ties_alphabetically(spark):
    uniform_model = LanguageModel(
        ["de", "en"],
        np.ones(NUM_FEATURES, np.float32),
        np.ones((2, NUM_FEATURES), np.float32),
    )
    assert uniform_model.identify(make_documents(spark, ["any text"])).first() == (
        0,
        "de",
        0.5,
    )


def test_training_steps_match_published_ftrl_update():
    rng = random.Random(3)
    settings = LanguageTrainingSettings()
    examples = [
        (
            {feature: rng.random() for feature in rng.sample(range(6), 3)},
            rng.randrange(3),
        )
        for _ in range(40)
    ]
    linear_sums = Counter()
    squared_grad_sums = Counter()

    def compute_weight(key: tuple[int, int]) -> float:
        soft_thresholded = math.copysign(
            max(abs(linear_sums[key]) - settings.l1, 0), -linear_sums[key]
        )
        return soft_thresholded / (
            (settings.beta + math.sqrt(squared_grad_sums[key])) / settings.alpha
            + settings.l2
        )

    for values, label in examples:
        exp_logits = [
            math.exp(
                sum(
                    x * compute_weight((feature, lang)) for feature, x in values.items()
                )
            )
            for lang in range(3)
        ]
        for key in product(values, range(3)):
            gradient = values[key[0]] * (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == label)
            )
            sigma = (
                math.sqrt(squared_grad_sums[key] + gradient**2)
                - math.sqrt(squared_grad_sums[key])
            ) / settings.alpha
            linear_sums[key] += gradient - sigma * compute_weight(key)
            squared_grad_sums[key] += gradient**2

    state = np.zeros((6, 6))
    shard = [
        {"features": list(values), "values": list(values.values()), "label": label}
        for values, label in examples
    ]
    language_id._apply_ftrl_updates(state, pa.Table.from_pylist(shard), settings)
    assert np.allclose(
        state,
        [
            [
                acc[row, lang]
                for acc in (linear_sums, squared_grad_sums)
                for lang in range(3)
            ]
            for row in range(6)
        ],
    )
