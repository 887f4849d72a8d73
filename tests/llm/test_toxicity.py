import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from fleetposture.llm.corpus import read_table
from fleetposture.llm.queries import document_toxicity
from fleetposture.llm.toxicity import (
    SHARED_VALUE,
    FeatureTable,
    ToxicityModel,
    ToxicityTrainingSettings,
    fit_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words, table


def make_labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    predictions = (
        document_toxicity(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions.groupBy("toxic").avg("predicted").collect()
    )
    # Some toxic documents contain only insults that are too rare to learn from a training set of this size.
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.005


@pytest.mark.parametrize(("factors", "lowest", "highest"), [(8, 0.95, 1), (0, 0, 0.7)])
def test_learning_term_interactions_requires_latent_factors(
    spark, factors, lowest, highest
):
    # Synthetic insults and groups: each insult is toxic for one group and harmless for the other.
    rng = random.Random(8)
    pairs = [
        (rng.choice(["rusty", "soggy"]), rng.choice(["robots", "elves"]))
        for _ in range(1_200)
    ]
    toxic = [int(pair in [("rusty", "robots"), ("soggy", "elves")]) for pair in pairs]
    docs = make_documents(
        spark,
        [
            " ".join([insult, *generate_words(rng, 6, vocabulary=40), group])
            for insult, group in pairs
        ],
    )
    model = fit_toxicity_model(
        docs,
        make_labels(spark, list(enumerate(toxic[:1_000]))),
        ToxicityTrainingSettings(factors=factors),
    )
    is_correct = [
        row.predicted == toxic[row.doc_id]
        for row in model.score(docs.filter("doc_id >= 1000")).collect()
    ]
    assert lowest <= sum(is_correct) / len(is_correct) <= highest


def test_learns_rare_pair_among_100k_more_frequent_terms(spark):
    # Synthetic insults and groups as above. Each pair appears in fewer documents than any filler word.
    rng = random.Random(10)
    filler_words = [
        "".join(letters) for letters in product("bcdfghjklmnpqrstvw", repeat=4)
    ]
    pairs = list(product(["rust", "sog"], ["bots", "elfs"])) * 10
    texts = [
        f"{insult} {group} {doc_id}" for doc_id, (insult, group) in enumerate(pairs)
    ]
    toxic = [int(pair in [("rust", "bots"), ("sog", "elfs")]) for pair in pairs]
    for _ in range(20):
        rng.shuffle(filler_words)
        texts += [" ".join(filler_words[start::5]) for start in range(5)]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, list(enumerate(toxic + [0] * 100))[4:])
    model = fit_toxicity_model(
        docs, labels, ToxicityTrainingSettings(passes=1, epochs=12)
    )
    assert [
        row.predicted for row in model.score(docs.filter("doc_id < 4")).collect()
    ] == toxic[:4]


def test_score_is_sigmoid_of_summed_linear_and_pairwise_terms(spark):
    rng = np.random.default_rng(1)
    words = "one two six ten and why".split()
    hashes = [xxhash.xxh64_intdigest(word) >> 33 for word in words]
    feature_table = FeatureTable(np.zeros(4, np.int32), np.zeros(4, np.float32))
    feature_table.terms[hashes[0] >> 29], feature_table.emphasis[hashes[0] >> 29] = (
        hashes[0],
        0.75,
    )
    parameters = rng.normal(0, 0.4, (5, 4))
    values = Counter({4: 1, hashes[0] >> 29: 0.75})
    for term_hash in hashes:
        values[term_hash >> 29] += SHARED_VALUE / len(words)
    margin = sum(value * parameters[feature, 0] for feature, value in values.items())
    margin += sum(
        values[a] * values[b] * parameters[a, 1:] @ parameters[b, 1:]
        for a, b in combinations(values, 2)
    )
    scored = ToxicityModel(feature_table, parameters).score(
        make_documents(spark, [", ".join(words).upper()])
    )
    assert scored.first().score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_and_scoring_handle_edge_case_rows(spark):
    # Synthetic texts: "blockhead" is a placeholder for toxic language.
    rng = random.Random(9)
    texts = [
        " ".join(generate_words(rng, 40, 300) + ["blockhead"] * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 0),
        (300, 0),
        (301, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        make_documents(spark, texts + EDGE_CASE_TEXTS).withColumn("toxic", lit(1)),
        make_labels(spark, labels),
    )

    long_text = " ".join(generate_words(rng, 200_000, 300))
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text + ",BLOCKHEAD!"], ids=[None] * 9
    )
    scored = model.score(docs.withColumn("score", lit("own"))).collect()
    assert [row.predicted for row in scored] == [0] * 8 + [1]
    assert 0 < scored[0].score == scored[1].score
    assert [row.text for row in model.drop_toxic(docs).collect()] == [
        *EDGE_CASE_TEXTS,
        long_text,
    ]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_documents(spark, ["some text", None])
    assert [
        row.predicted
        for row in fit_toxicity_model(docs, make_labels(spark, []))
        .score(docs)
        .collect()
    ] == [0, 0]


def test_save_and_load_preserves_scores(spark, tmp_path):
    # Synthetic texts: "blockhead" is a placeholder for toxic language.
    docs = make_documents(
        spark, [f"you w{doc_id} " + "blockhead" * (doc_id % 2) for doc_id in range(40)]
    )
    model = fit_toxicity_model(
        docs,
        make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(40)]),
        ToxicityTrainingSettings(passes=1),
    )
    model.save(spark, f"{tmp_path}/model")
    scored = ToxicityModel.load(spark, f"{tmp_path}/model").score(docs).collect()
    assert scored == model.score(docs).collect()
    assert [row.predicted for row in scored] == [0, 1] * 20
