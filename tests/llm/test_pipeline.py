import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import generate_words, table


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    # Synthetic corpus: "blockhead" is a placeholder for toxic language.
    rng = random.Random(10)
    texts = {
        doc_id: " ".join(generate_words(rng, 100, 500) + ["blockhead"] * (doc_id < 30))
        for doc_id in range(150)
    }
    passage, benchmark_text, article = (
        " ".join(generate_words(rng, length, 500)) for length in (60, 20, 5_000)
    )
    texts |= {
        200: texts[50].upper(),
        201: article,
        202: article + " postscript",
        203: f"{texts.pop(60)}\n{passage}",
        204: f"{passage}\n{texts.pop(61)}",
        205: passage,
        206: f"{texts.pop(62)} {benchmark_text}",
        207: None,
        208: "",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    rows += [rows[70], (None, "a row without an id", "en", "a", None)]
    docs = table(
        spark,
        rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
    )
    docs = docs.withColumns(
        {
            name: lit(name)
            for name in ("score", "size", "count", "removed_spans", "odd.name")
        }
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < 30)) for doc_id in range(5, 150)],
        doc_id="int64",
        toxic="int32",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [(1, benchmark_text)], item_id="int64", text="string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    filtered_docs, removed_ids = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in filtered_docs.collect()}
        stage(spark, filtered_docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        filtered_docs = spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids[name] = input_ids - {row.doc_id for row in filtered_docs.collect()}
        assert filtered_docs.dtypes == docs.dtypes
    assert removed_ids == {
        "toxicity": set(range(30)),
        "simhash_near_dedup": {200, 202, 208, None},
        "substring_dedup": {205},
        "benchmark_decontamination": {206},
    }
    for row in filtered_docs.collect():
        assert row.text == (
            texts[row.doc_id] and texts[row.doc_id].replace(passage, "").strip()
        )
        assert (row.n_chars, row.removed_spans) == (
            len(row.text or ""),
            "removed_spans",
        )

    mixed = corpus_pipeline.mixed_by_source(
        spark, filtered_docs, str(tmp_path)
    ).collect()
    word_counts = [
        sum(len((row.text or "").split()) for row in rows)
        for rows in (filtered_docs.collect(), mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 2_600
    assert max(Counter(row.doc_id for row in mixed).values()) == 2


def test_mixing_preserves_existing_epoch_column(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source", "'own' AS Epoch"
    )
    assert corpus_pipeline.mixed_by_source(spark, docs, "").select(
        "Epoch", "epoch_"
    ).first() == ("own", 1)
