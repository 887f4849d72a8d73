import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit

from fleetposture.llm.quality import QualityRules, assess_quality, clean_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    split_on_whitespace,
)

SAMPLE_TEXT = "The ferry left before dawn and reached the island by noon.\n\nNobody on board had expected the fog to lift."


def plain_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        SAMPLE_TEXT,
        SAMPLE_TEXT,
        "a\na \na\r\na\n \n \n#<*>",
        "x " * 5,
        "x " * 6,
    ]
    texts += [" ".join(generate_words(rng, 300_000, 30))]
    texts += [
        "".join(
            word + rng.choice(" \n")
            for word in generate_words(rng, rng.randrange(60), 3)
        )
        for _ in range(60)
    ]
    actual = collect_by_id(assess_quality(make_documents(spark, texts).coalesce(2)))
    for doc_id, expected in enumerate(map(plain_measures, texts)):
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (actual[doc_id].kept and expected["base_failed"])


def test_each_line_rule(spark):
    expected = {
        "A plain sentence.": None,
        'She asked: "Why?" \r': None,
        "It was cited often.[12]": None,
        "夜が明けた。": None,
        "If a > b then stop.": None,
        "The bridge is open again. Staff reporter": None,
        " \t": None,
        "no closing mark": "punctuation",
        "win$$$ now*** big###.": "punctuation",
        "Home | News | Contact.": "navigation",
        "Read more...": "navigation",
        "© 2020 Nobody. All Rights Reserved.": "boilerplate",
        "A long essay on the privacy policy "
        + "of our times " * 30
        + "ends here.": None,
        "The baker in the north uses cookies and cream for this cake, which everyone in the town likes best.": None,
        "Alle Rechte vorbehalten.": "boilerplate",
        "LEER MÁS »": "navigation",
        **{
            ("All rights reserved. " * 500)[:length]: "boilerplate"
            for length in (299, 301, 9_000)
        },
    }
    lines = make_documents(spark, list(expected))
    assert (
        dict(lines.select("text", QualityRules().failed_rule(col("text"))).collect())
        == expected
    )


def test_filters_lines_first_and_rejects_documents_that_lose_too_much_text(spark):
    menu = "Shop > Garden > Tools > Spades and forks > Offers"
    docs = make_documents(
        spark,
        [
            f"Menu\n{SAMPLE_TEXT}",
            f"{menu}\n{SAMPLE_TEXT}",
            None,
            SAMPLE_TEXT,
            SAMPLE_TEXT,
        ],
        ids=[1, 2, 3, None, None],
    )
    assessed = assess_quality(
        docs.withColumns({"lines": lit(0), "words": lit(0), "n_chars": lit(None)})
    )
    assert assessed.select(
        "doc_id", "clean_text", "removed_lines", "kept"
    ).collect() == [
        (1, SAMPLE_TEXT, [(0, "navigation")], True),
        (2, SAMPLE_TEXT, [(0, "navigation")], False),
        (3, "", [], False),
        (None, SAMPLE_TEXT, [], True),
        (None, SAMPLE_TEXT, [], True),
    ]
    assert "Exchange" not in assessed._jdf.queryExecution().executedPlan().toString()


def test_clean_documents_preserves_input_columns(spark):
    docs = make_documents(
        spark,
        [f"Menu\n{SAMPLE_TEXT}\nShare", "Menu", None, SAMPLE_TEXT, SAMPLE_TEXT],
        ids=[1, 2, 3, None, None],
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("row", "kept", "clean_text", "odd.name")}
    )
    cleaned = clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    assert cleaned.collect() == [
        (doc_id, SAMPLE_TEXT, *docs.columns[2:]) for doc_id in (1, None, None)
    ]
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (0, 1)
    assert clean_documents(make_documents(spark, [])).collect() == []
