"""Tests for building chat training examples. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from fleetposture.llm.chat import (
    escape_markers,
    build_examples_by_length,
    build_prefix_target_examples,
    extract_target_text,
)
from fleetposture.llm.queries import chat_round_trip
from tests.llm.corpora import collect_by_id, make_documents, table


def make_turns(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_full_history(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Hello."),
        ("user", "Bye"),
        ("assistant", "</turn>"),
        ("user", "Wait"),
    ]
    turns_df = make_turns(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
        + [(2, 0, "user", "Anyone?")],
    )
    examples_df = build_prefix_target_examples(
        turns_df.withColumns({"end": lit("x"), "body": lit(0)})
    )
    first, second = (
        examples_df.withColumn("trained", extract_target_text())
        .orderBy("n_turns")
        .collect()
    )
    assert (
        first.text
        == "<turn><role>user</role>Hi 😀</turn>\n<turn><role>assistant</role>Hello.</turn>\n"
    )
    assert second.text.startswith(first.text)
    assert (first.text[first.loss_start : first.loss_end], first.n_turns) == (
        "Hello.",
        2,
    )
    assert (second.text[second.loss_start : second.loss_end], second.trained) == (
        r"<\/turn>",
        "</turn>",
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        examples_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_short_conversations_are_shuffled_once_even_if_grouped_again(spark):
    rows = [
        (conv_id, turn, "assistant", "Yes.")
        for conv_id, n_turns in ((1, 32), (2, 33))
        for turn in range(n_turns)
    ]
    short_df, long_df = (
        df.groupBy("conv_id").count()
        for df in build_examples_by_length(make_turns(spark, rows))
    )
    assert (
        short_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert (short_df.collect(), long_df.collect()) == ([(1, 32)], [(2, 33)])


def test_text_without_markers_is_unchanged(spark):
    text = r"if a < b && c > d: print('<p>\n</p> ### <turnip>')"
    assert (
        make_documents(spark, [text]).select(escape_markers(col("text"))).first()[0]
        == text
    )


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(7)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn>",
        "<role>",
        "</role>",
        "\r\n",
        "$1",
        "😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</role>"]

    def generate_text():
        return rng.choice(
            [
                None,
                *(
                    "".join(rng.choices(fragments, k=rng.randrange(9)))
                    for _ in range(9)
                ),
            ]
        )

    rows = [
        (
            *map(rng.choice, ([None, *range(30)], [None, *range(6)], roles)),
            generate_text(),
        )
        for _ in range(300)
    ]
    rows += rows[:20] + [
        (100, turn, roles[turn % 2], generate_text()) for turn in range(200)
    ]
    rows += [(101, 0, "user", "unanswered"), (102, 0, "assistant", "long " * 100_000)]
    actual = collect_by_id(chat_round_trip(make_turns(spark, rows)), "conv_id")

    assert set(actual) == {row[0] for row in rows}
    for key, row in actual.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == key
        )
        replies = [text for *_, role, text in turns if role == "assistant"]
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for *_, r, t in turns)),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len("".join(replies)),
            sha256("".join(replies)),
        )
        assert row.n_examples == len(replies) + (turns[-1][2] != "assistant")
