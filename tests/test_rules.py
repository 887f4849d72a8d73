"""Table-driven tests for the row-level rules."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import explode, lit

from fleetposture.functions import identity, readings, text, times
from fleetposture.functions.product_names import family_key
from fleetposture.policy import ANTIVIRUS_SIGNATURES, PASSWORD_MANAGER_SIGNATURES

CASES = {
    "strip": (text.strip, {"\t a b\r\n　": "a b", "​a": "​a", " ": "", None: None}),
    "is_true": (
        text.is_true,
        {
            " YES ": True,
            "t": True,
            "1": True,
            "True": True,
            "y": False,
            "2": False,
            "false": False,
            None: False,
        },
    ),
    "whole_number": (
        text.whole_number,
        {" 7 ": 7, "0": 0, "+007": 7, "-1": -1, "7\n": 7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys(("7.0", "1e3", "", "-", "1 2", "1_000", "٣", str(2**63), None)),
    ),
    "contains_word": (
        partial(
            text.contains_word, words=ANTIVIRUS_SIGNATURES + PASSWORD_MANAGER_SIGNATURES
        ),
        dict.fromkeys(
            (
                "AVG Free",
                "avg-tool",
                "ESET NOD32",
                "KeePass 2",
                "x\nTrend Micro",
                "\U0001f512avg",
            ),
            True,
        )
        | dict.fromkeys(
            (
                "Preset Editor",
                "AVG_Tool",
                "KeePassXC",
                "ZooKeeper",
                "éavg",
                "\U0001d400avg",
                None,
            ),
            False,
        ),
    ),
    "words_are_not_patterns": (
        partial(text.contains_word, words=["A.B+"]),
        {"a.b+ x": True, "axbb": False},
    ),
    "no_words": (partial(text.contains_word, words=[]), {"anything": False, "": False}),
    "platform_name": (
        identity.platform_name,
        {
            "Darwin 23": "MACOS",
            "Linux virtual machine": "MACOS",
            "Android (Linux)": "LINUX",
            "Android 14": "ANDROID",
            "Windows on a Mac": "WINDOWS",
            "iOS": "WINDOWS",
            None: "WINDOWS",
        },
    ),
    "valid_serial": (
        identity.valid_serial,
        {
            " Default String ": None,
            "0": None,
            " ": None,
            None: None,
            " SN1 ": " SN1 ",
            "000": "000",
        },
    ),
    "in_sandbox": (
        partial(identity.in_sandbox, domain="example.com"),
        {
            "a@example.com": "a@sandbox.example.com",
            "a@Example.com": "a@Example.com",
            None: None,
        },
    ),
    "product_enabled": (
        lambda code: readings.product_enabled(text.whole_number(code)),
        {"266240": True, "393472": False, "266241": None, "x": None, None: None},
    ),
    "version_number": (
        lambda version: readings.format_version(readings.version_number(version)),
        {
            "9.12": "9.12.0.0",
            " 01.2.3.4 ": "1.2.3.4",
            "999999999.0.0.999999999": "999999999.0.0.999999999",
        }
        | dict.fromkeys(("1.2.3.4.5", "1..2", "1.", "2b", "1234567890", "", None)),
    ),
    "family_key": (
        family_key,
        dict.fromkeys(
            (
                "Acme Notes",
                "ACME  NOTES ",
                "Acme Notes (x64)",
                "Acme Notes 2024",
                "Acme Notes - de",
                "Acme Notes 2019 (64-bit en-US)",
                "Acme Notes x86 [German]",
            ),
            "acme notes",
        )
        | {
            name: name.lower()
            for name in ("Acme Notes 2", "Fix It", "Acme (Pro)", "2024", "(x64)")
        },
    ),
}


@pytest.mark.parametrize("rule", CASES)
def test_rule(spark, rule):
    rule_fn, expected = CASES[rule]
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(df.select("value", rule_fn("value")).collect()) == expected


def test_first_non_empty_treats_whitespace_and_zero_as_non_empty(spark):
    df = spark.createDataFrame(
        [("", "b"), (None, ""), (" ", "b"), ("0", "b")], "a string, b string"
    )
    result_df = df.select(text.first_non_empty("a", "b", default="-"))
    assert [value for value, in result_df.collect()] == ["b", "-", " ", "0"]


def test_personnel_id_does_not_fall_back_when_first_email_is_invalid(spark):
    df = spark.createDataFrame(
        [
            (" A@Example.com", "b@example.com"),
            ("", "b@example.com"),
            ("nobody", "b@example.com"),
        ],
        "user_princiipal_name0 string, user_principal_name0 string",
    )
    actual = [value for value, in df.select(identity.personnel_id()).collect()]
    assert actual == ["email: A@Example.com", "email:b@example.com", None]


def test_day_and_month_boundaries_use_utc(spark):
    one_microsecond = timedelta(microseconds=1)
    march = datetime(2025, 3, 1, tzinfo=UTC)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps_df = spark.range(1).select(
        explode(lit([march, march - one_microsecond, epoch - one_microsecond])).alias(
            "moment"
        )
    )
    assert timestamps_df.select(
        times.utc_day("moment"), times.utc_month("moment")
    ).collect() == [
        (date(2025, 3, 1), date(2025, 3, 1)),
        (date(2025, 2, 28), date(2025, 2, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]
