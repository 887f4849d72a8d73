"""Tests that CSV chunk parsing matches the ``csv`` module for any Spark split boundary. All records are synthetic."""

import csv
import gzip
import io
import random
from datetime import UTC, datetime

import pytest

from fleetposture.errors import SourceUnavailable
from fleetposture.sources import Location, Warehouse

COLUMN_NAMES = ["x", "y", "z"]


def session_with_split_size(spark, split_bytes: int):
    """Return a session with the given file split size, multiple splits per task and small Arrow batches."""
    session = spark.newSession()
    for setting, value in {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 1,
        "maxPartitionNum": 6,
    }.items():
        session.conf.set(f"spark.sql.files.{setting}", value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def read_in_input_order(spark, folder, **settings) -> list[tuple]:
    location = Location(str(folder), "csv", column_names=COLUMN_NAMES, **settings)
    df = (
        Warehouse(spark, locations={"export": location})
        .numbered("export")
        .orderBy("row_seq")
        .drop("row_seq")
    )
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def parse_expected_rows(text: str) -> list[tuple]:
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return [
        (*record, None, None)[:3] for record in records[records[:1] == [COLUMN_NAMES] :]
    ]


def generate_edge_case_chunk(rng: random.Random) -> str:
    def generate_field() -> str:
        text = "".join(
            rng.choices([*'",\n\n\ra \\é', "\r\n"], k=rng.choice([0, 3, 30]))
        )
        return rng.choice(
            ["", "plain", '5" disk', *['"' + text.replace('"', '""') + '"'] * 3]
        )

    lines = [
        rng.choice(
            [
                "x,y,z",
                *[",".join(generate_field() for _ in range(rng.randrange(6)))] * 9,
            ]
        )
        for _ in range(80)
    ]
    header = rng.choice(["", "x,y,z\n", '\n\r\n"x",y,z\r\n'])
    return (
        header
        + "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
        + "no,end"
    )


@pytest.mark.parametrize("split_bytes", [23, 400, 1 << 20])
def test_parses_records_across_arbitrary_split_boundaries(spark, tmp_path, split_bytes):
    texts = [
        *(generate_edge_case_chunk(random.Random(seed)) for seed in range(4)),
        "",
        "\n" * 99 + "x,y,z\nlate,header\n",
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(
            text.encode("utf-8-sig" if index == 1 else "utf-8")
        )
    expected = [row for text in texts for row in parse_expected_rows(text)]
    assert (
        read_in_input_order(session_with_split_size(spark, split_bytes), tmp_path)
        == expected
    )


def test_quoted_field_containing_csv_rows_can_span_many_splits(spark, tmp_path):
    embedded_csv = "1,2,3\n" * 300
    (tmp_path / "chunk.csv").write_text(f'a,"{embedded_csv}",c\n' + embedded_csv)
    df = Location(str(tmp_path), "csv", column_names=COLUMN_NAMES).read(
        session_with_split_size(spark, 100)
    )
    assert dict(
        (row[:3], row[3]) for row in df.groupBy(COLUMN_NAMES).count().collect()
    ) == {("a", embedded_csv, "c"): 1, ("1", "2", "3"): 300}
    assert (
        sum("chunk-lines" in file for file in df.inputFiles()) > 4
    ), "one chunk is read by many tasks"


@pytest.mark.parametrize(
    "settings",
    [{"column_names": COLUMN_NAMES}, {}],
    ids=["chunks", "files with a header"],
)
def test_row_sequence_follows_natural_sort_order_of_file_names(
    spark, tmp_path, settings
):
    names = [
        "day9_0",
        "day9_02",
        "day9_2",
        "day9_10",
        "day9_100",
        "day9_1000000000000000000",
        "day10_1",
        "end",
    ]
    for name in names:
        (tmp_path / f"{name}.csv").write_text(
            f'x,y,z\n{name},"two\nlines",1\n{name},one line,2\n'
        )
    warehouse = Warehouse(
        session_with_split_size(spark, 16),
        locations={"export": Location(str(tmp_path), "csv", **settings)},
    )
    actual = warehouse.numbered("export").orderBy("row_seq").select("x", "z").collect()
    assert actual == [(name, position) for name in names for position in "12"]


def test_latest_setting_value_comes_from_last_chunk(spark, tmp_path):
    for index in range(12):
        (tmp_path / f"chunk_{index}.csv").write_text(f"7,{4 if index == 11 else 1}\n")
    location = Location(str(tmp_path), "csv", column_names=["ResourceID", "AUOptions0"])
    updates = Warehouse(spark, locations={"windows_update": location}).table(
        "windows_update"
    )
    assert updates.selectExpr("max_by(auoptions0, row_seq)").first()[0] == "4"


def test_partial_schema_casts_only_listed_columns(spark, tmp_path):
    (tmp_path / "chunk.csv.gz").write_bytes(
        gzip.compress(b"7,null,2025-03-09T10:30:00.000001Z\nnull,,\n")
    )
    assert read_in_input_order(spark, tmp_path, schema="x bigint, z timestamp") == [
        (7, "null", datetime(2025, 3, 9, 10, 30, 0, 1, UTC)),
        (None, "", None),
    ]


def test_rejects_truncated_chunk(spark, tmp_path):
    (tmp_path / "chunk.csv").write_text('1,2,3\n4,"cut\nsho')
    with pytest.raises(SourceUnavailable, match="chunk.csv ends inside a quoted cell"):
        read_in_input_order(spark, tmp_path)
