"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "É\u00a0é İ 😀\x1f\x00 x",
    "\n\nlead and trail \x0b\x0c",
]


def table(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in columns.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, using ``ids`` or sequential IDs starting at 0."""
    return table(
        spark, list(zip(ids or range(len(texts)), texts)), doc_id="int64", text="string"
    )


def make_embeddings(
    spark: SparkSession, rows: list[tuple], label_type: pa.DataType = pa.int32()
) -> DataFrame:
    """Create an embeddings DataFrame from tuples of ``vec_id``, ``embedding`` and an optional ``label``."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": label_type}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
