"""Shared corpus helpers. A corpus is a table with an integer ``doc_id``, a ``text`` and any other columns."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
)

from fleetposture.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``key``, for operators that refer to documents by id.

    Rows with a null id cannot be traced and are dropped. Among rows with the same id, the one whose JSON representation
    sorts last is kept. Only the ids are shuffled to check for duplicates.
    """
    with_id = docs.filter(col(key).isNotNull())
    duplicate_ids = materialize(
        with_id.groupBy(key).count().filter("count > 1").select(key), "shared-ids"
    )
    if duplicate_ids.isEmpty():
        return with_id
    duplicates = with_id.join(duplicate_ids, key, "left_semi").select(
        key, struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return with_id.join(duplicate_ids, key, "left_anti").unionByName(deduplicated)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is used only for text with non-ASCII characters."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a training/evaluation fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds
