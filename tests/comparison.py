"""Helpers to read results without Spark and compare them with their reference SQL queries."""

import gzip
import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def read_json_lines(folder: Path | str) -> list[dict]:
    files = sorted(Path(folder).glob("[!_.]*"))
    contents = (
        (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        for file in files
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def read_sync_outputs(outputs) -> dict[str, tuple]:
    """Return the stored schema and sorted JSON lines for each of the three sync outputs."""
    folders = {
        name: getattr(outputs, name) for name in ("merged", "payload", "rejected")
    }
    return {
        name: (
            Path(folder, "_schema.json").read_text(),
            sorted(map(json.dumps, read_json_lines(folder))),
        )
        for name, folder in folders.items()
    }


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(folder: Path | str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, folder: Path | str, sql: str) -> int:
    """Assert that ``actual`` has the query's schema and rows (with duplicates, in any order). Return the row count."""
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(actual.toArrow(), expected)
    return len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _rows(table.drop_columns(float_columns)) for table in (actual, expected)
    )
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {list(unexpected)[:2]}, missing: {list(missing)[:2]}"

    for name in float_columns:
        expected_values = dict(zip(expected_rows, expected[name].to_pylist()))
        for row, value in zip(actual_rows, actual[name].to_pylist()):
            assert _is_close(
                value, expected_values[row]
            ), f"{name} of {row}: {value} instead of {expected_values[row]}"


def _is_close(value: float | None, expected: float | None) -> bool:
    return (
        value is expected
        if None in (value, expected)
        else math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    )


def _normalize_type(dtype: pa.DataType) -> object:
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _rows(table: pa.Table) -> list[tuple]:
    return [_to_hashable(row) for row in table.to_pylist()]


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value
