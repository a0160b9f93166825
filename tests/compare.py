"""Helpers for comparing Spark results with reference SQL or expected rows, ignoring row order."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stallwatch import schemas
from stallwatch.queries import sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements against a dataset in DuckDB."""
    return connect(data_dir).sql(sql.build_statement(name)).to_arrow_table()


def _comparable(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(sorted((key, _comparable(item)) for key, item in value.items()))
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual_counts = Counter(
        map(_comparable, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(_comparable, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        unexpected.sort(key=str)
        missing.sort(key=str)
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"
        )


def assert_tables_equal(
    actual: DataFrame, expected: pa.Table, json_columns: Sequence[str] = ()
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing `json_columns` as parsed JSON."""

    def to_rows(table: pa.Table) -> Iterable[Sequence]:
        columns = table.to_pydict()
        for name in json_columns:
            columns[name] = [text and json.loads(text) for text in columns[name]]
        return zip(*columns.values())

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", None) or field.type)
            for field in table.schema
        ]

    actual_table = actual.toArrow()
    assert get_column_types(actual_table) == get_column_types(expected)
    assert_rows_equal(to_rows(actual_table), to_rows(expected))
