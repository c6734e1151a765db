"""Helpers for comparing Spark results with the reference SQL definitions."""

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.definitions import sql_definitions, with_record_ctes
from tillstream.sources.tables import SCHEMAS, table_path

DEFINITIONS = sql_definitions()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def query_records(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query in DuckDB against the business records in ``data_dir``."""
    return _connect_duckdb(data_dir).sql(with_record_ctes(sql)).fetchall()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the reference SQL, ignoring row order."""
    expected = _connect_duckdb(data_dir).sql(DEFINITIONS[query_name]).to_arrow_table()
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
