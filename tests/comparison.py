"""Helpers to discover the library's queries and compare their results with DuckDB reference SQL."""

from __future__ import annotations

import importlib
import math
import pkgutil
import re
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bucketlens.duckdb_sql import has_statement, build_statement
from bucketlens.sources.extract import table_path
from tests.awkward import EXTRACT_TABLES

Query = Callable[[SparkSession, str], DataFrame]

LOG_PACKAGES = [
    f"bucketlens.{name}" for name in ("jobs", "models", "plans", "reports", "streaming")
]


def discover_queries() -> dict[str, Query]:
    """Return all ``query_NAME`` functions for request logs, keyed by ``NAME``."""
    queries = {}
    for package in map(importlib.import_module, LOG_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix("query_"): members[name]
                for name in members
                if name.startswith("query_")
            }
    return queries


def get_queries_with_reference_sql() -> dict[str, Query]:
    """Return the queries that have a DuckDB statement of the same name."""
    return {
        name: query for name, query in discover_queries().items() if has_statement(name)
    }


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, without the initial plans that AQE replaced."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", "", plan)


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXTRACT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    """Assert that ``actual`` is non-empty and matches the schema and rows of statement ``name``, ignoring row order."""
    expected = run_duckdb(build_statement(name), data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    tolerances = [
        {pa.float32(): 1e-6, pa.float64(): 1e-9}.get(field.type)
        for field in actual.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _same_value(got: object, wanted: object, tolerance: float | None) -> bool:
    if tolerance is None or got is None or wanted is None:
        return got == wanted
    return math.isclose(got, wanted, rel_tol=tolerance, abs_tol=1e-9)
