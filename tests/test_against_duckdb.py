"""Tests that every query with reference SQL matches the result computed independently by DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import HUGE_INPUT_SETTINGS, force_skew_handling, write_extract
from tests.comparison import (
    assert_matches_reference_sql,
    discover_queries,
    get_queries_with_reference_sql,
)

QUERIES = discover_queries()


def submit_selected_queries(request, spark, input_dir, spark_conf=()):
    """Run the queries that selected tests need from the calling fixture and return their futures by name.

    Planning takes longer than execution on small inputs, so queries run concurrently in separate sessions.
    """

    def run_query(name):
        session = spark.newSession()
        for key in spark_conf:
            session.conf.set(key, spark_conf[key])
        return QUERIES[name](session, input_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_realistic(request, spark, data_dir):
    return submit_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_skew_handling(monkeypatch)
        return submit_selected_queries(request, spark, awkward_dir, HUGE_INPUT_SETTINGS)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return submit_selected_queries(
        request, spark, write_extract(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", get_queries_with_reference_sql())
def test_matches_duckdb_on_realistic_extract(on_realistic, data_dir, name):
    assert_matches_reference_sql(on_realistic[name].result(), name, data_dir)


@pytest.mark.parametrize("name", get_queries_with_reference_sql())
def test_matches_duckdb_on_edge_case_extract_with_large_input_settings(
    on_awkward, awkward_dir, name
):
    assert_matches_reference_sql(on_awkward[name].result(), name, awkward_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - get_queries_with_reference_sql().keys())
)
def test_models_and_estimates_are_finite_on_edge_case_extract(on_awkward, name):
    rows = on_awkward[name].result().to_pylist()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_extract(on_empty, name):
    expected = (
        [(2**power, 0, None, None) for power in range(20, 51)]
        if name == "cache_hit_curve"
        else []
    )
    assert [
        tuple(row.values()) for row in on_empty[name].result().to_pylist()
    ] == expected
