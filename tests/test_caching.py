"""Tests for the cache hit curve, checked against an LRU simulation, and its underlying nested interval sums."""

import random

import pytest

from bucketlens.duckdb_sql import build_statement
from bucketlens.operators import dominance
from bucketlens.reports.traffic.caching import cache_hit_curve, query_cache_hit_curve
from tests.comparison import run_duckdb
from tests.logs import multiset, download, make_downloads_df, collect_rows, table

REQUESTS_SQL = f"""
SELECT [uid, key] AS object, max(fsize) OVER (PARTITION BY uid, key) AS size
FROM ({build_statement("download_requests")})
WHERE served AND fsize > 0 AND seconds IS NOT NULL AND uid <> '' AND key <> ''
ORDER BY seconds, datetime, uid, key
"""


def simulate_hit_curve(requests):
    lru_stack, accesses = [], []
    for request in requests:
        stack_distance = float("inf")
        if request in lru_stack:
            stack_distance = sum(
                size for _, size in lru_stack[: lru_stack.index(request) + 1]
            )
            lru_stack.remove(request)
        lru_stack.insert(0, request)
        accesses.append((stack_distance, request[1]))
    for cache_bytes in (2**power for power in range(20, 51)):
        hits = [
            size for stack_distance, size in accesses if stack_distance <= cache_bytes
        ]
        yield cache_bytes, len(accesses), len(hits) / len(accesses), sum(hits) / sum(
            size for _, size in accesses
        )


@pytest.mark.parametrize("extract", ["data_dir", "awkward_dir"])
def test_hit_curve_matches_lru_simulation(spark, request, monkeypatch, extract):
    monkeypatch.setattr(dominance, "STRIP_ROWS", 1_000)
    input_dir = request.getfixturevalue(extract)
    expected = simulate_hit_curve(
        [tuple(row.values()) for row in run_duckdb(REQUESTS_SQL, input_dir).to_pylist()]
    )
    assert sorted(
        map(tuple, query_cache_hit_curve(spark, input_dir).collect())
    ) == list(map(pytest.approx, expected))


def test_cache_hits_at_exact_capacity_after_extreme_object_sizes(spark):
    sizes = {"a": 2**20 - 1, "b": 1, "c": 2, "x": 2**63 - 1}
    rows = [
        download(offset, key=key, fsize=sizes[key])
        for offset, key in enumerate("xxxxabbaca")
    ]
    curve = {
        row.cache_bytes: row.hit_share
        for row in cache_hit_curve(make_downloads_df(spark, rows)).collect()
    }
    assert (curve[2**20], curve[2**21], curve[2**50]) == (0.2, 0.3, 0.3)


def test_multilevel_nested_sums_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dominance, "STRIP_ROWS", 32)
    rng = random.Random(1)
    rows = [
        (rng.randrange(300), rng.randrange(300), rng.randrange(9)) for _ in range(400)
    ]
    result = dominance.nested_sums(
        table(spark, rows, "first BIGINT, last BIGINT, size BIGINT"), ["size"], 300
    )
    expected = [
        sum(size for begin, end, size in rows if begin > first and end < last)
        for first, last, _ in rows
    ]
    assert collect_rows(result) == multiset(
        *[(*row, total) for row, total in zip(rows, expected)]
    )
