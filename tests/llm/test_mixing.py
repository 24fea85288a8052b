"""Tests that Poisson resampling matches the source weights, is deterministic and uses no Python UDFs."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from bucketlens.llm.mixing import mix_sources, poisson_quantile, source_rates
from bucketlens.llm.queries import query_source_mixture
from tests.comparison import executed_plan
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "books")
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def test_poisson_quantile_matches_reference_cdf(spark):
    cases = [
        (mean, p)
        for mean in (1e-9, 0.3, 1.0, 7.5, 2_000.0)
        for p in (0.001, 0.2, 0.5, 0.9, 0.999999)
    ]

    def reference_quantile(mean, p):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > p)

    cases_df = spark.createDataFrame([*cases, (0.0, 0.999)], "mean double, p double")
    actual = cases_df.select(poisson_quantile(F.col("mean"), F.col("p"))).collect()
    assert [row[0] for row in actual] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_mixture_matches_source_weights_with_poisson_copy_counts(docs, as_if_huge):
    rates = source_rates(docs, {"web": 1, "books": 1, None: 2, "absent": 5}, epochs=2)
    assert {row.source: row.rate for row in rates.collect()} == pytest.approx(
        {"web": 5 / 7, "books": 2.5, None: 10}
    )
    rows = mix_sources(docs, rates).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 10_000, "books": 10_000, None: 20_000}, 0.04
    )

    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    )
    for k in (1, 2, 3, 4):
        assert copy_histogram[k] == pytest.approx(
            4_000 * math.exp(-2.5) * 2.5**k / math.factorial(k), 0.15
        )
    assert sum(row.source is None for row in rows[:1_000]) == pytest.approx(500, 0.15)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 20


def test_row_order_depends_on_seed_but_not_partitioning(docs):
    subset_df = docs.where("doc_id < 300")
    rates = source_rates(subset_df)
    baseline = mix_sources(subset_df, rates).collect()
    assert mix_sources(subset_df.repartition(5), rates).collect() == baseline
    assert mix_sources(subset_df, rates, seed=1).collect() != baseline


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b" * 10**6, "x"),
        (2, None, "x"),
        (3, "", "blank"),
        (4, "c", "out"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    rates = source_rates(docs, {"x": 1, "blank": 1}, epochs=12)
    mixed_rows = mix_sources(docs, rates).collect()
    copies = {row.doc_id: row.copies for row in mixed_rows}
    assert Counter(row.doc_id for row in mixed_rows) == {
        1: 2 * copies[1],
        None: copies[None],
        2: copies[2],
    }
    assert {row["a.b"] for row in mixed_rows} == {"mine"}
    assert mix_sources(docs, rates, annotate=False).columns == docs.columns


def test_heavily_duplicated_row_does_not_skew_sort_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(0, 16_000, 1, 16).selectExpr(
        "id div 16000 AS doc_id", "'text' AS text", "'web' AS source"
    )
    mixed_df = mix_sources(docs, source_rates(docs, epochs=2))
    partition_sizes = Counter(
        row[0] for row in mixed_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() in (16_000, 32_000, 48_000)
    assert max(partition_sizes.values()) <= partition_sizes.total() / 4


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty_df, source_rates(empty_df)).count() == 0
    with pytest.raises(ValueError):
        source_rates(empty_df, {"x": -1})


def test_plan_has_no_python_udfs(spark, data_dir):
    plan = executed_plan(query_source_mixture(spark, data_dir))
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
