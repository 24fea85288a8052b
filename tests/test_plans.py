"""Test the physical plan properties that determine query cost at scale."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from bucketlens.jobs.archive import query_download_throughput, query_sql_over_views
from bucketlens.jobs.summaries import query_sample_requests_per_account
from bucketlens.operators.lookup import prepare_join
from bucketlens.operators.quantiles import exact_percentiles
from bucketlens.operators.sampling import sample_per_group
from bucketlens.plans.parsing import query_parse_download_log, query_parse_upload_log
from bucketlens.reports.clients.activity import query_approx_heavy_clients
from bucketlens.reports.speed.accounts import query_slowest_downloads
from bucketlens.reports.traffic.objects import top_objects
from tests.comparison import executed_plan
from tests.costs import measured


def test_throughput_uses_one_pruned_scan_and_one_shuffle(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(query_download_throughput(spark, data_dir))
    (scan,) = re.findall(r"FileScan.*", plan)
    assert "reqheader" not in scan
    assert re.search(r"PartitionFilters: \[[^\]]*date[^\]]*hour", scan)
    assert "EqualTo(method,GET)" in scan and "In(respcode, [200,206])" in scan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert not re.search(r"Filter .*regexp_extract", plan)


def test_sql_over_both_result_views_parses_log_once(spark, data_dir):
    scans = re.findall(
        r"FileScan parquet \[[^\]]*",
        executed_plan(query_sql_over_views(spark, data_dir)),
    )
    assert sum("respheader" in scan for scan in scans) == 1


@pytest.mark.parametrize("query", [query_parse_download_log, query_parse_upload_log])
def test_parsing_uses_single_projection_over_scan(spark, data_dir, query):
    plan = executed_plan(query(spark, data_dir))
    assert re.findall(r"(?m)^[ +*()\d-]*(\w+)", plan) == [
        "Project",
        "ColumnarToRow",
        "FileScan",
    ]
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "query", [query_slowest_downloads, query_sample_requests_per_account]
)
def test_group_limits_apply_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(query(spark, data_dir))
    )


def test_shared_subplan_scans_log_once(spark, data_dir):
    assert (
        executed_plan(query_approx_heavy_clients(spark, data_dir)).count("FileScan")
        == 1
    )


def test_sampling_shuffles_only_top_rows_per_partition(spark):
    with measured(spark) as metrics:
        sample_per_group(
            spark.range(0, 100_000, 1, 4).withColumn("k", F.col("id") % 2),
            ["k"],
            10,
            seed=0,
        ).collect()
    assert metrics.shuffled < 200


def test_percentiles_shuffle_only_histogram_and_target_bins(spark):
    input_df = spark.range(10**6, 11 * 10**5, 1, 4).select(
        F.lit(1).alias("k"), F.col("id").cast("double")
    )
    with measured(spark) as metrics:
        assert (
            exact_percentiles(input_df, ["k"], "id", {"median": 50}).first().median
            == 1_049_999
        )
    assert metrics.shuffled < 3_000


def test_top_objects_avoids_large_shuffle_after_aggregation(spark):
    """Counting requests and distinct clients requires two shuffles of these 20,000 objects."""
    downloads_df = spark.range(20_000).selectExpr(
        *(
            "'GET' AS method",
            "200 AS respcode",
            "'1' AS uid",
            "string(id div 2) AS key",
            "'any' AS datetime",
        ),
        *("id % 2 * 86400 AS timestamp", "string(id) AS x_forward_ip"),
    )
    with measured(spark) as metrics:
        top_objects(downloads_df, limit=10).collect()
    assert metrics.shuffled < 41_000


def test_iterative_join_shuffles_facts_once(spark):
    facts_df = spark.range(20_000).withColumn("k", F.col("id") % 100)
    vector_df = spark.range(100).toDF("k")
    with ExitStack() as stack:
        join_facts = prepare_join(facts_df, ["k"], broadcast=False, reused=stack)
        join_facts(vector_df).count()
        with measured(spark) as metrics:
            assert join_facts(vector_df).count() == 20_000
    assert metrics.shuffled < 200
