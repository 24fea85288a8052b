"""Accuracy tests comparing approximate aggregations and samples with exact results."""

import math
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bucketlens.duckdb_sql import build_statement
from bucketlens.jobs import summaries
from bucketlens.reports.clients import audiences
from bucketlens.reports.speed import distribution
from bucketlens.schemas import DOWNLOAD
from tests.comparison import run_duckdb
from tests.logs import (
    DAY,
    START,
    multiset,
    download,
    make_downloads_df,
    collect_rows,
    table,
)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def extract(request):
    """Return an extract's directory and its download requests as parsed by DuckDB."""
    extract_dir = request.getfixturevalue(request.param)
    return (
        extract_dir,
        run_duckdb(build_statement("download_requests"), extract_dir).to_pandas(),
    )


def pairwise_jaccard(clients_by_domain):
    eligible = sorted(
        (domain, clients)
        for domain, clients in clients_by_domain.items()
        if len(clients) >= 5
    )
    return {
        (name_a, name_b): len(a & b) / len(a | b)
        for (name_a, a), (name_b, b) in combinations(eligible, 2)
    }


def assert_similar_pairs_found(result_df, exact):
    estimates = {(a, b): similarity for a, b, similarity in result_df.collect()}
    expected_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.4}
    assert expected_pairs and expected_pairs <= estimates.keys()
    assert all(
        exact[pair] >= 0.2 and abs(exact[pair] - estimate) <= 0.1
        for pair, estimate in estimates.items()
    )


def test_audience_overlap(spark, extract):
    extract_dir, requests = extract
    clients = (
        requests[requests.has_client & (requests.domain != "")]
        .groupby("domain")
        .client.apply(set)
    )
    assert_similar_pairs_found(
        audiences.query_approx_audience_overlap(spark, extract_dir),
        pairwise_jaccard(clients),
    )


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    ranges = [
        (0, 9_000),
        (3_500, 12_000),
        (0, 3_700),
        (0, 1_000),
        (0, 450),
        (8_000, 20_000),
        (0, 4),
        (0, 4),
    ]
    clients = {f"d{index}": set(range(*bounds)) for index, bounds in enumerate(ranges)}
    rows = [
        (domain, f"client-{client}") for domain in clients for client in clients[domain]
    ]
    result_df = audiences.audience_overlap(
        table(spark, rows, "host STRING, x_forward_ip STRING")
    )
    assert_similar_pairs_found(result_df, pairwise_jaccard(clients))


@pytest.mark.parametrize(("gateways", "own"), [(3, 4), (13, 15), (30, 33)])
def test_gateways_shared_by_all_domains_generate_no_candidate_pairs(
    spark, gateways, own
):
    """One of the five billion domain pairs has identical clients; the rest fall just below the threshold."""
    client_index = F.col("id") % (gateways + own)
    domain = F.floor(F.col("id") / (gateways + own))
    client = F.when(client_index < gateways, client_index).otherwise(
        F.greatest(domain, F.lit(1)) * 100 + client_index
    )
    downloads = spark.range(100_000 * (gateways + own)).select(
        domain.cast("string"), client.cast("string")
    )
    sketches = audiences.build_audience_sketches(
        downloads.toDF("host", "x_forward_ip"), 5, 512
    )
    assert collect_rows(
        audiences.find_candidate_domain_pairs(sketches, 0.32, 512)
    ) == multiset(("0", "1"))


def test_daily_and_weekly_clients(spark, extract):
    extract_dir, requests = extract
    clients = (
        requests[requests.has_client & (requests.uid != "")]
        .groupby(["uid", "day"])
        .client.apply(list)
        .to_dict()
    )
    rows = summaries.query_approx_distinct_clients(spark, extract_dir).collect()
    assert Counter((row.uid, row.day) for row in rows) == Counter(clients.keys())
    for row in rows:
        trailing_week = [
            clients[uid, day]
            for uid, day in clients
            if uid == row.uid and 0 <= (row.day - day).days < 7
        ]
        assert row.requests == len(clients[row.uid, row.day])
        assert row.daily_clients == pytest.approx(
            len(set(clients[row.uid, row.day])), rel=0.03
        )
        assert row.weekly_clients == pytest.approx(
            len(set().union(*trailing_week)), rel=0.03
        )


def test_stored_sketches_support_arbitrary_date_ranges(spark, tmp_path):
    """Each of the nine days has 20,000 clients, half of which overlap with the previous day."""
    downloads = spark.range(180_000).select(
        F.lit("1").alias("uid"),
        F.lit("any text").alias("datetime"),
        (START + F.floor(F.col("id") / 20_000) * DAY).alias("timestamp"),
        (F.col("id") - F.floor(F.col("id") / 20_000) * 10_000)
        .cast("string")
        .alias("x_forward_ip"),
    )
    sketches = summaries.store_audience_sketches(
        downloads.withColumn("date", F.lit(date(2024, 3, 6))), str(tmp_path)
    )
    three_day_audience = summaries.audience_between(
        sketches, date(2024, 2, 28), date(2024, 3, 1)
    ).first()
    assert three_day_audience == ("1", 60_000, pytest.approx(40_000, rel=0.03))
    latest_audience = (
        summaries.daily_and_weekly_audience(sketches).orderBy(F.desc("day")).first()
    )
    assert latest_audience.weekly_clients == pytest.approx(80_000, rel=0.03)


def test_incremental_sketch_write_preserves_history_and_merges_late_rows(
    spark, tmp_path
):
    monday_rows = [download(client="a"), download(client="b")]
    tuesday_rows = [
        download(DAY, client="a"),
        download(client="b", filed=DAY),
        download(client="c", filed=DAY),
    ]
    for rows in (monday_rows, tuesday_rows, tuesday_rows):
        sketches = summaries.store_audience_sketches(
            make_downloads_df(spark, rows), str(tmp_path)
        )
    assert collect_rows(summaries.daily_and_weekly_audience(sketches)) == multiset(
        ("1", date(2024, 2, 26), 4, 3, 3), ("1", date(2024, 2, 27), 1, 1, 3)
    )


def test_speed_quantile_rank_error_is_within_one_percent(spark, extract):
    extract_dir, _ = extract
    speeds = (
        run_duckdb(build_statement("measured_requests"), extract_dir)
        .to_pandas()
        .groupby("uid")
        .speed.apply(sorted)
    )
    rows = distribution.query_approx_speed_quantiles(spark, extract_dir).collect()
    assert {row.uid: row.requests for row in rows} == speeds.map(len).to_dict()
    for row in rows:
        for name, percentile in distribution.PERCENTILES.items():
            min_rank = max((percentile - 1) * row.requests // 100, 1)
            max_rank = math.ceil((percentile + 1) * row.requests / 100)
            assert (
                speeds[row.uid][min_rank - 1]
                <= row[name]
                <= speeds[row.uid][max_rank - 1]
            )


def test_stratified_sample_is_representative_of_each_account(spark, extract):
    extract_dir, requests = extract
    sample_df = summaries.query_sample_requests_per_account(spark, extract_dir)
    parsed_rows = run_duckdb(
        build_statement("parse_download_log"), extract_dir
    ).to_pylist()
    assert collect_rows(sample_df, *DOWNLOAD.names) <= Counter(
        tuple(row.values()) for row in parsed_rows
    )

    sample_pdf = sample_df.toPandas()
    request_counts = requests.groupby("uid").size()
    assert (
        sample_pdf.groupby("uid").size().to_dict()
        == request_counts.clip(upper=100).to_dict()
    )
    assert sample_pdf.groupby("uid").weight.sum().to_dict() == pytest.approx(
        request_counts.to_dict()
    )
    sample_ok_rate, log_ok_rate = (
        (pdf.respcode == 200).groupby(pdf.uid).mean() for pdf in (sample_pdf, requests)
    )
    assert (sample_ok_rate - log_ok_rate).abs().max() <= 0.25
