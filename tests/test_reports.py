"""Test report thresholds and tie-breaking rules against hand-computed expected results."""

from datetime import date

from bucketlens.reports.clients import activity, software
from bucketlens.reports.lifecycle import reads_and_writes, versions
from bucketlens.reports.speed import routes, timeline
from bucketlens.reports.traffic import objects, origins, service
from bucketlens.reports.uploads import health, writers
from bucketlens.schemas import IP_NETWORK
from tests.logs import (
    DAY,
    HOUR,
    START,
    multiset,
    make_domains_df,
    download,
    make_downloads_df,
    collect_rows,
    table,
    upload,
    make_uploads_df,
)


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    rows = [
        download(0),
        download(1_800, key="b"),
        download(3_600, respcode=404),
        download(5_401, key=None),
    ]
    sessions_df = activity.client_sessions(make_downloads_df(spark, rows))
    assert collect_rows(
        sessions_df, "start_time", "end_time", "requests", "objects", "errors"
    ) == multiset(
        (START, START + 3_600, 3, 2, 1), (START + 5_401, START + 5_401, 1, 0, 0)
    )


def test_burst_can_cross_hour_boundary_but_not_exceed_one_minute(spark):
    rows = [download(HOUR - 30, client=client) for client in ("inside", "beyond")] * 10
    rows += [
        download(HOUR + 29, client="inside"),
        download(HOUR + 30, client="beyond"),
    ] * 10
    bursts_df = activity.client_request_bursts(make_downloads_df(spark, rows))
    assert collect_rows(bursts_df) == multiset(("inside", 20, START + HOUR - 30, 20, 0))


def test_range_coverage_counts_overlapping_bytes_once(spark):
    byte_ranges = [
        "0-59/100",
        "10-19/100",
        "50-99\\/100",
        "0-0/10",
        "9-9/10",
        "5-4/10",
        "0-10/10",
    ]
    rows = [
        download(respcode=206, response={"Content-Range": f"bytes {byte_range}"})
        for byte_range in byte_ranges
    ]
    coverage_df = activity.range_coverage(table(spark, rows)).drop(
        "client", "uid", "key"
    )
    assert collect_rows(coverage_df) == multiset(
        (100, 3, 120, 100, True), (10, 2, 2, 2, False)
    )


def test_forwarding_loop_counts_request_once_per_relay(spark):
    relays_df = software.forwarding_relays(
        make_downloads_df(spark, [download(client="c, r,, c , r")])
    )
    assert collect_rows(relays_df) == multiset(
        ("r", 1, 1, 0, 1, 1, 4), ("c", 1, 1, 0, 0, 3, 3)
    )


def test_network_lookup_uses_longest_prefix_match(spark):
    cidr_blocks = [
        ("0.0.0.0/1", "half", None),
        ("10.0.0.0/24", "street", "a"),
        ("10.0.0.255/32", "house", "b"),
    ]
    rows = [
        download(client=address)
        for address in ("10.0.0.254", "10.0.0.255", "10.0.1.0", "128.0.0.0", None)
    ]
    speeds_df = routes.speed_by_network(
        make_downloads_df(spark, rows), table(spark, cidr_blocks, IP_NETWORK)
    )
    assert collect_rows(speeds_df.drop("mean_speed")) == multiset(
        ("street", "a", 1, 1),
        ("house", "b", 1, 1),
        ("half", "unknown", 1, 1),
        ("unknown", "unknown", 2, 1),
    )


def test_slow_period_ends_at_empty_slot_or_exactly_half_speed(spark):
    rows = [
        download(slot * 600, resptime=resptime)
        for slot, resptime in [(5, 400), (6, 800), (8, 201), (9, 200)]
    ]
    periods_df = timeline.slow_periods(
        make_downloads_df(spark, rows + [download()] * 9)
    )
    assert collect_rows(periods_df) == multiset(
        (START + 3_000, START + 4_200, 2, 250.0),
        (START + 4_800, START + 5_400, 1, 200_000 / 201),
    )


def test_previous_rank_can_exceed_top_n_limit(spark):
    rows = [download(0, key=key) for key in "aabc"] + [
        download(DAY, key="c"),
        download(3 * DAY, key="c"),
    ]
    top_objects_df = objects.top_objects(make_downloads_df(spark, rows), limit=1)
    assert collect_rows(top_objects_df, "day", "key", "previous_position") == multiset(
        (date(2024, 2, 26), "a", None),
        (date(2024, 2, 27), "c", 3),
        (date(2024, 2, 29), "c", None),
    )


def test_each_slash_delimits_key_prefix(spark):
    prefixes_df = objects.key_prefix_traffic(
        make_downloads_df(spark, [download(key="/a//b")])
    )
    assert collect_rows(prefixes_df, "prefix", "depth") == multiset(
        ("", 0), ("/", 1), ("/a/", 2), ("/a//", 3)
    )


def test_cdn_repeat_interval_is_measured_from_previous_fetch(spark):
    rows = [
        download(offset, fsize=10, request={"X-From-Cdn": "edge"})
        for offset in (0, 0, HOUR, 2 * HOUR, 3 * HOUR + 1)
    ]
    fetches_df = origins.cdn_repeat_fetches(make_downloads_df(spark, rows))
    assert collect_rows(fetches_df) == multiset(("edge", "media.example", 4, 40, 2, 20))


def test_concurrency_counts_in_flight_requests_across_hours(spark):
    rows = [
        download(-10, filed=0, resptime=3_615_999),
        download(HOUR + 5),
        download(2 * HOUR, resptime=-1),
    ]
    assert collect_rows(
        service.peak_concurrency(make_downloads_df(spark, rows))
    ) == multiset(
        (START, 0, 1, START),
        (START + HOUR, 1, 2, START + HOUR + 5),
        (START + 2 * HOUR, 0, 0, START + 2 * HOUR),
    )


def test_retry_requires_later_request_for_same_path(spark):
    rows = [
        download(HOUR - 1, respcode=503, path=path)
        for path in ("/won", "/lost", "/late", "/same second")
    ]
    rows += [
        download(HOUR + 299, path="/won?again"),
        download(HOUR, path="/lost", respcode=404),
    ]
    rows += [
        download(HOUR + 300, path="/late"),
        download(HOUR - 1, path="/same second"),
    ]
    assert collect_rows(
        service.download_retry_outcomes(make_downloads_df(spark, rows))
    ) == multiset((START, 4, 2, 1))


def test_reverting_to_earlier_size_creates_new_version(spark):
    rows = [
        download(0, fsize=5),
        download(DAY, fsize=5),
        download(DAY, fsize=9),
        download(DAY + 1, fsize=5),
    ]
    history_df = versions.object_version_history(
        make_downloads_df(spark, rows), make_domains_df(spark)
    )
    assert collect_rows(
        history_df, "version", "fsize", "valid_from", "valid_to", "requests"
    ) == multiset(
        (1, 5, START, START + DAY, 2),
        (2, 9, START + DAY, START + DAY + 1, 1),
        (3, 5, START + DAY + 1, None, 1),
    )


def test_object_age_is_measured_from_latest_upload(spark):
    downloads_df = make_downloads_df(
        spark, [download(offset) for offset in (9, 10, 69, 70, DAY + 10, 2 * DAY)]
    )
    uploads_df = make_uploads_df(spark, [upload(10), upload(10), upload(2 * DAY)])
    ages_df = reads_and_writes.download_object_age(
        downloads_df, uploads_df, make_domains_df(spark)
    )
    assert collect_rows(ages_df, "age_class", "requests") == multiset(
        ("unknown", 1), ("minute", 3), ("hour", 1), ("older", 1)
    )


def test_multiple_uploads_do_not_duplicate_read_after_write_misses(spark):
    downloads_df = make_downloads_df(
        spark, [download(offset, respcode=404) for offset in (99, 299, 599, 599, 600)]
    )
    uploads_df = make_uploads_df(spark, [upload(100), upload(299)])
    misses_df = reads_and_writes.read_after_write_misses(
        downloads_df, uploads_df, make_domains_df(spark)
    )
    assert collect_rows(misses_df, "seconds_after") == multiset((0,), (300,), (300,))


def test_only_reported_streaks_are_numbered(spark):
    status_codes = [500, 500, 200, 401, 500, 408, 204, 400, 400, 400]
    rows = [
        upload(index * 2_000, respcode=code) for index, code in enumerate(status_codes)
    ]
    streaks_df = health.upload_failure_streaks(make_uploads_df(spark, rows + rows[:1]))
    assert collect_rows(
        streaks_df, "streak", "failures", "last_respcode", "recovered_time"
    ) == multiset((1, 3, 408, START + 12_000), (2, 3, 400, None))


def test_multipart_upload_is_abandoned_after_more_than_one_day(spark):
    rows = [
        upload(HOUR - 1, path="/begin/old"),
        upload(HOUR, path="/piece/edge/1"),
        upload(DAY),
    ]
    rows += [
        upload(0, path="/complete/done"),
        upload(0, path="/complete/refused", respcode=400),
    ]
    assert collect_rows(
        health.multipart_upload_outcomes(make_uploads_df(spark, rows)),
        "upload_id",
        "outcome",
    ) == multiset(
        ("old", "abandoned"),
        ("edge", "open"),
        ("done", "completed"),
        ("refused", "abandoned"),
    )


def test_accounts_are_linked_transitively(spark):
    rows = [
        upload(uid=uid, address=address)
        for uid, address in ["9x", "3x", "3y", "5y", "7z"]
    ]
    groups_df = writers.linked_accounts(
        make_uploads_df(spark, [*rows, upload(uid="7", address="x", respcode=401)])
    )
    assert collect_rows(groups_df) == multiset(
        ("3", "3", 3, 2), ("5", "3", 3, 2), ("9", "3", 3, 2), ("7", "7", 1, 1)
    )
