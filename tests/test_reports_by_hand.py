"""Report tests on small synthetic inputs covering boundaries, ties and nulls, with hand-computed expected results."""

from datetime import date

from bucketlens.reports.clients import activity, audiences, polling, software
from bucketlens.reports.lifecycle.reads_and_writes import upload_to_first_download
from bucketlens.reports.quality import contents, delivery
from bucketlens.reports.speed import accounts, distribution, routes, timeline
from bucketlens.reports.traffic import objects, origins, service
from bucketlens.reports.uploads import health, writers
from bucketlens.schemas import DUMP_LINE
from tests.awkward import make_dump_line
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

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
MAX_LONG = 2**63 - 1
CDN_HEADERS = {"X-From-Cdn": "edge"}


class TestSpeed:
    """By default, each request transfers 200,000 bytes in 100 ms, a speed of 2,000 bytes/ms."""

    def test_account_throughput_includes_service_average(self, spark):
        rows = [
            download(0),
            download(599, resptime=50),
            download(1, uid=None, resptime=-100),
            download(2, uid=None),
        ]
        assert collect_rows(
            accounts.account_throughput(
                make_downloads_df(spark, [*rows, download(600)])
            )
        ) == multiset(
            ("1", "2024-02-26T00:0", 2, 6e3, 3e3, 1.5e3),
            ("", "2024-02-26T00:0", 2, 0.0, 0.0, 1.5e3),
            ("1", "2024-02-26T00:1", 1, 2e3, 2e3, 2e3),
        )

    def test_slowest_downloads_break_ties_by_time_and_key(self, spark):
        rows = [
            download(1, key="a"),
            download(0, key="b"),
            download(0, key="B"),
            *[download(9, resptime=400)] * 2,
        ]
        rows += [download(resptime=-1), download(uid=None, resptime=999)]
        result = accounts.slowest_downloads(make_downloads_df(spark, rows), limit=4)
        assert collect_rows(result, "position", "key", "speed") == multiset(
            (1, "a.bin", 500.0), (2, "a.bin", 500.0), (3, "B", 2e3), (4, "b", 2e3)
        )

    def test_compares_current_speed_with_saved_dump(self, spark):
        saved = [
            ("u'1'", "700"),
            ("u'2'", "7"),
            ("u'2'", "-7"),
            ("u'3'", "7"),
            ("None", "7"),
            ("u'4'", "0"),
        ]
        dump_df = table(
            spark,
            [
                ("a/b", make_dump_line(uid=uid, resptime=resptime))
                for uid, resptime in saved
            ],
            DUMP_LINE,
        )
        current_df = make_downloads_df(spark, [download(uid=uid) for uid in "124"])
        assert collect_rows(
            accounts.speed_vs_saved_dump(current_df, dump_df)
        ) == multiset(
            ("1", 1, 1e3, 1, 2e3, 2.0),
            ("2", 2, 0.0, 1, 2e3, None),
            ("3", 1, 1e5, 0, None, None),
        )

    def test_percentile_ranks_round_up(self, spark):
        rows = [
            download(offset, fsize=n * 10**6, resptime=10**6)
            for offset in (0, HOUR)
            for n in range(1, 21)
        ]
        result = distribution.speed_percentiles(
            make_downloads_df(spark, [*rows, download(HOUR)])
        )
        assert collect_rows(result) == multiset(
            ("2024-02-26T00", 20, 1.0, 10.0, 19.0),
            ("2024-02-26T01", 21, 2.0, 11.0, 20.0),
        )

    def test_histogram_assigns_boundary_values_to_upper_bin(self, spark):
        rows = [download(fsize=size, resptime=1_000) for size in (999_999, 10**6)] + [
            download(resptime=2_001)
        ]
        assert collect_rows(
            distribution.speed_size_histogram(
                make_downloads_df(spark, [*rows, download(resptime=-1)])
            )
        ) == multiset(
            (10**5, 500, 1, 0.5), (10**5, 0, 1, 0.5), (10**6, 1_000, 1, 1.0)
        )

    def test_speed_by_route_includes_all_subtotals(self, spark):
        result = routes.speed_by_route(
            make_downloads_df(
                spark, [download(), download(request=CDN_HEADERS, resptime=-100)]
            )
        )
        metrics = {"": (1, 2e3, 2e3), "edge": (1, -2e3, -2e3), None: (2, 0.0, None)}
        expected = [
            (s, cdn, t, *metrics[cdn])
            for s in ("https", None)
            for cdn in metrics
            for t in ("0", None)
        ]
        assert collect_rows(result) == multiset(*expected)

    def test_range_requests_overstate_speed(self, spark):
        range_requests = [
            download(respcode=206, response={"Content-Length": length})
            for length in (10_000, 30_000, 0, "x", None)
        ]
        assert collect_rows(
            routes.range_request_speed(table(spark, [download(), *range_requests]))
        ) == multiset(
            (MONDAY, 200, 1, 2e3, 2e3, 1.0), (MONDAY, 206, 2, 2e3, 200.0, 10.0)
        )

    def test_short_timestamp_is_unchanged_at_finer_grains(self, spark):
        result = timeline.throughput_by_grain(
            make_downloads_df(
                spark, [download(61), download(timestamp="2024-02-26T00")]
            )
        )
        suffixes = {"ten_minutes": ":0", "minute": ":01", "second": ":01:01"}
        assert collect_rows(result, "grain", "datetime", "speed_sum") == multiset(
            ("day", "2024-02-26", 4e3),
            ("hour", "2024-02-26T00", 4e3),
            *[
                (grain, f"2024-02-26T00{suffix}", 2e3)
                for grain in suffixes
                for suffix in ("", suffixes[grain])
            ],
        )

    def test_moving_average_is_request_weighted_and_fills_gaps(self, spark):
        rows = [
            download(0),
            download(1),
            download(3_000, resptime=25),
            download(DAY),
            download(-1, filed=0),
        ]
        slots = {
            row[0] - START: row[1:]
            for row in timeline.speed_moving_average(
                make_downloads_df(spark, rows)
            ).collect()
        }
        assert sorted(slots) == list(range(0, DAY + HOUR, 600))
        assert [slots[offset] for offset in (3_000, 3_600, 6_600, DAY)] == [
            (1, 8e3, 4e3, None),
            (0, None, 8e3, None),
            (0, None, None, None),
            (1, 2e3, 2e3, 2e3),
        ]


class TestTraffic:
    def test_concentration_is_null_only_where_bytes_overflow(self, spark):
        rows = [download(key="often", fsize=size) for size in (5, 9)] + [
            download(key="empty", fsize=0)
        ]
        rows += [download(key="absurd", fsize=MAX_LONG), download(key="small", fsize=1)]
        assert collect_rows(
            objects.object_traffic_concentration(make_downloads_df(spark, rows))
        ) == multiset(
            ("1", "often", 2, 9, 1, 9, 0.5),
            ("1", "small", 1, 1, 2, 10, 0.75),
            ("1", "absurd", 1, MAX_LONG, 3, None, 1.0),
        )

    def test_repeat_fetches_are_null_only_where_bytes_overflow(self, spark):
        rows = [
            download(offset, request=CDN_HEADERS, fsize=MAX_LONG)
            for offset in (0, HOUR)
        ]
        rows += [
            download(offset, request=CDN_HEADERS, fsize=7, host="other")
            for offset in (0, 0, HOUR + 1)
        ]
        assert collect_rows(
            origins.cdn_repeat_fetches(make_downloads_df(spark, rows))
        ) == multiset(
            ("edge", "media.example", 2, None, 1, MAX_LONG),
            ("edge", "other", 2, 14, 0, 0),
        )

    def test_media_types_ignore_case_and_parameters(self, spark):
        rows = [
            download(
                response={"Content-Type": "image/png"}, request=CDN_HEADERS, fsize=10
            ),
            download(
                response={"Content-Type": " Image/PNG ;q=1", "FileType": 1}, fsize=-1
            ),
            download(response={"FileType": None}, fsize=None),
            download(respcode=404),
        ]
        assert collect_rows(
            objects.content_type_mix(make_downloads_df(spark, rows))
        ) == multiset(("image/png", 2, 1, 1, 0, 0.5, 10.0), ("", 1, 0, 0, 1, 0.0, None))

    def test_referer_traffic_excludes_only_account_owned_domains(self, spark):
        referers = {
            "HTTPS://Blog.test:8/a": "a",
            "http://blog.test#x": None,
            "http://cdn.example": "a",
            "ftp://x": "a",
        }
        rows = [
            download(key=key, request={"Referer": referer})
            for referer, key in referers.items()
        ]
        rows += [download(uid="2", request={"Referer": "http://cdn.example"})]
        assert collect_rows(
            origins.referer_traffic(table(spark, rows), make_domains_df(spark))
        ) == multiset(("1", "blog.test", 2, 1, 0.5), ("2", "cdn.example", 1, 1, 1.0))

    def test_bucket_availability_aggregates_across_domains(self, spark):
        rows = [
            download(respcode=code, host="CDN.example:80")
            for code in (399, 404, 499, None)
        ]
        rows += [download(respcode=500), download(DAY, respcode=630, host="unlisted")]
        assert collect_rows(
            service.bucket_availability(
                make_downloads_df(spark, rows), make_domains_df(spark)
            )
        ) == multiset(
            ("media", "1", MONDAY, 4, 1, 2, 1, 0.75), ("", "", TUESDAY, 1, 0, 0, 1, 0.0)
        )


class TestClients:
    def test_heavy_client_threshold_is_inclusive(self, spark):
        clients = ["a", " a , relay", "b", "c", "d", "e", "unknown", None]
        result = activity.heavy_clients(
            make_downloads_df(spark, [download(client=client) for client in clients]),
            one_in=3,
        )
        assert collect_rows(result) == multiset(("a", 2, 6))

    def test_codownloaded_pair_requires_three_shared_clients(self, spark):
        clients_by_key = {"a": "12344", "B": "123", "c": "1256"}
        rows = [
            download(key=key, client=client)
            for key, clients in clients_by_key.items()
            for client in clients
        ]
        rows += [
            download(key="c", client="3", uid="2"),
            download(key="c", client="4", respcode=404),
        ]
        assert collect_rows(
            audiences.codownloaded_objects(make_downloads_df(spark, rows))
        ) == multiset(("1", "B", "a", 3, 3, 4, 1.5))

    def test_range_coverage_handles_requested_bytes_overflow(self, spark):
        total = 10**18 - 1
        rows = [
            download(
                respcode=206, response={"Content-Range": f"bytes 0-{total - 1}/{total}"}
            )
        ] * 10
        result = activity.range_coverage(table(spark, rows))
        assert collect_rows(result) == multiset(
            ("10.0.0.1", "1", "a.bin", total, 10, None, total, True)
        )

    def test_user_agent_breakdown(self, spark):
        agents = [
            (" viewer/1.0 (x)", 400, "2"),
            ("Viewer/1.0", 399, None),
            ("Viewer/1.0", None, 1),
            (None, None, 1),
        ]
        rows = [
            download(request={"User-Agent": agent}, respcode=code, uid=uid)
            for agent, code, uid in agents
        ]
        assert collect_rows(
            software.user_agent_breakdown(
                make_downloads_df(spark, rows), make_uploads_df(spark, [upload()])
            )
        ) == multiset(
            ("download", "viewer", "1.0", 3, 2, 0.5),
            ("download", "", "", 1, 1, None),
            ("upload", "sender", "1.0", 1, 1, 0.0),
        )

    def test_polling_requires_enough_regular_intervals(self, spark):
        polls = {
            "just punctual": [0, 0, 57, 117, 180, DAY + 5],
            "jittery": [0, 56, 116, 179, DAY],
            "too few": [0, 100, 200, 300],
            "too fast": [0, 59, 118, 177, 236],
        }
        rows = [
            download(offset, key=key, respcode=304 if offset else 200)
            for key, offsets in polls.items()
            for offset in offsets
        ]
        assert collect_rows(
            polling.scheduled_polling(make_downloads_df(spark, rows))
        ) == multiset(
            ("10.0.0.1", "1", "just punctual", 60, 5, 1, START, START + DAY + 5)
        )


class TestUploads:
    def test_downloads_are_counted_from_first_successful_upload(self, spark):
        downloads_df = make_downloads_df(
            spark,
            [download(offset) for offset in (9, 10, 10, 70)]
            + [download(99, host="unlisted")],
        )
        uploads_df = make_uploads_df(
            spark,
            [upload(50), upload(10), upload(0, respcode=401), upload(5, key="unread")],
        )
        assert collect_rows(
            upload_to_first_download(downloads_df, uploads_df, make_domains_df(spark))
        ) == multiset(
            ("media", "a.bin", START + 10, 3, START + 10, START + 70, 0),
            ("media", "unread", START + 5, 0, None, None, None),
        )

    def test_health_by_hour_and_upload_type(self, spark):
        rows = [
            upload(respcode=code, resptime=resptime)
            for code, resptime in [(299, 0), (400, 9), (500, 5), (None, None)]
        ]
        assert collect_rows(
            health.upload_health(
                make_uploads_df(spark, [*rows, upload(HOUR, path=None, resptime=-1)])
            )
        ) == multiset(
            (START, "up.example", "form", 4, 1, 1, 1, 9),
            (START + HOUR, "up.example", "other", 1, 1, 0, 0, None),
        )

    def test_new_objects_and_overwrites(self, spark):
        rows = [
            upload(0),
            upload(0, filed=DAY),
            upload(DAY - 1),
            upload(DAY),
            upload(DAY, key="b"),
            upload(key=None),
        ]
        assert collect_rows(
            writers.bucket_daily_writes(make_uploads_df(spark, rows))
        ) == multiset(("media", MONDAY, 2, 1, 1, 1), ("media", TUESDAY, 2, 1, 1, 2))


class TestQuality:
    def test_header_keys_are_counted_only_for_valid_json_objects(self, spark):
        headers = [
            '{"a":null,"a":{"inner":1}}',
            '{"a":1},{"b":2}] junk',
            None,
            '{"\\u0061":1}',
        ]
        rows = [
            download(8 * HOUR * i, reqheader=header, respheader="{}")
            for i, header in enumerate(headers)
        ]
        assert collect_rows(
            contents.header_key_census(table(spark, rows), table(spark, []))
        ) == multiset(
            ("download", "request", "a", 2, 0.5, MONDAY, TUESDAY),
            ("download", "request", "(unreadable)", 2, 0.5, MONDAY, MONDAY),
        )

    def test_completeness_distinguishes_nulls_defaults_and_values(self, spark):
        rows = [
            download(fsize=size, path=path)
            for size, path in [(None, ""), ("x", None), (7, " "), (7, "null")]
        ]
        profile = {
            row[1]: row[2:]
            for row in contents.parsed_field_completeness(
                make_downloads_df(spark, rows)
            ).collect()
        }
        assert (len(profile), profile["fsize"], profile["path"]) == (
            16,
            (4, 1, 1, 1),
            (4, 1, 1, 2),
        )

    def test_funnel_reports_first_failed_filter(self, spark):
        invalid_fields = [
            ("method", None),
            ("respcode", 204),
            ("fsize", 100_000),
            ("resptime", 0),
            ("timestamp", None),
        ]
        rows = [download(**dict(invalid_fields[i:])) for i in range(5)] + [
            download(resptime=-1)
        ] * 3
        expected_failures = [
            (MONDAY, name, 1, 0.125)
            for name in ("method", "status", "size", "duration", "datetime")
        ]
        result = contents.throughput_filter_funnel(make_downloads_df(spark, rows))
        assert collect_rows(result) == multiset(
            *expected_failures, (MONDAY, "qualified", 3, 0.375)
        )

    def test_upload_uid_audit_compares_request_and_response_tokens(self, spark):
        rows = [upload(), upload(uid=None), upload(request={"Token": {"uid": 2}})]
        rows += [upload(path=path, request={"Token": None}) for path in ("/", None)]
        assert collect_rows(
            contents.upload_uid_audit(table(spark, rows)), "source", "state", "accounts"
        ) == multiset(
            ("response", "agree", 1),
            ("response", "neither", 0),
            ("response", "conflict", 1),
            ("response", "chosen_only", 1),
            ("request", "other_only", 0),
        )

    def test_domain_audit_reports_unlisted_domains_and_owner_mismatches(self, spark):
        rows = [
            download(),
            download(DAY, uid="2"),
            download(host="cdn.example", uid=None),
            download(host="New:80"),
        ]
        assert collect_rows(
            contents.domain_list_audit(
                make_downloads_df(spark, rows), make_domains_df(spark)
            )
        ) == multiset(
            ("media.example", "1", 2, 1, MONDAY, TUESDAY),
            ("new", None, 1, 0, MONDAY, MONDAY),
        )

    def test_coverage_spans_both_logs(self, spark):
        result = delivery.archive_hour_coverage(
            table(spark, [download()] * 2), table(spark, [upload(filed=DAY)])
        )
        coverage = {row[:3]: row[3:] for row in result.collect()}
        assert len(coverage) == 50
        assert [
            coverage[log, day, 0]
            for log in ("download", "upload")
            for day in (MONDAY, TUESDAY)
        ] == [(2, False, None), (0, True, 2), (0, True, None), (1, False, 0)]

    def test_arrival_lag_is_measured_in_whole_hours(self, spark):
        rows = [
            download(HOUR - 1, filed=HOUR),
            download(HOUR, filed=HOUR - 1),
            download(),
            download(),
        ]
        result = delivery.late_arrival_profile(
            table(spark, rows), table(spark, [upload(), upload(timestamp="junk")])
        )
        assert collect_rows(result) == multiset(
            ("download", -1, 1, 0.25),
            ("download", 0, 2, 0.75),
            ("download", 1, 1, 1.0),
            ("upload", 0, 1, 1.0),
        )

    def test_dump_audit_counts_lines_by_type(self, spark):
        lines = [
            ("a/1", line)
            for line in (
                make_dump_line(),
                make_dump_line(),
                make_dump_line(uid="None"),
                "",
                "  ",
                "\t",
            )
        ]
        result = delivery.dump_file_audit(
            table(spark, [*lines, ("a/2", make_dump_line()), ("a/3", "\t")], DUMP_LINE)
        )
        assert collect_rows(result) == multiset(
            ("a/1", 6, 3, 2, 1, 1, 1),
            ("a/2", 1, 1, 0, 0, 0, 1),
            ("a/3", 1, 0, 0, 1, 0, 0),
        )
