"""Tests for the point-in-time blocklist join, using hand-written cases and a list replay. All hosts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from bucketlens.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from tests.llm.corpora import with_conflicting_columns

ENTRIES = [
    ("spam", "Bad.example.", "block", 10),
    ("spam", "bad.example", "block", 10),
    ("spam", "bad.example", "remove", 20),
    ("spam", "http://bad.example/", "BLOCK", 30),
    ("spam", "bad.example", "remove", 30),
    (None, "bad.example/docs", "allow", 15),
    ("spam", "3.4", "block", 0),
    ("spam", "[::1]", "block", 0),
    ("spam", None, "block", 0),
    ("spam", "good.example", None, 0),
    ("spam", "good.example", "ponder", 0),
    ("spam", "good.example", "block", None),
]
VERDICTS = [
    ("http://bad.example/", 9, False),
    ("http://bad.example/", 10, True),
    ("http://bad.example/", 10, True),
    ("http://bad.example/", 20, False),
    ("HTTPS://user:x@WWW.Bad.Example.:8080?q#f", 19, True),
    ("bad.example/docs/a", 14, True),
    ("http://bad.example//docs/a?x", 15, False),
    ("http://bad.example/docs2", 15, True),
    ("http://" + "a." * 5_000 + "bad.example" + "/b" * 50_000, 10**9, True),
    ("http://notbad.example/", 15, False),
    ("http://bad.example@good.example/bad.example", 15, False),
    ("http://1.2.3.4/", 15, False),
    ("http://[::1]:80/", 15, True),
    ("http://bad.example/", None, False),
    ("", 15, False),
    (None, 15, False),
]


def make_tables(spark, captures, entries):
    captures = spark.createDataFrame(captures, "url string, second long")
    entries = spark.createDataFrame(
        entries, "list_name string, rule string, action string, dated long"
    )
    return (
        with_conflicting_columns(
            captures.withColumns(
                {"fetched_at": F.timestamp_seconds("second"), "rule": F.lit(0)}
            )
        ),
        with_conflicting_columns(
            entries.withColumn("dated", F.timestamp_seconds("dated"))
        ),
    )


def test_builds_validity_intervals_from_entries(spark):
    intervals = validity_intervals(make_tables(spark, [], ENTRIES)[1]).filter(
        F.col("rule").contains("example")
    )
    assert set(
        intervals.select(
            "list_name", "rule", *map(F.unix_seconds, ["valid_from", "valid_to"])
        ).collect()
    ) == {
        ("spam", "bad.example", 10, 20),
        ("spam", "bad.example", 30, None),
        ("", "bad.example/docs", 15, None),
    }


def test_blocked_flags_match_known_cases(spark):
    flagged_df = flag_blocked_captures(
        *make_tables(spark, [case[:2] for case in VERDICTS], ENTRIES)
    )
    assert Counter(
        map(tuple, flagged_df.select("url", "second", "blocked").collect())
    ) == Counter(VERDICTS)
    assert flagged_df.columns[-5:] == [
        "two words",
        "blocked",
        "list_name",
        "rule",
        "valid_from",
    ]


def test_frequently_updated_rules_match_list_replay(spark, as_if_huge):
    rng = random.Random(4)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "b.example"]
    paths = ["", "/p", "/p/q", "/r"]
    urls = [host + path for host in hosts for path in paths]
    entries = [
        (*map(rng.choice, ["AB", urls, ACTIONS]), 30 * rng.randrange(-40, 40))
        for _ in range(400)
    ]
    captures = [(rng.choice(urls), 15 * rng.randrange(-90, 90)) for _ in range(600)]

    def replay_rules(url, as_of):
        host, *path = url.split("/")
        history = sorted(
            (entry for entry in entries if entry[3] <= as_of),
            key=lambda e: (e[3], ACTIONS.index(e[2])),
        )
        matches = []
        for (name, rule), action in {
            (name, rule): action for name, rule, action, _ in history
        }.items():
            domain, *prefix = rule.split("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and path[: len(prefix)] == prefix
            ):
                matches.append(
                    (-domain.count("."), -len(prefix), action != "block", name, rule)
                )
        *_, allowed, name, rule = min(matches, default=(True, None, None))
        return url, as_of, not allowed, name, rule

    flagged_df = flag_blocked_captures(*make_tables(spark, captures, entries)).select(
        "url", "second", "blocked", "list_name", "rule"
    )
    assert Counter(map(tuple, flagged_df.collect())) == Counter(
        replay_rules(*capture) for capture in captures
    )


def test_empty_tables(spark):
    assert flag_blocked_captures(*make_tables(spark, [], ENTRIES)).count() == 0
    assert (
        flag_blocked_captures(*make_tables(spark, [("http://bad.example/", 10)], []))
        .first()
        .blocked
        is False
    )
