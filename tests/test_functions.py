"""Tests for the time, number, address and digest column functions. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bucketlens.functions.addresses import client_address, domain_of, ipv4_number
from bucketlens.functions.digests import row_digest
from bucketlens.functions.numbers import content_length, object_size, floor_power_of_ten
from bucketlens.functions.times import (
    GRAINS,
    epoch_seconds,
    floor_to,
    time_slot,
    utc_date,
    utc_hour,
)
from tests.logs import evaluate, table

TIME_CASES = {
    "2018-09-01T00:00:00.792725Z": 1_535_760_000,
    "2018-09-01 00:00:00": 1_535_760_000,
    "2018-09-01T08:00:00+08:00": 1_535_788_800,
    "2024-02-29T23:59:59junk": 1_709_251_199,
    "2024-03-10T02:30:00Z": 1_710_037_800,
    "1969-12-31T23:59:59Z": -1,
    "1582-10-10T00:00:00Z": -12_219_724_800,
    "9999-12-31T23:59:59Z": 253_402_300_799,
    None: 0,
    "": None,
    "junk": None,
    "2023-02-29T00:00:00Z": None,
    "2018-13-01T00:00:00Z": None,
    "2018-09-00T00:00:00Z": None,
    "2018-09-01T24:00:00Z": None,
    "2018-09-01T23:59:60Z": None,
    "2018-9-1T0:0:0": None,
    "2018-09-01T00:00": None,
    "2018-09-01t00:00:00": None,
    " 2018-09-01T00:00:00": None,
}
SIZE_CASES = {
    '{"Fsize":12}': 12,
    '{"Fsize":" +12 "}': 12,
    '{"Fsize":"00000000000000000000012"}': 12,
    '{"Fsize":-1}': -1,
    '{"Fsize":9223372036854775807}': 2**63 - 1,
    '{"Fsize":9223372036854775808}': None,
    '{"Fsize":1.5}': None,
    '{"Fsize":1e3}': None,
    '{"Fsize":"1 2"}': None,
    '{"Fsize":" "}': None,
    '{"Fsize":null}': None,
    '{"Fsize":""}': 0,
    "{}": 0,
    None: 0,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_and_size_parsing_is_independent_of_session_config(
    spark, configure, ansi, session_zone
):
    configure("spark.sql.ansi.enabled", ansi)
    configure("spark.sql.session.timeZone", session_zone)
    assert evaluate(spark, epoch_seconds, TIME_CASES) == TIME_CASES
    assert evaluate(spark, object_size, SIZE_CASES) == SIZE_CASES


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai"])
def test_epoch_seconds_uses_given_time_zone(spark, zone):
    cases = {"2018-09-01T00:00:00.792725Z": 1_535_731_200, None: 0, "junk": None}
    assert evaluate(spark, lambda col: epoch_seconds(col, zone), cases) == cases


@pytest.mark.parametrize("zone", ["Mars/Olympus", "+25:00", "", "Asia"])
def test_rejects_unknown_time_zone(spark, zone):
    with pytest.raises(ValueError, match="time zone"):
        epoch_seconds(F.lit(""), zone)


def test_time_slot_at_every_grain(spark):
    slots = spark.range(1).select(
        [time_slot(F.lit("2024-02-28T12:57:30.5Z"), grain) for grain in GRAINS]
    )
    day = "2024-02-28"
    assert list(slots.first()) == [
        day,
        f"{day}T12",
        f"{day}T12:5",
        f"{day}T12:57",
        f"{day}T12:57:30",
    ]
    with pytest.raises(ValueError, match="grain"):
        time_slot(F.lit(""), "week")


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = F.lit(-1).cast("long")
    periods = spark.range(1).select(
        floor_to(timestamp, 600), utc_date(timestamp), utc_hour(timestamp)
    )
    assert tuple(periods.first()) == (-600, date(1969, 12, 31), 23)


def test_content_length_defaults_to_zero_unless_positive(spark):
    cases = {
        '{"Content-Length":"7"}': 7,
        '{"Content-Length":-1}': 0,
        '{"Content-Length":"x"}': 0,
        None: 0,
    }
    assert evaluate(spark, content_length, cases) == cases


def test_powers_of_ten_are_exact(spark):
    cases = {"1": 1, "1000": 1_000, str(10**18 - 1): 10**17, str(2**63 - 1): 10**18}
    assert (
        evaluate(spark, lambda col: floor_power_of_ten(col.cast("long")), cases)
        == cases
    )


def test_address_and_host_parsing(spark):
    client_cases = {" 10.0.0.1 , 192.0.2.1": "10.0.0.1", ",192.0.2.1": "", "::1": "::1"}
    assert evaluate(spark, client_address, client_cases) == client_cases
    host_cases = {"Media.Example:8080": "media.example", "": ""}
    assert evaluate(spark, domain_of, host_cases) == host_cases
    ipv4_cases = {
        "0.0.1.002": 258,
        "255.255.255.255": 2**32 - 1,
        "1.2.3.256": None,
        "1.2.3": None,
        "1.2.3.4\n": None,
    }
    assert evaluate(spark, ipv4_number, ipv4_cases) == ipv4_cases


def test_row_digest_distinguishes_near_duplicates(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("", None),
        (None, None),
        ("-", None),
        ("1:a", ""),
    ]
    digests = table(spark, rows + rows, "x STRING, y STRING").select(
        row_digest("x", "y")
    )
    assert digests.distinct().count() == len(rows)
