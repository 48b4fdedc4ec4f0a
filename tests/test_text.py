"""Tests for string formatting and parsing, timestamp arithmetic, and table name matching."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType

from lakeferry.functions import clock, names, text
from lakeferry.functions.columns import floor_div
from tests.support import NOW, ago, evaluate

# This local time doesn't exist in New York, where DST skips from 02:00 to 03:00 that night.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def assert_maps(spark, column_fn, data_type, expected: dict):
    actual = evaluate(spark, column_fn(F.col("value")), data_type, expected)
    assert dict(zip(expected, actual)) == expected


@pytest.mark.usefixtures("zone_with_summer_time")
@pytest.mark.parametrize(
    ("data_type", "spellings"),
    [
        ("bigint", {-(2**63): "-9223372036854775808", 0: "0", None: None}),
        ("decimal(12,2)", {Decimal("0.50"): "0.50", Decimal("-70.00"): "-70.00"}),
        ("double", {0.1: "0.1", -1e22: "-1.0E22"}),
        ("boolean", {True: "true", False: "false"}),
        ("date", {date(2024, 2, 29): "2024-02-29"}),
        ("string", {"": "", " a\n": " a\n"}),
        (
            "timestamp_ntz",
            {
                DST_GAP_TIME: "2024-03-10 02:30:00.000000",
                datetime(2024, 3, 1, 0, 0, 1, 120000): "2024-03-01 00:00:01.120000",
                datetime(
                    1969, 12, 31, 23, 59, 59, 999999
                ): "1969-12-31 23:59:59.999999",
            },
        ),
    ],
)
def test_values_round_trip_through_text(spark, data_type, spellings):
    spark_type = DataType.fromDDL(data_type)
    assert_maps(
        spark, lambda value: text.as_text(value, spark_type), data_type, spellings
    )
    values_by_text = {formatted: value for value, formatted in spellings.items()}
    assert_maps(
        spark, lambda value: text.from_text(value, spark_type), "string", values_by_text
    )


@pytest.mark.usefixtures("zone_with_summer_time")
@pytest.mark.parametrize(
    ("data_type", "value", "spelling"),
    [
        ("timestamp", NOW.replace(tzinfo=UTC), "2024-03-16 00:00:00.000000"),
        ("binary", b"\x00\xff", "00FF"),
        ("struct<tags:array<int>>", {"tags": [1, None]}, '{"tags":[1,null]}'),
    ],
)
def test_as_text_formats_timestamp_binary_and_struct(spark, data_type, value, spelling):
    text_col = text.as_text(F.col("value"), DataType.fromDDL(data_type))
    assert evaluate(spark, text_col, data_type, [value]) == [spelling]


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        ("smallint", ["32768", "+1", " 1", "1\n", "1.0", "", "٣"]),
        ("decimal(12,2)", ["12,50", "1.234", ".5", "5.", "1e2", "12345678901"]),
        ("boolean", ["TRUE", "t", "1"]),
        ("date", ["0000-00-00", "2023-02-29", "2024-2-9", "2024-02-09 00:00"]),
        ("timestamp_ntz", ["2024-03-01 00:00:00", "2024-03-01 24:00:00.000000"]),
    ],
)
def test_from_text_returns_null_for_invalid_or_noncanonical_input(
    spark, data_type, texts
):
    spark_type = DataType.fromDDL(data_type)
    assert_maps(
        spark,
        lambda value: text.from_text(value, spark_type),
        "string",
        dict.fromkeys(texts),
    )


@pytest.mark.usefixtures("zone_with_summer_time")
def test_clock_reading_ignores_utc_offset(spark):
    expected = {
        "2024-03-10T02:30:00+01:00": DST_GAP_TIME,
        "2024-03-10 02:30:00.5Z": DST_GAP_TIME.replace(microsecond=500000),
        "2024-03-10 02:30:00.1234567": None,
        "2024-03-10 02:30": None,
        "2024-03-10 02:30:00 UTC": None,
        "2024-02-30 02:30:00": None,
        "": None,
    }
    assert_maps(spark, text.clock_reading, "string", expected)


def test_utc_instant_accepts_only_canonical_format(spark):
    invalid_inputs = (
        "2024-03-16T00:00:00",
        "2024-03-16T00:00:00.0Z",
        "2024-03-16T00:00:60Z",
    )
    expected = {"2024-03-16T00:00:00Z": NOW} | dict.fromkeys(invalid_inputs)
    assert_maps(spark, text.utc_instant, "string", expected)


def test_truncate_to_bytes_does_not_split_multibyte_characters(spark):
    texts = [
        "a" * n + char * 3
        for n in range(10)
        for char in ("b", "é", "€", "😀", "\ufffd")
    ]
    expected = {
        value: value.encode()[:8].decode(errors="ignore") for value in texts
    } | {None: None}
    assert_maps(
        spark,
        lambda value: text.truncate_to_bytes(value, StringType(), 8),
        "string",
        expected,
    )
    expected_binary = {b"abc": b"ab", b"a": b"a"}
    assert_maps(
        spark,
        lambda value: text.truncate_to_bytes(value, BinaryType(), 2),
        "binary",
        expected_binary,
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    fingerprint_col = text.fingerprint("value.x", "value.y")
    fingerprints = evaluate(spark, fingerprint_col, "struct<x:string,y:string>", pairs)
    assert len(set(fingerprints)) == len(pairs)


@pytest.mark.usefixtures("zone_with_summer_time")
def test_elapsed_time_ignores_dst_and_rounds_down(spark):
    start = datetime(2024, 3, 10)
    expected_seconds = {
        start + timedelta(days=1): 86400,
        start - clock.MICROSECOND: -1,
        None: None,
    }
    assert_maps(
        spark,
        lambda end: clock.elapsed(clock.timestamp_ntz_lit(start), end, clock.SECOND),
        "timestamp_ntz",
        expected_seconds,
    )


@pytest.mark.usefixtures("zone_with_summer_time")
def test_period_start_is_inclusive(spark):
    expected = {
        DST_GAP_TIME: datetime(2024, 3, 10, 2),
        NOW: NOW,
        ago(seconds=1): ago(hours=1),
    }
    assert_maps(
        spark,
        lambda value: clock.period_start(value, clock.HOUR),
        "timestamp_ntz",
        expected,
    )


def test_timestamp_ntz_lit_converts_aware_datetime_to_utc(spark):
    paris_time = datetime(2024, 3, 16, 1, tzinfo=timezone(clock.HOUR))
    assert evaluate(spark, clock.timestamp_ntz_lit(paris_time), "int", [0]) == [NOW]


def test_floor_division_is_exact_for_large_numbers(spark):
    quotients = {value: value // 7 for value in (2**62 + 1, -1, -7, 0)}
    assert_maps(spark, lambda value: floor_div(value, 7), "bigint", quotients)


def test_patterns_treat_only_percent_sign_as_wildcard(spark):
    expected = {"a_b!\\c": True, "a_b!\\cde": True, "aXb!\\c": False, "A_b!\\c": False}
    assert_maps(
        spark, lambda name: names.matches(name, F.lit("a_b!\\c%")), "string", expected
    )


def test_deny_lists_match_whole_names(spark):
    case_sensitive = {"images": False, "Images": True, "images2": True}
    assert_maps(
        spark, lambda name: names.is_allowed(name, ["images"]), "string", case_sensitive
    )
    case_insensitive = case_sensitive | {"Images": False}
    assert_maps(
        spark,
        lambda name: names.is_allowed(name, ["IMAGES"], True),
        "string",
        case_insensitive,
    )
    assert_maps(
        spark, lambda name: names.is_allowed(name, []), "string", {"images": True}
    )
