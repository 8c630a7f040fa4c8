"""Edge-case tests for the column functions. All input strings are synthetic."""

import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bedpulse.functions import beds, clock, numbers, regions, text
from bedpulse.plans.directory.locations import address_province


@pytest.fixture
def check(spark):
    """Assert that a function of the column `value` maps each key of `expected` to its value."""

    def assert_maps(function, expected: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", function("value")).collect()) == expected

    return assert_maps


def test_lenient_int(check):
    valid = {
        " 12 ": 12,
        "+5": 5,
        "-0": 0,
        "007": 7,
        "\u30004\n": 4,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "-",
        "3.5",
        "12abc",
        "1_000",
        "1,200",
        "1 2",
        "٣",
        "2147483648",
    ]
    check(numbers.lenient_int, valid | dict.fromkeys(invalid))


def test_lenient_degrees(check):
    valid = {
        "37.12345675": "37.1234568",
        "-0.00000005": "-1e-7",
        " 3.75e1": "37.5",
        "1e-99": 0,
    }
    invalid = [None, "", "nan", "Infinity", "37,5", "1d", "1e3", "999.99999995"]
    degrees = {raw: Decimal(value) for raw, value in valid.items()}
    check(numbers.lenient_degrees, degrees | dict.fromkeys(invalid))


def test_exact_halves_round_away_from_zero(check):
    def divide_by_1000(name):
        return numbers.rounded_ratio(F.col(name), F.lit(1000), 2).cast("string")

    check(
        divide_by_1000,
        {2675: "2.68", -1125: "-1.13", 1004: "1.00", -4: "0.00"},
        "bigint",
    )


def test_flags_and_stripping(check):
    check(
        text.yes_no_flag,
        {"\t Y\n": "Y", "\xa0N": "N", "y": "", "모름": "", "": "", None: ""},
    )
    check(text.strip, {"\u3000a b\xa0\n": "a b", "\u200ba": "\u200ba", None: None})
    check(text.loose_id, {" Ab1\t": "ab1", "Ä": "Ä"})


def test_every_hangul_syllable_is_composed(check):
    syllables = "".join(map(chr, range(0xAC00, 0xD7A4))) + " a\n\U0001f691\u1100"
    expected = {
        unicodedata.normalize("NFD", syllables): syllables,
        "서울": "서울",
        None: None,
    }
    check(lambda name: text.compose_hangul(F.col(name)), expected)


def test_phone_region(check):
    known = {"02-1": "서울", "0311": "경기", "044)1": "세종", "064": "제주"}
    other = dict.fromkeys(["070-1", "1588-1", " 02-1", "03", "", None], "기타")
    check(regions.phone_region, known | other)


def test_address_parsing(check):
    check(regions.address_region, {"충청남도 천안시": "충청", "서": "서", "": ""})
    check(
        regions.address_district,
        {"서울 중구 1": "중구", "서울  중구": "", "서울": "", None: ""},
    )
    check(
        address_province,
        {"충청남도 천안시": "충남", "(012-3) 경기도": "경기", "중구": None},
    )


def test_bands(check):
    expected = {
        11: "available",
        9: "near_saturation",
        0: "near_saturation",
        -1: "saturated",
    }
    check(beds.band, expected | {10: "none", None: "none"}, "int")


def test_iso_timestamps_round_trip_in_session_timezone_dst_gap(check):
    times = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 2, 30, 7, 179_500),
        datetime.min,
    ]
    iso_strings = {time: time.isoformat() for time in times}
    check(lambda name: clock.format_iso_time(F.col(name)), iso_strings, "timestamp_ntz")
    invalid = dict.fromkeys(
        ["2026-02-30T00:00:00", "2026-03-08", "2026-03-08T02:30:00Z"]
    )
    check(
        lambda name: clock.parse_iso_time(F.col(name)),
        dict(zip(iso_strings.values(), times)),
    )
    check(lambda name: clock.parse_iso_time(F.col(name)), invalid)
    check(clock.hour_start, {times[1]: datetime(2026, 3, 8, 2)}, "timestamp_ntz")
