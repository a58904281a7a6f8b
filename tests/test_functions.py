"""Test that column expressions match plain Python results regardless of session configuration."""

import struct
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import TimestampType

from deskhouse.functions.formatting import format_as_text, format_plain_decimal
from deskhouse.functions.numbers import mean_to_one_decimal
from deskhouse.functions.parsing import (
    parse_day,
    parse_integer,
    parse_timestamp,
    parse_priority_label,
    priority_number,
)
from deskhouse.functions.rows import text_digest
from deskhouse.functions.times import date_key, month_of_date_key, to_utc_date
from tests import brute_force
from tests.builders import settings, table
from tests.comparison import assert_rows, collect_rows
from tests.odd_rows import HUGE_DURATIONS, EDGE_CASE_DURATIONS, EDGE_CASE_TIMESTAMPS

TEXT_COLUMN = "text"


def generate_single_char_mutations(text: str) -> list[str]:
    replacements = ["", "0", "9", "00", " ", "-", ":", "T", "Z", "+", ".", "\n", "٣"]
    return [
        text[:i] + replacement + text[i + 1 :]
        for i in range(len(text))
        for replacement in replacements
    ]


@pytest.mark.parametrize(
    ("zone", "ansi"),
    [("UTC", True), ("America/New_York", True), ("Asia/Kolkata", False)],
)
def test_timestamps_are_parsed_strictly_as_utc(spark, zone, ansi):
    inputs = [
        *EDGE_CASE_TIMESTAMPS,
        "0000-01-01 00:00:00",
        *generate_single_char_mutations("2024-02-29 23:50:59"),
    ]
    expected = []
    for text in inputs:
        timestamp = brute_force.read_time(text)
        day = timestamp and timestamp.date()
        expected.append(
            (text, timestamp, day, day, brute_force.landing_text(timestamp))
        )

    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        timestamp = parse_timestamp(col(TEXT_COLUMN))
        columns = [
            timestamp,
            parse_day(col(TEXT_COLUMN)),
            to_utc_date(timestamp),
            format_as_text(timestamp, TimestampType()),
        ]
        assert_rows(
            table(spark, "text string", zip(inputs)).select(TEXT_COLUMN, *columns),
            expected,
        )


def test_integers_are_parsed_strictly(spark):
    boundary_values = [str(2**63 - 1), str(-(2**63)), str(-(2**63) - 1)]
    inputs = [
        *EDGE_CASE_DURATIONS,
        *HUGE_DURATIONS,
        *boundary_values,
        *generate_single_char_mutations("-120"),
    ]
    parsed_df = table(spark, "text string", zip(inputs)).select(
        TEXT_COLUMN, parse_integer(col(TEXT_COLUMN))
    )
    assert_rows(parsed_df, [(text, brute_force.read_integer(text)) for text in inputs])


def test_priorities_split_into_number_and_label(spark):
    expected = [
        ("4-Baixa", 4, "Baixa"),
        ("4 - Baixa ", 4, "Baixa"),
        (" 2-Alta", None, "Alta"),
        ("7-x-y", 7, "x-y"),
        ("12", 1, ""),
        ("", None, ""),
        (None, None, None),
    ]
    df = table(spark, "text string", [row[:1] for row in expected])
    text_col = col(TEXT_COLUMN)
    assert_rows(
        df.select(text_col, priority_number(text_col), parse_priority_label(text_col)),
        expected,
    )


def test_numbers_are_formatted_as_shortest_plain_decimal(spark):
    rng = Random(3)
    numbers = [
        0.0,
        -0.0,
        10.5,
        31536000.0,
        1e22,
        1e23,
        2e23,
        2.0**53,
        0.1 + 0.2,
        1.25e-7,
    ]
    numbers += [None, float("nan"), float("inf"), float("-inf"), 1.7976931348623157e308]
    numbers += [round(rng.uniform(-1e8, 1e8), rng.randrange(9)) for _ in range(300)]
    formatted_df = table(spark, "n double", zip(numbers)).select(
        format_plain_decimal(col("n"))
    )
    assert_rows(
        formatted_df, [(brute_force.landing_text(number),) for number in numbers]
    )


def test_plain_decimal_format_round_trips(spark):
    rng = Random(5)
    numbers = [struct.unpack("d", rng.randbytes(8)) for _ in range(500)]
    finite_df = table(spark, "n double", numbers).filter("NOT isnan(n)")
    for number, text in collect_rows(
        finite_df.select("n", format_plain_decimal(col("n")))
    ):
        assert float(text) == number and "e" not in text.lower()


def test_mean_rounds_half_away_from_zero(spark):
    sum_count_pairs = [
        (total, count) for total in range(-45, 46) for count in (1, 3, 4, 20, 200)
    ]
    precision = Decimal("0.1")
    expected = [
        (
            total,
            count,
            float((Decimal(total) / count).quantize(precision, ROUND_HALF_UP)),
        )
        for total, count in sum_count_pairs
    ]
    df = table(spark, "total bigint, n bigint", [*sum_count_pairs, (None, 0)])
    mean = mean_to_one_decimal(col("total").cast("decimal(30,0)"), col("n"))
    assert_rows(df.withColumn("mean", mean), [*expected, (None, 0, None)])


def test_date_key_encodes_date_and_converts_to_month_start(spark):
    key = date_key(to_date("moment"))
    df = table(
        spark, "moment timestamp_ntz", [(datetime(2024, 2, 29, 23, 59),), (None,)]
    )
    expected = [(20240229, date(2024, 2, 1)), (None, None)]
    assert_rows(df.select(key, month_of_date_key(key)), expected)


def test_text_digest_avoids_concatenation_collisions(spark):
    values = [None, "", "a", ":", "a:", "1:a", "-1", "0:"]
    df = table(
        spark, "a string, b string", [(a, b) for a in values for b in values] * 2
    )
    assert df.select(text_digest(["a", "b"])).distinct().count() == len(values) ** 2
