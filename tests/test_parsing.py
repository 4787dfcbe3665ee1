"""Test parsing of timestamps, monetary amounts, numbers and CSV lines. The invalid inputs are synthetic."""

import csv
import io
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from tests.support import frame
from tillhouse.functions.csv_text import line_fields
from tillhouse.functions.parsing import (
    parse_double,
    parse_long,
    parse_money,
    parse_timestamp,
)
from tillhouse.functions.times import (
    timestamp_literal,
    format_iso_timestamp,
    run_stamp,
    format_run_stamp,
)


def parse_texts(spark, parse, texts):
    return dict(
        frame(spark, "text string", [(text,) for text in texts])
        .select("text", parse(F.col("text")))
        .collect()
    )


def test_parse_timestamp_requires_iso_format_and_converts_to_utc(spark):
    expected = {
        "2024-03-01": datetime(2024, 3, 1),
        "2024-03-01T10:00:05": datetime(2024, 3, 1, 10, 0, 5),
        "2024-03-01 10:00:05.25": datetime(2024, 3, 1, 10, 0, 5, 250000),
        "2024-03-01T10:00:05.123456789Z": datetime(2024, 3, 1, 10, 0, 5, 123456),
        "2024-03-01T02:00:00+07:00": datetime(2024, 2, 29, 19),
        "2024-03-01T02:00:00-0130": datetime(2024, 3, 1, 3, 30),
        "2024-03-01T02:15Z": datetime(2024, 3, 1, 2, 15),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-3-1",
        "10:00:00",
        "now",
        "2025-02-30",
        "0000-01-01",
        "2024-03-01T25:00:00",
    ]
    invalid += ["2024-03-01 junk", "2024-03-01\n", "2024-03-01T10:00:00 Asia/Tokyo"]
    expected |= dict.fromkeys(invalid)
    assert parse_texts(spark, parse_timestamp, expected) == expected


def test_parse_money_rounds_half_away_from_zero(spark):
    amounts = {
        "12.5": "12.50",
        " 120 ": "120",
        "1.2345E2": "123.45",
        "0.005": "0.01",
        "-0.005": "-0.01",
        ".5": "0.5",
    }
    amounts |= {
        "+7.": "7",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        "x",
        "12,50",
        "NaN",
        "Infinity",
        "1e30",
        "1e999999999",
        "9999999999999999.995",
        "\t1",
        "١",
    ]
    expected = {
        text: Decimal(amount) for text, amount in amounts.items()
    } | dict.fromkeys(invalid)
    assert parse_texts(spark, parse_money, expected) == expected


def test_parse_long_accepts_only_plain_64_bit_integers(spark):
    expected = {"7": 7, "+007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([None, "", "two", "2.0", "1e2", " 7", str(2**63)])
    assert parse_texts(spark, parse_long, expected) == expected


def test_parse_double_rejects_non_numeric_strings(spark):
    expected = {"7": 7.0, "-1.5e2": -150.0} | dict.fromkeys(
        [None, "", "NaN", "inf", "1d", "0x10", "true"]
    )
    assert parse_texts(spark, parse_double, expected) == expected


def test_line_fields_round_trips_csv_writer_output(spark):
    rng, expected = Random(3), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices("a ,\"\\#é\t'", k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = tuple(
            field or None for field in fields
        )
    expected |= dict.fromkeys(["a,b", "a,b,c,", '"a,b,c', '"a"b,c,d'])
    assert (
        parse_texts(spark, lambda line: line_fields(line, ["a", "b", "c"]), expected)
        == expected
    )


def test_timestamps_are_formatted_in_utc(spark):
    ts = datetime(2026, 1, 15, 7, 7, 43, 900, tzinfo=timezone(timedelta(hours=7)))
    stamp, iso_text = (
        spark.range(1)
        .select(
            run_stamp(timestamp_literal(ts)),
            format_iso_timestamp(timestamp_literal(ts), "+00:00"),
        )
        .first()
    )
    assert (
        stamp
        == format_run_stamp(ts)
        == format_run_stamp(datetime(2026, 1, 15, 0, 7, 43))
        == "2026-01-15T000743Z"
    )
    assert iso_text == "2026-01-15T00:07:43.000900+00:00"
