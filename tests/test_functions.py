import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from boroscope.functions import labels, parsing, text
from boroscope.functions.arithmetic import per_100k, rounded_ratio
from boroscope.functions.utc import (
    elapsed_hours,
    floor_div,
    hour_start,
    utc_date,
    utc_hour,
)
from tests.rows import records, parse_utc

TIMESTAMP_CASES = {
    "2024-01-01T05:06:07.123": parse_utc("2024-01-01T05:06:07.123"),
    "\t2024-03-10 02:30:00\n": parse_utc("2024-03-10T02:30:00"),
    "2024-01-01T05:06": parse_utc("2024-01-01T05:06:00"),
    "2024-02-29": parse_utc("2024-02-29"),
    "2024-01-01T05:06:07.9999999Z": parse_utc("2024-01-01T05:06:07.999999"),
    "2024-01-01T00:30:00+01:00": parse_utc("2023-12-31T23:30:00"),
    "1500-01-01 00:00:00-02:30": parse_utc("1500-01-01T02:30:00"),
    **dict.fromkeys(
        ["2024-02-30", "01/02/2024 05:06:07", "12:30", "2024", "2024-1-1", "now", ""]
    ),
    **dict.fromkeys(
        ["2024-01-01T24:00:00", "2024-01-01T05", "2024-01-01\xa0", "0000-01-01", None]
    ),
}
DATE_CASES = {
    "2024-01-01T00:00:00.000": datetime.date(2024, 1, 1),
    " 2024-01-01 any\ntext": datetime.date(2024, 1, 1),
    "2024-01-01T23:00:00-05:00": datetime.date(2024, 1, 1),
    "2024-01-01\t": datetime.date(2024, 1, 1),
    **dict.fromkeys(["2023-02-29", "2024-01", "2024-01-011", "nope", "", None]),
}
TIME_OF_DAY_CASES = {
    "0:00": 0,
    " 07:05\t": 425,
    "23:59": 1439,
    **dict.fromkeys(["24:00", "7:5", "7:60", "07:05:00", "007:05", "", None]),
}
INTEGER_CASES = {
    **{
        "12.7": 12,
        " 12 ": 12,
        "12.": 12,
        ".5": 0,
        "-.5": 0,
        "+7": 7,
        "-0.5": 0,
        "-3.9": -3,
    },
    **{"2.99999999999999999999": 2, "0" * 50 + "7": 7, "-2147483648.9": -(2**31)},
    **dict.fromkeys(["", ".", "+", "1,204", "12d", "1e3", "2147483648", "1.2.3"]),
    **dict.fromkeys(["٣", "\x011", None]),
}
DOUBLE_CASES = {
    **{
        "40.7": 40.7,
        " -73 ": -73.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-3": 0.001,
        "1" + "0" * 120: 1e120,
    },
    **dict.fromkeys(
        ["NaN", "Infinity", "1e999", "9" * 400, "12d", "0x1p3", "40,7", "e5"]
    ),
    **dict.fromkeys(["", None]),
}


def apply_column_function(spark, function, schema, inputs):
    df = spark.createDataFrame(list(inputs), schema)
    result = df.select(function(*map(col, df.columns)).alias("result"))
    return [row["result"] for row in records(result)]


def apply_to_text(spark, function, texts):
    return dict(
        zip(texts, apply_column_function(spark, function, "text string", zip(texts)))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (parsing.parse_timestamp, TIMESTAMP_CASES),
        (parsing.parse_date, DATE_CASES),
        (parsing.parse_minute_of_day, TIME_OF_DAY_CASES),
        (parsing.parse_integer, INTEGER_CASES),
        (parsing.parse_double, DOUBLE_CASES),
    ],
)
def test_parsers_accept_valid_formats_and_return_null_otherwise(
    spark, settings, ansi, read, expected
):
    with settings(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "America/Denver"}
    ):
        assert apply_to_text(spark, read, expected) == expected


def test_normalize_name_uppercases_and_collapses_spaces(spark):
    expected = {
        " élm   st  x ": "ÉLM ST X",
        "a\tb\xa0": "A\tB\xa0",
        "  ": None,
        None: None,
    }
    assert apply_to_text(spark, text.normalize_name, expected) == expected


def test_datetime_parts_are_extracted_in_utc(spark, settings):
    def extract_parts(ts):
        return struct(
            utc_date(ts).alias("day"),
            utc_hour(ts).alias("hour"),
            hour_start(ts).alias("start"),
        )

    timestamps = [
        parse_utc("1969-12-31T23:59:59.5"),
        parse_utc("2024-03-10T02:30:00"),
        parse_utc("2024-01-01"),
    ]
    with settings({"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = apply_column_function(
            spark, extract_parts, "at timestamp", zip(timestamps)
        )
    assert actual == [
        {
            "day": ts.date(),
            "hour": ts.hour,
            "start": ts.replace(minute=0, second=0, microsecond=0),
        }
        for ts in timestamps
    ]


def test_elapsed_hours_truncates_timestamps_to_seconds(spark):
    start = parse_utc("2024-01-01T00:00:00.9")
    end = parse_utc("2024-01-01T01:30:00")
    intervals = [(start, end), (end, start), (start, None)]
    assert apply_column_function(
        spark, elapsed_hours, "a timestamp, b timestamp", intervals
    ) == [1.5, -1.5, None]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [2**62 + 1, -(2**62) - 1, -1, 0, 7]
    actual = apply_column_function(
        spark, lambda value: floor_div(value, 7), "value long", zip(values)
    )
    assert actual == [value // 7 for value in values]


def test_rounded_ratio_rounds_exact_ties_away_from_zero(spark):
    pairs = list(
        product([0, 1, 201, -201, 1005, 2675, 10**13 + 1], [1, 3, 200, -200, 1000])
    )
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    actual = apply_column_function(
        spark,
        lambda a, b: rounded_ratio(a, b, 2),
        "a long, b long",
        [*pairs, (1, 0), (None, 1)],
    )
    assert actual == [*expected, None, None]


def test_per_100k_is_null_unless_population_is_positive(spark):
    pairs = [(5, 1000), (5, 0), (5, -1), (5, None)]
    assert apply_column_function(spark, per_100k, "n long, residents long", pairs) == [
        500.0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (labels.hour_label, {7: "07:00", 100: "100:00", -1: "-1:00"}),
        (labels.thousands_label, {12345: "12,345", -1000: "-1,000", None: None}),
        (
            labels.millions_label,
            {350_000: "0.4M", 49_999: "0.0M", 10**9: "1000.0M", None: None},
        ),
        (labels.weekday_label, {1: "Sun", 7: "Sat"}),
    ],
)
def test_label_formatting(spark, label, expected):
    assert apply_column_function(spark, label, "value int", zip(expected)) == list(
        expected.values()
    )
