"""Fuzz the string parsers against Python reference implementations.

Inputs are synthetic: valid values intentionally corrupted with a few random edits.
"""

import datetime
import math
import re
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from boroscope.functions import parsing
from tests.rows import records

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"
FUZZ_CHARACTERS = "0123456789" * 2 + "-+:. TZeEd,/\t\n\x00\x1f\xa0٣"


def strip_and_validate(pattern, text):
    """Return the trimmed text, raising ``ValueError`` unless it fully matches ``pattern``."""
    stripped = text.strip(parsing.WHITE_SPACE)
    if not re.fullmatch(pattern, stripped, re.ASCII | re.DOTALL):
        raise ValueError(text)
    return stripped


def parse_timestamp_reference(text):
    offset_pattern = r"Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00"
    pattern = (
        rf"{DATE_PATTERN}([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?({offset_pattern})?)?)?"
    )
    timestamp = datetime.datetime.fromisoformat(strip_and_validate(pattern, text))
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=datetime.timezone.utc)
    )


def parse_date_reference(text):
    return datetime.date.fromisoformat(
        strip_and_validate(rf"{DATE_PATTERN}([T ].*)?", text)[:10]
    )


def parse_time_of_day_reference(text):
    time_of_day = datetime.time(
        *map(int, strip_and_validate(r"\d?\d:\d\d", text).split(":"))
    )
    return 60 * time_of_day.hour + time_of_day.minute


def parse_integer_reference(text):
    value = int(Decimal(strip_and_validate(DECIMAL, text)))
    return value if -(2**31) <= value < 2**31 else None


def parse_double_reference(text):
    value = float(strip_and_validate(rf"{DECIMAL}([eE][+-]?\d+)?", text))
    return value if math.isfinite(value) else None


def mutate_text(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        char = rng.choice(["", rng.choice(FUZZ_CHARACTERS)])
        text = text[:pos] + char + text[pos + rng.randrange(2) :]
    return text


def parse_or_none(rule, text):
    try:
        return rule(text)
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("reader", "rule", "good"),
    [
        (
            parsing.parse_timestamp,
            parse_timestamp_reference,
            [
                "2024-02-29",
                "1999-12-31 23:59",
                " 2024-03-10T02:30:00.000",
                "2024-01-01T05:06:59.1234567-04:30 ",
            ],
        ),
        (
            parsing.parse_date,
            parse_date_reference,
            ["2024-02-29", " 1999-12-31T00:00:00.000"],
        ),
        (
            parsing.parse_minute_of_day,
            parse_time_of_day_reference,
            ["0:00", "23:59", " 07:05"],
        ),
        (
            parsing.parse_integer,
            parse_integer_reference,
            ["7", "2147483647", "-2147483648.9", " +12.7", ".5"],
        ),
        (
            parsing.parse_double,
            parse_double_reference,
            ["40.712345", "-.5e-3 ", "17e307"],
        ),
    ],
)
@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_parser_matches_reference_implementation(
    spark, settings, zone, reader, rule, good
):
    rng = Random(1)
    inputs = sorted({mutate_text(rng, rng.choice(good)) for _ in range(20_000)})
    df = spark.createDataFrame(zip(inputs), "text string")
    with settings({"spark.sql.session.timeZone": zone}):
        parsed_rows = records(df.withColumn("value", reader(col("text"))))
    assert [
        row for row in parsed_rows if row["value"] != parse_or_none(rule, row["text"])
    ] == []
    assert (
        100 < sum(row["value"] is not None for row in parsed_rows) < len(inputs) - 100
    )
