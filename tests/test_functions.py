"""Tests for column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridledger.functions import documents, text, times
from tests.compare import to_records
from tests.tables import utc_timestamp


def evaluate(spark, function, values):
    columns = (function(F.lit(value)).alias(f"c{n}") for n, value in enumerate(values))
    return dict(zip(values, to_records(spark.range(1).select(*columns))[0].values()))


def read_number(body):
    return documents.json_number(documents.parse_document(body))


def is_readable(body):
    return documents.parse_document(body).isNotNull()


# The malformed strings are synthetic test data.
CASES = {
    times.utc_day: {
        utc_timestamp("2024-03-31T23:59:59.999999"): date(2024, 3, 31),
        utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    },
    times.utc_clock_text: {
        utc_timestamp("2024-03-31T07:05:59"): "07:05",
        utc_timestamp("1969-12-31T23:45"): "23:45",
    },
    times.local_day: {
        utc_timestamp("2024-06-30T22:00"): date(2024, 7, 1),
        utc_timestamp("2024-12-30T22:00"): date(2024, 12, 30),
    },
    times.local_hour_of_day: {
        utc_timestamp("2024-10-27T00:30"): 2,
        utc_timestamp("2024-10-27T01:30"): 2,
    },
    times.local_midnight: {
        date(2024, 10, 27): utc_timestamp("2024-10-26T22:00"),
        date(2024, 10, 28): utc_timestamp("2024-10-27T23:00"),
    },
    times.local_day_hours: {
        date(2024, 3, 31): 23,
        date(2024, 4, 1): 24,
        date(2024, 10, 27): 25,
    },
    times.date_key: {date(2024, 2, 29): 20240229, "0001-01-01": 10101, None: 0},
    times.micros_past_hour: {
        utc_timestamp("1969-12-31T23:00:01"): 1_000_000,
        utc_timestamp("2024-03-31T07:00"): 0,
    },
    times.season: {
        date(2023, 12, 1): "winter",
        date(2024, 2, 29): "winter",
        date(2024, 3, 1): "spring",
        date(2024, 11, 30): "autumn",
    },
    text.period_start: {
        "2024M03": date(2024, 3, 1),
        **dict.fromkeys(
            ["2024M13", "2024M00", "2024m03", "2024M3", "2024M03\n", " 2024M03", ""]
        ),
    },
    text.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-09T00", "2024"]),
    },
    text.decimal_number: {
        " +1.02e2 ": 102.0,
        "-.5": -0.5,
        **dict.fromkeys(["..", "", "NaN", "Infinity", "101,4", "1d", "\t1", "1e999"]),
    },
    text.before_first_space: {
        "29 Motor vehicles": "29",
        "nospace": "nospace",
        " 28 x": "",
    },
    text.after_first_word: {
        "29 Motor vehicles": "Motor vehicles",
        "a\tb": "b",
        " 28 x": " 28 x",
    },
    read_number: {
        "11.2": 11.2,
        "11": 11.0,
        "1e-3": 0.001,
        '"11.2"': None,
        "true": None,
    },
    is_readable: {
        **dict.fromkeys(["{}", " []\n", '{"a": "]"}'], True),
        **dict.fromkeys(
            ["", "{", "{} x", "{}{}", "{},{}", "{}]}", "{'a': 1}", "[NaN]"], False
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]
