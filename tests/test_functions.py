from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicdesk.functions import dates, numbers
from civicdesk.functions.columns import label_when, map_lookup
from civicdesk.functions.requests import contradicts_status
from tests.odd_tables import BOUNDARY_DATES, UNPARSABLE_DATES
from tests.support import parse, to_tuples, values


def evaluate(spark, expression, ddl, rows):
    """Evaluate a column expression on each row and return the results in order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in to_tuples(values(spark, ddl, rows).select(expression))]


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    valid = [*BOUNDARY_DATES, "0001-01-01T00:00:00", "9999-12-31T23:59:59.999999"]
    parsed = evaluate(
        spark, dates.parse_timestamp("x"), "x string", valid + UNPARSABLE_DATES
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(UNPARSABLE_DATES),
    ]


def test_parse_timestamp_matches_reference_on_mutated_strings(spark):
    # Synthetic inputs: delete one character from a valid timestamp and insert another anywhere.
    valid = "2025-01-02T03:04:05.000"
    chars = "09 +-T:.Z\t\x00\x7fé"
    deletions = [valid[:n] + valid[n + 1 :] for n in range(len(valid))]
    inputs = sorted(
        {
            text[:n] + char + text[n:]
            for text in deletions
            for n in range(23)
            for char in chars
        }
        | {"0000-01-02T03:04:05.000", "9999-12-31T23:59:59.000"}
    )
    assert evaluate(spark, dates.parse_timestamp("x"), "x string", inputs) == [
        *map(parse, inputs)
    ]


def test_days_between_ignores_daylight_saving_and_keeps_microseconds(spark):
    spans = [
        (datetime(2025, 3, 9), datetime(2025, 3, 9, 3)),
        (datetime(2024, 11, 4), datetime(2024, 11, 3)),
        (datetime(2025, 1, 1), datetime(2025, 1, 1, microsecond=1)),
        (datetime.min, datetime.max),
    ]
    days = evaluate(
        spark, dates.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", spans
    )
    assert days == pytest.approx([0.125, -1, 1e-6 / 86400, 3652059], rel=1e-12, abs=0)


def test_parse_month_matches_month_label(spark):
    inputs = [
        "0999-12-31T23:59:59",
        "2025-03-01T00:00:00.000",
        "2025-02-30T00:00:00",
        None,
    ]
    for month in (
        dates.parse_month("x"),
        dates.month_label(dates.parse_timestamp("x")),
    ):
        assert evaluate(spark, month, "x string", inputs) == [
            "0999-12",
            "2025-03",
            None,
            None,
        ]


def test_window_bounds():
    end = datetime(2025, 10, 1, 23, 59, 59)
    assert dates.trailing_bounds(date(2025, 10, 1)) == (datetime(2024, 9, 6), end)
    assert dates.calendar_bounds(date(2025, 10, 1)) == (datetime(2024, 10, 1), end)
    assert dates.calendar_bounds(date(2024, 2, 29), months=2)[0] == datetime(
        2023, 12, 1
    )


def test_round_scaled_matches_numpy(spark):
    inputs = [0.125, 0.135, 1.015, 2.675, -0.125, 1e-9, 12345.675]
    rounded = evaluate(spark, numbers.round_scaled("x"), "x double", inputs)
    assert rounded == np.round(inputs, 2).tolist()


def test_format_double_uses_fifteen_significant_digits(spark):
    cases = {
        20.0: "20.0",
        100 / 3: "33.3333333333333",
        0.0005: "0.0005",
        0.0001: "0.0001",
        0.00005: "5.0e-05",
        1.25e-10: "1.25e-10",
        100.0: "100.0",
        100.05: "100.05",
        0.0: "0.0",
        1e14: "100000000000000.0",
        None: None,
    }
    assert evaluate(spark, numbers.format_double("x"), "x double", cases) == list(
        cases.values()
    )


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0, "007": 7.0}
    invalid = [
        "1,5",
        "inf",
        "Infinity",
        "NaN",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "",
        "\t1",
        "1\n",
    ]
    parsed = evaluate(spark, numbers.parse_decimal("x"), "x string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_percent_of_returns_null_for_zero_or_null_total(spark):
    rows = [(1, 3.0), (1, 0.0), (1, None)]
    percent = numbers.percent_of("part", "total")
    assert evaluate(spark, percent, "part long, total double", rows) == [
        1 / 3 * 100,
        None,
        None,
    ]


@pytest.mark.parametrize(("unknown", "unlisted"), [("raw", 10.0), ("null", None)])
def test_per_capita_returns_raw_count_or_null_for_unknown_areas(
    spark, unknown, unlisted
):
    rate = numbers.per_capita(F.lit(10), "x", {"NORTH": 100}, unknown)
    assert evaluate(spark, rate, "x string", ["NORTH", "north"]) == [0.1, unlisted]


def test_map_lookup_returns_mapped_value_or_null(spark):
    assert evaluate(spark, map_lookup("x", {3: 30, 4: 40}), "x int", [4, 5, None]) == [
        40,
        None,
        None,
    ]
    assert evaluate(spark, map_lookup("x", {}), "x int", [4]) == [None]


def test_label_when_treats_null_condition_as_false(spark):
    label = label_when(F.col("x"), "yes", "no")
    assert evaluate(spark, label, "x boolean", [True, False, None]) == [
        "yes",
        "no",
        "no",
    ]


def test_contradicts_status_checks_value_presence_and_propagates_null_status(spark):
    rows = [
        ("Closed", None),
        ("Closed", "?"),
        ("closed", "?"),
        ("Open", None),
        (None, "?"),
    ]
    actual = evaluate(spark, contradicts_status("x"), "status string, x string", rows)
    assert actual == [True, False, True, False, None]
