"""Derived request columns shared across jobs. Each date is parsed once per row."""

from pyspark.sql import Column, DataFrame

from civicdesk.functions.dates import parse_date, parse_month, parse_timestamp
from civicdesk.functions.requests import elapsed_days
from civicdesk.operators.filters import filter_non_negative, filter_not_null
from civicdesk.operators.joins import join_dimension
from civicdesk.operators.projection import compute_once
from civicdesk.schema import CLOSED_DATE, CREATED_DATE


def with_created_at(requests: DataFrame) -> DataFrame:
    """Add the ``created_at`` timestamp, dropping requests without a valid created date."""
    return _with_parsed_date(requests, "created_at", parse_timestamp(CREATED_DATE))


def with_day(requests: DataFrame) -> DataFrame:
    """Add the creation ``day``, dropping requests without a valid created date."""
    return _with_parsed_date(requests, "day", parse_date(CREATED_DATE))


def with_month(requests: DataFrame) -> DataFrame:
    """Add the creation ``month``, dropping requests without a valid created date."""
    return _with_parsed_date(requests, "month", parse_month(CREATED_DATE))


def durations(requests: DataFrame) -> DataFrame:
    """Return requests with a valid duration, added as ``days``, regardless of status.

    Both dates must parse, and the closed date must not precede the created date.
    """
    with_dates = filter_not_null(requests, [CREATED_DATE, CLOSED_DATE])
    return filter_non_negative(compute_once(with_dates, days=elapsed_days()), "days")


def durations_with_agency_name(
    requests: DataFrame, agencies: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``agency_name``, ``days`` and any ``extra_cols`` for requests with an agency name."""
    durations_df = durations(requests).select("agency", "days", *extra_cols)
    joined = join_dimension(durations_df, agencies, "agency")
    return filter_not_null(joined, ["agency_name"]).select(
        "agency_name", "days", *extra_cols
    )


def _with_parsed_date(
    requests: DataFrame, col_name: str, parse_expr: Column
) -> DataFrame:
    parsed = compute_once(
        filter_not_null(requests, [CREATED_DATE]), **{col_name: parse_expr}
    )
    return filter_not_null(parsed, [col_name])
