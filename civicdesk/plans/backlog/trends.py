"""Backlog and due date compliance trends, computed from dates only; status is ignored."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import (
    parse_date,
    days_between,
    date_sequence,
    parse_timestamp,
    wall_clock,
)
from civicdesk.functions.numbers import percent_of
from civicdesk.operators.aggregates import densify_axis
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.projection import compute_once, explode_rows
from civicdesk.plans.facts import with_day
from civicdesk.schema import CLOSED_DATE, DUE_DATE


def backlog_by_day(requests: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count requests opened, closed and still open at end of day, per agency and day.

    Each request emits one open event and at most one close event, regardless of its duration.
    Events outside the date range are clamped to the day before or the day after the range.
    """
    day_before = start_date - timedelta(1)
    day_after = end_date + timedelta(1)
    parsed = compute_once(
        with_day(filter_not_null(requests, ["agency"])),
        closed_on=parse_date(CLOSED_DATE),
    )
    closed_day = F.when(F.col("closed_on").isNotNull(), F.greatest("closed_on", "day"))
    events = parsed.select(
        "agency",
        explode_rows(
            {"on": F.col("day"), "opens": F.lit(True)},
            {"on": closed_day, "opens": F.lit(False)},
        ),
    )
    clamped_day = F.least(F.greatest("on", F.lit(day_before)), F.lit(day_after)).alias(
        "day"
    )
    daily_counts = (
        filter_not_null(events, ["on"])
        .groupBy("agency", clamped_day)
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    net_opened = F.sum(F.col("opened") - F.col("closed"))
    return (
        densify_axis(
            daily_counts, ["agency"], "day", date_sequence(start_date, end_date)
        )
        .withColumn(
            "open_at_end", net_opened.over(Window.partitionBy("agency").orderBy("day"))
        )
        .filter(F.col("day").between(start_date, end_date))
    )


def due_date_outcomes(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Count on-time, late and unclosed requests due before ``as_of``, per agency and due month."""
    parsed = compute_once(
        filter_not_null(requests, [DUE_DATE]), due_at=parse_timestamp(DUE_DATE)
    )
    due_requests = compute_once(
        parsed.filter(F.col("due_at") < wall_clock(as_of)),
        delay=days_between("due_at", parse_timestamp(CLOSED_DATE)),
    )
    delay = F.col("delay")
    return due_requests.groupBy(
        "agency", F.substring(DUE_DATE, 1, 7).alias("due_month")
    ).agg(
        F.count("*").alias("due"),
        F.count_if(delay <= 0).alias("on_time"),
        F.count_if(delay > 0).alias("late"),
        F.count_if(delay.isNull()).alias("not_closed"),
        percent_of(F.count_if(delay <= 0), F.count("*")).alias("percent_on_time"),
        F.avg(F.when(delay > 0, delay)).alias("avg_days_late"),
    )
