"""Daily request volume forecasts per agency.

A forecast is the weekly level times the weekday's share of weekly volume. The level is an
exponentially weighted mean of past weeks. Shares come from the agency's last year of data, shrunk
towards the citywide shares for low-volume agencies. All agencies are fitted at once by aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.columns import map_lookup
from civicdesk.functions.dates import date_sequence
from civicdesk.operators.aggregates import count_by, densify_axis
from civicdesk.operators.filters import filter_not_null
from civicdesk.plans.facts import with_day

_WEEKLY_DECAY = 0.65
_PROFILE_WEEKS = 52

# Weight of the citywide weekday prior, as an equivalent number of the agency's own requests.
_PRIOR_WEIGHT = 500


def daily_counts(requests: DataFrame) -> DataFrame:
    """Count requests per agency and day, omitting days with no requests."""
    return count_by(with_day(filter_not_null(requests, ["agency"])), ["agency", "day"])


def forecast(counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return a ``forecast`` per agency and day from ``start_date``, fitted on earlier days."""
    history = counts.filter(F.col("day") < start_date).withColumns(
        {
            "weeks_ago": F.floor((F.datediff(F.lit(start_date), "day") - 1) / 7),
            "weekday": F.weekday("day"),
        }
    )
    recent_requests = F.when(
        F.col("weeks_ago") < _PROFILE_WEEKS, F.col("requests")
    ).otherwise(0)
    observed_counts = dict(
        history.groupBy("weekday").agg(F.sum(recent_requests)).collect()
    )
    citywide_counts = {
        weekday: observed_counts.get(weekday, 0) + 1 for weekday in range(7)
    }

    weekday_stats = history.groupBy("agency", "weekday").agg(
        F.sum(recent_requests).alias("recent"),
        F.sum(F.col("requests") * _WEEKLY_DECAY ** F.col("weeks_ago")).alias(
            "smoothed"
        ),
        (F.max("weeks_ago") + 1).alias("weeks"),
    )
    agency_window = Window.partitionBy("agency")
    total_weight = (1 - _WEEKLY_DECAY ** F.max("weeks").over(agency_window)) / (
        1 - _WEEKLY_DECAY
    )
    level = F.sum("smoothed").over(agency_window) / total_weight
    prior = (
        _PRIOR_WEIGHT
        * map_lookup("weekday", citywide_counts)
        / sum(citywide_counts.values())
    )
    share = (F.col("recent") + prior) / (
        F.sum("recent").over(agency_window) + _PRIOR_WEIGHT
    )
    return (
        densify_axis(
            weekday_stats, ["agency"], "weekday", F.sequence(F.lit(0), F.lit(6))
        )
        .withColumn("forecast", level * share)
        .withColumn(
            "day",
            F.explode(date_sequence(start_date, start_date + timedelta(days - 1))),
        )
        .filter(F.weekday("day") == F.col("weekday"))
        .select("agency", "day", "forecast")
    )


def backtest(counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Forecast a historical period and join the ``actual`` counts for comparison."""
    joined = forecast(counts, start_date, days).join(counts, ["agency", "day"], "left")
    actual = F.coalesce("requests", F.lit(0)).alias("actual")
    return joined.select("agency", "day", actual, "forecast")
