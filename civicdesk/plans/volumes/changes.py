"""Request volume changes and spikes. Windows run over monthly or daily counts, not raw requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import month_number
from civicdesk.functions.numbers import percent_of
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.filters import filter_not_null
from civicdesk.plans.facts import with_day
from civicdesk.plans.reports.monthly import monthly_counts


def compute_monthly_changes(requests: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes in each borough's monthly requests."""
    window = Window.partitionBy("borough").orderBy("_number")

    def lag_requests(months: int) -> Column:
        return F.coalesce(
            F.sum("requests").over(window.rangeBetween(-months, -months)), F.lit(0)
        )

    def percent_change(baseline_column: str) -> Column:
        return percent_of(F.col("requests") - F.col(baseline_column), baseline_column)

    return (
        monthly_counts(requests)
        .withColumn("_number", month_number("month"))
        .select(
            "borough",
            "month",
            "requests",
            lag_requests(1).alias("previous_month"),
            lag_requests(12).alias("previous_year"),
        )
        .withColumn("percent_vs_month", percent_change("previous_month"))
        .withColumn("percent_vs_year", percent_change("previous_year"))
    )


def detect_spikes(
    requests: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days when the z-score of a complaint type's request count exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_days`` days. Days with no requests add nothing to the
    rolling sums, so no gap filling is needed. The threshold is tested with integer arithmetic, so
    that rounding errors can't misclassify a day exactly at the threshold.
    """
    n = baseline_days
    complaints = with_day(filter_not_null(requests, ["complaint_type"]))
    window = (
        Window.partitionBy("complaint_type")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-n, -1)
    )
    count = F.col("requests").cast("decimal(15,0)")
    total = F.col("_total")
    sum_squares = F.col("_squares")
    scaled_diff = n * count - total
    scaled_variance = n * sum_squares - total * total
    is_spike = scaled_diff * scaled_diff * (n - 1) > scaled_variance * (
        z_threshold**2 * n
    )
    mean = total.cast("double") / n
    std = F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return (
        count_by(complaints, ["complaint_type", "day"])
        .withColumns(
            {
                "_total": F.sum(count).over(window),
                "_squares": F.sum(count * count).over(window),
            }
        )
        .filter((scaled_variance > 0) & (scaled_diff > 0) & is_spike)
        .select(
            "complaint_type",
            "day",
            "requests",
            mean.alias("baseline_mean"),
            std.alias("baseline_std"),
            ((F.col("requests") - mean) / std).alias("z_score"),
        )
    )
