"""Outlier removal and exclusion reasons for time-to-close averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.defaults import TAIL_PERCENTILE
from civicdesk.functions.requests import elapsed_days
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_dimension, join_lookup
from civicdesk.operators.percentiles import exact_percentile
from civicdesk.operators.projection import compute_once
from civicdesk.plans.facts import durations, durations_with_agency_name
from civicdesk.schema import CLOSED_DATE, CREATED_DATE
from civicdesk.storage.scratch import materialize, release


def count_exclusions(
    requests: DataFrame, agencies: DataFrame, tail: float = TAIL_PERCENTILE
) -> DataFrame:
    """Count requests kept or excluded by the time-to-close report, per agency code and reason."""
    percentile = exact_percentile(
        durations_with_agency_name(requests, agencies), "days", tail
    )
    cutoff = F.lit(percentile).cast("double")
    days = F.col("days")
    outcome = (
        F.when(F.col("agency_name").isNull(), "no_agency_name")
        .when(
            F.col(CREATED_DATE).isNull() | F.col(CLOSED_DATE).isNull(), "missing_date"
        )
        .when(days.isNull(), "unparsable_date")
        .when(days < 0, "negative")
        .when(days >= cutoff, "tail")
        .otherwise("kept")
    )
    joined = join_dimension(
        compute_once(requests, days=elapsed_days()), agencies, "agency"
    )
    return count_by(joined, ["agency", outcome.alias("outcome")]).withColumn(
        "cut_days", cutoff
    )


def sigma_clip_durations(
    requests: DataFrame, num_stddevs: float = 3.0, max_iter: int = 10
) -> DataFrame:
    """Compute per-agency duration statistics after iterative sigma clipping.

    An agency's retained durations always form an interval, so no iteration writes or shuffles
    durations. Each scans the same narrow table and updates one row of statistics per agency. An
    agency has converged, and is skipped, once its min and max are within the clipping bounds.
    """
    durations_df = durations(filter_not_null(requests, ["agency"]))
    salted = materialize(
        durations_df.select("agency", "days", F.hash(CREATED_DATE).alias("salt"))
    )
    days = F.col("days")
    agg_exprs = [
        F.count("*").alias("kept"),
        F.avg(days).alias("avg_days"),
        F.stddev_samp(days).alias("std_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    ]
    stats = materialize(
        salted.groupBy("agency").agg(
            *agg_exprs, F.count("*").alias("total"), F.lit(0).alias("rounds")
        )
    )

    def is_inlier(value: Column) -> Column:
        return F.abs(value - F.col("avg_days")) <= num_stddevs * F.col("std_days")

    min_days = F.col("min_days")
    max_days = F.col("max_days")
    has_converged = (min_days == max_days) | (is_inlier(min_days) & is_inlier(max_days))
    converged = []
    while len(converged) < max_iter and not stats.filter(~has_converged).isEmpty():
        converged.append(stats.filter(has_converged))
        stats = materialize(
            join_lookup(salted, stats.filter(~has_converged), "agency", "salt")
            .filter(days.between(min_days, max_days) & is_inlier(days))
            .groupBy("agency")
            .agg(
                *agg_exprs,
                F.max("total").alias("total"),
                F.lit(len(converged)).alias("rounds")
            )
        )
    release(salted)
    dropped = (F.col("total") - F.col("kept")).alias("dropped")
    return union_pages(*converged, stats).select(
        "agency", "rounds", "kept", dropped, "avg_days", "std_days", "max_days"
    )
