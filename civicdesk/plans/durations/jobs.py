"""Time-to-close jobs: percentiles, outliers, survival analysis and borough disparities."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicdesk.defaults import SNAPSHOT_AT, TAIL_PERCENTILE
from civicdesk.plans.durations import fairness, outliers, spread, survival
from civicdesk.sources.tables import read_requests, read_store


def time_to_close_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's exact median and central 95 percent interval of days to close."""
    store = read_store(spark, data_dir)
    return spread.compute_exact_bounds(store.requests, store.agencies)


def approx_time_to_close_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 days to close per agency and complaint type in one pass."""
    return spread.estimate_percentiles(read_requests(spark, data_dir))


def time_to_close_exclusions(
    spark: SparkSession, data_dir: str, *, tail: float = TAIL_PERCENTILE
) -> DataFrame:
    """Count the time-to-close report's exclusions by reason, and include its cutoff."""
    store = read_store(spark, data_dir)
    return outliers.count_exclusions(store.requests, store.agencies, tail)


def clipped_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-agency bounds for days to close using iterative sigma clipping."""
    return outliers.sigma_clip_durations(read_requests(spark, data_dir))


def closure_survival(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Estimate each agency's survival curve, treating open requests as right-censored."""
    return survival.kaplan_meier(read_requests(spark, data_dir), as_of)


def borough_service_gap(
    spark: SparkSession, data_dir: str, *, tail: float = TAIL_PERCENTILE
) -> DataFrame:
    """Compare each agency's time to close across boroughs, adjusting for complaint mix."""
    store = read_store(spark, data_dir)
    return fairness.service_gaps(store.requests, store.agencies, tail)
