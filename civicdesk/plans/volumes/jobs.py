"""Jobs for request volume analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicdesk.defaults import SNAPSHOT_AT
from civicdesk.plans.volumes import breakdowns, changes, significance
from civicdesk.sources.tables import read_requests, read_table
from civicdesk.storage.versions import publish_table


def board_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank community boards by monthly requests per capita, to identify outlier districts."""
    populations = read_table(spark, data_dir, "board_populations")
    return breakdowns.rank_board_rates(read_requests(spark, data_dir), populations)


def top_complaints(
    spark: SparkSession, data_dir: str, *, per_group: int = 5
) -> DataFrame:
    """Return the most frequent complaint types per month and borough."""
    return breakdowns.get_top_complaints(read_requests(spark, data_dir), per_group)


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by channel and hour of the week, to support staffing decisions."""
    return breakdowns.count_by_hour_of_week(read_requests(spark, data_dir))


def request_cube(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the dashboard summary by month, borough and agency, with all subtotals."""
    return publish_table(
        breakdowns.cube(read_requests(spark, data_dir)), "request_cube", output
    )


def month_chi_square(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Test whether any of the last twelve full months had significantly more or fewer requests."""
    return significance.chi_square_by_month(
        read_requests(spark, data_dir), as_of.date()
    )


def borough_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a borough's requests per capita differ significantly from the others'."""
    return significance.chi_square_by_borough(read_requests(spark, data_dir))


def monthly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes in each borough's monthly requests."""
    return changes.compute_monthly_changes(read_requests(spark, data_dir))


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a complaint type spikes above its rolling baseline, e.g. after a storm."""
    return changes.detect_spikes(read_requests(spark, data_dir))
