"""Jobs that analyse requests by lot, address and grid cell."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from civicdesk.plans.places import baskets, grid, lots, problems, sketches
from civicdesk.sources.tables import read_requests
from civicdesk.storage.versions import publish_table


def repeat_complaint_episodes(
    spark: SparkSession, data_dir: str, *, gap_hours: int = 72
) -> DataFrame:
    """Sessionize repeat complaints by lot and type into episodes to identify chronic problems."""
    return problems.find_repeat_episodes(
        read_requests(spark, data_dir), timedelta(hours=gap_hours)
    )


def recurrence_after_close(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Measure how often a complaint recurs within ``days`` days of a request being closed."""
    return problems.compute_recurrence(read_requests(spark, data_dir), timedelta(days))


def duplicate_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests filed while another for the same problem was open, with the original's key."""
    return problems.find_duplicate_requests(read_requests(spark, data_dir))


def complaint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint types that co-occur by lot and month, to help plan joint visits."""
    return baskets.find_frequent_type_pairs(read_requests(spark, data_dir))


def fill_unspecified_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing boroughs from other requests with the same lot or ZIP code."""
    return lots.impute_boroughs(read_requests(spark, data_dir))


def link_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the lots and address variants that belong to the same site."""
    return lots.resolve_sites(read_requests(spark, data_dir))


def hotspot_regions(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 500
) -> DataFrame:
    """Find contiguous regions of high request density, ignoring borough and district boundaries."""
    return grid.find_dense_regions(read_requests(spark, data_dir), cells_per_degree)


def approx_distinct_lots(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish monthly HyperLogLog sketches and use them to estimate distinct lots per borough."""
    monthly_df = sketches.monthly_lot_sketches(read_requests(spark, data_dir))
    return sketches.estimate_lots_per_period(
        publish_table(monthly_df, "monthly_lot_sketches", output)
    )


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find the addresses that generate an outsized share of all requests."""
    return sketches.find_frequent_addresses(read_requests(spark, data_dir), one_in)
