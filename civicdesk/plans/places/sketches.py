"""Sketches of lots and addresses whose size is bounded regardless of cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import has_borough
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.skew import HotKeys
from civicdesk.plans.facts import with_month

# 2**14 HyperLogLog registers give a standard error below 1% and use at most 16 kB.
_SKETCH_LG_K = 14


def monthly_lot_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and a mergeable distinct-lot ``sketch`` per borough and month."""
    valid_df = with_month(filter_not_null(requests, ["bbl"]).filter(has_borough()))
    return valid_df.groupBy("borough", "month").agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg(F.xxhash64("bbl"), _SKETCH_LG_K).alias("sketch"),
    )


def estimate_lots_per_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up sketches into request counts and distinct-lot estimates by month, year and 'all'."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    grouped = sketches_df.withColumn("period", F.explode(periods)).groupBy(
        "borough", "period"
    )
    return grouped.agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lots"),
    )


def find_frequent_addresses(requests: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find addresses that account for at least ``1 / one_in`` of the requests with an address.

    A first pass with a fixed number of counters prunes nearly all addresses, so only the few
    heavy-hitter candidates are counted and shuffled. Their counts are exact.
    """
    address_cols = ["borough", "incident_address"]
    with_address_df = filter_not_null(requests, ["incident_address"])
    hot_keys = HotKeys.measure(with_address_df, address_cols, shares=one_in + 1)
    counts_df = count_by(
        with_address_df.filter(hot_keys.is_hot), address_cols, "estimated_requests"
    )
    frequent_df = counts_df.filter(
        F.col("estimated_requests") * one_in >= hot_keys.rows
    )
    return frequent_df.withColumn("total_requests", F.lit(hot_keys.rows).cast("bigint"))
