"""Audits of requests whose dates contradict their status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.requests import contradicts_status, fails_status_audit
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_null_safe
from civicdesk.operators.ordering import top_per_group
from civicdesk.schema import CLOSED_DATE, KEY, RESOLUTION_DATE

_AUDIT_DATE_COLUMNS = {"resolution": RESOLUTION_DATE, "closed_date": CLOSED_DATE}


def compute_audit_overlap(requests: DataFrame) -> DataFrame:
    """Count the requests that fail both audits, only one or neither, per agency and status."""
    fails_resolution = contradicts_status(RESOLUTION_DATE)
    fails_closed_date = contradicts_status(CLOSED_DATE)
    missing_description = (
        F.col(RESOLUTION_DATE).isNotNull() & F.col("resolution_description").isNull()
    )
    grouped = filter_not_null(requests, ["status"]).groupBy("agency", "status")
    return grouped.agg(
        F.count("*").alias("requests"),
        F.count_if(fails_resolution & fails_closed_date).alias("both_audits"),
        F.count_if(fails_resolution & ~fails_closed_date).alias("resolution_only"),
        F.count_if(~fails_resolution & fails_closed_date).alias("closed_date_only"),
        F.count_if(~fails_resolution & ~fails_closed_date).alias("consistent"),
        F.count_if(missing_description).alias("dated_without_description"),
    )


def rank_agencies_by_contradictions(requests: DataFrame) -> DataFrame:
    """Rank agencies by their share of the contradictions in each audit.

    A ``lift`` above 1 means more contradictions than expected for the agency's request volume.
    """
    agency_counts_df = requests.groupBy("agency").agg(
        F.count("*").alias("requests"),
        *[
            F.count_if(contradicts_status(column)).alias(name)
            for name, column in _AUDIT_DATE_COLUMNS.items()
        ],
    )
    audit_window = Window.partitionBy("audit")
    rank_window = audit_window.orderBy(F.desc("mismatches"), F.asc_nulls_last("agency"))
    total_mismatches = F.sum("mismatches").over(audit_window)
    share = F.try_divide("mismatches", total_mismatches)
    return (
        agency_counts_df.unpivot(
            ["agency", "requests"], list(_AUDIT_DATE_COLUMNS), "audit", "mismatches"
        )
        .select(
            "audit",
            "agency",
            "mismatches",
            share.alias("share"),
            (share / (F.col("requests") / F.sum("requests").over(audit_window))).alias(
                "lift"
            ),
            F.row_number().over(rank_window).alias("place"),
            F.try_divide(F.sum("mismatches").over(rank_window), total_mismatches).alias(
                "cumulative_share"
            ),
        )
        .filter(F.col("mismatches") > 0)
    )


def sample_contradictions(
    requests: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Draw a simple random sample of each agency's contradictory requests, with sampling weights.

    Rows are ranked by a seeded hash of the key, so the sample is independent of input order.
    """
    candidates_df = requests.filter(fails_status_audit()).select("agency", KEY)
    random_order = [F.xxhash64(F.lit(seed), KEY), KEY]
    sample_df = top_per_group(
        candidates_df, ["agency"], random_order, sample_size, "pick_no"
    )
    with_counts_df = join_null_safe(
        sample_df, count_by(candidates_df, ["agency"], "candidates"), ["agency"]
    )
    weight = F.col("candidates") / F.least("candidates", F.lit(sample_size))
    return with_counts_df.select(
        "agency", "pick_no", KEY, "candidates", weight.alias("weight")
    )
