"""Repair status and date inconsistencies that can be resolved from a request's other columns.

A non-closed request with both a closed date and a resolution date is marked as closed. A closed
request without a closed date has it backfilled from the resolution date, which records its last
action. Neither repair triggers the other, so each request gets at most one and the operation is
idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import (
    CLOSED,
    elapsed_days,
    fails_status_audit,
    is_closed,
    is_non_closed,
)
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_null_safe
from civicdesk.operators.projection import compute_once, explode_rows
from civicdesk.schema import CLOSED_DATE, KEY, RESOLUTION_DATE


def apply_repairs(requests: DataFrame) -> DataFrame:
    """Return all requests, with repairs applied where needed."""
    return requests.withColumns(
        {
            name: F.coalesce(expr, name)
            for name, expr in _build_repair_expressions().items()
        }
    )


def change_log(requests: DataFrame) -> DataFrame:
    """Return one row per repair: key, ``agency``, ``column``, ``old_value`` and ``new_value``."""
    changes = [
        {"column": F.lit(name), "old_value": F.col(name), "new_value": expr}
        for name, expr in _build_repair_expressions().items()
    ]
    resolved = filter_not_null(requests, [RESOLUTION_DATE, "status"])
    return filter_not_null(
        resolved.select(KEY, "agency", explode_rows(*changes)), ["new_value"]
    )


def summarise_repairs(repaired_requests: DataFrame, repair_log: DataFrame) -> DataFrame:
    """Summarise repair counts and the post-repair backlog and time to close per agency code."""
    days = F.col("days")
    repaired_column = F.col("column")
    by_agency = compute_once(repaired_requests, days=elapsed_days()).groupBy("agency")
    metrics = by_agency.agg(
        F.count("*").alias("requests"),
        F.count_if(is_non_closed()).alias("non_closed"),
        F.count_if(fails_status_audit()).alias("still_contradictory"),
        F.avg(F.when(days >= 0, days)).alias("avg_days_to_close"),
    )
    repair_counts = repair_log.groupBy("agency").agg(
        F.count_if(repaired_column == "status").alias("statuses_repaired"),
        F.count_if(repaired_column == CLOSED_DATE).alias("dates_filled"),
    )
    count_columns = repair_counts.columns[1:]
    joined = join_null_safe(metrics, repair_counts, ["agency"], "left").fillna(
        0, count_columns
    )
    return joined.select("agency", "requests", *count_columns, *metrics.columns[2:])


def _build_repair_expressions() -> dict[str, Column]:
    """Map each repairable column to an expression for its new value (null if unchanged)."""
    has_both_dates = F.col(CLOSED_DATE).isNotNull() & F.col(RESOLUTION_DATE).isNotNull()
    return {
        "status": F.when(is_non_closed() & has_both_dates, CLOSED),
        CLOSED_DATE: F.when(
            is_closed() & F.col(CLOSED_DATE).isNull(), F.col(RESOLUTION_DATE)
        ),
    }
