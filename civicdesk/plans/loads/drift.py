"""Read-only drift checks between the store and the source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import join_matching_names
from civicdesk.functions.dates import wall_clock
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.merge import DELETED, INSERTED, UNCHANGED, UPDATED
from civicdesk.plans.loads.refresh import diff_source_and_store, classify_fetched_rows
from civicdesk.schema import CREATED_DATE, KEY, RESOLUTION_DATE, STORE_COLUMNS
from civicdesk.sources.fetch import (
    bootstrap_window,
    changed_since,
    read_high_water_marks,
)


def preview_refresh(
    source: DataFrame, requests: DataFrame, run_date: date
) -> DataFrame:
    """Return one row with the high-water marks and the next refresh's expected row counts."""
    high_water_marks = read_high_water_marks(requests)
    fetched = (changed_since(high_water_marks) or bootstrap_window(run_date)).apply(
        source
    )
    classified = classify_fetched_rows(fetched, requests)
    row_kinds = union_pages(
        fetched.select(
            F.when(F.col(KEY).isNull(), "keyless").otherwise("keyed").alias("kind")
        ),
        classified.select(F.col("action").alias("kind")),
        requests.select(F.lit("stored").alias("kind")),
    )

    def count_rows(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    return row_kinds.agg(
        wall_clock(high_water_marks[CREATED_DATE]).alias("created_mark"),
        wall_clock(high_water_marks[RESOLUTION_DATE]).alias("resolution_mark"),
        count_rows("keyless", "keyed").alias("fetched"),
        count_rows("keyless").alias("keyless"),
        (count_rows("keyed") - count_rows(INSERTED, UPDATED, UNCHANGED)).alias(
            "repeats"
        ),
        count_rows(INSERTED).alias("inserted"),
        count_rows(UPDATED).alias("changed"),
        count_rows(UNCHANGED).alias("unchanged"),
        count_rows("stored", INSERTED).alias("stored_after"),
    )


def reconcile(source: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row for each key that differs between the store and the source.

    ``below_marks`` flags differences that an incremental load would miss: late-arriving rows and
    updates that did not advance a date.
    """
    would_be_fetched = (
        changed_since(read_high_water_marks(requests)).condition().eqNullSafe(True)
    )
    action = F.col("action")
    difference = (
        F.when(action == INSERTED, "only_in_source")
        .when(action == DELETED, "only_in_store")
        .otherwise("changed")
    )
    changed_columns = join_matching_names(
        {
            name: F.expr(f"{name} IS DISTINCT FROM stored.{name}")
            for name in sorted(STORE_COLUMNS)
        }
    )
    return diff_source_and_store(source, requests).select(
        KEY,
        difference.alias("difference"),
        F.when(action == UPDATED, changed_columns).alias("changed_columns"),
        F.when(action != DELETED, ~would_be_fetched).alias("below_marks"),
    )
