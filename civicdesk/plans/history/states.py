"""Point-in-time views of the store, reconstructed from its initial state and the pulls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import wall_clock
from civicdesk.functions.requests import recency
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.projection import explode_rows
from civicdesk.schema import CLOSED_DATE, KEY
from civicdesk.sources.pulls import sightings
from civicdesk.storage.store import TOTAL


def count_statuses_as_of(
    requests: DataFrame, pulls: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Count requests per agency and status as of each of the ``timestamps``.

    One aggregation per key selects its state at every timestamp, so the tables are shuffled only
    once. Stored rows have a null ``pulled_at`` and are ordered before all pulled rows.
    """
    versions = filter_not_null(pulls, [KEY]).unionByName(
        requests, allowMissingColumns=True
    )
    state = F.struct(
        "agency", "status", F.col(CLOSED_DATE).isNotNull().alias("has_closed_date")
    )

    def get_state_at(as_of: datetime) -> Column:
        is_visible = F.col("pulled_at").isNull() | (
            F.col("pulled_at") <= wall_clock(as_of)
        )
        latest = F.max_by(state, F.when(is_visible, recency()))
        return F.struct(wall_clock(as_of).alias("as_of"), latest.alias("state"))

    key_states = versions.groupBy(KEY).agg(
        F.array(*map(get_state_at, timestamps)).alias("states")
    )
    existing = filter_not_null(key_states.select(F.inline("states")), ["state"])
    return existing.groupBy("as_of", "state.agency", "state.status").agg(
        F.count("*").alias("requests"),
        F.count_if("state.has_closed_date").alias("with_closed_date"),
    )


def agency_balances(requests: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count requests ``gained`` and ``lost`` per pull and agency, with a running ``total_after``.

    Rows with a null ``pulled_at`` hold the initial totals from the stored requests.
    """
    states = (
        sightings(pulls)
        .select(KEY, "pulled_at", "agency")
        .unionByName(requests.select(KEY, "agency"), allowMissingColumns=True)
    )
    pull_order = F.asc_nulls_first("pulled_at")
    owner = F.struct("agency")
    lagged = states.withColumn(
        "before", F.lag(owner).over(Window.partitionBy(KEY).orderBy(pull_order))
    )
    change_events = lagged.filter(~F.col("before").eqNullSafe(owner)).select(
        "pulled_at",
        explode_rows(
            {"owner": owner, "is_gain": F.lit(True)},
            {"owner": F.col("before"), "is_gain": F.lit(False)},
        ),
    )
    deltas = (
        filter_not_null(change_events, ["owner"])
        .groupBy("pulled_at", "owner.agency")
        .agg(
            F.count_if("is_gain").alias("gained"),
            F.count_if(~F.col("is_gain")).alias("lost"),
        )
    )
    window = Window.partitionBy("agency").orderBy(pull_order)
    return deltas.withColumn(
        "total_after", F.sum(F.col("gained") - F.col("lost")).over(window)
    )


def get_final_agency_totals(balances: DataFrame) -> DataFrame:
    """Return the totals after the last pull for agencies with at least one request."""
    total = F.sum(F.col("gained") - F.col("lost")).cast("double")
    return balances.groupBy("agency").agg(total.alias(TOTAL)).filter(F.col(TOTAL) > 0)
