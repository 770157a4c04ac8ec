"""Jobs that track changes to requests across the daily pulls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.defaults import CATCH_UP_BREAK, MONTH_ENDS
from civicdesk.functions.dates import wall_clock
from civicdesk.operators.filters import filter_not_null
from civicdesk.plans.history import flows, states
from civicdesk.plans.history.versions import HISTORY, merge_pulls_into_history
from civicdesk.schema import KEY
from civicdesk.sources.tables import read_requests, read_table
from civicdesk.storage.scratch import resolve_output_folder
from civicdesk.storage.versions import Snapshot, start_draft


def request_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_step_until: datetime | None = CATCH_UP_BREAK,
) -> DataFrame:
    """Maintain an SCD Type 2 history table that retains the request versions loads overwrite.

    A new table is backfilled from the pulls before ``first_step_until``. The remaining pulls are
    then merged incrementally, as on every later run. Pass ``None`` to build it in one step.
    """
    pulls = read_table(spark, data_dir, "pulled_requests")
    snapshot = Snapshot.latest(spark, resolve_output_folder(spark, output, HISTORY))
    if first_step_until is not None and HISTORY not in snapshot.tables:
        backfill_pulls = pulls.filter(F.col("pulled_at") < wall_clock(first_step_until))
        snapshot = merge_pulls_into_history(snapshot, backfill_pulls)
    history = merge_pulls_into_history(snapshot, pulls).read(HISTORY)
    return history.select(
        KEY, "version_no", "valid_from", "valid_to", "seq", "agency", "status"
    )


def month_end_snapshots(
    spark: SparkSession, data_dir: str, *, moments: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Count requests by agency and status as of past month ends."""
    pulls = read_table(spark, data_dir, "pulled_requests")
    return states.count_statuses_as_of(read_requests(spark, data_dir), pulls, moments)


def agency_totals_per_pull(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute and write each agency's running request total per pull, plus its final total."""
    pulls = read_table(spark, data_dir, "pulled_requests")
    draft = start_draft(spark, output, "agency_balances")
    balances = states.agency_balances(read_requests(spark, data_dir), pulls)
    saved_balances = draft.replace("agency_balances", balances)
    draft.replace(
        "closing_agency_totals", states.get_final_agency_totals(saved_balances)
    )
    draft.publish()
    return filter_not_null(saved_balances, ["pulled_at"])


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per agency, including reopened requests."""
    return flows.count_status_transitions(
        read_table(spark, data_dir, "pulled_requests")
    )


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request handoffs between agencies, with their mean time to close."""
    return flows.count_agency_handoffs(read_table(spark, data_dir, "pulled_requests"))
