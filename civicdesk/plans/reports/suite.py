"""Build and publish all five reports from a single version of the store."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.dedup import union_pages
from civicdesk.plans.loads.refresh import csv_source, refresh
from civicdesk.plans.reports import closing, monthly, status
from civicdesk.schema import CLOSED_DATE, RESOLUTION_DATE
from civicdesk.session import run_in_parallel
from civicdesk.storage.scratch import materialize
from civicdesk.storage.store import Store
from civicdesk.storage.versions import Snapshot

MATRIX_TABLE = "monthly_per_capita"

# Each report's source column for each overview column; None if the report has no equivalent.
_OVERVIEW_COLUMNS = ("subject", "label", "requests", "measure", "spread")
_OVERVIEW_SOURCES = {
    "status_resolution_audit": (
        "agency_name",
        "status_closed",
        "count",
        status.PERCENT,
        None,
    ),
    "status_closed_date_audit": (
        "agency_name",
        "status_closed",
        "count",
        status.PERCENT,
        None,
    ),
    "open_backlog": ("agency_name", "status", "count", status.PERCENT, None),
    "time_to_close": (
        "agency_name",
        None,
        "count",
        "avg_days_to_close",
        "std_days_to_close",
    ),
    "monthly_per_capita_series": (
        "borough",
        "month",
        "requests",
        "requests_per_capita",
        None,
    ),
}
REPORTS = tuple(_OVERVIEW_SOURCES)


def build_status_reports(
    requests: DataFrame, agencies: DataFrame, totals: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the two audits and the backlog, keyed by report name, in one scan of the requests."""
    counts = materialize(
        status.status_counts(requests, (RESOLUTION_DATE, CLOSED_DATE), totals)
    )
    return {
        "status_resolution_audit": status.resolution_audit(counts, agencies),
        "status_closed_date_audit": status.closed_date_audit(counts, agencies),
        "open_backlog": status.open_backlog(counts, agencies),
    }


def publish_reports(store: Store) -> Snapshot:
    """Write each report as a table under ``<store>/reports``, and publish them together.

    Requests per capita are written both as a series and as a month-by-borough pivot table.
    """
    spark = store.snapshot.spark
    requests = store.requests
    agencies = store.agencies
    draft = Snapshot.latest(spark, f"{store.snapshot.root}/reports").draft()

    def write_status_reports() -> None:
        reports = build_status_reports(requests, agencies, store.agency_totals)
        run_in_parallel(
            spark, *[partial(draft.replace, *item) for item in reports.items()]
        )

    def write_time_to_close() -> None:
        draft.replace("time_to_close", closing.time_to_close(requests, agencies))

    def write_rates() -> None:
        counts = materialize(monthly.monthly_counts(requests))
        run_in_parallel(
            spark,
            lambda: draft.replace(
                "monthly_per_capita_series", monthly.rate_series(counts)
            ),
            lambda: draft.replace(MATRIX_TABLE, monthly.pivot_rates(counts)),
        )

    run_in_parallel(spark, write_status_reports, write_time_to_close, write_rates)
    draft.notes["store_version"] = store.snapshot.version
    return draft.publish()


def refresh_matrix_from_csv(store: Store, path: str, run_date: date) -> DataFrame:
    """Refresh from the CSV files at ``path``, publish all reports and return unpivoted rates."""
    refreshed = refresh(store, csv_source(store.snapshot.spark, path), run_date)
    return monthly.unpivot_rates(publish_reports(refreshed).read(MATRIX_TABLE))


def build_overview(snapshot: Snapshot) -> DataFrame:
    """Union all published reports into one DataFrame with a common schema."""

    def normalize_report(report_name: str) -> DataFrame:
        columns = [
            (F.col(source) if source else F.lit(None)).alias(target)
            for target, source in zip(
                _OVERVIEW_COLUMNS, _OVERVIEW_SOURCES[report_name], strict=True
            )
        ]
        return snapshot.read(report_name).select(
            F.lit(report_name).alias("report"), *columns
        )

    return union_pages(*map(normalize_report, REPORTS))
