"""Jobs that produce the standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicdesk.defaults import RUN_DATE, TAIL_PERCENTILE
from civicdesk.plans.loads.refresh import refresh, table_source
from civicdesk.plans.reports import closing, monthly, status, suite
from civicdesk.schema import CLOSED_DATE, RESOLUTION_DATE
from civicdesk.sources.tables import open_store, read_requests, read_store, read_table
from civicdesk.storage.scratch import materialize
from civicdesk.storage.versions import publish_table

WORKLOAD_BY_BOROUGH = """
SELECT w.agency, a.agency_name, w.borough, w.requests, w.non_closed,
       w.requests / t.total_count_by_agency * 100 AS percent_of_agency
FROM (
    SELECT agency, borough, count(*) AS requests, count_if(status <> 'Closed') AS non_closed
    FROM requests
    GROUP BY agency, borough
) w
LEFT JOIN agencies a ON a.agency = w.agency
LEFT JOIN agency_totals t ON t.agency <=> w.agency
"""


def refresh_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
    afresh: bool = False,
) -> DataFrame:
    """Refresh the store from the source, then run all five reports on the published version.

    ``afresh`` discards the store's contents and runs an initial load. The reports are written under
    ``<store>/reports``, each with its own schema, and returned as one combined DataFrame.
    """
    current_store = open_store(spark, data_dir, store)
    source = table_source(read_table(spark, data_dir, "source_requests"))
    refreshed = refresh(
        current_store.emptied() if afresh else current_store, source, run_date
    )
    return suite.build_overview(suite.publish_reports(refreshed))


def status_resolution_audit(
    spark: SparkSession, data_dir: str, *, percent_as_text: bool = False
) -> DataFrame:
    """Count each agency's requests whose status contradicts the presence of a resolution date."""
    store = read_store(spark, data_dir)
    counts = status.status_counts(store.requests, (RESOLUTION_DATE,))
    return _format_report(
        status.resolution_audit(counts, store.agencies), percent_as_text
    )


def status_closed_date_audit(
    spark: SparkSession, data_dir: str, *, percent_as_text: bool = False
) -> DataFrame:
    """Count each agency's requests whose status contradicts the presence of a closed date."""
    store = read_store(spark, data_dir)
    counts = status.status_counts(store.requests, (CLOSED_DATE,))
    return _format_report(
        status.closed_date_audit(counts, store.agencies), percent_as_text
    )


def open_backlog(
    spark: SparkSession, data_dir: str, *, percent_as_text: bool = False
) -> DataFrame:
    """Count non-closed requests per agency and status, as a share of all the agency's requests."""
    store = read_store(spark, data_dir)
    counts = status.status_counts(store.requests)
    return _format_report(status.open_backlog(counts, store.agencies), percent_as_text)


def time_to_close(
    spark: SparkSession, data_dir: str, *, tail: float = TAIL_PERCENTILE
) -> DataFrame:
    """Compute each agency's mean and standard deviation of days to close, excluding outliers."""
    store = read_store(spark, data_dir)
    return closing.time_to_close(store.requests, store.agencies, tail)


def monthly_per_capita(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return monthly requests per capita for the five boroughs, and write the full pivot table."""
    counts = materialize(monthly.monthly_counts(read_requests(spark, data_dir)))
    publish_table(monthly.pivot_rates(counts), "monthly_per_capita", output)
    return monthly.pivot_listed_borough_rates(counts)


def monthly_per_capita_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of monthly requests per capita for a stacked bar chart."""
    return monthly.rate_series(
        materialize(monthly.monthly_counts(read_requests(spark, data_dir)))
    )


def query_store_with_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    query: str = WORKLOAD_BY_BOROUGH,
) -> DataFrame:
    """Run ad hoc SQL against the published ``requests``, ``agencies`` and ``agency_totals``.

    If the store has no published version, one is first created from the tables in ``data_dir``.
    The default query breaks down each agency's workload by borough.
    """
    current_store = open_store(spark, data_dir, store)
    if current_store.snapshot.version == 0:
        load = current_store.start_load()
        load.refresh_agency_totals()
        current_store = load.publish()
    return current_store.sql(query)


def _format_report(report: DataFrame, percent_as_text: bool) -> DataFrame:
    return status.with_percent_as_text(report) if percent_as_text else report
