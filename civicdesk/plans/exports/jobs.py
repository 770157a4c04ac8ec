"""Jobs that export files for downstream consumers.

Rerunning with the same ``output`` replaces the entire export: the job writes new folders, then
publishes a manifest that references them. List them with ``python -m civicdesk tables <output>``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.defaults import PAGE_SIZE
from civicdesk.functions.numbers import format_double
from civicdesk.operators.dedup import union_pages
from civicdesk.plans.exports.pages import PAGED_SCHEMA, read_pages, write_pages
from civicdesk.plans.exports.worklist import find_audit_failures
from civicdesk.plans.reports.status import PERCENT, with_percent_as_text
from civicdesk.plans.reports.suite import build_status_reports
from civicdesk.schema import KEY
from civicdesk.session import run_in_parallel
from civicdesk.sources.csv_files import write_csv
from civicdesk.sources.tables import read_store
from civicdesk.storage.store import TOTAL
from civicdesk.storage.versions import publish_table, start_draft


def export_csv_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    page_size: int = PAGE_SIZE
) -> DataFrame:
    """Export the store as CSV pages in key order; read back each request's page and position."""
    store = read_store(spark, data_dir)
    draft = start_draft(spark, output, "csv_pages")
    write_fn = partial(write_pages, store.requests, store.agencies, page_size=page_size)
    folder = draft.replace_files("csv_pages", PAGED_SCHEMA, write_fn)
    draft.publish()
    return read_pages(spark, folder).select(
        KEY,
        "page_offset",
        "record_no",
        "agency_name",
        "incident_zip",
        "resolution_description",
    )


def export_audit_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the three status reports as CSV, with percentages as text, and return their union."""
    store = read_store(spark, data_dir)
    reports = build_status_reports(store.requests, store.agencies)
    draft = start_draft(spark, output, "audit_reports")

    def export_report(name: str) -> None:
        formatted = with_percent_as_text(reports[name])
        draft.replace_files(name, formatted.schema, partial(write_csv, formatted))

    def align_report_schema(name: str) -> DataFrame:
        return reports[name].select(
            F.lit(name).alias("report"),
            "agency_name",
            F.col("status" if name == "open_backlog" else "status_closed").alias(
                "label"
            ),
            "count",
            TOTAL,
            PERCENT,
            format_double(PERCENT).alias("percent_text"),
        )

    run_in_parallel(spark, *[partial(export_report, name) for name in reports])
    draft.publish()
    return union_pages(*map(align_report_schema, reports))


def correction_worklist(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export status audit failures, with one folder per agency and one for null agencies."""
    store = read_store(spark, data_dir)
    worklist = find_audit_failures(store.requests, store.agencies)
    return publish_table(
        worklist, "worklist", output, label=F.concat(F.lit("agency-"), "agency")
    )
