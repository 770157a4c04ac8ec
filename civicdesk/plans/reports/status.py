"""Status reports per agency: two audits and the open backlog.

All three are derived from one small table of counts, so the requests are scanned once and agency
names are joined to a few hundred aggregated rows instead of to every request.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.columns import ColumnOrName, label_when
from civicdesk.functions.numbers import format_double
from civicdesk.functions.requests import CLOSED, is_closed
from civicdesk.operators.aggregates import count_by, count_share_by
from civicdesk.operators.filters import exclude_value, filter_status_mismatches
from civicdesk.operators.joins import join_dimension, join_group_totals
from civicdesk.schema import CLOSED_DATE, RESOLUTION_DATE
from civicdesk.storage.store import TOTAL

PERCENT = "percent_of_total_count"


def status_counts(
    requests: DataFrame,
    date_columns: tuple[str, ...] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Count requests by agency, status and whether each of ``date_columns`` is non-null.

    Each row also gets its agency's total, from ``totals`` if given or else summed from the counts.
    Each date column is replaced by a flag of the same name: true if present, otherwise null.
    """
    presence_flags = [
        F.when(F.col(name).isNotNull(), True).alias(name) for name in date_columns
    ]
    counts = count_by(requests, ["agency", "status", *presence_flags], "count")
    if totals is not None:
        return join_group_totals(counts, totals, "agency", TOTAL)
    agency_total = F.sum("count").over(Window.partitionBy("agency"))
    return counts.withColumn(TOTAL, agency_total.cast("double"))


def resolution_audit(counts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count closed requests without a resolution date and non-closed requests with one."""
    date_label = label_when(is_closed(), "Unresolved", "Resolved").alias("resolved")
    return _build_audit_report(counts, agencies, RESOLUTION_DATE, date_label)


def closed_date_audit(counts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count closed requests without a closed date and non-closed requests with one."""
    date_label = label_when(is_closed(), "No Closed Date", "Closed Date Present")
    return _build_audit_report(
        counts, agencies, CLOSED_DATE, date_label.alias("closed_date_present")
    )


def open_backlog(counts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count non-closed requests per agency and status, with their share of the agency's total."""
    return aggregate_shares_by_name(
        exclude_value(counts, "status", CLOSED), agencies, "status"
    )


def aggregate_shares_by_name(
    counts: DataFrame, agencies: DataFrame, *labels: ColumnOrName
) -> DataFrame:
    """Aggregate counts and shares by agency name and ``labels``, merging same-name agency codes."""
    named_counts = join_dimension(counts, agencies, "agency")
    return count_share_by(
        named_counts, ["agency_name", *labels], "agency", TOTAL, PERCENT
    )


def with_percent_as_text(report: DataFrame) -> DataFrame:
    """Format a status report's percentage column as a string for display."""
    return report.withColumn(PERCENT, format_double(PERCENT))


def _build_audit_report(
    counts: DataFrame, agencies: DataFrame, date_column: str, date_label: ColumnOrName
) -> DataFrame:
    status_label = label_when(is_closed(), "Closed", "Not Closed").alias(
        "status_closed"
    )
    return aggregate_shares_by_name(
        filter_status_mismatches(counts, date_column),
        agencies,
        status_label,
        date_label,
    )
