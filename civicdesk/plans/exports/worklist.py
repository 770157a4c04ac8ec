"""Request-level detail for status audit failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import contradicts_status, fails_status_audit
from civicdesk.operators.joins import join_dimension
from civicdesk.schema import CLOSED_DATE, KEY, RESOLUTION_DATE


def find_audit_failures(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return one row per request that fails an audit, flagging dates that contradict its status."""
    return join_dimension(
        requests.filter(fails_status_audit()), agencies, "agency"
    ).select(
        KEY,
        "agency",
        "agency_name",
        "status",
        contradicts_status(RESOLUTION_DATE).alias("resolution_mismatch"),
        contradicts_status(CLOSED_DATE).alias("closed_date_mismatch"),
        F.col("resolution_description").isNotNull().alias("has_description"),
    )
