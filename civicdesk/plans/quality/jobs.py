"""Data quality jobs for source data and stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.functions.columns import label_when
from civicdesk.plans.quality import audits, profiles, repairs, source_rows
from civicdesk.schema import KEY, TEXT_COLUMNS
from civicdesk.session import run_in_parallel
from civicdesk.sources.tables import read_requests, read_store, read_table
from civicdesk.storage.versions import start_draft


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost when deduplication keeps only the first row for each key."""
    return source_rows.find_key_conflicts(
        read_table(spark, data_dir, "source_requests")
    )


def validate_source_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split source rows into ``clean`` and ``quarantine`` tables and return the quarantined rows."""
    source_df = read_table(spark, data_dir, "source_requests")
    validated_df = source_rows.with_failed_rules(
        source_df, read_store(spark, data_dir).agencies
    )
    draft = start_draft(spark, output, "validation")
    draft.split(
        "checked_rows",
        validated_df,
        label_when(F.col("failed_rules") == "", "clean", "quarantine"),
        {"clean": source_df.schema, "quarantine": validated_df.schema},
    )
    return draft.publish().read("quarantine").select("seq", KEY, "failed_rules")


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source text column: null count, cardinality, maximum length and top value."""
    return profiles.profile_columns(
        read_table(spark, data_dir, "source_requests"), TEXT_COLUMNS
    )


def lookup_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies to find columns that can move losslessly to a lookup table."""
    return profiles.check_dependencies(read_table(spark, data_dir, "source_requests"))


def audit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether the two status audits flag the same requests, and under which statuses."""
    return audits.compute_audit_overlap(read_requests(spark, data_dir))


def mismatch_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether any agencies have more contradictions than expected for their request volume."""
    return audits.rank_agencies_by_contradictions(read_requests(spark, data_dir))


def audit_review_sample(
    spark: SparkSession, data_dir: str, *, per_agency: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of each agency's contradictory requests for manual review."""
    return audits.sample_contradictions(
        read_requests(spark, data_dir), per_agency, seed
    )


def repair_contradictions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a repaired copy of the store and a change log, and summarise the repairs by agency."""
    requests = read_requests(spark, data_dir)
    draft = start_draft(spark, output, "repairs")
    repaired_df, change_log_df = run_in_parallel(
        spark,
        lambda: draft.replace("repaired_requests", repairs.apply_repairs(requests)),
        lambda: draft.replace("change_log", repairs.change_log(requests)),
    )
    draft.publish()
    return repairs.summarise_repairs(repaired_df, change_log_df)
