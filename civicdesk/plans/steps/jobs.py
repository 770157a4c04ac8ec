"""Jobs that each apply a single operation to full tables and are named after that operation.

They expose the intermediate results of loads and reports, which helps debug unexpected values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.defaults import PAGE_SIZE, RUN_DATE, TAIL_PERCENTILE
from civicdesk.functions import columns, dates, numbers
from civicdesk.functions.requests import CLOSED, elapsed_days, is_closed, is_non_closed
from civicdesk.operators import (
    aggregates,
    dedup,
    filters,
    joins,
    merge,
    ordering,
    percentiles,
    projection,
)
from civicdesk.plans.facts import durations, with_created_at
from civicdesk.plans.loads.refresh import deduplicate_requests, build_next_fetch_filter
from civicdesk.plans.reports import monthly, status
from civicdesk.schema import (
    CLOSED_DATE,
    CREATED_DATE,
    DUE_DATE,
    KEY,
    RESOLUTION_DATE,
    SOURCE_SCHEMA,
    STORE_COLUMNS,
)
from civicdesk.sources import fetch, tables
from civicdesk.sources.tables import open_store, read_requests, read_store
from civicdesk.storage.scratch import materialize
from civicdesk.storage.store import AGENCIES, REQUESTS, STAGING, TOTAL


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored requests with their declared schema."""
    return read_requests(spark, data_dir)


def ensure_table(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Create any missing store tables as empty tables, and return each table's row count."""
    load = open_store(spark, data_dir, store).start_load()
    load.draft.ensure_table(STAGING, SOURCE_SCHEMA)
    published = load.publish()
    store_tables = {
        REQUESTS: published.requests,
        AGENCIES: published.agencies,
        STAGING: published.snapshot.read(STAGING),
    }
    row_counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("table_rows"))
        for name, df in store_tables.items()
    ]
    return dedup.union_pages(*row_counts)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's maximum created date and maximum resolution date."""
    watermarks = fetch.high_water_marks(read_requests(spark, data_dir))
    return watermarks.toDF("created_mark", "resolution_mark")


def trailing_bounds(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the initial load window and counts of source rows created before, in and after it."""
    start, end = map(dates.wall_clock, dates.trailing_bounds(run_date))
    created_at = F.col("created_at")
    return with_created_at(_read_source(spark, data_dir)).agg(
        start.alias("window_start"),
        end.alias("window_end"),
        F.count_if(created_at < start).alias("rows_before"),
        F.count_if(created_at.between(start, end)).alias("rows_inside"),
        F.count_if(created_at > end).alias("rows_after"),
    )


def bootstrap_window(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source rows that an initial load fetches."""
    return fetch.bootstrap_window(run_date).apply(_read_source(spark, data_dir))


def changed_since(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source rows created or resolved at or after the store's high-water marks.

    Falls back to the initial load's trailing window if the store has no high-water marks.
    """
    return build_next_fetch_filter(read_requests(spark, data_dir), run_date).apply(
        _read_source(spark, data_dir)
    )


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the pulled rows to the 41-column source schema, selecting by name and casting."""
    return projection.conform(
        tables.read_table(spark, data_dir, "pulled_requests"), SOURCE_SCHEMA
    )


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the source rows and pulled rows by column name, keeping duplicates."""
    pulled = tables.read_table(spark, data_dir, "pulled_requests").drop("pulled_at")
    return dedup.union_pages(_read_source(spark, data_dir), pulled)


def count_loaded(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the rows an initial load fetches, including duplicates, and those with a null key."""
    return aggregates.count_loaded(
        bootstrap_window(spark, data_dir, run_date=run_date), KEY
    )


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source, keeping the first row received for each key."""
    return deduplicate_requests(_read_source(spark, data_dir))


def write_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Stage an initial load's rows and read them back, without merging or publishing them."""
    fetched = bootstrap_window(spark, data_dir, run_date=run_date)
    load = open_store(spark, data_dir, store).start_load()
    return load.write_staging(fetched, deduplicate_requests(fetched))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 40 store columns from the source."""
    return projection.project(_read_source(spark, data_dir), STORE_COLUMNS)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored requests after upserting the deduplicated source rows."""
    return merge.upsert(
        read_requests(spark, data_dir), dedup_first(spark, data_dir), [KEY]
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of agency code and name in the source."""
    return dedup.distinct_rows(_read_source(spark, data_dir), ["agency", "agency_name"])


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the agency dimension after upserting the source's agency names."""
    agencies = read_store(spark, data_dir).agencies
    staged = dedup_first(spark, data_dir)
    return merge.upsert_dimension(agencies, staged, "agency", ["agency_name"], ["seq"])


def state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose status contradicts the presence of a resolution date."""
    return filters.filter_status_mismatches(
        read_requests(spark, data_dir), RESOLUTION_DATE
    )


def exclude_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose status is neither null nor 'Closed'."""
    return filters.exclude_value(read_requests(spark, data_dir), "status", CLOSED)


def label_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit labels for each request's status and dates."""
    unresolved = F.col(RESOLUTION_DATE).isNull()
    no_closed_date = F.col(CLOSED_DATE).isNull()
    labels = {
        "status_closed": columns.label_when(is_closed(), "Closed", "Not Closed"),
        "resolved": columns.label_when(unresolved, "Unresolved", "Resolved"),
        "closed_date_present": columns.label_when(
            no_closed_date, "No Closed Date", "Closed Date Present"
        ),
    }
    return read_requests(spark, data_dir).withColumns(labels).select(KEY, *labels)


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the agency name for each request."""
    store = read_store(spark, data_dir)
    return joins.join_dimension(
        store.requests.select("agency", KEY), store.agencies, "agency"
    )


def join_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join agency totals to the counts per agency and status."""
    totals = read_store(spark, data_dir).agency_totals
    return joins.join_group_totals(count_by(spark, data_dir), totals, "agency", TOTAL)


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per agency and status."""
    return aggregates.count_by(read_requests(spark, data_dir), ["agency", "status"])


def count_share_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and shares per agency name and status, including 'Closed'."""
    store = read_store(spark, data_dir)
    return status.aggregate_shares_by_name(
        status.status_counts(store.requests), store.agencies, "status"
    )


def percent_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each agency's requests that are not closed."""
    percent = numbers.percent_of(F.count_if(is_non_closed()), F.count("*"))
    return (
        read_requests(spark, data_dir)
        .groupBy("agency")
        .agg(percent.alias("percent_non_closed"))
    )


def real_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each agency's non-closed percentage as a string, using the export format."""
    percent_text = numbers.format_double("percent_non_closed")
    return percent_of(spark, data_dir).withColumn("percent_text", percent_text)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with non-null created and closed dates, even if unparsable."""
    return filters.filter_not_null(
        read_requests(spark, data_dir), [CREATED_DATE, CLOSED_DATE]
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's four date columns as timestamps."""
    date_columns = {
        "created_at": CREATED_DATE,
        "closed_at": CLOSED_DATE,
        "due_at": DUE_DATE,
        "resolved_at": RESOLUTION_DATE,
    }
    parsed = [
        dates.parse_timestamp(source).alias(target)
        for target, source in date_columns.items()
    ]
    return read_requests(spark, data_dir).select(KEY, *parsed)


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's days from creation to closing, which may be negative."""
    requests = read_requests(spark, data_dir)
    return projection.compute_once(requests, days=elapsed_days()).select(KEY, "days")


def round_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each request's days to close to two decimal places, matching the reports."""
    return days_between(spark, data_dir).withColumn(
        "days", numbers.round_scaled("days")
    )


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to close for each request, keeping only non-negative values."""
    return filters.filter_non_negative(days_between(spark, data_dir), "days")


def exact_percentile(
    spark: SparkSession, data_dir: str, *, fraction: float = TAIL_PERCENTILE
) -> DataFrame:
    """Compute an exact percentile of days to close, and count the durations below it."""
    valid_durations = filter_non_negative(spark, data_dir)
    cutoff = F.lit(
        percentiles.exact_percentile(valid_durations, "days", fraction)
    ).cast("double")
    return valid_durations.agg(
        cutoff.alias("percentile_days"),
        F.count("*").alias("durations"),
        F.count_if(F.col("days") < cutoff).alias("below"),
    )


def trim_upper_percentile(
    spark: SparkSession, data_dir: str, *, fraction: float = TAIL_PERCENTILE
) -> DataFrame:
    """Return the days to close that are strictly below the given global percentile."""
    return filters.trim_upper_percentile(
        filter_non_negative(spark, data_dir), "days", fraction
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the untrimmed mean, standard deviation and count of days to close per agency code."""
    return aggregates.group_stats(
        durations(read_requests(spark, data_dir)), ["agency"], "days"
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's creation month."""
    month = dates.month_label(dates.parse_timestamp(CREATED_DATE))
    return read_requests(spark, data_dir).select(KEY, month.alias("month"))


def per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per capita for each month and borough with at least one request."""
    return monthly.with_rate(monthly.monthly_counts(read_requests(spark, data_dir)))


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the raw counts to one row per observed month and one column per borough."""
    counts = materialize(monthly.monthly_counts(read_requests(spark, data_dir)))
    boroughs = aggregates.pivot_values(counts, "borough")
    return aggregates.pivot_counts(counts, "month", "borough", "requests", boroughs)


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly request counts sorted by month and borough."""
    counts = monthly.monthly_counts(read_requests(spark, data_dir))
    return ordering.sort_by_keys(counts, ["month", "borough"])


def page(
    spark: SparkSession, data_dir: str, *, offset: int = 0, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the requests in key order, using ``offset`` and ``limit``."""
    return ordering.page(read_requests(spark, data_dir), KEY, offset, limit)


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "source_requests")
