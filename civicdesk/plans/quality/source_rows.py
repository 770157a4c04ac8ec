"""Row-level validation and duplicate key checks for the source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import join_matching_names
from civicdesk.functions.dates import parse_timestamp
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_dimension, salted_join
from civicdesk.operators.projection import compute_once
from civicdesk.schema import (
    CLOSED_DATE,
    CREATED_DATE,
    KEY,
    RESOLUTION_DATE,
    SOURCE_COLUMNS,
)
from civicdesk.storage.scratch import materialize


def find_duplicate_keys(source: DataFrame) -> DataFrame:
    """Return the keys that occur more than once in the source, with the ``first_seq`` of each.

    Only two columns are scanned, and the result is materialized. It is usually small enough to
    broadcast, which avoids shuffling the wide source rows in later joins.
    """
    by_key = filter_not_null(source, [KEY]).groupBy(KEY)
    key_counts = by_key.agg(
        F.count("*").alias("copies"), F.min("seq").alias("first_seq")
    )
    return materialize(key_counts.filter(F.col("copies") > 1).drop("copies"))


def find_key_conflicts(source: DataFrame) -> DataFrame:
    """Report each duplicate key's differing columns and whether a load would keep a stale row."""
    duplicates = salted_join(
        source, find_duplicate_keys(source).select(KEY), [KEY], "seq"
    )
    variants = duplicates.groupBy(*SOURCE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    # Wrap values in a struct so that min and max don't ignore nulls.
    differing_columns = join_matching_names(
        {
            name: F.expr(f"min(struct({name})) <> max(struct({name}))")
            for name in sorted(SOURCE_COLUMNS)
        }
    )
    resolved_at = F.struct(parse_timestamp(RESOLUTION_DATE))
    return variants.groupBy(KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        differing_columns.alias("differing_columns"),
        (F.min_by(resolved_at, "first") < F.max(resolved_at)).alias("first_is_stale"),
    )


def with_failed_rules(source: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list of the rules each row fails (empty if valid)."""
    with_first_seq = salted_join(
        source, find_duplicate_keys(source), [KEY], "seq", "left"
    )
    enriched = join_dimension(
        with_first_seq, agencies.select("agency", F.lit(True).alias("listed")), "agency"
    )
    parsed = compute_once(
        enriched,
        created_at=parse_timestamp(CREATED_DATE),
        closed_at=parse_timestamp(CLOSED_DATE),
        resolved_at=parse_timestamp(RESOLUTION_DATE),
    )

    def is_unparsable(raw_column: str, parsed_column: str) -> Column:
        return F.col(raw_column).isNotNull() & F.col(parsed_column).isNull()

    rules = {
        "missing_key": F.col(KEY).isNull(),
        "repeated_key": F.col("seq") > F.col("first_seq"),
        "bad_created_date": F.col("created_at").isNull(),
        "bad_closed_date": is_unparsable(CLOSED_DATE, "closed_at"),
        "bad_resolution_date": is_unparsable(RESOLUTION_DATE, "resolved_at"),
        "closed_before_created": F.col("closed_at") < F.col("created_at"),
        "unknown_agency": F.col("listed").isNull(),
    }
    return parsed.select(
        *source.columns, join_matching_names(rules).alias("failed_rules")
    )
