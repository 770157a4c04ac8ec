"""Jobs that build and maintain lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.operators.aggregates import count_by
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.merge import upsert_dimension
from civicdesk.plans.loads.refresh import deduplicate_requests, find_new_requests
from civicdesk.plans.lookups.agencies import get_name_changes, with_change_type
from civicdesk.plans.lookups.normalise import COMPLAINT, LOCATION, normalise
from civicdesk.schema import AGENCY_SCHEMA
from civicdesk.sources.tables import read_requests, read_store, read_table
from civicdesk.storage.store import AGENCIES, AGENCY_TOTALS, agency_totals
from civicdesk.storage.versions import publish_table, start_draft


def upsert_agencies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert agency codes and names from the source into the agency lookup.

    Starts from the lookup published under ``output``, falling back to the one in ``data_dir``.
    """
    draft = start_draft(spark, output, AGENCIES)
    published = draft.find(AGENCIES)
    stored = read_store(spark, data_dir).agencies if published is None else published
    stored = stored.select(*AGENCY_SCHEMA.names)
    staged = deduplicate_requests(read_table(spark, data_dir, "source_requests"))
    draft.replace(
        AGENCIES, upsert_dimension(stored, staged, "agency", ["agency_name"], ["seq"])
    )
    return with_change_type(draft.publish().read(AGENCIES), stored)


def refresh_agency_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the per-agency request totals used as denominators in the share reports."""
    store = read_store(spark, data_dir)
    return publish_table(
        agency_totals(store.requests, store.agencies), AGENCY_TOTALS, output
    )


def agency_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List agency lookup changes by pull, since a rename affects all historical requests."""
    pulls = read_table(spark, data_dir, "pulled_requests")
    return get_name_changes(pulls, read_store(spark, data_dir).agencies)


def complaint_dimension(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the complaint type and descriptor dimension, and count requests per surrogate key."""
    draft = start_draft(spark, output, "complaints")
    encoded = normalise(draft, "complaints", COMPLAINT, read_requests(spark, data_dir))
    fact_rows = draft.replace("requests_by_complaint", encoded)
    lookup = draft.publish().read("complaints")
    lookup_with_counts = lookup.join(
        count_by(fact_rows, [COMPLAINT.name]), COMPLAINT.name
    )
    return lookup_with_counts.select(*lookup.columns, "requests")


def location_dimension(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the location dimension from stored requests, then extend it for new requests."""
    stored = read_requests(spark, data_dir)
    new_requests = find_new_requests(
        read_table(spark, data_dir, "source_requests"), stored
    )

    draft = start_draft(spark, output, "locations")
    fact_table = "requests_by_location"
    stored_rows = draft.replace(
        fact_table, normalise(draft, "locations", LOCATION, stored)
    )
    new_rows = draft.append(
        fact_table, normalise(draft, "locations", LOCATION, new_requests)
    )
    lookup = draft.publish().read("locations")

    location_refs = union_pages(
        stored_rows.select(LOCATION.name, F.lit(False).alias("is_new")),
        new_rows.select(LOCATION.name, F.lit(True).alias("is_new")),
    )
    counts = location_refs.groupBy(LOCATION.name).agg(
        F.count_if(~F.col("is_new")).alias("stored_count"),
        F.count_if("is_new").alias("new_count"),
    )
    return lookup.join(counts, LOCATION.name).select(
        *lookup.columns, "stored_count", "new_count"
    )
