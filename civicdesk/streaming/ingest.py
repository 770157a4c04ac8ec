"""Streaming ingestion of pulled rows and CSV responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.plans.loads.landed import merge_pulls
from civicdesk.schema import KEY, RECORD_SCHEMA
from civicdesk.sources.csv_text import is_record
from civicdesk.sources.downloads import (
    parse_responses,
    is_successful,
    get_response_summaries,
)
from civicdesk.storage.store import Load, Store
from civicdesk.storage.versions import Draft, Snapshot
from civicdesk.streaming.runner import PublishedStream

RAW_RECORDS = "raw_records"
RESPONSES = "responses"
QUARANTINE = "quarantined_responses"


def upsert_stream(pulls: DataFrame, store: Store) -> PublishedStream:
    """Upsert a stream of pulled rows into ``store``, running one load per batch.

    Only agency names can depend on batch boundaries: if a pull has two names for one agency and
    spans several batches, the last batch takes precedence.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        if draft.version == 1:
            draft.tables, draft.notes = dict(store.snapshot.tables), dict(
                store.snapshot.notes
            )
        merge_pulls(Load(draft), batch_df)

    return PublishedStream("upsert_requests", pulls, store.snapshot.root, apply_batch)


def page_stream(responses: DataFrame, root: str) -> PublishedStream:
    """Append the records of a stream of CSV responses to ``raw_records``.

    Every response is logged in ``responses``. Failed and unreadable ones are also stored in full,
    with their ``problem``, in ``quarantined_responses``.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        parsed_df = parse_responses(batch_df)
        target_table = F.col("table")
        destinations = (
            F.when(is_record(), F.lit([RAW_RECORDS]))
            .when(F.col("problem").isNull(), F.lit([RESPONSES]))
            .otherwise(F.lit([RESPONSES, QUARANTINE]))
        )
        routed_df = parsed_df.withColumn("table", F.explode(destinations))
        schemas = {
            RAW_RECORDS: RECORD_SCHEMA,
            RESPONSES: get_response_summaries(parsed_df).schema,
            QUARANTINE: parsed_df.select(*batch_df.columns, "problem").schema,
        }
        body = F.when(target_table == QUARANTINE, F.col("body"))
        draft.split(
            "pages",
            routed_df.withColumn("body", body),
            target_table,
            schemas,
            append=True,
        )

    return PublishedStream(
        "ingest_pages", responses, root, apply_batch, reads_once=True
    )


def build_ingest_report(snapshot: Snapshot) -> DataFrame:
    """Return each response's outcome and its record counts in the raw table."""
    aggregations = {
        "records": F.count("*"),
        "keyless": F.count_if(F.col(KEY).isNull()),
        "distinct_keys": F.count_distinct(KEY),
    }
    by_response = snapshot.read(RAW_RECORDS).groupBy("response_id")
    outcome = (
        F.when(~is_successful(), "failed")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("records") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        snapshot.read(RESPONSES)
        .select("response_id", "fetch_id", outcome.alias("outcome"))
        .join(
            by_response.agg(*[c.alias(name) for name, c in aggregations.items()]),
            "response_id",
            "left",
        )
        .fillna(0, list(aggregations))
    )
