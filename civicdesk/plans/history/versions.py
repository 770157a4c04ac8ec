"""SCD Type 2 history table that stores every version of a request with its validity interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from civicdesk.functions.dates import month_label, wall_clock
from civicdesk.operators.merge import upsert
from civicdesk.schema import KEY, SOURCE_COLUMNS, SOURCE_SCHEMA
from civicdesk.sources.pulls import sightings, find_unprocessed_pulls
from civicdesk.storage.scratch import materialize
from civicdesk.storage.versions import DEFAULT_PARTITION, Snapshot

HISTORY = "request_history"
_MERGED_PULLS = "merged_pulls"
_HISTORY_SCHEMA = StructType(
    [
        StructField("version_no", IntegerType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("seq", LongType()),
        *SOURCE_SCHEMA,
    ]
)


def merge_pulls_into_history(snapshot: Snapshot, pulls: DataFrame) -> Snapshot:
    """Merge unprocessed ``pulls`` into the history table, closing the versions they supersede.

    ``pulls`` is the full landing table. History is replayed from the earliest pull that is new or
    has late-arriving rows. The table is partitioned by the month of ``valid_to``, so versions
    closed in earlier months are neither read nor rewritten.
    """
    draft = snapshot.draft()
    draft.ensure_table(HISTORY, _HISTORY_SCHEMA)
    processed_pulls = snapshot.find(_MERGED_PULLS)
    pending_pulls = materialize(find_unprocessed_pulls(pulls, processed_pulls))
    min_pulled_at = pending_pulls.agg(F.min("pulled_at")).first()[0]
    if min_pulled_at is None:
        return snapshot if HISTORY in snapshot.tables else draft.publish()

    cutoff = wall_clock(min_pulled_at)
    min_month = min_pulled_at.isoformat()[:7]
    partitions = draft.parts(
        HISTORY, lambda month: month == DEFAULT_PARTITION or month >= min_month
    )
    existing = draft.read(HISTORY, partitions).filter(F.col("valid_from") < cutoff)
    is_active = F.col("valid_to").isNull() | (F.col("valid_to") >= cutoff)
    replayed = _versions(
        existing.filter(is_active), pulls.filter(F.col("pulled_at") >= cutoff)
    )
    rewritten = replayed.unionByName(existing.filter(~is_active))
    draft.replace_parts(HISTORY, partitions, rewritten, month_label("valid_to"))
    draft.replace(_MERGED_PULLS, upsert(processed_pulls, pending_pulls, ["pulled_at"]))
    return draft.publish()


def _versions(active_versions: DataFrame, later_pulls: DataFrame) -> DataFrame:
    """Return ``active_versions`` plus a new version for each change in ``later_pulls``."""
    states = active_versions.unionByName(
        sightings(later_pulls).withColumnRenamed("pulled_at", "valid_from"),
        allowMissingColumns=True,
    )
    key_window = Window.partitionBy(KEY).orderBy("valid_from")
    values = F.struct(*SOURCE_COLUMNS)
    first_version_no = F.coalesce(F.first("version_no").over(key_window), F.lit(1))
    return (
        states.withColumn(
            "_is_repeat", F.lag(values).over(key_window).eqNullSafe(values)
        )
        .filter(~F.col("_is_repeat"))
        .withColumns(
            {
                "version_no": first_version_no + F.row_number().over(key_window) - 1,
                "valid_to": F.lead("valid_from").over(key_window),
            }
        )
        .drop("_is_repeat")
    )
