"""Streams that raise alerts and retract them in response to newer or late-arriving rows."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import (
    days_between,
    month_label,
    parse_timestamp,
    wall_clock,
)
from civicdesk.functions.requests import contradicts_status, is_non_closed, recency
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.filters import filter_not_null
from civicdesk.schema import CLOSED_DATE, DUE_DATE, KEY
from civicdesk.storage.versions import Draft, Snapshot
from civicdesk.streaming.runner import PublishedStream
from civicdesk.streaming.sightings import AFTER, BEFORE, build_request_changelog

MISMATCH_INTERVALS = "mismatch_spells"
ALERT_EVENTS = "alert_events"
_DEADLINES = "open_deadlines"


def mismatch_stream(pulls: DataFrame, root: str) -> PublishedStream:
    """Maintain ``mismatch_spells``: the intervals in which a status contradicted the closed date.

    A late row can split, extend or end any earlier interval, so each batch recomputes the old and
    new intervals of the changed requests. Only month partitions with stale intervals are rewritten.
    """

    def apply_batch(draft: Draft, changelog: DataFrame) -> None:
        old_df, new_df = (
            spells(changelog.filter(F.col("sign") == sign)) for sign in (BEFORE, AFTER)
        )
        stale_keys = old_df.subtract(new_df).select(KEY, "raised_at")
        draft.revise(
            MISMATCH_INTERVALS,
            stale_keys,
            new_df.subtract(old_df),
            month_label("raised_at"),
        )

    is_mismatch = (
        contradicts_status(CLOSED_DATE).eqNullSafe(True).alias("contradictory")
    )
    observations = pulls.select(
        KEY, "pulled_at", "seq", "agency", "status", is_mismatch
    )
    return PublishedStream(
        MISMATCH_INTERVALS, build_request_changelog(observations), root, apply_batch
    )


def spells(observations: DataFrame) -> DataFrame:
    """Return each request's intervals of consecutive ``contradictory`` rows and their end times."""
    is_mismatch = F.col("contradictory")
    request_window = Window.partitionBy(KEY).orderBy("pulled_at")
    # Gaps and islands: counting prior valid rows groups an interval with the valid row ending it.
    interval_id = F.count_if(~is_mismatch).over(
        request_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_fields = F.struct(F.col("pulled_at").alias("raised_at"), "agency", "status")
    interval_groups = observations.withColumn("_run", interval_id).groupBy(KEY, "_run")
    return (
        interval_groups.agg(
            F.min(start_fields).alias("first"),
            F.count_if(is_mismatch).alias("sightings"),
            F.max(F.when(~is_mismatch, F.col("pulled_at"))).alias("cleared_at"),
        )
        .filter(F.col("sightings") > 0)
        .select(KEY, "first.*", "sightings", "cleared_at")
    )


def overdue_stream(pulls: DataFrame, root: str) -> PublishedStream:
    """Append to ``alert_events`` when a non-closed request becomes, or stops being, overdue.

    Event time is the latest pull timestamp. Open deadlines are partitioned by due month, and each
    batch scans the months that event time advanced through, so a request can become overdue even
    if no new row arrives for it.
    """

    def apply_batch(draft: Draft, updates: DataFrame) -> None:
        previous_time = _get_event_time(draft)
        event_time = max(
            previous_time,
            updates.agg(F.max("last_pulled_at")).first()[0] or previous_time,
        )
        keys = updates.select(KEY)
        deadlines = filter_not_null(updates, [KEY, "due_at"]).filter(is_non_closed())
        draft.ensure_table(_DEADLINES, deadlines.schema)

        expired_deadlines = _read_deadlines_between(
            draft, previous_time, event_time
        ).join(keys, KEY, "left_anti")
        previously_overdue = _read_deadlines_between(
            draft, datetime.min, previous_time
        ).join(keys, KEY, "left_semi")
        currently_overdue = deadlines.filter(F.col("due_at") < wall_clock(event_time))
        raised_alerts = union_pages(
            expired_deadlines,
            currently_overdue.join(previously_overdue, KEY, "left_anti"),
        )
        withdrawn_alerts = previously_overdue.join(currently_overdue, KEY, "left_anti")
        events = union_pages(
            raised_alerts.withColumn("event", F.lit("raised")),
            withdrawn_alerts.withColumn("event", F.lit("withdrawn")),
        )
        draft.append(ALERT_EVENTS, events.withColumn("clock", wall_clock(event_time)))
        draft.replace_keys(_DEADLINES, keys, deadlines, month_label("due_at"))
        draft.notes["clock"] = event_time.isoformat()

    # Keep null-key rows as one group: they raise no alerts, but they advance event time.
    latest_state = F.max_by(
        F.struct("agency", "status", DUE_DATE, "pulled_at"), recency()
    ).alias("state")
    latest_df = pulls.groupBy(KEY).agg(latest_state).select(KEY, "state.*")
    requests = latest_df.select(
        KEY,
        "agency",
        "status",
        parse_timestamp(DUE_DATE).alias("due_at"),
        F.col("pulled_at").alias("last_pulled_at"),
    )
    return PublishedStream(
        "overdue_alerts", requests, root, apply_batch, output_mode="update"
    )


def overdue_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the active alerts, with ``days_overdue`` as of the snapshot's event time."""
    event_time = _get_event_time(snapshot)
    overdue_df = _read_deadlines_between(snapshot, datetime.min, event_time)
    return overdue_df.withColumn(
        "days_overdue", days_between("due_at", wall_clock(event_time))
    )


def _get_event_time(snapshot: Snapshot) -> datetime:
    return datetime.fromisoformat(snapshot.notes.get("clock", datetime.min.isoformat()))


def _read_deadlines_between(
    snapshot: Snapshot, start: datetime, end: datetime
) -> DataFrame:
    """Read the open deadlines from ``start`` (inclusive) to ``end`` (exclusive)."""
    start_month = start.isoformat()[:7]
    end_month = end.isoformat()[:7]
    deadlines = snapshot.read(
        _DEADLINES, snapshot.parts(_DEADLINES, lambda m: start_month <= m <= end_month)
    )
    due_at = F.col("due_at")
    return deadlines.filter((due_at >= wall_clock(start)) & (due_at < wall_clock(end)))
