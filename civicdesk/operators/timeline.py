"""Time-ordered operations per key that avoid sending all of a hot key's events to one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import epoch_micros, micros_between
from civicdesk.operators.skew import HotKeys

# Hot keys are split into time slices of 2**32 microseconds, a little over an hour.
_SLICE_BITS = 32

Fold = tuple[Callable[[str], Column], str]


def aggregate_later_events(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    aggs: Mapping[str, Fold],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add aggregates over all strictly later events with the same key to each event.

    Supports as-of and interval queries without a self-join. ``ts_col`` is in microseconds.
    ``aggs`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its own input column.

    Each cold key uses a single window partition. Hot keys are split into time slices that run in
    parallel, and each slice ends with a synthetic summary row that aggregates all later slices.
    """
    sliced = events.withColumn(
        "_slice", F.when(hot_keys.is_hot, F.shiftright(ts_col, _SLICE_BITS))
    )

    slice_window = _later_events_window(keys, "_slice")
    summary_rows = (
        sliced.filter(hot_keys.is_hot)
        .groupBy(*keys, "_slice")
        .agg(*[agg_fn(column).alias(column) for agg_fn, column in aggs.values()])
        .select(
            *keys,
            "_slice",
            F.shiftleft(F.col("_slice") + 1, _SLICE_BITS).alias(ts_col),
            F.lit(True).alias("_stand_in"),
            *[
                agg_fn(column).over(slice_window).alias(column)
                for agg_fn, column in aggs.values()
            ],
        )
    )

    event_window = _later_events_window([*keys, "_slice"], ts_col)
    agg_cols = {
        name: agg_fn(column).over(event_window)
        for name, (agg_fn, column) in aggs.items()
    }
    return (
        sliced.unionByName(summary_rows, allowMissingColumns=True)
        .withColumns(agg_cols)
        .filter(F.col("_stand_in").isNull())
        .drop("_slice", "_stand_in")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Group each key's events into sessions where consecutive events are at most ``gap`` apart.

    Returns the keys, ``started_at``, ``ended_at`` and, for each condition in ``counts``, the
    number of matching events in the session.

    Events in the same ``gap``-wide time bucket always share a session, so they are pre-aggregated
    map-side. The window then processes one row per bucket, regardless of key skew.
    """
    gap_micros = gap // timedelta(microseconds=1)
    bucket_start = epoch_micros(ts_col) - F.pmod(
        epoch_micros(ts_col), F.lit(gap_micros)
    )
    buckets = events.groupBy(*keys, bucket_start.alias("_stretch")).agg(
        F.min(ts_col).alias("started_at"),
        F.max(ts_col).alias("ended_at"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_stretch")
    idle_micros = micros_between(F.lag("ended_at").over(bucket_window), "started_at")
    return (
        buckets.withColumn("_is_new", idle_micros > gap_micros)
        .withColumn("_episode", F.count_if("_is_new").over(bucket_window))
        .groupBy(*keys, "_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .drop("_episode")
    )


def _later_events_window(keys: Sequence[str], order_col: str) -> Window:
    descending_window = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return descending_window.rangeBetween(Window.unboundedPreceding, -1)
