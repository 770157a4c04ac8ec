"""Track each request's observations in Spark's keyed state, so batches never scan the full history.

Invoking Python for a state entry costs far more than updating it, so requests whose keys differ
only in their last two digits (at most 111) share an entry. These requests were created at about
the same time and tend to change in the same batches.
"""

import json
import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civicdesk.operators.filters import filter_not_null
from civicdesk.schema import KEY

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEFORE, AFTER = -1, 1


def build_request_changelog(pulls: DataFrame, only_latest: bool = False) -> DataFrame:
    """Emit before and after images of each changed request's observations, or only its latest.

    ``pulls`` is a stream with the key, ``pulled_at``, ``seq`` and the string or boolean columns to
    track. In the output, ``seq`` is replaced by ``sign``, which is ``BEFORE`` or ``AFTER``.
    """
    details_schema = pulls.drop(KEY, "pulled_at", "seq").schema
    serialized_df = filter_not_null(pulls, [KEY]).select(
        KEY,
        F.col("pulled_at").cast("string").alias("pull"),
        "seq",
        F.to_json(F.struct(*details_schema.names)).alias("details"),
    )
    changelog = (
        serialized_df.mapInArrow(_deduplicate_batches, serialized_df.schema)
        .withColumn("stem", F.regexp_replace(KEY, r"[0-9]{1,2}\z", ""))
        .groupBy("stem")
        .applyInPandasWithState(
            partial(_update_request_state, only_latest=only_latest),
            f"{KEY} string, sign int, pull string, details string",
            "sightings_by_key string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    parsed_df = changelog.withColumn("details", F.from_json("details", details_schema))
    pulled_at = F.col("pull").cast("timestamp_ntz").alias("pulled_at")
    return parsed_df.select(KEY, pulled_at, "sign", "details.*")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by key and pull, so duplicates don't skew the stateful tasks."""
    for batch in batches:
        groups = (
            pa.table(batch).sort_by("seq").group_by([KEY, "pull"], use_threads=False)
        )
        deduplicated = groups.aggregate([("seq", "first"), ("details", "first")])
        yield from deduplicated.rename_columns(batch.schema.names).to_batches()


def _update_request_state(
    _stem: tuple[str],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    only_latest: bool,
) -> Iterator[pd.DataFrame]:
    """Merge new observations into the state and emit before and after rows for changed requests.

    The state maps each key to its pulls, and each pull to its first row's seq and details.
    """
    history_by_key = json.loads(state.get[0]) if state.exists else {}
    previous_by_key = {}
    for batch in batches:
        for key, pull, *row in zip(
            *[batch[name] for name in (KEY, "pull", "seq", "details")]
        ):
            old_history = history_by_key.get(key, {})
            new_history = old_history | {pull: min(row, old_history.get(pull, row))}
            history_by_key[key] = (
                dict([max(new_history.items())]) if only_latest else new_history
            )
            previous_by_key.setdefault(key, old_history)
    changes = [
        (key, sign, pull, details)
        for key, old_history in previous_by_key.items()
        if history_by_key[key] != old_history
        for sign, history in ((BEFORE, old_history), (AFTER, history_by_key[key]))
        for pull, (_, details) in history.items()
    ]
    if changes:
        state.update((json.dumps(history_by_key),))
        yield pd.DataFrame(changes, columns=[KEY, "sign", "pull", "details"])
