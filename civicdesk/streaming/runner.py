"""Run streams whose micro-batches update published tables exactly once."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicdesk.session import create_empty_df
from civicdesk.storage.scratch import materialized
from civicdesk.storage.versions import Draft, Snapshot

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class PublishedStream:
    """A stream and the function that applies each micro-batch to the tables under ``root``.

    Each batch's changes are published atomically with its batch ID, which makes replays after a
    restart idempotent. Readers never see a partially applied batch.
    """

    name: str
    rows: DataFrame
    root: str
    apply_batch: Callable[[Draft, DataFrame], None]
    output_mode: str = "append"
    # Stateless streams that read each batch only once can skip materialization.
    reads_once: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, else ``availableNow``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoints/{self.name}")
            .foreachBatch(self.handle_batch)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> Snapshot:
        """Process all available data, stop, and return the latest published snapshot."""
        spark = self.rows.sparkSession
        self.start().awaitTermination()
        snapshot = Snapshot.latest(spark, self.root)
        if self._progress not in snapshot.notes:
            # No data has arrived yet, so run an empty batch to create the tables.
            self.handle_batch(create_empty_df(spark, self.rows.schema), -1)
            snapshot = Snapshot.latest(spark, self.root)
        return snapshot

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and publish one batch, unless it has already been published."""
        spark = self.rows.sparkSession
        # Materializing runs the batch's stateful operators once and to completion, even on replay.
        with (
            nullcontext(batch_df) if self.reads_once else materialized(batch_df, spark)
        ) as df:
            draft = Snapshot.latest(spark, self.root).draft()
            if batch_id > draft.notes.get(self._progress, -math.inf):
                self.apply_batch(draft, df)
                draft.notes[self._progress] = batch_id
                draft.publish()

    @property
    def _progress(self) -> str:
        return f"last_batch:{self.name}"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is configured, as the state is unbounded."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
