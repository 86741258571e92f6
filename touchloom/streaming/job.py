"""Run streaming queries that write to tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Deduplication state holds every event id and outgrows the heap, so store it on disk by default.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_DEFAULTS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch handler and a function that reads the result.

    ``store`` is called with a micro-batch and a label. After a restart, Spark replays an unfinished
    micro-batch under the same label, which lets tables skip writes they have already committed.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, str], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _DEFAULTS_LOCK, _apply_default_conf(
            self.stream.sparkSession, STATE_STORE_DEFAULTS
        ):
            return writer.foreachBatch(self._process).start()

    def drain(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint cannot reuse old labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df.persist()
        try:
            self.store(batch_df, f"{query_id}.{batch_id}")
            # Force evaluation so streaming state advances even if every table skipped the write.
            batch_df.count()
        finally:
            batch_df.unpersist()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys, so that a starting query copies them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
