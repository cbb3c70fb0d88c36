"""Start streaming queries whose micro-batches are applied exactly once."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollcall.files import Folder
from rollcall.runtime import small_python_batches, staged
from rollcall.sinks.store import Step

DEFAULT_TRIGGER_INTERVAL = "5 minutes"

# Rows can arrive arbitrarily late, so state is never evicted. Use RocksDB to keep it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, Step], object]


@dataclass(frozen=True)
class StreamRun:
    """A stream's checkpoint location and trigger: the processing-time interval `every`, or `availableNow` if unset."""

    checkpoint: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start writing `df` to the configured sink, using the RocksDB state store unless the session overrides it."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = configure_sink(
            df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
                **trigger
            )
        )
        conf = df.sparkSession.conf
        defaults = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if conf.get(key, None) is None
        }
        try:
            for key, value in defaults.items():
                conf.set(key, value)
            # The query captures the session config at startup, so it is safe to restore afterwards.
            with small_python_batches(df.sparkSession):
                return writer.start()
        finally:
            for key in defaults:
                conf.unset(key)

    def each_increment(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a `Step`, an idempotency key that is stable across replays.

        Steps include the query ID, so batches from a new checkpoint are never mistaken for replays.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(batch_df.sparkSession, self.checkpoint).read_text("metadata")
            )["id"]
            handler(batch_df, Step(query_id, str(batch_id)))

        return self.start(
            df,
            lambda writer: writer.outputMode(output_mode).foreachBatch(process_batch),
        )

    def each_stateful_increment(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Like `each_increment`, but for stateful queries.

        Spark only commits state when a micro-batch is evaluated, so each batch is fully materialized first, even if
        the sink then skips it as a replay.
        """

        def materialize_and_process(batch_df: DataFrame, step: Step) -> None:
            with staged(batch_df) as materialized_df:
                handler(materialized_df, step)

        return self.each_increment(df, materialize_and_process, output_mode)
