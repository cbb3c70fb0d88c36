"""Streaming window aggregations over the topic. Call `follow` to start a table's query and `read` for its results."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions import envelopes
from rollcall.model import PERSONS_PER_ENVELOPE, RELATIONAL_LEAVES
from rollcall.operators.persons import message_text, with_persons
from rollcall.operators.relational import with_person_counts
from rollcall.sinks.store import Store
from rollcall.streaming.runner import DEFAULT_TRIGGER_INTERVAL, StreamRun
from rollcall.streaming.tables import KeyedTable


class _WindowTable(ABC):
    """A windowed aggregation with no watermark, so late messages still update their windows."""

    name: str
    key: str

    def __init__(self, store: Store):
        self._table = KeyedTable(store, self.name, [self.key])

    @abstractmethod
    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        """Return one row per window, with the window start in the `key` column. Accepts batch or streaming input."""

    def follow(self, messages_df: DataFrame, run: StreamRun) -> StreamingQuery:
        windowed_df = self.aggregate(messages_df)
        self._table.create(windowed_df)
        return run.each_stateful_increment(windowed_df, self._table.upsert, "update")

    def read(self) -> DataFrame:
        return self._table.read()


class LoadCounts(_WindowTable):
    """Message and document counts per five-minute tumbling window, flagging windows with no documents to load."""

    name = "load_counts"
    key = "slot_start"

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        counts_df = messages_df.select(
            "msg_time", envelopes.person_count(message_text()).alias("n_persons")
        )
        windowed_df = counts_df.groupBy(
            window("msg_time", DEFAULT_TRIGGER_INTERVAL)["start"].alias(self.key)
        ).agg(
            count("*").alias("n_messages"),
            count_if(col("n_persons") == 0).alias("n_without_persons"),
            count_if(col("n_persons").between(1, PERSONS_PER_ENVELOPE - 1)).alias(
                "n_short"
            ),
            F.sum("n_persons").alias("n_documents"),
        )
        return windowed_df.withColumn("is_empty", col("n_documents") == 0)


class RejectRates(_WindowTable):
    """Fraction of messages that add no rows to the relational tables, per one-hour window sliding by five minutes."""

    name = "reject_rates"
    key = "window_start"

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        counts_df = with_person_counts(with_persons(messages_df, RELATIONAL_LEAVES))
        windowed_df = counts_df.groupBy(
            window("msg_time", "1 hour", DEFAULT_TRIGGER_INTERVAL)["start"].alias(
                self.key
            )
        ).agg(
            count("*").alias("n_messages"),
            count_if(col("n_persons") == 0).alias("n_without_persons"),
            count_if(col("n_overlong") > 0).alias("n_overlong"),
        )
        return windowed_df.withColumn(
            "reject_rate", expr("(n_without_persons + n_overlong) / n_messages")
        )
