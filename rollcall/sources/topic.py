"""The envelope topic, backed by Kafka or by a Parquet folder when no broker is available.

Both implementations expose the Kafka source columns, renamed to avoid SQL keywords.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rollcall.operators.ordering import number_rows
from rollcall.runtime import collect_control, constant_array, repartition_small_scan
from rollcall.sinks.store import Step
from rollcall.sources.segments import SegmentFolder

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, msg_time_type int, "
    "msg_key binary, msg_value binary, msg_headers map<string, string>"
)

_FROM_KAFKA = (
    "topic",
    "partition AS msg_partition",
    "offset AS msg_offset",
    "timestamp AS msg_time",
    "timestampType AS msg_time_type",
    "key AS msg_key",
    "value AS msg_value",
    # Kafka allows duplicate header keys but a map does not, so keep the first occurrence.
    "map_from_entries(transform(filter(headers, (h, i) -> array_position(headers.key, h.key) = i + 1), "
    "h -> struct(h.key, string(h.value)))) AS msg_headers",
)
_TO_KAFKA = (
    "binary(msg_value) AS value",
    "transform(map_entries(msg_headers), h -> struct(h.key AS key, binary(h.value) AS value)) AS headers",
)
_MAX_MESSAGES_PER_INCREMENT = 10_000_000


class Topic(Protocol):
    """Message topic interface used by the jobs."""

    def read(self) -> DataFrame:
        """Read all messages, from the earliest to the latest offset of each partition."""

    def stream(self) -> DataFrame:
        """Read the messages as a stream, starting from the earliest offsets."""

    def publish(self, messages: DataFrame, step: Step | None = None) -> int:
        """Publish `msg_value` and `msg_headers` rows as keyless messages and return the count. Raises on failure."""


class KafkaTopic(Topic):
    """A Kafka topic accessed through spark-sql-kafka. `options`, such as `kafka.sasl.*`, are passed to the connector.

    Spark's Kafka writer has at-least-once delivery: a retried task publishes its messages again. Consumers can drop
    these duplicates using the `request_id` header or the deduplication stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def _read_options(self, **limits: str) -> dict[str, str]:
        return {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Both options split large Kafka partitions across tasks, so that skew does not cause stragglers.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": "10000",
            **limits,
            **self._options,
        }

    def read(self) -> DataFrame:
        options = self._read_options(endingOffsets="latest")
        return self.spark.read.load(format="kafka", **options).selectExpr(*_FROM_KAFKA)

    def stream(self) -> DataFrame:
        options = self._read_options(
            maxOffsetsPerTrigger=str(_MAX_MESSAGES_PER_INCREMENT)
        )
        return self.spark.readStream.load(format="kafka", **options).selectExpr(
            *_FROM_KAFKA
        )

    def publish(self, messages: DataFrame, step: Step | None = None) -> int:
        observation = Observation()
        records = messages.selectExpr(*_TO_KAFKA).observe(
            observation, count("*").alias("rows")
        )
        records.write.save(
            format="kafka", mode="append", topic=self._name, **self._options
        )
        return observation.get["rows"]


class FolderTopic(Topic):
    """A topic stored as Parquet segments. Supports one publisher at a time.

    `history` holds messages exported from a broker. Batch reads include them, and new offsets continue from theirs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "people",
        partitions: int = 32,
        history: DataFrame | None = None,
    ):
        self._segments = SegmentFolder(spark, root, MESSAGE_SCHEMA)
        self._name = name
        self._partitions = partitions
        self._history = history

    def _scan(self) -> DataFrame:
        published = self._segments.read()
        return (
            published if self._history is None else self._history.unionByName(published)
        )

    def read(self) -> DataFrame:
        return repartition_small_scan(self._scan())

    def stream(self) -> DataFrame:
        return self._segments.stream()

    def publish(self, messages: DataFrame, step: Step | None = None) -> int:
        """Distribute messages round-robin across partitions, like keyless Kafka messages. Idempotent per `step`."""
        if self._segments.has_applied(step):
            return 0
        numbered = number_rows(
            messages.select("msg_value", "msg_headers"), [], "turn", start=0
        )
        if numbered.n_rows:
            constants = {
                "topic": lit(self._name),
                "ends": constant_array(self._end_offsets()),
            }
            records = numbered.rows.withColumns(constants).selectExpr(
                "topic",
                f"int(turn % {self._partitions}) AS msg_partition",
                f"ends[msg_partition] + turn div {self._partitions} AS msg_offset",
                "current_timestamp() AS msg_time",
                "0 AS msg_time_type",
                "binary(null) AS msg_key",
                "binary(msg_value) AS msg_value",
                "msg_headers",
            )
            self._segments.append(records, step)
        return numbered.n_rows

    def mirror(self, messages: DataFrame) -> None:
        """Append messages read from another topic, preserving their partitions, offsets and timestamps."""
        self._segments.append(messages)

    def _end_offsets(self) -> list[int]:
        end_offsets = dict(
            collect_control(
                self._scan().groupBy("msg_partition").agg(F.max("msg_offset") + 1)
            )
        )
        return [end_offsets.get(partition, 0) for partition in range(self._partitions)]
