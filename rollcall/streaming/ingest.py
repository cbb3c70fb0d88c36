"""Streaming ingestion: publish API responses to the topic and load topic messages into the stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unhex
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.clock import utc_day
from rollcall.functions.text import sha256_hex
from rollcall.jobs.loading import Stores, load_increment
from rollcall.jobs.publishing import REJECTED_RESPONSES
from rollcall.operators.persons import decode_messages
from rollcall.operators.responses import as_messages, is_accepted, rejected_responses
from rollcall.operators.skew import deduplicate_stream
from rollcall.runtime import repartition_small_scan
from rollcall.sinks.store import Step, Store
from rollcall.sources.topic import Topic
from rollcall.streaming.runner import StreamRun

_DAILY_ARCHIVE_SCHEMA = "msg_partition int, msg_offset bigint, json_value string, event_time timestamp, event_date date"


def ingest(messages: DataFrame, stores: Stores, run: StreamRun) -> StreamingQuery:
    """Load each message into the archive, tables and collection exactly once across restarts.

    Each store commits the micro-batch's step with its rows, so a replay writes only to stores that have not applied it.
    """
    stores.tables.create()
    return run.each_increment(
        messages,
        lambda df, step: load_increment(repartition_small_scan(df), stores, step),
    )


def publish(
    responses: DataFrame, topic: Topic, reject_store: Store, run: StreamRun
) -> StreamingQuery:
    """Publish accepted responses to `topic` and write the rest to `reject_store`.

    Responses are deduplicated by `request_id`, regardless of how late a duplicate arrives.
    """

    def route_responses(batch_df: DataFrame, step: Step) -> None:
        reject_store.append(REJECTED_RESPONSES, rejected_responses(batch_df), step)
        topic.publish(as_messages(batch_df.where(is_accepted())), step)

    reject_store.create(REJECTED_RESPONSES, rejected_responses(responses).schema)
    return run.each_stateful_increment(
        deduplicate_stream(responses, ["request_id"]), route_responses
    )


def drop_retries(
    messages: DataFrame, output_topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages by value and republish them with their source partition and offset in the headers.

    The state store holds only digests of the values.
    """

    def publish_batch(batch_df: DataFrame, step: Step) -> None:
        # State is saved only when the micro-batch is evaluated. If the topic skips a replay, force it with a noop write.
        if not output_topic.publish(batch_df, step):
            batch_df.write.save(format="noop", mode="append")

    hashed = messages.where("msg_value IS NOT NULL").withColumn(
        "digest", unhex(sha256_hex("msg_value"))
    )
    source_headers = "map('source_partition', string(msg_partition), 'source_offset', string(msg_offset))"
    other_headers = "map_filter(coalesce(msg_headers, map()), (name, _) -> name NOT IN ('source_partition', 'source_offset'))"
    headers = f"map_concat({other_headers}, {source_headers}) AS msg_headers"
    deduplicated = deduplicate_stream(hashed, ["digest"]).selectExpr(
        "msg_value", headers
    )
    return run.each_increment(deduplicated, publish_batch)


def archive_by_day(messages: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Append each message's raw text, partition, offset and timestamp to Parquet, partitioned by UTC event date."""
    df = decode_messages(messages.where("msg_value IS NOT NULL")).withColumn(
        "event_date", utc_day("event_time")
    )
    return run.start(
        df,
        lambda writer: writer.format("parquet")
        .partitionBy("event_date")
        .option("path", folder),
    )


def read_daily_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that `archive_by_day` has committed so far."""
    return spark.read.schema(_DAILY_ARCHIVE_SCHEMA).parquet(folder)
