"""Plans that run each streaming job on the export until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from rollcall.functions import envelopes
from rollcall.functions.clock import SLOT, period_start
from rollcall.functions.text import sha256_hex
from rollcall.jobs.publishing import REJECTED_RESPONSES
from rollcall.model import POSITION
from rollcall.operators.persons import message_text
from rollcall.operators.responses import with_request_metadata
from rollcall.plans.scratch import new_store, new_topic
from rollcall.runtime import scratch_folder, union_all
from rollcall.sources.export import Export
from rollcall.streaming import accounts, ingest
from rollcall.streaming.delays import PublishDelays
from rollcall.streaming.outages import Outages
from rollcall.streaming.runner import StreamRun
from rollcall.streaming.windows import LoadCounts, RejectRates


def _available_now_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_folder(spark))


def stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the response stream to an empty topic. Return request, message and person counts per five-minute slot."""
    topic = new_topic(spark)
    rejects = new_store(spark)
    responses = Export(spark, folder).stream("api_responses")
    ingest.publish(
        responses, topic, rejects, _available_now_run(spark)
    ).awaitTermination()
    published = with_request_metadata(topic.read()).withColumn(
        "n_persons", envelopes.person_count(message_text())
    )
    processed = union_all([published, rejects.read(REJECTED_RESPONSES)])
    return processed.groupBy(
        period_start("requested_at", SLOT).alias("slot_start")
    ).agg(
        count_distinct("request_id").alias("n_requests"),
        count("n_persons").alias("n_published"),
        coalesce(F.sum("n_persons"), lit(0)).alias("n_persons"),
    )


def stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Append the topic stream to a date-partitioned archive. Return each archived message's position and hash."""
    archive_path = scratch_folder(spark)
    messages = Export(spark, folder).stream("topic_records")
    ingest.archive_by_day(
        messages, archive_path, _available_now_run(spark)
    ).awaitTermination()
    archived = ingest.read_daily_archive(spark, archive_path)
    return archived.select(
        *POSITION,
        "event_time",
        "event_date",
        sha256_hex("json_value").alias("text_sha256")
    )


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate producer retries in the topic stream. Return the output messages with their source positions."""
    output_topic = new_topic(spark)
    messages = Export(spark, folder).stream("topic_records")
    ingest.drop_retries(
        messages, output_topic, _available_now_run(spark)
    ).awaitTermination()
    return output_topic.read().select(
        sha256_hex("msg_value").alias("value_sha256"),
        envelopes.extract_batch_token(message_text()).alias("batch"),
        envelopes.person_count(message_text()).alias("n_persons"),
        expr("int(msg_headers['source_partition']) AS msg_partition"),
        expr("bigint(msg_headers['source_offset']) AS msg_offset"),
    )


def stream_current_people(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain and return the latest record for each account from the topic stream."""
    people = accounts.CurrentPeople(new_store(spark))
    people.follow(
        Export(spark, folder).stream("topic_records"), _available_now_run(spark)
    ).awaitTermination()
    return people.read()


def stream_new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one event for each account in the topic stream that is not already in the collection."""
    export = Export(spark, folder)
    store = new_store(spark)
    messages = export.stream("topic_records")
    accounts.announce_new_accounts(
        messages, export.documents(), store, _available_now_run(spark)
    ).awaitTermination()
    return store.read(accounts.NEW_ACCOUNTS)


def stream_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and documents in the topic stream per five-minute run window."""
    counts = LoadCounts(new_store(spark))
    counts.follow(
        Export(spark, folder).stream("topic_records"), _available_now_run(spark)
    ).awaitTermination()
    return counts.read()


def stream_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of streamed messages that load no rows into the tables, over a one-hour sliding window."""
    rates = RejectRates(new_store(spark))
    rates.follow(
        Export(spark, folder).stream("topic_records"), _available_now_run(spark)
    ).awaitTermination()
    return rates.read()


def stream_publish_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each accepted response's publish latency from the response and topic streams."""
    export = Export(spark, folder)
    delays = PublishDelays(new_store(spark))
    responses = export.stream("api_responses")
    messages = export.stream("topic_records")
    delays.follow(responses, messages, _available_now_run(spark)).awaitTermination()
    return delays.read()


def stream_api_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Group failed requests in the response stream into outages."""
    outages = Outages(new_store(spark))
    outages.follow(
        Export(spark, folder).stream("api_responses"), _available_now_run(spark)
    ).awaitTermination()
    return outages.read()
