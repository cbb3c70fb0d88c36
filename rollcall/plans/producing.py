"""Plans for validating API responses and publishing them to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from rollcall.functions import envelopes
from rollcall.functions.text import replace_newlines
from rollcall.jobs import publishing
from rollcall.operators import responses
from rollcall.operators.persons import message_text
from rollcall.plans.scratch import new_store, new_topic
from rollcall.sources.export import Export


def accept_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests eligible for publishing: status 200 and a body that is a single valid JSON value."""
    accepted = (
        Export(spark, folder).read("api_responses").where(responses.is_accepted())
    )
    return responses.select_per_request(
        accepted,
        "requested_at",
        octet_length("body").cast("bigint").alias("body_bytes"),
    )


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that are not eligible for publishing, each with its rejection reason."""
    return responses.rejected_responses(Export(spark, folder).read("api_responses"))


def encode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each accepted body as single-line JSON for publishing, preserving nulls and undeclared fields."""
    accepted = responses.deduplicate_accepted(
        Export(spark, folder).read("api_responses")
    )
    return accepted.select("request_id", replace_newlines("body").alias("json_value"))


def sent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the producer's audit list: the full name of every person in an accepted response."""
    return responses.sent_names(Export(spark, folder).responses())


def fetch_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed responses to an empty topic. Return each message with its person count and batch token."""
    topic = new_topic(spark)
    publishing.publish_responses(
        Export(spark, folder).read("api_responses"), topic, new_store(spark)
    )
    return responses.with_request_metadata(topic.read()).select(
        "request_id",
        message_text().alias("json_value"),
        envelopes.person_count(message_text()).alias("n_persons"),
        envelopes.extract_batch_token(message_text()).alias("batch"),
    )


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed responses to the exported topic. Return each new message's partition, offset and size."""
    export = Export(spark, folder)
    topic = new_topic(spark, export)
    publishing.publish_responses(export.read("api_responses"), topic)
    published = responses.with_request_metadata(topic.read()).where(
        "request_id IS NOT NULL"
    )
    return published.select(
        "request_id",
        "msg_partition",
        "msg_offset",
        octet_length("msg_value").alias("n_bytes"),
    )


def encode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the stored documents to an empty topic, 30 per envelope, and return its messages."""
    topic = new_topic(spark)
    publishing.refill_topic(Export(spark, folder).documents(), topic)
    return topic.read().selectExpr(
        "bigint(msg_headers['envelope_no']) AS envelope_no",
        "int(msg_headers['n_persons']) AS n_persons",
        "msg_headers['first_document'] AS first_document",
        "msg_headers['last_document'] AS last_document",
        "string(msg_value) AS json_value",
    )
