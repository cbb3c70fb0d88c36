"""Producer jobs that publish landed API responses or stored documents to the topic."""

from pyspark.sql import DataFrame

from rollcall.operators.documents import encode_envelopes
from rollcall.operators.responses import (
    deduplicate_accepted,
    as_messages,
    rejected_responses,
)
from rollcall.sinks.store import Step, Store
from rollcall.sources.topic import Topic

REJECTED_RESPONSES = "rejected_responses"


def publish_responses(
    responses: DataFrame,
    topic: Topic,
    rejects: Store | None = None,
    step: Step | None = None,
) -> int:
    """Publish the response body of each accepted request as one unkeyed message, and return the message count.

    Rejected requests are recorded in `rejects` with the reason.
    """
    if rejects:
        rejects.add_missing(
            REJECTED_RESPONSES, rejected_responses(responses), ["request_id"]
        )
    return topic.publish(as_messages(deduplicate_accepted(responses)), step)


def refill_topic(documents: DataFrame, topic: Topic, step: Step | None = None) -> int:
    """Republish stored documents as envelopes, with headers identifying the documents in each message."""
    envelopes = encode_envelopes(documents)
    headers = ", ".join(
        f"'{name}', string({name})"
        for name in envelopes.columns
        if name != "json_value"
    )
    return topic.publish(
        envelopes.selectExpr(
            "json_value AS msg_value", f"map({headers}) AS msg_headers"
        ),
        step,
    )
