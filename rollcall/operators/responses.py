"""Validate API responses. A response may be ingested more than once, so results are deduplicated per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when

from rollcall.functions import envelopes
from rollcall.functions.text import replace_newlines
from rollcall.operators.persons import read_persons


def outcome() -> Column:
    """Classify a response as `no_response`, `bad_status`, `bad_json` or `accepted` (200 with one valid JSON value)."""
    return (
        when(col("status").isNull(), "no_response")
        .when(col("status") != 200, "bad_status")
        .when(envelopes.is_single_json_value(col("body")), "accepted")
        .otherwise("bad_json")
    )


def is_accepted() -> Column:
    """Check whether a response can be published. The status predicate is pushed down to the scan."""
    return col("status").eqNullSafe(200) & envelopes.is_single_json_value(col("body"))


def select_per_request(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id` and `columns`, then deduplicate. Projecting first avoids shuffling response bodies."""
    return responses.select("request_id", *columns).distinct()


def deduplicate_accepted(responses: DataFrame) -> DataFrame:
    """Return accepted responses with all their columns, deduplicated by `request_id`."""
    return responses.where(is_accepted()).dropDuplicates(["request_id"])


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return one row per rejected request, with the rejection reason."""
    return select_per_request(
        responses.where(~is_accepted()),
        "requested_at",
        "status",
        "error",
        outcome().alias("reason"),
    )


def as_messages(accepted: DataFrame) -> DataFrame:
    """Convert responses to topic messages with a single-line body and request metadata in the headers."""
    headers = "map('request_id', string(request_id), 'requested_at_us', string(unix_micros(requested_at)))"
    return accepted.select(
        replace_newlines("body").alias("msg_value"), expr(headers).alias("msg_headers")
    )


def with_request_metadata(messages: DataFrame) -> DataFrame:
    """Add `request_id` and `requested_at` to published messages, from the headers set by `as_messages`."""
    return messages.selectExpr(
        "*",
        "bigint(msg_headers['request_id']) AS request_id",
        "timestamp_micros(bigint(msg_headers['requested_at_us'])) AS requested_at",
    )


def sent_names(responses: DataFrame) -> DataFrame:
    """Return the producer's audit list: the full name of every person in an accepted response."""
    persons = read_persons(
        responses.where(is_accepted()),
        col("body"),
        ["first_name", "last_name"],
        ["request_id"],
    )
    return select_per_request(
        persons, "pos", concat_ws(" ", "first_name", "last_name").alias("full_name")
    )
