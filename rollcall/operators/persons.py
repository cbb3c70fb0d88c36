"""Extract nested or flattened person records from messages and documents, and deduplicate them into accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, make_valid_utf8, max_by, struct
from pyspark.sql.types import StringType, VariantType

from rollcall.functions import envelopes
from rollcall.model import LEAF_PATHS, LEAVES, POSITION, person_type


def message_text() -> Column:
    """Return a topic message's value as a UTF-8 string."""
    return col("msg_value").cast("string")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message to a string, keeping its position and event time. No messages are parsed or dropped.

    Invalid UTF-8 bytes are replaced with U+FFFD, since many downstream readers would fail on them.
    """
    text = make_valid_utf8(message_text())
    return messages.select(
        *POSITION, text.alias("json_value"), col("msg_time").alias("event_time")
    )


def flat_columns(
    leaves: Sequence[str] = LEAVES, person: str | None = None
) -> list[str]:
    """Build SQL expressions that flatten `leaves` from the `person` struct, or from a document's top-level columns."""
    prefix = f"{person}." if person else ""
    return [f"{prefix}{LEAF_PATHS[leaf]} AS {leaf}" for leaf in leaves]


def parse_persons(
    json_col: Column, leaves: Sequence[str] = LEAVES, as_text: Sequence[str] = ()
) -> Column:
    """Parse an envelope's `results` into a `persons` array, reading the integer fields in `as_text` as strings.

    Quoted postcodes are so common that parsing them as integers would cause several parser errors and a second syntax
    check for nearly every envelope. The postcode therefore stays a variant until `explode_persons`.
    """
    type_overrides = {"postcode": VariantType(), **dict.fromkeys(as_text, StringType())}
    return envelopes.parse_results(
        json_col, person_type(leaves, **type_overrides)
    ).alias("persons")


def with_persons(messages: DataFrame, leaves: Sequence[str] = LEAVES) -> DataFrame:
    """Add a `persons` column containing each message's parsed `results` array."""
    return messages.select("*", parse_persons(message_text(), leaves))


def explode_persons(parsed: DataFrame, *keep: str) -> DataFrame:
    """Explode `persons` into one row per element, with the `keep` columns, array index `pos` and `person` struct."""
    # Exploding a bare column makes Catalyst infer a non-empty filter, which would parse the JSON two more times.
    persons = parsed.selectExpr(
        *keep, "posexplode(coalesce(persons, array())) AS (pos, person)"
    )
    if "postcode:variant" not in persons.schema["person"].simpleString():
        return persons
    path = LEAF_PATHS["postcode"]
    return persons.withColumn(
        "person",
        col("person").withField(path, envelopes.variant_to_int(col(f"person.{path}"))),
    )


def nested_persons(messages: DataFrame, leaves: Sequence[str] = LEAVES) -> DataFrame:
    """Return one row per person in `messages`, with the message time and position, `pos` and the `person` struct."""
    return explode_persons(with_persons(messages, leaves), "msg_time", *POSITION)


def read_persons(
    rows: DataFrame,
    json_col: Column,
    leaves: Sequence[str] = LEAVES,
    keep: Sequence[str] = (),
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Parse the envelopes in `json_col` into one row per person: the `keep` columns, `pos` and flattened `leaves`."""
    parsed = rows.select(*keep, parse_persons(json_col, leaves, as_text))
    return explode_persons(parsed, *keep).selectExpr(
        *keep, "pos", *flat_columns(leaves, "person")
    )


def topic_persons(
    messages: DataFrame, leaves: Sequence[str] = LEAVES, as_text: Sequence[str] = ()
) -> DataFrame:
    """Return one row per person in `messages`, with the message time and position, `pos` and flattened `leaves`."""
    return read_persons(
        messages, message_text(), leaves, ("msg_time", *POSITION), as_text
    )


def flatten_documents(
    documents: DataFrame, leaves: Sequence[str] = LEAVES
) -> DataFrame:
    """Flatten each document into `document_id` and one column per field in `leaves`."""
    return documents.selectExpr("document_id", *flat_columns(leaves))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, adding or replacing columns with `aggregates` over all the key's rows.

    Using an aggregation instead of a window reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_last")
    grouped = rows.groupBy(*keys).agg(
        latest, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "_last.*", *aggregates)


def stored_accounts(documents: DataFrame, leaves: Sequence[str]) -> DataFrame:
    """Return the latest document per account (non-null uuid): `uuid`, `document_id`, `leaves` and `n_documents`."""
    account_documents = flatten_documents(
        documents, list(dict.fromkeys(["uuid", *leaves]))
    ).where("uuid IS NOT NULL")
    return latest_per_key(
        account_documents, ["uuid"], ["document_id"], n_documents=count("*")
    )
