"""Data quality checks that quarantine unparseable messages and invalid person records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    posexplode,
    trim,
    when,
    year,
)

from rollcall.functions import envelopes, raw_json
from rollcall.functions.clock import utc_day
from rollcall.functions.conversions import parse_date_prefix
from rollcall.functions.text import is_blank
from rollcall.model import POSITION, RELATIONAL_LEAVES, person_type
from rollcall.operators.persons import (
    flat_columns,
    message_text,
    nested_persons,
    topic_persons,
)
from rollcall.operators.relational import length_violations
from rollcall.runtime import run_in_parallel, staged
from rollcall.sinks.store import Store

QUARANTINED_MESSAGES = "quarantined_messages"
CLEAN_PEOPLE = "clean_people"
QUARANTINED_PEOPLE = "quarantined_people"


def quarantine_messages(messages: DataFrame, store: Store) -> int:
    """Quarantine unparseable messages with their raw bytes and failure reason, and return the number newly added."""
    malformed = messages.where(~envelopes.is_readable(message_text())).select(
        *POSITION,
        "msg_time",
        "msg_value",
        envelopes.unreadable_reason(message_text()).alias("reason")
    )
    return store.add_missing(QUARANTINED_MESSAGES, malformed, POSITION)


def salvage_persons(messages: DataFrame) -> DataFrame:
    """Extract intact person records from truncated or malformed messages, numbered by `seq` within each message.

    Only messages with no parsed persons are sent to Python, which just extracts each person's JSON for Spark to parse.
    """
    exploded_col = posexplode(raw_json.extract_intact_persons(message_text())).alias(
        "seq", "text"
    )
    fragments = messages.where(envelopes.person_count(message_text()) == 0).select(
        *POSITION, exploded_col
    )
    persons = fragments.select(
        *POSITION,
        "seq",
        envelopes.parse_person(col("text"), person_type()).alias("person")
    )
    return persons.selectExpr(*POSITION, "seq", *flat_columns(person="person"))


def overlong_values(messages: DataFrame) -> DataFrame:
    """Return each topic value that exceeds its relational column's length and would block its message from loading."""
    return length_violations(nested_persons(messages, RELATIONAL_LEAVES))


def _validation_rules(
    birth_date: Column, registration_date: Column
) -> dict[str, Column]:
    """Map each rule name to the condition that is true when a person violates it."""
    expected_age = year(utc_day("msg_time")) - year(birth_date)
    return {
        "no_uuid": is_blank("uuid"),
        "no_name": is_blank("first_name") | is_blank("last_name"),
        "bad_email": col("email").isNull() | ~trim("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
        "bad_birth_date": birth_date.isNull(),
        "age_mismatch": F.abs(col("dob_age").cast("bigint") - expected_age) > 1,
        "registered_before_birth": registration_date < birth_date,
    }


def with_rule_violations(persons: DataFrame) -> DataFrame:
    """Add a `rules` column to flattened topic persons, listing the rules that each record violates."""
    with_dates = persons.withColumns(
        {
            "_born": parse_date_prefix("dob_date"),
            "_registered": parse_date_prefix("registered_date"),
        }
    )
    checks = [
        when(is_violated, name)
        for name, is_violated in _validation_rules(
            col("_born"), col("_registered")
        ).items()
    ]
    return with_dates.withColumn("rules", array_compact(array(*checks))).drop(
        "_born", "_registered"
    )


def validate_people(messages: DataFrame, store: Store) -> dict[str, int]:
    """Split the topic's persons into a clean table and a quarantine table, overwriting both in one transaction."""
    with staged(
        with_rule_violations(topic_persons(messages))
    ) as validated, store.transaction() as txn:
        outputs = {
            CLEAN_PEOPLE: validated.where("size(rules) = 0").drop("rules"),
            QUARANTINED_PEOPLE: validated.where("size(rules) > 0"),
        }
        return run_in_parallel(
            store.spark, lambda table: txn.replace(table, outputs[table]), outputs
        )
