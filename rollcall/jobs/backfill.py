"""A date-partitioned table of the topic's person records, in which each day can be backfilled independently."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.functions.clock import on_utc_day, utc_day
from rollcall.model import LEAVES, LOG_ORDER
from rollcall.operators.persons import topic_persons
from rollcall.sinks.store import Store

DATED_PEOPLE = "people"


def _persons_with_event_date(
    messages: DataFrame, as_text: Sequence[str] = ()
) -> DataFrame:
    persons = topic_persons(messages, as_text=as_text).withColumn(
        "postcode", col("postcode").cast("string")
    )
    return persons.select(*LOG_ORDER, *LEAVES, utc_day("msg_time").alias("event_date"))


def write_dated_people(messages: DataFrame, store: Store) -> int:
    """Overwrite the flattened person table, partitioned by UTC message date, and return the row count."""
    persons = _persons_with_event_date(messages)
    with store.transaction() as txn:
        txn.define(DATED_PEOPLE, persons.schema, partition_by="event_date")
        return txn.replace(DATED_PEOPLE, persons)


def backfill_day(messages: DataFrame, store: Store, day: date) -> int:
    """Backfill one date partition, parsing postcodes as strings, and return the number of rows written.

    Only that day's messages are read, and other partitions are left untouched. The existing partition is preserved
    if the topic has no person records for that day, for example because its messages have expired.
    """
    persons = _persons_with_event_date(
        messages.where(on_utc_day("msg_time", day)), as_text=["postcode"]
    )
    with store.transaction() as txn:
        txn.define(DATED_PEOPLE, persons.schema, partition_by="event_date")
        stale_folders = txn.partitions(DATED_PEOPLE).get(day.isoformat(), [])
        if n_persons := txn.append(DATED_PEOPLE, persons, day.isoformat()):
            txn.remove(DATED_PEOPLE, stale_folders)
        return n_persons
