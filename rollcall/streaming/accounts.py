"""Streaming jobs that track the latest account records and detect new accounts on the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.model import LEAVES, LOG_ORDER
from rollcall.operators.persons import flatten_documents, latest_per_key, topic_persons
from rollcall.runtime import repartition_small_scan, staged
from rollcall.sinks.store import Step, Store
from rollcall.streaming.runner import StreamRun
from rollcall.streaming.tables import MergedTable

NEW_ACCOUNTS = "new_accounts"


def _merge_account_records(rows: DataFrame) -> DataFrame:
    aggregates = {"first_seen": F.min("first_seen"), "n_seen": F.sum("n_seen")}
    return latest_per_key(rows, ["uuid"], ["last_seen", *LOG_ORDER], **aggregates)


def _summarise(messages: DataFrame) -> DataFrame:
    persons = (
        topic_persons(messages)
        .where("uuid IS NOT NULL")
        .withColumnRenamed("msg_time", "last_seen")
    )
    return _merge_account_records(
        persons.selectExpr("*", "last_seen AS first_seen", "1L AS n_seen")
    )


class CurrentPeople:
    """Maintains each account's latest record by message timestamp, so a late message never overwrites a newer one.

    The output table holds the state, so the stream keeps no second copy of the records.
    """

    name = "current_people"

    def __init__(self, store: Store):
        self._table = MergedTable(store, self.name, _merge_account_records)

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that upserts records from the topic stream into the table."""
        self._table.create(_summarise(messages))
        return run.each_increment(
            messages,
            lambda df, step: self._table.upsert(
                _summarise(repartition_small_scan(df)), step
            ),
        )

    def read(self) -> DataFrame:
        """Return each account's flattened fields, first and last seen timestamps, and occurrence count."""
        return self._table.read().select(*LEAVES, "first_seen", "last_seen", "n_seen")


def announce_new_accounts(
    messages: DataFrame, documents: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Append one row for each account missing from `documents`, in the micro-batch where it first appears.

    The output table holds the deduplication state: accounts already in it or in `documents` are skipped.
    """
    accounts = (
        topic_persons(messages, ["uuid", "email"])
        .where("uuid IS NOT NULL")
        .select("uuid", *LOG_ORDER, "email")
    )
    stored_ids = flatten_documents(documents, ["uuid"]).select("uuid")

    def append_new_accounts(batch_df: DataFrame, step: Step) -> None:
        known_ids = stored_ids.union(store.read(NEW_ACCOUNTS).select("uuid")).distinct()
        with staged(latest_per_key(batch_df, ["uuid"], LOG_ORDER)) as batch_accounts:
            # Spark broadcasts a small micro-batch, so the known accounts are scanned but never shuffled.
            matched_ids = known_ids.join(batch_accounts, "uuid", "left_semi")
            store.append(
                NEW_ACCOUNTS,
                batch_accounts.join(matched_ids, "uuid", "left_anti"),
                step,
            )

    store.create(NEW_ACCOUNTS, accounts.schema)
    return run.each_increment(accounts, append_new_accounts)
