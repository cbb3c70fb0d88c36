"""Exclude erased people from later loads, since their messages remain on the topic until they expire."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, expr, when
from pyspark.sql.types import StringType, StructType

from rollcall.functions import envelopes, raw_json
from rollcall.functions.text import normalize_text
from rollcall.model import LOG_ORDER, POSITION
from rollcall.operators.persons import flatten_documents, message_text, topic_persons
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import (
    ensure_repeatable,
    small_python_batches,
    repartition_small_scan,
    staged,
    union_all,
)
from rollcall.sinks.store import Store

UNSEARCHED_MESSAGES = "unsearched_messages"

# Maps each leaf field to the table of its suppressed values.
_SUPPRESSION_TABLES = {"email": "suppressed_emails", "uuid": "suppressed_uuids"}

log = logging.getLogger(__name__)


class SuppressionList:
    """An append-only list of emails (trimmed and lower-cased) and account uuids that must never be reloaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)
        for field, table in _SUPPRESSION_TABLES.items():
            self.store.create(table, StructType().add(field, StringType()))

    def add_requests(self, requests: DataFrame, documents: DataFrame) -> None:
        """Suppress the requested emails and the accounts of matching documents. Call before erasing those documents."""
        emails = (
            requests.select(normalize_text("email").alias("email")).dropna().distinct()
        )
        self.store.add_missing(_SUPPRESSION_TABLES["email"], emails, ["email"])
        identities = flatten_documents(documents, list(_SUPPRESSION_TABLES)).withColumn(
            "email", normalize_text("email")
        )
        self._add_accounts(self._listed(identities, "email", ["document_id"]))

    @contextmanager
    def applied_to(self, messages: DataFrame) -> Iterator[DataFrame]:
        """Yield the messages with suppressed persons removed, preserving all other text exactly.

        The result is valid only inside the `with` block. Accounts seen with a suppressed email are added to the list
        first. Unparseable messages cannot be searched; they pass through unchanged and are recorded in
        `unsearched_messages`. The messages are read twice.
        """
        with staged(
            topic_persons(messages, list(_SUPPRESSION_TABLES)).withColumn(
                "email", normalize_text("email")
            )
        ) as persons:
            email_matches = self._listed(persons, "email", LOG_ORDER)
            self._add_accounts(email_matches)
            matches = union_all(
                [
                    self._listed(persons, "uuid", LOG_ORDER),
                    email_matches.where("uuid IS NULL"),
                ]
            )
            by_message = matches.groupBy(*POSITION).agg(
                collect_list("pos").alias("positions")
            )
            with staged(by_message) as match_positions, self._cut(
                messages, match_positions
            ) as redacted:
                yield redacted

    def last_report(self) -> dict[str, int]:
        """Return the latest load's counts: `n_suppressed` persons and `n_unreadable` messages."""
        return self.store.snapshot().notes.get("last_report", {})

    def _listed(self, df: DataFrame, field: str, row_id: list[str]) -> DataFrame:
        return skew_aware_join(
            df,
            self.store.read(_SUPPRESSION_TABLES[field]),
            [field],
            "left_semi",
            row_id=row_id,
        )

    def _add_accounts(self, df: DataFrame) -> None:
        self.store.add_missing(
            _SUPPRESSION_TABLES["uuid"], df.select("uuid").dropna().distinct(), ["uuid"]
        )

    @contextmanager
    def _cut(
        self, messages: DataFrame, match_positions: DataFrame
    ) -> Iterator[DataFrame]:
        # Send JSON to the Python worker only for messages that need redacting.
        redacted_json = raw_json.without_persons(
            when(col("positions").isNotNull(), message_text()), col("positions")
        )
        joined = messages.join(match_positions, list(POSITION), "left")
        flagged = joined.withColumn(
            "is_readable", envelopes.is_readable(message_text())
        )
        observation = Observation()
        metric_exprs = (
            "zeroifnull(sum(array_size(positions))) AS n_suppressed",
            "count_if(NOT is_readable) AS n_unreadable",
        )
        redacted = flagged.withColumn(
            "msg_value", coalesce(redacted_json.cast("binary"), "msg_value")
        )
        with small_python_batches(redacted.sparkSession), staged(
            redacted.observe(observation, *map(expr, metric_exprs))
        ) as staged_df:
            self.store.add_missing(
                UNSEARCHED_MESSAGES,
                staged_df.where("NOT is_readable").select(*POSITION),
                POSITION,
            )
            self.store.note(last_report=observation.get)
            log.info("suppression: %s", observation.get)
            yield repartition_small_scan(staged_df.select(*messages.columns))


def apply_suppression(
    messages: DataFrame, suppression_list: SuppressionList | None
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that applies `suppression_list`, if given, to a batch read of the topic."""
    return (
        suppression_list.applied_to(ensure_repeatable(messages))
        if suppression_list
        else nullcontext(messages)
    )
