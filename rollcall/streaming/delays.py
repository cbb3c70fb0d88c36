"""Measure the publish latency of each accepted response by matching the response stream to the topic stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions import envelopes
from rollcall.functions.clock import MINUTE
from rollcall.operators.ordering import Ordered, running_min, running_sum
from rollcall.operators.persons import message_text
from rollcall.operators.responses import is_accepted
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import staged
from rollcall.sinks.store import Step, Store
from rollcall.streaming.runner import StreamRun
from rollcall.streaming.tables import KeyedTable, MergedTable

# Three retries, five minutes apart.
RETRY_PERIOD = 15 * MINUTE


def match_requests(events: DataFrame) -> DataFrame:
    """Match each request in `events` to messages with the same batch token sent at most `RETRY_PERIOD` after it.

    A join would produce a Cartesian product of requests and messages per token. Instead, each request is exploded into
    two window boundary rows and each token's events are sorted newest first. The match count is the difference between
    the running message counts at the two boundaries. `turn` breaks timestamp ties, sorting messages (1) between the
    window end (0) and start (2) so that both bounds are inclusive.
    """
    sort_keys = f"""CASE WHEN request_id IS NULL THEN array(struct(-time AS age, 1 AS turn))
        ELSE array(struct(-time - {RETRY_PERIOD} AS age, 0 AS turn), struct(-time AS age, 2 AS turn)) END"""
    exploded = events.selectExpr(
        "*",
        f"inline({sort_keys})",
        "CASE WHEN request_id IS NULL THEN time END AS sent",
    )
    ordered = Ordered.by(
        exploded, ["batch"], ["age", "turn", "request_id"]
    ).with_earlier(n_later=running_sum("n_messages"), next_sent=running_min("sent"))
    requests = ordered.rows.where("request_id IS NOT NULL").groupBy(
        "request_id", "time"
    )
    matches = requests.agg(
        expr("sum(if(turn = 2, n_later, -n_later)) AS n_matches"),
        F.min("next_sent").alias("first_sent"),
    )
    return matches.selectExpr(
        "request_id",
        "time",
        "n_matches",
        "if(n_matches > 0, first_sent - time, null) AS delay_us",
        "n_matches = 0 AS overdue",
    )


def _merge_events(events: DataFrame) -> DataFrame:
    return events.groupBy("batch", "time", "request_id").agg(
        F.sum("n_messages").alias("n_messages")
    )


class PublishDelays:
    """Maintains a table of each accepted request's matching message count, publish delay and overdue flag.

    Either side may arrive first or arbitrarily late, so both are stored in a table as compact (token, time) events
    rather than in stream-stream join state. Each micro-batch recomputes matches only for its own tokens, around its
    own time range.
    """

    name = "publish_delays"

    def __init__(self, store: Store):
        self._events = MergedTable(store, "publish_events", _merge_events)
        self._delays = KeyedTable(store, self.name, ["request_id"])

    def follow(
        self, responses: DataFrame, messages: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start a query that updates the table from the response and topic streams."""
        request_events = responses.where(is_accepted()).select(
            envelopes.extract_batch_token(col("body")),
            unix_micros("requested_at"),
            "request_id",
            lit(0),
        )
        message_events = messages.select(
            envelopes.extract_batch_token(message_text()),
            unix_micros("msg_time"),
            lit(None),
            lit(1),
        )
        events = request_events.union(message_events).toDF(
            "batch", "time", "request_id", "n_messages"
        )
        self._events.create(_merge_events(events))
        self._delays.create(
            events.selectExpr(
                "request_id", "0L AS n_matches", "0L AS delay_us", "true AS overdue"
            )
        )
        return run.each_increment(events, self._record)

    def _record(self, batch_df: DataFrame, step: Step) -> None:
        # Filter out null tokens after staging, since filtering earlier would parse the events twice.
        with staged(_merge_events(batch_df)) as events:
            valid_events = events.where("batch IS NOT NULL")
            min_time, max_time = valid_events.select(
                F.min("time"), F.max("time")
            ).first()
            if min_time is not None:
                self._events.upsert(valid_events, step)
                self._rematch(
                    valid_events.select("batch").distinct(), min_time, max_time, step
                )

    def _rematch(
        self, tokens: DataFrame, min_time: int, max_time: int, step: Step
    ) -> None:
        events = self._events.read().where(
            col("time").between(min_time - RETRY_PERIOD, max_time + RETRY_PERIOD)
        )
        with staged(
            skew_aware_join(
                events, tokens, ["batch"], "left_semi", row_id=["time", "request_id"]
            )
        ) as affected:
            # Skip requests after `max_time`: their matches cannot have changed, and some may not have been read.
            self._delays.upsert(
                match_requests(affected).where(col("time") <= max_time).drop("time"),
                step,
            )

    def read(self) -> DataFrame:
        """Return `n_matches`, `delay_us` and `overdue` for each `request_id`."""
        return self._delays.read()
