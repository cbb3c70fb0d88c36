"""Streaming sessionisation of failed API requests into outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.clock import MINUTE, period_number
from rollcall.operators.ordering import Ordered, running_max, running_sum
from rollcall.operators.responses import is_accepted
from rollcall.operators.skew import deduplicate_stream
from rollcall.sinks.store import Step, Store
from rollcall.streaming.runner import StreamRun

OUTAGE_GAP = 10 * MINUTE

_OUTAGES = "outages"


def merge_outages(intervals: DataFrame) -> DataFrame:
    """Merge failure intervals that overlap or are at most `OUTAGE_GAP` apart.

    Intervals that start in the same `OUTAGE_GAP`-wide time bucket always belong to the same outage, so a burst of any
    size is pre-aggregated to one row per bucket before sorting.
    """
    starts_outage = expr(
        f"(unix_micros(first_failure) - unix_micros(reach) <= {OUTAGE_GAP}) IS NOT TRUE"
    )
    ordered = (
        Ordered.by(
            _total_by(intervals, period_number("first_failure", OUTAGE_GAP)),
            [],
            ["first_failure"],
        )
        .with_earlier(reach=running_max("last_failure"))
        .with_columns(starts=starts_outage.cast("int"))
        .with_earlier(n_earlier=running_sum("starts"))
    )
    return _total_by(ordered.rows, col("n_earlier") + col("starts"))


def _total_by(intervals: DataFrame, group_key: Column) -> DataFrame:
    totals = intervals.groupBy(group_key.alias("_group")).agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("n_failures").alias("n_failures"),
        F.sum("n_no_response").alias("n_no_response"),
    )
    return totals.drop("_group")


class Outages:
    """Maintains a table with one row per outage.

    A late failure can bridge two outages of any age, which a session window with a watermark would miss. Instead, each
    micro-batch is merged with the existing rows (at most one per ten minutes) and the result overwrites the table.
    """

    def __init__(self, store: Store):
        self._store = store

    def follow(self, responses: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that updates the table from the response stream, deduplicating failures by `request_id`."""
        failures = responses.where(~is_accepted()).selectExpr(
            "request_id",
            "requested_at AS first_failure",
            "requested_at AS last_failure",
            "1L AS n_failures",
            "bigint(status IS NULL) AS n_no_response",
        )
        deduplicated = deduplicate_stream(failures, ["request_id"]).drop("request_id")
        self._store.create(_OUTAGES, deduplicated.schema)
        return run.each_stateful_increment(deduplicated, self._record)

    def _record(self, failures: DataFrame, step: Step) -> None:
        with self._store.transaction(step) as txn:
            if not txn.has_applied(step) and not failures.isEmpty():
                txn.replace(
                    _OUTAGES, merge_outages(txn.read(_OUTAGES).unionByName(failures))
                )

    def read(self) -> DataFrame:
        """Return each outage's first and last failure times, failure count, and count of requests with no response."""
        return self._store.read(_OUTAGES)
