"""Resume message delivery to each sink from its last committed offsets."""

from collections.abc import Mapping, Sequence
from itertools import batched
from math import ceil
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    explode,
    expr,
    lit,
    when,
)

from rollcall.functions import envelopes
from rollcall.operators.persons import message_text
from rollcall.runtime import (
    checkpoint,
    collect_control,
    control_frame,
    run_in_parallel,
    ensure_repeatable,
)
from rollcall.sinks.store import Store

OFFSETS = "offsets"
OFFSETS_SCHEMA = "sink string, msg_partition int, next_offset bigint"

_KEYS = ["sink", "msg_partition"]
_IS_PENDING = "coalesce(msg_offset >= next_offset, true)"
_MAX_SCAN_BOUNDS = 32


def sink_table_name(sink: str) -> str:
    """Return the name of a sink's output table."""
    return f"delivered_{quote(sink, safe='')}"


def resume_sinks(messages: DataFrame, store: Store) -> DataFrame:
    """For each sink in the store's `offsets` table, append the messages at or after its committed offsets.

    Offsets and messages are committed atomically, so a failure neither skips nor duplicates a message. Returns one
    row per sink and topic partition; `maybe_lost` means that messages expired before the sink consumed them.
    """
    messages = ensure_repeatable(messages)
    with store.transaction() as txn:
        offset_rows = collect_control(txn.read(OFFSETS).select(*_KEYS, "next_offset"))
        offsets = control_frame(store.spark, offset_rows, OFFSETS_SCHEMA)
        prefilters = {
            sink: _pending_prefilter(sink, offset_rows)
            for sink in {row.sink for row in offset_rows}
        }

        def append_pending(sink: str) -> int:
            sink_offsets = broadcast(offsets.where(col("sink") == sink))
            pending = (
                messages.where(prefilters[sink])
                .join(sink_offsets, "msg_partition", "left")
                .where(_IS_PENDING)
            )
            return txn.append(sink_table_name(sink), pending.select(*messages.columns))

        run_in_parallel(store.spark, append_pending, prefilters)
        report = checkpoint(_compute_backlog(messages, offsets, prefilters))
        txn.replace(
            OFFSETS,
            offsets.join(report, _KEYS, "left_anti").unionByName(
                report.select(*offsets.columns)
            ),
        )
    return report


def _pending_prefilter(sink: str, offset_rows: Sequence[Row]) -> Column:
    """Build a pushdown predicate that keeps all of a sink's pending messages and skips most consumed ones.

    Partitions with similar offsets share one lower bound, which caps the number of clauses for any partition count.
    """
    sink_offsets = sorted(
        (row.next_offset, row.msg_partition) for row in offset_rows if row.sink == sink
    )
    bounds = []
    for group in batched(sink_offsets, ceil(len(sink_offsets) / _MAX_SCAN_BOUNDS)):
        next_offsets, partitions = zip(*group, strict=True)
        bounds.append(
            f"(msg_partition NOT IN ({', '.join(map(str, partitions))}) OR msg_offset >= {next_offsets[0]}L)"
        )
    return expr(" AND ".join(bounds))


def _compute_backlog(
    messages: DataFrame, offsets: DataFrame, prefilters: Mapping[str, Column]
) -> DataFrame:
    """Compute the backlog and next offset per sink and partition. Each message is parsed once for all sinks."""
    needs_parsing = array_contains(array(lit(False), *prefilters.values()), True)
    with_counts = messages.withColumn(
        "n_persons", when(needs_parsing, envelopes.person_count(message_text()))
    )
    per_sink = with_counts.withColumn(
        "sink", explode(lit(list(prefilters)).cast("array<string>"))
    )
    flagged = per_sink.join(broadcast(offsets), _KEYS, "left").withColumn(
        "is_due", expr(_IS_PENDING)
    )
    return flagged.groupBy(*_KEYS).agg(
        expr("count_if(is_due) AS n_messages"),
        expr("sum(if(is_due, n_persons, 0)) AS n_persons"),
        expr("min(msg_time) FILTER (WHERE is_due) AS oldest_time"),
        expr("greatest(max(msg_offset) + 1, max(next_offset)) AS next_offset"),
        expr("coalesce(max(next_offset) < min(msg_offset), false) AS maybe_lost"),
    )
