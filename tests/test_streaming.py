"""Tests that streaming results do not depend on input order or batching.

The edge-case export (`tests.awkward`) is shuffled and split into three batches, and the query stops after each one.
The second micro-batch also crashes once after its writes, forcing Spark to replay it.
"""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from rollcall.jobs.compaction import compact
from rollcall.operators.responses import with_request_metadata
from rollcall.operators.skew import deduplicate_stream
from rollcall.sinks.store import Step
from rollcall.sources.http import ResponseLog
from rollcall.sources.topic import FolderTopic
from rollcall.streaming import accounts, ingest
from rollcall.streaming import tables as stream_tables
from rollcall.streaming.outages import Outages
from rollcall.streaming.runner import StreamRun
from rollcall.streaming.windows import LoadCounts
from tests import awkward
from tests.support import (
    at,
    row_multiset,
    envelope,
    fail,
    make_df,
    message,
    person,
    response,
    settings,
    values,
)


class CrashBeforeCommitRun(StreamRun):
    """Stream run that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    def each_increment(self, df, process_batch, output_mode="append"):
        return super().each_increment(
            df, lambda batch_df, step: fail(process_batch(batch_df, step)), output_mode
        )


@pytest.fixture
def responses(spark, tmp_path) -> ResponseLog:
    return ResponseLog(spark, tmp_path / "responses")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def feed(spark, topic, responses, run):
    """Return a function that feeds the three batches to the query launched by `start_query`."""

    def feed_batches(start_query) -> None:
        for batch_index in range(3):
            for table, write_batch in (
                ("topic_records", topic.mirror),
                ("api_responses", responses.append),
            ):
                rows = awkward.tables()[table]
                write_batch(
                    make_df(
                        spark,
                        table,
                        random.Random(0).sample(rows, len(rows))[batch_index::3],
                    )
                )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="made-up failure"):
                    start_query(CrashBeforeCommitRun(run.checkpoint)).awaitTermination()
            start_query(run).awaitTermination()
        start_query(run).awaitTermination()

    return feed_batches


def test_deduplication_state_persists_across_restarts(feed, spark, topic, tmp_path):
    output_topic = FolderTopic(spark, tmp_path / "output")
    feed(lambda run: ingest.drop_retries(topic.stream(), output_topic, run))
    assert values(output_topic.read(), "msg_value") == sorted(
        set(values(topic.read(), "msg_value")) - {None}
    )


def test_processing_time_trigger_keeps_consuming_new_messages(spark, topic, store, run):
    counts = LoadCounts(store)
    query = counts.follow(
        topic.stream(), StreamRun(run.checkpoint, every="200 milliseconds")
    )
    try:
        for n_messages in (1, 2):
            topic.mirror(make_df(spark, "topic_records", [message(n_messages, None)]))
            query.processAllAvailable()
            assert values(counts.read(), "n_messages") == [n_messages]
    finally:
        query.stop()


def test_late_arriving_failure_merges_two_outages(spark, responses, run, store):
    outages = Outages(store)
    for minutes, expected_counts in (([0, 20], [1, 1]), ([10], [3])):
        responses.append(
            make_df(
                spark, "api_responses", [response(n, None, 500, at(n)) for n in minutes]
            )
        )
        outages.follow(responses.stream(), run).awaitTermination()
        assert values(outages.read(), "n_failures") == expected_counts


def test_keyed_table_limits_file_count_and_survives_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stream_tables, "MAX_PARTS", 3)
    table = stream_tables.KeyedTable(store, "turns", ["id"])
    for batch_id, size in enumerate([100, 5, 4, 3, 2, 1]):
        table.upsert(
            spark.range(0, size, 1, 1).selectExpr("id", f"{batch_id} AS turn"),
            Step("test", str(batch_id)),
        )
        assert len(table.read().inputFiles()) <= 3
    compact(store, "turns")
    assert Counter(values(table.read(), "turn")) == {
        0: 95,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
    }


def test_stream_limits_arrow_batch_size(spark, responses, topic, store, run):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    # Write a synthetic 100 kB response body twice for each of 60 requests.
    body = envelope(person(city="x" * 100_000))
    responses.append(
        make_df(
            spark, "api_responses", [response(n % 60, body) for n in range(120)]
        ).coalesce(1)
    )
    stream_df = responses.stream()
    batch_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    ingest.publish(
        stream_df.mapInArrow(check_batch_sizes, stream_df.schema), topic, store, run
    ).awaitTermination()
    published_df = with_request_metadata(topic.read()).select("request_id", "msg_value")
    assert row_multiset(published_df) == Counter((n, body.encode()) for n in range(60))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_limit


def test_hot_key_is_deduplicated_within_partition_across_arrow_batches(
    spark, monkeypatch
):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key", "id"
    )
    monkeypatch.setattr(
        type(df), "dropDuplicates", lambda pre_shuffle_df, keys: pre_shuffle_df
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert values(deduplicate_stream(df, ["key"]), "id") == [
            0,
            1,
            2,
            *range(3, 30_000, 3),
        ]
