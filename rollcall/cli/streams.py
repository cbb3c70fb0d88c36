"""Streaming commands that consume API responses or the topic and resume from their checkpoint on restart."""

from rollcall.jobs.loading import Stores
from rollcall.streaming import accounts
from rollcall.streaming import ingest as streams
from rollcall.streaming.delays import PublishDelays
from rollcall.streaming.outages import Outages
from rollcall.streaming.runner import DEFAULT_TRIGGER_INTERVAL, StreamRun
from rollcall.streaming.windows import LoadCounts, RejectRates


def _make_stream_run(checkpoint: str, once: bool) -> StreamRun:
    return StreamRun(checkpoint, every=None if once else DEFAULT_TRIGGER_INTERVAL)


def ingest(
    topic,
    archive,
    tables,
    collection,
    checkpoint,
    rejects=None,
    suppressed=None,
    once=False,
):
    """Stream the topic into the archive, tables and collection, loading each message exactly once."""
    stores = Stores(archive, tables, collection, rejects, suppressed)
    streams.ingest(
        topic.stream(), stores, _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_publish(responses, topic, rejects, checkpoint, once=False):
    """Publish responses as they arrive, once per accepted request."""
    streams.publish(
        responses.stream(), topic, rejects, _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_dedupe(topic, output_topic, checkpoint, once=False):
    """Copy messages to the output topic, dropping duplicates caused by producer retries."""
    streams.drop_retries(
        topic.stream(), output_topic, _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_archive(topic, output, checkpoint, once=False):
    """Append topic messages, with their offsets and timestamps, to date-partitioned Parquet."""
    streams.archive_by_day(
        topic.stream(), output, _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_current_people(topic, store, checkpoint, once=False):
    """Maintain a table of the latest record for each account."""
    accounts.CurrentPeople(store).follow(
        topic.stream(), _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_new_accounts(topic, collection, store, checkpoint, once=False):
    """Emit accounts that are not yet in the collection."""
    accounts.announce_new_accounts(
        topic.stream(), collection.read(), store, _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_load_counts(topic, store, checkpoint, once=False):
    """Maintain a table of message and document counts per five-minute window."""
    LoadCounts(store).follow(
        topic.stream(), _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_reject_rate(topic, store, checkpoint, once=False):
    """Maintain a table of the fraction of messages that load no records, over a one-hour sliding window."""
    RejectRates(store).follow(
        topic.stream(), _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_publish_delays(responses, topic, store, checkpoint, once=False):
    """Maintain a table of the publish latency of each accepted response."""
    PublishDelays(store).follow(
        responses.stream(), topic.stream(), _make_stream_run(checkpoint, once)
    ).awaitTermination()


def stream_api_outages(responses, store, checkpoint, once=False):
    """Maintain a table of API outages."""
    Outages(store).follow(
        responses.stream(), _make_stream_run(checkpoint, once)
    ).awaitTermination()
