"""Tests for archive compaction and response publishing. All messages are synthetic."""

import json
from collections import Counter

import pytest
from rollcall.jobs.compaction import compact
from rollcall.jobs.publishing import REJECTED_RESPONSES, publish_responses
from rollcall.jobs.schedule import run_once
from rollcall.sinks.archive import LINES, DatedArchive
from rollcall.sinks.store import Transaction
from tests.support import (
    at,
    row_multiset,
    data_files,
    envelope,
    fail,
    make_df,
    lines_on_disk,
    message,
    person,
    response,
    values,
)

TWO_PERSON_ENVELOPE = envelope(person(uuid="a"), person(uuid="b"))


@pytest.fixture
def dated(spark, tmp_path) -> DatedArchive:
    """Return an archive with three identical appends, each spanning two date partitions."""
    archive = DatedArchive(spark, tmp_path / "dated")
    texts = ["\ufeffmarked", "", "x" * 100, "y" * 100]
    messages_df = make_df(
        spark,
        "topic_records",
        [message(n, text, at(days=n % 2)) for n, text in enumerate(texts)],
    )
    for _ in range(3):
        archive.append_messages(messages_df)
    assert Counter(values(archive.read(), "json_value")) == dict.fromkeys(texts, 3)
    return archive


def test_compaction_preserves_lines_in_their_date_partitions(dated):
    lines = row_multiset(dated.read())
    assert [
        file_counts.after
        for file_counts in compact(dated.store, LINES, target_bytes=200).values()
    ] == [2, 2]
    assert compact(dated.store, LINES) == {"2025-04-18": (2, 1), "2025-04-19": (2, 1)}
    version = dated.store.snapshot().version
    compact(dated.store, LINES)
    assert dated.store.snapshot().version == version
    assert row_multiset(dated.read()) == lines


def test_compaction_leaves_one_directory_and_file_per_partition(dated, tmp_path):
    compact(dated.store, LINES)
    partition_dirs = sorted((tmp_path / "dated" / LINES).iterdir())
    assert [path.name for path in partition_dirs] == [
        "event_date=2025-04-18",
        "event_date=2025-04-19",
    ]
    assert [
        (len(data_files(path)), len(lines_on_disk(path))) for path in partition_dirs
    ] == [(1, 6), (1, 6)]


def test_interrupted_compaction_does_not_lose_or_duplicate_lines(dated, monkeypatch):
    lines = row_multiset(dated.read())
    monkeypatch.setattr(Transaction, "remove", fail)
    # Disable rollback to simulate a killed process, which cannot clean up.
    monkeypatch.setattr(Transaction, "roll_back", lambda self: None)
    with pytest.raises(OSError):
        compact(dated.store, LINES)
    assert row_multiset(dated.read()) == lines


def test_publishing_preserves_existing_messages_and_records_rejections(
    spark, topic, store
):
    response_rows = [
        response(1, "{\n}"),
        response(1, "{\n}"),
        response(2, TWO_PERSON_ENVELOPE, status=201),
        response(3, "<html>"),
    ]
    responses_df = make_df(spark, "api_responses", response_rows)
    assert [publish_responses(responses_df, topic, store) for _ in range(2)] == [1, 1]
    published_df = topic.read().select("msg_offset", "msg_key", "msg_value")
    assert sorted(row_multiset(published_df)) == [(0, None, b"{ }"), (1, None, b"{ }")]
    assert values(store.read(REJECTED_RESPONSES), "reason") == [
        "bad_json",
        "bad_status",
    ]
