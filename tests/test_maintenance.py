"""Tests for the output and idempotency of maintenance jobs. All person records are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from rollcall.analytics.sketches import estimate_accounts_between
from rollcall.functions import raw_json
from rollcall.jobs import (
    backfill,
    derived,
    erasure,
    evolution,
    quality,
    recovery,
    repair,
    resume,
    upserts,
)
from rollcall.jobs.suppression import SuppressionList
from rollcall.operators.persons import stored_accounts
from rollcall.runtime import control_frame
from rollcall.sinks.store import Transaction
from tests.support import (
    at,
    row_multiset,
    make_documents_df,
    envelope,
    make_erasures_df,
    fail,
    make_df,
    make_lines_df,
    message,
    make_messages_df,
    person,
    records,
    values,
)


def create_daily_messages(spark, *texts):
    """Return a DataFrame with one message per day, starting on 18 April 2025."""
    return make_df(
        spark,
        "topic_records",
        [message(n, text, at(days=n)) for n, text in enumerate(texts)],
    )


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, store):
    messages_df = make_messages_df(spark, b"\xff{", envelope(), None)
    assert [quality.quarantine_messages(messages_df, store) for _ in range(2)] == [2, 0]
    quarantined_df = store.read(quality.QUARANTINED_MESSAGES).select(
        "msg_offset", "msg_value", "reason"
    )
    assert sorted(row_multiset(quarantined_df)) == [
        (0, b"\xff{", "broken_json"),
        (2, None, "null_value"),
    ]


def test_each_person_is_either_clean_or_quarantined(spark, store):
    valid_fields = {
        "first_name": "A",
        "last_name": "B",
        "email": "a@mail.example",
        "dob_date": "1990-01-15",
    }
    messages_df = make_messages_df(
        spark,
        envelope(
            person(uuid="good", **valid_fields),
            person(uuid="bad", dob_age=3, **valid_fields),
        ),
    )
    for _ in range(2):
        assert quality.validate_people(messages_df, store) == {
            quality.CLEAN_PEOPLE: 1,
            quality.QUARANTINED_PEOPLE: 1,
        }
    assert values(store.read(quality.CLEAN_PEOPLE), "uuid") == ["good"]
    assert values(store.read(quality.QUARANTINED_PEOPLE), "rules") == [["age_mismatch"]]


def test_archive_replay_is_idempotent(spark, collection):
    duplicate_envelope = envelope(person(uuid="a"), person(uuid="a"))
    lines_df = make_lines_df(
        spark,
        duplicate_envelope,
        duplicate_envelope,
        "",
        "{broken",
        "{broken",
        envelope(),
    )
    assert recovery.replay_archive(lines_df, collection) == recovery.ReplayResult(
        n_documents=2, n_unreadable_lines=3
    )
    document_ids = values(collection.read(), "document_id")
    recovery.replay_archive(lines_df.repartition(3), collection)
    assert values(collection.read(), "document_id") == document_ids


def test_archive_merge_preserves_expired_lines_and_is_idempotent(spark, archive):
    archive.replace(make_lines_df(spark, "expired", "both"))
    messages_df = make_messages_df(spark, "both", "both", "new", None)
    assert [recovery.merge_archive(messages_df, archive) for _ in range(2)] == [2, 0]
    assert values(archive.read(), "json_value") == ["both", "both", "expired", "new"]


def test_backfill_overwrites_only_target_partition(spark, store):
    def list_second_day_files() -> set[str]:
        return {
            file
            for file in store.read(backfill.DATED_PEOPLE).inputFiles()
            if "=2025-04-19/" in file
        }

    messages_df = create_daily_messages(spark, *[envelope(person(postcode="007"))] * 2)
    backfill.write_dated_people(messages_df, store)
    files_before = list_second_day_files()
    assert [
        backfill.backfill_day(messages_df, store, date(2025, 4, 18)) for _ in range(2)
    ] == [1, 1]
    assert backfill.backfill_day(make_messages_df(spark), store, date(2025, 4, 19)) == 0
    people_df = store.read(backfill.DATED_PEOPLE).select("event_date", "postcode")
    assert sorted(row_multiset(people_df).elements()) == [
        (date(2025, 4, 18), "007"),
        (date(2025, 4, 19), None),
    ]
    assert list_second_day_files() == files_before != set()


def test_offsets_commit_atomically_with_delivered_messages(spark, store, monkeypatch):
    offsets = [("ahead", 0, 2), ("behind", 5, 9)]
    store.replace(resume.OFFSETS, control_frame(spark, offsets, resume.OFFSETS_SCHEMA))
    messages_df = make_messages_df(spark, "a", None, "c")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "append", fail)
        resume.resume_sinks(messages_df, store)
    assert sorted(row_multiset(store.read(resume.OFFSETS))) == offsets

    assert [
        values(resume.resume_sinks(messages_df, store), "n_messages") for _ in range(2)
    ] == [[1, 3], [0, 0]]
    assert values(store.read(resume.sink_table_name("ahead")), "msg_offset") == [2]
    assert values(store.read(resume.sink_table_name("behind")), "msg_offset") == [
        0,
        1,
        2,
    ]
    assert sorted(row_multiset(store.read(resume.OFFSETS))) == [
        ("ahead", 0, 3),
        ("behind", 0, 3),
        ("behind", 5, 9),
    ]


def test_resume_handles_thousands_of_topic_partitions(spark, store):
    offsets = [("only", partition, partition % 4) for partition in range(4000)]
    store.replace(resume.OFFSETS, control_frame(spark, offsets, resume.OFFSETS_SCHEMA))
    messages_df = make_df(
        spark,
        "topic_records",
        [message(2, None, partition=partition) for partition in range(4001)],
    )
    assert sum(values(resume.resume_sinks(messages_df, store), "n_messages")) == 3001
    assert values(store.read(resume.sink_table_name("only")), "msg_partition") == [
        n for n in range(4001) if n % 4 != 3
    ]


def test_erasure_deletes_all_documents_for_account(spark, collection):
    matching_documents = [
        {"uuid": "a", "email": "old@mail.example"},
        {"uuid": "a"},
        {"email": "OLD@mail.example"},
    ]
    collection.append(make_documents_df(spark, *matching_documents, {"uuid": "b"}, {}))
    requests_df = make_erasures_df(spark, "old@mail.example", "")
    assert [
        erasure.erase_documents(collection, requests_df).count() for _ in range(2)
    ] == [3, 0]
    assert values(collection.read().select("login.uuid"), "uuid") == [None, "b"]


def test_erasure_rewrites_archive_and_reports_unparseable_lines(spark, archive, store):
    retained_json = '{"email": "stay@mail.example", "weight": 1.50, "nat": "\\u00c5"}'
    truncated_line = '{"results": [{"email": "go@mail.example"}'
    archive.replace(
        make_lines_df(
            spark,
            f'{{"results": [{{"email": "GO@mail.example"}}, {retained_json}]}}',
            truncated_line,
        )
    )
    requests_df = make_erasures_df(spark, "go@mail.example")
    removed_counts = [
        values(erasure.erase_from_archive(archive, requests_df, store), "n_removed")
        for _ in range(2)
    ]
    assert removed_counts == [[0, 1], [0, 0]]
    assert values(archive.read(), "json_value") == [
        truncated_line,
        f'{{"results": [{retained_json}]}}',
    ]
    assert values(store.read(erasure.UNSEARCHED_LINES), "reason") == ["broken_json"]


def test_rewrite_fails_on_concurrent_append_without_data_loss(spark, collection):
    with pytest.raises(FileExistsError), collection.rewriting() as rewrite:
        collection.append(make_documents_df(spark, {"uuid": "meanwhile"}))
        rewrite.replace(make_documents_df(spark, {"uuid": "stale"}))
    assert values(collection.read().select("login.uuid"), "uuid") == ["meanwhile"]


def test_document_upsert_is_idempotent(spark, collection, store):
    collection.append(
        make_documents_df(
            spark,
            {"uuid": "known", "cell": "1"},
            {"uuid": "other"},
            {"cell": "nameless"},
        )
    )
    messages_df = make_messages_df(
        spark, envelope(person(uuid="known", cell="2"), person(uuid="new"), None)
    )
    assert values(
        upserts.upsert_documents(messages_df, collection, store), "action"
    ) == ["inserted", "kept", "updated"]
    upserted_rows = records(collection.read().orderBy("document_id"))
    assert values(
        upserts.upsert_documents(messages_df, collection, store), "action"
    ) == ["kept", *["unchanged"] * 2]
    assert records(collection.read().orderBy("document_id")) == upserted_rows
    assert values(store.read(upserts.WITHOUT_ACCOUNT), "cell") == [None, "nameless"]


def test_dedupe_removes_duplicates_and_preserves_nested_schema(spark, collection):
    documents_df = make_documents_df(
        spark, {"uuid": "a"}, {"uuid": "a", "city": None}, {"uuid": "A"}
    )
    collection.append(documents_df)
    assert [
        values(repair.dedupe_documents(collection), "n_copies") for _ in range(2)
    ] == [[1, 2], [1, 1]]
    assert collection.read().dtypes == documents_df.dtypes


def test_each_account_is_mapped_to_its_master_record(spark, store):
    linked_accounts = [
        {"uuid": "c", "email": "x@mail.example"},
        {"uuid": "b", "email": "X@mail.example", "cell": "1-2"},
    ]
    documents_df = make_documents_df(
        spark,
        *linked_accounts,
        {"uuid": "a", "cell": "(12)"},
        {"uuid": "d", "email": "12"},
    )
    assert derived.write_golden_records(documents_df, store) == {
        derived.MASTER_PEOPLE: 2,
        derived.ACCOUNT_MAP: 4,
    }
    assert dict(row_multiset(store.read(derived.ACCOUNT_MAP)).keys()) == {
        "a": "a",
        "b": "a",
        "c": "a",
        "d": "d",
    }


def test_saved_sketches_estimate_any_date_range_after_messages_expire(spark, store):
    messages_df = create_daily_messages(
        spark,
        *(
            envelope(*(person(uuid=uuid) for uuid in uuids))
            for uuids in ("ab", "bc", "d")
        ),
    )
    derived.update_account_sketches(messages_df.where("msg_offset < 2"), store)
    assert (
        derived.update_account_sketches(messages_df.where("msg_offset > 0"), store) == 3
    )
    sketches_df = store.read(derived.ACCOUNT_SKETCHES)
    assert values(sketches_df, "n_persons") == [1, 2, 2]
    for start_day, end_day, n_accounts in [
        (18, 19, 3),
        (19, 20, 3),
        (18, 20, 4),
        (1, 2, 0),
    ]:
        assert (
            estimate_accounts_between(
                sketches_df, date(2025, 4, start_day), date(2025, 4, end_day)
            )
            == n_accounts
        )


def test_schema_evolution_preserves_new_fields_and_conflicting_types(spark, collection):
    archived = {
        **person(cell="1", postcode="AB1"),
        "Email": "shouted",
        "rank": 1,
        "tags": [{"on": True}],
        "a b": 2**40,
    }
    incoming = {
        **person(cell="2", postcode=7),
        "name": "flat",
        "rank": "high",
        "tags": [],
        "height": 1.5,
    }
    lines_df = make_lines_df(spark, envelope(archived))
    messages_df = make_messages_df(spark, envelope(archived), envelope(incoming, None))
    assert evolution.evolve_collection(lines_df, messages_df, collection) == 3
    fields = ["cell", "location.postcode", "location.postcode_text", "name_text"]
    fields += ["Email_", "rank", "tags", "a_b", "height"]
    assert [
        list(row.values())
        for row in records(collection.read().select(*fields).orderBy("cell"))
    ] == [
        [None] * 9,
        ["1", None, "AB1", None, "shouted", "1", [{"on": True}], 2**40, None],
        ["2", 7, None, "flat", None, "high", [], None, 1.5],
    ]


def test_schema_evolution_preserves_rare_and_deeply_nested_keys(spark, collection):
    rare_fields = {f"key{n}": n for n in range(1100)}
    nested = json.loads('{"in": ' * 12 + "1" + "}" * 12)
    outlier = {
        **person(uuid="unusual", postcode="AB1"),
        **rare_fields,
        "scores": {"deep": nested, **rare_fields},
    }
    typical_persons = [{**person(uuid="usual", postcode=1), "scores": {}}] * 10_000
    evolution.evolve_collection(
        make_lines_df(spark, envelope(outlier, *typical_persons)),
        make_messages_df(spark),
        collection,
    )
    outlier_df = collection.read().where("login.uuid = 'unusual'")
    (document,) = records(
        outlier_df.selectExpr(
            "location.postcode_text", "other_fields", "to_json(scores) AS scores"
        )
    )
    assert (
        document["postcode_text"] == "AB1"
        and json.loads(document["scores"]) == outlier["scores"]
    )
    assert {
        key: json.loads(text) for key, text in document["other_fields"]
    } == rare_fields


def test_schema_evolution_promotes_common_keys_twelve_levels_deep(spark, collection):
    nested = json.loads('{"down": ' * 12 + "1" + "}" * 12)
    evolution.evolve_collection(
        make_lines_df(spark, envelope(nested)), make_messages_df(spark), collection
    )
    assert values(collection.read().select(".".join(["down"] * 12)), "down") == [1]


def test_reload_preserves_latest_record_per_account(spark, collection):
    def get_latest_cities() -> dict[str, str]:
        return dict(
            row_multiset(
                stored_accounts(collection.read(), ["city"]).select("uuid", "city")
            ).keys()
        )

    lines_df = make_lines_df(
        spark,
        *(
            envelope(person(uuid="old", city=f"{n}"), person(uuid="live", city="gone"))
            for n in range(30)
        ),
    )
    messages_df = create_daily_messages(
        spark, *(envelope(person(uuid="live", city=f"{n % 29}")) for n in range(30))
    )
    evolution.evolve_collection(lines_df, messages_df, collection)
    assert get_latest_cities() == {"old": "29", "live": "0"}
    recovery.replay_archive(lines_df, collection)
    assert get_latest_cities() == {"old": "29", "live": "gone"}


@pytest.mark.parametrize("job", ["suppression", "erasure"])
def test_person_removal_limits_arrow_batch_size(
    spark, archive, tmp_path, monkeypatch, job
):
    @arrow_udf("string")
    def check_batch_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 4_000_000:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return texts

    remove_persons = raw_json.without_persons
    monkeypatch.setattr(
        raw_json,
        "without_persons",
        lambda text, positions: remove_persons(check_batch_size(text), positions),
    )
    retained_person = person(city="x" * 100_000)
    requests_df = make_erasures_df(spark, "go@mail.example")
    texts = [envelope(person(email="go@mail.example"), retained_person)] * 200
    batch_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    if job == "erasure":
        actual = values(
            erasure.erase_from_archive(
                archive, requests_df, lines=make_lines_df(spark, *texts)
            ),
            "json_value",
        )
    else:
        suppression_list = SuppressionList(spark, tmp_path / "list")
        suppression_list.add_requests(requests_df, make_documents_df(spark))
        with suppression_list.applied_to(
            make_messages_df(spark, *texts)
        ) as filtered_df:
            actual = [value.decode() for value in values(filtered_df, "msg_value")]
    assert actual == [envelope(retained_person)] * 200
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_limit
