"""Test the CLI commands as a scheduler would invoke them, using a stub API that returns synthetic person records."""

import inspect
import json

import pyarrow.parquet as pq
import pytest

from rollcall.cli.analysis import REPORTS
from rollcall.cli.main import COMMANDS, main
from rollcall.sources import http
from tests.support import (
    START,
    arrow_table,
    data_files,
    earlier_run,
    envelope,
    lines_on_disk,
    make_messages_df,
    person,
)

ADA = person(uuid="ada", email="ada@mail.example", country="Nowhere", postcode="AB1")
BOB = person(uuid="bob", email="bob@mail.example")


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Run a command and return its output. Omitted required options default to same-named paths under `tmp_path`."""

    def call_command(command: str, *flags: str, **options):
        for name, parameter in inspect.signature(
            COMMANDS[command.replace("-", "_")]
        ).parameters.items():
            if name != "spark" and parameter.default is parameter.empty:
                options.setdefault(name, tmp_path / name.removesuffix("_folder"))
        main(
            [
                command,
                *flags,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ],
            spark,
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return call_command


@pytest.fixture
def api(monkeypatch):
    """Stub the API to respond with the given person records and return its URL."""
    original_fetch = http.fetch

    def stub_api(*persons) -> str:
        response = http.HttpResponse(200, envelope(*persons))
        monkeypatch.setattr(
            http,
            "fetch",
            lambda requests, endpoint, _: original_fetch(
                requests, endpoint, lambda *_: response
            ),
        )
        return "https://api.example/people"

    return stub_api


def test_each_job_runs_standalone(call, api, tmp_path):
    assert call("fetch-and-publish", endpoint=api(ADA, BOB), requests=2) == {
        "published": 2
    }
    assert call("archive-topic") == {"lines": 2}
    call("create-tables")
    assert call("load-relational") == {"persons": 4}
    assert call("load-documents") == {"documents": 4}
    assert (
        call("read-table", store=tmp_path / "tables", table="users").count(
            "ada@mail.example"
        )
        == 2
    )


def test_pipeline_is_idempotent_for_same_run_id(call, api):
    expected_counts = {"publish": 1, "archive": 1, "relational": 1, "documents": 1}
    assert [call("run", endpoint=api(ADA), run_id="noon") for _ in range(2)] == [
        expected_counts,
        expected_counts,
    ]
    assert call("archive-topic") == {"lines": 1}


def test_maintenance_commands_run_after_streaming_ingest(call, api, tmp_path):
    call("fetch-and-publish", endpoint=api(ADA, BOB), requests=2)
    call("ingest", "--once")
    assert call("dedupe-documents") == {"kept": 2}
    pq.write_table(
        arrow_table("erasure_requests", [{"email": "bob@mail.example"}]),
        tmp_path / "erasures",
    )
    assert call("erase-people") == {
        "documents": 1,
        "users": 2,
        "addresses": 2,
        "logins": 2,
        "contacts": 2,
    }
    assert call("erase-from-archive") == {"lines": 2, "removed": 2}
    call("compact", store=tmp_path / "archive")
    assert call("replay-archive") == {"n_documents": 1, "n_unreadable_lines": 0}
    assert not call("superseded", store=tmp_path / "archive")["folders"]
    parquet_files = data_files(tmp_path / "tables") | data_files(
        tmp_path / "collection"
    )
    on_disk = str(
        [
            *(pq.ParquetFile(file).read().to_pylist() for file in parquet_files),
            lines_on_disk(tmp_path / "archive/lines"),
        ]
    )
    assert "ada@mail.example" in on_disk and "bob@mail.example" not in on_disk


def test_erasure_reports_files_from_earlier_runs_and_later_loads_apply_suppression(
    call, api, tmp_path
):
    call("fetch-and-publish", endpoint=api(ADA, BOB))
    with earlier_run():
        call("fan-out")
    pq.write_table(
        arrow_table("erasure_requests", [{"email": "bob@mail.example"}]),
        tmp_path / "erasures",
    )
    call("suppress")
    assert len(call("erase-people")["still_held_in"]) == 5
    assert (
        call("erase-from-archive")["still_held_in"]
        == call("superseded", store=tmp_path / "archive")["folders"]
    )
    load_counts = call("fan-out", suppressed=tmp_path / "suppressed")
    assert load_counts == {
        "archive": 1,
        "relational": 1,
        "documents": 1,
        "n_suppressed": 1,
        "n_unreadable": 0,
    }
    assert call("link-accounts") == {"users": 2}


@pytest.mark.parametrize(
    ("command", "target"),
    [
        ("archive-topic", "archive"),
        ("archive-by-day", "dated_archive"),
        ("merge-archive", "archive"),
        ("load-relational", "tables"),
        ("load-by-day", "tables"),
        ("upsert-users", "tables"),
        ("load-documents", "collection"),
        ("upsert-documents", "collection"),
        ("evolve-schema", "collection"),
        ("validate", "store"),
        ("write-dated-people", "store"),
        ("backfill-day", "store"),
        ("resume-sinks", "store"),
    ],
)
def test_batch_commands_exclude_suppressed_people(
    call, spark, topic, tmp_path, command, target
):
    topic.mirror(make_messages_df(spark, envelope(ADA, BOB)))
    pq.write_table(
        arrow_table("erasure_requests", [{"email": "bob@mail.example"}]),
        tmp_path / "erasures",
    )
    call("suppress")
    call("create-tables")
    if command == "resume-sinks":
        sink_offset = {"sink": "archive", "msg_partition": 0, "next_offset": 0}
        pq.write_table(arrow_table("sink_offsets", [sink_offset]), tmp_path / "offsets")
        call("set-offsets")
    call(
        command,
        suppressed=tmp_path / "suppressed",
        **({"day": START.date()} if command == "backfill-day" else {}),
    )
    on_disk = str(
        [
            (
                pq.ParquetFile(file).read().to_pylist()
                if file.suffix == ".parquet"
                else file.read_bytes()
            )
            for file in data_files(tmp_path / target)
        ]
    )
    assert "ada@mail.example" in on_disk and "bob@mail.example" not in on_disk


def test_standalone_jobs_are_idempotent_for_same_run_id(call, api):
    def run_twice(command: str, count_key: str, **options) -> list[int]:
        return [call(command, run_id="noon", **options)[count_key] for _ in range(2)]

    assert (
        run_twice("fetch-and-publish", "published", endpoint=api(ADA))
        == run_twice("publish", "published")
        == [1, 0]
    )
    assert run_twice("archive-by-day", "lines") == [2, 0]
    assert (
        run_twice("load-relational", "persons")
        == run_twice("load-documents", "documents")
        == [2, 0]
    )


def test_reports_and_saved_models_run_on_attached_files(
    call, api, sample_export, tmp_path
):
    call("attach-documents", files=f"{sample_export}/stored_documents.parquet")
    call(
        "report",
        name="people_by_place",
        collection=tmp_path / "collection",
        output=tmp_path / "live",
    )
    call(
        "plan",
        name="people_by_place",
        export=sample_export,
        output=tmp_path / "rehearsed",
    )
    assert (
        len(pq.read_table(tmp_path / "live"))
        == len(pq.read_table(tmp_path / "rehearsed"))
        > 1
    )

    assert call("train-countries", output=tmp_path / "trained")["accuracy"] > 0.8
    call("fetch-and-publish", endpoint=api(ADA, BOB))
    call("guess-countries", output=tmp_path / "guessed")
    assert pq.read_table(tmp_path / "guessed")["uuid"].to_pylist() == ["bob"]


def test_read_table_merges_incremental_streaming_updates(call, api, tmp_path):
    for persons in ([ADA, BOB], [ADA]):
        call("fetch-and-publish", endpoint=api(*persons))
        call("stream-current-people", "--once")
    call("read-table", table="current_people", output=tmp_path / "read")
    people = pq.read_table(tmp_path / "read").sort_by("uuid")
    assert people.select(["uuid", "n_seen"]).to_pydict() == {
        "uuid": ["ada", "bob"],
        "n_seen": [2, 1],
    }


def test_report_error_names_missing_store(call):
    with pytest.raises(ValueError, match="needs the address of the responses"):
        call("report", name="api_health")


def test_all_reports_require_only_stores_and_appear_in_catalog(call):
    catalog = call("catalog")
    for name, report_fn in REPORTS.items():
        required = {
            key
            for key, param in inspect.signature(report_fn).parameters.items()
            if param.default is param.empty
        }
        assert required <= {"responses", "messages", "lines", "tables", "documents"}
        assert f"report {name}: " in catalog
