"""Test the HTTP, Kafka and MongoDB connectors without live services. All hosts and credentials are fake."""

from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from rollcall.jobs.publishing import publish_responses
from rollcall.locations import open_collection, open_topic
from rollcall.sinks.store import Step
from rollcall.sources import http
from tests.support import row_multiset, fail, make_df, records, response, values

API = http.Endpoint("https://api.example/people?nat=xx&results=1")


@pytest.fixture
def saved(monkeypatch) -> list[dict]:
    """Capture the options and rows of each connector write. Writes go to the noop sink, so nothing is persisted."""
    calls, original_save = [], DataFrameWriter.save

    def capture_save(writer, **options):
        original_save(writer, format="noop", mode="append")
        calls.append({**options, "rows": records(writer._df)})

    monkeypatch.setattr(DataFrameWriter, "save", capture_save)
    return calls


def test_fetch_requests_thirty_results_and_records_failures_as_rows(spark):
    def fake_get(url: str, timeout_seconds: float, request: dict) -> http.HttpResponse:
        if request["request_id"] == 1:
            raise TimeoutError("no answer")
        return http.HttpResponse(200, f"{url} within {timeout_seconds}")

    responses_df = http.fetch(spark.range(2).toDF("request_id"), API, fake_get)
    assert sorted(
        row_multiset(responses_df.select("request_id", "status", "body", "error"))
    ) == [
        (0, 200, "https://api.example/people?nat=xx&results=30 within 10", None),
        (1, None, None, "TimeoutError: no answer"),
    ]


def test_repeated_reads_do_not_refetch_responses(spark, tmp_path):
    call_log_path = str(tmp_path / "calls")

    def fake_get(url: str, timeout_seconds: float, request: dict) -> http.HttpResponse:
        with open(call_log_path, "a") as file:
            file.write(".")
        return http.HttpResponse(200, "{}")

    log = http.ResponseLog(spark, tmp_path / "log")
    for run_id in ("first", "first", "second"):
        log.fetch_new(API, 2, Step("run", run_id), fake_get).count()
    assert values(log.read(), "request_id") == [1, 2, 3, 4]
    assert (tmp_path / "calls").read_text() == "...."


@pytest.mark.parametrize("status", [200, 429])
def test_http_get_returns_response_for_any_status(monkeypatch, status):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_header("X-request-id"), timeout) == (
            API.request_url(),
            "7",
            10,
        )
        if status != 200:
            raise HTTPError(
                request.full_url, status, "busy", {}, BytesIO("zoë".encode())
            )
        return addinfourl(BytesIO("zoë".encode()), {}, request.full_url, status)

    monkeypatch.setattr(http.web, "urlopen", fake_urlopen)
    assert http.http_get(API.request_url(), 10, {"request_id": 7}) == (
        status,
        "zoë",
        None,
    )


@pytest.mark.parametrize(
    ("reader", "method"), [(DataFrameReader, "read"), (DataStreamReader, "stream")]
)
def test_kafka_reads_from_earliest_offsets(spark, monkeypatch, topic, reader, method):
    actual_options = {}
    headers = "transform(array('1', '2'), text -> named_struct('key', 'id', 'value', binary(text)))"
    kafka_df = spark.sql(
        "SELECT binary(null) AS key, binary('{}') AS value, 'people' AS topic, 3 AS partition, 9L AS offset, "
        f"timestamp_seconds(0) AS timestamp, 0 AS timestampType, {headers} AS headers"
    )
    monkeypatch.setattr(
        reader, "load", lambda _, **options: actual_options.update(options) or kafka_df
    )
    messages_df = getattr(
        open_topic(spark, "kafka://a:9092,b:9092/people?kafka.security.protocol=SSL"),
        method,
    )()
    expected_options = {
        "format": "kafka",
        "subscribe": "people",
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL",
    }
    assert (
        actual_options.items()
        >= {**expected_options, "kafka.bootstrap.servers": "a:9092,b:9092"}.items()
    )
    assert messages_df.dtypes == topic.read().dtypes
    assert list(
        row_multiset(
            messages_df.selectExpr("msg_partition", "msg_offset", "msg_headers['id']")
        )
    ) == [(3, 9, "1")]


def test_publishes_keyless_single_line_messages_to_kafka(spark, saved):
    responses_df = make_df(
        spark, "api_responses", [response(5, "[\n]"), response(6, None, status=500)]
    )
    assert (
        publish_responses(responses_df, open_topic(spark, "kafka://broker:9092/people"))
        == 1
    )
    (write,) = saved
    (record,) = write["rows"]
    assert (write["format"], write["topic"], write["mode"]) == (
        "kafka",
        "people",
        "append",
    )
    assert record.keys() == {"value", "headers"} and record["value"] == b"[ ]"
    assert {"key": "request_id", "value": b"5"} in record["headers"]


def test_publish_propagates_write_errors(spark, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "save", fail)
    with pytest.raises(OSError):
        publish_responses(
            make_df(spark, "api_responses", [response(1, "{}")]),
            open_topic(spark, "kafka://b:1/people"),
        )


def test_rejects_incomplete_connection_uris(spark):
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://broker:9092")
    with pytest.raises(ValueError, match="database.collection"):
        open_collection(spark, "mongodb://db.example/crm")
