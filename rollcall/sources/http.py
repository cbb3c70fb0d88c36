"""Fetch envelopes from the HTTP API on the executors and persist the raw responses."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from time import monotonic
from typing import NamedTuple
from urllib import request as web
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.model import PERSONS_PER_ENVELOPE
from rollcall.sinks.store import Step
from rollcall.sources.segments import SegmentFolder

RESPONSE_SCHEMA = "request_id bigint, status int, body string, error string, requested_at timestamp, elapsed_ms int"

_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class Endpoint:
    """URL and request settings for the person API."""

    url: str
    persons: int = PERSONS_PER_ENVELOPE
    timeout_seconds: float = 10
    connections_per_task: int = 4

    def request_url(self) -> str:
        """Return the URL with its `results` query parameter set to the number of persons."""
        parts = urlsplit(self.url)
        params = [
            (key, value)
            for key, value in parse_qsl(parts.query, keep_blank_values=True)
            if key != "results"
        ]
        return parts._replace(
            query=urlencode([*params, ("results", self.persons)])
        ).geturl()


class HttpResponse(NamedTuple):
    """The result of one HTTP request. `status` is None if no response was received."""

    status: int | None
    body: str | None
    error: str | None = None


# Takes the URL, the timeout in seconds, and the request row.
Transport = Callable[[str, float, dict], HttpResponse]


def http_get(url: str, timeout_seconds: float, request: dict) -> HttpResponse:
    """Send a GET request with an `X-Request-ID` header. HTTP error statuses are returned rather than raised."""
    headers = {"Accept": "application/json", "X-Request-ID": str(request["request_id"])}
    try:
        response = web.urlopen(
            web.Request(url, headers=headers), timeout=timeout_seconds
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        try:
            return HttpResponse(
                response.status, response.read().decode("utf-8-sig", errors="replace")
            )
        except (OSError, HTTPException) as error:
            return HttpResponse(response.status, None, _format_error(error))


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def fetch(
    requests: DataFrame, endpoint: Endpoint, transport: Transport = http_get
) -> DataFrame:
    """Return one response row per request, including network failures. `requests` needs a `request_id` column.

    Every action on the result calls the API again and gets different persons, so write it to storage before using it.
    """
    url = endpoint.request_url()
    arrow_schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

    def send_request(request: dict) -> dict:
        requested_at = datetime.now(UTC)
        start_time = monotonic()
        try:
            response = transport(url, endpoint.timeout_seconds, request)
        except (OSError, HTTPException) as error:
            response = HttpResponse(None, None, _format_error(error))
        timing = {
            "requested_at": requested_at,
            "elapsed_ms": int(1000 * (monotonic() - start_time)),
        }
        return {"request_id": request["request_id"], **response._asdict(), **timing}

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(endpoint.connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    responses = pool.map(
                        send_request,
                        batch.slice(start, _RESPONSES_PER_BATCH).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    return requests.mapInArrow(fetch_partition, RESPONSE_SCHEMA)


class ResponseLog(SegmentFolder):
    """Persisted API responses, including failures. Downstream jobs read this log and never call the API."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, RESPONSE_SCHEMA)

    def fetch_new(
        self,
        endpoint: Endpoint,
        n_requests: int = 1,
        step: Step | None = None,
        transport: Transport = http_get,
    ) -> DataFrame:
        """Send `n_requests` requests, then persist and return the responses.

        Request ids continue from the highest logged id. Replaying a `step` returns the responses it already wrote.
        """
        first_id = 1 + (self.read().selectExpr("max(request_id)").first()[0] or 0)
        n_partitions = max(
            1, min(n_requests, self.spark.sparkContext.defaultParallelism)
        )
        requests = self.spark.range(
            first_id, first_id + n_requests, numPartitions=n_partitions
        ).toDF("request_id")
        return self.append(fetch(requests, endpoint, transport), step)
