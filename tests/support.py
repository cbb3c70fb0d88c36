"""Test data builders and result comparison helpers. All people, addresses and numbers are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall import files
from rollcall.model import DOCUMENT_SCHEMA, INT_LEAVES, LEAF_PATHS, TABLES, table_schema
from rollcall.plans import with_shared_ctes

START = datetime(2025, 4, 18, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    "api_responses": pa.schema(
        {
            "request_id": pa.int64(),
            "status": pa.int32(),
            "body": pa.string(),
            "error": pa.string(),
            "requested_at": _TIME,
            "elapsed_ms": pa.int32(),
        }
    ),
    "topic_records": pa.schema(
        {
            "topic": pa.string(),
            "msg_partition": pa.int32(),
            "msg_offset": pa.int64(),
            "msg_time": _TIME,
            "msg_time_type": pa.int32(),
            "msg_key": pa.binary(),
            "msg_value": pa.binary(),
        }
    ),
    "archive_lines": pa.schema({"line_no": pa.int64(), "json_value": pa.string()}),
    **{f"stored_{table}": to_arrow_schema(table_schema(table)) for table in TABLES},
    "stored_documents": to_arrow_schema(DOCUMENT_SCHEMA),
    "sink_offsets": pa.schema(
        {"sink": pa.string(), "msg_partition": pa.int32(), "next_offset": pa.int64()}
    ),
    "erasure_requests": pa.schema(
        {"erasure_id": pa.int64(), "email": pa.string(), "received_at": _TIME}
    ),
    "match_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "left_document": pa.string(),
            "right_document": pa.string(),
            "same_person": pa.bool_(),
        }
    ),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def person(**leaves) -> dict:
    """Build a nested person record containing only the given leaf fields, passed by their flattened names."""
    nested: dict = {}
    for leaf, value in leaves.items():
        *parents, key = LEAF_PATHS[leaf].split(".")
        node = nested
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = value
    return nested


def envelope(*persons, batch: str | None = None) -> str:
    return json.dumps({"results": persons, "info": {"batch": batch}})


def message(
    offset: int, value: str | bytes | None, time: datetime = START, partition: int = 0
) -> dict:
    return {
        "topic": "people",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": time,
        "msg_time_type": 0,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def response(
    request_id: int,
    body: str | None,
    status: int | None = 200,
    time: datetime = START,
    **extra_fields,
) -> dict:
    return {
        "request_id": request_id,
        "status": status,
        "body": body,
        "requested_at": time,
        **extra_fields,
    }


def document(number: int, **leaves) -> dict:
    return {"document_id": f"{number:024x}", **person(**leaves)}


def arrow_table(table: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table])


def make_df(spark, table: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def make_messages_df(spark, *payloads) -> DataFrame:
    return make_df(
        spark,
        "topic_records",
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def make_lines_df(spark, *texts: str) -> DataFrame:
    return make_df(
        spark,
        "archive_lines",
        [{"line_no": n, "json_value": text} for n, text in enumerate(texts)],
    )


def make_documents_df(spark, *leaves: dict) -> DataFrame:
    return make_df(
        spark,
        "stored_documents",
        [document(number, **fields) for number, fields in enumerate(leaves)],
    )


def make_erasures_df(spark, *emails: str) -> DataFrame:
    return make_df(
        spark,
        "erasure_requests",
        [{"erasure_id": n, "email": email} for n, email in enumerate(emails)],
    )


def read_exported_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


def parse_leading_json(text: str | bytes | None):
    """Parse the JSON value at the start of the text, or return None if there is none."""
    text = text.decode() if isinstance(text, bytes) else text or ""
    try:
        return json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))[0]
    except ValueError:
        return None


def parse_results_array(text: str | bytes | None) -> list:
    """Parse the `results` array in plain Python, returning an empty list if it is missing or malformed."""
    root = parse_leading_json(text)
    results = root.get("results") if isinstance(root, dict) else None
    return (
        results
        if isinstance(results, list)
        and all(isinstance(item, dict | None) for item in results)
        else []
    )


def leaves_of(sent: dict | None) -> tuple:
    """Extract the 23 leaf fields of a person record in plain Python."""

    def extract_leaf(leaf: str):
        value = sent
        for key in LEAF_PATHS[leaf].split("."):
            value = value.get(key) if isinstance(value, dict) else None
        if leaf in INT_LEAVES:
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    return tuple(map(extract_leaf, LEAF_PATHS))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in records(result))


def values(df: DataFrame, column: str) -> list:
    return sorted(
        (row[column] for row in records(df.select(column))),
        key=lambda v: (v is not None, v),
    )


def run_sql(export_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in ARROW_SCHEMAS:
            conn.read_parquet(f"{export_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def run_sql_with_ctes(export_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query that may reference the shared CTEs."""
    return run_sql(export_dir, with_shared_ctes(query))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def fail(*args, **kwargs):
    """Raise OSError to simulate a failure in any patched step."""
    raise OSError("made-up failure")


def data_files(directory: Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def lines_on_disk(directory: Path | str) -> list[str]:
    """Return the sorted lines of all data files under a directory, regardless of commit status."""
    paths = data_files(Path(str(directory).removeprefix("file:")))
    return sorted(
        line
        for path in paths
        for line in path.read_text(encoding="utf-8-sig").splitlines()
    )


@contextmanager
def earlier_run():
    """Simulate a previous run: files written in this block are later treated as another process's output."""
    with patch.object(files, "_MADE_IN_THIS_RUN", set()):
        yield


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
