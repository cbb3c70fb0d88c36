"""CLI option definitions and the converters that turn their string values into command arguments."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from rollcall.jobs.suppression import SuppressionList
from rollcall.locations import open_collection, open_tables, open_topic
from rollcall.sinks.archive import Archive, DatedArchive
from rollcall.sinks.documents import FolderCollection
from rollcall.sinks.store import Store
from rollcall.sinks.tables import FolderTables
from rollcall.sources.export import SCHEMAS
from rollcall.sources.http import Endpoint, ResponseLog

Opener = Callable[[SparkSession, str], object]


class Option(NamedTuple):
    help: str
    open: Opener = lambda spark, value: value


def _make_opener(parse: Callable[[str], object]) -> Opener:
    return lambda spark, value: parse(value)


def _make_parquet_opener(table: str) -> Opener:
    return lambda spark, path: spark.read.schema(SCHEMAS[table]).parquet(path)


OPTIONS = {
    "endpoint": Option("URL of the person API", _make_opener(Endpoint)),
    "requests": Option("how many requests to make", _make_opener(int)),
    "responses": Option("folder of the landed API responses", ResponseLog),
    "topic": Option("kafka://host:port/name, or a folder", open_topic),
    "output_topic": Option("the topic to write to, addressed like --topic", open_topic),
    "archive": Option("folder of the raw archive, such as s3a://bucket/raw", Archive),
    "dated_archive": Option(
        "folder of the raw archive that is split by day", DatedArchive
    ),
    "tables": Option("JDBC URL of the relational tables, or a folder", open_tables),
    "tables_folder": Option("folder of the relational tables", FolderTables),
    "collection": Option(
        "mongodb://host:port/database.collection, or a folder", open_collection
    ),
    "collection_folder": Option("folder of the document collection", FolderCollection),
    "rejects": Option("folder for the lists of what was turned away", Store),
    "store": Option(
        "folder of a job's own tables or model, or of any folder store", Store
    ),
    "table": Option("name of a table in the store"),
    "files": Option("existing files, which are left where they lie"),
    "erasures": Option(
        "Parquet of erasure requests", _make_parquet_opener("erasure_requests")
    ),
    "suppressed": Option(
        "folder of the list of erased people whom no load may bring back",
        SuppressionList,
    ),
    "pairs": Option(
        "Parquet of document pairs, with verdicts where known",
        _make_parquet_opener("match_reviews"),
    ),
    "offsets": Option(
        "Parquet of sink, msg_partition and next_offset",
        _make_parquet_opener("sink_offsets"),
    ),
    "day": Option("UTC day, as YYYY-MM-DD", _make_opener(date.fromisoformat)),
    "last_day": Option(
        "last UTC day of the range, as YYYY-MM-DD", _make_opener(date.fromisoformat)
    ),
    "journal": Option("folder in which runs note their finished stages"),
    "run_id": Option(
        "name of this run, the same on a retry; the scheduled time is a good one"
    ),
    "checkpoint": Option("folder in which the stream saves its progress"),
    "name": Option("name of the report or plan; see the command `catalog`"),
    "export": Option("folder of exported tables"),
    "output": Option("folder to write to"),
    "strict": Option("fail the whole load on any over-long value"),
    "once": Option("stop when caught up, instead of running every five minutes"),
}
