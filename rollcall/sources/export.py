"""Reader for Parquet exports of a live system's API log, topic, stores and control tables."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import DOCUMENT_SCHEMA, TABLES, table_schema
from rollcall.runtime import repartition_small_scan
from rollcall.sources.http import RESPONSE_SCHEMA
from rollcall.sources.segments import stream_parquet
from rollcall.sources.topic import MESSAGE_SCHEMA

SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    "topic_records": MESSAGE_SCHEMA,
    "archive_lines": "line_no bigint, json_value string",
    **{f"stored_{table}": table_schema(table) for table in TABLES},
    "stored_documents": DOCUMENT_SCHEMA,
    "sink_offsets": "sink string, msg_partition int, next_offset bigint",
    "erasure_requests": "erasure_id bigint, email string, received_at timestamp",
    "match_reviews": "review_id bigint, left_document string, right_document string, same_person boolean",
}


class Export:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with the table's declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table as a file stream."""
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return stream_parquet(
            self.spark, f"{self._folder}/{{{table}}}.parquet", SCHEMAS[table]
        )

    def responses(self) -> DataFrame:
        """Read the API log, repartitioning small scans for parallel parsing."""
        return repartition_small_scan(self.read("api_responses"))

    def messages(self) -> DataFrame:
        """Read the topic messages, repartitioning small scans for parallel parsing."""
        return repartition_small_scan(self.read("topic_records"))

    def archive_lines(self) -> DataFrame:
        """Read the numbered archive lines, repartitioning small scans for parallel parsing."""
        return repartition_small_scan(self.read("archive_lines"))

    def tables(self) -> dict[str, DataFrame]:
        """Read the four relational tables, keyed by name."""
        return {table: self.read(f"stored_{table}") for table in TABLES}

    def documents(self) -> DataFrame:
        """Read the collection's nested documents."""
        return self.read("stored_documents")
