"""Sinks for nested person documents, backed by MongoDB or by Parquet or JSON Lines files."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.model import DOCUMENT_SCHEMA, person_type
from rollcall.operators.widening import Widening
from rollcall.runtime import control_frame
from rollcall.sinks.store import Rewrite, Step, Store

_DOCUMENTS = "documents"


class Collection(Protocol):
    """Document collection interface used by the loaders."""

    def read(self) -> DataFrame:
        """Return all documents, each with its `document_id` and nested person fields."""

    def append(self, documents: DataFrame, step: Step | None = None) -> int:
        """Insert documents, preserving null fields, and return the count. Idempotent per `step`."""


class FolderCollection(Collection):
    """A collection backed by a `Store`, written as `parquet` or as `json` lines that other tools can import."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.store = Store(spark, root)
        self._format = file_format

    def attach(self, uri: str) -> None:
        """Register an existing export of the collection without copying it."""
        with self.store.transaction() as txn:
            txn.define(_DOCUMENTS, DOCUMENT_SCHEMA, self._format)
            txn.attach(_DOCUMENTS, uri)

    def read(self) -> DataFrame:
        snapshot = self.store.snapshot()
        if _DOCUMENTS not in snapshot.tables:
            return control_frame(self.store.spark, [], DOCUMENT_SCHEMA)
        return snapshot.read(_DOCUMENTS)

    def append(self, documents: DataFrame, step: Step | None = None) -> int:
        with self.store.transaction(step) as txn:
            txn.define(_DOCUMENTS, DOCUMENT_SCHEMA, self._format)
            return 0 if txn.has_applied(step) else txn.append(_DOCUMENTS, documents)

    def widening(self) -> Widening | None:
        """Return the widening applied to the document schema, if any."""
        return self.store.snapshot().notes.get("widening")

    def replace(self, documents: DataFrame, widening: Widening | None = None) -> int:
        """Overwrite the collection and its schema, record any schema `widening`, and return the document count."""
        with self.store.transaction() as txn:
            txn.notes["widening"] = widening
            file_format = (
                txn.file_format(_DOCUMENTS)
                if _DOCUMENTS in txn.tables
                else self._format
            )
            txn.drop(_DOCUMENTS)
            txn.define(_DOCUMENTS, documents.schema, file_format)
            return txn.append(_DOCUMENTS, documents)

    @contextmanager
    def rewriting(self) -> Iterator[Rewrite]:
        """Read and overwrite the documents in one transaction. Fails on a concurrent write to avoid data loss."""
        with self.store.transaction() as txn:
            txn.define(_DOCUMENTS, DOCUMENT_SCHEMA, self._format)
            yield Rewrite(
                txn.read(_DOCUMENTS),
                lambda documents: txn.replace(_DOCUMENTS, documents),
            )

    def delete(self, ids: DataFrame) -> None:
        """Remove the documents whose `document_id` is in `ids`."""
        with self.rewriting() as rewrite:
            rewrite.replace(rewrite.rows.join(ids, "document_id", "left_anti"))


class MongoCollection(Collection):
    """A MongoDB collection accessed through version 10 of the MongoDB Spark connector.

    The connector upserts on `_id`, and ids are stable across task and step retries, so writes are idempotent.
    """

    def __init__(self, spark: SparkSession, uri: str, database: str, collection: str):
        self.spark = spark
        self._options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }

    def read(self) -> DataFrame:
        schema = StructType([StructField("_id", StringType()), *person_type().fields])
        documents = self.spark.read.load(
            format="mongodb", schema=schema, **self._options
        )
        return documents.withColumnRenamed("_id", "document_id")

    def append(self, documents: DataFrame, step: Step | None = None) -> int:
        observation = Observation()
        df = documents.withColumnRenamed("document_id", "_id").observe(
            observation, expr("count(*) AS n_rows")
        )
        df.write.save(format="mongodb", mode="append", **self._options)
        return observation.get["n_rows"]
