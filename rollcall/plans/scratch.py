"""Factories for the scratch stores that plans use, either empty or seeded from an export's files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollcall.functions.text import replace_newlines
from rollcall.jobs.loading import Stores
from rollcall.model import TABLES
from rollcall.runtime import collect_control, scratch_folder, union_all
from rollcall.sinks.archive import Archive
from rollcall.sinks.documents import FolderCollection
from rollcall.sinks.store import Store
from rollcall.sinks.tables import FolderTables
from rollcall.sources.export import Export
from rollcall.sources.topic import FolderTopic


def new_store(spark: SparkSession) -> Store:
    """Create an empty store."""
    return Store(spark, scratch_folder(spark))


def new_archive(spark: SparkSession, export: Export | None = None) -> Archive:
    """Create an archive. If `export` is given, write its lines to the archive as JSON Lines."""
    archive = Archive(spark, scratch_folder(spark))
    if export:
        archive.replace(
            export.read("archive_lines").select(
                replace_newlines("json_value").alias("json_value")
            )
        )
    return archive


def new_topic(spark: SparkSession, export: Export | None = None) -> FolderTopic:
    """Create a topic. If `export` is given, new messages are appended after the exported ones."""
    return FolderTopic(
        spark,
        scratch_folder(spark),
        history=export.read("topic_records") if export else None,
    )


def new_tables(
    spark: SparkSession, export: Export | None = None, names: Sequence[str] = TABLES
) -> FolderTables:
    """Create the four tables. If `export` is given, attach its rows to the tables listed in `names`."""
    tables = FolderTables(spark, scratch_folder(spark))
    if export:
        tables.attach({table: export.path(f"stored_{table}") for table in names})
    return tables


def new_collection(
    spark: SparkSession, export: Export | None = None
) -> FolderCollection:
    """Create a collection. If `export` is given, attach its documents."""
    collection = FolderCollection(spark, scratch_folder(spark))
    if export:
        collection.attach(export.path("stored_documents"))
    return collection


def new_stores(spark: SparkSession, export: Export | None = None) -> Stores:
    """Create the archive, tables and collection, seeded from `export` if given, plus an empty store for rejects."""
    archive = new_archive(spark, export)
    tables = new_tables(spark, export)
    collection = new_collection(spark, export)
    return Stores(archive, tables, collection, rejects=new_store(spark))


def read_stores(stores: Stores) -> dict[str, DataFrame]:
    """Read the archive, each table and the collection into DataFrames keyed by name."""
    return {
        "archive": stores.archive.read(),
        **stores.tables.read(),
        "documents": stores.collection.read(),
    }


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of multiple DataFrames in a single job."""
    tagged = union_all(df.select(lit(name).alias("name")) for name, df in dfs.items())
    return {
        **dict.fromkeys(dfs, 0),
        **dict(collect_control(tagged.groupBy("name").count())),
    }
