"""A transactional table store that commits multiple Spark writes atomically.

Spark commits one write at a time, and its overwrite mode deletes the old files before the new ones exist. The jobs
here need atomic updates across four tables, overwrites that can safely fail halfway, and idempotent retries. Writes
therefore have two phases: Spark's own writers write data to new folders, and a small versioned JSON commit file then
lists the folders that make up each table.

    <root>/users/write=<random>/part-*
    <root>/lines/event_date=2025-04-18/write=<random>/part-*
    <root>/_commits/00000007.json

A folder superseded by a commit is deleted only if the same run wrote it. The library deletes nothing else, so
superseded folders from earlier runs and previously attached files remain until their owner removes them;
`Store.leftovers` lists both.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rollcall.files import Folder
from rollcall.runtime import WRITE_OPTIONS, control_frame

_WRITE_OPTIONS = {**WRITE_OPTIONS, "ignoreNullFields": "false"}
_RELEASED = "released_files"


class Step(NamedTuple):
    """Idempotency key for a retryable unit of work, such as a micro-batch or a scheduled run.

    A sink records each writer's last step in the same commit as its rows, and skips that step on replay.
    """

    writer: str
    token: str

    def digest(self) -> str:
        """Return a short hash of the step that is safe to use in paths and ids."""
        return sha256(json.dumps(self).encode()).hexdigest()[:16]


class Snapshot:
    """A consistent view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: Folder):
        self._spark = spark
        self._root = root
        self.version = _latest_version(root)
        commit = (
            json.loads(root.read_text(_commit_file(self.version)))
            if self.version
            else {}
        )
        self.tables: dict[str, dict] = commit.get("tables", {})
        self.last_steps: dict[str, str] = commit.get("last_steps", {})
        # Small metadata values that must be committed atomically with the tables, such as the last assigned id.
        self.notes: dict = commit.get("notes", {})

    def has_applied(self, step: Step | None) -> bool:
        """Return whether `step` is the last step committed by its writer."""
        return step is not None and self.last_steps.get(step.writer) == step.token

    def schema(self, table: str) -> StructType:
        if table not in self.tables:
            raise LookupError(
                f"there is no table {table} in {self._root.uri}, which has {sorted(self.tables)}"
            )
        return StructType.fromJson(self.tables[table]["schema"])

    def file_format(self, table: str) -> str:
        return self.tables[table]["format"]

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, relative to the root, oldest first."""
        return self.tables[table]["folders"] if table in self.tables else []

    def in_use(self, kind: str) -> set[str]:
        """Return the paths of the given kind (`folders` or `attached`) referenced by any table."""
        return {path for metadata in self.tables.values() for path in metadata[kind]}

    def partitions(self, table: str) -> dict[str | None, list[str]]:
        """Group a table's folders by partition value, or under None if the table is unpartitioned."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders(table):
            value = (
                folder.split("/")[-2].partition("=")[2]
                if self.tables[table]["partition_by"]
                else None
            )
            folders_by_partition[value].append(folder)
        return dict(folders_by_partition)

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given folders."""
        schema = self.schema(table)
        metadata = self.tables[table]
        attached, data_folders = (
            (metadata["attached"], metadata["folders"])
            if folders is None
            else ([], folders)
        )
        paths = [*attached, *(self._root / folder for folder in data_folders)]
        if not paths:
            return control_frame(self._spark, [], schema)
        if metadata["partition_by"]:
            return self._spark.read.load(
                paths, metadata["format"], schema, basePath=self._root / table
            ).drop("write")
        return self._spark.read.load(
            paths, metadata["format"], schema, recursiveFileLookup="true"
        )


class Transaction(Snapshot):
    """A mutable snapshot. Writes run eagerly and may come from multiple threads, but become visible only on commit."""

    def __init__(self, spark: SparkSession, root: Folder):
        super().__init__(spark, root)
        self.writes: set[str] = set()
        self._lock = Lock()

    def define(
        self,
        table: str,
        schema: StructType,
        file_format="parquet",
        partition_by: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        metadata = {
            "schema": schema.jsonValue(),
            "format": file_format,
            "partition_by": partition_by,
        }
        self.tables.setdefault(table, {**metadata, "attached": [], "folders": []})

    def drop(self, table: str) -> None:
        """Drop a table from the store's metadata if it exists."""
        self.tables.pop(table, None)

    def attach(self, table: str, uri: str) -> None:
        """Register external files with an existing unpartitioned table without copying them."""
        self.tables[table]["attached"] = sorted(
            {*self.tables[table]["attached"], Folder(self._spark, uri).uri}
        )

    def append(self, table: str, rows: DataFrame, partition: str | None = None) -> int:
        """Append rows and return the count. If they all share one partition, pass `partition` to avoid a sort."""
        self.define(table, rows.schema)
        metadata = self.tables[table]
        observation = Observation()
        df = rows.observe(observation, expr("count(*) AS n_rows"))
        partition_col = metadata["partition_by"]
        if partition is None:
            folders = [self._new_folder(table)]
            df.write.save(
                self._root / folders[0],
                metadata["format"],
                partitionBy=partition_col,
                **_WRITE_OPTIONS,
            )
            folders = (
                self._dealt_to_partitions(table, folders[0])
                if partition_col
                else folders
            )
        else:
            folders = [self._new_folder(f"{table}/{partition_col}={partition}")]
            df.drop(partition_col).write.save(
                self._root / folders[0], metadata["format"], **_WRITE_OPTIONS
            )
        if n_rows := observation.get["n_rows"]:
            with self._lock:
                metadata["folders"] = [*metadata["folders"], *folders]
        return n_rows

    def _new_folder(self, parent: str) -> str:
        folder = self._root.new_name(f"{parent}/write=")
        self.writes.add(folder)
        return folder

    def _dealt_to_partitions(self, table: str, staging_folder: str) -> list[str]:
        """Move staged output under the table's partition folders, so that each partition has a single folder."""
        folders = {
            name: self._new_folder(f"{table}/{name}")
            for name in self._root.subfolders(staging_folder)
        }
        for name, folder in folders.items():
            self._root.make(f"{table}/{name}")
            self._root.move(f"{staging_folder}/{name}", folder)
        return list(folders.values())

    def remove(self, table: str, folders: Sequence[str]) -> None:
        """Remove the given folders from the table's metadata."""
        removed = set(folders)
        with self._lock:
            self.tables[table]["folders"] = [
                folder for folder in self.folders(table) if folder not in removed
            ]

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite the table with `rows`, which may be derived from the table itself, and return the row count."""
        self.define(table, rows.schema)
        self.tables[table].update(attached=[], folders=[])
        return self.append(table, rows)

    def roll_back(self) -> None:
        """Delete the files that this transaction wrote."""
        for folder in self.writes:
            self._root.take_back(folder)


class Rewrite(NamedTuple):
    """A table's current `rows` and a `replace` callback that overwrites them and returns the new row count."""

    rows: DataFrame
    replace: Callable[[DataFrame], int]


class Store:
    """A folder of tables updated through atomic commits. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self.spark, self.folder)

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, step: Step | None = None) -> Iterator[Transaction]:
        """Commit the block's changes atomically, or roll back if it raises. Skip the commit if nothing changed.

        Raises `FileExistsError` if another writer committed concurrently, to avoid overwriting that commit.
        """
        txn = Transaction(self.spark, self.folder)
        initial_state = _serialise_snapshot(txn)
        folders = txn.in_use("folders")
        attached = txn.in_use("attached")
        try:
            yield txn
        except BaseException:
            txn.roll_back()
            raise
        if _serialise_snapshot(txn) != initial_state:
            if step:
                txn.last_steps[step.writer] = step.token
            if detached := attached - txn.in_use("attached"):
                txn.notes[_RELEASED] = sorted(
                    {*txn.notes.get(_RELEASED, []), *detached}
                )
            self.folder.create_text(
                _commit_file(txn.version + 1), _serialise_snapshot(txn)
            )
        for folder in filter(
            self.folder.is_own, (folders | txn.writes) - txn.in_use("folders")
        ):
            self.folder.take_back(folder)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty Parquet table if it does not exist."""
        with self.transaction() as txn:
            txn.define(table, schema)

    def append(self, table: str, rows: DataFrame, step: Step | None = None) -> int:
        """Append rows and return the number written. Idempotent per `step`."""
        with self.transaction(step) as txn:
            return 0 if txn.has_applied(step) else txn.append(table, rows)

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite the table's data and schema with `rows` and return the row count."""
        with self.transaction() as txn:
            txn.drop(table)
            return txn.append(table, rows)

    def add_missing(self, table: str, rows: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose `keys` are not already in the table, so that reruns are idempotent."""
        with self.transaction() as txn:
            if txn.folders(table):
                rows = rows.join(txn.read(table), list(keys), "left_anti")
            return txn.append(table, rows)

    def note(self, **values) -> None:
        """Save small JSON values, such as model weights, as key-value metadata."""
        with self.transaction() as txn:
            txn.notes.update(values)

    def superseded(self) -> list[str]:
        """List unreferenced data folders. They are safe to delete while no job is reading or writing the store."""
        referenced = self.snapshot().in_use("folders")

        def find_unreferenced(parent: str) -> Iterator[str]:
            for folder in (
                f"{parent}/{name}" for name in self.folder.subfolders(parent)
            ):
                if "/write=" not in folder:
                    yield from find_unreferenced(folder)
                elif folder not in referenced:
                    yield self.folder / folder

        return [
            folder
            for table in self.folder.subfolders("")
            for folder in find_unreferenced(table)
        ]

    def leftovers(self) -> list[str]:
        """List paths that may still hold overwritten or deleted rows: `superseded` folders and detached files."""
        snapshot = self.snapshot()
        detached = sorted(
            set(snapshot.notes.get(_RELEASED, [])) - snapshot.in_use("attached")
        )
        return [
            *self.superseded(),
            *(uri for uri in detached if Folder(self.spark, uri).exists("")),
        ]


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _latest_version(root: Folder) -> int:
    """Find the latest version by exponential search, avoiding a directory listing. Relies on contiguous versions."""
    version, stride = 0, 1
    while stride:
        if root.exists(_commit_file(version + stride)):
            version, stride = version + stride, stride * 2
        else:
            stride //= 2
    return version


def _serialise_snapshot(snapshot: Snapshot) -> str:
    return json.dumps(
        {
            "tables": snapshot.tables,
            "last_steps": snapshot.last_steps,
            "notes": snapshot.notes,
        }
    )
