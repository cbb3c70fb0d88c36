"""Helpers for running on a cluster: shared scratch space, intermediate results and parallel actions.

Intermediate results are written to shared storage, never to executor memory or local disk, so losing an executor
neither triggers reparsing nor changes a partially consumed result.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONTROL_ROWS = 1_000_000
MAX_BROADCAST_ROWS = 1_000_000

# A small dictionary page still fits low-cardinality columns like country. Names and emails fall back to plain encoding
# early, since building a dictionary for them would double the write time.
WRITE_OPTIONS = {
    "parquet.dictionary.page.size": "32768",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_MAX_PARALLEL_ACTIONS = 8
_BYTES_PER_PARSING_TASK = 1 << 20
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_PYTHON_BATCH = 2 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rollcall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path inside the shared directory."""
    return f"{shared_folder(spark)}/rollcall-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory. The files are retained as long as a query plan references them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary Parquet table in the shared directory, and delete the table on exit.

    Unlike a checkpoint, this supports column pruning and gives join planning accurate size statistics.
    """
    spark = rows.sparkSession
    shared_dir = Folder(spark, shared_folder(spark))
    with shared_dir.temporary("rollcall-staged-") as name:
        rows.write.options(**WRITE_OPTIONS).parquet(
            shared_dir / name, partitionBy=partition_by
        )
        yield spark.read.schema(rows.schema).parquet(shared_dir / name)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about 2 MB for queries started in the block. Larger rows are not split.

    Messages fill Spark's default 64 MB batches, and each core's Python worker holds several copies of its batch.
    """
    previous_value = spark.conf.get(_PYTHON_BATCH_SETTING, None)
    spark.conf.set(_PYTHON_BATCH_SETTING, str(_BYTES_PER_PYTHON_BATCH))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_PYTHON_BATCH_SETTING)
        else:
            spark.conf.set(_PYTHON_BATCH_SETTING, previous_value)


def ensure_repeatable(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` if needed so every action sees the same data. File scans have fixed input; Kafka reads don't."""
    return rows if len(rows._jdf.inputFiles()) else checkpoint(rows)


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a very large value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition an envelope scan that is too small to produce an input split for every core.

    Parsing costs far more than reading, so 1 MB of compressed JSON justifies a task. Large scans are never
    shuffled, and neither are tiny ones, where repartitioning would only produce small files.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = _estimated_bytes(df)
    if _BYTES_PER_PARSING_TASK < n_bytes < n_cores * _MIN_SPLIT_BYTES:
        return df.repartition(min(n_cores, ceil(n_bytes / _BYTES_PER_PARSING_TASK)))
    return df


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast_limit(n_rows: int) -> bool:
    """Return whether broadcasting `n_rows` narrow rows (a few ids each) stays under roughly 100 MB."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to narrow `rows` if `n_rows` passes `fits_broadcast_limit`. Larger inputs are shuffled."""
    return broadcast(rows) if fits_broadcast_limit(n_rows) else rows


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def collect_control(rows: DataFrame, limit: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect a control table, such as one row per day or per topic partition. Raise if it exceeds `limit` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(
            f"expected at most {limit} control rows of ({', '.join(rows.columns)})"
        )
    return collected


def control_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small control DataFrame. The data is sent to the JVM as Arrow, so no Python worker is started."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return (
            spark.range(0)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .where("false")
        )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def constant_array(values: Sequence[int]) -> Column:
    """Build a constant array column. A single string literal keeps planning fast, even with one value per task."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined, *remaining = dfs
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
