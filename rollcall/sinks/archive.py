"""Raw archive sink: stores each message, unparsed, as one line in JSON Lines files on any Hadoop file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, StringType, StructType

from rollcall.functions.clock import utc_day
from rollcall.model import POSITION
from rollcall.operators.lines import message_lines
from rollcall.runtime import control_frame, run_in_parallel
from rollcall.sinks.store import Rewrite, Step, Store

LINES = "lines"

_ORIGINS = "origins"
_LINE_SCHEMA = StructType().add("json_value", StringType())
_DATED_LINE_SCHEMA = (
    StructType().add("json_value", StringType()).add("event_date", DateType())
)
_BYTE_ORDER_MARK = "\ufeff"
_HAS_BOM_SQL = f"startswith(json_value, '{_BYTE_ORDER_MARK}')"


def as_file_content(lines: DataFrame) -> DataFrame:
    """Prepare lines to be written as one text file per task.

    Readers strip a byte order mark (BOM) at the start of a file, so prepend a second BOM if the first line has one.
    """
    is_first_row = expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    return lines.withColumn("starts_file", is_first_row).selectExpr(
        f"if(starts_file AND {_HAS_BOM_SQL}, '{_BYTE_ORDER_MARK}' || json_value, json_value) AS json_value"
    )


def _read_or_empty(store: Store, table: str, schema: StructType | str) -> DataFrame:
    snapshot = store.snapshot()
    return (
        snapshot.read(table)
        if table in snapshot.tables
        else control_frame(store.spark, [], schema)
    )


class Archive:
    """An archive that supports full overwrites and appends. Lines are DataFrames with a `json_value` column."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    @property
    def location(self) -> str:
        """The stable directory under which external tools can read the archive as plain JSON Lines files."""
        return self.store.folder / LINES

    def attach(self, uri: str) -> None:
        """Register existing JSON Lines files in place, without copying them."""
        with self.store.transaction() as txn:
            txn.define(LINES, _LINE_SCHEMA, "text")
            txn.attach(LINES, uri)

    def read(self) -> DataFrame:
        """Return all lines, in no particular order."""
        return _read_or_empty(self.store, LINES, _LINE_SCHEMA)

    def origins(self) -> DataFrame:
        """Return the partitions and offsets recorded by `append_messages`, stored separately to keep the lines raw."""
        return _read_or_empty(
            self.store, _ORIGINS, "msg_partition int, msg_offset bigint"
        )

    def replace(self, lines: DataFrame) -> int:
        """Overwrite the archive and return the new line count. Old lines stay readable until the write completes."""
        with self.store.transaction() as txn:
            txn.define(LINES, _LINE_SCHEMA, "text")
            txn.drop(_ORIGINS)
            return txn.replace(LINES, as_file_content(lines))

    @contextmanager
    def rewriting(self) -> Iterator[Rewrite]:
        """Open a transaction to read and overwrite the lines. Fail rather than lose concurrently appended lines."""
        with self.store.transaction() as txn:
            txn.define(LINES, _LINE_SCHEMA, "text")
            yield Rewrite(
                txn.read(LINES),
                lambda lines: txn.replace(LINES, as_file_content(lines)),
            )

    def append(self, lines: DataFrame) -> int:
        """Append lines and return the number written."""
        with self.store.transaction() as txn:
            txn.define(LINES, _LINE_SCHEMA, "text")
            return txn.append(LINES, as_file_content(lines))

    def append_messages(self, messages: DataFrame, step: Step | None = None) -> int:
        """Append `messages` as lines and record their partitions and offsets. Idempotent per `step`."""
        lines = message_lines(messages, *POSITION)
        tables = {LINES: as_file_content(lines), _ORIGINS: lines.select(*POSITION)}
        with self.store.transaction(step) as txn:
            if txn.has_applied(step):
                return 0
            txn.define(LINES, _LINE_SCHEMA, "text")
            return run_in_parallel(
                self.store.spark, lambda name: txn.append(name, tables[name]), tables
            )[LINES]


class DatedArchive:
    """An archive partitioned by UTC message date. Frequent runs accumulate small files in each partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def append_messages(self, messages: DataFrame, step: Step | None = None) -> int:
        """Append each message to its date partition and return the number of lines written. Idempotent per `step`."""
        lines = message_lines(messages, utc_day("msg_time").alias("event_date"))
        metrics = Observation()
        observed = lines.observe(
            metrics,
            expr(
                f"collect_set(if({_HAS_BOM_SQL}, string(event_date), null)) AS marked_days"
            ),
        )
        with self.store.transaction(step) as txn:
            if txn.has_applied(step):
                return 0
            txn.define(LINES, _DATED_LINE_SCHEMA, "text", "event_date")
            n_lines = txn.append(LINES, observed.where(f"NOT {_HAS_BOM_SQL}"))
            # A multi-partition write cannot tell which line starts a file, so write the rare BOM lines one day at a time.
            for day in metrics.get.get("marked_days", []):
                bom_lines = lines.where(_HAS_BOM_SQL).where(col("event_date") == day)
                n_lines += txn.append(LINES, as_file_content(bom_lines), day)
            return n_lines

    def read(self) -> DataFrame:
        """Return all lines as `json_value` with their `event_date`. Filtering on `event_date` prunes partitions."""
        return _read_or_empty(self.store, LINES, _DATED_LINE_SCHEMA)
