"""Row numbering and running aggregates that avoid sending an entire table or key to a single task.

A standard window sorts each window partition in a single task. Here rows are range-partitioned on both the key and
the ordering columns, which gives similarly sized partitions regardless of skew: a hot key simply spans many
partitions. Partitions are processed independently and then combined using one summary row per partition. The
partitioned rows are checkpointed because range boundaries are resampled each time a plan runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from rollcall.runtime import checkpoint, collect_control, constant_array, control_frame

_SLICE = "_slice"


class NumberedRows(NamedTuple):
    """A numbered DataFrame, its row count, and the count of sequence numbers allocated."""

    rows: DataFrame
    n_rows: int
    n_numbers: int


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    start: int = 1,
    size: str | None = None,
) -> NumberedRows:
    """Add `output_col` with consecutive row numbers from `start`, ordered by `order`, which must have no ties.

    If `order` is empty, rows are numbered in their current order without a shuffle. If given, `size` names a column
    of positive counts: each row reserves that many numbers and is assigned the first.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # These ids are consecutive within a partition, so one offset per partition closes the gaps between partitions.
    id_columns = {
        _SLICE: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    if size:
        exploded = df.withColumn("_unit", expr(f"explode(sequence(1, {size}))"))
        partitioned = checkpoint(
            exploded.withColumns(id_columns).where("_unit = 1").drop("_unit")
        )
    else:
        partitioned = checkpoint(df.withColumns(id_columns))
    agg_exprs = [
        f"min({output_col}) AS least",
        "count(*) AS n_rows",
        f"sum({size or 1}) AS n_numbers",
    ]
    partition_stats = sorted(
        collect_control(partitioned.groupBy(_SLICE).agg(*map(expr, agg_exprs)))
    )
    *starts, end = accumulate((row.n_numbers for row in partition_stats), initial=start)
    offsets = {
        row[_SLICE]: first - row.least
        for row, first in zip(partition_stats, starts, strict=True)
    }
    offset_array = constant_array(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    numbered = partitioned.withColumn(
        output_col, col(output_col) + offset_array[col(_SLICE)]
    )
    return NumberedRows(
        numbered.drop(_SLICE), sum(row.n_rows for row in partition_stats), end - start
    )


class RunningAggregate(NamedTuple):
    """An aggregate over the column `value`, with a `join` function that merges earlier and later partial results."""

    value: str
    aggregate: Callable[[str], Column]
    join: Callable[[Column, Column], Column]
    positional: bool = False


def running_sum(column: str) -> RunningAggregate:
    """Define a running sum of `column`, which is 0 when there are no preceding rows."""
    return RunningAggregate(
        column,
        F.sum,
        lambda earlier, later: coalesce(earlier, lit(0)) + coalesce(later, lit(0)),
    )


def running_max(column: str) -> RunningAggregate:
    """Define a running maximum of `column`, which is null when there are no preceding rows."""
    return RunningAggregate(column, F.max, greatest)


def running_min(column: str) -> RunningAggregate:
    """Define a running minimum of `column`, which is null when there are no preceding rows."""
    return RunningAggregate(column, F.min, least)


def previous_value(column: str) -> RunningAggregate:
    """Define a one-row lag of `column`, which is null for the first row. The column must not contain nulls."""
    return RunningAggregate(
        column, last, lambda earlier, later: coalesce(later, earlier), positional=True
    )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame range-partitioned by (`keys`, `order`) for computing running aggregates per key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # Partition boundaries: (partition id, hash of its last key, next partition id) for all but the last partition.
    seams: Sequence[tuple[int, int, int]]
    # Whether Spark knows that the rows are already partitioned by `_slice`.
    is_placed: bool = False

    @classmethod
    def by(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordered":
        """Range-partition `df`, reading it twice. Keys must be non-null, and `order` must have no ties within a key."""
        partitioned = checkpoint(
            df.repartitionByRange(*keys, *order).withColumn(
                _SLICE, spark_partition_id()
            )
        )
        last_keys = sorted(
            collect_control(
                partitioned.groupBy(_SLICE).agg(xxhash64(F.max(_key_struct(keys))))
            )
        )
        return cls(
            partitioned,
            keys,
            order,
            [(*current, following[0]) for current, following in pairwise(last_keys)],
        )

    @classmethod
    def unsliced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordered":
        """Use standard windows, which need only one shuffle. Suitable for data without hot keys."""
        return cls(df.withColumn(_SLICE, lit(0)), keys, order, seams=[])

    def with_columns(self, **columns: Column) -> "Ordered":
        """Add row-wise columns, preserving the partitioning."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_earlier(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add a column for each aggregate, computed over the strictly preceding rows with the same key."""
        window = (
            Window.partitionBy(_SLICE, *self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_aggs = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        df = self._one_slice_per_task().withColumns(partial_aggs)
        if self.seams:
            # Safe to broadcast: at most one row per partition, regardless of data size.
            df = df.join(
                broadcast(self._carried(aggregates)), [_SLICE, *self.keys], "left"
            )
        carryover = {
            name: col(f"_carried.{name}") if self.seams else lit(None)
            for name in aggregates
        }
        merged_aggs = {
            name: agg.join(carryover[name], col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self, rows=df.withColumns(merged_aggs).drop("_carried"), is_placed=True
        )

    def _one_slice_per_task(self) -> DataFrame:
        """Give each range its own task, since a window's hash shuffle could colocate several ranges of a hot key."""
        if self.is_placed or not self.seams:
            return self.rows
        *_, last_partition_id = self.seams[-1]
        return self.rows.repartitionById(last_partition_id + 1, col(_SLICE))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each partition's carryover from all earlier ones. Only a partition's last key can span a boundary."""
        boundaries = control_frame(
            self.rows.sparkSession, self.seams, f"{_SLICE} int, _tail bigint, _next int"
        )
        hashed = self.rows.withColumn("_tail", xxhash64(_key_struct(self.keys)))
        agg_exprs = [
            (
                max_by(agg.value, struct(*self.order))
                if agg.positional
                else agg.aggregate(agg.value)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        partition_aggs = (
            hashed.join(broadcast(boundaries), [_SLICE, "_tail"])
            .groupBy("_next", *self.keys)
            .agg(*agg_exprs)
        )
        window = (
            Window.partitionBy(*self.keys)
            .orderBy("_next")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        carryover = struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return partition_aggs.select(
            col("_next").alias(_SLICE), *self.keys, carryover.alias("_carried")
        )


def _key_struct(keys: Sequence[str]) -> Column:
    return struct(*keys) if keys else lit(0)
