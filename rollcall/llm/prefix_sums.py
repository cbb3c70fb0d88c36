"""Distributed prefix sums within groups of any size, ordered by a random 64-bit `key`.

Keys are uniformly distributed, so equal-width key ranges are balanced without sampling and are stable across task
retries. Sorting a heavily skewed group is thus spread across all tasks. Each range is summed independently and then
offset by the total of the preceding ranges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, zeroifnull

from rollcall.runtime import shuffle_partitions

_RANGES_PER_PARTITION = 4


def with_key_range(df: DataFrame) -> DataFrame:
    """Add `key_range`, a bucket id that increases monotonically with `key`."""
    n_ranges = _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return df.withColumn("key_range", shiftright(shiftright("key", 32) * n_ranges, 32))


def range_totals(df: DataFrame, group_col: str, value_expr: str) -> DataFrame:
    """Return the sum of `value_expr` per group and key range, as `range_total`."""
    return df.groupBy(group_col, "key_range").agg(
        F.sum(expr(value_expr)).alias("range_total")
    )


def with_prefix_sum(
    df: DataFrame, totals: DataFrame, group_col: str, value_expr: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_expr` within each group, ordered by `key`.

    `totals` must be the `range_totals` of `df`; any extra columns in it are joined in too. Group keys must not be null.
    """
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy("key_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(group_col, "key_range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn(
        "before", zeroifnull(F.sum("range_total").over(preceding_ranges))
    ).drop("range_total")
    local_prefix_sum = zeroifnull(F.sum(expr(value_expr)).over(preceding_rows))
    return df.join(offsets, [group_col, "key_range"]).withColumn(
        "before", col("before") + local_prefix_sum
    )
