"""Skew-aware joins, deduplication and row expansion that keep tasks balanced when the data has hot keys."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollcall.runtime import fits_broadcast_limit, shuffle_partitions, will_be_broadcast

# Keys with more than 1 / _MAX_HOT_KEYS of the rows are salted. Adaptive query execution handles milder skew.
_MAX_HOT_KEYS = 200
_SKETCH_ITEMS = 1500
_SALTS_PER_PARTITION = 4
_COPIES_PER_ROW = 1024
_RECENT_KEYS = 10_000


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the hot keys of `df`, detected eagerly using a fixed-size sketch per task."""
    top_keys_sql = (
        f"approx_top_k(xxhash64({', '.join(keys)}), {_MAX_HOT_KEYS}, {_SKETCH_ITEMS})"
    )
    [[hashes]] = df.selectExpr(
        f"filter({top_keys_sql}, key -> key.count * {_MAX_HOT_KEYS} > count(*)).item"
    ).collect()
    return xxhash64(*keys).isin(hashes)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_id: Sequence[str],
    keys_like: DataFrame | None = None,
    n_keys: int | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table that has one row per key, using null-safe equality.

    A small lookup table is broadcast, so skew does not matter. Otherwise rows with a hot key are salted by `row_id`,
    and the lookup row for that key is replicated for every salt value; other keys add no overhead. Detecting hot keys
    takes an extra pass over the join keys of `df`, or of `keys_like`, a cheaper DataFrame with the same keys.
    If the lookup table is narrow and its row count is known, pass it as `n_keys`, which is more reliable than Spark's
    size estimate.
    """
    if n_keys is not None and fits_broadcast_limit(n_keys):
        return _null_safe_join(df, broadcast(lookup), keys, how)
    if will_be_broadcast(lookup):
        return _null_safe_join(df, lookup, keys, how)
    is_hot = has_hot_key(df if keys_like is None else keys_like, keys)
    n_salts = when(
        is_hot, _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted = df.withColumn("_lane", pmod(F.hash(*row_id), n_salts))
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return _null_safe_join(salted, replicated, [*keys, "_lane"], how).drop("_lane")


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_table_{name}" for name in keys}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, no matter how far apart the duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be shuffled to one task.
    Each task therefore first drops rows with recently seen keys, which needs neither a state store nor a shuffle.
    A fixed number of keys is cached across Arrow batches, since a batch holds only a few rows when they are large.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recent_keys = []
        for batch in batches:
            key_table = pa.concat_tables([*recent_keys, pa.table(batch.select(keys))])
            indices = np.arange(key_table.num_rows)
            n_cached = key_table.num_rows - batch.num_rows
            indexed = key_table.append_column("row", pa.array(indices - n_cached))
            first_indices = (
                indexed.group_by(keys, use_threads=False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )
            yield batch.take(first_indices[first_indices >= 0])
            # Copy the keys, because a slice would keep the whole batch in memory.
            recent_keys = [key_table.take(indices[-_RECENT_KEYS:])]

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its `count_col` value, which must be positive. Large counts are distributed across tasks."""
    low_count_rows = df.where(col(count_col) <= _COPIES_PER_ROW)
    chunks = (
        df.where(col(count_col) > _COPIES_PER_ROW)
        .withColumn(
            "_done", expr(f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_ROW}))")
        )
        .repartition(shuffle_partitions(df.sparkSession))
        .withColumn(count_col, expr(f"least({count_col} - _done, {_COPIES_PER_ROW})"))
        .drop("_done")
    )
    return (
        low_count_rows.unionByName(chunks)
        .withColumn(count_col, expr(f"explode(sequence(1, {count_col}))"))
        .drop(count_col)
    )
