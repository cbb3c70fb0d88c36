"""An exact similarity self-join for strings within edit distance 2 that avoids all-pairs comparison within a block.

If the shorter string of a pair is split into three segments, two edits leave one segment intact, so the longer string
contains it at one of a few known positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Only strings that share
such a segment are compared. When many do, as with a common first name, the shared segment is removed and the same
filter is applied to the remainders, which are still within edit distance 2, until every bucket is small.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    levenshtein,
    lit,
    struct,
    when,
    xxhash64,
)

from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, shuffle_partitions, staged, union_all

MAX_EDITS = 2
MAX_BUCKET_ROWS = 256

# (this string's length minus the other's, segment index, segment shift in this string). The first and last segments
# are anchored to their ends. The middle one is only needed when there is exactly one edit on each side of it.
_SEGMENT_POSITIONS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment, shifts in enumerate(([0], range(length_diff - 1, 2), [length_diff]))
    for shift in shifts
]


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Find all pairs of rows with equal `blocking_keys` whose `text_col` values are one or two edits apart.

    `df` must be unique on the blocking keys and text column. Returns the two rows as the structs `left` and `right`,
    along with their Levenshtein `distance`.
    """
    pending = df.select(
        struct(*df.columns).alias("item"),
        xxhash64(*blocking_keys).alias("bucket"),
        col(text_col).alias("rest"),
        lit(True).alias("is_own"),
    )
    finalized_segments = []
    with ExitStack() as stack:

        def stage(intermediate: DataFrame) -> DataFrame:
            return stack.enter_context(staged(intermediate))

        while True:
            segments = _index_by_segment(pending)
            oversized_buckets = stage(
                _find_oversized_buckets(segments, max_bucket_rows)
            )
            if oversized_buckets.isEmpty():
                return checkpoint(
                    _compare_within_buckets(
                        union_all([*finalized_segments, segments]),
                        blocking_keys,
                        text_col,
                    )
                )
            flagged = skew_aware_join(
                segments, oversized_buckets, ["bucket"], row_id=["item"]
            )
            finalized_segments.append(
                flagged.where("has_owner IS NULL").drop("has_owner")
            )
            to_split = stage(flagged.where("has_owner").drop("has_owner").distinct())
            pending = skew_aware_join(
                to_split,
                stage(_common_affix_lengths(to_split)),
                ["bucket"],
                row_id=["item"],
            ).selectExpr(
                "item",
                "bucket",
                "substring(rest, head + 1, char_length(rest) - head - tail) AS rest",
                "is_own",
            )


def _index_by_segment(df: DataFrame) -> DataFrame:
    """Bucket each string by its own three segments (`is_own`) and by probe segments a similar string could have."""
    positions_sql = ", ".join(f"struct{position}" for position in _SEGMENT_POSITIONS)
    segment_bounds = (
        df.selectExpr(
            "*", f"inline(array({positions_sql})) AS (shorter_by, piece, shift)"
        )
        .selectExpr("*", "char_length(rest) - shorter_by AS whole")
        .selectExpr(
            "*",
            "int(piece * whole div 3 + shift) AS start",
            "int((piece + 1) * whole div 3 - piece * whole div 3) AS size",
        )
    )
    return segment_bounds.where("whole >= 0 AND start >= 0").selectExpr(
        "item",
        "xxhash64(bucket, whole, piece, substring(rest, start + 1, size)) AS bucket",
        "overlay(rest PLACING '' FROM start + 1 FOR size) AS rest",
        "is_own AND shorter_by = 0 AND shift = 0 AS is_own",
    )


def _find_oversized_buckets(segments: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Find buckets too large to compare directly. Those without an `is_own` row yield no pairs and are not split.

    Once a bucket's `is_own` rows have at most two characters left, they all match each other, so splitting cannot help.
    """
    bucket_stats = segments.groupBy("bucket").agg(
        count("*").alias("n_rows"),
        F.max(when(col("is_own"), char_length("rest"))).alias("unshared"),
    )
    oversized_buckets = bucket_stats.where(
        f"n_rows > {max_bucket_rows} AND (unshared IS NULL OR unshared > {MAX_EDITS})"
    )
    return oversized_buckets.selectExpr("bucket", "unshared IS NOT NULL AS has_owner")


def _common_affix_lengths(segments: DataFrame) -> DataFrame:
    """Return common prefix (`head`) and suffix (`tail`) lengths per bucket. Stripping both preserves edit distances."""

    def common_prefix_length_sql(expr: str) -> str:
        char_matches = f"zip_with(split(min({expr}), ''), split(max({expr}), ''), (a, b) -> a <=> b)"
        return f"int(least(array_position(array_append({char_matches}, false), false) - 1, min(char_length(rest))))"

    affix_exprs = [
        f"{common_prefix_length_sql('rest')} AS head",
        f"{common_prefix_length_sql('reverse(rest)')} AS tail",
    ]
    lengths = segments.groupBy("bucket").agg(
        F.min(char_length("rest")).alias("shortest"), *map(F.expr, affix_exprs)
    )
    return lengths.selectExpr("bucket", "head", "least(tail, shortest - head) AS tail")


def _compare_within_buckets(
    segments: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    # Spark estimates this join's size before the segments are exploded, so it would broadcast and use too few tasks.
    partitioned = segments.repartition(
        shuffle_partitions(segments.sparkSession), "bucket"
    )
    indexed = partitioned.where("is_own").selectExpr("bucket", "item AS left")
    candidates = indexed.hint("merge").join(
        partitioned.selectExpr("bucket", "item AS right"), "bucket"
    )
    same_block = " AND ".join(f"left.{name} <=> right.{name}" for name in blocking_keys)
    left = col(f"left.{text_col}")
    right = col(f"right.{text_col}")
    return (
        candidates.where(same_block)
        .where((char_length(left) < char_length(right)) | (left < right))
        .select("left", "right", levenshtein(left, right, MAX_EDITS).alias("distance"))
        .where("distance > 0")
        .distinct()
    )
