"""Exact text deduplication by progressive refinement, using only built-in functions.

Texts are grouped by length, then by prefix hash if they share a length, and only the remaining duplicate candidates
are hashed in full. No text is shuffled: each stage passes a Bloom filter of its candidate groups to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rollcall.llm.corpus import alias_columns, text_or_empty
from rollcall.llm.screen import with_bloom_flag, bloom_filter
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, staged

PREFIX_CHARS = 64

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, then the columns named in `carry`.

    Texts match only if they are identical, and null text is treated as empty. Each group keeps the row with the
    largest `doc_id`; null ids sort first. Duplicate rows are all counted, but exactly one row per group is kept.
    Columns in `carry` whose names collide with a result column are dropped. Empty input returns no rows.
    """
    carry = [name for name in carry if name.lower() not in _RESULT_COLUMNS]
    hashed = _hash_duplicate_candidates(docs, carry, prefix_chars)
    candidates = hashed.where(col("full_hash").isNotNull())
    groups = candidates.groupBy("full_hash").agg(
        F.max("claim").alias("winner"), count("*").alias("group_size")
    )
    grouped = skew_aware_join(candidates, groups, ["full_hash"], row_id=["claim"])
    unique = hashed.where(col("full_hash").isNull()).withColumns(
        {"winner": col("claim"), "group_size": lit(1)}
    )
    return grouped.unionByName(unique).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        *(col(f"carried_{index}").alias(name) for index, name in enumerate(carry)),
    )


def _hash_duplicate_candidates(
    docs: DataFrame, carry: Sequence[str], prefix_chars: int
) -> DataFrame:
    """Return each row's sort key (`claim`) and `full_hash`, which is null if length and prefix prove it unique."""
    text = text_or_empty()
    key_cols = alias_columns(
        {
            "length": octet_length(text),
            "prefix": xxhash64(substring(text, 1, prefix_chars)),
        }
    )
    passthrough_cols = {
        f"carried_{index}": struct("*")[name] for index, name in enumerate(carry)
    }
    with staged(docs.select(*key_cols)) as keys_df:
        same_length = bloom_filter(
            keys_df, _find_duplicate_keys(keys_df, "length"), ["length"]
        )
        same_prefix = _find_duplicate_keys(same_length, "length", "prefix")
        rows = docs.select(
            "doc_id", text.alias("text"), *key_cols, *alias_columns(passthrough_cols)
        )
        flagged = with_bloom_flag(rows, same_prefix, ["length", "prefix"], "survives")
        sort_key = struct("doc_id", monotonically_increasing_id().alias("serial"))
        full_hash = when(col("survives"), unhex(sha2("text", 256)))
        return checkpoint(
            flagged.select(
                sort_key.alias("claim"), full_hash.alias("full_hash"), *passthrough_cols
            )
        )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1")
