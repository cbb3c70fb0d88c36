"""A Bloom filter built from DataFrame operations, used to prefilter rows at scan time before any shuffle.

The filter is a table of at most `BLOOM_FILTER_WORDS` 64-bit words, so its broadcast size is bounded. It has no false
negatives. The false positive rate is about 1% for up to two million keys and rises beyond that. False positives add
work but do not affect results, provided an exact check follows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BLOOM_FILTER_WORDS = 1 << 19

# Offsets of 6-bit fields in the key hash. Each field selects one bit in the key's filter word.
_BIT_FIELDS = (46, 52, 58)


def _word_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("bigint")
    bit_indices = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    )
    bits = (call_function("shiftleft", one, bit_index) for bit_index in bit_indices)
    return pmod(key_hash, BLOOM_FILTER_WORDS), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def with_bloom_flag(
    probe_df: DataFrame, build_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows that match `build_df` on `key_cols`, with occasional false positives."""
    word_index, mask = _word_and_mask(key_cols)
    filter_words = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = probe_df.withColumn("_word", word_index).join(
        broadcast(filter_words), "_word", "left"
    )
    return joined.withColumn(
        flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `probe_df` that match `build_df` on `key_cols`, plus occasional false positives."""
    return (
        with_bloom_flag(probe_df, build_df, key_cols, "_passes")
        .where("_passes")
        .drop("_passes")
    )
