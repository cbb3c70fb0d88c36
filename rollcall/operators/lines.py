"""Convert messages to JSON Lines text without parsing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    first,
    lit,
    pmod,
    sort_array,
    struct,
)

from rollcall.functions.text import replace_newlines, sha256_hex
from rollcall.model import POSITION
from rollcall.operators.persons import message_text


def message_lines(messages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert each non-null message value to a single-line `json_value`. Only line breaks are changed."""
    return messages.where("msg_value IS NOT NULL").select(
        replace_newlines(message_text()).alias("json_value"), *extra_columns
    )


def bundle_lines(messages: DataFrame, offsets_per_bundle: int = 100) -> DataFrame:
    """Concatenate lines in offset order into one JSON Lines `text` per partition and offset block.

    Offsets are unique within a partition, so a bundle has at most `offsets_per_bundle` lines.
    """
    block_start = col("msg_offset") - pmod("msg_offset", lit(offsets_per_bundle))
    sorted_lines = sort_array(collect_list(struct("msg_offset", "json_value")))[
        "json_value"
    ]
    bundles = message_lines(messages, *POSITION).groupBy(
        "msg_partition", block_start.alias("block_start")
    )
    return bundles.agg(
        count("*").alias("n_messages"), array_join(sorted_lines, "\n").alias("text")
    )


def distinct_lines(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate by `json_value`, adding `line_sha256`, `n_copies` and `extra_aggs`. Uses map-side aggregation."""
    aggregates = {
        "json_value": first("json_value"),
        "n_copies": count("*"),
        **extra_aggs,
    }
    by_digest = lines.groupBy(sha256_hex("json_value").alias("line_sha256"))
    return by_digest.agg(*(column.alias(name) for name, column in aggregates.items()))
