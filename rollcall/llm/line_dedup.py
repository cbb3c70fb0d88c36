"""Remove boilerplate, defined as lines that occur on many distinct sites, using only built-in functions.

Repetition within a single site does not make a line boilerplate. Distinct sites per line are estimated with a
HyperLogLog sketch. Sketches are merged during aggregation, so even the most frequent line costs only a few kilobytes
per task. Exact counts are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.corpus import (
    ROW_KEY,
    bind,
    nest_row,
    alias_columns,
    row_key,
    unnest_row,
    text_or_empty,
)
from rollcall.llm.screen import bloom_filter
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, staged

MIN_SITES = 10
SKETCH_BITS = 12

# An estimate is trusted only if it is at least this many standard errors from the threshold.
_SKETCH_ERROR_MARGIN = 10
_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from each text and add `lines_removed`. All rows are kept.

    Lines are split on line feeds and trimmed before comparison; blank lines are always kept. With `keep_first`, the
    document with the smallest id among those containing a line keeps it, so that an article copied by many sites is
    not removed entirely. Null ids sort last, and tied rows all keep the line.

    All null sites count as one site. Duplicate rows do not affect site counts and are cleaned identically. A text with
    no lines removed is unchanged, even if null, and one with all lines removed becomes empty. Other columns pass
    through, except that `n_chars` and `lines_removed` are recomputed. Empty input returns no rows.
    """
    with staged(line_occurrences(docs, site_col)) as lines:
        boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
        occurrences = _lookup_occurrences(boilerplate, lines)
        if keep_first:
            occurrences = occurrences.where("place > first_place")
        removals = checkpoint(
            occurrences.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("removed"))
        )
    rows = nest_row(docs, **row_key()).join(removals, ROW_KEY, "left")
    text = col("row.text")
    removed = col("removed")
    cleaned = when(removed.isNull(), text).otherwise(_remove_lines(text, removed))
    return unnest_row(
        rows, text=cleaned, lines_removed=zeroifnull(array_size(removed)).cast("bigint")
    )


def line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line: its document's key, `site`, `line_no` and `line_hash`."""
    exploded = posexplode(split(text_or_empty(), "\n")).alias("line_no", "line")
    lines = docs.select(
        *alias_columns(row_key()), col(site_col).cast("string").alias("site"), exploded
    )
    trimmed = btrim("line", lit(_TRIM_CHARS))
    return lines.where(trimmed != "").select(
        *ROW_KEY, "site", "line_no", xxhash64(trimmed).alias("line_hash")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return `line_hash` and `first_place` for lines from `line_occurrences` found on at least `min_sites` sites."""
    error_factor = 1 + _SKETCH_ERROR_MARGIN * 1.04 / sqrt(2**sketch_bits)
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    site_estimates = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("estimate"),
        F.min("place").alias("first_place"),
    )
    with staged(
        site_estimates.where(col("estimate") >= min_sites / error_factor)
    ) as candidates:
        is_certain = col("estimate") >= min_sites * error_factor
        sites = (
            _lookup_occurrences(candidates.where(~is_certain), lines)
            .select("line_hash", "first_place", "site")
            .distinct()
        )
        confirmed = (
            sites.groupBy("line_hash", "first_place")
            .count()
            .where(col("count") >= min_sites)
        )
        return checkpoint(
            candidates.where(is_certain)
            .drop("estimate")
            .unionByName(confirmed.drop("count"))
        )


def _lookup_occurrences(hashes: DataFrame, lines: DataFrame) -> DataFrame:
    return skew_aware_join(
        bloom_filter(lines, hashes, ["line_hash"]),
        hashes,
        ["line_hash"],
        "inner",
        row_id=[*ROW_KEY, "line_no"],
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )

    return array_join(bind(filter_lines, split(text, "\n")), "\n")
