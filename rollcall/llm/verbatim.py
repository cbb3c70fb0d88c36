"""Find every n-word window that a document shares with an earlier one, without shuffling one row per word.

A window's anchor is the minimum hash of its shorter n-grams. This is a single-row MinHash band, so identical windows
always collide. Adjacent windows usually share an anchor, which keeps the number of anchors small. Only windows whose
anchor occurs in at least two distinct texts are then fully hashed and compared.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from rollcall.llm.corpus import ROW_KEY, bind, find_duplicate_rows, text_digest
from rollcall.llm.screen import bloom_filter
from rollcall.llm.words import (
    Ragged,
    chunks,
    distinct,
    find_in_sorted,
    ngram_hashes,
    consecutive_ranges,
    word_hashes,
)
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, staged

_KEY_SCHEMA = "place bigint, variant bigint"
# Anchor length as a fraction of the window. Shorter n-grams give fewer anchors; longer ones give fewer false positives.
_ANCHOR_FRACTION = 0.4


def find_duplicate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the duplicate spans (`word_runs`, as [`first`, `end`)) of each `ROW_KEY` repeating an earlier `place`."""
    with staged(_with_anchors(texts, window_size)) as anchored:
        full_span = array(struct(lit(0).alias("first"), col("n_words").alias("end")))
        exact_dups = checkpoint(
            find_duplicate_rows(anchored, "digest", col("place")).select(
                *ROW_KEY, full_span.alias("word_runs")
            )
        )
        candidates = _find_candidates(anchored)
    candidate_texts = (
        bloom_filter(texts, candidates, ROW_KEY)
        .select(*ROW_KEY, "text")
        .dropDuplicates(ROW_KEY)
        .join(candidates, ROW_KEY)
    )
    with staged(_candidate_windows(candidate_texts, window_size)) as windows:
        starts = sort_array(collect_list("start"))
        window_dups = (
            find_duplicate_rows(windows, "window", col("place"))
            .groupBy(*ROW_KEY)
            .agg(starts.alias("starts"))
        )
        spans = bind(lambda starts: _merge_windows(starts, window_size), col("starts"))
        return checkpoint(
            window_dups.select(*ROW_KEY, spans.alias("word_runs")).unionByName(
                exact_dups.distinct()
            )
        )


def _with_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Compute `digest`, `n_words` and `anchors` for each text with at least `window_size` words."""

    def compute_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = word_hashes(chunk["text"])
            anchors = window_anchors(words, window_size)
            is_new = anchors.values != np.roll(anchors.values, 1)
            is_new[anchors.bounds[:-1][anchors.sizes > 0]] = True
            with_counts = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.sizes, pa.int32())
            )
            yield with_counts.append_column(
                "anchors", anchors.where(is_new).to_arrow()
            ).filter(words.sizes >= window_size)

    with_digest = texts.select(
        *ROW_KEY, text_digest(col("text")).alias("digest"), "text"
    )
    return with_digest.mapInArrow(
        compute_anchors,
        f"{_KEY_SCHEMA}, digest binary, n_words int, anchors array<bigint>",
    )


def window_anchors(words: Ragged, window_size: int) -> Ragged:
    """Compute the anchor of every window in each text, using a sliding minimum that doubles in width each step."""
    ngram_size = max(round(window_size * _ANCHOR_FRACTION), 1)
    ngrams = ngram_hashes(words, ngram_size)
    target_width = window_size - ngram_size + 1
    width = 1
    min_hashes = ngrams.values
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return consecutive_ranges(
        ngrams.bounds[:-1], np.maximum(ngrams.sizes - target_width + 1, 0)
    ).through(min_hashes)


def _find_candidates(anchored: DataFrame) -> DataFrame:
    """Return the first row of each candidate text, with the `anchors` it shares with a different text."""
    anchors = anchored.select(*ROW_KEY, explode("anchors").alias("anchor"))
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("variant") != F.max("variant")).alias("is_shared")
    )
    with staged(anchor_flags.where("is_shared").select("anchor")) as shared:
        matched = skew_aware_join(
            bloom_filter(anchors, shared, ["anchor"]),
            shared,
            ["anchor"],
            "inner",
            row_id=["place"],
        )
        by_text = matched.groupBy("variant")
        return checkpoint(
            by_text.agg(
                F.min("place").alias("place"), collect_set("anchor").alias("anchors")
            )
        )


def _candidate_windows(candidates: DataFrame, window_size: int) -> DataFrame:
    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = word_hashes(chunk["text"])
            anchors = window_anchors(words, window_size)
            matches, _ = find_in_sorted(
                distinct(chunk["anchors"].flatten().to_numpy().view(np.uint64)),
                anchors.values,
            )
            row_indices = anchors.owners[matches]
            starts = (matches - anchors.bounds[row_indices]).astype(np.int32)
            hashes = ngram_hashes(words, window_size).values[matches].view(np.int64)
            keys = {name: chunk[name].take(row_indices) for name in ROW_KEY}
            yield pa.record_batch({**keys, "start": starts, "window": hashes})

    return candidates.mapInArrow(
        hash_windows, f"{_KEY_SCHEMA}, start int, window bigint"
    )


def _merge_windows(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into spans. `starts` must be sorted in ascending order."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return coalesce(next_start - prev_start > window_size, lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(
            first.alias("first"), (last + window_size).alias("end")
        ),
    )
