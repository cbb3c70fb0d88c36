"""Remove exact and near duplicates of long passages, keeping the first occurrence of each.

MinHash LSH finds candidate paragraph pairs, which are verified by exact Jaccard similarity. Only the first paragraph of
each connected component is kept. This misses passages that are embedded in otherwise different paragraphs or span
several short ones, so an exact substring search follows (see `verbatim`).
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    posexplode,
    split,
    struct,
)

from rollcall.llm.corpus import (
    ROW_KEY,
    WORD,
    has_min_words,
    find_duplicate_rows,
    alias_columns,
    row_key,
    text_digest,
    valid_utf8_text,
)
from rollcall.llm.linking import link_texts
from rollcall.llm.minhash import Similarity, compute_signatures
from rollcall.llm.screen import with_bloom_flag
from rollcall.llm.verbatim import find_duplicate_spans
from rollcall.llm.words import chunks
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, staged

MIN_WORDS = 50
PARAGRAPH_SIMILARITY = Similarity(recall=0.995, max_hashes=128)

_SPANS = "array<struct<start:bigint,end:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: Similarity = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_chars` and `removed_spans` for each input row.

    Each line is treated as a paragraph. A paragraph of at least `min_words` words is removed if it is clustered with an
    earlier one in any document. Any run of `min_words` words that also appears in a document with a lower ID is removed
    too. Matching ignores case and spacing. Spans are half-open [`start`, `end`) code point ranges in the original text
    and include trailing whitespace.

    Null text becomes an empty string, and null IDs sort last. Duplicate rows are treated as one document and have the
    same spans removed. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", *alias_columns(row_key()), valid_utf8_text().alias("text")
    )
    duplicate_paragraphs = _repeated_paragraphs(texts, min_words, similarity)
    removals = checkpoint(
        duplicate_paragraphs.join(
            find_duplicate_spans(texts, min_words), ROW_KEY, "full"
        )
    )

    flagged = with_bloom_flag(texts, removals, ROW_KEY, "may_lose")
    candidates = (
        flagged.where("may_lose")
        .join(removals, ROW_KEY, "left")
        .drop(*ROW_KEY, "may_lose")
    )
    deduped = candidates.mapInArrow(
        _remove_spans,
        f"{texts.select('doc_id', 'text').schema.toDDL()}, removed_spans {_SPANS}",
    )
    unchanged = flagged.where("NOT may_lose").select(
        "doc_id", "text", array().cast(_SPANS).alias("removed_spans")
    )
    removed_chars_expr = "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars"
    return deduped.unionByName(unchanged).selectExpr(
        "doc_id", "text", removed_chars_expr, "removed_spans"
    )


def _repeated_paragraphs(
    texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Return the indices of the `paragraphs` to remove per affected document: all but the first in each component."""
    lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("paragraph", "text")
    )
    paragraphs = lines.where(has_min_words(col("text"), min_words)).withColumn(
        "digest", text_digest(col("text"))
    )
    with staged(compute_signatures(paragraphs, similarity)) as signatures:
        components = link_texts(signatures, paragraphs, similarity, count_links=False)
        joined = skew_aware_join(
            signatures.drop("bands"), components, ["digest"], row_id=["serial"]
        )
        component = coalesce("component", "digest").alias("component")
        clustered = checkpoint(joined.select(*ROW_KEY, "paragraph", component))
    duplicates = find_duplicate_rows(
        clustered, "component", struct(*ROW_KEY, "paragraph")
    )
    return duplicates.groupBy(*ROW_KEY).agg(
        collect_set("paragraph").alias("paragraphs")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts, removed_spans = [], []
        for row in chunk.to_pylist():
            spans = _merge_spans(
                row["text"], row["paragraphs"] or [], row["word_runs"] or []
            )
            bounds = [0, *(bound for span in spans for bound in span), None]
            texts.append(
                "".join(
                    row["text"][start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
            removed_spans.append(spans)
        columns = {
            "text": pa.array(texts, pa.string()),
            "removed_spans": pa.array(removed_spans, _ARROW_SPANS),
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})


def _merge_spans(
    text: str, paragraph_indices: Sequence[int], word_runs: Sequence[dict]
) -> list[tuple[int, int]]:
    """Convert paragraph indices and word runs to sorted code point spans, merging overlapping or adjacent spans."""
    spans = []
    if paragraph_indices:
        starts = np.cumsum([0, *(len(line) + 1 for line in text.split("\n"))]).tolist()
        spans += [
            (starts[index], min(starts[index + 1], len(text)))
            for index in paragraph_indices
        ]
    if word_runs:
        starts = [*(word.start() for word in re.finditer(WORD, text)), len(text)]
        spans += [(starts[run["first"]], starts[run["end"]]) for run in word_runs]
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
