"""Packing tokenized documents into training sequences of a fixed window, with little padding.

`cut_documents` makes pieces, `pack_pieces` gives each its place, and `assemble_sequences` joins them. A document is
cut only where it fills a whole window. The plan is made from the histogram of piece lengths alone. It
has slots for each length, and the n-th piece of a length, in random order, takes the n-th slot.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.corpus import nest_row, unnest_row, valid_utf8_text
from rollcall.llm.packing_plan import Plan, plan_sequences
from rollcall.llm.prefix_sums import range_totals, with_key_range, with_prefix_sum
from rollcall.llm.tokenizing import (
    ID_TYPE,
    TOKENIZING_CHUNK_BYTES,
    ids_column,
    distribute_encoder,
)
from rollcall.llm.words import Ragged, chunks, consecutive_ranges
from rollcall.runtime import checkpoint

WINDOW = 1024

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_slots",
    "first_sequence",
    "first_offset",
    "each",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each row, append `end_id`, and cut the ids into whole windows and one remainder.

    A piece has `doc_id`, `start` within its document, `length`, `doc_tokens`, and `ids` as little-endian 32-bit
    integers. A null or empty text is its end id alone. Ids are only passed on, so null and repeated ones are cut like
    any other row. Other columns are ignored, and an empty table gives no rows.
    """
    encoder = distribute_encoder(docs.sparkSession, tokenizer_file, end_id)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, TOKENIZING_CHUNK_BYTES):
            ids = encoder().encode(chunk["text"])
            numbers = consecutive_ranges(
                np.zeros(chunk.num_rows, np.int64), -(-ids.sizes // window)
            )
            owners = numbers.owners
            starts = numbers.values * window
            pieces = Ragged(
                ids.values, np.append(ids.bounds[owners] + starts, len(ids.values))
            )
            columns = {
                "start": starts,
                "length": pieces.sizes,
                "doc_tokens": ids.sizes[owners],
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(owners),
                    **columns,
                    "ids": ids_column(pieces),
                }
            )

    return docs.select(
        col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    ).mapInArrow(cut, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `doc_id`, a `start`, and a `length` from 1 to `window`.

    Both count from 0 without gaps, and do not depend on partitioning. Repeated pieces each get a place of their own.
    Any other length is an error. Other columns pass through; drop the ids first if only the places are needed.
    """
    misfit = raise_error(f"every piece needs a length from 1 to {window}")
    length = when(
        col("length").between(1, window), col("length").cast("bigint")
    ).otherwise(misfit)
    # With their ids in the key, only equal pieces can tie, so a repeated task places every piece as it did before.
    key = xxhash64(
        *(name for name in ("doc_id", "start", "ids") if name in pieces.columns)
    )
    rows = checkpoint(with_key_range(nest_row(pieces, length=length, key=key)))
    totals = checkpoint(range_totals(rows, "length", "1"))
    slots = _plan_slots(
        totals.groupBy("length").agg(F.sum("range_total").alias("n_pieces")), window
    )
    ranked = with_prefix_sum(rows, totals, "length", "1")
    placed = ranked.join(broadcast(slots), "length").where(
        "before >= first_rank AND before < first_rank + n_slots"
    )
    return unnest_row(
        placed,
        sequence_id=expr("first_sequence + (before - first_rank) div each"),
        offset=expr("first_offset + (before - first_rank) % each * length"),
    )


def _plan_slots(histogram: DataFrame, window: int) -> DataFrame:
    """The plan as a few runs of slots per length. Like the histogram, its size is bounded by the window alone.

    It is made in a task, where NumPy keeps to one core; with more threads, its solver stalls on a busy machine.
    """

    def plan(counts: pa.Table) -> pa.Table:
        by_length = np.zeros(window + 1, np.int64)
        by_length[counts["length"].to_numpy()] = counts["n_pieces"].to_numpy()
        return pa.table(
            list(np.array(list(_slot_runs(plan_sequences(by_length)))).T), _SLOT_COLUMNS
        )

    return checkpoint(
        histogram.groupBy().applyInArrow(
            plan, ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
        )
    )


def _slot_runs(plan: Plan) -> Iterator[tuple[int, ...]]:
    """For each length in each kind of sequence, a row of `_SLOT_COLUMNS`; `each` is its pieces per sequence."""
    ranks, sequence = Counter(), 0
    for lengths, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, equal in groupby(lengths):
            each = len(list(equal))
            yield length, ranks[length], each * count, sequence, offset, each
            ranks[length] += each * count
            offset += each * length
        sequence += count


def assemble_sequences(
    placed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """One row per sequence: `sequence_id`, the `doc_ids` and `lengths` of its pieces, and its `ids`, padded."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    joined = aggregate("pieces.ids", lit(b""), lambda ids, more: concat(ids, more))
    padded = rpad(
        joined, window * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    sequences = (
        placed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumn("ids", padded)
    )
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.length AS lengths", "ids"
    )
