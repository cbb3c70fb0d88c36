import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rollcall.llm.packing_plan import (
    exact_fit_combinations,
    fit_repeats,
    pack_greedily,
    plan_sequences,
)
from rollcall.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    as_bytes,
    make_corpus_df,
    make_numbered_docs,
    edge_case_docs,
    random_text,
    count_by,
    token_ids,
)
from tests.support import read_exported_rows, records

TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows: list[dict], window: int, digest_fn) -> Counter:
    documents = zip(
        rows, token_ids(TOKENIZER, [row["text"] for row in rows], 0), strict=True
    )
    return Counter(
        (
            row["doc_id"],
            start,
            len(ids[start : start + window]),
            len(ids),
            digest_fn(as_bytes(ids[start : start + window])),
        )
        for row, ids in documents
        for start in range(0, len(ids), window)
    )


def checked_sequences(packed_rows: list[dict], window: int) -> list[list[dict]]:
    sorted_pieces = sorted(
        packed_rows, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    sequences = [
        list(pieces)
        for _, pieces in groupby(sorted_pieces, key=lambda piece: piece["sequence_id"])
    ]
    for sequence_id, pieces in enumerate(sequences):
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert (
            pieces[0]["sequence_id"] == sequence_id
            and [piece["offset"] for piece in pieces] == offsets
            and end <= window
        )
    return sequences


def test_packs_all_sample_tokens_with_low_padding(spark, sample_export):
    packed_rows = records(queries.packed_pieces(spark, sample_export))
    expected = expected_pieces(
        read_exported_rows(sample_export, "documents"), 1024, zlib.crc32
    )
    assert (
        count_by(packed_rows, "doc_id", "start", "length", "doc_tokens", "ids_crc32")
        == expected
    )
    assert sum(piece["length"] for piece in packed_rows) > 0.98 * 1024 * len(
        checked_sequences(packed_rows, 1024)
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_round_trip_through_assembled_sequences(spark):
    rows = edge_case_docs() + make_numbered_docs(
        random_text(seed, seed % 23) for seed in range(300)
    )
    pieces_df = tokenize_and_split(
        make_corpus_df(spark, rows), tokenizer_path(TOKENIZER), end_id=0, window=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS key", "'extra' AS offset"), window=64
    )
    packed_rows = records(packed_df)
    assert count_by(
        packed_rows, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == expected_pieces(rows, 64, bytes)
    assembled = {
        row["sequence_id"]: row["ids"]
        for row in records(assemble_sequences(packed_df, pad_id=9, window=64))
    }
    concatenated = (
        b"".join(piece["ids"] for piece in pieces)
        for pieces in checked_sequences(packed_rows, 64)
    )
    assert assembled == {
        sequence_id: (ids + as_bytes([9] * 64))[:256]
        for sequence_id, ids in enumerate(concatenated)
    }


def test_rejects_piece_longer_than_context_window(spark):
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "0 AS start", "9 AS length"),
            window=8,
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_and_split(make_corpus_df(spark, []), tokenizer_path(TOKENIZER), 0)
    ).isEmpty()


@pytest.mark.parametrize("window", [1, 2, 11, 12])
def test_enumerates_all_exact_fit_combinations(window):
    triples = combinations_with_replacement(range(window, -1, -1), 3)
    assert sorted(map(tuple, exact_fit_combinations(window))) == sorted(
        triple for triple in triples if sum(triple) == window
    )


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([5, 3, 2] * 1000 + [4, 3, 3] * 1000, minlength=11)
    combinations = exact_fit_combinations(10)
    repeats = fit_repeats(combinations, histogram)
    assert repeats.min() >= 0
    assert np.bincount(combinations.ravel(), np.repeat(repeats, 3))[
        1:
    ] == pytest.approx(histogram[1:], abs=0.5)
    assert plan_sequences(histogram).total() <= 2001 < pack_greedily(histogram).total()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_plan_has_exactly_one_slot_per_piece(counts):
    slots = Counter()
    for lengths, repeats in plan_sequences(np.array([0, *counts])).items():
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            slots[length] += repeats
    assert slots == Counter(dict(enumerate(counts, 1)))
