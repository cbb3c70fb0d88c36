import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.token_shards import TokenShards, write_token_shards
from rollcall.llm.tokenizing import tokenizer_path
from rollcall.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    as_bytes,
    make_corpus_df,
    make_numbered_docs,
    edge_case_docs,
    random_text,
    token_ids,
)
from tests.support import row_multiset, data_files, read_exported_rows

TOKENIZER = "word_bpe_49k.json"


def in_file_order(rows: list[dict]) -> list[tuple[int | None, int, list[int]]]:
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"], row["text"] or ""),
    )
    tokenized = token_ids(TOKENIZER, [row["text"] for row in sorted_rows], 1)
    return list(
        zip(
            (row["doc_id"] for row in sorted_rows),
            accumulate(map(len, tokenized), initial=0),
            tokenized,
            strict=False,
        )
    )


def test_sample_round_trips_through_shards(spark, sample_export):
    documents = in_file_order(read_exported_rows(sample_export, "documents"))
    expected = Counter(
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, start, ids in documents
    )
    assert (
        row_multiset(queries.token_shard_round_trip(spark, sample_export)) == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_reads_and_searches_edge_case_rows_across_shards(spark, tmp_path):
    rows = edge_case_docs() + make_numbered_docs(
        random_text(seed, seed % 50) for seed in range(200)
    )
    write_token_shards(
        make_corpus_df(spark, rows),
        str(tmp_path),
        tokenizer_path(TOKENIZER),
        end_id=1,
        shard_tokens=2000,
    )
    shards = TokenShards(spark, str(tmp_path))
    documents = in_file_order(rows)
    assert len(data_files(tmp_path / "shards")) == shards.index().count() > 8
    assert row_multiset(shards.documents()) == Counter(
        (doc_id, start, len(ids), as_bytes(ids)) for doc_id, start, ids in documents
    )

    tokens = list(chain.from_iterable(ids for *_, ids in documents))
    valid_positions = [0, 777, len(tokens) - 1]
    target_token = tokens[777]
    assert row_multiset(
        shards.tokens_at([-1, *valid_positions, len(tokens)])
    ) == Counter((pos, tokens[pos]) for pos in valid_positions)
    assert row_multiset(shards.count([1, target_token, 60_000])) == Counter(
        (token, tokens.count(token)) for token in (1, target_token, 60_000)
    )
    assert row_multiset(shards.occurrences(target_token)) == Counter(
        (start + offset, doc_id, offset)
        for doc_id, start, ids in documents
        for offset, token in enumerate(ids)
        if token == target_token
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    shards = write_token_shards(
        make_corpus_df(spark, []), str(tmp_path), tokenizer_path(TOKENIZER), end_id=1
    )
    assert shards.index().isEmpty() and shards.documents().isEmpty()


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    st.sampled_from([1, 2, 63, 64, 65, 128, 3000]),
    st.sampled_from([1, 2, 3, 255, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_plain_array(length, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=length)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in (ids[0], ids[-1], vocab_size):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3, length) == np.count_nonzero(
            ids[length // 3 :] == token
        )
