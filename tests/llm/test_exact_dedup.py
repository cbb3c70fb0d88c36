from collections import Counter

import pytest

from rollcall.llm import queries, sql
from rollcall.llm.exact_dedup import _hash_duplicate_candidates, exact_duplicates
from tests.llm.support import (
    make_corpus_df,
    make_numbered_docs,
    edge_case_docs,
    random_text,
    run_documents_sql,
    count_by,
)
from tests.support import assert_same_rows, records


def test_sample_matches_reference_sql(spark, sample_export):
    assert_same_rows(
        queries.exact_dedup(spark, sample_export),
        run_documents_sql(sample_export, sql.IDENTICAL_TEXT_GROUPS),
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_max_id_per_group_with_edge_cases_and_skew(spark):
    prefix = random_text(0, 30)
    rows = edge_case_docs() + make_numbered_docs(
        [prefix + "a"] * 300 + [prefix + "b", prefix + "A", prefix + "a ", prefix + "b"]
    )
    actual = records(
        exact_duplicates(
            make_corpus_df(spark, rows), carry=["text", "size", "kept", "a.b"]
        )
    )
    assert {row["a.b"] for row in actual} == {"extra"}

    def build_expected_row(row: dict) -> tuple:
        ids = [
            other["doc_id"]
            for other in rows
            if (other["text"] or "") == (row["text"] or "")
        ]
        return (
            row["doc_id"],
            row["text"],
            max((n for n in ids if n is not None), default=None),
            len(ids),
            "extra",
        )

    assert count_by(
        actual, "doc_id", "text", "keep_id", "group_size", "size"
    ) == Counter(map(build_expected_row, rows))
    deduped_rows = [row for row in actual if row["kept"]]
    assert sorted(row["text"] or "" for row in deduped_rows) == sorted(
        {row["text"] or "" for row in rows}
    )
    assert all(row["doc_id"] == row["keep_id"] for row in deduped_rows)


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    docs_df = make_corpus_df(
        spark, make_numbered_docs(["abcX", "abcY", "xyzX", "abc alone"])
    )
    hashed_rows = records(_hash_duplicate_candidates(docs_df, [], prefix_chars=3))
    assert {row["claim"]["doc_id"] for row in hashed_rows if row["full_hash"]} == {0, 1}


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_corpus_df(spark, [])).isEmpty()
