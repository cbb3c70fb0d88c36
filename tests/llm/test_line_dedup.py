import pytest

from rollcall.llm import queries, sql
from rollcall.llm.line_dedup import (
    line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.support import (
    make_corpus_df,
    make_doc,
    edge_case_docs,
    run_documents_sql,
    count_by,
)
from tests.support import assert_same_rows, records


def test_sample_matches_reference_sql(spark, sample_export):
    assert_same_rows(
        queries.line_dedup(spark, sample_export),
        run_documents_sql(sample_export, sql.TEXTS_WITHOUT_BOILERPLATE),
    )


@pytest.mark.usefixtures("as_if_large")
def test_removes_lines_by_distinct_site_count_and_preserves_edge_cases(spark):
    rows = [
        make_doc(1, "menu\nown\n\ntwo sites", "a"),
        make_doc(2, " menu\r\n\ntwo sites\nmenu", ""),
        make_doc(2, "another text with this id\n", ""),
        make_doc(None, "menu", None),
        make_doc(4, "\n".join(["menu", "long"] * 20_000), "a"),
        *[make_doc(5, "one site\nmenu", "a")] * 200,
    ]
    docs_df = make_corpus_df(spark, rows + edge_case_docs())
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    actual = records(cleaned_df)
    assert cleaned_df.columns == [*docs_df.columns, "lines_removed"]
    assert count_by(
        [row for row in actual if row["lines_removed"]],
        "doc_id",
        "text",
        "lines_removed",
    ) == {
        (1, "own\n\ntwo sites", 1): 1,
        (2, "\ntwo sites", 2): 1,
        (None, "", 1): 1,
        (4, "\n".join(["long"] * 20_000), 20_000): 1,
        (5, "one site", 1): 200,
    }
    unchanged = [row for row in actual if not row["lines_removed"]]
    assert count_by(unchanged, "doc_id", "text", "source") == count_by(
        [rows[2], *edge_case_docs()], "doc_id", "text", "source"
    )
    assert all(
        row["n_chars"] == len(row["text"] or "") and row["removed"] == "extra"
        for row in actual
    )


def test_keep_first_retains_boilerplate_in_lowest_id_document(spark):
    docs_df = make_corpus_df(
        spark,
        [
            make_doc(doc_id, "copied\narticle", f"site{doc_id}")
            for doc_id in (7, 3, None)
        ],
    )
    actual = records(remove_boilerplate(docs_df, min_sites=3, keep_first=True))
    assert {row["doc_id"]: row["text"] for row in actual} == {
        3: "copied\narticle",
        7: "",
        None: "",
    }


def test_counts_near_threshold_are_exact_with_low_precision_sketches(spark):
    site_counts = [20, *range(990, 1010), 3000]
    rows = [
        make_doc(
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(3000)
    ]
    lines_df = line_occurrences(make_corpus_df(spark, rows))
    assert find_boilerplate_lines(lines_df, min_sites=1000, sketch_bits=7).count() == 11


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_corpus_df(spark, [])).isEmpty()
