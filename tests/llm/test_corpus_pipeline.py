import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rollcall.llm.corpus import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    make_doc,
    replace_random_words,
    edge_case_docs,
    random_text,
    count_by,
    token_ids,
    words_of,
)
from tests.support import records

FOOTER = "all rights reserved"
# Synthetic placeholder for a toxic word.
INSULT = "grobnik"


def write_tables(folder, rows: list[dict], labels: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "documents.parquet")
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return the output rows of each stage, with conflicting column names added to every stage's input."""
    pages = [
        make_doc(
            n,
            f"{random_text(n, 150)} {INSULT * (n % 5 == 0)}\n{FOOTER}",
            f"site{n % 12}",
        )
        for n in range(300)
    ]
    syndicated = [
        make_doc(1000 + n, random_text(1000, 80), f"site{n}") for n in range(12)
    ]
    near_duplicates = [
        make_doc(2000 + n, replace_random_words(random_text(2000, 200), n, 1))
        for n in range(5)
    ]
    rows = pages + syndicated + near_duplicates + edge_case_docs()
    folder = tmp_path_factory.mktemp("corpus")
    write_tables(
        folder, rows, [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(200)]
    )

    docs_df = read_table(spark, folder)
    rows_by_stage = {"start": rows}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        stage(spark, input_df, str(folder)).write.parquet(
            str(folder / f"{name}.parquet")
        )
        docs_df = read_table(spark, folder, name)
        rows_by_stage[name] = records(docs_df)
    return rows_by_stage


def dropped_doc_ids(rows_by_stage: dict, from_stage: str, to_stage: str) -> set:
    return {
        doc_id
        for (doc_id,) in count_by(rows_by_stage[from_stage], "doc_id")
        - count_by(rows_by_stage[to_stage], "doc_id")
    }


def test_intermediate_stages_preserve_document_columns(after):
    assert all(
        list(after[name][0]) == SCHEMA.names for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_toxicity_filter_drops_only_toxic_documents_including_unlabelled(after):
    assert dropped_doc_ids(after, "start", "toxicity") == set(range(0, 300, 5))


def test_line_dedup_keeps_one_copy_of_boilerplate_and_syndicated_text(after):
    assert [
        row["doc_id"] for row in after["line_dedup"] if FOOTER in (row["text"] or "")
    ] == [1]
    assert dropped_doc_ids(after, "toxicity", "line_dedup") == set(range(1001, 1012))


def test_keeps_one_document_per_near_duplicate_cluster(after):
    assert dropped_doc_ids(after, "line_dedup", "jaccard_join") == {
        2001,
        2002,
        2003,
        2004,
        9002,
        9006,
        None,
    }


def test_mixing_upsamples_word_count_to_budget(after):
    input_words, mixed_words = (
        sum(len(words_of(row["text"])) for row in after[name])
        for name in ("jaccard_join", "mixing")
    )
    assert mixed_words == pytest.approx(1.5 * input_words, abs=8)


def test_packing_preserves_all_tokens(after):
    tokenized_docs = token_ids(
        "byte_bpe_50k.json", [row["text"] for row in after["mixing"]], 0
    )
    assert sum(len(piece["ids"]) for piece in after["packing"]) == 4 * sum(
        map(len, tokenized_docs)
    )
    assert set(count_by(after["packing"], "sequence_id", "offset").values()) == {1}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).isEmpty()
