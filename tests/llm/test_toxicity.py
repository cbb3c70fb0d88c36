import pytest

from rollcall.llm import queries
from rollcall.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.support import (
    make_corpus_df,
    make_numbered_docs,
    edge_case_docs,
    random_text,
    count_by,
)
from tests.support import read_exported_rows, records

# Synthetic toxic patterns: a unigram, a bigram and a skip-gram. The words of each pair are non-toxic on their own.
ABUSE = ["grobnik", "sour plinth", "wug {} blick"]
HARMLESS = ["plinth sour", "blick {} wug", "{}"]


def example(seed: int) -> tuple[str, int]:
    is_toxic = seed % 4 == 0
    phrase = (ABUSE if is_toxic else HARMLESS)[seed % 3].format(
        random_text(seed + 10**6, 1)
    )
    return (
        f"{random_text(seed, 5 + seed % 30)} {phrase} {random_text(seed + 10**7, 10)}",
        int(is_toxic),
    )


def make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(2400)), strict=True)
    edge_case_labels = [
        (None, 1),
        (9004, None),
        (9001, 0),
        (9002, 0),
        (9006, 0),
        (9006, 0),
        (-9005, 0),
    ]
    docs_df = make_corpus_df(spark, make_numbered_docs(texts) + edge_case_docs())
    return train_toxicity(
        docs_df,
        make_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
        TrainingConfig(shard_chars=300_000),
    )


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    texts, labels = zip(*map(example, range(5000, 5600)), strict=True)
    predictions = records(
        score_toxicity(make_corpus_df(spark, make_numbered_docs(texts)), model)
    )
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in predictions
    ) >= 0.99 * len(texts)
    assert 3 <= len(model.features) < 200


def test_long_texts_are_not_truncated_and_edge_case_rows_are_non_toxic(spark, model):
    rows = edge_case_docs() + make_numbered_docs(
        [f"{random_text(1, 30_000)} “GROBNIK!”"]
    )
    predictions = records(score_toxicity(make_corpus_df(spark, rows), model))
    assert count_by(predictions, "doc_id", "text") == count_by(rows, "doc_id", "text")
    assert [row["doc_id"] for row in predictions if row["predicted"]] == [0]
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert len({row["score"] for row in predictions if not row["text"]}) == 1


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    export_dir = str(data_dir / "sf0.1")
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_exported_rows(export_dir, "labels")
    }
    predictions = records(queries.toxicity_scores(spark, export_dir))
    confusion_matrix = count_by(
        [
            {**row, "toxic": label_by_id.get(row["doc_id"])}
            for row in predictions
            if row["held_out"]
        ],
        "toxic",
        "predicted",
    )
    assert len(predictions) == len(read_exported_rows(export_dir, "documents"))
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )


@pytest.mark.parametrize("labels", [[], [(9001, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_corpus_df(spark, edge_case_docs())
    assert not any(
        row["predicted"]
        for row in records(
            score_toxicity(
                docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))
            )
        )
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    assert score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()
