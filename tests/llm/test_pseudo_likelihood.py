import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.pseudo_likelihood import (
    TrainingConfig,
    _index_words,
    score_pseudo_likelihood,
    train_masked_model,
)
from rollcall.llm.window_network import WindowNetwork
from rollcall.llm.words import Ragged
from tests.llm.support import (
    make_corpus_df,
    make_numbered_docs,
    edge_case_docs,
    count_by,
    words_of,
)
from tests.support import records

TINY_NETWORK = WindowNetwork(branching=3, reach=2, embedding_size=2, hidden_size=4)


def counting_texts(seed: int) -> list[str]:
    """Return a cyclic sequence of numbered words, distinguishable from a shuffled copy only by word order."""
    return [f"w{(seed + step) % 50}" for step in range(50)]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    return (
        make_numbered_docs(
            " ".join(counting_texts(seed) * 2 + [f"rare{seed % 200}"])
            for seed in range(600)
        )
        + edge_case_docs()
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_masked_model(
        make_corpus_df(spark, rows), TrainingConfig(batch_size=128, frequent_share=1e-3)
    )


def random_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(TINY_NETWORK.initial_parameters(np.ones(TINY_NETWORK.n_tokens)))
    )


def test_unseen_ordered_texts_have_lower_perplexity_than_shuffled(spark, model):
    ordered = [counting_texts(seed) for seed in range(20)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in ordered]
    actual = records(
        score_pseudo_likelihood(
            make_corpus_df(
                spark, make_numbered_docs(map(" ".join, ordered + shuffled))
            ),
            model,
        )
    )
    perplexities = [
        row["pseudo_perplexity"]
        for row in sorted(actual, key=lambda row: row["doc_id"])
    ]
    assert 10 * max(perplexities[:20]) < min(perplexities[20:])


@pytest.mark.usefixtures("as_if_large")
def test_log_likelihood_sums_all_words_using_rare_word_counts(spark, rows, model):
    counts = Counter(word for row in rows for word in words_of(row["text"]))
    assert model.word_counts.count() == len(counts) > 10 * len(model.lexicon.words)
    assert model.lexicon.token_counts.sum() == counts.total()

    def log_likelihood(text: str | None) -> float:
        word_indices, words = _index_words(pa.array([text or ""]))
        tokens = word_indices.through(model.lexicon.look_up(words)[0])
        word_probs_given_token = np.array(
            [counts[word] or 1 for word in words_of(text)]
        ) / (model.lexicon.token_counts[tokens.values] + 1)
        return (
            model.network.log_probabilities(model.parameters, tokens).sum()
            + np.log(word_probs_given_token).sum()
        )

    input_rows = rows[-30:] + make_numbered_docs(["never seen before"], first=-1)
    actual = records(score_pseudo_likelihood(make_corpus_df(spark, input_rows), model))
    assert count_by(actual, "doc_id", "n_words") == Counter(
        (row["doc_id"], len(words_of(row["text"]))) for row in input_rows
    )
    expected = sorted(log_likelihood(row["text"]) for row in input_rows)
    assert sorted(row["log_likelihood"] for row in actual) == pytest.approx(
        expected, rel=1e-5
    )
    assert all(
        (row["pseudo_perplexity"] is None) == (row["n_words"] == 0) for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert score_pseudo_likelihood(
        make_corpus_df(spark, []), train_masked_model(make_corpus_df(spark, []))
    ).isEmpty()


def test_masked_token_is_hidden_and_probabilities_sum_to_one():
    texts = Ragged(
        np.array([[1, 2, token, 3, 4] for token in range(9)]).ravel(),
        np.arange(0, 50, 5),
    )
    assert np.exp(
        TINY_NETWORK.log_probabilities(random_parameters(), texts)[2::5]
    ).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_stops_at_document_boundaries():
    def middle_log_prob(*tokens: int, bounds: tuple[int, ...] = (0, 3)) -> float:
        return TINY_NETWORK.log_probabilities(
            random_parameters(), Ragged(np.array(tokens), np.array(bounds))
        )[1]

    assert (
        len(
            {
                middle_log_prob(1, 2, 3),
                middle_log_prob(5, 2, 3),
                middle_log_prob(1, 2, 5),
            }
        )
        == 3
    )
    assert middle_log_prob(1, 2, 3, 4, bounds=(0, 3, 4)) == pytest.approx(
        middle_log_prob(1, 2, 3)
    )


def test_gradient_matches_finite_differences():
    [batch] = TINY_NETWORK.batches(
        Ragged(np.random.default_rng(1).integers(9, size=30), np.array([0, 12, 30])), 30
    )
    parameters = random_parameters()
    gradient = np.zeros_like(parameters)
    loss = -TINY_NETWORK.evaluate(
        TINY_NETWORK.layers(parameters), *batch, TINY_NETWORK.layers(gradient)
    ).sum()
    perturbed_losses = [
        -TINY_NETWORK.evaluate(TINY_NETWORK.layers(parameters + step), *batch).sum()
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )
