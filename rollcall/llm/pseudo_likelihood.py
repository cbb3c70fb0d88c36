"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

    log P(word | neighbours) = log P(token | neighbouring tokens) + log P(word | token)

The first term comes from a `WindowNetwork`. The most frequent words get dedicated tokens, and the rest share tokens by
suffix. The second term is the word's relative frequency within its token across the corpus, so that every word, however
rare, has its own probability. Counts of frequent words are broadcast, which also keeps hot keys out of the shuffle; the
remaining counts are joined from a table that grows with the corpus.

Words are split on ASCII whitespace and lowercased, with punctuation retained.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from rollcall.llm.corpus import valid_utf8_text
from rollcall.llm.window_network import Trainer, WindowNetwork
from rollcall.llm.words import Ragged, chunks, find_in_sorted, hash_strings, split_words
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint

# Each word is identified by a 64-bit hash whose lowest byte hashes its suffix. Those 256 values are the first token ids.
N_SUFFIXES = 256
SUFFIX_CHARS = 2

_COUNTING_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for single-epoch training.

    Documents are split into `phases`, each defined by its relative share of the data and its learning rate. In each
    phase, every task trains a replica of the network and the parameters are averaged. Early phases are small because
    replicas diverge fastest early in training. Words with a relative frequency of at least `frequent_share` are
    broadcast, which limits the broadcast to `1 / frequent_share` words.
    """

    network: WindowNetwork = WindowNetwork()
    phases: Sequence[tuple[int, float]] = ((1, 0.02), (2, 0.01), (5, 0.005), (8, 0.003))
    batch_size: int = 4096
    frequent_share: float = 5e-7


class Vocabulary(NamedTuple):
    """Frequent `words` in ascending order with their `tokens` and `counts`, and the corpus count of every token."""

    words: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    token_counts: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token and count. Infrequent words get their suffix token and a count of 0."""
        tokens = words % N_SUFFIXES
        counts = np.zeros(len(words), np.int64)
        found, indices = find_in_sorted(self.words, words)
        tokens[found], counts[found] = self.tokens[indices], self.counts[indices]
        return tokens, counts


class MaskedModel(NamedTuple):
    """A trained network, its vocabulary, and a DataFrame of every `word` with its `count`."""

    network: WindowNetwork
    parameters: np.ndarray
    lexicon: Vocabulary
    word_counts: DataFrame


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count and train on all words in `docs`. Duplicate rows count separately, and null text is treated as empty.

    Counts are exact, but the trained parameters vary slightly with partitioning. If the corpus has no words, all
    tokens are equally likely.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    word_counts = checkpoint(_count_words(texts))
    vocabulary = _build_vocabulary(word_counts, config)
    parameters = config.network.initial_parameters(vocabulary.token_counts)
    shares, learning_rates = zip(*config.phases, strict=True)
    bucket = pmod(xxhash64("text"), sum(shares))
    for (start, end), learning_rate in zip(
        pairwise(accumulate(shares, initial=0)), learning_rates, strict=True
    ):
        parameters = _train_phase(
            texts.where(bucket.between(start, end - 1)),
            vocabulary,
            parameters,
            learning_rate,
            config,
        )
    return MaskedModel(config.network, parameters, vocabulary, word_counts)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_likelihood` (summed over words) and `pseudo_perplexity` for each input row.

    Lower perplexity means a more typical text. Unseen words get a count of 1. A text without words has log-likelihood 0
    and null perplexity. Rows are scored independently, so null and duplicate ids pass through. Other columns are
    ignored, and empty input returns no rows.
    """
    network = model.network
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.parameters, *model.lexicon)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = broadcast.value[0]
        vocabulary = Vocabulary(*broadcast.value[1:])
        for chunk in chunks(batches):
            word_idx, words = _index_words(chunk["text"])
            tokens, counts = vocabulary.look_up(words)
            log_freqs = np.log(
                np.maximum(counts, 1) / (vocabulary.token_counts[tokens] + 1)
            )
            log_probs = (
                network.log_probabilities(parameters, word_idx.through(tokens))
                + log_freqs[word_idx.values]
            )
            partial_scores = np.bincount(
                word_idx.owners, log_probs, chunk.num_rows
            ).astype(float)
            rare_words = word_idx.where(counts[word_idx.values] == 0).through(words)
            scores = {
                "n_words": word_idx.sizes,
                "known": partial_scores,
                "rare": rare_words.to_arrow(),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **scores})

    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    scored = texts.mapInArrow(
        score_batches, "doc_id bigint, n_words bigint, known double, rare array<bigint>"
    )
    rows = checkpoint(scored.withColumn("serial", monotonically_increasing_id()))
    # Rare words were scored with a count of 1. Correct for this by adding the log of their true counts.
    rare_words = rows.select("serial", explode("rare").alias("word"))
    rare_counts = skew_aware_join(
        rare_words,
        model.word_counts.where("count > 1"),
        ["word"],
        "inner",
        row_id=["serial"],
    )
    corrections = rare_counts.groupBy("serial").agg(F.sum(log("count")).alias("owed"))
    with_corrections = rows.join(corrections, "serial", "left")
    totals = with_corrections.selectExpr(
        "doc_id", "n_words", "known + zeroifnull(owed) AS log_likelihood"
    )
    return totals.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def _index_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Dictionary-encode the texts, returning each text's word indices and the sorted word hashes they refer to."""
    word_idx, vocabulary = split_words(texts)
    suffixes = pc.utf8_slice_codeunits(vocabulary, -SUFFIX_CHARS).dictionary_encode()
    suffix_tokens = (hash_strings(suffixes.dictionary) % N_SUFFIXES)[
        suffixes.indices.to_numpy()
    ]
    hashes = (hash_strings(vocabulary) * N_SUFFIXES + suffix_tokens).view(np.int64)
    words, inverse_idx = np.unique(hashes, return_inverse=True)
    return word_idx.through(inverse_idx), words


def _count_words(texts: DataFrame) -> DataFrame:
    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _COUNTING_CHUNK_BYTES):
            word_idx, words = _index_words(chunk["text"])
            counts = np.bincount(word_idx.values, minlength=len(words))
            yield pa.record_batch({"word": words, "count": counts}).filter(counts > 0)

    return (
        texts.mapInArrow(compute_partial_counts, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(word_counts: DataFrame, config: TrainingConfig) -> Vocabulary:
    n_word_tokens = config.network.n_tokens - N_SUFFIXES
    if n_word_tokens < 0:
        raise ValueError(f"the network needs at least {N_SUFFIXES} tokens")
    token_counts = np.zeros(config.network.n_tokens, np.int64)
    for suffix_token, count in (
        word_counts.groupBy(pmod("word", N_SUFFIXES)).sum("count").collect()
    ):
        token_counts[suffix_token] = count

    frequent = word_counts.where(
        col("count") >= float(token_counts.sum() * config.frequent_share)
    ).toArrow()
    sorted_by_count = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words, counts = (column.to_numpy() for column in sorted_by_count.columns)
    tokens = np.where(
        np.arange(len(words)) < n_word_tokens,
        N_SUFFIXES + np.arange(len(words)),
        words % N_SUFFIXES,
    )
    np.subtract.at(
        token_counts, words[:n_word_tokens] % N_SUFFIXES, counts[:n_word_tokens]
    )
    token_counts[tokens[:n_word_tokens]] = counts[:n_word_tokens]
    order = np.argsort(words)
    return Vocabulary(words[order], tokens[order], counts[order], token_counts)


def _train_phase(
    texts: DataFrame,
    vocabulary: Vocabulary,
    parameters: np.ndarray,
    learning_rate: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train one replica per task and average them, weighted by word count. Spark aggregates by parameter index."""
    broadcast = texts.sparkSession.sparkContext.broadcast((parameters, *vocabulary))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            config.network, broadcast.value[0], learning_rate, config.batch_size
        )
        local_vocabulary = Vocabulary(*broadcast.value[1:])
        n_words = 0
        for chunk in chunks(batches):
            word_idx, words = _index_words(chunk["text"])
            trainer.learn(word_idx.through(local_vocabulary.look_up(words)[0]))
            n_words += len(word_idx.values)
        if n_words:
            parameter_idx = np.arange(len(trainer.parameters))
            weights = np.full(len(trainer.parameters), n_words)
            yield pa.record_batch(
                {
                    "number": parameter_idx,
                    "value": trainer.parameters,
                    "n_words": weights,
                }
            )

    replicas = texts.mapInArrow(
        train_partition, "number bigint, value float, n_words bigint"
    )
    means = (
        replicas.groupBy("number")
        .agg(expr("float(sum(double(value) * n_words) / sum(n_words)) AS mean"))
        .toArrow()
    )
    broadcast.destroy()
    return means.sort_by("number")["mean"].to_numpy() if means.num_rows else parameters
