"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013) uses per-feature learning
rates, and its L1 penalty drives most weights to exactly zero. Labelled documents are hash-partitioned into shards of
bounded size, each task trains on one shard, and the weights are averaged. The resulting sparse model is small enough to
broadcast, so scoring a corpus takes a single scan with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    crc32,
    length,
    pmod,
    xxhash64,
)

from rollcall.llm.corpus import valid_utf8_text
from rollcall.llm.words import (
    GOLDEN_RATIO_64,
    Ragged,
    sizes_to_offsets,
    chunks,
    distinct,
    find_in_sorted,
    hash_strings,
    mix_hashes,
    split_words,
)

THRESHOLD = 0.5

# Only non-zero weights are stored, so the hash space can be wide enough that benign and toxic features do not collide.
FEATURE_BITS = 40
# Word prefixes of these lengths are also features, so inflected forms of a toxic word share a weight.
STEM_CHARS = (4, 5)
# Distances for word-pair features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)

_ROW_BITS = 64 - FEATURE_BITS
_BIAS = -1
_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‚‘’…–—。、，！？"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `alpha`, `beta`, `l1` and `l2` are as defined in the FTRL paper.

    At most `max_labels` labelled documents are sampled by ID hash. Each task holds about `shard_chars` characters of
    text. A text has thousands of features, enough to overfit its label, so each task selects only features whose G-test
    statistic against the labels reaches `min_evidence`; the default is the 0.1% significance level. Each epoch drops a
    `dropout` fraction of a text's features, so toxic terms that usually co-occur also carry weight on their own. Only
    the `max_weights` averaged weights with the largest magnitude are kept, which bounds the broadcast size.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 20
    dropout: float = 0.25
    min_evidence: float = 10.83
    max_labels: int = 100_000
    shard_chars: int = 8_000_000
    max_weights: int = 1_000_000


class ToxicityModel(NamedTuple):
    """Sparse linear model: the `features` with non-zero weight in ascending order, their `weights`, and the `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for evaluation. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the documents listed in `labels`, which has columns `doc_id` and `toxic` (0 or 1).

    Labels containing nulls are dropped, and conflicting labels resolve to toxic. Identical texts are deduplicated so
    that a large duplicate group neither dominates training nor skews a task. With no labelled text, all scores are 0.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labels
    )
    examples = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    text_sizes = examples.select(
        xxhash64("text"), (length("text") + 1).alias("size")
    ).distinct()
    n_shards = ceil(
        (text_sizes.agg(F.sum("size")).first()[0] or 1) / config.shard_chars
    )

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(shard.sort_by("key"), config)

    deduped = (
        examples.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("key", xxhash64("text"))
    )
    sharded = deduped.withColumn(
        "shard", pmod("key", n_shards).cast("int")
    ).repartitionById(n_shards, col("shard"))
    return _average_shard_weights(
        sharded.groupBy("shard").applyInArrow(fit, "feature bigint, weight double"),
        config.max_weights,
    )


def _average_shard_weights(shard_weights: DataFrame, max_weights: int) -> ToxicityModel:
    """Average the per-shard weights, keeping the bias and the `max_weights` largest by magnitude.

    Weights are summed as decimals so the result does not depend on shard completion order. Every shard emits a bias,
    so the number of bias rows is the shard count.
    """
    total = F.sum(col("weight").cast("decimal(18,9)")).cast("double")
    totals = shard_weights.groupBy("feature").agg(
        total.alias("total"), count("*").alias("n_shards")
    )
    top_weights = totals.orderBy(
        col("feature") != _BIAS, F.abs("total").desc(), "feature"
    ).limit(max_weights + 1)
    features, sums, n_shards = (
        column.to_numpy() for column in top_weights.toArrow().sort_by("feature").columns
    )
    if not len(features):
        return ToxicityModel(features.astype(np.uint64), sums, -np.inf)
    return ToxicityModel(
        features[1:].astype(np.uint64), sums[1:] / n_shards[0], sums[0] / n_shards[0]
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that each row's full `text` is toxic. Null or empty text is scored by the bias alone."""
    model_broadcast = spark.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(*model_broadcast.value)
        for texts in batches:
            scores = [
                _predict(local_model, chunk["text"])
                for chunk in chunks([pa.record_batch({"text": texts})])
            ]
            yield pa.array(np.concatenate([[], *scores]))

    # Mark the UDF nondeterministic so Spark evaluates it once even when both a filter and a projection use its result.
    return arrow_udf(score, "double").asNondeterministic()(valid_utf8_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if the score is at least 0.5, otherwise 0).

    Scores depend only on the text, so duplicate rows get the same score and nulls in other columns pass through. Empty
    input returns no rows.
    """
    scored = docs.withColumn("score", toxicity_score(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield word, stem and word-pair features by type, each packed as a hash (high bits) and row index (low bits)."""
    word_ids, vocabulary = split_words(texts)
    stripped_words = pc.utf8_trim(vocabulary, _PUNCTUATION)
    word_hashes = hash_strings(stripped_words)[word_ids.values]
    row_ids = word_ids.owners.astype(np.uint64)
    hash_mask = np.uint64((1 << 64) - (1 << _ROW_BITS))
    yield word_hashes & hash_mask | row_ids
    for n_chars in STEM_CHARS:
        stems = pc.utf8_slice_codeunits(stripped_words, 0, n_chars).dictionary_encode()
        stem_hashes = mix_hashes(hash_strings(stems.dictionary) + np.uint64(n_chars))
        yield stem_hashes[stems.indices.to_numpy()][
            word_ids.values
        ] & hash_mask | row_ids
    left_hashes = word_hashes * np.uint64(GOLDEN_RATIO_64)
    for distance in PAIR_DISTANCES:
        pairs = (
            mix_hashes(
                left_hashes[:-distance] + word_hashes[distance:] + np.uint64(distance)
            )
            & hash_mask
            | row_ids[distance:]
        )
        yield pairs[row_ids[distance:] == row_ids[:-distance]]


def _unpack_features(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> _ROW_BITS, (packed & ((1 << _ROW_BITS) - 1)).astype(np.int32)


def _predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    margins = np.full(len(texts), model.bias)
    # Most features have no weight, and a lookup table on the low hash bits rejects them much faster than a search.
    prefilter = np.zeros(1 << 20, bool)
    prefilter[model.features % len(prefilter)] = True
    for packed in _extract_features(texts):
        low_bits = (packed >> _ROW_BITS & len(prefilter) - 1).view(np.int64)
        features, row_ids = _unpack_features(distinct(packed[prefilter[low_bits]]))
        found, weight_indices = find_in_sorted(model.features, features)
        margins += np.bincount(
            row_ids[found], model.weights[weight_indices], len(texts)
        )
    return _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _fit_shard(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    labels = examples["toxic"].to_numpy()
    features, feature_indices = _select_features(
        examples["text"].combine_chunks(), labels, config.min_evidence
    )
    weights = ftrl_proximal(feature_indices, labels, len(features), config)
    keep_mask = (weights != 0) | (features == _BIAS)
    return pa.table({"feature": features[keep_mask], "weight": weights[keep_mask]})


def _select_features(
    texts: pa.Array, labels: np.ndarray, min_g_stat: float
) -> tuple[np.ndarray, Ragged]:
    """Return an array of the bias and the features that pass the G-test, plus each text's indices into that array."""
    features = [np.full(len(texts), _BIAS)]
    rows = [np.arange(len(texts), dtype=np.int32)]
    toxic_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    for packed in _extract_features(texts):
        hashes, row_ids = _unpack_features(distinct(packed))
        group_starts = np.flatnonzero(np.diff(hashes.view(np.int64), prepend=-1))
        n_texts = np.diff(group_starts, append=len(hashes))
        n_toxic = np.add.reduceat(labels[row_ids], group_starts)
        is_selected = np.repeat(
            (n_texts > 1) & (_g_statistic(n_toxic, n_texts, toxic_rate) >= min_g_stat),
            n_texts,
        )
        features.append(hashes[is_selected].view(np.int64))
        rows.append(row_ids[is_selected])
    (features, feature_indices), rows = np.unique(
        np.concatenate(features), return_inverse=True
    ), np.concatenate(rows)
    return features, Ragged(
        feature_indices[np.argsort(rows, kind="stable")],
        sizes_to_offsets(np.bincount(rows)),
    )


def _g_statistic(
    n_toxic: np.ndarray, n_texts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    classes = ((n_toxic, toxic_rate), (n_texts - n_toxic, 1 - toxic_rate))
    return 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (n_texts * prior))
        for observed, prior in classes
    )


def ftrl_proximal(
    examples: Ragged, labels: np.ndarray, n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Fit weights to examples given as indices of their binary features. Index 0 is the bias and has no L1 penalty."""
    z = np.zeros(n_features)
    sqrt_n = np.zeros(n_features)
    l1 = np.r_[0, np.full(n_features - 1, config.l1)]

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        soft_thresholded = z[indices] - np.clip(z[indices], -l1[indices], l1[indices])
        return -soft_thresholded / (
            (config.beta + sqrt_n[indices]) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        retained = examples.where(
            (examples.values == 0)
            | (rng.random(len(examples.values)) >= config.dropout)
        )
        for indices, label in zip(
            np.split(retained.values, retained.bounds[1:-1]), labels, strict=True
        ):
            weights = compute_weights(indices)
            old_sqrt_n = sqrt_n[indices]
            gradient = _sigmoid(weights.sum()) - label
            sqrt_n[indices] = new_sqrt_n = np.sqrt(
                old_sqrt_n * old_sqrt_n + gradient * gradient
            )
            z[indices] += gradient - (new_sqrt_n - old_sqrt_n) / config.alpha * weights
    return compute_weights(np.arange(n_features))
