"""Predict a person's country from the spelling of their name and the format of their phone numbers.

The model is multinomial naive Bayes on hashed character n-grams. Training is a single aggregation, and the resulting
table of counts is the model. Every country in the training data can be predicted: weights are broadcast in blocks of
bounded size, with one pass over the persons per block. A single block is enough for all real-world countries.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    zeroifnull,
)

from rollcall.functions.text import normalize_text
from rollcall.operators.ordering import number_rows
from rollcall.operators.persons import stored_accounts
from rollcall.runtime import checkpoint
from rollcall.sinks.store import Store

INPUT_COLUMNS = ("first_name", "last_name", "phone", "cell")
COUNTRIES_PER_PASS = 256

_HASH_BUCKETS = 1 << 14
# Every example is also counted once in this extra bucket, which gives the number of examples per country.
_EXAMPLE_COUNT_INDEX = _HASH_BUCKETS
_SMOOTHING = 0.05
_PERSON_BATCH_SIZE = 512
_COUNTS_TABLE = "country_counts"
# The top country so far, its log-likelihood, and the total likelihood of all countries so far relative to the top one.
_PREDICTION_SCHEMA = "struct<score: double, country: string, odds: double>"

log = logging.getLogger(__name__)


def _name_ngrams(leaf: str) -> list[Column]:
    padded = concat_ws("", lit("^"), normalize_text(leaf), lit("$"))
    return [
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1) for size in (2, 3)
    ]


def _number_format(leaf: str) -> Column:
    """Return the phone number as a single token, with every digit after the dialling prefix masked."""
    masked = regexp_replace(leaf, r"(?<=.{4})[0-9]", "9")
    return array(concat_ws("", lit("#"), masked))


def with_features(persons: DataFrame) -> DataFrame:
    """Add `features`, a non-empty array of hashed n-grams and phone formats. Requires the `INPUT_COLUMNS`."""
    tokens = concat(
        *_name_ngrams("first_name"),
        *_name_ngrams("last_name"),
        *map(_number_format, ("phone", "cell")),
    )
    return persons.withColumn(
        "features", transform(tokens, lambda token: pmod(F.hash(token), _HASH_BUCKETS))
    )


@dataclass(frozen=True)
class CountryModel:
    """Naive Bayes model. `counts` has one row per country: `number`, `country`, and `buckets` with their `totals`."""

    counts: DataFrame
    n_countries: int

    @classmethod
    def fit(cls, examples: DataFrame) -> "CountryModel":
        """Fit the model on rows with `features` and a `country` label."""
        tokens = examples.select(
            "country",
            explode(array_append("features", _EXAMPLE_COUNT_INDEX)).alias("bucket"),
        )
        bucket_counts = collect_list(struct("bucket", "count")).alias("seen")
        countries = (
            tokens.groupBy("country", "bucket")
            .count()
            .groupBy("country")
            .agg(bucket_counts)
        )
        counts = countries.selectExpr(
            "country", "seen.bucket AS buckets", "seen.count AS totals"
        )
        numbered = number_rows(counts, ["country"], "number", start=0)
        return cls(numbered.rows, numbered.n_rows)

    def save(self, store: Store, metrics: dict) -> None:
        """Save this as the store's current model, together with its evaluation `metrics`."""
        with store.transaction() as txn:
            txn.replace(_COUNTS_TABLE, self.counts)
            txn.notes.update(n_countries=self.n_countries, country_quality=metrics)

    @classmethod
    def load(cls, store: Store) -> "CountryModel":
        """Load the store's current model."""
        snapshot = store.snapshot()
        return cls(snapshot.read(_COUNTS_TABLE), snapshot.notes["n_countries"])

    def predict(self, persons: DataFrame) -> DataFrame:
        """Add `predicted_country` and `confidence` to rows with `features`. Both are null if the model is empty."""
        predictions = persons.withColumn("_guess", lit(None).cast(_PREDICTION_SCHEMA))
        for start in range(0, self.n_countries, COUNTRIES_PER_PASS):
            block = self.counts.where(
                col("number").between(start, start + COUNTRIES_PER_PASS - 1)
            )
            scored = predictions.withColumn("_rival", _predict_for_block(block))
            merged = _merge_predictions(col("_guess"), col("_rival"))
            predictions = checkpoint(scored.withColumn("_guess", merged).drop("_rival"))
        output_columns = {
            "predicted_country": col("_guess.country"),
            "confidence": 1 / col("_guess.odds"),
        }
        return predictions.withColumns(output_columns).drop("_guess")


def _predict_for_block(block: DataFrame) -> Column:
    """Score the `features` column against one block of countries and return a `_PREDICTION_SCHEMA` struct."""
    rows = block.toArrow().sort_by("number")
    counts = np.zeros((_HASH_BUCKETS + 1, rows.num_rows))
    for column, (buckets, totals) in enumerate(
        zip(rows["buckets"], rows["totals"], strict=True)
    ):
        counts[buckets.values.to_numpy(), column] = totals.values.to_numpy()
    smoothed = counts[:_EXAMPLE_COUNT_INDEX] + _SMOOTHING
    params = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), np.log(
        counts[_EXAMPLE_COUNT_INDEX]
    )
    broadcast_model = block.sparkSession.sparkContext.broadcast(
        (rows["country"].combine_chunks(), *params)
    )

    def predict_batch(features: pa.ListArray) -> pa.StructArray:
        countries, weights, priors = broadcast_model.value
        starts = features.offsets.to_numpy()[:-1]
        scores = priors + np.add.reduceat(
            weights[features.flatten().to_numpy()], starts - starts[0]
        )
        max_scores = scores.max(axis=1)
        fields = (
            max_scores,
            countries.take(scores.argmax(axis=1)),
            np.exp(scores - max_scores[:, None]).sum(axis=1),
        )
        return pa.StructArray.from_arrays(fields, ["score", "country", "odds"])

    def predict_in_batches(features: pa.Array) -> pa.Array:
        starts = range(0, len(features), _PERSON_BATCH_SIZE)
        return pa.concat_arrays(
            [
                predict_batch(features.slice(start, _PERSON_BATCH_SIZE))
                for start in starts
            ]
        )

    return arrow_udf(predict_in_batches, _PREDICTION_SCHEMA)("features")


def _merge_predictions(current: Column, candidate: Column) -> Column:
    best = greatest(current, candidate)
    odds = sum(
        zeroifnull(pred["odds"] * exp(pred["score"] - best["score"]))
        for pred in (current, candidate)
    )
    return best.withField("odds", odds)


def train_country_classifier(documents: DataFrame, store: Store) -> DataFrame:
    """Train on the accounts with a country, holding out uuids that end in 0, 1 or 2, and predict for every account.

    The model is saved in the store, together with its accuracy on the held-out accounts.
    """
    held_out = "right(uuid, 1) IN ('0', '1', '2')"
    split = f"CASE WHEN country IS NULL THEN 'missing' WHEN {held_out} THEN 'test' ELSE 'train' END"
    featurized = with_features(stored_accounts(documents, ["country", *INPUT_COLUMNS]))
    accounts = checkpoint(
        featurized.selectExpr("uuid", "country", "features", f"{split} AS split")
    )
    model = CountryModel.fit(accounts.where("split = 'train'"))
    predictions = model.predict(accounts)
    metrics_df = predictions.where("split = 'test'").selectExpr(
        "count(*) AS n_accounts", "avg(double(predicted_country = country)) AS accuracy"
    )
    metrics = metrics_df.first().asDict()
    model.save(store, metrics)
    log.info("country guessing on held-out accounts: %s", metrics)
    return predictions.select(
        "uuid", "split", "country", "predicted_country", "confidence"
    )
