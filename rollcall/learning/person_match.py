"""Predict whether two documents describe the same person, using a model trained on labelled pairs.

The model is a logistic regression on attribute comparisons between the two documents. Every feature is symmetric, so
the order of the documents in a pair does not matter.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    right,
    struct,
    substring,
)

from rollcall.functions.text import extract_digits, normalize_text
from rollcall.operators.persons import flatten_documents
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint
from rollcall.sinks.store import Store

log = logging.getLogger(__name__)

_NAME_COLUMNS = ("first_name", "last_name")
_NAME_EDIT_THRESHOLD = 3


def _normalized_attributes() -> dict[str, Column]:
    """Return the normalized attributes to compare. Phone prefixes are dropped because they vary by notation."""
    return {
        **{
            name: normalize_text(name)
            for name in (
                *_NAME_COLUMNS,
                "gender",
                "email",
                "username",
                "city",
                "country",
            )
        },
        **{name: right(extract_digits(name), lit(9)) for name in ("phone", "cell")},
        "uuid": col("uuid"),
        "birthday": substring("dob_date", 1, 10),
        "registered": col("registered_date"),
        "street": concat(normalize_text("street_name"), lit(" "), "street_number"),
    }


def _feature_expressions() -> dict[str, str]:
    """Return the SQL expression for each boolean feature comparing the attribute structs `a` and `b`."""
    features = {}
    for attribute in _normalized_attributes():
        features[f"same_{attribute}"] = f"a.{attribute} = b.{attribute}"
        features[f"other_{attribute}"] = f"a.{attribute} != b.{attribute}"
    for name in _NAME_COLUMNS:
        for max_edits in range(1, _NAME_EDIT_THRESHOLD + 1):
            features[f"{name}_within_{max_edits}"] = (
                f"levenshtein(a.{name}, b.{name}, {max_edits}) >= 0"
            )
    features["both_names_close"] = " AND ".join(
        features[f"{name}_within_2"] for name in _NAME_COLUMNS
    )
    return features


def with_features(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the features to each pair (`review_id`, `left_document`, `right_document`) whose documents both exist."""
    attributes = struct(
        *(value.alias(name) for name, value in _normalized_attributes().items())
    )
    flattened = flatten_documents(documents)
    joined = pairs
    for side, join_key in (("a", "left_document"), ("b", "right_document")):
        attributes_df = flattened.select(
            col("document_id").alias(join_key), attributes.alias(side)
        )
        joined = skew_aware_join(
            joined,
            attributes_df,
            [join_key],
            "inner",
            row_id=["review_id"],
            keys_like=pairs,
        )
    features = [
        f"double(({sql}) <=> true) AS {name}"
        for name, sql in _feature_expressions().items()
    ]
    return joined.selectExpr(*pairs.columns, *features)


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression model. Unless trained on both classes, it has no weights and all pairs score `prior`."""

    prior: float
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "MatchModel":
        """Fit the model on pairs with features and a `same_person` label."""
        names = list(_feature_expressions())
        labelled = examples.select(
            col("same_person").cast("double").alias("label"),
            array_to_vector(array(*names)).alias("features"),
        )
        prior = labelled.selectExpr("coalesce(avg(label), 0D)").first()[0]
        if prior in (0, 1):
            return cls(prior, 0.0, {})
        model = LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-3, standardization=False
        ).fit(labelled)
        return cls(
            prior,
            model.intercept,
            dict(zip(names, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, store: Store) -> "MatchModel":
        """Load the store's current model."""
        return cls(**store.snapshot().notes["match_model"])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `predicted` to pairs with features."""
        logit = " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{coef!r}D * {name}" for name, coef in self.weights.items()),
            ]
        )
        score = expr(f"1 / (1 + exp(-({logit})))") if self.weights else lit(self.prior)
        return pairs.withColumn("score", score).withColumn(
            "predicted", col("score") >= 0.5
        )


def train_person_matcher(
    reviews: DataFrame, documents: DataFrame, store: Store
) -> DataFrame:
    """Train on the labelled pairs, holding out every fifth, and score all pairs, including unlabelled ones.

    The model is saved in the store's notes, together with its precision and recall on the held-out pairs.
    """
    split = "CASE WHEN same_person IS NULL THEN 'unreviewed' WHEN review_id % 5 = 0 THEN 'test' ELSE 'train' END"
    pairs = checkpoint(
        with_features(reviews.withColumn("split", expr(split)), documents)
    )
    model = MatchModel.fit(pairs.where("split = 'train'"))
    scored = model.score(pairs)
    metrics_df = scored.where("split = 'test'").selectExpr(
        "count(*) AS n_pairs",
        "try_divide(count_if(predicted AND same_person), count_if(predicted)) AS precision",
        "try_divide(count_if(predicted AND same_person), count_if(same_person)) AS recall",
        "avg(double(predicted = same_person)) AS accuracy",
    )
    metrics = metrics_df.first().asDict()
    store.note(match_model=asdict(model), match_quality=metrics)
    log.info("person matching on held-out pairs: %s", metrics)
    return scored.select("review_id", "split", "score", "predicted")
