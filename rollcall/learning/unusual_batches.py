"""Detect messages that are outliers compared with the archived envelopes.

Each envelope is summarized by size and content metrics, and the model stores a few quantiles of each. A value is an
outlier if it is both far outside the archive's interquartile range (IQR) and rare in the archive. The first condition
excludes small deviations and the second excludes common defects. The most anomalous metric sets the score and reason.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, octet_length, percentile_approx

from rollcall.functions import envelopes
from rollcall.model import LEAF_PATHS, POSITION, person_type
from rollcall.operators.persons import message_text
from rollcall.sinks.store import Store

_QUANTILES = [0.05, 0.25, 0.75, 0.95]
_PERCENTILE_ACCURACY = 1000
# Tukey's fence for extreme outliers, as a multiple of the IQR.
_FENCE_MULTIPLIER = 3
# Slightly above 1, because a value equal to a tail quantile may still be common.
_OUTLIER_FACTOR = 1.001
_NON_NULL_COUNT_SQL = " + ".join(
    f"int(person.{path} IS NOT NULL)" for path in LEAF_PATHS.values()
)
_FIELD_LENGTHS_SQL = ", ".join(
    f"char_length(string(person.{path}))" for path in LEAF_PATHS.values()
)


class _Metric(NamedTuple):
    sql: str
    # Minimum deviation that counts as an outlier, for near-constant metrics such as 30 persons in every envelope.
    least_margin: float


_METRICS = {
    "person_count": _Metric("ln(1 + n_persons)", 0.15),
    "bytes_per_person": _Metric("ln(try_divide(n_bytes, n_persons))", 0.2),
    "filled_share": _Metric(
        f"try_divide(aggregate(persons, 0L, (n, person) -> n + {_NON_NULL_COUNT_SQL}), {len(LEAF_PATHS)}L * n_persons)",
        0.05,
    ),
    "distinct_account_share": _Metric(
        "try_divide(size(array_distinct(persons.login.uuid)), n_persons)", 0.1
    ),
    "longest_value": _Metric(
        f"ln(1 + array_max(transform(persons, person -> greatest({_FIELD_LENGTHS_SQL}))))",
        0.5,
    ),
}


def compute_envelope_metrics(df: DataFrame, text: Column, *cols: str) -> DataFrame:
    """Compute each envelope's size and metrics row by row, keeping `cols`. Metrics are null if parsing fails."""
    n_bytes = octet_length(text).cast("bigint")
    parsed = df.select(
        *cols,
        n_bytes.alias("n_bytes"),
        envelopes.parse_results(text, person_type()).alias("persons"),
    )
    counted = parsed.withColumn("n_persons", array_size("persons"))
    return counted.selectExpr(
        *cols,
        "n_bytes",
        "n_persons",
        *(f"{m.sql} AS {name}" for name, m in _METRICS.items()),
    )


@dataclass(frozen=True)
class EnvelopeModel:
    """The 5%, 25%, 75% and 95% quantiles of each metric. Metrics with no observations are omitted."""

    quantiles: dict[str, list[float]]

    @classmethod
    def fit(cls, lines: DataFrame) -> "EnvelopeModel":
        """Fit the model on archived lines in a single pass."""
        metrics = compute_envelope_metrics(lines, col("json_value"))
        quantiles = [
            percentile_approx(name, _QUANTILES, _PERCENTILE_ACCURACY).alias(name)
            for name in _METRICS
        ]
        return cls(
            {
                name: values
                for name, values in metrics.select(*quantiles).first().asDict().items()
                if values
            }
        )

    def save(self, store: Store) -> None:
        """Save this as the store's current model."""
        store.note(envelope_model=self.quantiles)

    @classmethod
    def load(cls, store: Store) -> "EnvelopeModel":
        """Load the store's current model."""
        return cls(store.snapshot().notes["envelope_model"])

    def score(self, messages: DataFrame) -> DataFrame:
        """Return each message's anomaly `score`, an `unusual` flag and, if flagged, the `reason`.

        The score is 0 when every metric is within its IQR and reaches 1 at a metric's outlier threshold. A message
        without persons scores at least 1. No shuffle is needed, so this also works on streaming DataFrames.
        """
        score_exprs = [
            "struct(double(n_persons IS NULL) AS score, 'unreadable' AS reason)",
            "struct(double(n_persons = 0) AS score, 'low_person_count' AS reason)",
        ]
        for name, (p05, p25, p75, p95) in self.quantiles.items():
            margin = max(_FENCE_MULTIPLIER * (p75 - p25), _METRICS[name].least_margin)
            lower = max(margin, _OUTLIER_FACTOR * (p25 - p05))
            upper = max(margin, _OUTLIER_FACTOR * (p95 - p75))
            score_exprs.append(
                f"struct(({p25!r}D - {name}) / {lower!r}D AS score, 'low_{name}' AS reason)"
            )
            score_exprs.append(
                f"struct(({name} - {p75!r}D) / {upper!r}D AS score, 'high_{name}' AS reason)"
            )
        metrics = compute_envelope_metrics(
            messages, message_text(), *POSITION, "msg_time"
        )
        return metrics.withColumn(
            "worst", expr(f"array_max(array({', '.join(score_exprs)}))")
        ).selectExpr(
            *POSITION,
            "msg_time",
            "n_bytes",
            "coalesce(n_persons, 0) AS n_persons",
            "worst.score",
            "worst.score >= 1 AS unusual",
            "CASE WHEN worst.score >= 1 THEN worst.reason END AS reason",
        )
