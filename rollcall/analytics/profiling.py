"""Data profiling and schema drift detection for the topic, based on the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    is_variant_null,
    lit,
    try_parse_json,
    when,
)
from pyspark.sql.types import VariantType

from rollcall.functions import envelopes
from rollcall.model import INT_LEAVES, LEAF_PATHS, LEAVES, POSITION, person_type
from rollcall.operators.json_paths import NUMBER_KINDS, count_values
from rollcall.operators.persons import message_text
from rollcall.runtime import control_frame, union_all

# Sentinel for a failed conversion in an int field, whose valid values are decimal strings.
_LOST = "lost"


def _declared_types() -> dict[str, str]:
    """Map each path in the declared schema to its JSON type."""
    declared = {"results": "array", "results[]": "object"}
    for leaf, path in LEAF_PATHS.items():
        keys = ["results[]", *path.split(".")]
        declared.update(
            {".".join(keys[:depth]): "object" for depth in range(2, len(keys))}
        )
        declared[".".join(keys)] = "number" if leaf in INT_LEAVES else "string"
    return declared


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report each JSON path and type on the topic: how often and when it was seen, and whether it matches the schema."""

    def extend_path(path: Column, key: Column) -> Column:
        return concat(path, coalesce(concat(lit("."), key), lit("[]")))

    root = when(message_text().rlike(r"\A[ \t\r\n]*\{"), try_parse_json(message_text()))
    counts = count_values(
        messages.select("msg_time", *POSITION, root.alias("value")), extend_path
    ).where("path != ''")
    json_type = when(col("kind").isin(*NUMBER_KINDS), "number").otherwise(col("kind"))
    observed = counts.withColumns(
        {"path": expr("substr(path, 2)"), "json_type": json_type}
    )
    path_stats = observed.groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"),
        count_distinct(*POSITION).alias("n_messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    declared = expr(
        "CASE path "
        + " ".join(f"WHEN '{p}' THEN '{t}'" for p, t in _declared_types().items())
        + " END"
    )
    matches_schema = (col("json_type") == declared) | (col("json_type") == "null")
    verdict = (
        when(declared.isNull(), "undeclared")
        .when(matches_schema, "ok")
        .otherwise("mismatch")
    )
    return path_stats.withColumn("verdict", verdict)


def leaf_profile(messages: DataFrame) -> DataFrame:
    """Profile each declared leaf field: nulls, failed conversions, blanks, exact distinct count and maximum length.

    Only the four int fields can fail conversion, so they are read as variants to preserve the raw values.
    """

    def cast_to_string(leaf: str) -> Column:
        value = col(LEAF_PATHS[leaf])
        if leaf in INT_LEAVES:
            is_present = value.isNotNull() & ~is_variant_null(value)
            value = coalesce(
                envelopes.variant_to_int(value).cast("string"), when(is_present, _LOST)
            )
        return value.alias(leaf)

    schema = person_type(**dict.fromkeys(INT_LEAVES, VariantType()))
    persons = messages.select(
        inline(envelopes.parse_results(message_text(), schema))
    ).select(*map(cast_to_string, LEAVES))
    counts = (
        persons.unpivot([], list(LEAVES), "leaf", "value")
        .groupBy("leaf", "value")
        .agg(count("*").alias("n"))
    )
    cast_failed = col("leaf").isin(*INT_LEAVES) & col("value").eqNullSafe(_LOST)
    distinct = counts.select(
        "leaf",
        "n",
        cast_failed.alias("is_lost"),
        when(~cast_failed, col("value")).alias("value"),
    )
    zero_counts = control_frame(
        messages.sparkSession, [(leaf, 0) for leaf in LEAVES], "leaf string, n bigint"
    )
    return (
        union_all([distinct, zero_counts])
        .groupBy("leaf")
        .agg(
            expr("sum(n) AS n_persons"),
            expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            expr("sum(if(is_lost, n, 0)) AS n_lost"),
            expr("sum(if(trim(value) = '', n, 0)) AS n_blank"),
            expr("count(value) AS n_distinct"),
            expr("max(char_length(value)) AS max_length"),
        )
    )
