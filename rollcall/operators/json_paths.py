"""Count the values in JSON documents by path and kind, at any nesting depth and entirely in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    schema_of_variant,
    when,
)

from rollcall.runtime import checkpoint, union_all

# Nesting levels expanded per scan, enough for a typical envelope. Deeper nesting takes additional passes.
LEVELS_PER_PASS = 6
NUMBER_KINDS = ("int", "long", "huge", "fraction")

_TYPE_TO_KIND_SQL = """
    CASE WHEN goes_on THEN 'unopened'
         WHEN type = 'STRING' THEN 'string'
         WHEN type = 'BIGINT' THEN if(try_cast(value AS BIGINT) BETWEEN -2147483648 AND 2147483647, 'int', 'long')
         WHEN type = 'VOID' THEN 'null'
         WHEN type = 'BOOLEAN' THEN 'boolean'
         WHEN type LIKE 'OBJECT%' THEN 'object'
         WHEN type LIKE 'ARRAY%' THEN 'array'
         WHEN type LIKE 'DECIMAL%,0)' THEN 'huge'
         ELSE 'fraction' END
"""

# Appends a segment to a path: the object key, or an array segment if the key is null.
PathStep = Callable[[Column, Column], Column]


def count_values(roots: DataFrame, step: PathStep) -> DataFrame:
    """Count the values in the variant column `value` as `n_values`, by `path`, `kind` and all other `roots` columns.

    The root path is empty. `kind` is object, array, string, boolean, null or one of `NUMBER_KINDS`. If `step`
    produces the same path at different depths, a group can have multiple rows.
    """
    group_keys = roots.drop("value").columns
    pending = roots.withColumn("path", lit(""))
    pass_counts = []
    while True:
        expanded = _expand_nested_values(pending, group_keys, step)
        counts = checkpoint(_count_by_path_and_kind(expanded, group_keys))
        pass_counts.append(counts.where("kind != 'unopened'"))
        if counts.where("kind = 'unopened'").isEmpty():
            return union_all(pass_counts)
        pending = checkpoint(
            expanded.where("goes_on").select(*group_keys, "value", "path")
        )


def _expand_nested_values(
    rows: DataFrame, group_keys: Sequence[str], step: PathStep
) -> DataFrame:
    """Explode nested values into one row per leaf or per value deferred to the next pass (flagged `goes_on`).

    Each expanded object or array is recorded exactly once, in the `containers` column of its first descendant row.
    """
    children = rows.sparkSession.tvf.variant_explode_outer(col("value").outer()).toDF(
        "place", "key", "member"
    )
    rows = rows.withColumn(
        "containers", array().cast("array<struct<path: string, kind: string>>")
    )
    parent_sql = (
        "named_struct('path', path, 'kind', if(key IS NULL, 'array', 'object'))"
    )
    containers_sql = f"if(place IS NULL, containers, if(place = 0, containers || array({parent_sql}), array()))"
    has_child = col("place").isNotNull()
    for _ in range(LEVELS_PER_PASS):
        rows = rows.lateralJoin(children).select(
            *group_keys,
            expr(containers_sql).alias("containers"),
            when(has_child, step(col("path"), col("key")))
            .otherwise(col("path"))
            .alias("path"),
            coalesce("member", "value").alias("value"),
            has_child.alias("goes_on"),
        )
    return rows


def _count_by_path_and_kind(ends: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    typed = ends.withColumn("type", when(~col("goes_on"), schema_of_variant("value")))
    values = typed.selectExpr(
        *group_keys, f"inline(containers || array((path, {_TYPE_TO_KIND_SQL} AS kind)))"
    )
    return values.groupBy(*group_keys, "path", "kind").agg(count("*").alias("n_values"))
