"""Validate and split person records into the four relational tables, and join them back together.

Length checks follow SQL VARCHAR(n) semantics: a value is too long if it has more than n characters excluding
trailing spaces, and spaces beyond the limit are silently truncated.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.envelopes import size_or_zero
from rollcall.model import (
    INT_LEAVES,
    LEAF_LIMITS,
    LEAF_PATHS,
    LOG_ORDER,
    POSITION,
    RELATIONAL_LEAVES,
    TABLE_LIMITS,
    TABLES,
)
from rollcall.operators.ordering import NumberedRows, number_rows
from rollcall.operators.persons import explode_persons, with_persons


def _trimmed_length_sql(expr: str) -> str:
    return f"char_length(rtrim(string({expr})))"


def _any_overlong_sql(exprs_by_leaf: Mapping[str, str]) -> str:
    """Build a null-safe SQL predicate that checks whether any expression exceeds its field's length limit."""
    condition = " OR ".join(
        f"{_trimmed_length_sql(expr)} > {LEAF_LIMITS[leaf]}"
        for leaf, expr in exprs_by_leaf.items()
    )
    return f"({condition}) <=> true"


def has_overlong_value(leaves: Iterable[str] = RELATIONAL_LEAVES) -> Column:
    """Check whether any of the `leaves` in a flattened row exceeds its length limit."""
    return F.expr(_any_overlong_sql({leaf: leaf for leaf in leaves}))


def with_person_counts(parsed: DataFrame) -> DataFrame:
    """Add `n_persons` and `n_overlong` (the number of persons with a length violation) to parsed messages."""
    # Skip integers: they have at most 11 characters, which fits both numeric columns.
    string_exprs = {
        leaf: f"person.{LEAF_PATHS[leaf]}"
        for leaf in RELATIONAL_LEAVES
        if leaf not in INT_LEAVES
    }
    overlong = F.expr(f"filter(persons, person -> {_any_overlong_sql(string_exprs)})")
    return parsed.withColumns(
        {"n_persons": size_or_zero("persons"), "n_overlong": size_or_zero(overlong)}
    )


def checked_persons(
    messages: DataFrame, leaves: Sequence[str] = RELATIONAL_LEAVES
) -> DataFrame:
    """Return one row per `person` struct, with `pos` and its message's time, position, `n_persons` and `n_overlong`."""
    with_counts = with_person_counts(with_persons(messages, leaves))
    return explode_persons(
        with_counts, "msg_time", *POSITION, "n_persons", "n_overlong"
    )


def length_violations(persons: DataFrame) -> DataFrame:
    """For each `person` struct, return one row per table and column whose length limit is exceeded."""
    checks = ", ".join(
        f"named_struct('table_name', '{table}', 'column_name', '{column}', "
        f"'max_length', {limit}, 'actual_length', {_trimmed_length_sql(f'person.{LEAF_PATHS[column]}')})"
        for table, limits in TABLE_LIMITS.items()
        for column, limit in limits.items()
    )
    lengths = persons.selectExpr(*LOG_ORDER, f"inline(array({checks}))")
    return lengths.where("actual_length > max_length")


def assign_first_ids(
    person_counts: DataFrame, start: int = 1, order: Sequence[str] = POSITION
) -> NumberedRows:
    """Assign each message a `first_id`, numbering all persons sequentially by `order`. Requires `n_persons` > 0.

    A person's id is `first_id + pos`, so only one narrow row per message is sorted rather than the person records.
    """
    return number_rows(
        person_counts.select(*order, "n_persons"),
        order,
        "first_id",
        start,
        size="n_persons",
    )


def varchar_column_exprs(leaves: Iterable[str] = RELATIONAL_LEAVES) -> list[str]:
    """Build SQL that casts flattened `leaves` to strings, truncates excess spaces and fails on length violations."""
    return [
        f"CASE WHEN {_trimmed_length_sql(leaf)} > {LEAF_LIMITS[leaf]} "
        f"THEN raise_error('value too long for {leaf} VARCHAR({LEAF_LIMITS[leaf]})') "
        f"ELSE left(string({leaf}), {LEAF_LIMITS[leaf]}) END AS {leaf}"
        for leaf in leaves
    ]


def to_table_schema(people: DataFrame, table: str) -> DataFrame:
    """Conform flattened person records with an `id` to the schema of `table`, enforcing its length limits."""
    return people.selectExpr("id", *varchar_column_exprs(TABLE_LIMITS[table]))


def table_rows(people: DataFrame, table: str, *keys: str) -> DataFrame:
    """Select `keys` from flattened person records, followed by the columns of `table` cast to strings."""
    return people.selectExpr(
        *keys, *(f"string({column}) AS {column}" for column in TABLE_LIMITS[table])
    )


def split_people(people: DataFrame) -> dict[str, DataFrame]:
    """Split flattened person records into the four tables, each keyed by the existing `id` column."""
    return {table: table_rows(people, table, "id") for table in TABLES}


def with_distinct_names(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rename `logins.username` to avoid a column name collision when the four tables are joined."""
    renames = {"logins": {"username": "login_username"}}
    return {
        table: df.withColumnsRenamed(renames.get(table, {}))
        for table, df in tables.items()
    }


def join_people(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the four tables on `id` to reconstruct complete person records."""
    people, *other_dfs = (with_distinct_names(tables)[table] for table in TABLES)
    for df in other_dfs:
        people = people.join(df, "id")
    return people
