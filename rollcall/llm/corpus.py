"""Corpus reader and helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from rollcall.llm.screen import bloom_filter
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Word delimiters: ASCII whitespace, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE}]+"

# Content-based row key: a sort key derived from the id, and a hash that distinguishes texts with the same id.
ROW_KEY = ["place", "variant"]


def read_table(
    spark: SparkSession, directory: str, table: str = "documents"
) -> DataFrame:
    """Read `<directory>/<table>.parquet`, which may be a file or a directory of files."""
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, since Arrow and tokenizers reject them."""
    return make_valid_utf8(text_or_empty())


def has_min_words(text: Column, n_words: int) -> Column:
    """Check whether a text has at least `n_words` words, without counting all of them."""
    return text.rlike(f"^(?>[{WHITESPACE}]*+[^{WHITESPACE}]++){{{n_words}}}")


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key() -> dict[str, Column]:
    """Return the `ROW_KEY` column expressions. They are never null: a row with a null id sorts last."""
    return {
        "place": coalesce(col("doc_id"), lit(2**63 - 1)),
        "variant": xxhash64(text_or_empty()),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key, for use in a `select`."""
    return [column.alias(name) for name, column in columns.items()]


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return docs.select(struct("*").alias("row"), *alias_columns(columns))


def unnest_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the `row` struct, with `updates` replacing or appending columns. Updating `text` recomputes `n_chars`."""
    row = col("row")
    for name, column in updates.items():
        row = row.withField(name, column)
    docs = df.select(row.alias("row")).select("row.*")
    if "text" in updates and "n_chars" in docs.columns:
        return docs.withColumn("n_chars", length(text_or_empty()).cast("bigint"))
    return docs


def find_duplicate_rows(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return rows after the first per `key`, ordered by `order_by`. `df` needs `place` and is read multiple times."""
    bounds = df.groupBy(key).agg(
        F.min(order_by).alias("_first"), F.max(order_by).alias("_last")
    )
    duplicate_keys = checkpoint(bounds.where("_first != _last").drop("_last"))
    matched = skew_aware_join(
        bloom_filter(df, duplicate_keys, [key]),
        duplicate_keys,
        [key],
        "inner",
        row_id=["place"],
    )
    return matched.where(order_by > col("_first")).drop("_first")


def bind(func: Callable[..., Column], *values: Column) -> Column:
    """Return `func(*values)`, evaluating each value once. Inside a lambda, Spark would re-evaluate it per element."""
    if not values:
        return func()
    first, *remaining = values
    return transform(
        array(first), lambda bound: bind(lambda *rest: func(bound, *rest), *remaining)
    )[0]
