"""Text normalization and hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)


def replace_newlines(text: Column | str) -> Column:
    """Replace each CR and LF with a space. Safe for valid JSON, where they only occur between tokens."""
    text = col(text) if isinstance(text, str) else text
    replaced = replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
    # Few messages contain a line break, and checking for one takes half as long as replacing it.
    return when(text.contains("\n") | text.contains("\r"), replaced).otherwise(text)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string for comparison, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def extract_digits(text: Column | str) -> Column:
    """Extract the digits from a string, such as a phone number, returning null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def sha256_hex(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of bytes or UTF-8 text. Used to avoid shuffling full messages."""
    return sha2(value, 256)


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Return a 32-byte hash of the given columns. Nulls and empty strings hash differently."""
    return unhex(sha256_hex(to_json(struct(*columns))))
