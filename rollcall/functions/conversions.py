"""Strict parsers for fields that the API sends as strings. Malformed or out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, substring, when

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"\A{_DATE}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{{3}}Z\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_UTC_OFFSET = r"\A[+-]?([0-9]{1,2}):([0-5][0-9])\z"
_MAX_OFFSET_MINUTES = 14 * 60


def parse_date_prefix(col_name: str) -> Column:
    """Parse a valid yyyy-MM-dd calendar date from the start of a string."""
    text = col(col_name)
    return when(text.rlike(rf"\A{_DATE}"), substring(text, 1, 10).try_cast("date"))


def parse_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp formatted exactly like 1990-01-15T08:30:00.000Z."""
    text = col(col_name)
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp"))


def parse_degrees(col_name: str, max_degrees: int) -> Column:
    """Parse plain decimal degrees with an absolute value up to `max_degrees` (90 for latitude, 180 for longitude)."""
    text = col(col_name)
    degrees = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(degrees) <= max_degrees), degrees)


def parse_utc_offset_minutes(col_name: str) -> Column:
    """Parse a UTC offset such as -3:30 into signed minutes, accepting up to 14 hours in either direction."""
    hours, minutes = (
        regexp_extract(col_name, _UTC_OFFSET, group).try_cast("int") for group in (1, 2)
    )
    total_minutes = hours * 60 + minutes
    sign = when(col(col_name).startswith("-"), -1).otherwise(1)
    return when(total_minutes <= _MAX_OFFSET_MINUTES, sign * total_minutes)
