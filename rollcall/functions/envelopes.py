"""Reading the JSON envelope of one API answer: `{"results": [person, ...], "info": {"batch": ...}}`.

Keys are case-sensitive. Undeclared keys and text after the root value are ignored. A missing or mistyped
leaf is null and harms nothing else, while broken JSON yields nothing at all.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_CORRUPT_RECORD_COLUMN = "_flaw"
# Passing any option also stops Catalyst from pruning the schema, which would hide parse errors.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE = r"[ \t\r\n]*"


def _parse_json(text: Column, *fields: StructField) -> Column:
    return from_json(
        text,
        StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON,
    )


def _parse_root_field(text: Column, field_name: str, data_type: DataType) -> Column:
    """Parse one top-level field, returning null if the JSON is malformed.

    Spark flags both type mismatches and syntax errors as corrupt records, and returns partial results for both.
    Flagged records are therefore reparsed with no data fields, so that only syntax errors fail. The single-element
    array binds the parsed value to a lambda variable, so the optimizer cannot inline the parse at each reference.
    """

    def extract_if_well_formed(parsed: Column) -> Column:
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | _parse_json(text)[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed[field_name],
        )

    return transform(
        F.array(_parse_json(text, StructField(field_name, data_type))),
        extract_if_well_formed,
    )[0]


def parse_results(text: Column, element_type: DataType) -> Column:
    """Parse the `results` array with the given element type, returning null if it is missing or unparseable."""
    return _parse_root_field(text, "results", ArrayType(element_type))


def is_readable(text: Column) -> Column:
    """Return whether the text has a (possibly empty) `results` array containing only objects and nulls."""
    return parse_results(text, StructType()).isNotNull()


def size_or_zero(array: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def person_count(text: Column) -> Column:
    """Count the person records in an envelope without materializing their fields."""
    return size_or_zero(parse_results(text, StructType()))


def extract_batch_token(text: Column) -> Column:
    """Extract the string at `info.batch`, which links a message to its source API response."""
    token = _parse_root_field(
        text, "info", StructType([StructField("batch", VariantType())])
    )["batch"]
    return transform(
        F.array(token),
        lambda v: when(schema_of_variant(v) == "STRING", v.cast("string")),
    )[0]


def variant_to_int(value: Column) -> Column:
    """Cast a variant to int if it is a 32-bit JSON integer. Other values, such as "123" or 12.0, become null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def parse_person(text: Column, schema: StructType) -> Column:
    """Parse a single person record from JSON."""
    return from_json(text, schema, _STRICT_JSON)


def is_single_json_value(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value, ignoring surrounding whitespace.

    Spark's parsers stop at the end of the first value. To detect trailing content, the text is wrapped as
    `[text, sentinel]`, and the sentinel must parse as the second element. The sentinel is the text's own hash, so
    the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(sentinel)


def unreadable_reason(text: Column) -> Column:
    """Return the reason code for text that fails `is_readable`."""
    root = try_parse_json(text)
    results_field = try_variant_get(root, "$.results", "variant")
    return (
        when(text.isNull(), "null_value")
        .when(text.rlike(rf"\A{_WHITESPACE}\z"), "blank")
        .when(text.rlike(rf"\A{_WHITESPACE}(-?[0-9]|true|false|null)"), "not_object")
        .when(root.isNull(), "broken_json")
        .when(~text.rlike(rf"\A{_WHITESPACE}\{{"), "not_object")
        .when(results_field.isNull() | is_variant_null(results_field), "no_results")
        .otherwise("bad_results")
    )
