"""JSON operations that Spark's parser does not support: parsing truncated input and editing raw text in place.

These run as Arrow UDFs built on the standard library's decoder, and are applied only to the rows that need them.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_WHITESPACE = " \t\r\n"
# One of these suffixes completes any truncated token: `b` is valid as a letter, an escape and a hex digit.
_TOKEN_COMPLETIONS = (
    "",
    'bbbb"',
    "0",
    "e",
    "ue",
    "rue",
    "se",
    "lse",
    "alse",
    "l",
    "ll",
    "ull",
)
_OUTPUT_BATCH_SIZE = 64


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decode(text: str, start: int = 0) -> tuple[object, int]:
    try:
        return json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text, start)
    except RecursionError as error:
        raise ValueError("JSON is nested too deeply") from error


def _next_token(text: str, start: int) -> int:
    return _SEPARATORS.match(text, start).end()


def _is_valid_json_prefix(text: str) -> bool:
    try:
        _decode(text)
    except ValueError as error:
        return getattr(error, "pos", None) == len(text)
    return True


def _iter_object_members(text: str, start: int) -> Iterator[tuple[str, int]]:
    """Yield (key, value offset) for each member of the possibly truncated object at `start`."""
    end = start + 1
    with suppress(ValueError):
        while text.startswith("{", start):
            key, end = _decode(text, _next_token(text, end))
            value_start = _next_token(text, end)
            yield key, value_start
            _, end = _decode(text, value_start)


def _iter_element_spans(text: str, start: int) -> Iterator[tuple[int, int]]:
    """Yield the (begin, end) offsets of each complete element of the array at `start`."""
    end = start + 1
    with suppress(ValueError):
        while True:
            begin = _next_token(text, end)
            _, end = _decode(text, begin)
            yield begin, end


def find_intact_persons(text: str) -> list[str]:
    """Return the raw JSON of each complete person record in a non-standard or truncated envelope.

    The envelope may be the first element of a root array. The `results` key is matched case-insensitively and may
    hold a single record instead of an array. A syntax error before the end of the input yields no records.
    """
    text = text.lstrip(_WHITESPACE)
    if not any(_is_valid_json_prefix(text + suffix) for suffix in _TOKEN_COMPLETIONS):
        return []
    envelope_start = _next_token(text, 1) if text.startswith("[") else 0
    offsets = (
        start
        for key, start in _iter_object_members(text, envelope_start)
        if key.isascii() and key.lower() == "results"
    )
    start = next(offsets, len(text))
    try:
        spans = (
            _iter_element_spans(text, start)
            if text.startswith("[", start)
            else [(start, _decode(text, start)[1])]
        )
    except ValueError:
        return []
    return [text[begin:end] for begin, end in spans if text[begin] == "{"]


def cut_out_persons(text: str, positions: list[int]) -> str:
    """Remove the `results` elements at `positions` from a parseable envelope, preserving other values verbatim."""
    # If the key is duplicated, Spark reads the last array.
    members = _iter_object_members(text, _next_token(text, 0))
    start = max(
        start for key, start in members if key == "results" and text[start] == "["
    )
    spans = list(_iter_element_spans(text, start))
    drop_positions = set(positions)
    retained_elements = (
        text[begin:end]
        for position, (begin, end) in enumerate(spans)
        if position not in drop_positions
    )
    return text[: start + 1] + ", ".join(retained_elements) + text[spans[-1][1] :]


def _apply_arrow_udf(
    func: Callable, return_type: str, text: Column, *other_cols: Column
) -> Column:
    """Apply `func` row by row over Arrow batches, returning null for rows with any null argument.

    Results are yielded in small batches to limit memory use, since a single emoji makes an entire Python string
    use four bytes per character.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in batched(zip(*arrays, strict=True), _OUTPUT_BATCH_SIZE):
                rows = ([value.as_py() for value in row] for row in chunk)
                yield pa.array(
                    [None if None in row else func(*row) for row in rows], arrow_type
                )

    return arrow_udf(apply, data_type)(make_valid_utf8(text), *other_cols)


def extract_intact_persons(text: Column) -> Column:
    """Apply `find_intact_persons` to a column as an Arrow UDF."""
    return _apply_arrow_udf(find_intact_persons, "array<string>", text)


def without_persons(text: Column, positions: Column) -> Column:
    """Apply `cut_out_persons` to a column as an Arrow UDF."""
    return _apply_arrow_udf(cut_out_persons, "string", text, positions)
