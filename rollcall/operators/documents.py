"""Convert persons to nested documents, and serialise documents back into envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    substring,
    to_json,
    unix_micros,
)

from rollcall.functions.clock import SECOND, period_number
from rollcall.functions.text import row_digest
from rollcall.model import LEAF_PATHS, PERSONS_PER_ENVELOPE, person_type
from rollcall.operators.lines import distinct_lines
from rollcall.operators.ordering import number_rows

# Flipping the sign bit makes negative numbers sort before non-negative ones when hex-encoded.
_SIGN_BIT = -(2**63)


def _fixed_hex(number: Column | str, width: int) -> Column:
    """Return the last `width` hex digits of a number, zero-padded. Sort order is not preserved for negative numbers."""
    return lower(substring(lpad(F.hex(number), 16, "0"), 17 - width, width))


def document_id(load_tag: str = "") -> Column:
    """Build the document id for a person read from a topic, without coordination between tasks.

    Like a MongoDB ObjectId, it starts with epoch seconds in hex (from the message timestamp), so newer records have
    greater ids. The log position makes it unique, and `load_tag` distinguishes separate loads of the same message.
    """
    return concat(_message_id(), _fixed_hex("pos", 8), lit(load_tag))


def _message_id() -> Column:
    return concat(
        _fixed_hex(period_number("msg_time", SECOND), 8),
        _fixed_hex(pmod(unix_micros("msg_time"), lit(SECOND)), 5),
        _fixed_hex("msg_partition", 8),
        _fixed_hex("msg_offset", 16),
    )


def undated_document_id(hex_digits: Column) -> Column:
    """Build an id for an archived person with no timestamp. It sorts before all timestamped document ids."""
    return concat(_fixed_hex(lit(0), 8), lower(hex_digits))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by `json_value`, adding `n_copies` and a `line_id` that is stable across replays.

    Ids are ordered by each line's latest copy: by message time and position if known, otherwise by archive `line_no`.
    """
    id_candidates = [_message_id()] if "msg_time" in lines.columns else []
    if "line_no" in lines.columns:
        id_candidates.append(
            undated_document_id(_fixed_hex(col("line_no").bitwiseXOR(_SIGN_BIT), 16))
        )
    deduplicated = distinct_lines(
        lines, newest=F.max(coalesce(*id_candidates, lit(None).cast("string")))
    )
    line_id = coalesce("newest", undated_document_id(substring("line_sha256", 1, 32)))
    return deduplicated.select(line_id.alias("line_id"), "json_value", "n_copies")


def line_document_id() -> Column:
    """Build the document id for the person at index `pos` in a line returned by `with_line_ids`."""
    return concat("line_id", _fixed_hex("pos", 8)).alias("document_id")


def document_origin_columns() -> list[Column]:
    """Extract `msg_partition` and `msg_offset` from an id built by `document_id`."""
    return [
        expr(
            "int(shiftright(bigint(conv(substring(document_id, 14, 16), 16, -10)), 32)) AS msg_partition"
        ),
        expr("bigint(conv(substring(document_id, 22, 16), 16, -10)) AS msg_offset"),
    ]


def as_documents(
    persons: DataFrame, load_tag: str = "", extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert each topic `person` struct to a document with an id and the nine declared fields, preserving nesting."""
    return persons.select(
        document_id(load_tag).alias("document_id"), "person.*", *extra_columns
    )


def leaves_digest() -> Column:
    """Compute a digest of a document's 23 leaf fields. A null struct is treated as a struct of nulls."""
    return row_digest(
        [col(path).alias(leaf) for leaf, path in LEAF_PATHS.items()]
    ).alias("digest")


def document_json() -> Column:
    """Serialise a document as single-line JSON, omitting its id and keeping null fields."""
    return to_json(struct(*person_type().names), {"ignoreNullFields": "false"})


def encode_envelopes(
    documents: DataFrame, size: int = PERSONS_PER_ENVELOPE
) -> DataFrame:
    """Group documents into batches of `size` in id order and serialise each batch as a single-line envelope."""
    persons = documents.select(
        "document_id", struct(*person_type().names).alias("person")
    )
    numbered = number_rows(persons, ["document_id"], "_index", start=0).rows.select(
        "_index", "document_id", "person.*"
    )
    serialised = numbered.select(
        expr(f"_index div {size} AS envelope_no"),
        "document_id",
        document_json().alias("json"),
    )
    sorted_json = array_sort(collect_list(struct("document_id", "json")))["json"]
    return serialised.groupBy("envelope_no").agg(
        count("*").cast("int").alias("n_persons"),
        F.min("document_id").alias("first_document"),
        F.max("document_id").alias("last_document"),
        concat(lit('{"results":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json_value"
        ),
    )
