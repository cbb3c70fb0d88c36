"""Schema evolution: reload documents with a schema widened to fit the archive and topic. See `operators.widening`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.functions.text import replace_newlines
from rollcall.model import LEAF_PATHS, POSITION
from rollcall.operators.documents import with_line_ids, line_document_id
from rollcall.operators.lines import message_lines
from rollcall.operators.widening import (
    COMMON_PATH_FRACTION,
    leaf_fields,
    infer_widening,
    widened_persons,
)
from rollcall.runtime import ensure_repeatable, union_all
from rollcall.sinks.documents import FolderCollection


def evolve_collection(
    archived: DataFrame,
    messages: DataFrame,
    collection: FolderCollection,
    common_fraction: float = COMMON_PATH_FRACTION,
) -> int:
    """Rebuild the collection from the archive and topic with a widened schema, and return the document count.

    The schema is inferred from all lines and saved with the collection, so later merges also populate the new fields.
    Lines are deduplicated to their latest copy, and a higher `document_id` still means a newer record.
    """
    json_col = col("json_value")
    topic_lines = message_lines(ensure_repeatable(messages), "msg_time", *POSITION)
    lines = union_all(
        [archived.withColumn("json_value", replace_newlines(json_col)), topic_lines]
    )
    widening = infer_widening(lines, json_col, common_fraction)
    persons = widened_persons(with_line_ids(lines), json_col, widening, ["line_id"])
    return collection.replace(persons.select(line_document_id(), "person.*"), widening)


def describe_fields(documents: DataFrame) -> DataFrame:
    """Profile each leaf field of a collection: its data type, origin (declared or added) and non-null count."""
    field_exprs = []
    for path, data_type in leaf_fields(documents.drop("document_id").schema):
        origin = "declared" if path in LEAF_PATHS.values() else "added"
        count_expr = f"count(`{path.replace('.', '`.`')}`)"
        field_exprs.append(
            f"struct('{path}', '{data_type.simpleString()}', '{origin}', count(*), {count_expr})"
        )
    field_stats = documents.selectExpr(f"inline(array({', '.join(field_exprs)}))")
    return field_stats.toDF("field", "data_type", "origin", "n_documents", "n_filled")
