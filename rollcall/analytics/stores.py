"""Reconciliation across stores, and detection of id sequence gaps in the relational tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rollcall.model import POSITION, TABLE_LIMITS, TABLES
from rollcall.operators.documents import document_origin_columns
from rollcall.operators.ordering import Ordered, running_max, running_sum
from rollcall.operators.persons import flatten_documents, read_persons
from rollcall.runtime import union_all
from rollcall.sinks.archive import Archive
from rollcall.sinks.tables import FolderTables


def reconcile_stores(
    lines: DataFrame, tables: Mapping[str, DataFrame], documents: DataFrame
) -> DataFrame:
    """Return people whose record counts differ across the archive, users table and collection, with all three counts.

    Records are matched on the six `users` columns, ignoring trailing spaces because the table may have truncated them.
    """
    key_cols = list(TABLE_LIMITS["users"])
    stores = {
        "n_archive": read_persons(lines, col("json_value"), key_cols),
        "n_users": tables["users"],
        "n_documents": flatten_documents(documents, key_cols),
    }
    trim_exprs = [f"rtrim({name}) AS {name}" for name in key_cols]
    combined = union_all(
        df.selectExpr(*trim_exprs, f"1 AS {count_col}")
        for count_col, df in stores.items()
    )
    counts = combined.groupBy(*key_cols).agg(
        *(count(count_col).alias(count_col) for count_col in stores)
    )
    return counts.where("n_archive != n_users OR n_users != n_documents")


def trace_messages(
    messages: DataFrame, archive: Archive, tables: FolderTables, documents: DataFrame
) -> DataFrame:
    """Count the archive lines, rows per table and documents produced by each message, for stores loaded by a stream.

    Raw lines don't identify their source message, so they are counted from the archive's lineage metadata. Raises
    `ValueError` if that count differs from the number of lines in the archive files.
    """
    deltas = union_all(
        [
            archive.read().selectExpr("1 AS lines"),
            archive.origins().selectExpr("-1 AS lines"),
        ]
    )
    if count_diff := deltas.agg(F.sum("lines")).first()[0]:
        raise ValueError(
            f"the archive's lines differ by {count_diff:+} from the messages that it has noted"
        )
    rows_by_id = union_all(
        df.selectExpr("id", f"1 AS n_{table}") for table, df in tables.read().items()
    )
    lineage_dfs = [
        messages.select(*POSITION),
        archive.origins().selectExpr(*POSITION, "1 AS n_lines"),
        rows_by_id.join(tables.origins(), "id"),
        documents.select(*document_origin_columns(), lit(1).alias("n_documents")),
    ]
    count_cols = ["n_lines", *(f"n_{table}" for table in TABLES), "n_documents"]
    return (
        union_all(lineage_dfs)
        .groupBy(*POSITION)
        .agg(*(count(name).alias(name) for name in count_cols))
    )


def id_sequence_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the id gaps left in each table by rolled-back loads, with the number of rows before each gap."""
    ids = union_all(
        df.select(lit(table).alias("table_name"), "id") for table, df in tables.items()
    )
    id_ranges = Ordered.by(_consecutive_id_ranges(ids), ["table_name"], ["first_id"])
    cumulative = id_ranges.with_earlier(
        previous_id=running_max("last_id"), rows_before=running_sum("n_ids")
    )
    return cumulative.rows.where("first_id > previous_id + 1").selectExpr(
        "table_name",
        "previous_id + 1 AS gap_start",
        "first_id - 1 AS gap_end",
        "first_id - gap_start AS n_missing",
        "rows_before",
    )


def _consecutive_id_ranges(ids: DataFrame) -> DataFrame:
    """Return ranges of consecutive ids, each containing at most 64 ids.

    Serial ids are dense, so packing them into 64-bit bitmaps first makes the shuffle about 64 times smaller.
    """
    bits = expr("bit_or(shiftleft(1L, int(id & 63))) AS bits")
    bitmaps = ids.groupBy("table_name", expr("id & -64 AS base")).agg(bits)
    set_bits_template = "filter(sequence(0, 63), bit -> getbit({}, bit) = 1)"
    starts = set_bits_template.format("bits & ~shiftleft(bits, 1)")
    ends = set_bits_template.format("bits & ~shiftrightunsigned(bits, 1)")
    ranges = bitmaps.selectExpr(
        "table_name", "base", f"inline(arrays_zip({starts}, {ends})) AS (start, end)"
    )
    return ranges.selectExpr(
        "table_name",
        "base + start AS first_id",
        "base + end AS last_id",
        "end - start + 1 AS n_ids",
    )
