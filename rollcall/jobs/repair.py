"""Repair data written by legacy loaders: misaligned ids, numbers stored as floats, and duplicate loads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    nullif,
    regexp_replace,
    struct,
)

from rollcall.functions.text import row_digest
from rollcall.model import ADDRESS_NUMBERS
from rollcall.operators.documents import leaves_digest
from rollcall.operators.ordering import number_rows
from rollcall.operators.relational import split_people, with_distinct_names
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import broadcast_if_small, checkpoint, run_in_parallel, staged
from rollcall.sinks.documents import FolderCollection
from rollcall.sinks.tables import FolderTables, RelationalTables

ID_COLUMNS = {
    "users": "user_id",
    "addresses": "address_id",
    "logins": "login_id",
    "contacts": "contact_id",
}
ID_MAP = "id_map"


def realign(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild persons from some or all tables with misaligned ids by joining on `row_no`, the row number in id order.

    Each table's id is kept under its name in `ID_COLUMNS`. Shorter tables are padded with nulls.
    """
    renamed = with_distinct_names(tables)
    spark = tables["users"].sparkSession
    numbered = run_in_parallel(
        spark, lambda table: number_rows(renamed[table], ["id"], "row_no"), tables
    )
    # Start from the largest table so that left joins suffice; they all reuse the same partitioning.
    largest_first = sorted(tables, key=lambda table: -numbered[table].n_rows)
    people, *other_dfs = (
        numbered[table].rows.withColumnRenamed("id", ID_COLUMNS[table])
        for table in largest_first
    )
    for other_df in other_dfs:
        people = people.join(other_df, "row_no", "left")
    value_cols = [
        name for table in tables for name in renamed[table].columns if name != "id"
    ]
    return people.select(
        "row_no", *(ID_COLUMNS[table] for table in tables), *value_cols
    )


def _repair_float_text(col_name: str) -> Column:
    """Undo the float coercion that turned 12345 into '12345.0' and null into 'NaN'."""
    return regexp_replace(nullif(col(col_name), lit("NaN")), r"\A(-?[0-9]+)\.0\z", "$1")


def with_repaired_numbers(addresses: DataFrame) -> DataFrame:
    """Repair `street_number` and `postcode`, and add `n_repaired`, the number of values changed in each row."""
    n_repaired = sum(
        (~_repair_float_text(name).eqNullSafe(col(name))).cast("int")
        for name in ADDRESS_NUMBERS
    )
    return addresses.withColumns(
        {
            **{name: _repair_float_text(name) for name in ADDRESS_NUMBERS},
            "n_repaired": n_repaired,
        }
    )


def repair_address_numbers(tables: RelationalTables) -> DataFrame:
    """Overwrite `addresses` with repaired values, preserving ids. Returns the `id` and `n_repaired` of changed rows."""
    repaired = with_repaired_numbers(tables.read()["addresses"])
    changes = checkpoint(repaired.where("n_repaired > 0").select("id", "n_repaired"))
    if not changes.isEmpty():
        tables.replace({"addresses": repaired.drop("n_repaired")})
    return changes


def migrate_tables(source: Mapping[str, DataFrame], target: FolderTables) -> int:
    """Realign, repair and deduplicate the persons in `source`, write them to `target`, and return the count.

    The first occurrence of each person is kept and gets one id across all four tables. The same commit writes `id_map`,
    with one row per source person: the new `id`, and the old id in each table. The source tables are not modified.
    """
    repaired = with_repaired_numbers(realign(source)).drop("n_repaired")
    value_cols = repaired.drop("row_no", *ID_COLUMNS.values()).columns
    # Deduplicate, assign ids and build the id map by digest, so the value columns are shuffled only once more.
    with staged(repaired.withColumn("digest", row_digest(value_cols))) as hashed:
        ids = number_rows(
            hashed.groupBy("digest").agg(F.min("row_no").alias("row_no")),
            ["row_no"],
            "id",
        )
        people = hashed.join(
            broadcast_if_small(ids.rows.drop("digest"), ids.n_rows), "row_no"
        )
        id_map = skew_aware_join(
            hashed, ids.rows.drop("row_no"), ["digest"], row_id=["row_no"]
        )
        logins = people.selectExpr("id", "login_username AS username")
        target.replace(
            {
                **split_people(people),
                "logins": logins,
                ID_MAP: id_map.select("id", *ID_COLUMNS.values()),
            }
        )
    return ids.n_rows


def dedupe_documents(collection: FolderCollection) -> DataFrame:
    """Deduplicate documents on all 23 leaf fields, keeping the oldest. Returns each kept `document_id` and `n_copies`.

    Distinct versions of the same account are all retained.
    """
    with collection.rewriting() as rewrite:
        oldest = min_by(struct(*rewrite.rows.columns), "document_id").alias("oldest")
        grouped = rewrite.rows.groupBy(leaves_digest()).agg(
            oldest, count("*").alias("n_copies")
        )
        deduplicated = checkpoint(grouped.select("oldest.*", "n_copies"))
        rewrite.replace(deduplicated.drop("n_copies"))
    return deduplicated.select("document_id", "n_copies")
