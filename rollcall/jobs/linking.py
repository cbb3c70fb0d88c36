"""Recover the account uuid that the relational load dropped, so the tables can be joined to the documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim

from rollcall.functions.text import row_digest
from rollcall.jobs.repair import ID_COLUMNS, realign, with_repaired_numbers
from rollcall.model import RELATIONAL_LEAVES
from rollcall.operators.persons import flatten_documents, read_persons
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import staged, union_all
from rollcall.sinks.store import Store

ACCOUNT_LINKS = "account_links"

_LINKED_TABLES = ("users", "addresses", "contacts")


def link_users_to_accounts(
    tables: Mapping[str, DataFrame],
    documents: DataFrame,
    lines: DataFrame,
    store: Store,
) -> int:
    """Write `account_links` with one row per user, and return the row count. The sources are not modified.

    A user's candidates are the accounts of all documents and archived persons that match it on the 14 stored fields.
    Each row has the user's three ids, `n_candidates`, and `uuid` if there is exactly one candidate. The only join key
    is a digest of those fields.
    """
    id_cols = [ID_COLUMNS[table] for table in _LINKED_TABLES]
    leaves = [*RELATIONAL_LEAVES, "uuid"]
    people = with_repaired_numbers(
        realign({table: tables[table] for table in _LINKED_TABLES})
    )
    sources = [
        flatten_documents(documents, leaves),
        read_persons(lines, col("json_value"), leaves),
    ]
    accounts = union_all(
        df.where("uuid IS NOT NULL").select(_values_digest(), "uuid") for df in sources
    ).distinct()
    candidates = accounts.groupBy("digest").agg(
        count("*").alias("n_accounts"), F.min("uuid").alias("candidate")
    )
    with staged(
        people.where("user_id IS NOT NULL").select(*id_cols, _values_digest())
    ) as users:
        joined = skew_aware_join(users, candidates, ["digest"], row_id=["user_id"])
        link_exprs = (
            "zeroifnull(n_accounts) AS n_candidates",
            "if(n_accounts = 1, candidate, null) AS uuid",
        )
        return store.replace(ACCOUNT_LINKS, joined.selectExpr(*id_cols, *link_exprs))


def _values_digest() -> Column:
    """Hash the relational fields, ignoring trailing spaces because the tables may have truncated them."""
    return row_digest(
        [rtrim(col(leaf).cast("string")).alias(leaf) for leaf in RELATIONAL_LEAVES]
    ).alias("digest")
