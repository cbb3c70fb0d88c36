"""Entity resolution for accounts: shared usernames, transitive contact matches and fuzzy name matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
    substring,
    when,
)

from rollcall.functions.text import extract_digits, is_blank, normalize_text
from rollcall.model import ADDRESS_LEAVES
from rollcall.operators.components import connected_components
from rollcall.operators.persons import flatten_documents, stored_accounts, topic_persons
from rollcall.operators.similarity import find_similar_pairs
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, shuffle_partitions

# Contacts shared by more accounts than this are placeholders (e.g. noreply@ or 000-000-0000) and don't link accounts.
MAX_ACCOUNTS_PER_CONTACT = 20

_MASTER_FIELDS = ("first_name", "last_name", "email", "phone", "cell", "dob_date")
_PAIRS_PER_TASK = 1_000_000


class MasterData(NamedTuple):
    """One master record per person, and the `person_id` of each account."""

    people: DataFrame
    accounts: DataFrame


def _union_person_records(
    documents: DataFrame, messages: DataFrame, leaves: Sequence[str]
) -> DataFrame:
    """Union the stored documents and topic records that have a uuid, marking the source with `is_stored`."""
    columns = ["uuid", *leaves]
    stored = flatten_documents(documents, columns).selectExpr(
        *columns, "true AS is_stored"
    )
    incoming = topic_persons(messages, columns).selectExpr(
        *columns, "false AS is_stored"
    )
    return stored.unionByName(incoming).where("uuid IS NOT NULL")


def username_conflicts(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Find usernames (trimmed, case-insensitive) shared by several accounts, which the logins table can't distinguish."""
    username_accounts = (
        _union_person_records(documents, messages, ["username"])
        .withColumn("username", normalize_text("username"))
        .where("username IS NOT NULL")
        .groupBy("username", "uuid")
        .agg(count("*").alias("n_records"), F.max("is_stored").alias("is_stored"))
    )
    username_stats = username_accounts.groupBy("username").agg(
        count("*").alias("n_accounts"),
        count_if(~col("is_stored")).alias("n_new_accounts"),
        F.sum("n_records").alias("n_records"),
        F.min("uuid").alias("first_uuid"),
    )
    return username_stats.where("n_accounts > 1")


def _contacts(records: DataFrame) -> DataFrame:
    """Return distinct (`uuid`, `contact`) pairs. A missing email or cell yields a null contact, so no account is lost."""
    contacts = array(
        concat(lit("email:"), normalize_text("email")),
        concat(lit("cell:"), extract_digits("cell")),
    )
    return checkpoint(
        records.select("uuid", explode(contacts).alias("contact")).distinct()
    )


def _linked_accounts(contacts: DataFrame) -> DataFrame:
    """Return `uuid`, `cluster_id` and `cluster_size` for each account that shares an email or cell number with another.

    Accounts sharing a contact are linked to the lowest uuid among them, which needs only one edge per account.
    """
    non_null = contacts.dropna()
    shared_contacts = (
        non_null.groupBy("contact")
        .count()
        .where(col("count").between(2, MAX_ACCOUNTS_PER_CONTACT))
    )
    # This join removes placeholder contacts, so each window partition has only a few rows.
    links = skew_aware_join(
        non_null, shared_contacts, ["contact"], "left_semi", row_id=["uuid"]
    )
    edges = links.selectExpr(
        "min(uuid) OVER (PARTITION BY contact) AS a", "uuid AS b"
    ).where("a != b")
    members = connected_components(edges).withColumnRenamed("node", "uuid")
    clusters = members.groupBy("component").agg(
        F.min("uuid").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_aware_join(members, clusters, ["component"], row_id=["uuid"]).drop(
        "component"
    )


def identity_clusters(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Assign each account to a cluster of accounts linked transitively by shared emails or cell numbers."""
    contacts = _contacts(_union_person_records(documents, messages, ["email", "cell"]))
    accounts = (
        contacts.select("uuid")
        .distinct()
        .join(_linked_accounts(contacts), "uuid", "left")
    )
    return accounts.withColumn("cluster_id", coalesce("cluster_id", "uuid")).fillna(
        {"cluster_size": 1}
    )


def golden_records(documents: DataFrame) -> MasterData:
    """Build one master record per person, and the mapping from `uuid` to `person_id`.

    A person is a cluster of linked accounts. Each field takes its latest non-blank value, except that all address
    fields come from the latest document that has a city.
    """

    def latest_non_blank(leaf: str, *columns: str) -> Column:
        return F.max(when(~is_blank(leaf), struct("document_id", *columns))).alias(leaf)

    field_groups = {**{leaf: [leaf] for leaf in _MASTER_FIELDS}, "city": ADDRESS_LEAVES}
    records = flatten_documents(
        documents, ["uuid", *_MASTER_FIELDS, *ADDRESS_LEAVES]
    ).where("uuid IS NOT NULL")
    by_account = records.groupBy("uuid").agg(
        count("*").alias("n_documents"),
        *(latest_non_blank(leaf, *columns) for leaf, columns in field_groups.items()),
    )
    linked = by_account.join(_linked_accounts(_contacts(records)), "uuid", "left")
    accounts = checkpoint(
        linked.withColumn("person_id", coalesce("cluster_id", "uuid"))
    )
    people = accounts.groupBy("person_id").agg(
        count("*").alias("n_accounts"),
        F.sum("n_documents").alias("n_documents"),
        *(F.max(leaf).alias(leaf) for leaf in field_groups),
    )
    fields = [
        f"{leaf}.{column}"
        for leaf, columns in field_groups.items()
        for column in columns
    ]
    master_records = people.select("person_id", "n_accounts", "n_documents", *fields)
    return MasterData(master_records, accounts.select("uuid", "person_id"))


def similar_accounts(documents: DataFrame) -> DataFrame:
    """Find all account pairs with the same country and date of birth whose names are within edit distance 2.

    Distinct names are matched first, and only the matches are expanded to accounts.
    """
    leaves = ["first_name", "last_name", "dob_date", "country"]
    complete = stored_accounts(documents, leaves).where(
        " AND ".join(f"trim({leaf}) != ''" for leaf in leaves)
    )
    full_name = concat_ws(
        " ", normalize_text("first_name"), normalize_text("last_name")
    )
    birth_date = substring("dob_date", 1, 10)
    accounts = checkpoint(
        complete.select(
            "uuid", "country", birth_date.alias("born"), full_name.alias("name")
        )
    )
    names = checkpoint(
        accounts.groupBy("country", "born", "name").agg(count("*").alias("n_accounts"))
    )
    exact_matches = names.where("n_accounts > 1").selectExpr(
        "struct(*) AS left", "struct(*) AS right", "0 AS distance"
    )
    return _expand_to_account_pairs(
        find_similar_pairs(names, ["country", "born"], "name").unionByName(
            exact_matches
        ),
        accounts,
    )


def _expand_to_account_pairs(name_pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expand name pairs to account pairs, salting the join key (`lane`) for name pairs with many accounts."""
    n_salts = f"int(least(left.n_accounts, ceil(left.n_accounts * right.n_accounts / {_PAIRS_PER_TASK})))"
    join_keys = ["left", "right", "distance", "lane"]

    def salt_side(side: str, salt_sql: str) -> DataFrame:
        joined = name_pairs.select("*", f"{side}.*").join(
            accounts, ["country", "born", "name"]
        )
        salted = joined.selectExpr(
            "left",
            "right",
            "distance",
            f"{salt_sql} AS lane",
            f"uuid AS {side}_account",
        )
        # Use a fixed partition count: AQE sizes tasks by their input, but this join's output is far larger.
        return salted.repartition(shuffle_partitions(accounts.sparkSession), *join_keys)

    pairs = salt_side("left", f"pmod(hash(uuid), {n_salts})").join(
        salt_side("right", f"explode(sequence(0, {n_salts} - 1))"), join_keys
    )
    return pairs.where("distance > 0 OR left_account < right_account").selectExpr(
        "least(left_account, right_account) AS left_uuid",
        "greatest(left_account, right_account) AS right_uuid",
        "distance",
    )
