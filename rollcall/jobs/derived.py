"""Analytics tables derived from the topic and the stores. Each job is safe to rerun at any time."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, regexp_replace

from rollcall.analytics import history, identity, sketches
from rollcall.functions import conversions
from rollcall.functions.clock import utc_day
from rollcall.functions.text import normalize_text
from rollcall.model import ADDRESS_NUMBERS, TABLE_LIMITS
from rollcall.operators.persons import flatten_documents
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import run_in_parallel
from rollcall.sinks.store import Store

ACCOUNT_MAP = "account_map"
ACCOUNT_SKETCHES = "account_sketches"
ADDRESS_HISTORY = "address_history"
MASTER_PEOPLE = "master_people"
SHARED_ADDRESSES = "shared_addresses"
TYPED_PEOPLE = "typed_people"


def write_address_history(messages: DataFrame, store: Store) -> int:
    """Write each account's address versions with validity periods (SCD Type 2), and return the version count."""
    return store.replace(ADDRESS_HISTORY, history.address_history(messages))


def write_golden_records(documents: DataFrame, store: Store) -> dict[str, int]:
    """Write the golden records and their account mapping in one commit, and return row counts per table."""
    golden_records = identity.golden_records(documents)
    tables = {
        MASTER_PEOPLE: golden_records.people,
        ACCOUNT_MAP: golden_records.accounts,
    }
    with store.transaction() as txn:
        return run_in_parallel(
            store.spark, lambda name: txn.replace(name, tables[name]), tables
        )


def update_account_sketches(messages: DataFrame, store: Store) -> int:
    """Merge the topic into the stored daily account sketches, and return the number of days.

    Sketches are retained for days whose messages have expired, and reprocessing a message is idempotent.
    """
    daily_sketches = sketches.daily_account_sketches(messages)
    with store.transaction() as txn:
        if txn.folders(ACCOUNT_SKETCHES):
            daily_sketches = sketches.merge_daily_sketches(
                daily_sketches.unionByName(txn.read(ACCOUNT_SKETCHES))
            )
        return txn.replace(ACCOUNT_SKETCHES, daily_sketches)


def _normalize_address_field(col_name: str) -> Column:
    normalized = normalize_text(col_name)
    if col_name in ADDRESS_NUMBERS:
        return regexp_replace(nullif(normalized, lit("nan")), r"\A([0-9]+)\.0\z", "$1")
    return normalized


def normalize_addresses(addresses: DataFrame, store: Store) -> DataFrame:
    """Write a deduplicated address table, and return each input row's `id`, `address_id` and `n_sharing`.

    Matching ignores case, surrounding spaces and float formatting of numbers. Rows missing a street or city are
    ambiguous, so they are never merged.
    """
    address_cols = list(TABLE_LIMITS["addresses"])
    normalized = addresses.select(
        "id", *(_normalize_address_field(name).alias(name) for name in address_cols)
    ).selectExpr(
        "*", "CASE WHEN street_name IS NULL OR city IS NULL THEN id END AS lone_id"
    )
    join_keys = [*address_cols, "lone_id"]
    distinct_addresses = normalized.groupBy(*join_keys).agg(
        F.min("id").alias("address_id"), count("*").alias("n_sharing")
    )
    store.replace(SHARED_ADDRESSES, distinct_addresses)
    return skew_aware_join(
        normalized, store.read(SHARED_ADDRESSES), join_keys, row_id=["id"]
    ).select("id", "address_id", "n_sharing")


def write_typed_people(documents: DataFrame, store: Store) -> int:
    """Write each document's dates, coordinates and time zone offset as typed columns, and return the row count.

    Values that fail strict parsing become null and are counted in `n_failed`.
    """
    typed_cols = {
        "dob_date": ("birth_date", utc_day(conversions.parse_timestamp("dob_date"))),
        "registered_date": (
            "registered_at",
            conversions.parse_timestamp("registered_date"),
        ),
        "latitude": ("latitude", conversions.parse_degrees("latitude", 90)),
        "longitude": ("longitude", conversions.parse_degrees("longitude", 180)),
        "tz_offset": (
            "utc_offset_minutes",
            conversions.parse_utc_offset_minutes("tz_offset"),
        ),
    }
    converted = flatten_documents(documents, ["uuid", *typed_cols]).select(
        "document_id",
        "uuid",
        *(expr.alias(name) for name, expr in typed_cols.values()),
        _count_non_null(typed_cols).alias("n_given"),
    )
    n_failed = col("n_given") - _count_non_null(name for name, _ in typed_cols.values())
    return store.replace(
        TYPED_PEOPLE, converted.withColumn("n_failed", n_failed).drop("n_given")
    )


def _count_non_null(col_names: Iterable[str]) -> Column:
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in col_names))
