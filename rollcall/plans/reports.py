"""Plans for reports on the API feed, the stores and the person records."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import (
    feed,
    history,
    identity,
    population,
    profiling,
    sketches,
    stores,
)
from rollcall.jobs import derived
from rollcall.plans.scratch import new_store
from rollcall.sources.export import Export


def api_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report API request outcomes, record yield and latency by hour."""
    return feed.api_health(Export(spark, folder).responses())


def missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the five-minute schedule during which no data was ingested."""
    return feed.missed_runs(Export(spark, folder).responses())


def reconcile_publishing(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each accepted response was published to the topic, and how many times."""
    export = Export(spark, folder)
    return feed.reconcile_publishing(export.responses(), export.messages())


def topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, offset gaps, duplicates and late messages for each topic partition."""
    return feed.topic_audit(Export(spark, folder).read("topic_records"))


def reconcile_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Find people who are missing or duplicated in the archive, the users table or the collection."""
    export = Export(spark, folder)
    return stores.reconcile_stores(
        export.archive_lines(), export.tables(), export.documents()
    )


def id_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each stored table's serial ids."""
    return stores.id_sequence_gaps(Export(spark, folder).tables())


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every JSON path and type in the topic with the declared schema."""
    return profiling.schema_drift(Export(spark, folder).messages())


def leaf_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each declared leaf field in the topic: nulls, lost values, distinct values and lengths."""
    return profiling.leaf_profile(Export(spark, folder).messages())


def person_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change feed of the fields that differ between an account's successive records."""
    return history.person_changes(Export(spark, folder).messages())


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of each account's address versions with validity periods (SCD Type 2)."""
    store = new_store(spark)
    derived.write_address_history(Export(spark, folder).messages(), store)
    return store.read(derived.ADDRESS_HISTORY)


def username_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find usernames shared by multiple accounts in the collection or the topic."""
    export = Export(spark, folder)
    return identity.username_conflicts(export.documents(), export.messages())


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts in the collection and the topic into connected components by shared contact details."""
    export = Export(spark, folder)
    return identity.identity_clusters(export.documents(), export.messages())


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write one master record per distinct person, plus the account-to-master mapping. Return the master table."""
    store = new_store(spark)
    derived.write_golden_records(Export(spark, folder).documents(), store)
    return store.read(derived.MASTER_PEOPLE)


def similar_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs that are likely duplicate registrations of the same person."""
    return identity.similar_accounts(Export(spark, folder).documents())


def people_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored people by city, state and country, with subtotals."""
    return population.people_by_place(Export(spark, folder).documents())


def age_gender_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored people by country, gender and age band."""
    return population.age_gender_profile(Export(spark, folder).documents())


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored accounts by country and registration month, with running totals."""
    return population.registration_cohorts(Export(spark, folder).documents())


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Save a sketch of each day's accounts and return the estimated daily and cumulative distinct counts."""
    store = new_store(spark)
    derived.update_account_sketches(Export(spark, folder).messages(), store)
    return sketches.estimate_accounts_by_day(store.read(derived.ACCOUNT_SKETCHES))


def approx_signup_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of age at registration for each country."""
    return sketches.signup_age_quantiles(Export(spark, folder).documents())


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find identifiers that occur frequently in the topic (heavy hitters)."""
    return sketches.frequent_values(Export(spark, folder).messages())
