"""Commands for reports, derived tables and models. Results are printed, or written as Parquet to `--output`."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from rollcall.analytics import (
    feed,
    history,
    identity,
    population,
    profiling,
    sketches,
    stores,
)
from rollcall.jobs import derived, erasure, quality, recovery, repair
from rollcall.learning import country, person_match, regions
from rollcall.learning.unusual_batches import EnvelopeModel
from rollcall.operators.persons import topic_persons
from rollcall.operators.responses import sent_names
from rollcall.plans.catalog import PLANS
from rollcall.streaming.accounts import CurrentPeople
from rollcall.streaming.delays import PublishDelays
from rollcall.streaming.windows import LoadCounts, RejectRates

REPORTS = {
    "sent_names": sent_names,
    "api_health": feed.api_health,
    "missed_runs": feed.missed_runs,
    "reconcile_publishing": feed.reconcile_publishing,
    "topic_audit": feed.topic_audit,
    "varchar_length_check": quality.overlong_values,
    "salvage_messages": quality.salvage_persons,
    "schema_drift": profiling.schema_drift,
    "leaf_profile": profiling.leaf_profile,
    "person_changes": history.person_changes,
    "reconcile_stores": stores.reconcile_stores,
    "id_sequence_gaps": stores.id_sequence_gaps,
    "realign_tables": repair.realign,
    "recover_postcodes": recovery.recover_postcodes,
    "username_conflicts": identity.username_conflicts,
    "identity_clusters": identity.identity_clusters,
    "similar_accounts": identity.similar_accounts,
    "people_by_place": population.people_by_place,
    "age_gender_profile": population.age_gender_profile,
    "registration_cohorts": population.registration_cohorts,
    "location_clusters": regions.assign_regions,
    "approx_signup_age_quantiles": sketches.signup_age_quantiles,
    "approx_frequent_values": sketches.frequent_values,
}
# These tables are stored in parts, which their classes merge on read.
LIVE_TABLES = {
    table.name: table
    for table in (CurrentPeople, LoadCounts, RejectRates, PublishDelays)
}


def _get_choice(choices: Mapping[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise ValueError(f"{name} is not one of: {', '.join(choices)}")
    return choices[name]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def catalog():
    """List the available reports and plans."""
    for kind, functions in (("report", REPORTS), ("plan", PLANS)):
        for name, function in functions.items():
            print(f"{kind} {name}: {inspect.getdoc(function).splitlines()[0]}")


def report(
    name,
    responses=None,
    topic=None,
    archive=None,
    tables=None,
    collection=None,
    output=None,
):
    """Run a report against the stores it requires."""
    report_fn = _get_choice(REPORTS, name)
    sources = {
        "responses": responses,
        "messages": topic,
        "lines": archive,
        "tables": tables,
        "documents": collection,
    }
    required = [
        source
        for source in inspect.signature(report_fn).parameters
        if source in sources
    ]
    if missing := [source for source in required if sources[source] is None]:
        raise ValueError(f"{name} needs the address of the {' and the '.join(missing)}")
    _write_or_show(
        report_fn(**{source: sources[source].read() for source in required}), output
    )


def plan(spark, name, export, output=None):
    """Dry-run a job or run a report on a folder of exported tables without modifying it."""
    _write_or_show(_get_choice(PLANS, name)(spark, export), output)


def audit_erasures(erasures, topic, archive, tables, collection, output=None):
    """Report which stores still contain the email address of each erasure request."""
    _write_or_show(
        erasure.audit_erasures(
            erasures, topic.read(), archive.read(), tables.read(), collection.read()
        ),
        output,
    )


def read_table(store, table, output=None):
    """Read a table from any folder store, including tables maintained by a stream."""
    _write_or_show(
        LIVE_TABLES[table](store).read() if table in LIVE_TABLES else store.read(table),
        output,
    )


def write_typed_people(collection, store):
    """Write the documents' dates, coordinates and time zone offsets as typed columns."""
    return {"documents": derived.write_typed_people(collection.read(), store)}


def write_address_history(topic, store):
    """Write each account's address history as versions with validity periods (SCD Type 2)."""
    return {"versions": derived.write_address_history(topic.read(), store)}


def write_golden_records(collection, store):
    """Write one master record per person, and the account-to-person mapping."""
    return derived.write_golden_records(collection.read(), store)


def normalize_addresses(tables, store, output=None):
    """Write one shared record per distinct address, and map every stored address to its record."""
    _write_or_show(
        derived.normalize_addresses(tables.read()["addresses"], store), output
    )


def sketch_accounts(topic, store):
    """Update the daily account sketches from the topic."""
    return {"days": derived.update_account_sketches(topic.read(), store)}


def estimate_accounts(store, day, last_day=None):
    """Estimate the distinct account count for a day or date range from the daily sketches."""
    return {
        "accounts": sketches.estimate_accounts_between(
            store.read(derived.ACCOUNT_SKETCHES), day, last_day or day
        )
    }


def train_matching(pairs, collection, store, output=None):
    """Train and save a model that predicts whether two documents describe the same person, and score all pairs."""
    _write_or_show(
        person_match.train_person_matcher(pairs, collection.read(), store), output
    )
    return store.snapshot().notes["match_quality"]


def score_pairs(pairs, collection, store, output=None):
    """Score pairs of documents with the saved matching model."""
    scored = person_match.MatchModel.load(store).score(
        person_match.with_features(pairs, collection.read())
    )
    _write_or_show(scored.select(*pairs.columns, "score", "predicted"), output)


def train_countries(collection, store, output=None):
    """Train a country classifier on names and phone formats, save it, and predict the country of every account."""
    _write_or_show(country.train_country_classifier(collection.read(), store), output)
    return store.snapshot().notes["country_quality"]


def guess_countries(topic, store, output=None):
    """Predict missing countries for the topic's person records using the saved model."""
    persons = topic_persons(
        topic.read(), ["uuid", "country", *country.INPUT_COLUMNS]
    ).where("country IS NULL")
    _write_or_show(
        country.CountryModel.load(store)
        .predict(country.with_features(persons))
        .drop("features"),
        output,
    )


def train_envelopes(archive, store):
    """Train an anomaly detection model on the archived envelopes and save it."""
    model = EnvelopeModel.fit(archive.read())
    model.save(store)
    return model.quantiles


def flag_messages(topic, store, output=None):
    """List the topic messages that the saved model flags as anomalous."""
    _write_or_show(
        EnvelopeModel.load(store).score(topic.read()).where("unusual"), output
    )
