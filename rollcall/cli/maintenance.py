"""Commands to validate, repair, merge and compact the stores."""

from pyspark.sql import DataFrame

from rollcall.jobs import (
    backfill,
    compaction,
    erasure,
    evolution,
    linking,
    publishing,
    quality,
    recovery,
    repair,
    resume,
    upserts,
)
from rollcall.jobs.suppression import apply_suppression
from rollcall.model import TABLES
from rollcall.runtime import collect_control


def _count_rows_by(rows: DataFrame, column: str) -> dict[str, int]:
    return dict(collect_control(rows.groupBy(column).count()))


def _with_residual_files(report: dict, *sinks) -> dict:
    """Extend the report with any files in folder-backed `sinks` that may still contain erased records."""
    residual_files = [
        uri
        for sink in sinks
        if hasattr(sink, "store")
        for uri in sink.store.leftovers()
    ]
    return {**report, "still_held_in": residual_files} if residual_files else report


def attach_archive(files, archive):
    """Register existing JSON Lines files with the archive."""
    archive.attach(files)


def attach_tables(files, tables_folder):
    """Register Parquet exports (one subfolder per table) with the relational tables."""
    tables_folder.attach({table: f"{files}/{table}" for table in TABLES})


def attach_documents(files, collection_folder):
    """Register a Parquet export of documents with the collection."""
    collection_folder.attach(files)


def quarantine(topic, store):
    """Quarantine unparseable messages along with the failure reason."""
    return {"quarantined": quality.quarantine_messages(topic.read(), store)}


def validate(topic, store, suppressed=None):
    """Validate the topic's person records and split them into clean and quarantine tables."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return quality.validate_people(messages, store)


def refill_topic(collection, topic):
    """Republish stored documents as envelopes of 30 person records."""
    return {"published": publishing.refill_topic(collection.read(), topic)}


def replay_archive(archive, collection_folder):
    """Rebuild the collection from the raw archive."""
    return recovery.replay_archive(archive.read(), collection_folder)._asdict()


def restore_missing_documents(archive, collection):
    """Restore archived person records that were never loaded into the collection."""
    return {"documents": recovery.restore_missing_documents(archive.read(), collection)}


def merge_archive(topic, archive, suppressed=None):
    """Add missing topic messages to the archive, preserving lines that have expired from the topic."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {"added": recovery.merge_archive(messages, archive)}


def write_dated_people(topic, store, suppressed=None):
    """Write the topic's person records to a date-partitioned table."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {"persons": backfill.write_dated_people(messages, store)}


def backfill_day(topic, store, day, suppressed=None):
    """Backfill one day of the date-partitioned table, parsing postcodes as strings."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {"persons": backfill.backfill_day(messages, store, day)}


def set_offsets(offsets, store):
    """Set the positions from which resume-sinks goes on."""
    return {"positions": store.replace(resume.OFFSETS, offsets)}


def resume_sinks(topic, store, suppressed=None):
    """Resume message delivery to each sink from its committed offsets."""
    with apply_suppression(topic.read(), suppressed) as messages:
        report = resume.resume_sinks(messages, store)
        return (
            report.selectExpr(
                "sum(n_messages) AS delivered", "count_if(maybe_lost) AS maybe_lost"
            )
            .first()
            .asDict()
        )


def upsert_documents(topic, collection_folder, rejects, suppressed=None):
    """Upsert the topic's records into the collection, keyed by account."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return _count_rows_by(
            upserts.upsert_documents(messages, collection_folder, rejects), "action"
        )


def upsert_users(topic, tables, rejects, suppressed=None):
    """Upsert the topic's records into the users table, keyed by email."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return _count_rows_by(upserts.upsert_users(messages, tables, rejects), "action")


def suppress(erasures, collection, suppressed):
    """List the people who asked for erasure, for the loads that are given --suppressed. Run it before erase-people."""
    suppressed.add_requests(erasures, collection.read())


def erase_people(erasures, tables, collection_folder):
    """Delete records matching erasure requests from the tables and the collection."""
    removed_counts = _count_rows_by(
        erasure.erase_people(tables, collection_folder, erasures), "store"
    )
    return _with_residual_files(removed_counts, tables, collection_folder)


def erase_from_archive(erasures, archive, rejects=None):
    """Remove records matching erasure requests from the archived envelopes."""
    edited_lines = erasure.erase_from_archive(archive, erasures, rejects)
    totals = edited_lines.selectExpr(
        "count(*) AS lines", "sum(n_removed) AS removed"
    ).first()
    return _with_residual_files(totals.asDict(), archive)


def dedupe_documents(collection_folder):
    """Remove duplicate documents created by repeated loads."""
    return {"kept": repair.dedupe_documents(collection_folder).count()}


def repair_addresses(tables):
    """Repair street numbers and postcodes that were stored as floats."""
    return {"repaired": repair.repair_address_numbers(tables).count()}


def migrate_tables(tables, tables_folder):
    """Migrate drifted tables to clean, folder-backed tables that share one ID per person."""
    return {"persons": repair.migrate_tables(tables.read(), tables_folder)}


def link_accounts(tables, collection, archive, store):
    """Write a table mapping each relational user to its account UUID."""
    return {
        "users": linking.link_users_to_accounts(
            tables.read(), collection.read(), archive.read(), store
        )
    }


def evolve_schema(archive, topic, collection_folder, suppressed=None):
    """Reload the collection with a schema widened to fit the archive and topic data."""
    with apply_suppression(topic.read(), suppressed) as messages:
        return {
            "documents": evolution.evolve_collection(
                archive.read(), messages, collection_folder
            )
        }


def compact(store):
    """Compact small files in an archive or other folder store. Dated archives are compacted per date partition."""
    file_counts = [
        counts
        for table in store.snapshot().tables
        for counts in compaction.compact(store, table).values()
    ]
    return {
        "files_before": sum(counts.before for counts in file_counts),
        "files_after": sum(counts.after for counts in file_counts),
    }


def superseded(store):
    """List a folder store's data folders that are no longer in use and can be deleted."""
    return {"folders": store.superseded()}
