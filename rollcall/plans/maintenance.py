"""Plans for data quality, recovery, repair, erasure and upsert jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit

from rollcall.functions.text import sha256_hex
from rollcall.jobs import (
    backfill,
    derived,
    erasure,
    evolution,
    linking,
    quality,
    recovery,
    repair,
    resume,
    upserts,
)
from rollcall.model import LEAVES, LOG_ORDER, POSITION
from rollcall.operators.lines import message_lines
from rollcall.operators.persons import flatten_documents
from rollcall.operators.relational import join_people
from rollcall.plans.scratch import new_archive, new_collection, new_store, new_tables
from rollcall.runtime import union_all
from rollcall.sources.export import Export


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparseable messages and return the position, size and reason for each."""
    store = new_store(spark)
    quality.quarantine_messages(Export(spark, folder).messages(), store)
    quarantined = store.read(quality.QUARANTINED_MESSAGES)
    return quarantined.selectExpr(
        *POSITION, "msg_time", "bigint(octet_length(msg_value)) AS n_bytes", "reason"
    )


def salvage_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recover intact person records from truncated or malformed messages that normal parsing drops entirely."""
    return quality.salvage_persons(Export(spark, folder).messages())


def validate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Split person records into clean and quarantine tables. Return one row per quarantined record and failed rule."""
    store = new_store(spark)
    quality.validate_people(Export(spark, folder).messages(), store)
    return store.read(quality.QUARANTINED_PEOPLE).select(
        *LOG_ORDER, explode("rules").alias("rule"), "uuid"
    )


def replay_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the collection from the JSON Lines archive and return its flattened documents."""
    collection = new_collection(spark)
    recovery.replay_archive(
        new_archive(spark, Export(spark, folder)).read(), collection
    )
    return flatten_documents(collection.read()).drop("document_id")


def restore_missing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Insert archived person records that are missing from the collection. Return all documents, flattened."""
    export = Export(spark, folder)
    collection = new_collection(spark, export)
    recovery.restore_missing_documents(export.archive_lines(), collection)
    return flatten_documents(collection.read()).drop("document_id")


def merge_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic into the archive. Return each distinct line's count in both sources and in the merged archive."""
    export = Export(spark, folder)
    archive = new_archive(spark, export)
    messages = export.read("topic_records")
    sources = {"n_archive": archive.read(), "n_topic": message_lines(messages)}
    recovery.merge_archive(messages, archive)
    sources["n_merged"] = archive.read()
    line_hash = sha256_hex("json_value").alias("line_sha256")
    combined = union_all(
        lines.select(line_hash, lit(1).alias(count_col))
        for count_col, lines in sources.items()
    )
    line_counts = combined.groupBy("line_sha256").agg(
        *(count(count_col).alias(count_col) for count_col in sources)
    )
    found_in = "CASE WHEN n_topic = 0 THEN 'archive_only' WHEN n_archive = 0 THEN 'topic_only' ELSE 'both' END"
    return line_counts.withColumn("found_in", expr(found_in))


def backfill_day(
    spark: SparkSession, folder: str, day: date = date(2025, 4, 18)
) -> DataFrame:
    """Write the date-partitioned people table, then backfill `day` with string postcodes. Return the full table."""
    store = new_store(spark)
    messages = Export(spark, folder).messages()
    backfill.write_dated_people(messages, store)
    backfill.backfill_day(messages, store, day)
    return store.read(backfill.DATED_PEOPLE).select(
        *LOG_ORDER, "event_date", "uuid", "country", "postcode"
    )


def resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Resume each sink from its committed offsets. Return the backlog and possible data loss per sink and partition."""
    export = Export(spark, folder)
    store = new_store(spark)
    store.replace(resume.OFFSETS, export.read("sink_offsets"))
    return resume.resume_sinks(export.messages(), store)


def recover_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document postcodes lost to the integer schema, recovered from the archive where possible."""
    export = Export(spark, folder)
    return recovery.recover_postcodes(export.documents(), export.archive_lines())


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the archive and topic with a widened schema. Return the new collection's fields and their completeness."""
    export = Export(spark, folder)
    collection = new_collection(spark)
    evolution.evolve_collection(export.archive_lines(), export.messages(), collection)
    return evolution.describe_fields(collection.read())


def erase_people(spark: SparkSession, folder: str) -> DataFrame:
    """Apply erasure requests to the collection and tables, and return the deleted rows."""
    export = Export(spark, folder)
    requests = export.read("erasure_requests")
    return erasure.erase_people(
        new_tables(spark, export), new_collection(spark, export), requests
    )


def erase_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Apply erasure requests to the archived envelopes, and return all lines after erasure."""
    export = Export(spark, folder)
    requests = export.read("erasure_requests")
    return erasure.erase_from_archive(
        new_archive(spark, export), requests, new_store(spark), export.archive_lines()
    )


def erasure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each erasure request's email still appears, across the topic and all stores."""
    export = Export(spark, folder)
    stores = export.archive_lines(), export.tables(), export.documents()
    return erasure.audit_erasures(
        export.read("erasure_requests"), export.messages(), *stores
    )


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert topic records into the stored collection by account. Return the documents with their merge actions."""
    export = Export(spark, folder)
    collection = new_collection(spark, export)
    actions = upserts.upsert_documents(export.messages(), collection, new_store(spark))
    return (
        flatten_documents(collection.read())
        .join(actions, "uuid")
        .select(*LEAVES, "action")
    )


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert topic records into the stored users table by email. Return each row with its merge action."""
    export = Export(spark, folder)
    tables = new_tables(spark, export, ["users"])
    actions = upserts.upsert_users(export.messages(), tables, new_store(spark))
    return tables.read()["users"].join(actions, "id", "left").fillna({"action": "kept"})


def dedupe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate documents left by repeated loads. Return the remaining documents with their copy counts."""
    collection = new_collection(spark, Export(spark, folder))
    copy_counts = repair.dedupe_documents(collection)
    return flatten_documents(collection.read()).join(copy_counts, "document_id")


def realign_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct person records from the four stored tables, with each table's id and whether all four ids match."""
    ids_match = "(user_id = address_id AND user_id = login_id AND user_id = contact_id) <=> true"
    return repair.realign(Export(spark, folder).tables()).withColumn(
        "ids_agree", expr(ids_match)
    )


def link_users_to_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the table that maps stored users to accounts, using the documents and the archive."""
    export = Export(spark, folder)
    store = new_store(spark)
    linking.link_users_to_accounts(
        export.tables(), export.documents(), export.archive_lines(), store
    )
    return store.read(linking.ACCOUNT_LINKS)


def repair_address_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Repair street numbers and postcodes that were stored as floats. Return the table with per-row repair counts."""
    tables = new_tables(spark, Export(spark, folder), ["addresses"])
    changes = repair.repair_address_numbers(tables)
    return (
        tables.read()["addresses"].join(changes, "id", "left").fillna({"n_repaired": 0})
    )


def migrate_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the stored tables to clean tables. Return the new tables joined on id, with each person's copy count."""
    tables = new_tables(spark)
    repair.migrate_tables(Export(spark, folder).tables(), tables)
    copy_counts = (
        tables.store.read(repair.ID_MAP).groupBy("id").agg(count("*").alias("n_copies"))
    )
    return join_people(tables.read()).join(copy_counts, "id")


def normalize_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate addresses into shared records and return the record that each stored row maps to."""
    return derived.normalize_addresses(
        Export(spark, folder).read("stored_addresses"), new_store(spark)
    )


def typed_people(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table with the documents' dates, coordinates and offsets as typed columns."""
    store = new_store(spark)
    derived.write_typed_people(Export(spark, folder).documents(), store)
    return store.read(derived.TYPED_PEOPLE)
