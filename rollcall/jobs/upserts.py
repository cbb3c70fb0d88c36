"""Upsert topic records into the stores, so that a re-run updates people instead of duplicating them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, struct, when

from rollcall.functions.text import normalize_text, row_digest
from rollcall.model import (
    LOG_ORDER,
    POSITION,
    RELATIONAL_LEAVES,
    TABLE_LIMITS,
    TIME_ORDER,
)
from rollcall.operators.documents import document_id
from rollcall.operators.ordering import number_rows
from rollcall.operators.persons import (
    latest_per_key,
    message_text,
    nested_persons,
    topic_persons,
)
from rollcall.operators.relational import has_overlong_value
from rollcall.operators.skew import skew_aware_join
from rollcall.operators.widening import leaf_fields, widened_persons
from rollcall.runtime import broadcast_if_small, checkpoint, staged, union_all
from rollcall.sinks.documents import FolderCollection
from rollcall.sinks.store import Store
from rollcall.sinks.tables import RelationalTables

WITHOUT_ACCOUNT = "documents_without_account"
SKIPPED_USERS = "skipped_users"

_USER_COLUMNS = list(TABLE_LIMITS["users"])


def upsert_documents(
    messages: DataFrame, collection: FolderCollection, rejects: Store
) -> DataFrame:
    """Upsert documents, keeping one per account: its latest topic record, or otherwise its latest stored document.

    Existing accounts keep their document id. Documents and persons without a uuid are moved to `rejects` first. Returns
    each `uuid` with its `action`: inserted, updated, unchanged, or kept if it is not on the topic. Messages are parsed
    with the collection's own schema, so fields added by schema widening are also populated and compared.

    Versions are selected using only ids and digests. If few accounts change, no full documents are shuffled.
    """
    with staged(
        _incoming_documents(messages, collection)
    ) as incoming, collection.rewriting() as rewrite:
        documents = incoming.select("document.*")
        columns = rewrite.rows.columns
        missing_uuid = union_all([rewrite.rows, documents]).where("login.uuid IS NULL")
        rejects.add_missing(WITHOUT_ACCOUNT, missing_uuid, ["document_id"])
        actions = checkpoint(
            _plan_upsert_actions(
                rewrite.rows.select(struct("*").alias("document")), incoming
            )
        )

        needs_pruning = expr("action = 'updated' OR n_stored > 1")
        needs_write = expr("action IN ('inserted', 'updated')")
        n_to_prune, n_to_write = actions.agg(
            count_if(needs_pruning), count_if(needs_write)
        ).first()
        to_prune = actions.where(needs_pruning).selectExpr(
            "uuid", "if(action = 'updated', '', old_id) AS staying_id"
        )
        existing = rewrite.rows.select(
            "login.uuid", struct("*").alias("document")
        ).where("uuid IS NOT NULL")
        joined = skew_aware_join(
            existing,
            to_prune,
            ["uuid"],
            row_id=["document.document_id"],
            n_keys=n_to_prune,
        )
        retained = joined.where(
            "staying_id IS NULL OR staying_id = document.document_id"
        ).select("document.*")

        ids = actions.where(needs_write).selectExpr(
            "new_id", "coalesce(old_id, new_id) AS final_id"
        )
        to_write = incoming.join(
            broadcast_if_small(ids, n_to_write),
            col("document.document_id") == col("new_id"),
        )
        upserts = to_write.select(
            col("document").withField("document_id", col("final_id")).alias("document")
        )
        rewrite.replace(
            union_all([retained, upserts.select("document.*")]).select(*columns)
        )
    return actions.select("uuid", "action")


def _incoming_documents(messages: DataFrame, collection: FolderCollection) -> DataFrame:
    """Return each person on the topic as a `document` struct, with `turn` as its chronological sort key."""
    widening = collection.widening()
    metadata_cols = ["msg_time", *POSITION]
    persons = (
        widened_persons(messages, message_text(), widening, metadata_cols)
        if widening
        else nested_persons(messages)
    )
    document = struct(document_id().alias("document_id"), "person.*")
    return persons.select(document.alias("document"), struct(*TIME_ORDER).alias("turn"))


def _plan_upsert_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each `uuid` with its `action`, `n_stored` count, and its latest stored and incoming document ids."""
    paths = [
        path for path, _ in leaf_fields(stored.schema) if path != "document.document_id"
    ]
    digest = row_digest(
        [col(path).alias(str(index)) for index, path in enumerate(paths)]
    )
    version = struct(
        col("document.document_id").alias("id"), digest.alias("digest")
    ).alias("version")
    uuid = "document.login.uuid"
    combined = union_all(
        [stored.select(uuid, version), incoming.select(uuid, version, "turn")]
    ).dropna(subset="uuid")
    is_stored = col("turn").isNull()
    accounts = combined.groupBy("uuid").agg(
        F.max(when(is_stored, col("version"))).alias("old"),
        max_by("version", "turn").alias("new"),
        count_if(is_stored).alias("n_stored"),
    )
    action = (
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' "
        "WHEN old.digest = new.digest THEN 'unchanged' ELSE 'updated' END"
    )
    return accounts.selectExpr(
        "uuid",
        f"{action} AS action",
        "n_stored",
        "old.id AS old_id",
        "new.id AS new_id",
    )


def upsert_users(
    messages: DataFrame, tables: RelationalTables, rejects: Store
) -> DataFrame:
    """Upsert the latest record for each email into `users` in one commit. Returns each written `id` and its `action`.

    Existing rows with that email are updated and keep their ids (matched); new emails get the next ids, in log order
    (inserted). Persons with no email or with a value that exceeds its column length are recorded in `rejects`.
    """
    incoming = _latest_person_per_email(messages, rejects)
    stored = tables.read()["users"].select(
        "id", normalize_text("email").alias("email_key")
    )
    matched = skew_aware_join(stored, incoming, ["email_key"], "inner", row_id=["id"])
    unmatched = incoming.join(
        stored.select("email_key").distinct(), "email_key", "left_anti"
    )
    max_id = stored.selectExpr("coalesce(max(id), 0)").first()[0]
    actions = {
        "matched": matched,
        "inserted": number_rows(unmatched, LOG_ORDER, "id", start=max_id + 1).rows,
    }
    changes = checkpoint(
        union_all(
            df.select("id", *_USER_COLUMNS, lit(action).alias("action"))
            for action, df in actions.items()
        )
    )
    tables.upsert("users", changes.drop("action"))
    return changes.select("id", "action")


def _latest_person_per_email(messages: DataFrame, rejects: Store) -> DataFrame:
    keyed = topic_persons(messages, RELATIONAL_LEAVES).withColumn(
        "email_key", normalize_text("email")
    )
    reason = when(col("email_key").isNull(), "no_email").when(
        has_overlong_value(), "overlong_value"
    )
    with staged(
        keyed.select(*TIME_ORDER, "email_key", *_USER_COLUMNS, reason.alias("reason"))
    ) as persons:
        rejects.add_missing(
            SKIPPED_USERS,
            persons.where("reason IS NOT NULL").select(*LOG_ORDER, "reason"),
            LOG_ORDER,
        )
        latest = latest_per_key(
            persons.where("reason IS NULL").drop("reason"), ["email_key"], TIME_ORDER
        )
        return checkpoint(latest.select("email_key", *LOG_ORDER, *_USER_COLUMNS))
