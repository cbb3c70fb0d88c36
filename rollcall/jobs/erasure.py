"""Process erasure requests. Emails are matched after trimming and lower-casing; blank emails never match.

Folder stores stop serving erased rows immediately, and delete the old files if the same run wrote them. Erasure is
complete once the owner has also removed everything listed by `Store.leftovers`. To prevent erased people from being
reloaded, see `suppression`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    when,
)

from rollcall.functions import envelopes, raw_json
from rollcall.functions.text import normalize_text, replace_newlines, sha256_hex
from rollcall.jobs.repair import ID_COLUMNS, realign
from rollcall.model import TABLES, person_type
from rollcall.operators.ordering import number_rows
from rollcall.operators.persons import flatten_documents, read_persons, topic_persons
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import (
    broadcast_if_small,
    checkpoint,
    small_python_batches,
    staged,
    union_all,
)
from rollcall.sinks.archive import Archive
from rollcall.sinks.documents import FolderCollection
from rollcall.sinks.store import Store
from rollcall.sinks.tables import RelationalTables

UNSEARCHED_LINES = "unsearched_lines"


def _filter_requested_emails(
    df: DataFrame, requests: DataFrame, row_id: list[str]
) -> DataFrame:
    """Return the rows whose normalized `email` matches an erasure request."""
    emails = requests.select(normalize_text("email").alias("email")).dropna().distinct()
    return skew_aware_join(
        df.withColumn("email", normalize_text("email")),
        emails,
        ["email"],
        "left_semi",
        row_id=row_id,
    )


def erase_documents(collection: FolderCollection, requests: DataFrame) -> DataFrame:
    """Delete documents with a requested email, and all other documents of the same accounts. Returns their ids."""
    identities = flatten_documents(collection.read(), ["email", "uuid"])
    email_matches = _filter_requested_emails(identities, requests, ["document_id"])
    accounts = email_matches.select("uuid").dropna().distinct()
    account_matches = skew_aware_join(
        identities, accounts, ["uuid"], "left_semi", row_id=["document_id"]
    )
    erased = checkpoint(
        account_matches.unionByName(email_matches.where("uuid IS NULL")).select(
            "document_id"
        )
    )
    if n_erased := erased.count():
        collection.delete(broadcast_if_small(erased, n_erased))
    return erased


def erase_rows(tables: RelationalTables, requests: DataFrame) -> DataFrame:
    """Delete users with a requested email from all four tables in one operation. Returns `table_name` and `id`.

    The tables have no foreign keys and their ids may be out of sync, so a user's related rows are matched by row
    number in id order. Only the id columns are sorted.
    """
    stored = tables.read()
    matched_users = _filter_requested_emails(
        stored["users"].select("id", "email"), requests, ["id"]
    ).selectExpr("id AS user_id")
    aligned = realign({table: df.select("id") for table, df in stored.items()})
    ids = aligned.join(matched_users, "user_id", "left_semi").selectExpr(
        *(f"{ID_COLUMNS[t]} AS {t}" for t in TABLES)
    )
    erased = checkpoint(ids)
    if n_erased := erased.count():
        tables.delete(
            {
                t: broadcast_if_small(
                    erased.selectExpr(f"{t} AS id").dropna(), n_erased
                )
                for t in TABLES
            }
        )
    return erased.unpivot([], list(TABLES), "table_name", "id").dropna()


def erase_people(
    tables: RelationalTables, collection: FolderCollection, requests: DataFrame
) -> DataFrame:
    """Apply erasure requests to the collection and the tables. Returns the `store` and `row_id` of each deleted row."""
    documents = erase_documents(collection, requests).selectExpr(
        "'documents' AS store", "document_id AS row_id"
    )
    rows = erase_rows(tables, requests).selectExpr(
        "table_name AS store", "string(id) AS row_id"
    )
    return documents.unionByName(rows)


def erase_from_archive(
    archive: Archive,
    requests: DataFrame,
    reports: Store | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Remove the requested people from each archived envelope, preserving the raw JSON of all other persons.

    Returns each `line_no` with its original `n_persons`, `n_removed` and the new `json_value`. Unparseable lines cannot
    be searched, so they are left unchanged and recorded in `reports`. Archive lines are numbered in storage order,
    unless a numbered export is passed as `lines`.
    """
    with archive.rewriting() as rewrite:
        redacted = _remove_requested_persons(
            number_rows(rewrite.rows, [], "line_no").rows if lines is None else lines,
            requests,
        )
        if reports:
            reason = envelopes.unreadable_reason(col("json_value")).alias("reason")
            digest = sha256_hex(replace_newlines("json_value")).alias("line_sha256")
            reports.replace(
                UNSEARCHED_LINES,
                redacted.where("n_persons IS NULL").select("line_no", digest, reason),
            )
        rewrite.replace(
            redacted.select(replace_newlines("json_value").alias("json_value"))
        )
    return redacted.fillna({"n_persons": 0})


def _remove_requested_persons(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove persons with a requested email from each line.

    Only emails are joined to the requests. Matches are staged so that a small result joins back without a shuffle.
    """
    json_col = col("json_value")
    with staged(read_persons(lines, json_col, ["email"], ["line_no"])) as emails:
        matches = _filter_requested_emails(emails, requests, ["line_no", "pos"])
        with staged(
            matches.groupBy("line_no").agg(collect_list("pos").alias("positions"))
        ) as match_positions:
            # Send JSON to the Python worker only for lines that need redacting.
            json_to_redact = when(
                col("positions").isNotNull(), replace_newlines(json_col)
            )
            redacted = lines.join(match_positions, "line_no", "left").select(
                "line_no",
                array_size(
                    envelopes.parse_results(json_col, person_type(leaves=()))
                ).alias("n_persons"),
                envelopes.size_or_zero("positions").alias("n_removed"),
                coalesce(
                    raw_json.without_persons(json_to_redact, col("positions")), json_col
                ).alias("json_value"),
            )
            with small_python_batches(redacted.sparkSession):
                return checkpoint(redacted)


def audit_erasures(
    requests: DataFrame,
    messages: DataFrame,
    lines: DataFrame,
    tables: Mapping[str, DataFrame],
    documents: DataFrame,
) -> DataFrame:
    """Count the records matching each erasure request's email in the topic, archive, `users` table and documents.

    `status` is `stored` if any store has a match, `on_topic` if the next full load would reload the person,
    `clear` if there are no matches, and `no_email` if the request has no email to match on.
    """
    sources = {
        "n_topic": topic_persons(messages, ["email"]),
        "n_archive": read_persons(lines, col("json_value"), ["email"]),
        "n_users": tables["users"],
        "n_documents": documents,
    }
    email = normalize_text("email").alias("email")
    combined = union_all(
        df.select(email, lit(1).alias(count_col)) for count_col, df in sources.items()
    )
    email_counts = (
        combined.where("email IS NOT NULL")
        .groupBy("email")
        .agg(*(count(count_col).alias(count_col) for count_col in sources))
    )
    unique_requests = requests.select("erasure_id", "received_at", email).distinct()
    # If the requests are small enough to broadcast, Spark pushes this join down and shuffles only matching records.
    requested_counts = email_counts.join(
        unique_requests.select("email").distinct(), "email", "left_semi"
    )
    return skew_aware_join(
        unique_requests, requested_counts, ["email"], row_id=["erasure_id"]
    ).selectExpr(
        "erasure_id",
        "received_at",
        *(f"coalesce({count_col}, 0) AS {count_col}" for count_col in sources),
        "CASE WHEN email IS NULL THEN 'no_email' WHEN n_archive + n_users + n_documents > 0 THEN 'stored' "
        "WHEN n_topic > 0 THEN 'on_topic' ELSE 'clear' END AS status",
    )
