"""Recover data lost by the topic and the stores from the raw archive, and keep the archive complete."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollcall.functions.text import sha256_hex
from rollcall.operators.documents import (
    with_line_ids,
    leaves_digest,
    line_document_id,
    undated_document_id,
)
from rollcall.operators.lines import distinct_lines, message_lines
from rollcall.operators.persons import (
    explode_persons,
    flatten_documents,
    parse_persons,
    read_persons,
)
from rollcall.operators.skew import skew_aware_join, repeat_rows
from rollcall.runtime import staged
from rollcall.sinks.archive import Archive
from rollcall.sinks.documents import Collection, FolderCollection

log = logging.getLogger(__name__)


class ReplayResult(NamedTuple):
    """Counts from a replay: documents written, and unparseable archive lines (including duplicates)."""

    n_documents: int
    n_unreadable_lines: int


def replay_archive(lines: DataFrame, collection: FolderCollection) -> ReplayResult:
    """Overwrite the collection with the archived persons. Identical lines are publish retries and are deduplicated."""
    parsed = with_line_ids(lines).select("*", parse_persons(col("json_value")))
    observation = Observation()
    observed = parsed.observe(
        observation,
        expr("coalesce(sum(if(persons IS NULL, n_copies, 0)), 0) AS n_unreadable"),
    )
    n_documents = collection.replace(
        explode_persons(observed, "line_id").select(line_document_id(), "person.*")
    )
    result = ReplayResult(n_documents, observation.get.get("n_unreadable", 0))
    log.info("replayed %d documents; %d lines were unreadable", *result)
    return result


def restore_missing_documents(lines: DataFrame, collection: Collection) -> int:
    """Append the distinct archived persons that match no document on all 23 leaf fields, and return the count.

    This backfills missed loads without the full rebuild of a replay. Only digests are shuffled on the collection
    side.
    """
    persons = explode_persons(lines.select(parse_persons(col("json_value")))).select(
        "person.*"
    )
    archived = persons.select("*", leaves_digest()).dropDuplicates(["digest"])
    missing = archived.join(
        collection.read().select(leaves_digest()).distinct(), "digest", "left_anti"
    )
    document_id = undated_document_id(F.hex("digest")).alias("document_id")
    return collection.append(missing.select(document_id, *persons.columns))


def merge_archive(messages: DataFrame, archive: Archive) -> int:
    """Append the missing copies of lines that occur more often on the topic than in the archive, and return the count.

    Unlike an overwrite, this keeps lines whose messages have expired. Only digests are shuffled on the archive side.
    """
    archived_counts = (
        archive.read().groupBy(sha256_hex("json_value").alias("line_sha256")).count()
    )
    missing_counts = (
        distinct_lines(message_lines(messages))
        .join(archived_counts, "line_sha256", "left")
        .selectExpr("json_value", "n_copies - coalesce(count, 0) AS n_missing")
    )
    with staged(missing_counts.where("n_missing > 0")) as missing:
        return archive.append(repeat_rows(missing, "n_missing"))


def recover_postcodes(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the archived postcode string, by account and address, for each document with a null postcode.

    The declared schema parses postcodes as integers, so quoted values are lost. `postcode` is populated only if the
    archive has exactly one distinct match; `n_candidates` is the number of distinct matches.
    """
    join_keys = ["uuid", "street_number", "street_name", "city"]
    archived = read_persons(
        lines, col("json_value"), [*join_keys, "postcode"], as_text=["postcode"]
    )
    postcodes = (
        archived.where("uuid IS NOT NULL AND postcode IS NOT NULL")
        .drop("pos")
        .distinct()
    )
    candidates = postcodes.groupBy(*join_keys).agg(
        count("*").alias("n_candidates"), F.min("postcode").alias("candidate")
    )
    missing_postcode = flatten_documents(documents, [*join_keys, "postcode"]).where(
        "postcode IS NULL"
    )
    return skew_aware_join(
        missing_postcode, candidates, join_keys, row_id=["document_id"]
    ).selectExpr(
        "document_id",
        "uuid",
        "coalesce(n_candidates, 0) AS n_candidates",
        "CASE WHEN n_candidates = 1 THEN candidate END AS postcode",
    )
