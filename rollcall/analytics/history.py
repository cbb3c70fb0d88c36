"""Account change history derived from the topic. Records are ordered by message time to handle late arrivals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from rollcall.model import ADDRESS_LEAVES, LEAVES, LOG_ORDER, TIME_ORDER
from rollcall.operators.ordering import Ordered, previous_value, running_sum
from rollcall.operators.persons import topic_persons
from rollcall.operators.skew import has_hot_key
from rollcall.runtime import checkpoint, union_all


def _person_observations(
    messages: DataFrame,
    leaves: Sequence[str],
    transform: Callable[[Ordered], Ordered] = lambda ordered: ordered,
) -> DataFrame:
    """Return each account's records with `leaves` in the struct `now` and their previous values in `before`.

    `transform` can add further columns. Non-skewed accounts use a plain window (one shuffle); only hot keys are sliced.
    """
    persons = topic_persons(messages, ["uuid", *leaves]).where("uuid IS NOT NULL")
    parsed = checkpoint(
        persons.select("uuid", *TIME_ORDER, struct(*leaves).alias("now"))
    )
    is_hot = has_hot_key(parsed, ["uuid"])
    regular = Ordered.unsliced(parsed.where(~is_hot), ["uuid"], TIME_ORDER)
    hot = Ordered.by(parsed.where(is_hot), ["uuid"], TIME_ORDER)
    return union_all(
        transform(ordered.with_earlier(before=previous_value("now"))).rows
        for ordered in (regular, hot)
    )


def person_changes(messages: DataFrame) -> DataFrame:
    """Return one row per leaf field changed since the account's previous record, with old and new values as strings."""
    leaves = [leaf for leaf in LEAVES if leaf != "uuid"]
    changed = _person_observations(messages, leaves).where("now != before")
    pairs_sql = ", ".join(
        f"struct('{leaf}', string(before.{leaf}), string(now.{leaf}))"
        for leaf in leaves
    )
    unpivoted = changed.selectExpr(
        "uuid",
        *TIME_ORDER,
        f"inline(array({pairs_sql})) AS (leaf, old_value, new_value)",
    )
    return unpivoted.where("NOT old_value <=> new_value").selectExpr(
        *LOG_ORDER, "leaf", "uuid", "msg_time AS changed_at", "old_value", "new_value"
    )


def address_history(messages: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 address history. A version is valid from its first record until the next version."""

    def count_address_changes(ordered: Ordered) -> Ordered:
        return ordered.with_columns(moved=expr("int(NOT now <=> before)")).with_earlier(
            n_moves=running_sum("moved")
        )

    versioned = _person_observations(messages, ADDRESS_LEAVES, count_address_changes)
    # An address change also emits a row that closes the previous version, which avoids a third ordered pass.
    current = "struct(n_moves + moved AS version, now AS address, msg_time AS seen_at, timestamp(null) AS ended_at)"
    closed = "struct(n_moves AS version, before AS address, timestamp(null) AS seen_at, msg_time AS ended_at)"
    events = versioned.selectExpr(
        "uuid",
        f"inline(if(now != before, array({current}, {closed}), array({current})))",
    )
    by_version = events.select("*", "address.*").groupBy(
        "uuid", "version", *ADDRESS_LEAVES
    )
    return by_version.agg(
        F.min("seen_at").alias("valid_from"),
        F.max("ended_at").alias("valid_to"),
        count("seen_at").alias("n_seen"),
    )
