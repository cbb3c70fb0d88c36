"""Feed health reports covering the API, the schedule, the producer and the topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    struct,
    unix_micros,
    when,
)

from rollcall.functions import envelopes
from rollcall.functions.clock import HOUR, SLOT, period_number, period_start
from rollcall.functions.text import sha256_hex
from rollcall.model import POSITION
from rollcall.operators.ordering import Ordered, running_max, running_sum
from rollcall.operators.persons import message_text
from rollcall.operators.responses import is_accepted, outcome, select_per_request
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint

_OUTCOMES = ("no_response", "bad_status", "bad_json", "accepted")


def api_health(responses: DataFrame) -> DataFrame:
    """Compute request counts by outcome, persons received, and exact p50 and p95 latency per UTC hour.

    Percentiles are computed from a histogram, so each hour needs one row per distinct latency regardless of volume.
    """
    classified = responses.withColumn("outcome", outcome())
    requests = select_per_request(
        classified,
        period_start("requested_at", HOUR).alias("hour_start"),
        "elapsed_ms",
        "outcome",
        when(col("outcome") == "accepted", envelopes.person_count(col("body")))
        .otherwise(0)
        .alias("n_persons"),
    )
    count_exprs = {
        "n_requests": count("*"),
        **{f"n_{name}": count_if(col("outcome") == name) for name in _OUTCOMES},
        "n_persons": F.sum("n_persons"),
    }
    histogram = requests.groupBy("hour_start", "elapsed_ms").agg(
        count("elapsed_ms").alias("n_timed"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    window = Window.partitionBy("hour_start")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("n_timed").over(window.orderBy("elapsed_ms")),
            "n_ranked": F.sum("n_timed").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.expr(
            f"min(elapsed_ms) FILTER (WHERE 100 * rank >= {percent} * n_ranked) AS p{percent}_ms"
        )

    totals = [F.sum(name).alias(name) for name in count_exprs]
    return ranked.groupBy("hour_start").agg(*totals, percentile(50), percentile(95))


def missed_runs(responses: DataFrame) -> DataFrame:
    """Find ranges of five-minute slots with no accepted response, and count the failed requests in each.

    Only slots with a request are processed: a gap is the range between two successful slots. A successful sentinel
    slot at each end of the log bounds any leading and trailing gaps.
    """
    requests = select_per_request(
        responses,
        period_number("requested_at", SLOT).alias("slot"),
        is_accepted().alias("good"),
    )
    slots = checkpoint(
        requests.groupBy("slot").agg(
            F.max("good").alias("good"), count("*").alias("n_requests")
        )
    )
    sentinels = slots.selectExpr(
        "explode(array(min(slot) - 1, max(slot) + 1)) AS slot",
        "true AS good",
        "0L AS n_requests",
    )
    cumulative = (
        Ordered.by(slots.unionByName(sentinels.dropna()), [], ["slot"])
        .with_earlier(n_before=running_sum("n_requests"))
        .with_columns(
            mark=F.expr(
                "CASE WHEN good THEN struct(slot + 1 AS end, n_before + n_requests AS n_until) END"
            )
        )
        .with_earlier(last_good=running_max("mark"))
    )
    return cumulative.rows.where("good AND slot > last_good.end").selectExpr(
        f"timestamp_micros(last_good.end * {SLOT}) AS gap_start",
        f"timestamp_micros(slot * {SLOT}) AS gap_end",
        "slot - last_good.end AS n_slots",
        "n_before - last_good.n_until AS n_failed",
    )


def reconcile_publishing(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Classify each accepted request as lost, published or repeated by counting its batch token on the topic."""
    accepted = responses.where(is_accepted())
    requests = checkpoint(
        select_per_request(
            accepted, envelopes.extract_batch_token(col("body")).alias("batch")
        )
    )
    # Messages without a token count as zero. Filtering them out instead would parse the messages twice.
    published = (
        messages.select(
            envelopes.extract_batch_token(message_text()).alias("batch"), "msg_time"
        )
        .groupBy("batch")
        .agg(count("batch").alias("n_found"), F.min("msg_time").alias("earliest"))
    )
    return skew_aware_join(
        requests, published, ["batch"], row_id=["request_id"]
    ).selectExpr(
        "request_id",
        "batch",
        "coalesce(n_found, 0) AS n_messages",
        "CASE WHEN n_messages > 0 THEN earliest END AS first_published",
        "CASE WHEN batch IS NULL THEN 'untraceable' WHEN n_messages = 0 THEN 'lost' "
        "WHEN n_messages = 1 THEN 'published' ELSE 'repeated' END AS outcome",
    )


def topic_audit(messages: DataFrame) -> DataFrame:
    """Report size, missing offsets, duplicates of any earlier message on the topic, and late messages per partition.

    A message is late if a lower offset in its partition has a later timestamp. Values are read once, for size and hash.
    """
    metadata = checkpoint(
        messages.select(
            *POSITION,
            unix_micros("msg_time").alias("time"),
            octet_length("msg_value").alias("n_bytes"),
            sha256_hex("msg_value").alias("digest"),
        )
    )
    ordered = Ordered.by(metadata.drop("digest"), ["msg_partition"], ["msg_offset"])
    partition_stats = (
        ordered.with_earlier(newest=running_max("time"))
        .rows.groupBy("msg_partition")
        .agg(
            count("*").alias("n_messages"),
            count("n_bytes").alias("n_values"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr("count_if(time < newest) AS n_late"),
            F.expr("greatest(max(newest - time), 0) AS max_late_us"),
        )
    )
    by_digest = metadata.where("digest IS NOT NULL").groupBy("digest")
    first_seen = by_digest.agg(F.min(struct("time", *POSITION)).alias("first"))
    return partition_stats.join(
        first_seen.groupBy("first.msg_partition").count(), "msg_partition", "left"
    ).selectExpr(
        "msg_partition",
        "n_messages",
        "coalesce(n_bytes, 0) AS n_bytes",
        "first_offset",
        "last_offset",
        "last_offset - first_offset - (n_messages - 1) AS n_missing",
        "n_values - coalesce(count, 0) AS n_repeats",
        "n_late",
        "max_late_us",
    )
