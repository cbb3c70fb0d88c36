"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every person record."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from rollcall.functions.clock import utc_day
from rollcall.functions.conversions import parse_date_prefix
from rollcall.operators.persons import stored_accounts, topic_persons
from rollcall.runtime import checkpoint, collect_control

IDENTIFIERS = ("uuid", "username", "email", "phone", "cell")
AGE_PERCENTILES = (5, 25, 50, 75, 95)

# 2^15 registers take at most 32 kB and have a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Midpoint between a frequency that must be reported (0.5%) and one that must not (0.25%).
_HEAVY_HITTER_SHARE = 0.00375
# These sizes keep the count error below 0.1% of all person records.
_TRACKED_ITEMS = 6000
_TOP_ITEMS = 2000
_SKETCH_MERGE_GROUPS = 256


def daily_account_sketches(messages: DataFrame) -> DataFrame:
    """Compute the exact `n_persons` and a HyperLogLog `sketch` of uuids per UTC day."""
    # Hash the uuids first: the sketch ignores empty strings, which must count like any other uuid.
    uuid_hash = when(col("uuid").isNotNull(), xxhash64("uuid"))
    by_day = topic_persons(messages, ["uuid"]).groupBy(
        utc_day("msg_time").alias("event_date")
    )
    return by_day.agg(
        count("*").alias("n_persons"),
        hll_sketch_agg(uuid_hash, _HLL_LOG_REGISTERS).alias("sketch"),
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple reads of the topic into one row per day, keeping the maximum `n_persons`."""
    by_day = sketches.groupBy("event_date")
    return by_day.agg(
        F.max("n_persons").alias("n_persons"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_accounts_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct account counts from the daily sketches."""
    # This unpartitioned window processes only one row per calendar day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("event_date"))
    return sketches.select(
        "event_date",
        "n_persons",
        hll_sketch_estimate("sketch").alias("accounts_day"),
        hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )


def estimate_accounts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct account count for an inclusive date range from the daily sketches."""
    in_range = sketches.where(col("event_date").between(start_date, end_date))
    return in_range.select(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]


def signup_age_quantiles(documents: DataFrame) -> DataFrame:
    """Compute approximate quantiles of age at registration, in days, per country."""
    age = datediff(
        parse_date_prefix("registered_date"), parse_date_prefix("dob_date")
    ).alias("age")
    accounts = stored_accounts(documents, ["country", "dob_date", "registered_date"])
    ages = accounts.select("country", age).where("age >= 0")
    quantiles = percentile_approx(
        "age", [percent / 100 for percent in AGE_PERCENTILES], _PERCENTILE_ACCURACY
    )
    country_stats = ages.groupBy("country").agg(
        count("*").alias("n_accounts"), quantiles.alias("age_days")
    )
    exploded = inline(
        arrays_zip(lit(list(AGE_PERCENTILES)).alias("percent"), "age_days")
    )
    return country_stats.select("country", "n_accounts", exploded).select(
        "country", "percent", "n_accounts", "age_days"
    )


def frequent_values(messages: DataFrame) -> DataFrame:
    """Find heavy hitters among identifiers that should be rare, such as demo accounts and placeholders.

    Each task sketches its own partition. The sketches are merged in a fixed number of groups, so that no task has to
    read them all, and the counts are then summed across groups.
    """
    merge_group = pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS))
    top_k_exprs = [
        expr(f"approx_top_k({leaf}, {_TOP_ITEMS}, {_TRACKED_ITEMS}) AS {leaf}")
        for leaf in IDENTIFIERS
    ]
    persons = topic_persons(messages, IDENTIFIERS).withColumn("merger", merge_group)
    groups = checkpoint(
        persons.groupBy("merger").agg(count("*").alias("n_persons"), *top_k_exprs)
    )
    n_total = sum(
        group.n_persons for group in collect_control(groups.select("n_persons"))
    )
    counts = groups.unpivot([], list(IDENTIFIERS), "leaf", "top").selectExpr(
        "leaf", "inline(top) AS (leaf_value, n)"
    )
    totals = (
        counts.where("leaf_value IS NOT NULL")
        .groupBy("leaf", "leaf_value")
        .agg(F.sum("n").alias("n_estimate"))
    )
    return totals.where(col("n_estimate") >= _HEAVY_HITTER_SHARE * n_total).selectExpr(
        "*", f"{n_total}L AS n_total"
    )
