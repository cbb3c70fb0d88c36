"""Demographic counts of stored accounts. Each account uses its latest document, so reloads don't count it twice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from rollcall.functions.conversions import parse_date_prefix
from rollcall.functions.text import normalize_text
from rollcall.operators.persons import stored_accounts

_LOCATION_COLUMNS = ("country", "state", "city")


def people_by_place(documents: DataFrame) -> DataFrame:
    """Roll up account and document counts by city, state, country and overall. `level` distinguishes subtotals from nulls."""
    by_city = stored_accounts(documents, _LOCATION_COLUMNS).groupBy(*_LOCATION_COLUMNS)
    counts = by_city.agg(
        count("*").alias("n_accounts"), F.sum("n_documents").alias("n_documents")
    )
    # A rollup of empty input has no grand total, so add a zero-count row and filter it out at the other levels.
    zero_row = documents.sparkSession.sql("SELECT 0L AS n_accounts, 0L AS n_documents")
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END"
    )
    totals = (
        counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*_LOCATION_COLUMNS)
        .agg(
            level.alias("level"),
            F.sum("n_accounts").alias("n_accounts"),
            F.sum("n_documents").alias("n_documents"),
        )
    )
    return totals.select(
        "level", *_LOCATION_COLUMNS, "n_accounts", "n_documents"
    ).where("n_accounts > 0 OR level = 'all'")


def age_gender_profile(documents: DataFrame) -> DataFrame:
    """Count accounts by country, gender and ten-year age band, with each group's share of the country total."""
    groups = stored_accounts(documents, ["country", "gender", "dob_age"]).groupBy(
        "country",
        normalize_text("gender").alias("gender"),
        expr(
            "CASE WHEN dob_age BETWEEN 0 AND 120 THEN dob_age - dob_age % 10 END AS age_band"
        ),
    )
    counts = groups.agg(count("*").alias("n_accounts"))
    return counts.withColumn(
        "share",
        col("n_accounts") / F.sum("n_accounts").over(Window.partitionBy("country")),
    )


def registration_cohorts(documents: DataFrame) -> DataFrame:
    """Count accounts by country and registration month, with a running total per country."""
    month = trunc(parse_date_prefix("registered_date"), "month").alias("cohort_month")
    registrations = stored_accounts(documents, ["country", "registered_date"]).select(
        "country", month
    )
    cohorts = registrations.where("cohort_month IS NOT NULL").groupBy(
        "country", "cohort_month"
    )
    counts = cohorts.agg(count("*").alias("n_accounts"))
    cumulative_window = Window.partitionBy("country").orderBy("cohort_month")
    return counts.withColumn(
        "n_cumulative", F.sum("n_accounts").over(cumulative_window)
    )
