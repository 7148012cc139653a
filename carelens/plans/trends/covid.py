"""COVID bed usage trends per hospital and per state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    first,
    try_divide,
    when,
)

from carelens.functions.dates import LOOKBACK_DAYS, DAYS_PER_WEEK
from carelens.functions.measures import (
    round_for_comparison,
    exceeds,
    nan_to_null,
    total,
)
from carelens.plans.report.datasets import rank_by_covid_share, filter_reported_capacity
from carelens.plans.weeks import (
    hospital_weeks,
    aggregate_over_days,
    explode_end_dates,
    join_hospital_skew_aware,
    previous_week_value,
    join_hospital,
)
from carelens.schemas import ADULT_BEDS, COVID_BEDS, COVID_ICU, HOSPITAL, WEEKLY_INFO
from carelens.sources.datasets import scan

MAX_LAG_WEEKS = 4


def compute_weekly_covid_trends(weekly: DataFrame) -> DataFrame:
    """Return COVID beds per hospital week, with the prior week's value, growth and 30-day mean."""
    return hospital_weeks(weekly, COVID_BEDS).select(
        "hospital_pk",
        "report_week",
        col(COVID_BEDS).alias("covid_beds"),
        previous_week_value(COVID_BEDS).alias("previous_covid_beds"),
        try_divide(COVID_BEDS, previous_week_value(COVID_BEDS)).alias("growth_factor"),
        aggregate_over_days(f"avg({COVID_BEDS})", -LOOKBACK_DAYS, 0).alias(
            "trailing_mean"
        ),
    )


def compute_matched_growth(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Compute week-over-week growth per state, using only hospitals that reported both weeks."""
    matched = compute_weekly_covid_trends(weekly).dropna(
        subset=["covid_beds", "previous_covid_beds"]
    )
    return (
        join_hospital(matched, hospital, "state")
        .groupBy("state", "report_week")
        .agg(
            count("*").alias("matched_hospitals"),
            F.sum("covid_beds").alias("covid_beds"),
            F.sum("previous_covid_beds").alias("previous_covid_beds"),
            try_divide(F.sum("covid_beds"), F.sum("previous_covid_beds")).alias(
                "growth_factor"
            ),
            count_if(exceeds(col("covid_beds"), col("previous_covid_beds"))).alias(
                "rising_hospitals"
            ),
        )
    )


def find_state_peaks(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Find each state's peak weekly total and the first later week at or below half that peak."""
    weeks = hospital_weeks(weekly, COVID_BEDS).dropna(subset=COVID_BEDS)
    totals = (
        join_hospital(weeks, hospital, "state")
        .groupBy("state", "report_week")
        .agg(F.sum(COVID_BEDS).alias("covid_beds"), count("*").alias("hospitals"))
    )
    order_by = [round_for_comparison("covid_beds").desc(), "report_week"]
    peak_window = Window.partitionBy("state").orderBy(*order_by)
    peak_columns = {
        "peak_week": first("report_week").over(peak_window),
        "peak_covid_beds": first("covid_beds").over(peak_window),
        "peak_hospitals": first("hospitals").over(peak_window),
    }
    has_halved = ~exceeds(col("covid_beds"), col("peak_covid_beds") / 2)
    halved_week = when(expr("report_week > peak_week") & has_halved, col("report_week"))
    return (
        totals.withColumns(peak_columns)
        .groupBy("state", *peak_columns)
        .agg(F.min(halved_week).alias("halved_week"))
    )


def compute_rolling_shares(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Rank states by COVID share over the trailing 30 days for every date in the weekly table.

    Rows are pre-aggregated by state and date, so only the sums are replicated for each window.
    """
    per_date = (
        join_hospital_skew_aware(filter_reported_capacity(weekly), hospital, "state")
        .groupBy("state", "collection_week")
        .agg(
            F.sum(ADULT_BEDS).alias("beds"),
            F.sum(nan_to_null(COVID_BEDS)).alias("covid_beds"),
        )
    )
    return rank_by_covid_share(
        explode_end_dates(per_date, weekly)
        .groupBy("end_date", "state")
        .agg(
            total("beds").alias("total_beds"),
            total("covid_beds").alias("total_covid_cases"),
        )
    )


def compute_lagged_correlations(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Correlate hospitals' COVID beds with their later COVID ICU usage, per state and lag."""
    lags = (lag_weeks * DAYS_PER_WEEK for lag_weeks in range(1, MAX_LAG_WEEKS + 1))
    icu_leads = [aggregate_over_days(f"max({COVID_ICU})", days, days) for days in lags]
    weeks = hospital_weeks(weekly, COVID_BEDS, COVID_ICU).select(
        "hospital_pk",
        col(COVID_BEDS).alias("beds"),
        array(COVID_ICU, *icu_leads).alias("later"),
    )
    pairs = (
        join_hospital(weeks, hospital, "state")
        .selectExpr("state", "beds", "posexplode(later) AS (lag_weeks, icu)")
        .filter("beds IS NOT NULL AND icu IS NOT NULL")
    )
    has_variance = exceeds(F.max("beds"), F.min("beds")) & exceeds(
        F.max("icu"), F.min("icu")
    )
    # Spark's built-in `corr` raises an error if either column has zero variance.
    pearson = expr(
        "try_divide(covar_pop(beds, icu), stddev_pop(beds) * stddev_pop(icu))"
    )
    return pairs.groupBy("state", "lag_weeks").agg(
        count("*").alias("pairs"), when(has_variance, pearson).alias("correlation")
    )


def hospital_covid_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's weekly COVID beds, with growth and a moving average."""
    return compute_weekly_covid_trends(scan(spark, data_dir, WEEKLY_INFO))


def matched_hospital_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly COVID growth per state, controlling for changes in which hospitals report."""
    return compute_matched_growth(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )


def state_covid_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week COVID bed usage peaked in each state and the week it had halved."""
    return find_state_peaks(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )


def rolling_state_covid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's state ranking as of every historical date."""
    return compute_rolling_shares(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )


def covid_icu_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state correlations showing by how many weeks COVID bed usage leads ICU usage."""
    return compute_lagged_correlations(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )
