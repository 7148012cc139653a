"""Reporting gaps, completeness and forward filling of missed reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    when,
)

from carelens.functions.dates import DAYS_PER_WEEK, fridays_between, weeks_between
from carelens.functions.measures import percent, nan_to_null
from carelens.operators.keys import distinct_dates_subquery
from carelens.plans.weeks import (
    hospital_week_window,
    hospital_weeks,
    latest_report_week,
    report_week,
    join_hospital,
)
from carelens.schemas import (
    ADULT_BEDS,
    HOSPITAL,
    ICU_BEDS,
    METRICS,
    PEDIATRIC_BEDS,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan

# The bed counts to forward-fill across gaps, and the maximum age of a filled value.
FORWARD_FILL_METRICS = {
    "adult_beds": ADULT_BEDS,
    "pediatric_beds": PEDIATRIC_BEDS,
    "icu_beds": ICU_BEDS,
}
FORWARD_FILL_DAYS = 28


def find_reporting_gaps(weekly: DataFrame) -> DataFrame:
    """Find each run of Fridays a hospital missed after its first report, up to the latest week."""
    next_report = lead("report_week").over(hospital_week_window())
    reports = hospital_weeks(weekly).withColumn("next_report", next_report)
    gaps = reports.withColumns(
        {
            "gap_start": date_add("report_week", DAYS_PER_WEEK),
            "gap_end": coalesce(
                date_sub("next_report", DAYS_PER_WEEK), latest_report_week(weekly)
            ),
        }
    )
    return gaps.filter("gap_start <= gap_end").select(
        "hospital_pk",
        "gap_start",
        "gap_end",
        weeks_between("report_week", "gap_end").alias("missed_weeks"),
        isnull("next_report").alias("still_open"),
    )


def compute_completeness_by_state(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Count the hospitals that are listed, reported, and have a complete row per state and week."""
    has_all_metrics = (
        sum(isnull(nan_to_null(metric)).cast("int") for metric in METRICS) == 0
    )
    reports = weekly.groupBy("hospital_pk", report_week()).agg(
        bool_or(has_all_metrics).alias("is_complete")
    )
    reported = (
        join_hospital(reports, hospital, "state")
        .groupBy("state", "report_week")
        .agg(count("*").alias("reporting"), count_if("is_complete").alias("complete"))
    )
    expected = (
        hospital.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(count("*").alias("listed"))
        .withColumn("calendar", distinct_dates_subquery(weekly, report_week()))
        .selectExpr("state", "explode(calendar) AS report_week", "listed")
    )
    counts = expected.join(reported, ["state", "report_week"], "left").fillna(0)
    return counts.withColumn("percent_reporting", percent("reporting", "listed"))


def forward_fill_capacity(weekly: DataFrame) -> DataFrame:
    """Forward-fill each hospital's bed counts to every Friday up to four weeks after a report.

    Each hospital week gets the last non-null value and date of each count, then is exploded over
    the Fridays before the next report. This needs one window and no calendar join.
    """
    window_columns = {"next_report": lead("report_week").over(hospital_week_window())}
    for name, metric in FORWARD_FILL_METRICS.items():
        window_columns[name] = last(metric, ignorenulls=True).over(
            hospital_week_window()
        )
        observed_week = when(isnotnull(metric), col("report_week"))
        window_columns[f"{name}_seen"] = F.max(observed_week).over(
            hospital_week_window()
        )
    fill_end_date = least(
        date_add("report_week", FORWARD_FILL_DAYS),
        date_sub("next_report", 1),
        col("latest_week"),
    )
    filled_weeks = (
        hospital_weeks(weekly, *FORWARD_FILL_METRICS.values())
        .withColumns(window_columns)
        .withColumn("latest_week", latest_report_week(weekly))
        .withColumn("friday", explode(fridays_between("report_week", fill_end_date)))
    )
    return filled_weeks.selectExpr(
        "hospital_pk",
        "friday AS report_week",
        "friday = report_week AS reported",
        *(
            f"CASE WHEN datediff(friday, {name}_seen) <= {FORWARD_FILL_DAYS} THEN {name} END AS {name}"
            for name in FORWARD_FILL_METRICS
        ),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hospital's reporting gaps and whether they are still open."""
    return find_reporting_gaps(scan(spark, data_dir, WEEKLY_INFO))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each state's hospitals that reported each week."""
    weekly = scan(spark, data_dir, WEEKLY_INFO)
    hospital = scan(spark, data_dir, HOSPITAL)
    return compute_completeness_by_state(weekly, hospital)


def fill_weekly_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill bed counts over short gaps so a missed report does not look like lost beds."""
    return forward_fill_capacity(scan(spark, data_dir, WEEKLY_INFO))
