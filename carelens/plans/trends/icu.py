"""ICU occupancy and strain by hospital, rating and county."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_sub, row_number

from carelens.functions.dates import DEFAULT_END_DATE, DAYS_PER_WEEK
from carelens.functions.measures import (
    round_for_comparison,
    is_strained,
    partial_mean_aggs,
    percent,
    merge_partial_means,
    nan_to_null,
)
from carelens.operators.keys import rank_per_key
from carelens.plans.weeks import (
    hospital_week_window,
    icu_weeks,
    filter_trailing_window,
    join_hospital,
    filter_reported_icu,
    join_rating_as_of,
)
from carelens.schemas import GEO, HOSPITAL, ICU_BEDS, ICU_USED, QUALITY, WEEKLY_INFO
from carelens.sources.datasets import scan

TOP_ICUS_PER_STATE = 10


def find_strain_streaks(weekly: DataFrame) -> DataFrame:
    """Find each streak of consecutive weeks in which a hospital's ICU was strained."""
    # Gaps and islands: week minus row number is constant within a streak, so it identifies it.
    streak_id = date_sub(
        "report_week", row_number().over(hospital_week_window()) * DAYS_PER_WEEK
    )
    return (
        icu_weeks(weekly)
        .filter(is_strained("occupancy"))
        .withColumn("run", streak_id)
        .groupBy("hospital_pk", "run")
        .agg(
            F.min("report_week").alias("start_week"),
            F.max("report_week").alias("end_week"),
            count("*").cast("int").alias("week_count"),
            F.max("occupancy").alias("peak_occupancy"),
        )
        .drop("run")
    )


def rank_icus_by_occupancy(
    weekly: DataFrame, hospital: DataFrame, top_n: int = TOP_ICUS_PER_STATE
) -> DataFrame:
    """Return each state's top hospitals by ICU occupancy over the given weekly rows."""
    occupancies = (
        filter_reported_icu(weekly)
        .groupBy("hospital_pk")
        .agg(percent(F.sum(ICU_USED), F.sum(ICU_BEDS)).alias("icu_occupancy"))
    )
    enriched = join_hospital(occupancies, hospital, "state", "hospital_name")
    order_by = [round_for_comparison("icu_occupancy").desc(), "hospital_pk"]
    return rank_per_key(enriched, ["state"], order_by, "hospital_rank", top_n).select(
        "state", "hospital_rank", "hospital_pk", "hospital_name", "icu_occupancy"
    )


def aggregate_icu_by_as_of_rating(weekly: DataFrame, quality: DataFrame) -> DataFrame:
    """Average total and used ICU beds by date and by the hospital's rating as of that date."""
    per_hospital = weekly.groupBy(*WEEKLY_INFO.key).agg(
        count("*").alias("record_count"), *partial_mean_aggs(ICU_BEDS, ICU_USED)
    )
    return (
        join_rating_as_of(per_hospital, quality, "collection_week")
        .filter("rating IS NOT NULL")
        .groupBy("collection_week", "rating")
        .agg(
            F.sum("record_count").alias("record_count"),
            merge_partial_means(ICU_BEDS).alias("avg_total_icu_beds"),
            merge_partial_means(ICU_USED).alias("avg_used_icu_beds"),
        )
    )


def aggregate_icu_by_county(weekly: DataFrame, geo: DataFrame) -> DataFrame:
    """Aggregate ICU beds, usage and strained hospital counts by county FIPS code and week."""
    counties = geo.select("hospital_pk", nan_to_null("fips_code").alias("fips_code"))
    return (
        icu_weeks(weekly)
        .join(counties.filter("fips_code IS NOT NULL"), "hospital_pk")
        .groupBy("fips_code", "report_week")
        .agg(
            count("*").alias("hospitals"),
            F.sum(ICU_BEDS).alias("icu_beds"),
            F.sum(ICU_USED).alias("icu_beds_used"),
            percent(F.sum(ICU_USED), F.sum(ICU_BEDS)).alias("icu_occupancy"),
            count_if(is_strained("occupancy")).alias("strained_hospitals"),
        )
    )


def icu_strain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's streaks of consecutive weeks with at least 90% ICU occupancy."""
    return find_strain_streaks(scan(spark, data_dir, WEEKLY_INFO))


def fullest_icus_per_state(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return each state's top ten hospitals by ICU occupancy in the report window."""
    weekly_in_window = filter_trailing_window(
        scan(spark, data_dir, WEEKLY_INFO), end_date
    )
    return rank_icus_by_occupancy(weekly_in_window, scan(spark, data_dir, HOSPITAL))


def icu_beds_by_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly ICU beds by rating, using point-in-time ratings to avoid look-ahead bias."""
    weekly = scan(spark, data_dir, WEEKLY_INFO)
    quality = scan(spark, data_dir, QUALITY)
    return aggregate_icu_by_as_of_rating(weekly, quality)


def county_icu_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's weekly ICU occupancy for plotting on a map."""
    return aggregate_icu_by_county(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, GEO)
    )
