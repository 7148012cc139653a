"""Backup ICU capacity near each hospital."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor, struct, unix_date

from carelens.functions.dates import DEFAULT_END_DATE, DAYS_PER_WEEK
from carelens.functions.measures import is_strained, meets_threshold
from carelens.functions.sphere import AXES
from carelens.operators.nearest import nearest_in_period
from carelens.operators.proximity import SpatialGrid
from carelens.plans.geography.places import (
    get_hospital_positions,
    get_positions_with_icu_beds,
)
from carelens.plans.weeks import icu_weeks, filter_trailing_window
from carelens.runtime import materialize
from carelens.schemas import GEO, ICU_BEDS, ICU_USED, WEEKLY_INFO
from carelens.sources.datasets import scan

DIVERSION_KM = 50
BACKUP_KM = 25


def find_nearest_available_icu(
    weekly: DataFrame, geo: DataFrame, radius_km: float = DIVERSION_KM
) -> DataFrame:
    """Match each strained hospital week to the nearest unstrained hospital with a free ICU bed."""
    icu_status = (
        icu_weeks(weekly)
        .withColumn("free_icu_beds", col(ICU_BEDS) - col(ICU_USED))
        .withColumn("full", is_strained("occupancy"))
        .select("hospital_pk", "report_week", "free_icu_beds", "full")
        .filter(col("full") | meets_threshold("free_icu_beds", 1))
    )
    geocoded = materialize(
        icu_status.join(get_hospital_positions(geo), "hospital_pk"), "icu-weeks"
    )
    geocoded = geocoded.withColumn(
        "week_no", floor(unix_date("report_week") / DAYS_PER_WEEK)
    )
    strained = geocoded.filter("full").select("hospital_pk", "week_no", *AXES)
    target = struct(col("hospital_pk").alias("target_pk"), "free_icu_beds").alias(
        "target"
    )
    available = geocoded.filter("NOT full").select("week_no", *AXES, target)

    # Day 1 of Unix time (1970-01-02) was a Friday.
    friday = date_from_unix_date((col("week_no") * DAYS_PER_WEEK + 1).cast("int"))
    return nearest_in_period(
        strained, available, radius_km, "week_no", "target"
    ).select(
        *("hospital_pk", friday.alias("report_week")),
        *("target.target_pk", "distance_km", "target.free_icu_beds"),
    )


def sum_nearby_icu_beds(
    weekly: DataFrame, geo: DataFrame, radius_km: float = BACKUP_KM
) -> DataFrame:
    """Count each geocoded hospital's neighbours within the radius and sum their ICU beds."""
    positions = materialize(get_positions_with_icu_beds(weekly, geo), "places")
    origins = positions.withColumnRenamed("icu_beds", "own_icu_beds")
    sites = positions.selectExpr(*AXES, "1L AS hospitals", "icu_beds")
    totals = SpatialGrid.fit(origins, sites, radius_km).totals_within(
        origins, sites, "hospitals", "icu_beds"
    )
    # The totals include the hospital itself, so subtract its own contribution.
    return totals.selectExpr(
        "hospital_pk",
        "own_icu_beds",
        "hospitals - 1 AS neighbours",
        "icu_beds - own_icu_beds AS neighbour_icu_beds",
    )


def nearest_free_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest available ICU within 50 km of each strained ICU in the same week."""
    return find_nearest_available_icu(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, GEO)
    )


def icu_beds_within_reach(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Measure each hospital's backup ICU capacity within 25 km to identify those with none."""
    recent_weekly = filter_trailing_window(scan(spark, data_dir, WEEKLY_INFO), end_date)
    return sum_nearby_icu_beds(recent_weekly, scan(spark, data_dir, GEO))
