"""Detect local COVID hotspots that state-level averages hide."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide

from carelens.functions.dates import DEFAULT_END_DATE
from carelens.functions.measures import percent, nan_to_null, meets_threshold
from carelens.functions.sphere import AXES
from carelens.operators.proximity import SpatialGrid
from carelens.plans.geography.places import get_hospital_positions
from carelens.plans.report.datasets import filter_reported_capacity
from carelens.plans.weeks import filter_trailing_window
from carelens.runtime import materialize
from carelens.schemas import ADULT_BEDS, COVID_BEDS, GEO, WEEKLY_INFO
from carelens.sources.datasets import scan

OUTBREAK_KM = 50

# One-tailed critical value of the standard normal distribution at the 1% significance level.
HOTSPOT_Z_THRESHOLD = 2.326


def compute_hotspot_scores(
    weekly: DataFrame, geo: DataFrame, radius_km: float = OUTBREAK_KM
) -> DataFrame:
    """Compute the local mean share and z-score for each geocoded hospital with a COVID share.

    `z_score` is the Getis-Ord Gi* statistic: the number of standard errors by which the mean within
    the radius, including the hospital itself, exceeds the global mean. It is null if all shares are
    equal or the area covers every hospital. Rows with more COVID beds than adult beds are excluded,
    since one such error would inflate the standard error and mask every outbreak.
    """
    shares = (
        filter_reported_capacity(weekly)
        .filter(nan_to_null(COVID_BEDS) <= col(ADULT_BEDS))
        .groupBy("hospital_pk")
        .agg(percent(F.sum(COVID_BEDS), F.sum(ADULT_BEDS)).alias("covid_share"))
    )
    positions = materialize(
        get_hospital_positions(geo).join(shares, "hospital_pk"), "covid-shares"
    )
    sites = positions.selectExpr(*AXES, "1L AS hospitals", "covid_share AS shares")
    areas = SpatialGrid.fit(positions, sites, radius_km).totals_within(
        positions, sites, "hospitals", "shares"
    )

    global_stats = positions.selectExpr(
        "struct(count(*) AS size, avg(covid_share) AS mean, stddev_pop(covid_share) AS spread)"
    )
    finite_pop_correction = expr(
        "try_divide(overall.size - hospitals, overall.size - 1)"
    )
    standard_error = col("overall.spread") * sqrt(
        finite_pop_correction / col("hospitals")
    )
    return (
        areas.withColumns(
            {"overall": global_stats.scalar(), "area_share": expr("shares / hospitals")}
        )
        .withColumn(
            "z_score", try_divide(expr("area_share - overall.mean"), standard_error)
        )
        .select("hospital_pk", "covid_share", "hospitals", "area_share", "z_score")
        .withColumn(
            "is_hotspot",
            meets_threshold("z_score", HOTSPOT_Z_THRESHOLD).eqNullSafe(True),
        )
    )


def covid_hotspots(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Flag hospitals in areas where the COVID bed share is significantly above average."""
    recent_weekly = filter_trailing_window(scan(spark, data_dir, WEEKLY_INFO), end_date)
    return compute_hotspot_scores(recent_weekly, scan(spark, data_dir, GEO))
