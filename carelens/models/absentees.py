"""National COVID totals adjusted for non-reporting hospitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array

from carelens.plans.weeks import hospital_weeks
from carelens.runtime import materialize, create_small_df
from carelens.schemas import COVID_BEDS, WEEKLY_INFO
from carelens.sources.datasets import scan

FIT_ITERATIONS = 10


def adjusted_totals(weekly: DataFrame, iterations: int = FIT_ITERATIONS) -> DataFrame:
    """Return each week's reported COVID bed total and the estimated total at full coverage.

    Beds are modelled as a hospital level times a week factor, fitted by alternating updates. A
    hospital's level is its total beds divided by the sum of the factors for the weeks it reported,
    so hospitals with the same reporting pattern can be pre-aggregated. Each iteration then scans
    those patterns once, with the week factors as its only parameters.
    """
    weekly_beds = materialize(
        hospital_weeks(weekly, COVID_BEDS)
        .selectExpr("hospital_pk", "report_week", f"{COVID_BEDS} AS beds")
        .filter("beds IS NOT NULL"),
        "covid-weeks",
    )
    reported_totals = sorted(
        weekly_beds.groupBy("report_week").agg(count("*"), F.sum("beds")).collect()
    )
    weeks_sql = ", ".join(f"DATE '{week}'" for week, _, _ in reported_totals)
    week_idx = expr(
        f"int(array_position(cast(array({weeks_sql}) AS array<date>), report_week)) - 1"
    )
    patterns = materialize(
        weekly_beds.groupBy("hospital_pk")
        .agg(
            sort_array(collect_list(week_idx)).alias("places"),
            F.sum("beds").alias("beds"),
        )
        .groupBy("places")
        .agg(F.sum("beds").alias("beds")),
        "reporting-patterns",
    )

    factors, total_level = [1.0] * len(reported_totals), 0.0
    for _ in range(iterations if reported_totals else 0):
        level_by_week, total_level = _sum_levels(patterns, factors)
        factors = [
            beds / level_by_week[week_idx] if level_by_week[week_idx] else 0.0
            for week_idx, (_, _, beds) in enumerate(reported_totals)
        ]
    return create_small_df(
        weekly.sparkSession,
        [
            (*row, factor * total_level)
            for row, factor in zip(reported_totals, factors, strict=True)
        ],
        "report_week date, hospitals bigint, reported_total double, adjusted_total double",
    )


def coverage_adjusted_covid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly national COVID bed totals, as reported and adjusted for missing hospitals."""
    return adjusted_totals(scan(spark, data_dir, WEEKLY_INFO))


def _sum_levels(
    patterns: DataFrame, factors: list[float]
) -> tuple[dict[int, float], float]:
    """Sum the levels of reporting hospitals by week index, and across all hospitals."""
    factors_sql = ", ".join(f"{factor!r}d" for factor in factors)
    exposure = (
        f"aggregate(places, 0d, (total, place) -> total + array({factors_sql})[place])"
    )
    sums = (
        patterns.selectExpr(
            "places", f"coalesce(try_divide(beds, {exposure}), 0) AS level"
        )
        .selectExpr("level", "posexplode(places) AS (nth, place)")
        .groupBy("place")
        .agg(
            F.sum("level").alias("level"),
            expr("sum(if(nth = 0, level, 0)) AS newcomers"),
        )
        .collect()
    )
    return {row.place: row.level for row in sums}, sum(row.newcomers for row in sums)
