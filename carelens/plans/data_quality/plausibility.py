"""Metric profiling, plausibility rules and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest

from carelens.functions import cells
from carelens.functions.dates import DAYS_PER_WEEK
from carelens.functions.measures import (
    nan_to_null_columns,
    exceeds,
    metric_name,
    nan_to_null,
)
from carelens.operators.skew import SkewAwareWindow
from carelens.plans.lines import unpivot_metric_values
from carelens.schemas import (
    ADULT_BEDS,
    ADULT_COVERAGE,
    COVID_ICU,
    ICU_BEDS,
    ICU_USED,
    METRICS,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan

# Maps each rule name to a metric and its upper limit, either a column or a constant.
PLAUSIBILITY_RULES = {
    "icu_over_capacity": (ICU_USED, ICU_BEDS),
    "pediatric_over_capacity": (PEDIATRIC_USED, PEDIATRIC_BEDS),
    "covid_icu_over_used": (COVID_ICU, ICU_USED),
    "coverage_over_week": (ADULT_COVERAGE, DAYS_PER_WEEK),
}

# A value is an outlier if its deviation from the hospital's median exceeds both this multiple of
# the median absolute deviation (MAD) and this fraction of the median itself.
OUTLIER_SPREAD_MULTIPLIER = 5
OUTLIER_SHARE = 0.5


def profile_metrics(lines: DataFrame) -> DataFrame:
    """Compute counts by validity and the valid values' range and mean, per file and metric."""
    classified = (
        unpivot_metric_values(lines)
        .withColumn("is_unreadable", cells.is_marked("value"))
        .withColumn(
            "valid", expr("CASE WHEN value >= 0 AND NOT is_unreadable THEN value END")
        )
    )
    aggregates = {
        "line_count": "count(*)",
        "missing_count": "count(*) - count(value)",
        "unreadable_count": "count_if(is_unreadable)",
        "negative_count": "count_if(value < 0 AND NOT is_unreadable)",
        "valid_count": "count(valid)",
        "min_value": "min(valid)",
        "max_value": "max(valid)",
        "mean_value": "avg(valid)",
    }
    profile = classified.groupBy("file_date", "place").agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return profile.select("file_date", metric_name("place"), *aggregates)


def find_rule_violations(weekly: DataFrame) -> DataFrame:
    """Return one row per weekly row and violated rule. Rules with a missing operand are skipped."""
    any_violation = " OR ".join(
        f"{metric} > {limit}" for metric, limit in PLAUSIBILITY_RULES.values()
    )
    stack_args = (
        f"'{name}', {metric}, double({limit})"
        for name, (metric, limit) in PLAUSIBILITY_RULES.items()
    )
    stack_expr = f"stack({len(PLAUSIBILITY_RULES)}, {', '.join(stack_args)}) AS (rule_name, found_value, limit_value)"
    return (
        weekly.select(*WEEKLY_INFO.key, *nan_to_null_columns(*METRICS))
        .filter(any_violation)
        .selectExpr(*WEEKLY_INFO.key, stack_expr)
        .filter("found_value > limit_value")
    )


def find_bed_count_outliers(weekly: DataFrame) -> DataFrame:
    """Find adult bed count outliers using each hospital's exact median and MAD."""
    bed_counts = weekly.select(
        *WEEKLY_INFO.key, nan_to_null(ADULT_BEDS).alias("adult_beds")
    )
    abs_deviation = expr("abs(adult_beds - median_beds)")
    with_stats = (
        SkewAwareWindow.of(bed_counts.filter("adult_beds IS NOT NULL"), ["hospital_pk"])
        .with_median("median_beds", col("adult_beds"))
        .with_median("spread", abs_deviation)
        .rows()
    )
    tolerance = greatest(
        col("spread") * OUTLIER_SPREAD_MULTIPLIER, col("median_beds") * OUTLIER_SHARE
    )
    return with_stats.filter(exceeds(abs_deviation, tolerance)).drop("spread")


def weekly_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each capacity file for missing, unparseable and suppressed values before loading."""
    return profile_metrics(scan(spark, data_dir, WEEKLY_FEED))


def implausible_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored weekly rows with inconsistent values, such as more beds used than exist."""
    return find_rule_violations(scan(spark, data_dir, WEEKLY_INFO))


def capacity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List adult bed counts far enough from the hospital's median to suggest data entry errors."""
    return find_bed_count_outliers(scan(spark, data_dir, WEEKLY_INFO))
