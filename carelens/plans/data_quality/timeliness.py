"""Arrival delays and subsequent revisions of weekly data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lead,
    max_by,
)

from carelens.functions.measures import total
from carelens.plans.lines import parse_valid_weekly_lines, extract_weekly_keys
from carelens.schemas import COVID_BEDS, WEEKLY_FEED, WEEKLY_INFO
from carelens.sources.datasets import scan

# A week's data is due in the file dated this many days after the collection week.
DUE_DAYS = 7


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize, per week, the delay in days until each hospital's first record arrived.

    A week has at most one distinct delay per file, so a small histogram gives exact percentiles.
    """
    histogram = (
        extract_weekly_keys(lines)
        .groupBy(*WEEKLY_INFO.key)
        .agg(datediff(F.min("file_date"), "collection_week").alias("delay"))
        .groupBy("collection_week", "delay")
        .agg(count("*").alias("arrived"))
    )
    week_window = Window.partitionBy("collection_week")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("arrived").over(week_window.orderBy("delay")),
            "in_all": F.sum("arrived").over(week_window),
        }
    )

    def delay_percentile(pct: int) -> Column:
        return expr(f"min(delay) FILTER (WHERE so_far * 100 >= in_all * {pct})")

    return cumulative_counts.groupBy("collection_week").agg(
        F.sum("arrived").alias("hospitals"),
        expr(f"sum(if(delay > {DUE_DAYS}, arrived, 0)) AS late_hospitals"),
        delay_percentile(50).alias("median_delay_days"),
        delay_percentile(95).alias("p95_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def compute_point_in_time_totals(lines: DataFrame) -> DataFrame:
    """Compute each week's COVID bed total as of every file containing a record for that week.

    A value is valid from its file date until a later file corrects it. Values are summed per
    validity interval, and each total adds up the intervals in effect on that date. Nothing is
    subtracted, so an extreme value leaves no floating-point error once it is corrected.
    """
    latest_value = max_by(COVID_BEDS, "line_id").alias(COVID_BEDS)
    per_file = (
        parse_valid_weekly_lines(lines)
        .groupBy(*WEEKLY_INFO.key, "file_date")
        .agg(latest_value)
    )
    revision_window = Window.partitionBy(*WEEKLY_INFO.key).orderBy("file_date")
    intervals = (
        per_file.withColumn("until", lead("file_date").over(revision_window))
        .groupBy("collection_week", col("file_date").alias("since"), "until")
        .agg(count("*").alias("hospitals"), F.sum(COVID_BEDS).alias("covid_beds"))
    )
    week_window = Window.partitionBy("collection_week")
    return (
        intervals.withColumn("files", collect_set("since").over(week_window))
        .withColumn("file_date", explode("files"))
        .filter("since <= file_date AND (until IS NULL OR file_date < until)")
        .groupBy("collection_week", "file_date")
        .agg(
            F.sum("hospitals").alias("hospitals"),
            total("covid_beds").alias("covid_beds"),
        )
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each week's arrival delays to show how long a report should wait for late data."""
    return compute_arrival_delays(scan(spark, data_dir, WEEKLY_FEED))


def covid_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving records and corrections revise each week's COVID bed total."""
    return compute_point_in_time_totals(scan(spark, data_dir, WEEKLY_FEED))
