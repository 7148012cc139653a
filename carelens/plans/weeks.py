"""Views of the weekly table shared across jobs.

A *hospital week* aggregates a hospital's rows that have the same nearest Friday, its `report_week`.
This aggregation also removes the skew from IDs that report many rows per week: afterwards each
hospital has at most one row per week, so windows and joins keyed by hospital are safe.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    isnan,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from carelens.functions.dates import (
    LOOKBACK_DAYS,
    DAYS_PER_WEEK,
    in_window,
    nearest_friday,
)
from carelens.functions.measures import percent, nan_to_null
from carelens.operators.skew import salted_join
from carelens.schemas import ICU_BEDS, ICU_USED


def filter_trailing_window(weekly: DataFrame, end_date: datetime.date) -> DataFrame:
    """Filter weekly rows to the 30 days up to and including `end_date`."""
    return weekly.filter(in_window("collection_week", lit(end_date)))


def explode_end_dates(sums: DataFrame, weekly: DataFrame) -> DataFrame:
    """Replicate each `collection_week`'s sums for every `end_date` whose report window covers it.

    End dates are the distinct dates in the weekly table, so their count is bounded by the calendar.
    """
    end_dates = weekly.select(col("collection_week").alias("end_date")).distinct()
    return (
        sums.withColumn("_days", explode(sequence(lit(0), lit(LOOKBACK_DAYS))))
        .withColumn("end_date", date_add("collection_week", "_days"))
        .join(broadcast(end_dates), "end_date", "left_semi")
        .drop("_days")
    )


def filter_reported_icu(weekly: DataFrame) -> DataFrame:
    """Filter to weekly rows that report both a positive ICU bed count and ICU usage."""
    return weekly.filter(f"{ICU_BEDS} > 0 AND {ICU_USED} IS NOT NULL").filter(
        ~isnan(ICU_BEDS) & ~isnan(ICU_USED)
    )


def hospital_weeks(weekly: DataFrame, *metrics: str) -> DataFrame:
    """Average each metric per hospital week, ignoring null and NaN, and count `source_rows`."""
    return weekly.groupBy("hospital_pk", report_week()).agg(
        *(avg(nan_to_null(metric)).alias(metric) for metric in metrics),
        count("*").alias("source_rows"),
    )


def icu_weeks(weekly: DataFrame, *other_metrics: str) -> DataFrame:
    """Return hospital weeks with a non-null ICU `occupancy`, as an uncapped percentage."""
    weeks = hospital_weeks(weekly, ICU_BEDS, ICU_USED, *other_metrics)
    return weeks.withColumn("occupancy", percent(ICU_USED, ICU_BEDS)).dropna(
        subset="occupancy"
    )


def report_week() -> Column:
    """Return the Friday nearest to `collection_week`, aliased as `report_week`."""
    return nearest_friday("collection_week").alias("report_week")


def latest_report_week(weekly: DataFrame) -> Column:
    """Return the latest report week across all hospitals, as a scalar subquery."""
    return weekly.select(nearest_friday(F.max("collection_week"))).scalar()


def hospital_week_window() -> WindowSpec:
    """Return a window partitioned by hospital and ordered by report week."""
    return Window.partitionBy("hospital_pk").orderBy("report_week")


def previous_week_value(column: str) -> Column:
    """Return the hospital's value from exactly seven days earlier; null if that week is missing."""
    is_consecutive = (
        datediff("report_week", lag("report_week").over(hospital_week_window()))
        == DAYS_PER_WEEK
    )
    return when(is_consecutive, lag(column).over(hospital_week_window()))


def aggregate_over_days(aggregate: str, start_offset: int, end_offset: int) -> Column:
    """Apply a SQL aggregate per hospital over a range frame of day offsets from the current week."""
    frame = f"RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"
    return expr(
        f"{aggregate} OVER (PARTITION BY hospital_pk ORDER BY report_week {frame})"
    )


def join_hospital(
    rows: DataFrame, hospital: DataFrame, group_column: str, *other_columns: str
) -> DataFrame:
    """Inner join hospital columns, dropping unknown hospitals and those with a null `group_column`."""
    hospital_lookup = hospital.select(
        "hospital_pk", group_column, *other_columns
    ).filter(isnotnull(group_column))
    return rows.join(hospital_lookup, "hospital_pk")


def join_hospital_skew_aware(
    weekly: DataFrame, hospital: DataFrame, group_column: str
) -> DataFrame:
    """Like `join_hospital`, but salted for unaggregated weekly rows, where one ID may dominate."""
    hospital_lookup = hospital.select("hospital_pk", group_column).filter(
        isnotnull(group_column)
    )
    return salted_join(weekly, hospital_lookup, ["hospital_pk"])


def join_rating_as_of(
    rows: DataFrame, quality: DataFrame, date_column: str
) -> DataFrame:
    """Add `rating` and `rating_date` from the hospital's latest snapshot as of `date_column`.

    Both are null if there is no snapshot on or before that date. An unrated snapshot yields a null
    rating, with no fallback to an older one.
    """
    snapshot_window = Window.partitionBy("hospital_pk").orderBy("snapshot_date")
    rating_intervals = quality.select(
        col("hospital_pk").alias("_rated_pk"),
        "rating",
        col("snapshot_date").alias("rating_date"),
        lead("snapshot_date").over(snapshot_window).alias("_until"),
    )
    as_of_condition = expr(
        f"hospital_pk = _rated_pk AND rating_date <= {date_column} AND (_until IS NULL OR {date_column} < _until)"
    )
    return rows.join(rating_intervals, as_of_condition, "left").drop(
        "_rated_pk", "_until"
    )
