"""Transformations that build the report datasets.

Each dataset is computed from a *report window*: weekly rows tagged with their report's `end_date`.
Every dataset is grouped by that column, so a single report and a multi-report backfill use the
same plan. Where possible, weekly rows are pre-aggregated per hospital before joining, which
reduces shuffle size and mitigates skew from ids with many rows.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
)

from carelens.functions import dates
from carelens.functions.measures import (
    round_for_comparison,
    finite_or_null,
    partial_mean_aggs,
    percent,
    merge_partial_means,
    merge_partial_sums,
    nan_to_null,
    total,
    round_beds,
)
from carelens.operators.keys import rank_per_key
from carelens.operators.ordered import sum_consecutive_pairs, with_previous
from carelens.plans.weeks import (
    join_hospital_skew_aware,
    filter_trailing_window,
    join_hospital,
)
from carelens.runtime import create_small_df
from carelens.schemas import (
    ADULT_BEDS,
    ADULT_COVERAGE,
    COVID_BEDS,
    ICU_BEDS,
    ICU_USED,
    METRICS,
    WEEKLY_INFO,
)

SUMMARY_WEEKS = 5
TOP_STATES = 10

# Legend labels for the two multi-series charts, keyed by chart and column.
SERIES_LABELS = {
    "icu_beds_by_rating": {
        "avg_total_icu_beds": "Average total ICU beds weekly",
        "avg_used_icu_beds": "Average used ICU beds weekly",
    },
    "weekly_beds_used": {
        "beds_used": "Average hospital beds for 7 days",
        "covid_beds_used": "Average hospital covid beds for 7 days",
    },
}

# Partition keys and sort order for row-to-row comparisons.
_STATE_KEYS = ("end_date", "state")
_ROW_ORDER = ("collection_week", "hospital_pk", "covid_beds")


def filter_report_window(weekly: DataFrame, end_date: datetime.date) -> DataFrame:
    """Filter weekly rows to one report window and tag them with its `end_date`."""
    return filter_trailing_window(weekly, end_date).withColumn(
        "end_date", lit(end_date)
    )


def build_report_windows(
    weekly: DataFrame, end_dates: Sequence[datetime.date]
) -> DataFrame:
    """Build multiple report windows in a single scan, pruning weeks outside all of them."""
    date_pairs = [
        (end_date, end_date - datetime.timedelta(days))
        for end_date in set(end_dates)
        for days in range(dates.LOOKBACK_DAYS + 1)
    ]
    # Only thirty rows per end date, so the calendar is small enough to broadcast.
    calendar = create_small_df(
        weekly.sparkSession, date_pairs, "end_date date, collection_week date"
    )
    filtered = weekly.filter(
        dates.is_in_dates("collection_week", {day for _, day in date_pairs})
    )
    return filtered.join(broadcast(calendar), "collection_week")


def compute_weekly_totals(report_rows: DataFrame) -> DataFrame:
    """Compute `record_count` and each metric's sum per date. Three datasets derive from this."""
    return report_rows.groupBy("end_date", "collection_week").agg(
        count("*").alias("record_count"),
        *(total(nan_to_null(metric)).alias(metric) for metric in METRICS),
    )


def get_record_counts(totals: DataFrame) -> DataFrame:
    """Return the record count per date, with the date formatted as a string label."""
    week_label = dates.format_iso_date("collection_week").alias("collection_week")
    return totals.select("end_date", week_label, "record_count")


def build_bed_summary(totals: DataFrame, num_weeks: int = SUMMARY_WEEKS) -> DataFrame:
    """Return all eight metric totals for the latest `num_weeks` dates."""
    latest = rank_per_key(
        totals, ["end_date"], [desc("collection_week")], "age", top=num_weeks
    )
    return latest.selectExpr("end_date", "collection_week", *METRICS)


def beds_used(totals: DataFrame) -> DataFrame:
    """Return total and COVID beds used per date. The total comes from the coverage column."""
    return totals.selectExpr(
        "end_date",
        "collection_week",
        f"{ADULT_COVERAGE} AS beds_used",
        f"{COVID_BEDS} AS covid_beds_used",
    )


def icu_by_rating(report_rows: DataFrame, quality: DataFrame) -> DataFrame:
    """Average total and used ICU beds per rating, counting each row once per hospital snapshot.

    To avoid a many-to-many join of weekly rows and snapshots, each hospital's sums are weighted
    by its snapshot count for each rating.
    """
    per_hospital = report_rows.groupBy("end_date", "hospital_pk").agg(
        *partial_mean_aggs(ICU_BEDS, ICU_USED)
    )
    snapshot_counts = (
        quality.filter("rating IS NOT NULL").groupBy("hospital_pk", "rating").count()
    )
    return (
        per_hospital.join(snapshot_counts, "hospital_pk")
        .groupBy("end_date", "rating")
        .agg(
            merge_partial_means(ICU_BEDS, weight="count").alias("avg_total_icu_beds"),
            merge_partial_means(ICU_USED, weight="count").alias("avg_used_icu_beds"),
        )
    )


def filter_reported_capacity(weekly: DataFrame) -> DataFrame:
    """Keep weekly rows whose adult bed count is not null, NaN or zero."""
    return weekly.filter(f"{ADULT_BEDS} != 0 AND NOT isnan({ADULT_BEDS})")


def covid_share(report_rows: DataFrame, hospital: DataFrame) -> DataFrame:
    """Rank states by the share of adult beds used for COVID, computed as a ratio of sums."""
    per_hospital = (
        filter_reported_capacity(report_rows)
        .groupBy("end_date", "hospital_pk")
        .agg(*partial_mean_aggs(ADULT_BEDS, COVID_BEDS))
    )
    per_state = (
        join_hospital(per_hospital, hospital, "state")
        .groupBy("end_date", "state")
        .agg(
            merge_partial_sums(ADULT_BEDS).alias("total_beds"),
            merge_partial_means(ADULT_BEDS).alias("avg_beds"),
            merge_partial_sums(COVID_BEDS).alias("total_covid_cases"),
            merge_partial_means(COVID_BEDS).alias("avg_covid_cases"),
        )
    )
    return rank_by_covid_share(per_state)


def rank_by_covid_share(per_state: DataFrame) -> DataFrame:
    """Add the COVID share and its rank within each end date to the state totals."""
    share_col = "percent_beds_used_for_covid"
    shares = per_state.withColumn(share_col, percent("total_covid_cases", "total_beds"))
    return rank_per_key(
        shares,
        ["end_date"],
        [round_for_comparison(share_col).desc(), "state"],
        "state_rank",
    )


def compute_utilization_by_type(
    report_rows: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Compute the unweighted mean utilization percentage per date and hospital type."""
    utilization = finite_or_null(percent(ADULT_COVERAGE, ADULT_BEDS))
    return (
        join_hospital_skew_aware(report_rows, hospital, "hospital_type")
        .groupBy("end_date", "collection_week", "hospital_type")
        .agg(avg(utilization).alias("hospital_utilization"))
    )


def compute_covid_changes(report_rows: DataFrame, hospital: DataFrame) -> DataFrame:
    """Compute the change in COVID beds, rounded to whole beds, for each row with a known state.

    Rows are ordered by date, hospital and value within each state. Each is compared with the
    previous row, even if it is from another hospital. The change is null if either value is null.
    """
    rows = with_previous(
        _get_covid_rows_with_state(report_rows, hospital),
        _STATE_KEYS,
        _ROW_ORDER,
        "covid_beds",
        "before",
    )
    change = _rounded_change(col("before"), col("covid_beds"))
    return rows.select(*_STATE_KEYS, *_ROW_ORDER, change.alias("covid_cases_change"))


def rank_covid_increase_by_row(
    report_rows: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Rank the top states by the sum of their row-to-row changes (see `compute_covid_changes`).

    This is the report's established metric; `rank_covid_increase_by_week` uses state totals.
    """
    rows = _get_covid_rows_with_state(report_rows, hospital)
    return _rank_top_states(
        sum_consecutive_pairs(
            rows,
            _STATE_KEYS,
            _ROW_ORDER,
            "covid_beds",
            _rounded_change,
            "covid_cases_change",
        )
    )


def rank_covid_increase_by_week(
    report_rows: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Rank the top states by the summed change in total COVID beds between consecutive dates.

    Totals use decimals so that a change of exactly half a bed rounds the same way regardless of
    summation order.
    """
    totals = (
        _get_covid_rows_with_state(report_rows, hospital)
        .groupBy("end_date", "state", "collection_week")
        .agg(expr("coalesce(sum(CAST(covid_beds AS decimal(38, 6))), 0) AS covid_beds"))
    )
    window_spec = Window.partitionBy("end_date", "state").orderBy("collection_week")
    change = bround(col("covid_beds") - lag("covid_beds").over(window_spec))
    return _rank_top_states(
        totals.withColumn("change", change)
        .groupBy("end_date", "state")
        .agg(F.sum("change").cast("double").alias("covid_cases_change"))
    )


def build_chart_series(by_rating: DataFrame, bed_usage: DataFrame) -> DataFrame:
    """Unpivot the results of `icu_by_rating` and `beds_used` into labelled chart series."""

    def unpivot_series(chart: str, dataset: DataFrame, x_value: Column) -> DataFrame:
        labels = SERIES_LABELS[chart]
        id_cols = ["end_date", lit(chart).alias("chart"), x_value.alias("x_value")]
        labelled = dataset.withColumnsRenamed(labels)
        return labelled.unpivot(id_cols, list(labels.values()), "bed_type", "beds")

    rating_series = unpivot_series(
        "icu_beds_by_rating", by_rating, col("rating").cast("string")
    )
    return rating_series.unionByName(
        unpivot_series(
            "weekly_beds_used", bed_usage, dates.format_iso_date("collection_week")
        )
    )


def _get_covid_rows_with_state(
    report_rows: DataFrame, hospital: DataFrame
) -> DataFrame:
    covid_rows = report_rows.select(
        "end_date", *WEEKLY_INFO.key, nan_to_null(COVID_BEDS).alias("covid_beds")
    )
    return join_hospital_skew_aware(covid_rows, hospital, "state")


def _rounded_change(previous: Column, current: Column) -> Column:
    return round_beds(current - previous)


def _rank_top_states(changes: DataFrame) -> DataFrame:
    non_null_changes = changes.filter("covid_cases_change IS NOT NULL")
    order_by = [desc("covid_cases_change"), "state"]
    return rank_per_key(
        non_null_changes, ["end_date"], order_by, "state_rank", top=TOP_STATES
    )
