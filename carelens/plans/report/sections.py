"""Compute individual report datasets from a data directory, sorted for display."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from carelens.functions.dates import DEFAULT_END_DATE
from carelens.plans.report import datasets
from carelens.schemas import HOSPITAL, QUALITY, WEEKLY_INFO
from carelens.sources.datasets import scan


def weekly_record_counts(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Count the hospital records loaded for each week of the report window."""
    totals = datasets.compute_weekly_totals(
        _read_report_window(spark, data_dir, end_date)
    )
    return _sort_for_output(datasets.get_record_counts(totals), "collection_week")


def weekly_bed_summary(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Sum all eight bed metrics for each of the last five weeks of the report window."""
    totals = datasets.compute_weekly_totals(
        _read_report_window(spark, data_dir, end_date)
    )
    return _sort_for_output(datasets.build_bed_summary(totals), "collection_week")


def weekly_beds_used(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return total and COVID beds used for each week of the report window."""
    totals = datasets.compute_weekly_totals(
        _read_report_window(spark, data_dir, end_date)
    )
    return _sort_for_output(datasets.beds_used(totals), "collection_week")


def icu_beds_by_rating(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Average total and used ICU beds per hospital rating over the report window."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    return _sort_for_output(
        datasets.icu_by_rating(report_rows, scan(spark, data_dir, QUALITY)), "rating"
    )


def state_covid_share(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Rank states by the share of adult beds used for COVID in the report window."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    return _sort_for_output(
        datasets.covid_share(report_rows, scan(spark, data_dir, HOSPITAL)), "state_rank"
    )


def utilization_by_hospital_type(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Compute mean utilization per hospital type for each week of the report window."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    by_type = datasets.compute_utilization_by_type(
        report_rows, scan(spark, data_dir, HOSPITAL)
    )
    return _sort_for_output(by_type, "collection_week", "hospital_type")


def top_states_covid_increase(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return the report's top ten states by the sum of row-to-row changes in COVID beds."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    top_states = datasets.rank_covid_increase_by_row(
        report_rows, scan(spark, data_dir, HOSPITAL)
    )
    return _sort_for_output(top_states, "state_rank")


def covid_row_change(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return the row-to-row changes in COVID beds that the report sums to rank states."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    return datasets.compute_covid_changes(
        report_rows, scan(spark, data_dir, HOSPITAL)
    ).drop("end_date")


def top_states_total_increase(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return the top ten states by the increase in their weekly COVID bed totals."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    top_states = datasets.rank_covid_increase_by_week(
        report_rows, scan(spark, data_dir, HOSPITAL)
    )
    return _sort_for_output(top_states, "state_rank")


def report_chart_series(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return labelled data points for the report's two multi-series charts."""
    report_rows = _read_report_window(spark, data_dir, end_date)
    by_rating = datasets.icu_by_rating(report_rows, scan(spark, data_dir, QUALITY))
    series = datasets.build_chart_series(
        by_rating, datasets.beds_used(datasets.compute_weekly_totals(report_rows))
    )
    return _sort_for_output(series, "chart", "x_value", "bed_type")


def _read_report_window(
    spark: SparkSession, data_dir: str, end_date: datetime.date
) -> DataFrame:
    return datasets.filter_report_window(scan(spark, data_dir, WEEKLY_INFO), end_date)


def _sort_for_output(dataset: DataFrame, *sort_cols: str) -> DataFrame:
    # One row per state, rating or date and type: too few to justify range-partition sampling.
    return dataset.drop("end_date").coalesce(1).sortWithinPartitions(*sort_cols)
