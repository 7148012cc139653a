"""Publish reports from a data directory to a scratch store and read back the results."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelens.functions.dates import DEFAULT_END_DATE
from carelens.operators.keys import repeated_keys
from carelens.operators.skew import salted_join
from carelens.plans.ingest.replays import restore_feeds
from carelens.plans.report.publishing import (
    Report,
    build_report_from_files,
    publish,
    publish_requests,
    diff_report_cells,
)
from carelens.plans.upkeep.corrections import (
    merge_hospitals,
    merge_ratings,
    merge_weekly,
)
from carelens.plans.weeks import filter_trailing_window
from carelens.runtime import materialize, run_concurrently, create_scratch_folder
from carelens.schemas import (
    HOSPITAL,
    QUALITY,
    QUALITY_FEED,
    REPORT_RUNS,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan
from carelens.sources.store import create_scratch_store

REPORT_NAME = "hospital_report"


def publish_report(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Publish all seven datasets from the stored tables and return every published value."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO, HOSPITAL, QUALITY)
    publish(store, REPORT_NAME, end_date)
    return Report.named(store, REPORT_NAME).cells()


def publish_requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every report in `report_runs` and return each run's counts and top-ranked states."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO, HOSPITAL, QUALITY)
    return publish_requests(store, scan(spark, data_dir, REPORT_RUNS))


def feeds_to_report(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Rebuild a store from only the feeds' CSV files and return every value in its report."""
    weekly_files, quality_files = restore_feeds(spark, data_dir)
    location = create_scratch_folder(spark, "store").uri
    report = build_report_from_files(
        spark, weekly_files, quality_files, location, REPORT_NAME, end_date
    )
    return report.cells()


def report_after_corrections(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Return the published values that would change if both feeds' corrections were merged.

    Merging also deduplicates by hospital and week. `only_from_repeats` flags the values that
    would not change if stored rows with duplicate keys were left untouched.
    """
    merged_store = create_scratch_store(spark, data_dir, WEEKLY_INFO, HOSPITAL, QUALITY)
    baseline_cells, *_ = run_concurrently(
        spark,
        partial(publish_report, spark, data_dir, end_date),
        partial(merge_weekly, merged_store, scan(spark, data_dir, WEEKLY_FEED)),
        partial(merge_hospitals, merged_store, scan(spark, data_dir, QUALITY_FEED)),
        partial(merge_ratings, merged_store, scan(spark, data_dir, QUALITY_FEED)),
    )

    def publish_with_duplicates() -> DataFrame:
        original_rows = filter_trailing_window(
            scan(spark, data_dir, WEEKLY_INFO), end_date
        )
        merged_rows = filter_trailing_window(merged_store.read(WEEKLY_INFO), end_date)
        duplicate_keys = materialize(
            repeated_keys(original_rows, WEEKLY_INFO.key), "repeated-keys"
        )
        duplicate_rows = salted_join(
            original_rows, duplicate_keys, WEEKLY_INFO.key, "left_semi"
        )
        unique_rows = salted_join(
            merged_rows, duplicate_keys, WEEKLY_INFO.key, "left_anti"
        )
        comparison_store = create_scratch_store(
            spark, merged_store.root.uri, HOSPITAL, QUALITY
        )
        comparison_store.table(WEEKLY_INFO).create().append(
            duplicate_rows.unionByName(unique_rows)
        )
        return publish_report(spark, comparison_store.root.uri, end_date)

    corrected_cells, cells_with_duplicates = run_concurrently(
        spark,
        partial(publish_report, spark, merged_store.root.uri, end_date),
        publish_with_duplicates,
    )
    join_keys = ["dataset", "row_key", "measure"]
    diff_without_dedup = diff_report_cells(
        baseline_cells, cells_with_duplicates
    ).selectExpr(*join_keys, "false AS only_from_repeats")
    diff = diff_report_cells(baseline_cells, corrected_cells).join(
        diff_without_dedup, join_keys, "left"
    )
    return diff.fillna({"only_from_repeats": True})
