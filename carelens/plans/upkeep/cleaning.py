"""Normalize missing values and remove duplicates left in the weekly table by earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carelens.functions.dates import is_in_dates
from carelens.functions.measures import nan_to_null_columns, suppressed_to_null
from carelens.operators.reshape import aggregate_per_column
from carelens.operators.skew import SkewAwareWindow
from carelens.runtime import collect_summary, materialize
from carelens.schemas import METRICS, ORIGIN, WEEKLY_INFO
from carelens.sources.store import Store, create_scratch_store


def nullify_missing_markers(store: Store) -> DataFrame:
    """Set every NaN or negative metric to null, and return `values_cleared` per week and metric.

    Only the weeks that contain such a value are rewritten.
    """
    weekly = store.traced(WEEKLY_INFO)
    rows = weekly.read()
    cleared_counts = collect_summary(
        aggregate_per_column(
            rows,
            ["collection_week"],
            METRICS,
            "metric",
            values_cleared="count_if(isnan({0}) OR {0} < 0)",
        )
    )
    weeks = {
        row.collection_week
        for row in cleared_counts.filter("values_cleared > 0").collect()
    }
    if weeks:
        affected = rows.filter(is_in_dates("collection_week", weeks))
        weekly.replace(
            affected.withColumns(
                {metric: suppressed_to_null(metric) for metric in METRICS}
            ),
            weeks,
        )
    return cleared_counts


def remove_exact_duplicates(store: Store) -> DataFrame:
    """Deduplicate the weekly table and return the distinct rows with their number of `copies`.

    NaN is compared and written as null. Rows that share a key but differ in a metric are all kept.
    """
    weekly = store.traced(WEEKLY_INFO)
    rows = weekly.read().select(
        *WEEKLY_INFO.key, *nan_to_null_columns(*METRICS), *ORIGIN.names
    )
    # All rows with the same key come from the same source file.
    distinct = rows.groupBy(*WEEKLY_INFO.columns, "file_date", "checksum").agg(
        F.max("repaired_line").alias("repaired_line"), count("*").alias("copies")
    )
    deduplicated = materialize(distinct, "distinct-weeks")
    weekly.replace(deduplicated)
    return deduplicated.drop(*ORIGIN.names)


def clean_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing metrics in the weekly table to null, and profile the cleaned table."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO)
    cleared_counts = nullify_missing_markers(store)
    profile = aggregate_per_column(
        store.read(WEEKLY_INFO),
        ["collection_week"],
        METRICS,
        "metric",
        row_count="count(*)",
        null_count="count(*) - count({0})",
        metric_total="coalesce(sum({0}), 0)",
    )
    return cleared_counts.join(profile, ["collection_week", "metric"])


def remove_repeated_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the weekly table; `key_versions` > 1 flags conflicting keys."""
    deduplicated = remove_exact_duplicates(
        create_scratch_store(spark, data_dir, WEEKLY_INFO)
    )
    return (
        SkewAwareWindow.of(deduplicated, WEEKLY_INFO.key)
        .with_aggregate("key_versions", count("*"))
        .rows()
    )
