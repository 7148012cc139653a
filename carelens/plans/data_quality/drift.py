"""Detect distribution drift between consecutive capacity files.

Swapped columns, unit changes and new suppression rules all pass cell-level validation, but they
shift a metric's histogram. The population stability index (PSI) measures that shift.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)

from carelens.functions import cells
from carelens.functions.measures import metric_name, meets_threshold
from carelens.plans.lines import unpivot_metric_values
from carelens.schemas import WEEKLY_FEED
from carelens.sources.datasets import scan

# Each histogram bin is twice as wide as the previous one, up to this value.
MAX_BINNED_VALUE = 4_096

# Lower bound on a bin's share, since an empty bin would make the PSI infinite.
MIN_BIN_SHARE = 1e-4

# The conventional PSI threshold for a major shift.
MAJOR_DRIFT_THRESHOLD = 0.25


def compute_file_drift(lines: DataFrame) -> DataFrame:
    """Compute each metric's `drift` (PSI) from the previous file, for every file but the first.

    Missing, unparseable and suppressed values each get their own bin. A single pass aggregates the
    lines into fixed-size histograms.
    """
    value = col("value")
    bin_index = (
        when(value.isNull(), -1)
        .when(cells.is_marked("value"), -2)
        .when(value < 0, -3)
        .otherwise(floor(log2(floor(least(value, lit(MAX_BINNED_VALUE))) + 1.5)))
    )
    counts = (
        unpivot_metric_values(lines)
        .groupBy("file_date", "place", bin_index.alias("class"))
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("file_date", "place"))
    histograms = (
        counts.withColumn("share", share)
        .groupBy("file_date", "place")
        .agg(map_from_entries(collect_list(struct("class", "share"))).alias("shares"))
    )
    metric_window = Window.partitionBy("place").orderBy("file_date")
    psi_terms = map_values(map_zip_with("shares", "earlier_shares", _psi_term))
    return (
        histograms.withColumn(
            "previous_file_date", lag("file_date").over(metric_window)
        )
        .withColumn("earlier_shares", lag("shares").over(metric_window))
        .filter("previous_file_date IS NOT NULL")
        .withColumn(
            "drift", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
        )
        .select("file_date", "previous_file_date", metric_name("place"), "drift")
        .withColumn("is_major", meets_threshold("drift", MAJOR_DRIFT_THRESHOLD))
    )


def weekly_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag capacity files in which a metric shows major drift from the previous file."""
    return compute_file_drift(scan(spark, data_dir, WEEKLY_FEED))


def _psi_term(_: Column, share: Column, earlier_share: Column) -> Column:
    current, previous = (
        greatest(x, lit(MIN_BIN_SHARE)) for x in (share, earlier_share)
    )
    return (current - previous) * log(current / previous)
