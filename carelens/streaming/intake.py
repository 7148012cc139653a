"""Monitor the health of the capacity feed: its volume and the number of late or invalid lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, timestamp_seconds, unix_date, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from carelens.plans.data_quality.timeliness import DUE_DAYS
from carelens.plans.lines import delivered_weeks
from carelens.runtime import collect_summary, create_scratch_folder
from carelens.schemas import WEEKLY_FEED, TableSpec, build_schema
from carelens.sources.files import Location
from carelens.sources.table import Table
from carelens.streaming.arrivals import replay
from carelens.streaming.batches import BatchContext, build_foreach_batch_writer

SECONDS_PER_DAY = 86_400

# Maps each counter to the SQL predicate for the lines it counts.
COUNTERS = {
    "line_count": "true",
    "unusable_lines": "bad_column IS NOT NULL",
    "late_lines": f"datediff(file_date, collection_week) > {DUE_DAYS}",
    "future_lines": "collection_week > file_date",
}

FEED_HEALTH = TableSpec(
    "feed_health",
    build_schema(end_date=DateType(), **dict.fromkeys(COUNTERS, LongType())),
    key=("end_date",),
)


def keep_feed_health(lines: DataFrame, folder: Location) -> DataStreamWriter:
    """Maintain `FEED_HEALTH`: delivered line counts in sliding four-week windows ending on Fridays.

    No watermark is set, because it would drop lines from late-arriving files. The state is only one
    row per Friday, so start this stream with few shuffle partitions.
    """
    # Windows align to the Unix epoch, a Thursday in UTC. These are offset to start on Saturdays,
    # regardless of the session time zone.
    delivered_at = timestamp_seconds(
        unix_date("file_date").cast("long") * SECONDS_PER_DAY
    )
    sliding_window = window("delivered_at", "28 days", "7 days", startTime="2 days")
    end_date = expr(
        f"date_from_unix_date(int(unix_seconds(window.end) div {SECONDS_PER_DAY}) - 1)"
    )
    counts_df = (
        delivered_weeks(lines)
        .select(
            "file_date",
            "collection_week",
            "bad_column",
            delivered_at.alias("delivered_at"),
        )
        .groupBy(sliding_window)
        .agg(
            *(
                count_if(expr(predicate)).alias(name)
                for name, predicate in COUNTERS.items()
            )
        )
        .select(end_date.alias("end_date"), *COUNTERS)
    )

    def upsert_counts(batch: BatchContext, batch_df: DataFrame) -> None:
        updates_df = collect_summary(batch_df)
        unchanged_df = batch.before(FEED_HEALTH).join(
            updates_df, "end_date", "left_anti"
        )
        batch.replace(FEED_HEALTH, unchanged_df.unionByName(updates_df).coalesce(1))

    return build_foreach_batch_writer(
        counts_df, folder, [FEED_HEALTH], upsert_counts
    ).outputMode("update")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capacity files and return rolling counts that track feed volume and quality."""
    folder = create_scratch_folder(spark, FEED_HEALTH.name)
    replay(spark, data_dir, [WEEKLY_FEED], partial(keep_feed_health, folder=folder))
    return Table(folder, FEED_HEALTH).read()
