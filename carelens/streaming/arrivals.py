"""File archiving and replay for the streaming jobs.

Incoming files are appended, as lines of text, to their feed's archive table in the store:
`weekly_feed` or `quality_feed`. Any number of streams can read from an archive.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from carelens.functions.dates import is_in_dates
from carelens.plans.ingest.records import lookup_file_field, summarize_files
from carelens.runtime import run_concurrently, create_scratch_folder, scratch_scope
from carelens.schemas import TableSpec, build_schema
from carelens.sources.datasets import scan
from carelens.sources.feeds import (
    CORRUPT_RECORD_SCHEMA,
    QUALITY_CSV,
    WEEKLY_CSV,
    Delivery,
    FeedFormat,
    split_into_batches,
    read_lines,
    require_dates,
)
from carelens.sources.files import Location
from carelens.sources.store import Store
from carelens.sources.table import Table

# Files received together, in date order, share an `arrival` number. The number also prefixes their
# line ids, so a second file for the same date sorts after the first.
_ARRIVAL_SCHEMA = build_schema(
    arrival=LongType(), file_name=StringType(), checksum=StringType()
)
_IDS_PER_ARRIVAL = 10**12

REPLAY_BATCHES = 3

# Lower bound for `maxRecordsPerFile`, to avoid writing many small files.
MIN_PART_LINES = 20_000


def get_archive_table(store: Store, feed: FeedFormat) -> Table:
    """Get or create the table of all lines received for a feed, including malformed ones."""
    return store.table(
        feed.lines.extended(CORRUPT_RECORD_SCHEMA).extended(_ARRIVAL_SCHEMA)
    ).create_if_absent()


def receive(
    store: Store, deliveries: Sequence[Delivery], feed: FeedFormat
) -> list[Delivery]:
    """Archive the deliveries in the given order, regardless of date, and return the new ones.

    A file is skipped as a duplicate only if its dates and lines exactly match an archived file.
    """
    require_dates(deliveries, feed)
    with scratch_scope():
        return [
            delivery
            for batch in split_into_batches(deliveries)
            for delivery in _archive_deliveries(store, batch, feed)
        ]


def iter_arrivals(lines: DataFrame) -> Iterator[tuple[DataFrame, dict]]:
    """Yield each arrival's archived lines and its file names keyed by date, in arrival order."""
    if "arrival" not in lines.columns:
        yield lines, {}
        return
    files = lines.select("arrival", "file_date", "file_name").distinct().collect()
    for arrival_id in sorted({file.arrival for file in files}):
        file_names = {
            file_date: name
            for arrival, file_date, name in files
            if arrival == arrival_id
        }
        arrival_df = lines.filter(col("arrival") == arrival_id).drop(
            *_ARRIVAL_SCHEMA.names
        )
        yield arrival_df.withColumn(
            "line_id", col("line_id") % _IDS_PER_ARRIVAL
        ), file_names


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[TableSpec],
    build_writer: Callable[..., DataStreamWriter],
    waves: int = REPLAY_BATCHES,
) -> None:
    """Replay a data folder's archived feeds through a job that takes one stream per feed.

    Files are replayed in load order, split into `waves` batches. The job stops after each batch
    and restarts from its checkpoint for the next.
    """
    folder = create_scratch_folder(spark, "replay")
    archives = [Table(folder, feed).create() for feed in feeds]
    staging_tasks = (
        partial(_stage_replay_batches, archive, data_dir, waves) for archive in archives
    )
    for batch_dirs in zip(*run_concurrently(spark, *staging_tasks), strict=True):
        for archive, staging_dir in zip(archives, batch_dirs, strict=True):
            archive.commit(staging_dir)
        run_until_caught_up(build_writer(*(archive.stream() for archive in archives)))


def _archive_deliveries(
    store: Store, deliveries: list[Delivery], feed: FeedFormat
) -> list[Delivery]:
    lines = read_lines(store.spark, deliveries, feed)
    archive = get_archive_table(store, feed)
    files = summarize_files(
        lines, feed, {delivery.file_date: delivery.name for delivery in deliveries}
    )
    archived_df = archive.read().filter(is_in_dates("file_date", files))
    archived_checksums = {
        checksum for (checksum,) in archived_df.select("checksum").distinct().collect()
    }
    new_dates = [
        file_date
        for file_date, file in files.items()
        if file.checksum not in archived_checksums
    ]
    if new_dates:
        arrival_id = archive.last_write() + 1
        archive_columns = {
            "arrival": lit(arrival_id),
            "line_id": col("line_id") + arrival_id * _IDS_PER_ARRIVAL,
            "file_name": lookup_file_field(files, "name"),
            "checksum": lookup_file_field(files, "checksum"),
            **dict.fromkeys(feed.extra, lit(None)),
        }
        archive.append(
            lines.filter(is_in_dates("file_date", new_dates)).withColumns(
                archive_columns
            )
        )
    return [delivery for delivery in deliveries if delivery.file_date in new_dates]


def _stage_replay_batches(archive: Table, data_dir: str, waves: int) -> list[Location]:
    """Stage a data folder's lines for an archive, in batches with roughly equal file counts."""
    spark = archive.spark
    lines = scan(spark, data_dir, archive.spec).drop(
        *WEEKLY_CSV.extra, *QUALITY_CSV.extra
    )
    line_counts = sorted(map(tuple, lines.groupBy("file_date").count().collect()))

    def stage_batch(index: int) -> Location:
        counts_by_date = dict(
            line_counts[
                len(line_counts)
                * index
                // waves : len(line_counts)
                * (index + 1)
                // waves
            ]
        )
        staging_dir = archive.folder.new_staging_folder()
        if counts_by_date:
            # Write enough part files to keep all cores busy, regardless of the write task count.
            rows_per_file = (
                sum(counts_by_date.values()) // spark.sparkContext.defaultParallelism
            )
            writer = lines.filter(is_in_dates("file_date", counts_by_date)).write.mode(
                "append"
            )
            writer.option(
                "maxRecordsPerFile", max(rows_per_file, MIN_PART_LINES)
            ).parquet(staging_dir.uri)
        return staging_dir

    return run_concurrently(
        spark, *(partial(stage_batch, index) for index in range(waves))
    )
