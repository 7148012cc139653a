"""Ingest files moved into an inbox folder, in arrival order.

Capacity files may be anywhere in the inbox; information files go under a `snapshot_date=<day>`
subfolder. A folder whose name ends in `.csv` is a single multi-part delivery. Files may arrive
late, arrive twice, or share a date. A file that cannot be loaded at all is recorded in
`REJECTED_FILES` with the reason, and the stream continues.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from carelens.plans.ingest.loader import load_files
from carelens.plans.ingest.verdicts import get_load_rules
from carelens.runtime import run_concurrently, create_small_df
from carelens.schemas import TableSpec, build_schema
from carelens.sources.feeds import Delivery, FeedError, split_into_batches
from carelens.sources.files import Location
from carelens.sources.store import Store
from carelens.sources.table import Table
from carelens.streaming.arrivals import receive
from carelens.streaming.batches import BatchContext, build_foreach_batch_writer

LOADING, ARCHIVING = "inbox-load", "inbox-archive"

FILES_PER_BATCH = 10_000

REJECTED_FILES = TableSpec(
    "refused_files", build_schema(path=StringType(), reason=StringType()), ("path",)
)

DeliveryHandler = Callable[[list[Delivery]], object]


def keep_store_loaded(
    store: Store, inbox: str, multi_line: bool = True
) -> DataStreamWriter:
    """Build a stream writer that loads each delivery the same way as a manual load."""

    def load_deliveries(deliveries: list[Delivery]) -> None:
        load_files(store, deliveries, get_load_rules(deliveries[0].feed))

    return _watch_inbox(
        store.stream_folder(LOADING), inbox, load_deliveries, multi_line
    )


def keep_archived(
    store: Store, inbox: str, multi_line: bool = True
) -> DataStreamWriter:
    """Build a stream writer that archives each delivery for downstream streams to read."""

    def archive_deliveries(deliveries: list[Delivery]) -> None:
        receive(store, deliveries, deliveries[0].feed)

    return _watch_inbox(
        store.stream_folder(ARCHIVING), inbox, archive_deliveries, multi_line
    )


def refused_files(store: Store, stream_name: str = LOADING) -> DataFrame:
    """Return the `path` and `reason` for each delivery rejected by the given inbox stream."""
    return Table(store.stream_folder(stream_name), REJECTED_FILES).read()


def _watch_inbox(
    folder: Location, inbox: str, take: DeliveryHandler, multi_line: bool
) -> DataStreamWriter:
    """Stream only file paths, since streaming rows would lose each file's header and line order."""
    spark = folder.spark
    # Raise `maxFileAge`: by default Spark ignores files over a week older than the newest one.
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, ignoreMissingFiles=True, maxFileAge="36500d")
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(Location(spark, inbox).pattern)
    )
    delivery_path = regexp_replace("path", r"(?<=\.csv)/[^/]+\z", "").alias("path")

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        paths_df = batch_df.groupBy("path").agg(F.max("modificationTime").alias("time"))
        deliveries_by_feed, rejections = {}, []
        for path, _ in sorted(paths_df.collect(), key=lambda row: (row.time, row.path)):
            try:
                delivery = Delivery.of(path, multi_line=multi_line)
                deliveries_by_feed.setdefault(delivery.feed.lines.name, []).append(
                    delivery
                )
            except FeedError as error:
                rejections.append((path, str(error)))
        tasks = (
            partial(_process_deliveries, take, deliveries)
            for deliveries in deliveries_by_feed.values()
        )
        rejections = sum(run_concurrently(spark, *tasks), rejections)
        if rejections:
            batch.append(
                REJECTED_FILES,
                create_small_df(spark, rejections, REJECTED_FILES.schema).coalesce(1),
            )

    return build_foreach_batch_writer(
        file_stream.select(delivery_path, "modificationTime"),
        folder,
        [REJECTED_FILES],
        process_batch,
    )


def _process_deliveries(
    take: DeliveryHandler, deliveries: list[Delivery]
) -> list[tuple[str, str]]:
    """Process deliveries in order, bisecting failed batches; return rejected paths and reasons."""
    rejections = []
    for batch in split_into_batches(deliveries):
        try:
            take(batch)
        except FeedError as error:
            if mid := len(batch) // 2:
                rejections += _process_deliveries(
                    take, batch[:mid]
                ) + _process_deliveries(take, batch[mid:])
            else:
                rejections.append((batch[0].path, str(error)))
    return rejections
