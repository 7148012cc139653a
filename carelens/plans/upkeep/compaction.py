"""Compact the small files that incremental loads and late-arriving rows leave in the store."""

import datetime
import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    input_file_block_length,
    input_file_block_start,
    input_file_name,
    lit,
)

from carelens.functions.dates import is_in_dates
from carelens.functions.measures import nan_to_null, total
from carelens.operators.keys import distinct_dates, union_all
from carelens.plans.ingest.loader import load_lines
from carelens.plans.ingest.verdicts import get_load_rules
from carelens.runtime import collect_summary, run_concurrently, create_small_df
from carelens.schemas import COVID_BEDS, STORE_TABLES, WEEKLY_INFO, TableSpec
from carelens.sources.datasets import scan
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV, FeedFormat
from carelens.sources.files import Location
from carelens.sources.store import Store, create_scratch_store
from carelens.sources.table import WRITE_ID_COLUMN, Table

TARGET_FILE_BYTES = 128 * 2**20

# A partition is compacted once it reaches this multiple of its target file count, so that a single
# late-arriving row does not trigger a rewrite of a large partition.
EXCESS_FILES_FACTOR = 1.5

SIMULATED_LOADS = 3


def get_file_stats(table: Table) -> DataFrame:
    """Return the number of `files` and `bytes` per `stored_date` (null if unpartitioned)."""
    block_end = input_file_block_start() + input_file_block_length()
    per_date_and_file = (
        table.read()
        .select(
            _partition_date(table.spec),
            input_file_name().alias("file"),
            block_end.alias("end"),
        )
        .groupBy("stored_date", "file")
        .agg(count("*").alias("held"), F.max("end").alias("end"))
    )
    # A file imported into the store may span many dates, so prorate its size by row count.
    file_window = Window.partitionBy("file")
    prorated_bytes = (
        col("held") / F.sum("held").over(file_window) * F.max("end").over(file_window)
    )
    per_date = per_date_and_file.withColumn("bytes", prorated_bytes).groupBy(
        "stored_date"
    )
    return collect_summary(
        per_date.agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def compact_table(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions with too many files, and return `files_before` and `files_after` per date.

    Files are replaced atomically. Compacted data may shrink enough to qualify for another pass, so
    this repeats until no partition qualifies, which makes the call idempotent.
    """
    before = after = get_file_stats(table)
    while target_counts := _compute_target_file_counts(after, target_bytes):
        _rewrite_partitions(table, target_counts)
        after = get_file_stats(table)
    counts = (
        before.selectExpr("stored_date", "files AS files_before"),
        after.selectExpr("stored_date", "files AS files_after"),
    )
    return _null_safe_join(*counts, keys=["stored_date"])


def compact_tables(
    spark: SparkSession, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the store's four tables, and return file counts per table and date."""

    def compact(spec: TableSpec) -> DataFrame:
        counts = compact_table(Store(spark, location).traced(spec), target_bytes)
        return counts.select(lit(spec.name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *(partial(compact, spec) for spec in STORE_TABLES))
    )


def find_obsolete_folders(table: Table) -> list[Location]:
    """Return the write and partition folders superseded by rewrites, which are safe to delete."""
    write_ids, replaced_by, _ = table.require()
    folders = table.replaced_writes()
    for write_id in write_ids:
        write_folder = table.folder / f"{WRITE_ID_COLUMN}={write_id}"
        superseded = (
            name
            for name in write_folder.names()
            if replaced_by.get(name.split("=")[-1], 0) > write_id
        )
        folders += [write_folder / name for name in superseded]
    return folders


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds in batches, compact the store, and count rows and files per date."""
    store = create_scratch_store(spark, data_dir, *STORE_TABLES)

    def load_in_batches(feed: FeedFormat) -> None:
        lines = scan(spark, data_dir, feed.lines)
        file_dates = distinct_dates(lines, "file_date")
        batch_size = len(file_dates) // SIMULATED_LOADS + 1
        for start in range(0, len(file_dates), batch_size):
            batch = lines.filter(
                is_in_dates("file_date", file_dates[start : start + batch_size])
            )
            load_lines(store, batch, get_load_rules(feed))

    def summarize_table(spec: TableSpec) -> DataFrame:
        covid_beds = (
            total(nan_to_null(COVID_BEDS))
            if spec is WEEKLY_INFO
            else expr("double(NULL)")
        )
        per_date = store.read(spec).groupBy(
            lit(spec.name).alias("table_name"), _partition_date(spec)
        )
        return per_date.agg(
            count("*").alias("row_count"),
            count_distinct("hospital_pk").alias("hospitals"),
            covid_beds.alias("covid_beds"),
        )

    run_concurrently(
        spark, *(partial(load_in_batches, feed) for feed in (WEEKLY_CSV, QUALITY_CSV))
    )
    file_counts = compact_tables(spark, store.root.uri)
    row_stats = union_all(map(summarize_table, STORE_TABLES))
    return _null_safe_join(row_stats, file_counts, keys=["table_name", "stored_date"])


def _compute_target_file_counts(
    file_stats: DataFrame, target_bytes: int
) -> dict[datetime.date | None, int]:
    """Return the target file count for each partition that needs compaction."""
    counts = (
        (day, current, math.ceil(size / target_bytes))
        for day, current, size in file_stats.collect()
    )
    return {
        day: target
        for day, current, target in counts
        if current >= EXCESS_FILES_FACTOR * target
    }


def _rewrite_partitions(
    table: Table, target_counts: dict[datetime.date | None, int]
) -> None:
    """Repartition each date's rows round-robin across dedicated tasks that write one file each."""
    rows = table.read()
    partition_column = table.spec.partition_by
    task_ranges, num_tasks = [], 0
    for day, num_files in target_counts.items():
        task_ranges.append((day, num_tasks, num_files))
        num_tasks += num_files
    # Use a broadcast join: a CASE over years of dates would be too large for the JVM to compile.
    task_lookup = broadcast(
        create_small_df(table.spark, task_ranges, "day date, first_task int, tasks int")
    )
    if partition_column:
        rows = rows.filter(is_in_dates(partition_column, target_counts)).join(
            task_lookup, col(partition_column) == col("day")
        )
    else:
        rows = rows.crossJoin(task_lookup)
    task_id = expr("first_task + int(monotonically_increasing_id() % tasks)")
    repartitioned = (
        rows.withColumn("task", task_id)
        .drop(*task_lookup.columns)
        .repartitionById(num_tasks, "task")
    )
    overwrite_scope = {"dates": target_counts} if partition_column else {"since": 0}
    table.commit(table.stage(repartitioned, rebalance=False), **overwrite_scope)


def _partition_date(spec: TableSpec) -> Column:
    return expr(spec.partition_by or "date(NULL)").alias("stored_date")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two summaries on keys that may be null."""
    combined = left.unionByName(right, allowMissingColumns=True)
    aggregates = (
        F.max(name).alias(name) for name in combined.columns if name not in keys
    )
    return combined.groupBy(*keys).agg(*aggregates)
