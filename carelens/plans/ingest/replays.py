"""Replay a data directory's archived feeds into a scratch store seeded from its tables.

A replay runs the real loads, including writes, to show their effect without modifying the original
tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelens.functions.measures import nan_to_null
from carelens.operators.keys import union_all
from carelens.plans.ingest import verdicts
from carelens.plans.ingest.loader import (
    load_lines,
    load_quality_files,
    load_weekly_files,
)
from carelens.plans.ingest.records import COUNTERS, Quarantine
from carelens.plans.ingest.verdicts import LoadRule
from carelens.runtime import run_concurrently, create_scratch_folder
from carelens.schemas import (
    GEO,
    HOSPITAL,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
    TableSpec,
)
from carelens.sources.datasets import scan
from carelens.sources.feeds import (
    QUALITY_CSV,
    WEEKLY_CSV,
    Delivery,
    FeedFormat,
    write_deliveries,
)
from carelens.sources.store import create_scratch_store
from carelens.sources.table import WRITE_ID_COLUMN


def restore_files(
    spark: SparkSession, data_dir: str, feed: FeedFormat
) -> list[Delivery]:
    """Restore an archived feed's CSV files to a scratch directory."""
    folder = create_scratch_folder(spark, feed.lines.name)
    return write_deliveries(scan(spark, data_dir, feed.lines), feed, folder.uri)


def restore_feeds(spark: SparkSession, folder: str) -> list[list[Delivery]]:
    """Run `restore_files` concurrently for a data directory's capacity and information files."""
    tasks = (
        partial(restore_files, spark, folder, feed)
        for feed in (WEEKLY_CSV, QUALITY_CSV)
    )
    return run_concurrently(spark, *tasks)


def load_weekly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the capacity files into the weekly and location tables, and audit each file."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO, GEO)
    audit = load_weekly_files(
        spark, restore_files(spark, data_dir, WEEKLY_CSV), store.root.uri
    )
    return audit.select("file_date", "table_name", *COUNTERS)


def load_quality_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the information files into the hospital and rating tables, and audit each file."""
    store = create_scratch_store(spark, data_dir, HOSPITAL, QUALITY)
    audit = load_quality_files(
        spark, restore_files(spark, data_dir, QUALITY_CSV), store.root.uri
    )
    return audit.select("file_date", "table_name", *COUNTERS)


def load_weekly_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned rows that the capacity files add to the weekly table."""
    loaded = _load_and_read_table(spark, data_dir, WEEKLY_FEED, verdicts.WEEKLY_RULE)
    return loaded.filter("is_new").drop("is_new")


def load_weekly_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rows added by loading only each capacity file's first line per key."""
    loaded = _load_and_read_table(
        spark, data_dir, WEEKLY_FEED, verdicts.WEEKLY_FIRST_PER_KEY_RULE
    )
    return loaded.filter("is_new").drop("is_new")


def load_hospital_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load capacity files and return the location table, keeping each hospital's first version."""
    loaded = _load_and_read_table(spark, data_dir, WEEKLY_FEED, verdicts.GEO_RULE)
    return loaded.withColumn("fips_code", nan_to_null("fips_code"))


def load_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load information files and return the hospital table, keeping the first version per key."""
    return _load_and_read_table(spark, data_dir, QUALITY_FEED, verdicts.HOSPITAL_RULE)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load information files, range-checking each rating, and return the rating history."""
    return _load_and_read_table(spark, data_dir, QUALITY_FEED, verdicts.RATING_RULE)


def quarantine_weekly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected capacity line with its invalid column and value."""
    return _load_and_read_rejects(
        spark, data_dir, WEEKLY_FEED, verdicts.WEEKLY_FEED_RULES
    )


def quarantine_quality_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected hospital or rating line with its invalid column and value."""
    return _load_and_read_rejects(
        spark, data_dir, QUALITY_FEED, verdicts.QUALITY_FEED_RULES
    )


def _load_and_read_table(
    spark: SparkSession, data_dir: str, feed: TableSpec, rule: LoadRule
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, rule.table)
    load_lines(store, scan(spark, data_dir, feed), [rule])
    table = store.table(rule.table)
    is_new = col(WRITE_ID_COLUMN) == table.last_write()
    return table.read_with_write().withColumn("is_new", is_new).drop(WRITE_ID_COLUMN)


def _load_and_read_rejects(
    spark: SparkSession, data_dir: str, feed: TableSpec, rules: tuple[LoadRule, ...]
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, *(rule.table for rule in rules))
    load_lines(store, scan(spark, data_dir, feed), rules)
    return union_all(Quarantine(store, rule.table.name).read() for rule in rules)
