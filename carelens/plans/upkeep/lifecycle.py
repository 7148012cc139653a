"""Rebuild a store, and verify store setup, reset and teardown in scratch space."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DoubleType

from carelens.functions.measures import nan_to_null
from carelens.operators.keys import union_all
from carelens.plans.ingest.loader import load_both_feeds
from carelens.plans.ingest.replays import restore_feeds
from carelens.runtime import run_concurrently, create_scratch_folder, create_small_df
from carelens.schemas import REPORT_RUNS, STORE_TABLES, TableSpec
from carelens.sources.datasets import scan
from carelens.sources.feeds import (
    QUALITY_CSV,
    WEEKLY_CSV,
    Delivery,
    require_columns,
    require_dates,
)
from carelens.sources.store import PartialTeardown, Store, set_up_store, tear_down_store
from carelens.sources.table import Table

log = logging.getLogger(__name__)


def describe_columns(table: Table) -> DataFrame:
    """Read the table and return each column's position, type and count of non-missing values."""
    rows = table.read()
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("rows_stored"),
            F.count(
                nan_to_null(field.name)
                if field.dataType == DoubleType()
                else field.name
            ).alias("values_stored"),
        )
        for position, field in enumerate(rows.schema, start=1)
    ]
    profile = rows.select(array(*column_stats).alias("columns"))
    return profile.select(lit(table.spec.name).alias("table_name"), inline("columns"))


def rebuild_store(
    spark: SparkSession,
    location: str,
    weekly_files: Sequence[Delivery],
    quality_files: Sequence[Delivery],
) -> DataFrame:
    """Tear down, recreate and reload a store, and return each table's row count at each step.

    `bytes_left` > 0 indicates a partial teardown: files written by another process are no longer
    part of the table but are left for their owner to delete. Nothing is removed if a table is
    missing or an input file lacks a date or a required column.
    """
    store = Store(spark, location)
    for files, feed in ((weekly_files, WEEKLY_CSV), (quality_files, QUALITY_CSV)):
        require_dates(files, feed)
        require_columns(spark, files, feed)

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, *(store.read(spec).count for spec in STORE_TABLES)
        )

    rows_before = count_rows()
    try:
        tear_down_store(spark, location)
    except PartialTeardown as error:
        log.warning(
            "partial teardown: %d bytes of the old tables remain", error.bytes_left
        )
    bytes_left = [store.table(spec).folder.size() for spec in STORE_TABLES]
    set_up_store(spark, location)
    rows_when_created = count_rows()
    load_both_feeds(store, weekly_files, quality_files)
    table_names = [spec.name for spec in STORE_TABLES]
    return create_small_df(
        spark,
        zip(
            table_names,
            rows_before,
            bytes_left,
            rows_when_created,
            count_rows(),
            strict=True,
        ),
        "table_name string, rows_before bigint, bytes_left bigint, rows_when_created bigint,"
        " rows_reloaded bigint",
    )


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a store, and check that a second setup fails and leaves it intact."""
    store = set_up_store(spark, create_scratch_folder(spark, "store").uri)

    def count_and_populate(spec: TableSpec) -> int:
        rows_when_created = store.read(spec).count()
        store.table(spec).append(scan(spark, data_dir, spec))
        return rows_when_created

    counts = run_concurrently(
        spark, *(partial(count_and_populate, spec) for spec in STORE_TABLES)
    )
    second_setup_failed = _raises(
        FileExistsError, partial(set_up_store, spark, store.root.uri)
    )
    profiles = union_all(
        describe_columns(store.table(spec)).withColumn("rows_when_created", lit(count))
        for spec, count in zip(STORE_TABLES, counts, strict=True)
    )
    return profiles.selectExpr(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "bigint(rows_when_created) AS rows_when_created",
        "rows_stored",
        "values_stored",
        f"{second_setup_failed} AS second_setup_failed",
    )


def drop_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that teardown drops only a populated store's four tables, and fails if repeated."""
    store = set_up_store(spark, create_scratch_folder(spark, "store").uri)
    store.table(REPORT_RUNS).create()
    tables = [store.table(spec) for spec in (*STORE_TABLES, REPORT_RUNS)]

    def populate_and_count(table: Table) -> int:
        table.append(scan(spark, data_dir, table.spec))
        return table.read().count()

    counts_before = run_concurrently(
        spark, *(partial(populate_and_count, table) for table in tables)
    )
    tear_down_store(spark, store.root.uri)
    second_teardown_failed = _raises(
        FileNotFoundError, partial(tear_down_store, spark, store.root.uri)
    )
    results = []
    for table, rows_before in zip(tables, counts_before, strict=True):
        exists = table.folder.exists()
        rows_after = table.read().count() if exists else None
        results.append(
            (table.spec.name, rows_before, exists, rows_after, second_teardown_failed)
        )
    return create_small_df(
        spark,
        results,
        "table_name string, rows_before bigint, exists_after boolean, rows_after bigint,"
        " second_teardown_failed boolean",
    )


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and load a store, rebuild it from the feed files alone, and return row counts."""
    store = set_up_store(spark, create_scratch_folder(spark, "store").uri)

    def populate(spec: TableSpec) -> None:
        store.table(spec).append(scan(spark, data_dir, spec))

    populate_actions = (partial(populate, spec) for spec in STORE_TABLES)
    files, *_ = run_concurrently(
        spark, partial(restore_feeds, spark, data_dir), *populate_actions
    )
    load_both_feeds(store, *files)
    return rebuild_store(spark, store.root.uri, *files)


def _raises(error_type: type[Exception], action: Callable[[], object]) -> bool:
    try:
        action()
    except error_type:
        return True
    return False
