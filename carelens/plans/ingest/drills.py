"""Recovery drills: verify on real data that loads are restartable and idempotent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from carelens.operators.keys import distinct_dates, union_all
from carelens.plans.ingest.loader import load_lines
from carelens.plans.ingest.records import COUNTERS
from carelens.plans.ingest.verdicts import (
    QUALITY_FEED_RULES,
    WEEKLY_FEED_RULES,
    LoadRule,
)
from carelens.runtime import run_concurrently
from carelens.schemas import QUALITY_FEED, STORE_TABLES, WEEKLY_FEED
from carelens.sources.datasets import scan
from carelens.sources.store import Store, create_scratch_store

FEEDS = ((WEEKLY_FEED, WEEKLY_FEED_RULES), (QUALITY_FEED, QUALITY_FEED_RULES))


class SimulatedCrash(Exception):
    """Raised to simulate a crash between a load's two table commits."""


def load_with_simulated_crash(
    store: Store, lines: DataFrame, rules: tuple[LoadRule, ...]
) -> None:
    """Load up to the middle file and raise `SimulatedCrash` after its first table commit."""

    def raise_crash(table_name: str) -> None:
        raise SimulatedCrash(f"stopped after writing {table_name}")

    file_dates = distinct_dates(lines, "file_date")
    if file_dates:
        crash_date = file_dates[(len(file_dates) - 1) // 2]
        load_lines(store, lines.filter(col("file_date") < crash_date), rules)
        load_lines(
            store,
            lines.filter(col("file_date") == crash_date),
            rules,
            after_commit=raise_crash,
        )


def summarize_store(store: Store) -> DataFrame:
    """Count rows and distinct hospitals per table and, where applicable, per date partition."""
    keys = union_all(
        store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.partition_by or 'date(NULL)'} AS stored_date",
            "hospital_pk",
        )
        for spec in STORE_TABLES
    )
    return keys.groupBy("table_name", "stored_date").agg(
        count("*").alias("row_count"), count_distinct("hospital_pk").alias("hospitals")
    )


def resume_stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash both loads between a file's table commits, restart them, and summarize the store."""
    location = create_scratch_store(spark, data_dir, *STORE_TABLES).root.uri

    def crash_and_restart(lines: DataFrame, rules: tuple[LoadRule, ...]) -> None:
        try:
            load_with_simulated_crash(Store(spark, location), lines, rules)
        except SimulatedCrash:
            # The restart reprocesses all files and relies only on persisted state.
            load_lines(Store(spark, location), lines, rules)

    run_concurrently(
        spark,
        *(
            partial(crash_and_restart, scan(spark, data_dir, feed), rules)
            for feed, rules in FEEDS
        ),
    )
    return summarize_store(Store(spark, location))


def reload_loaded_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file twice and return the second run's counters, which must show no inserts."""
    store = create_scratch_store(spark, data_dir, *STORE_TABLES)

    def load_twice(lines: DataFrame, rules: tuple[LoadRule, ...]) -> DataFrame:
        load_lines(store, lines, rules)
        return load_lines(store, lines, rules)

    audits = run_concurrently(
        spark,
        *(
            partial(load_twice, scan(spark, data_dir, feed), rules)
            for feed, rules in FEEDS
        ),
    )
    row_counts = union_all(
        store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS rows_stored"
        )
        for spec in STORE_TABLES
    )
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*COUNTERS, "rows_stored")
    )
    combined = union_all(audits).unionByName(row_counts, allowMissingColumns=True)
    return combined.groupBy("table_name").agg(*totals)
