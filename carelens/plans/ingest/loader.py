"""Load delivered files into the store. Loads are insert-only and idempotent."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from carelens.operators.keys import union_all
from carelens.plans.ingest import records, verdicts
from carelens.plans.ingest.records import FileSummaries, MalformedLines, Quarantine
from carelens.plans.ingest.verdicts import (
    DUPLICATE,
    INSERTED,
    REJECTED,
    LoadRule,
    DuplicatePolicy,
)
from carelens.runtime import run_concurrently, scratch_scope
from carelens.sources.feeds import (
    Delivery,
    FeedFormat,
    split_into_batches,
    read_lines,
    require_columns,
    require_dates,
)
from carelens.sources.files import Location
from carelens.sources.store import Store
from carelens.sources.table import Table

log = logging.getLogger(__name__)

_OUTCOMES_DIR = "verdicts"


class ParsedBatch(NamedTuple):
    """A batch of deliveries read together, with their lines and per-file summaries."""

    deliveries: list[Delivery]
    lines: DataFrame
    files: FileSummaries


class _StagedLoad(NamedTuple):
    table: Table
    folder: Location
    audit: DataFrame

    def commit(self) -> None:
        inserted_dir = self.folder / f"{_OUTCOMES_DIR}/outcome={INSERTED}"
        self.table.commit(
            inserted_dir if inserted_dir.exists() else inserted_dir.create()
        )
        self.folder.remove()


def load_weekly_files(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    location: str,
    first_per_key: bool = False,
) -> DataFrame:
    """Load capacity files into `weekly_info` and `geo` in date order, and return the audit.

    All of a file's lines for a new hospital week are loaded, because a health system reports one
    line per site. With `first_per_key`, only the first is loaded.
    """
    weekly_rule = (
        verdicts.WEEKLY_FIRST_PER_KEY_RULE if first_per_key else verdicts.WEEKLY_RULE
    )
    sorted_deliveries = sorted(deliveries, key=attrgetter("file_date"))
    return load_files(
        Store(spark, location), sorted_deliveries, (weekly_rule, verdicts.GEO_RULE)
    )


def load_quality_files(
    spark: SparkSession, deliveries: Sequence[Delivery], location: str
) -> DataFrame:
    """Load information files into `hospital` and `quality` in date order, and return the audit."""
    sorted_deliveries = sorted(deliveries, key=attrgetter("file_date"))
    return load_files(
        Store(spark, location), sorted_deliveries, verdicts.QUALITY_FEED_RULES
    )


def load_both_feeds(
    store: Store, weekly_files: Sequence[Delivery], quality_files: Sequence[Delivery]
) -> DataFrame:
    """Load both feeds concurrently and return the combined audit."""
    weekly_task = partial(load_weekly_files, store.spark, weekly_files, store.root.uri)
    quality_task = partial(
        load_quality_files, store.spark, quality_files, store.root.uri
    )
    return union_all(run_concurrently(store.spark, weekly_task, quality_task))


def parse_run(
    spark: SparkSession,
    run: list[Delivery],
    feed: FeedFormat,
    parsed: Sequence[ParsedBatch] = (),
) -> ParsedBatch:
    """Read and summarize a batch of deliveries, or reuse a matching batch from `parsed`."""
    for batch in parsed:
        if batch.deliveries == run:
            return batch
    lines = read_lines(spark, run, feed)
    names = {delivery.file_date: delivery.name for delivery in run}
    return ParsedBatch(
        run, lines, records.summarize_files(lines, feed, names, count_ids=True)
    )


def load_files(
    store: Store,
    deliveries: Sequence[Delivery],
    rules: Sequence[LoadRule],
    parsed: Sequence[ParsedBatch] = (),
) -> DataFrame:
    """Load one feed's files as if processed sequentially in the given order; return the audit.

    Batches already in `parsed` are not read again.
    """
    feed = rules[0].feed
    batches = split_into_batches(deliveries) or [[]]
    require_dates(deliveries, feed)
    # The first batch is validated on read, before anything is written.
    require_columns(store.spark, deliveries[len(batches[0]) :], feed)
    for rule in rules:
        store.table(rule.table).require()

    def load_batch(batch: list[Delivery]) -> DataFrame:
        with scratch_scope():
            _, lines, files = parse_run(store.spark, batch, feed, parsed)
            return load_lines(store, lines, rules, files=files)

    return union_all(map(load_batch, batches))


def log_commit(table_name: str) -> None:
    log.info("committed the new rows of %s", table_name)


def load_lines(
    store: Store,
    lines: DataFrame,
    rules: Sequence[LoadRule],
    file_names: Mapping[datetime.date, str] | None = None,
    after_commit: Callable[[str], None] = log_commit,
    files: FileSummaries | None = None,
) -> DataFrame:
    """Load lines from any number of complete files and return the counters per file and table.

    All tables are staged before any is committed, so a failure during the long staging phase
    changes no table. If the load stops between commits, rerunning the same call completes it. File
    summaries are computed here unless those from `parse_run` are passed as `files`.
    """
    feed = rules[0].feed
    if files is None:
        files = records.summarize_files(lines, feed, file_names, count_ids=True)
    MalformedLines(store, feed).keep(lines, files)
    well_formed = records.drop_malformed(lines)
    with scratch_scope():
        tasks = (
            partial(_stage_table_load, store, well_formed, files, rule)
            for rule in rules
        )
        staged_loads = run_concurrently(store.spark, *tasks)
    for load in staged_loads:
        load.commit()
        after_commit(load.table.spec.name)
    return union_all(load.audit for load in staged_loads).drop("checksum")


def _stage_table_load(
    store: Store, lines: DataFrame, files: FileSummaries, rule: LoadRule
) -> _StagedLoad:
    """Stage one table's new rows, and record its rejects and audit counters."""
    table_name = rule.table.name
    table = store.table(rule.table)
    hot_ids = records.get_hot_ids(lines, rule.feed, files)
    # The checksum is looked up by file date, so add it afterwards to avoid shuffling and sorting it.
    classified = records.with_checksum(
        verdicts.judge(lines, table.read(), rule, hot_ids), files
    )
    staging_dir = table.folder.new_staging_folder()
    staged_rows = _write_by_outcome(classified, rule, staging_dir / _OUTCOMES_DIR)
    rejects = verdicts.rejected(staged_rows).select("file_date", "reject.*")
    audit, _ = run_concurrently(
        store.spark,
        partial(records.record_audit, store, rule, staged_rows, files),
        partial(Quarantine(store, table_name).keep, rejects, files),
    )
    return _StagedLoad(table, staging_dir, audit)


def _write_by_outcome(
    classified: DataFrame, rule: LoadRule, folder: Location
) -> DataFrame:
    """Materialize rows partitioned by outcome. The inserted partition can be committed as is.

    Duplicates are not written individually. They compress so well that Spark, which splits input
    by byte size, would assign many millions of them to a single task to sort.
    """
    spec, outcome = rule.table, col("outcome")
    rows = classified.select(
        *(when(outcome == INSERTED, col(name)).alias(name) for name in spec.columns),
        *("file_date", "checksum", "outcome", "dropped_repeats"),
        when(outcome == REJECTED, struct("line_id", "raw", "bad_column")).alias(
            "reject"
        ),
    )
    if rule.repeats is DuplicatePolicy.IGNORED:
        grouped = rows.groupBy(
            *(name for name in rows.columns if name != "dropped_repeats")
        )
        rows = grouped.agg(expr("count(*) - 1 AS dropped_repeats"))
    else:
        rows = rows.filter(outcome != DUPLICATE)
    partition_cols = (
        ["outcome", spec.partition_by] if spec.partition_by else ["outcome"]
    )
    rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(
        folder.uri
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.pattern)
