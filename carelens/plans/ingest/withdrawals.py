"""Roll back the load of a file that was delivered in error.

Every loaded row records its source file, so the file's rows can be identified even after
compaction. Only lines from other files that match the withdrawn keys are reclassified.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carelens.functions.dates import is_in_dates
from carelens.operators.dated import prune_to_batch
from carelens.operators.keys import distinct_dates, union_all
from carelens.operators.skew import can_broadcast, salted_join
from carelens.plans.ingest import verdicts
from carelens.plans.ingest.loader import ParsedBatch, load_files, parse_run
from carelens.plans.ingest.records import (
    FileSummaries,
    Quarantine,
    get_hot_ids,
    get_well_formed_lines,
)
from carelens.plans.ingest.replays import restore_files
from carelens.plans.ingest.verdicts import LoadRule
from carelens.runtime import materialize, run_concurrently, create_small_df
from carelens.schemas import TableSpec
from carelens.sources.feeds import (
    QUALITY_CSV,
    WEEKLY_CSV,
    Delivery,
    FeedFormat,
    split_into_batches,
)
from carelens.sources.store import Store, create_scratch_store
from carelens.sources.table import WRITE_ID_COLUMN

# Each withdrawn file has a subdirectory here, named after its checksum. It holds lines that were
# classified as duplicates before the withdrawal and are now rejected.
WITHDRAWN = "withdrawn"

_OUTCOME_SCHEMA = (
    "table_name string, hospital_pk string, key_date date, rows_removed bigint, rows_now bigint,"
    " supplied_by date"
)


def list_withdrawn_checksums(store: Store) -> list[str]:
    """Return the checksums of all withdrawn files."""
    return (store.records() / WITHDRAWN).names()


def withdraw_file(
    store: Store,
    deliveries: Sequence[Delivery],
    wrong: Delivery,
    parsed: Sequence[ParsedBatch] = (),
) -> DataFrame:
    """Roll back `wrong` as if it had never been loaded. `deliveries` is its feed in load order.

    Returns each key the file had inserted, with `rows_removed`, `rows_now` and the replacement
    file's date in `supplied_by`. Each table is updated atomically, so rerunning the call completes
    an interrupted withdrawal, and further calls are no-ops. Batches already in `parsed` are not
    read again.
    """
    all_deliveries = deliveries if wrong in deliveries else [*deliveries, wrong]
    parse = partial(parse_run, store.spark, feed=wrong.feed, parsed=parsed)
    batches = run_concurrently(
        store.spark,
        *(partial(parse, batch) for batch in split_into_batches(all_deliveries)),
    )
    checksum = next(
        batch.files[wrong.file_date].checksum
        for batch in batches
        if wrong in batch.deliveries
    )
    marker_dir = store.records() / f"{WITHDRAWN}/{checksum}"
    if not marker_dir.exists():
        marker_dir.create()
    is_active = ~col("checksum").isin(list_withdrawn_checksums(store))
    other_batches = [
        (get_well_formed_lines(batch.lines, batch.files).filter(is_active), batch.files)
        for batch in batches
        if batch.deliveries != [wrong]
    ]
    rules = verdicts.get_load_rules(wrong.feed)
    tasks = (
        partial(_withdraw_from_table, store, checksum, other_batches, rule)
        for rule in rules
    )
    return union_all(run_concurrently(store.spark, *tasks))


def withdraw_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, withdraw each feed's middle file, and summarize the affected keys."""

    def load_and_withdraw(feed: FeedFormat) -> DataFrame:
        rules = verdicts.get_load_rules(feed)
        files = restore_files(spark, data_dir, feed)
        if not files:
            return create_small_df(spark, [], _OUTCOME_SCHEMA)
        store = create_scratch_store(spark, data_dir, *(rule.table for rule in rules))
        parsed = [parse_run(spark, batch, feed) for batch in split_into_batches(files)]
        load_files(store, files, rules, parsed)
        return withdraw_file(store, files, files[(len(files) - 1) // 2], parsed)

    tasks = (partial(load_and_withdraw, feed) for feed in (WEEKLY_CSV, QUALITY_CSV))
    return union_all(run_concurrently(spark, *tasks))


def _withdraw_from_table(
    store: Store,
    checksum: str,
    others: list[tuple[DataFrame, FileSummaries]],
    rule: LoadRule,
) -> DataFrame:
    spec, table = rule.table, store.traced(rule.table)
    stored = table.read()
    is_withdrawn = col("checksum").eqNullSafe(checksum)
    removed_counts = (
        stored.filter(is_withdrawn)
        .groupBy(*spec.key)
        .agg(count("*").alias("rows_removed"))
    )
    withdrawn_keys = materialize(removed_counts, "freed-keys")
    if withdrawn_keys.isEmpty():
        return create_small_df(store.spark, [], _OUTCOME_SCHEMA)

    def get_replacement_candidates(files: FileSummaries, lines: DataFrame) -> DataFrame:
        pruned = _near(withdrawn_keys, rule.candidates(lines), spec)
        hot_ids = get_hot_ids(lines, rule.feed, files)
        candidates = salted_join(pruned, withdrawn_keys, spec.key, "left_semi", hot_ids)
        return materialize(candidates, "rivals")

    quarantine = Quarantine(store, spec.name, f"{WITHDRAWN}/{checksum}")
    replacements = stored.limit(0)
    for lines, files in others:
        replacement_rule = replace(
            rule, candidates=partial(get_replacement_candidates, files)
        )
        classified = verdicts.judge(lines, replacements, replacement_rule)
        quarantine.keep(verdicts.rejected(classified), files)
        replacements = replacements.unionByName(
            verdicts.inserted(classified), allowMissingColumns=True
        )

    dates = (
        distinct_dates(withdrawn_keys, spec.partition_by) if spec.partition_by else None
    )
    is_affected = is_in_dates(spec.partition_by, dates) if dates else lit(True)
    retained = stored.filter(is_affected & ~is_withdrawn)
    last_write = table.last_write()
    table.replace(retained.unionByName(replacements.select(stored.columns)), dates)
    # Earlier writes are superseded for the affected rows, so they do not need to be read back.
    rewritten = table.read_with_write().filter(
        is_affected & (col(WRITE_ID_COLUMN) > last_write)
    )
    return _summarize_withdrawn_keys(
        withdrawn_keys, _near(withdrawn_keys, rewritten, spec), spec
    )


def _near(withdrawn_keys: DataFrame, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Prune `df` to a superset of the withdrawn keys' rows to keep most dates out of the shuffle."""
    if not spec.partition_by or can_broadcast(withdrawn_keys):
        return df
    return prune_to_batch(df, withdrawn_keys, spec.key, spec.partition_by)


def _summarize_withdrawn_keys(
    withdrawn_keys: DataFrame, df: DataFrame, spec: TableSpec
) -> DataFrame:
    current_counts = df.groupBy(*spec.key).agg(
        count("*").alias("rows_now"), F.min("file_date").alias("supplied_by")
    )
    return withdrawn_keys.join(current_counts, list(spec.key), "left").selectExpr(
        f"'{spec.name}' AS table_name",
        "hospital_pk",
        f"{spec.partition_by or 'date(NULL)'} AS key_date",
        "rows_removed",
        "nvl(rows_now, 0) AS rows_now",
        "supplied_by",
    )
