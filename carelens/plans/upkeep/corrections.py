"""Upsert corrections from later deliveries, which the insert-only loads never apply."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)

from carelens.functions import cells
from carelens.functions.dates import is_in_dates
from carelens.functions.measures import nan_to_null_columns, nan_to_null
from carelens.operators.dated import join_by_date, prune_to_batch
from carelens.operators.keys import distinct_dates, last_per_key
from carelens.operators.reshape import aggregate_per_column
from carelens.operators.skew import salted_join
from carelens.plans import lines as feed_lines
from carelens.plans.ingest.records import (
    MalformedLines,
    Quarantine,
    summarize_files,
    drop_malformed,
)
from carelens.plans.ingest.verdicts import RATING_RULE, WEEKLY_RULE, LoadRule
from carelens.runtime import materialize, run_concurrently
from carelens.schemas import (
    GEO,
    HOSPITAL,
    LOAD_ORDER,
    METRICS,
    ORIGIN,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
    TableSpec,
)
from carelens.sources.datasets import scan
from carelens.sources.store import Store, create_scratch_store

# Quarantine location in the store for lines rejected by a merge.
CORRECTION_REJECTS = "correction_rejects"


def merge_weekly(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert capacity lines into `weekly_info`, and return all its rows with their `merge_action`.

    The latest valid line for a hospital and week replaces all stored rows with that key, even where
    its values are null. Invalid lines are quarantined. Only partitions with replaced rows are
    rewritten; new rows are appended to the others.
    """
    return _upsert_latest(store, lines, WEEKLY_RULE)


def merge_ratings(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert the latest valid rating per hospital and snapshot into `quality`; see `merge_weekly`."""
    return _upsert_latest(store, lines, RATING_RULE)


def find_unapplied_corrections(lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """For each stored hospital week, return the latest feed values that match none of its rows."""
    key = list(WEEKLY_INFO.key)
    # Filter out weeks that are not in the table before parsing their metrics.
    stored_weeks = distinct_dates(weekly, "collection_week")
    dated_lines = lines.withColumn("week", cells.date("collection_week"))
    valid_lines = feed_lines.parse_valid_weekly_lines(
        dated_lines.filter(is_in_dates("week", stored_weeks))
    )
    incoming = feed_lines.keep_latest_per_week(valid_lines).selectExpr(
        *key, "line_id", *(f"{metric} AS new_{metric}" for metric in METRICS)
    )
    latest = materialize(incoming, "latest")
    stored = prune_to_batch(weekly, latest, key, "collection_week")
    comparison = aggregate_per_column(
        salted_join(stored.select(*key, *nan_to_null_columns(*METRICS)), latest, key),
        [*key, "line_id"],
        METRICS,
        "metric",
        feed_value="max(new_{0})",
        stored_rows="count(*)",
        stored_min="min({0})",
        stored_max="max({0})",
        is_stored="bool_or({0} <=> new_{0})",
    )
    return comparison.filter("NOT is_stored").select(
        *key,
        "metric",
        "line_id",
        "feed_value",
        "stored_rows",
        "stored_min",
        "stored_max",
    )


def merge_hospitals(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert each hospital's latest valid listing, and return all rows with their `merge_action`.

    Snapshot date takes precedence over load order, so a late file cannot override a newer snapshot.
    """
    listings = feed_lines.valid(feed_lines.hospital_candidates(lines))
    latest = last_per_key(listings, HOSPITAL.key, ["snapshot_date", *LOAD_ORDER])
    details = f"struct({', '.join(HOSPITAL.columns[1:])})"
    table = store.traced(HOSPITAL)
    stored = table.read().selectExpr("hospital_pk", f"{details} AS old", *ORIGIN.names)
    joined = stored.join(
        latest.selectExpr("hospital_pk", f"{details} AS new"), "hospital_pk", "full"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(expr("new IS NULL OR new <=> old"), "unchanged")
        .otherwise("updated")
    )
    resolved = joined.withColumns(
        {"details": coalesce("new", "old"), "merge_action": action}
    )
    origin_exprs = (
        f"if(merge_action = 'unchanged', {name}, NULL) AS {name}"
        for name in ORIGIN.names
    )
    rows = resolved.selectExpr(
        "hospital_pk", "details.*", "merge_action", *origin_exprs
    )
    merged = materialize(rows, "hospitals")
    table.replace(merged)
    return merged.drop(*ORIGIN.names)


def fill_locations(store: Store, lines: DataFrame) -> DataFrame:
    """Backfill missing FIPS codes and geocodes in `geo` with each hospital's latest feed values.

    Returns all rows with `fips_filled` and `geocode_filled`. Existing values are never overwritten.
    """

    def last_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), struct(*LOAD_ORDER)))

    incoming = (
        feed_lines.geo_candidates(lines)
        .groupBy("hospital_pk")
        .agg(
            last_non_null("fips_code").alias("new_fips"),
            last_non_null("hospital_geocode").alias("new_geocode"),
        )
    )
    table = store.traced(GEO)
    stored = table.read().withColumn("fips_code", nan_to_null("fips_code"))
    filled = stored.join(incoming, "hospital_pk", "left").selectExpr(
        "hospital_pk",
        "coalesce(fips_code, new_fips) AS fips_code",
        "coalesce(hospital_geocode, new_geocode) AS hospital_geocode",
        "fips_code IS NULL AND new_fips IS NOT NULL AS fips_filled",
        "hospital_geocode IS NULL AND new_geocode IS NOT NULL AS geocode_filled",
        *ORIGIN.names,
    )
    updated = materialize(filled, "locations")
    table.replace(updated)
    return updated.drop(*ORIGIN.names)


def upsert_weekly_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly table after upserting the latest corrections from the capacity files."""
    store = create_scratch_store(spark, data_dir, WEEKLY_INFO)
    merged = merge_weekly(store, scan(spark, data_dir, WEEKLY_FEED))
    return merged.select(
        *WEEKLY_INFO.key, *nan_to_null_columns(*METRICS), "merge_action"
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed corrections that the insert-only load did not apply to the weekly table."""
    lines = scan(spark, data_dir, WEEKLY_FEED)
    return find_unapplied_corrections(lines, scan(spark, data_dir, WEEKLY_INFO))


def upsert_hospital_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital table after upserting each hospital's latest listing."""
    store = create_scratch_store(spark, data_dir, HOSPITAL)
    return merge_hospitals(store, scan(spark, data_dir, QUALITY_FEED))


def fill_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location table after backfilling missing values from the capacity files."""
    return fill_locations(
        create_scratch_store(spark, data_dir, GEO), scan(spark, data_dir, WEEKLY_FEED)
    )


def _upsert_latest(store: Store, lines: DataFrame, rule: LoadRule) -> DataFrame:
    spec, table = rule.table, store.traced(rule.table)
    latest_and_invalid = _select_latest_and_invalid_lines(
        rule.candidates(drop_malformed(lines)), spec
    )
    incoming, files = run_concurrently(
        store.spark,
        partial(materialize, latest_and_invalid, "corrections"),
        partial(summarize_files, lines, rule.feed),
    )
    latest = incoming.filter("bad_column IS NULL").select(spec.columns)
    stored = table.read()
    key = list(spec.key)
    partition_column = spec.partition_by

    def quarantine_rejects() -> None:
        MalformedLines(store, rule.feed).keep(lines, files)
        invalid_lines = incoming.filter("bad_column IS NOT NULL").select(
            "bad_line.*", "raw", "bad_column"
        )
        Quarantine(store, spec.name, CORRECTION_REJECTS).keep(invalid_lines, files)

    def find_replaced_keys() -> DataFrame:
        update_candidates = latest.filter(
            is_in_dates(partition_column, distinct_dates(stored, partition_column))
        )
        stored_keys = (
            prune_to_batch(stored, latest, key, partition_column).select(key).distinct()
        )
        return materialize(
            stored_keys.join(update_candidates, key, "left_semi"), "replaced-keys"
        )

    replaced_keys, _ = run_concurrently(
        store.spark, find_replaced_keys, quarantine_rejects
    )
    affected_dates = distinct_dates(replaced_keys, partition_column)
    is_rewritten = is_in_dates(partition_column, affected_dates)
    unmatched = join_by_date(
        stored.filter(is_rewritten), replaced_keys, key, partition_column, "left_anti"
    )
    table.replace(
        unmatched.unionByName(latest, allowMissingColumns=True), affected_dates
    )

    unchanged = unmatched.unionByName(stored.filter(~is_rewritten)).drop(*ORIGIN.names)
    merged = latest.join(
        replaced_keys.withColumn("merge_action", lit("replaced")), key, "left"
    )
    return merged.fillna({"merge_action": "inserted"}).unionByName(
        unchanged.withColumn("merge_action", lit("kept"))
    )


def _select_latest_and_invalid_lines(
    candidates: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the latest valid line per key, and every invalid line with its position in `bad_line`.

    Both are selected in one pass, so the parsed lines need not be materialized. Each invalid line
    gets its own window partition. Spark also applies the rank limit before the shuffle, which
    reduces skew from hot keys.
    """
    bad_line = when(isnotnull("bad_column"), struct(*LOAD_ORDER))
    # IDs share a common prefix, so sorting by their hash is faster.
    rows = candidates.withColumns(
        {"key_hash": xxhash64(*spec.key), "bad_line": bad_line}
    )
    key_window = Window.partitionBy("key_hash", *spec.key, "bad_line")
    latest_first = key_window.orderBy(*map(desc, LOAD_ORDER))
    rank_columns = {
        "rank": rank().over(latest_first),
        "copy": row_number().over(latest_first),
    }
    selected = rows.withColumns(rank_columns).filter(
        "rank = 1 AND (copy = 1 OR bad_column IS NOT NULL)"
    )
    return selected.select(*spec.columns, "bad_line", "raw", "bad_column")
