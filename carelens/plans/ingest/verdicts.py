"""Classify each feed line as inserted, duplicate or rejected.

The rules are defined for sequential file loads, but no loop over files is needed. A key either
exists before the load or is inserted by the first file with a valid line for it. For the weekly
table, that file is found by aggregating only the keys, and only keys redelivered in later files are
joined back. New files have few such keys, so their lines are classified without a shuffle.
"""

from __future__ import annotations

import enum
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from carelens.operators.dated import join_by_date, prune_to_batch
from carelens.operators.skew import HotKeys, spread
from carelens.plans import lines as feed_lines
from carelens.runtime import materialize
from carelens.schemas import GEO, HOSPITAL, QUALITY, WEEKLY_INFO, TableSpec
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV, FeedFormat

INSERTED = "inserted"
DUPLICATE = "duplicate"
REJECTED = "rejected"

# Sentinel file date for keys that were in the table before the load.
_MIN_FILE_DATE_SQL = "DATE '0000-01-01'"


class DuplicatePolicy(enum.Enum):
    """How to handle a key's second and subsequent lines within one file."""

    LOADED = "judged like the first"
    COUNTED = "dropped and counted as duplicates"
    IGNORED = "dropped before counting"


@dataclass(frozen=True)
class LoadRule:
    """Configuration for loading a feed into one table."""

    feed: FeedFormat
    table: TableSpec
    candidates: Callable[[DataFrame], DataFrame]
    repeats: DuplicatePolicy


WEEKLY_RULE = LoadRule(
    WEEKLY_CSV, WEEKLY_INFO, feed_lines.weekly_candidates, DuplicatePolicy.LOADED
)
WEEKLY_FIRST_PER_KEY_RULE = replace(WEEKLY_RULE, repeats=DuplicatePolicy.COUNTED)
GEO_RULE = LoadRule(WEEKLY_CSV, GEO, feed_lines.geo_candidates, DuplicatePolicy.IGNORED)
HOSPITAL_RULE = LoadRule(
    QUALITY_CSV, HOSPITAL, feed_lines.hospital_candidates, DuplicatePolicy.COUNTED
)
RATING_RULE = LoadRule(
    QUALITY_CSV, QUALITY, feed_lines.rating_candidates, DuplicatePolicy.COUNTED
)

WEEKLY_FEED_RULES = (WEEKLY_RULE, GEO_RULE)
QUALITY_FEED_RULES = (HOSPITAL_RULE, RATING_RULE)


def get_load_rules(feed: FeedFormat) -> tuple[LoadRule, ...]:
    return WEEKLY_FEED_RULES if feed is WEEKLY_CSV else QUALITY_FEED_RULES


def judge(
    lines: DataFrame, stored: DataFrame, rule: LoadRule, hot_ids: HotKeys | None = None
) -> DataFrame:
    """Return the table's candidate rows with their `outcome`. The first matching rule applies:

    1. A line with an incomplete key is rejected.
    2. A key repeated within a file follows `rule.repeats`, even if its first line is invalid.
       Lines counted as duplicates are totaled in the first line's `dropped_repeats`.
    3. A line whose key is already stored, or was inserted from an earlier file, is a duplicate.
    4. A line with an invalid value is rejected. All other lines are inserted.

    Pass `hot_ids` to avoid rescanning the lines for hot keys.
    """
    spec = rule.table
    candidates = rule.candidates(lines)
    if spec.partition_by:
        # Matching by date scans the candidates several times; materialize to avoid reparsing.
        candidates = materialize(candidates, f"candidates-{spec.name}", packed=True)
        stored = prune_to_batch(stored, candidates, spec.key, spec.partition_by)
    stored_keys = stored.selectExpr(*spec.key, f"{_MIN_FILE_DATE_SQL} AS file_date")
    combined = candidates.unionByName(stored_keys, allowMissingColumns=True)
    stored_since = F.min(when(isnull("bad_column"), col("file_date")))

    if rule.repeats is DuplicatePolicy.LOADED:
        stored_since_if_redelivered = when(
            stored_since < F.max("file_date"), stored_since
        )
        keys = (
            combined.groupBy(*spec.key)
            .agg(stored_since_if_redelivered.alias("stored_since"))
            .dropna()
        )
        redelivered_keys = materialize(keys, f"known-{spec.name}")
        matched = join_by_date(
            candidates, redelivered_keys, spec.key, spec.partition_by, "left", hot_ids
        )
        matched = matched.withColumn("dropped_repeats", lit(0))
    else:
        # Deduplication leaves one row per key and file, so even hot keys cannot skew this window.
        key_window = Window.partitionBy(*_dedup_key_columns(spec))
        duplicate_count = (
            col("lines") - 1 if rule.repeats is DuplicatePolicy.COUNTED else lit(0)
        )
        hot_keys = (
            [hot_ids, HotKeys(stored_keys, spec.key)]
            if hot_ids
            else [HotKeys(combined, spec.key)]
        )
        matched = (
            _deduplicate_within_files(combined, spec, hot_keys)
            .withColumns(
                {
                    "dropped_repeats": duplicate_count,
                    "stored_since": stored_since.over(key_window),
                }
            )
            .filter("line_id IS NOT NULL")
            .drop("key_hash", "keyless_line", "lines")
        )
    outcome = (
        when(expr("stored_since < file_date"), DUPLICATE)
        .when(isnotnull("bad_column"), REJECTED)
        .otherwise(INSERTED)
    )
    return matched.withColumn("outcome", outcome).drop("stored_since")


def inserted(classified: DataFrame) -> DataFrame:
    """Return the classified rows to insert into the table."""
    return classified.filter(col("outcome") == INSERTED)


def rejected(classified: DataFrame) -> DataFrame:
    """Return the classified rows to quarantine."""
    return classified.filter(col("outcome") == REJECTED)


def _deduplicate_within_files(
    candidates: DataFrame, spec: TableSpec, hot: Sequence[HotKeys]
) -> DataFrame:
    """Keep the first line per key and file, with a count in `lines`. Null-key lines are all kept.

    The result is partitioned by `_dedup_key_columns`, so a window over a key's files needs no second
    shuffle. Hot keys are pre-aggregated to their first lines before being shuffled to a single task.
    `hot` holds the hot keys of each input that makes up `candidates`.
    """
    key_cols = _dedup_key_columns(spec)
    payload = struct(
        *(name for name in candidates.columns if name not in (*key_cols, "file_date"))
    )

    def deduplicate(lines: DataFrame) -> DataFrame:
        return (
            lines.groupBy(*key_cols, "file_date")
            .agg(
                min_by(payload, "line_id").alias("first"), F.sum("lines").alias("lines")
            )
            .select(*key_cols, "file_date", "first.*", "lines")
        )

    hashed = candidates.withColumn("key_hash", xxhash64(*spec.key))
    rows = hashed.withColumns(
        {"keyless_line": _null_key_line_id(spec), "lines": lit(1)}
    )
    if any(hot_keys.hashes for hot_keys in hot):
        is_hot = reduce(
            or_, (hot_keys.include(spec.key) for hot_keys in hot if hot_keys.hashes)
        )
        rows = rows.filter(~is_hot).unionByName(deduplicate(rows.filter(is_hot)))
    return deduplicate(
        spread(rows, key_cols, sum(hot_keys.row_count for hot_keys in hot))
    )


def _dedup_key_columns(spec: TableSpec) -> list[str]:
    """Return the deduplication key columns. IDs share a prefix, so their hash sorts faster."""
    return ["key_hash", *spec.key, "keyless_line"]


def _null_key_line_id(spec: TableSpec) -> Column:
    return expr(
        f"if({' OR '.join(f'{name} IS NULL' for name in spec.key)}, line_id, NULL)"
    )
