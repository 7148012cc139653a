"""Skew-resistant joins and per-group aggregates.

A health system reports all its sites under one id, so hot keys are common in this data. They are
detected in a single pass over the key columns that shuffles no input rows. Only hot keys get
special handling, and results are the same regardless of which keys are classified as hot.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    percentile,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it would fill one shuffle partition by itself. The partition count is clamped to
# this range, which also bounds the number of hot keys.
MIN_PARTITIONS = 20
MAX_PARTITIONS = 10_000

# A key with fewer rows than this cannot overload a task, regardless of its share of the data.
MIN_HOT_KEY_ROWS = 1_000

# Approximate maximum number of rows that `spread` assigns to a task.
ROWS_PER_TASK = 1_000_000

# Maximum number of tasks that merge sketches during hot key detection.
SKETCH_SLICES = 256

# The sketch that bounds a hot group's median has a relative rank error of at most 1 / this value.
MEDIAN_SKETCH_ACCURACY = 100_000

# (key hash, row count) pairs for the keys that are hot within a group of rows.
FrequentKeys = Sequence[tuple[int, int]]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the DataFrame's source tables."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the row count.

    By default, Spark caps partitions at the session setting and coalesces them by compressed size.
    Neither bounds the memory that a task needs to sort its rows.
    """
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(compute_task_count(rows, row_count), *keys)


def compute_task_count(rows: DataFrame, row_count: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within `ROWS_PER_TASK`."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * ROWS_PER_TASK)), 1)


class HotKeys:
    """A table's hot keys, detected lazily with a single Spark job."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys

    @property
    def hashes(self) -> list[int]:
        """The hashes of the hot keys, at most `MAX_PARTITIONS`."""
        return self._census[0]

    @property
    def row_count(self) -> int:
        """The table's total row count, computed during hot key detection."""
        return self._census[1]

    @cached_property
    def _census(self) -> tuple[list[int], int]:
        """The hot key hashes, estimated from frequent-items sketches, and the total row count.

        Per-partition sketches are merged in slices so that no single task merges them all. Each
        slice reports only its locally hot keys, which still catches any key at twice the threshold.
        """
        top_k = min(
            max(get_shuffle_partitions(self._rows), MIN_PARTITIONS), MAX_PARTITIONS
        )
        hashed = self._rows.select(
            (spark_partition_id() % SKETCH_SLICES).alias("slice"),
            xxhash64(*self._keys).alias("key"),
        )
        sketch = expr(f"approx_top_k(key, {top_k}, {8 * top_k}) AS top")
        slices = hashed.groupBy("slice").agg(sketch, expr("count(*) AS size"))
        candidates = slices.selectExpr(
            "size", f"filter(top, one -> one.count * {top_k} >= size)"
        )

        row_count, counts = 0, Counter()
        for slice_size, frequent_keys in candidates.collect():
            row_count += slice_size
            counts.update(dict(map(tuple, frequent_keys)))
        threshold = max(row_count / top_k, MIN_HOT_KEY_ROWS)
        return (
            sorted(key for key, count in counts.items() if count >= threshold),
            row_count,
        )

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching hot keys in these columns. Requires at least one hot key."""
        # Cast first, because equal values of different types have different hashes.
        dtypes = (dtype for _, dtype in self._rows.select(*self._keys).dtypes)
        casts = (
            f"try_cast({key} AS {dtype})"
            for key, dtype in zip(keys, dtypes, strict=True)
        )
        return expr(
            f"xxhash64({', '.join(casts)}) IN ({', '.join(map(str, self.hashes))})"
        )


class PrecomputedHotKeys(HotKeys):
    """Hot keys derived from counts in an earlier aggregation, avoiding an extra Spark job.

    `group_stats` holds each group's row count and its result from `aggregate`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        group_stats: Sequence[tuple[int, FrequentKeys]],
    ):
        super().__init__(rows, keys)
        self._groups = group_stats

    @classmethod
    def aggregate(cls, rows: DataFrame, keys: Sequence[str]) -> Column:
        """Return an aggregate that computes a group's `FrequentKeys` with a bounded-size sketch."""
        top_k = cls._limit(rows)
        sketch = f"approx_top_k(xxhash64({', '.join(keys)}), {top_k}, {8 * top_k})"
        return expr(
            f"filter({sketch}, one -> one.count > 1 AND one.count * {top_k} >= count(*))"
        )

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching keys with a hot prefix, so longer keys need no recount."""
        return super().include(keys[: len(self._keys)])

    @cached_property
    def _census(self) -> tuple[list[int], int]:
        row_count = sum(group_size for group_size, _ in self._groups)
        counts = sum(
            (Counter(dict(frequent_keys)) for _, frequent_keys in self._groups),
            Counter(),
        )
        threshold = max(row_count / self._limit(self._rows), MIN_HOT_KEY_ROWS)
        return (
            sorted(key for key, count in counts.items() if count >= threshold),
            row_count,
        )

    @staticmethod
    def _limit(rows: DataFrame) -> int:
        return min(max(get_shuffle_partitions(rows), MIN_PARTITIONS), MAX_PARTITIONS)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, salting hot keys to avoid skew.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Salting is skipped if Spark will broadcast
    the lookup. Otherwise the salt comes from the input partition id, which distributes even
    identical rows and is deterministic across task retries. Only the lookup rows for hot keys are
    replicated, once per salt value.
    """
    hot = hot or HotKeys(rows, keys)
    if can_broadcast(lookup) or not hot.hashes:
        return rows.join(lookup, list(keys), how)
    num_salts = when(hot.include(keys), get_shuffle_partitions(rows)).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class SkewAwareWindow:
    """Adds per-group aggregates to each row, like an unbounded window but resistant to skew.

    Ordinary groups use a regular window, with all aggregates sharing one shuffle. Hot groups are
    never shuffled: they use partial aggregation, and the results are broadcast back, one row for
    each of a bounded number of hot keys. Null is treated as a regular key value.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
    ) -> SkewAwareWindow:
        hot = hot or HotKeys(rows, keys)
        if not hot.hashes:
            return cls(tuple(keys), rows.repartition(*keys), None)
        is_hot = hot.include(keys)
        return cls(
            tuple(keys), rows.filter(~is_hot).repartition(*keys), rows.filter(is_hot)
        )

    def with_aggregate(
        self, name: str, aggregate: Column, extra_keys: Sequence[str] = ()
    ) -> SkewAwareWindow:
        """Add a group aggregate, such as `F.count("*")`, to each row.

        `extra_keys` subdivides the groups by low-cardinality columns, such as the file date.
        """
        keys = [*self.keys, *extra_keys]
        ordinary = self.ordinary.withColumn(
            name, aggregate.over(Window.partitionBy(*keys))
        )
        if self.hot is None:
            return SkewAwareWindow(self.keys, ordinary, None)
        hot_aggs = self.hot.groupBy(*keys).agg(aggregate.alias(name))
        return SkewAwareWindow(
            self.keys, ordinary, _broadcast_join_aggregates(self.hot, hot_aggs, keys)
        )

    def with_median(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the group's exact median of `value` to each row.

        An exact median holds all of a group's distinct values in one task. For hot groups,
        approximate percentiles first give lower and upper bounds on the median. Clamping values to
        those bounds preserves the median and leaves far fewer distinct values.
        """
        median = percentile(value, 0.5).over(Window.partitionBy(*self.keys))
        ordinary = self.ordinary.withColumn(name, median)
        if self.hot is None:
            return SkewAwareWindow(self.keys, ordinary, None)
        margin = 4 / MEDIAN_SKETCH_ACCURACY
        bounds = percentile_approx(
            value, [0.5 - margin, 0.5 + margin], MEDIAN_SKETCH_ACCURACY
        )
        bounds_by_key = self.hot.groupBy(*self.keys).agg(bounds.alias("_bracket"))
        low = col("_bracket")[0]
        high = col("_bracket")[1]
        clamped = when(value < low, low).when(value > high, high).otherwise(value)
        medians = (
            _broadcast_join_aggregates(self.hot, bounds_by_key, self.keys)
            .groupBy(*self.keys)
            .agg(percentile(clamped, 0.5).alias(name))
        )
        return SkewAwareWindow(
            self.keys,
            ordinary,
            _broadcast_join_aggregates(self.hot, medians, self.keys),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def _broadcast_join_aggregates(
    hot_rows: DataFrame, figures: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = hot_rows.join(
        broadcast(figures.withColumnsRenamed(aliases)), join_condition
    )
    return joined.drop(*aliases.values())
