"""Join, prefix sum and materialization helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from carelens.operators.skew import salted_join
from carelens.runtime import materialize

# Broadcast threshold in rows: tens of MB for a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

# Maximum Bloom filter size in 64-bit words, and the most keys per word at which it stays selective.
SIEVE_WORDS = 1_000_000
KEYS_PER_WORD = 32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized, fixed-width lookup table, choosing the strategy by its row count.

    Tables of up to `BROADCAST_ROWS` rows are broadcast to avoid shuffling the wide input rows.
    Larger tables use a shuffle join with hot keys salted. For an inner join, the input is first
    pruned with a Bloom filter if the lookup table is within the filter's capacity.
    """
    lookup_count = lookup_df.count()
    if lookup_count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(keys), how)
    if how == "inner" and lookup_count <= SIEVE_WORDS * KEYS_PER_WORD:
        rows = bloom_prefilter(rows, lookup_df, keys)
    return salted_join(rows, lookup_df, keys, how)


def bloom_prefilter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter rows on the join keys using a broadcast Bloom filter of bounded size.

    Every row with a match in `lookup_df` is retained, along with a few false positives.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    word_index = f"pmod(shiftright(_hash, 18), {SIEVE_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {bit}) & 63))" for bit in (0, 6, 12)
    )
    by_word = lookup_df.withColumn("_hash", key_hash).groupBy(
        expr(f"{word_index} AS _word")
    )
    bloom_df = broadcast(by_word.agg(expr(f"bit_or({mask}) AS _bits")))
    might_match = expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0")
    return (
        rows.withColumn("_hash", key_hash)
        .join(bloom_df, might_match, "left_semi")
        .drop("_hash")
    )


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null id, keeping the smallest row when compared in column order.

    Only the ids are shuffled at first; full rows are shuffled only for duplicate ids.
    """
    non_null_df = rows.filter(col(key).isNotNull())
    duplicate_ids = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_ids.count():
        return non_null_df
    duplicate_ids = stored(duplicate_ids, "repeated-ids")
    deduplicated_df = (
        lookup_join(non_null_df, duplicate_ids, [key], "left_semi")
        .groupBy(key)
        .agg(F.min(struct(*rows.columns)).alias("_row"))
        .select("_row.*")
    )
    return deduplicated_df.unionByName(
        lookup_join(non_null_df, duplicate_ids, [key], "left_anti")
    )


def with_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` per key, without sorting a whole key in one task.

    The `stretch` column must be non-decreasing in the sort order and split the rows into buckets
    small enough for one task to sort. Only the bucket totals are combined per key. The input is
    scanned twice, and keys must not be null.
    """
    bucket_keys = [*keys, "stretch"]

    def prefix_sum(value: Column, group: Sequence[str], order: Sequence[str]) -> Column:
        spec = (
            Window.partitionBy(*group)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(spec) - value

    totals = rows.groupBy(*bucket_keys).agg(F.sum(amount).alias("_sum"))
    offsets = totals.select(
        *bucket_keys, prefix_sum(col("_sum"), keys, ["stretch"]).alias("_base")
    )
    local_sums = rows.withColumn("_inside", prefix_sum(amount, bucket_keys, order_by))
    return local_sums.join(offsets, bucket_keys).select(
        *rows.columns, expr("_base + _inside").alias(name)
    )
