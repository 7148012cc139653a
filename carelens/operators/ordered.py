"""Compare consecutive rows within each key.

A plain `lag` sorts all of a key's rows in one task. `with_previous` and `sum_consecutive_pairs`
instead split the rows into *range buckets* of similar size, regardless of key skew, then link each
bucket's first row to the previous bucket's last row. Rows that tie in the sort order must have the
same value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lag,
    lead,
    lit,
    rand,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from carelens.operators.skew import estimate_input_bytes
from carelens.runtime import materialize

# Target input bytes per range bucket. Kept small because sampled bounds produce uneven buckets.
STRETCH_BYTES = 8 * 2**20
MAX_RANGE_BUCKETS = 2048

# Limit on sampling tasks, each of which contributes its own sample of candidate bounds.
MAX_SAMPLING_TASKS = 1000


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the previous row's value per key in the given order, or null for a key's first row."""
    bucketed = materialize(_with_range_buckets(df, keys, order_by, value), "stretches")
    cross_bucket_window = Window.partitionBy(*keys).orderBy("_stretch", "_is_last")
    boundary_rows = bucketed.filter("_is_first OR _is_last").withColumn(
        "_previous", lag(value).over(cross_bucket_window)
    )
    lagged = bucketed.filter("NOT _is_first").unionByName(
        boundary_rows.filter("_is_first")
    )
    return lagged.select(*df.columns, col("_previous").alias(name))


def sum_consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    pair_fn: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Sum `pair_fn(previous value, value)` over each key's ordered rows; null if all terms are null.

    `pair_fn` must return null when the previous value is null. Each bucket is reduced to its partial
    sum and its first and last values, so no intermediate rows need to be materialized.
    """
    bucket_summaries = (
        _with_range_buckets(df, keys, order_by, value)
        .groupBy(*keys, "_stretch")
        .agg(
            F.sum(pair_fn(col("_previous"), col(value))).alias("_inside"),
            F.max(when(col("_is_first"), col(value))).alias("_first"),
            F.max(when(col("_is_last"), col(value))).alias("_last"),
        )
    )
    cross_bucket_window = Window.partitionBy(*keys).orderBy("_stretch")
    with_boundaries = bucket_summaries.withColumn(
        "_entry", pair_fn(lag("_last").over(cross_bucket_window), col("_first"))
    )
    terms = with_boundaries.select(
        *keys, explode(array("_entry", "_inside")).alias("_step")
    )
    return terms.groupBy(*keys).agg(F.sum("_step").alias(name))


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], date_col: str, values: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from snapshots with one row per key and date.

    Returns the keys and values with `version_no`, `valid_from`, `valid_to` (the start of the next
    version, null for the latest) and `snapshots`, the version's row count. Comparisons are null-safe.
    """
    history_window = Window.partitionBy(*keys).orderBy(date_col)
    tracked_values = struct(*values)
    version_starts = df.withColumns(
        {
            "_starts": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(history_window)
            ),
            "_place": row_number().over(history_window),
            "_end": count("*").over(Window.partitionBy(*keys)) + 1,
        }
    ).filter("_starts")
    return version_starts.select(
        *keys,
        row_number().over(history_window).alias("version_no"),
        col(date_col).alias("valid_from"),
        lead(date_col).over(history_window).alias("valid_to"),
        *values,
        (coalesce(lead("_place").over(history_window), "_end") - col("_place")).alias(
            "snapshots"
        ),
    )


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add range buckets with per-bucket lags and boundary flags. Precomputed bounds allow one shuffle."""
    # Use the input partition ID as a tiebreaker so that long runs of identical rows can be split.
    sort_key = struct(*keys, *order_by, spark_partition_id().alias("_origin"))
    bucketed = _bucket_by_sampled_bounds(df.withColumn("_place", sort_key))
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    return bucketed.drop("_place").withColumns(
        {
            "_previous": lag(value).over(bucket_window),
            "_is_first": lag("_stretch").over(bucket_window).isNull(),
            "_is_last": lead("_stretch").over(bucket_window).isNull(),
        }
    )


def _bucket_by_sampled_bounds(df: DataFrame) -> DataFrame:
    """Add the bucket ID `_stretch`: the number of sampled bounds at or below the sort key `_place`."""
    num_bounds = min(estimate_input_bytes(df) // STRETCH_BYTES, MAX_RANGE_BUCKETS - 1)
    if not num_bounds:
        return df.withColumn("_stretch", lit(0))
    candidates = df.select("_place", rand(0).alias("draw")).coalesce(MAX_SAMPLING_TASKS)
    sampled_json = [
        text
        for (text,) in candidates.orderBy("draw")
        .select(to_json("_place"))
        .take(num_bounds)
    ]
    bounds = from_json(
        lit(f"[{','.join(sampled_json)}]"), ArrayType(df.schema["_place"].dataType)
    )

    def binary_search_step(offset: Column, step: Column) -> Column:
        should_advance = get(sort_array(bounds), offset + step - 1) <= col("_place")
        return when(should_advance, offset + step).otherwise(offset)

    steps = lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))])
    return df.withColumn("_stretch", aggregate(steps, lit(0), binary_search_step))
