"""Arithmetic on bed metrics, which may be missing, suppressed or zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    rint,
    try_divide,
    when,
)

from carelens.schemas import METRICS

COMPARISON_DECIMALS = 6
STRAIN_THRESHOLD_PERCENT = 90


def metric_name(index_col: str) -> Column:
    """Look up a metric name by index, aliased as `metric`. Rows store the index to save space."""
    return get(lit(list(METRICS)), index_col).alias("metric")


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a double column so that aggregates skip it."""
    return expr(f"nanvl({col_name}, NULL)")


def nan_to_null_columns(*col_names: str) -> list[Column]:
    """Apply `nan_to_null` to each column, preserving its name."""
    return [nan_to_null(col_name).alias(col_name) for col_name in col_names]


def suppressed_to_null(col_name: str) -> Column:
    """Replace NaN and negatives with null. Feeds mark suppressed values with codes like `-999`."""
    return expr(
        f"CASE WHEN {col_name} >= 0 AND NOT isnan({col_name}) THEN {col_name} END"
    )


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def total(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute an uncapped percentage; null if either input is null or `denominator` is 0."""
    return try_divide(numerator, denominator) * 100


def round_beds(value: Column) -> Column:
    """Round a double to a whole number, half to even, to avoid upward bias in summed changes."""
    return rint(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round a value so that floating-point summation order cannot break a tie."""
    return F.round(value, COMPARISON_DECIMALS)


def exceeds(value: Column, limit: Column) -> Column:
    """Check `value > limit` at `round_for_comparison` precision. Only near-ties are rounded."""
    above_tolerance = value - limit > 2 * 10**-COMPARISON_DECIMALS
    return (value > limit) & (
        above_tolerance | (round_for_comparison(value) > round_for_comparison(limit))
    )


def meets_threshold(col_name: str, threshold: float) -> Column:
    """Check whether a column is at least `threshold` at `round_for_comparison` precision."""
    return ~exceeds(lit(float(threshold)), col(col_name))


def is_strained(occupancy_col: str) -> Column:
    """Check whether an ICU occupancy percentage meets the strain threshold."""
    return meets_threshold(occupancy_col, STRAIN_THRESHOLD_PERCENT)


def partial_mean_aggs(*col_names: str) -> list[Column]:
    """Build `<col_name>_sum` and `<col_name>_count` aggregates, ignoring null and NaN.

    These let a job pre-aggregate before a join and still compute exact sums and means after it.
    """
    return [
        agg_func(nan_to_null(col_name)).alias(f"{col_name}_{suffix}")
        for col_name in col_names
        for suffix, agg_func in (("sum", F.sum), ("count", count))
    ]


def merge_partial_sums(col_name: str) -> Column:
    """Compute a column's total from the output of `partial_mean_aggs`."""
    return total(f"{col_name}_sum")


def merge_partial_means(col_name: str, weight: str = "1") -> Column:
    """Compute a column's mean from the output of `partial_mean_aggs`; null if it has no values.

    `weight` names a column holding each group's frequency weight.
    """
    return expr(
        f"try_divide(sum({col_name}_sum * {weight}), sum({col_name}_count * {weight}))"
    )
