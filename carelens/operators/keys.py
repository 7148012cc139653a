"""Deduplicate, count and rank rows by key."""

import datetime
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, desc, row_number, sort_array


def rank_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per key in the given order, optionally keeping the first `top` rows.

    With `top`, Spark applies the limit to each input partition before the shuffle, so a hot key
    shuffles at most that many rows per partition. Without it, every key must have few rows.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked if top is None else ranked.filter(col(rank_col) <= top)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row in the given order. `dropDuplicates` would keep an arbitrary row."""
    return rank_per_key(df, keys, order_by, "_place", top=1).drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's last row when ordered by the given columns."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def repeated_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def distinct_dates(df: DataFrame, column: str) -> list[datetime.date]:
    """Collect a column's sorted distinct dates. The date range, not the row count, bounds the result."""
    return sorted(row[0] for row in df.select(column).distinct().dropna().collect())


def distinct_dates_subquery(df: DataFrame, date_col: Column | str) -> Column:
    """Like `distinct_dates`, but return an array as a scalar subquery, so no job is triggered."""
    dates_df = df.select(date_col).toDF("day").distinct()
    return dates_df.select(sort_array(collect_list("day"))).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
