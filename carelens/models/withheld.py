"""Impute values that are withheld (suppressed) in the capacity files.

Values are mostly withheld because they are small, so imputing a hospital's typical value would
overestimate them. The relationship between a value's size and its probability of being withheld is
unobserved, but can be estimated from each cell's *context*: the mean of the hospital's two previous
and two next disclosed weeks, available for both withheld and disclosed cells. Disclosed cells give
the size distribution per context, and the odds per size are fitted to the withheld count per context.

Spark aggregates all cells to counts per metric, context bin and size bin. The odds are fitted on
that table, which stays small regardless of the input row count.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count

from carelens.functions.measures import suppressed_to_null, metric_name, total
from carelens.operators.skew import salted_join
from carelens.plans.data_quality.plausibility import PLAUSIBILITY_RULES
from carelens.plans.ingest.verdicts import WEEKLY_RULE, inserted, judge
from carelens.plans.lines import delivered_weeks, valid
from carelens.runtime import materialize, create_small_df
from carelens.schemas import (
    ADULT_COVERAGE,
    LOAD_ORDER,
    METRICS,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan

# Values are binned on a log scale. Zero has its own bin, and very large values share the last one.
BINS_PER_DOUBLING = 3
MAX_BIN = 48

# An ID with more rows than this in a week pools multiple sites, so its context is less informative.
MAX_ROWS_PER_SITE = 3

FIT_ITERATIONS = 500


def with_contexts(valid_df: DataFrame) -> DataFrame:
    """Add `is_pooled` and each metric's context, `around_<metric>`, to the valid rows.

    A pooled ID's context is a mean across its sites. It is rescaled for each row by the ratio of
    the row's disclosed bed counts to their contexts.
    """
    keys = list(WEEKLY_INFO.key)
    window_sql = "IGNORE NULLS OVER (PARTITION BY hospital_pk ORDER BY collection_week)"

    def build_context_sql(metric: str) -> str:
        neighbours = [
            f"{func}({metric}, {n}) {window_sql}"
            for func in ("lag", "lead")
            for n in (1, 2)
        ]
        sum_sql = " + ".join(f"coalesce({expr}, 0)" for expr in neighbours)
        count_sql = " + ".join(f"int({expr} IS NOT NULL)" for expr in neighbours)
        return f"try_divide({sum_sql}, {count_sql}) AS around_{metric}"

    contexts = (
        valid_df.groupBy(*keys)
        .agg(
            count("*").alias("lines"),
            *(avg(suppressed_to_null(m)).alias(m) for m in METRICS),
        )
        .selectExpr(
            *keys,
            f"lines > {MAX_ROWS_PER_SITE} AS is_pooled",
            *map(build_context_sql, METRICS),
        )
    )
    bed_metrics = [metric for metric in METRICS if metric != ADULT_COVERAGE]
    row_total_sql, context_total_sql = (
        " + ".join(
            f"if({m} >= 0 AND around_{m} >= 0, {prefix}{m}, 0)" for m in bed_metrics
        )
        for prefix in ("", "around_")
    )
    return (
        salted_join(valid_df, contexts, keys)
        .withColumn(
            "site_size",
            F.expr(
                f"if(is_pooled, (1 + {row_total_sql}) / (1 + {context_total_sql}), 1)"
            ),
        )
        .withColumns(
            {f"around_{m}": col(f"around_{m}") * col("site_size") for m in bed_metrics}
        )
        .drop("site_size")
    )


def unpivot_metrics(df: DataFrame) -> DataFrame:
    """Unpivot `with_contexts` output to one row per non-null value, with its context and bin.

    Withheld values are negative. `ceiling` is the upper bound from the same input row, if disclosed.
    """
    ceilings = {
        metric: f"if({bound} >= 0, {bound}, NULL)"
        for metric, bound in PLAUSIBILITY_RULES.values()
    }
    stack_args = ", ".join(
        f"{index}, {metric}, around_{metric}, double({ceilings.get(metric, 'NULL')})"
        for index, metric in enumerate(METRICS)
    )
    stack_sql = (
        f"stack({len(METRICS)}, {stack_args}) AS (place, value, context, ceiling)"
    )
    id_cols = [name for name in df.columns if not name.endswith(METRICS)]
    return (
        df.selectExpr(*id_cols, stack_sql)
        .where("value IS NOT NULL")
        .withColumn("context_class", F.expr(_size_bin_sql("context")))
    )


def fit_imputation_ratios(cells: DataFrame) -> DataFrame:
    """Fit the expected `ratio` of withheld value to context per metric, `is_pooled` and context bin.

    Both sides use add-one smoothing, so a zero context can still yield a small estimate.
    """
    group_cols = ["place", "is_pooled", "context_class"]
    counts = (
        cells.groupBy(*group_cols, F.expr(f"{_size_bin_sql('value')} AS size_class"))
        .agg(
            count("*").alias("cells"),
            F.expr("sum(value + 1) AS figures"),
            F.expr("sum(coalesce(context, 0) + 1) AS contexts"),
        )
        .toArrow()
        .to_pandas()
    )
    ratios = []
    for _, metric_counts in counts.groupby("place"):
        disclosed = metric_counts[metric_counts.size_class >= 0]
        if disclosed.empty:
            continue
        crosstab = disclosed.pivot_table(
            "cells", group_cols, "size_class", aggfunc="sum", fill_value=0
        )
        withheld = (
            metric_counts[metric_counts.size_class < 0].set_index(group_cols).cells
        )
        odds = _fit_odds(
            crosstab.to_numpy(),
            withheld.reindex(crosstab.index, fill_value=0).to_numpy(),
        )
        weights = disclosed.size_class.map(pd.Series(odds, crosstab.columns))
        weighted = disclosed.assign(
            figures=disclosed.figures * weights, contexts=disclosed.contexts * weights
        )
        sums = weighted.groupby(group_cols).sum()
        expected_ratios = (sums.figures / sums.contexts).dropna()
        ratios += [(*index, ratio) for index, ratio in expected_ratios.items()]
    schema = "place int, is_pooled boolean, context_class int, ratio double"
    return create_small_df(cells.sparkSession, ratios, schema)


def with_imputed_values(valid_df: DataFrame) -> DataFrame:
    """Return `unpivot_metrics` rows with `metric` and, for withheld cells, `imputed_value`."""
    cells = unpivot_metrics(
        materialize(with_contexts(materialize(valid_df, "usable")), "contexts")
    )
    # Safe to broadcast: the number of bins is fixed, so there are at most a few hundred ratios.
    ratios = broadcast(fit_imputation_ratios(cells))
    estimate_sql = "least(greatest((coalesce(context, 0) + 1) * coalesce(ratio, 1) - 1, 0), ceiling)"
    return cells.join(
        ratios, ["place", "is_pooled", "context_class"], "left"
    ).withColumns(
        {
            "metric": metric_name("place"),
            "imputed_value": F.expr(f"CASE WHEN value < 0 THEN {estimate_sql} END"),
        }
    )


def impute_withheld_cells(feed_df: DataFrame) -> DataFrame:
    """Return each withheld cell in the valid rows with its imputed value and the context used."""
    return (
        with_imputed_values(valid(delivered_weeks(feed_df)))
        .where("value < 0")
        .withColumnRenamed("context", "nearby_value")
        .select(
            *LOAD_ORDER, *WEEKLY_INFO.key, "metric", "nearby_value", "imputed_value"
        )
    )


def totals_with_withheld(feed_df: DataFrame, weekly: DataFrame) -> DataFrame:
    """Sum a load's inserts into the weekly table per week and metric, with and without imputation.

    Rows dropped as duplicates are excluded from the totals but still used to fit the imputation.
    """
    classified_df = judge(
        feed_df, weekly, replace(WEEKLY_RULE, candidates=delivered_weeks)
    )
    return (
        inserted(with_imputed_values(valid(classified_df)))
        .groupBy("collection_week", "metric")
        .agg(
            count("imputed_value").alias("withheld_cells"),
            total(suppressed_to_null("value")).alias("disclosed_total"),
            total(coalesce("imputed_value", "value")).alias("estimated_total"),
        )
    )


def impute_withheld_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every withheld value in the capacity files."""
    return impute_withheld_cells(scan(spark, data_dir, WEEKLY_FEED))


def weekly_totals_with_withheld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each loaded weekly total is understated by treating withheld values as zero."""
    feed_df = scan(spark, data_dir, WEEKLY_FEED)
    return totals_with_withheld(feed_df, scan(spark, data_dir, WEEKLY_INFO))


def _size_bin_sql(column: str) -> str:
    """Return SQL for a value's log-scale bin, or -1 if the value is withheld or null."""
    bin_sql = f"least(ceil({BINS_PER_DOUBLING} * log2(1 + {column})), {MAX_BIN})"
    return f"int(CASE WHEN {column} >= 0 THEN {bin_sql} ELSE -1 END)"


def _fit_odds(disclosed: np.ndarray, withheld: np.ndarray) -> np.ndarray:
    """Fit the odds per size bin so that `disclosed @ odds` best predicts withheld counts per context.

    Uses expectation maximisation for Poisson counts, which keeps the odds non-negative.
    """
    odds = np.full(disclosed.shape[1], withheld.sum() / disclosed.sum())
    for _ in range(FIT_ITERATIONS):
        expected = disclosed @ odds
        observed_to_expected = np.divide(
            withheld, expected, out=np.zeros_like(expected), where=expected > 0
        )
        odds *= disclosed.T @ observed_to_expected / disclosed.sum(axis=0)
    return odds
