"""Detect weekly reports that deviate from their hospital's baseline.

Every stored row is scored as a separate report. A health system submits one row per site under a
shared ID, so its sites cannot be tracked across weeks. These rows are scored on their proportions:
each value is compared with what is typical for a site of that size in the same system.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from carelens.functions.measures import nan_to_null_columns, metric_name
from carelens.operators.skew import salted_join
from carelens.plans.weeks import hospital_weeks, report_week
from carelens.runtime import materialize
from carelens.schemas import ADULT_COVERAGE, HOSPITAL, METRICS, WEEKLY_INFO
from carelens.sources.datasets import scan

# Minimum score to flag a report for review. Eight metrics that each deviate by one typical change
# score less than half of this. Scores that are equal after rounding share a rank.
ANOMALY_THRESHOLD = 6
RANKING_DECIMALS = 3

# Number of the same hospital's values, nearest in time, that each value is compared with.
NEIGHBOURS = 4

# Minimum spread for every value, and a Poisson noise multiplier that widens it for small counts.
MIN_SPREAD = 0.05
COUNTING_NOISE = 0.5

# An ID averaging more rows per week than this is treated as a multi-site health system.
MAX_ROWS_PER_SITE = 3

_METRIC_INDICES = range(len(METRICS))
_BED_METRIC_INDICES = [idx for idx in _METRIC_INDICES if METRICS[idx] != ADULT_COVERAGE]


def patterns(weekly: DataFrame) -> DataFrame:
    """Compute nullable `expected_<idx>` and `step_<idx>` per hospital week and metric index.

    The expected value is the median of the hospital's two preceding and two following values, with
    the window shifted inward at either end of the series. This tracks a COVID wave or a new ward
    and is robust to a single outlier. The step is the median absolute log change between
    consecutive values. Metrics with fewer than five values have no baseline.
    """
    window_start = expr(
        f"least(greatest(nth - {NEIGHBOURS // 2}, 0), size(figures) - {NEIGHBOURS + 1})"
    )
    a, b, c, d = (
        expr(f"get(figures, first + {offset} + int(first + {offset} >= nth))")
        for offset in range(NEIGHBOURS)
    )
    middle_sum = greatest(least(a, b), least(c, d)) + least(
        greatest(a, b), greatest(c, d)
    )
    pivot_exprs = (
        expr(f"max(if(place = {idx} AND first >= 0, {name}, NULL)) AS {name}_{idx}")
        for idx in _METRIC_INDICES
        for name in ("expected", "step")
    )
    return (
        _metric_series(weekly)
        .select("*", posexplode("weeks").alias("nth", "report_week"))
        .withColumn("first", window_start)
        .withColumn("expected", middle_sum / 2)
        .groupBy("hospital_pk", "report_week", "is_pooled")
        .agg(*pivot_exprs)
    )


def score_reports(weekly: DataFrame) -> DataFrame:
    """Compute each row's `anomaly_score` as the L2 norm of its standardized residuals.

    Each residual is the log deviation from the expected value, divided by the typical spread.
    `metric`, `reported_value` and `expected_value` describe the metric with the largest residual.
    All four columns are null if none of the row's values has a baseline.
    """
    reports = weekly.select(
        *WEEKLY_INFO.key, report_week(), *nan_to_null_columns(*METRICS)
    )
    join_keys = ["hospital_pk", "report_week"]
    baselines = materialize(patterns(weekly), "patterns")
    single_site = salted_join(reports, baselines, join_keys, "left").filter(
        "is_pooled IS NOT TRUE"
    )
    pooled_baselines = materialize(baselines.filter("is_pooled"), "pooled-patterns")
    with_baselines = single_site.unionByName(
        _scale_to_sites(salted_join(reports, pooled_baselines, join_keys))
    )

    def score_metric(idx: int) -> Column:
        value = col(METRICS[idx])
        expected = col(f"expected_{idx}")
        spread = col(f"step_{idx}") + MIN_SPREAD + COUNTING_NOISE / sqrt(expected + 1)
        residual = F.abs(_log_ratio(value, expected)) / spread
        fields = {
            "surprise": residual,
            "place": lit(idx),
            "value": value,
            "expected": expected,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    sum_of_squares = " + ".join(
        f"nvl(pow(figures[{idx}].surprise, 2), 0)" for idx in _METRIC_INDICES
    )
    return (
        with_baselines.withColumn("figures", array(*map(score_metric, _METRIC_INDICES)))
        .withColumn("worst", array_max("figures"))
        .withColumn("worst", when(isnotnull("worst.surprise"), col("worst")))
        .select(
            *WEEKLY_INFO.key,
            expr(f"if(worst IS NULL, NULL, sqrt({sum_of_squares})) AS anomaly_score"),
            metric_name("worst.place"),
            col("worst.value").alias("reported_value"),
            col("worst.expected").alias("expected_value"),
        )
    )


def build_review_queues(
    weekly: DataFrame, hospital: DataFrame, top: int | None = None
) -> DataFrame:
    """Return every report with its score and the `has_pattern` and `needs_check` flags.

    Reports flagged for review get a `check_rank` within their state; hospitals with no known state
    share one queue. If `top` is set, only reports up to that rank are returned.
    """
    hospital_info = hospital.select("hospital_pk", "hospital_name", "state")
    scores = materialize(score_reports(weekly), "scores")
    enriched = salted_join(scores, hospital_info, ["hospital_pk"], "left")
    needs_check = (col("anomaly_score") >= ANOMALY_THRESHOLD).eqNullSafe(True)
    rank_key = struct(
        "state", F.round("anomaly_score", RANKING_DECIMALS).alias("score")
    )
    flagged = enriched.filter(needs_check).withColumn("grade", rank_key)
    # Derive ranks from counts per state and rounded score, so no task sorts a state's reports.
    cumulative_window = Window.partitionBy("grade.state").orderBy(desc("grade.score"))
    rank = F.sum("count").over(cumulative_window) - col("count") + 1
    ranks = flagged.groupBy("grade").count().select("grade", rank.alias("check_rank"))
    reports = flagged.join(ranks, "grade")
    if top is None:
        reports = reports.unionByName(
            enriched.filter(~needs_check), allowMissingColumns=True
        )
    else:
        reports = reports.filter(col("check_rank") <= top)
    return reports.select(
        *("state", "check_rank", "hospital_pk", "hospital_name", "collection_week"),
        isnotnull("anomaly_score").alias("has_pattern"),
        needs_check.alias("needs_check"),
        *("anomaly_score", "metric", "reported_value", "expected_value"),
    )


def detect_unusual_reports(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Score every weekly report and rank the anomalies in each state for review."""
    return build_review_queues(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL), top
    )


def _metric_series(weekly: DataFrame) -> DataFrame:
    """Collect non-null values (`figures`) and their `weeks` by hospital and metric index (`place`).

    The arrays hold one element per week, so their size is bounded by the date range.
    """
    report = struct("report_week", array(*METRICS).alias("metrics"))
    non_null_reports = F.filter(
        "reports", lambda r: get(r["metrics"], "place").isNotNull()
    )
    values = transform("given", lambda r: get(r["metrics"], "place"))
    log_changes = transform(
        "figures", lambda x, i: F.abs(_log_ratio(x, get("figures", i - 1)))
    )
    return (
        hospital_weeks(weekly, *METRICS)
        .groupBy("hospital_pk")
        .agg(
            sort_array(collect_list(report)).alias("reports"),
            (avg("source_rows") > MAX_ROWS_PER_SITE).alias("is_pooled"),
        )
        .withColumn("place", explode(lit(list(_METRIC_INDICES))))
        .withColumn("given", non_null_reports)
        .withColumns({"weeks": col("given.report_week"), "figures": values})
        .withColumn(
            "step", get(sort_array(log_changes), expr("int(size(figures) / 2)"))
        )
        .drop("reports", "given")
    )


def _scale_to_sites(reports: DataFrame) -> DataFrame:
    """Scale a health system's baseline to each of its site-level rows.

    A site's size is the median ratio of its bed metrics to the system's, which is robust to a
    single outlier. The step is replaced by the sites' median absolute log deviation from the scaled
    baseline. A zero is assumed to mean that the site has no such ward.
    """

    def compute_ratio(idx: int) -> Column:
        value = col(METRICS[idx])
        return when(value > 0, try_divide(value, f"expected_{idx}"))

    def scale_expected(idx: int) -> Column:
        expected = when(col(METRICS[idx]) > 0, col(f"expected_{idx}"))
        return expected * col("size") if idx in _BED_METRIC_INDICES else expected

    def compute_median_deviation(idx: int) -> Column:
        deviation = F.abs(_log_ratio(col(METRICS[idx]), col(f"expected_{idx}")))
        return percentile_approx(deviation, 0.5).alias(f"step_{idx}")

    sites = (
        reports.withColumn(
            "ratios",
            sort_array(array_compact(array(*map(compute_ratio, _BED_METRIC_INDICES)))),
        )
        .withColumn("size", expr("get(ratios, int((size(ratios) - 1) / 2))"))
        .withColumns(
            {f"expected_{idx}": scale_expected(idx) for idx in _METRIC_INDICES}
        )
        .drop("ratios", "size", *(f"step_{idx}" for idx in _METRIC_INDICES))
    )
    sites = materialize(sites, "sites")
    deviations = materialize(
        sites.groupBy("hospital_pk").agg(
            *map(compute_median_deviation, _METRIC_INDICES)
        ),
        "site-gaps",
    )
    return salted_join(sites, deviations, ["hospital_pk"])


def _log_ratio(value: Column, reference: Column) -> Column:
    return log((value + 1) / (reference + 1))
