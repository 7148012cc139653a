"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from carelens.functions import cells
from carelens.functions.measures import percent
from carelens.operators.skew import salted_join
from carelens.plans.weeks import explode_end_dates, filter_reported_icu
from carelens.schemas import HOSPITAL, ICU_BEDS, ICU_USED, WEEKLY_FEED, WEEKLY_INFO
from carelens.sources.datasets import scan

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many ids bounds the count error at 0.2 percent of a file's lines. An id with 5
# percent of the lines always meets the heavy-hitter threshold; one under 4 percent never does.
MAX_TRACKED_IDS = 1_000
HEAVY_HITTER_SHARE = 0.045


def estimate_reporting_hospitals(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Count rows and estimate distinct hospitals per trailing 30-day window, by state and overall.

    One sketch is built per state and date, then merged for the window and national estimates.
    """
    per_date = (
        salted_join(
            weekly, hospital.select("hospital_pk", "state"), ["hospital_pk"], "left"
        )
        .groupBy("state", "collection_week")
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(xxhash64("hospital_pk"), HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        explode_end_dates(per_date, weekly)
        .groupingSets([["end_date", "state"], ["end_date"]], "end_date", "state")
        .agg(
            when(grouping("state") == 1, "all").otherwise("state").alias("grain"),
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("hospitals"),
        )
        .filter("grain = 'all' OR state IS NOT NULL")
        .select("end_date", "grain", "state", "record_count", "hospitals")
    )


def estimate_occupancy_quantiles(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Estimate ICU occupancy quantiles per date and hospital type."""
    occupancies = filter_reported_icu(weekly).select(
        *WEEKLY_INFO.key, percent(ICU_USED, ICU_BEDS).alias("occupancy")
    )
    hospital_types = hospital.select("hospital_pk", "hospital_type").filter(
        "hospital_type IS NOT NULL"
    )
    estimates = percentile_approx(
        "occupancy", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        salted_join(occupancies, hospital_types, ["hospital_pk"])
        .groupBy("collection_week", "hospital_type")
        .agg(
            count("*").alias("record_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(lines: DataFrame) -> DataFrame:
    """Return ids with about 5 percent or more of a file's lines, with an estimated `line_count`."""
    top_k = int(1 / HEAVY_HITTER_SHARE) + 2
    return (
        lines.select("file_date", cells.text("hospital_pk").alias("id"))
        .filter("id IS NOT NULL")
        .groupBy("file_date")
        .agg(
            count("*").alias("file_lines"),
            expr(f"approx_top_k(id, {top_k}, {MAX_TRACKED_IDS}) AS frequent"),
        )
        .selectExpr(
            "file_date", "file_lines", "inline(frequent) AS (hospital_pk, line_count)"
        )
        .filter(col("line_count") >= col("file_lines") * HEAVY_HITTER_SHARE)
        .select("file_date", "hospital_pk", "file_lines", "line_count")
    )


def approx_reporting_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hospitals in each historical report window, by state and overall."""
    return estimate_reporting_hospitals(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )


def approx_icu_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-tail ICU occupancy per hospital type, which a mean would hide."""
    return estimate_occupancy_quantiles(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids with enough lines in one capacity file to distort its totals."""
    return find_heavy_hitters(scan(spark, data_dir, WEEKLY_FEED))
