"""Aggregate bed totals at each dashboard drill-down level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, grouping_id, lit

from carelens.functions.measures import nan_to_null, total
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    HOSPITAL,
    ICU_BEDS,
    ICU_USED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan

BED_TOTALS = {
    "adult_beds": ADULT_BEDS,
    "icu_beds": ICU_BEDS,
    "icu_beds_used": ICU_USED,
    "covid_beds": COVID_BEDS,
}

# Grain labels, indexed by Spark's grouping id for state and hospital type.
GRAINS = ("state_type", "state", "type", "all")


def build_bed_cube(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Compute weekly totals by state and type, by state, by type and overall.

    Unknown hospitals are included. Each hospital has one state and type, so counts are additive.
    Subtotals are rolled up from the finest grain to avoid expanding the weekly rows four times.
    """
    per_hospital = weekly.groupBy(*WEEKLY_INFO.key).agg(
        lit(1).alias("hospitals"),
        count("*").alias("record_count"),
        *(
            total(nan_to_null(metric)).alias(name)
            for name, metric in BED_TOTALS.items()
        ),
    )
    measures = ["hospitals", "record_count", *BED_TOTALS]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    week, state, hospital_type = dimensions = [
        "collection_week",
        "state",
        "hospital_type",
    ]
    grouping_sets = [dimensions, [week, state], [week, hospital_type], [week]]
    grain = get(lit(list(GRAINS)), grouping_id().cast("int")).alias("grain")
    return (
        per_hospital.join(
            hospital.select("hospital_pk", state, hospital_type), "hospital_pk", "left"
        )
        .groupBy(*dimensions)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *dimensions)
        .agg(grain, *sum_exprs)
        .select(week, "grain", state, hospital_type, *measures)
    )


def capacity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly bed totals by state and hospital type, including all subtotals."""
    return build_bed_cube(
        scan(spark, data_dir, WEEKLY_INFO), scan(spark, data_dir, HOSPITAL)
    )
