"""Denormalized data mart of hospital weeks with details, location and point-in-time ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from carelens.functions.measures import nan_to_null
from carelens.plans.weeks import hospital_weeks, join_rating_as_of
from carelens.schemas import (
    GEO,
    HOSPITAL,
    METRICS,
    QUALITY,
    STORE_TABLES,
    WEEKLY_INFO,
    TableSpec,
    build_schema,
)
from carelens.sources.store import Store, create_scratch_store
from carelens.sources.table import Table

MART = TableSpec(
    "hospital_week_mart",
    build_schema(
        hospital_pk=StringType(),
        report_week=DateType(),
        **dict.fromkeys(METRICS, DoubleType()),
        source_rows=LongType(),
        hospital_name=StringType(),
        state=StringType(),
        hospital_type=StringType(),
        fips_code=DoubleType(),
        hospital_geocode=StringType(),
        rating=IntegerType(),
        rating_date=DateType(),
    ),
    key=("hospital_pk", "report_week"),
    partition_by="report_week",
)


def denormalize_hospital_weeks(
    weekly: DataFrame, hospital: DataFrame, quality: DataFrame, geo: DataFrame
) -> DataFrame:
    """Add details, location and rating to each hospital week. The joins share one shuffle by id."""
    details = hospital.select("hospital_pk", "hospital_name", "state", "hospital_type")
    enriched_weeks = (
        hospital_weeks(weekly, *METRICS)
        .join(details, "hospital_pk", "left")
        .join(
            geo.withColumn("fips_code", nan_to_null("fips_code")), "hospital_pk", "left"
        )
    )
    return join_rating_as_of(enriched_weeks, quality, "report_week")


def publish_mart(store: Store) -> Table:
    """Write the mart to the store, partitioned by week, overwriting any previous version."""
    mart = store.table(MART).create_if_absent()
    mart.replace(
        denormalize_hospital_weeks(
            *map(store.read, (WEEKLY_INFO, HOSPITAL, QUALITY, GEO))
        )
    )
    return mart


def hospital_week_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hospital week mart to a scratch store and return its contents."""
    return publish_mart(create_scratch_store(spark, data_dir, *STORE_TABLES)).read()
