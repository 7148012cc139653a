"""Uniqueness and referential integrity checks, since Parquet enforces neither."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_replace, trim, when

from carelens.functions import cells
from carelens.operators.keys import repeated_keys, union_all
from carelens.schemas import (
    GEO,
    HOSPITAL,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan


def find_key_violations(
    hospital: DataFrame, weekly: DataFrame, quality_lines: DataFrame
) -> DataFrame:
    """Find duplicate hospitals, duplicate hospital weeks and duplicate ids per information file."""
    quality_keys = quality_lines.select(cells.text("facility_id"), "file_date")
    keys_by_table = {
        HOSPITAL.name: hospital.selectExpr("hospital_pk", "date(NULL)"),
        WEEKLY_INFO.name: weekly.select(*WEEKLY_INFO.key),
        QUALITY_FEED.name: quality_keys,
    }
    all_keys = union_all(
        df.toDF("hospital_pk", "key_date").withColumn("table_name", lit(name))
        for name, df in keys_by_table.items()
    )
    keys_with_id = all_keys.filter("hospital_pk IS NOT NULL")
    return repeated_keys(keys_with_id, ["table_name", "hospital_pk", "key_date"])


def find_orphan_ids(
    weekly: DataFrame, hospital: DataFrame, quality: DataFrame, geo: DataFrame
) -> DataFrame:
    """Find ids with no hospital row, with their row counts per table and first and last weeks."""
    tables = {"weekly": weekly, "quality": quality, "geo": geo}
    references = union_all(
        df.selectExpr(
            "hospital_pk",
            f"'{name}' AS found_in",
            "collection_week" if df is weekly else "date(NULL) AS collection_week",
        )
        for name, df in tables.items()
    )
    stats_by_id = references.groupBy("hospital_pk").agg(
        *(expr(f"count_if(found_in = '{name}') AS {name}_rows") for name in tables),
        F.min("collection_week").alias("first_week"),
        F.max("collection_week").alias("last_week"),
    )
    return stats_by_id.join(hospital, "hospital_pk", "left_anti")


def find_near_miss_ids(
    weekly_lines: DataFrame, quality_lines: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Find unknown feed ids that match known ids apart from surrounding spaces or leading zeros.

    `matches` counts the matching hospitals. `hospital_pk` is set only if the match is unique.
    """

    def normalize_id(col_name: str) -> Column:
        return regexp_replace(trim(col_name), "^0+", "")

    feed_ids = union_all(
        lines.select(lit(spec.name), cells.text(id_col), "file_date").toDF(
            "feed_name", "delivered_pk", "file_date"
        )
        for spec, lines, id_col in (
            (WEEKLY_FEED, weekly_lines, "hospital_pk"),
            (QUALITY_FEED, quality_lines, "facility_id"),
        )
    )
    unknown = (
        feed_ids.groupBy("feed_name", "delivered_pk")
        .agg(count("*").alias("line_count"), F.max("file_date").alias("last_file"))
        .join(hospital, col("delivered_pk") == col("hospital_pk"), "left_anti")
    )
    known = (
        hospital.filter(col("hospital_pk").rlike("[^ 0]"))
        .groupBy(normalize_id("hospital_pk").alias("stem"))
        .agg(
            count("*").alias("matches"),
            when(count("*") == 1, F.min("hospital_pk")).alias("hospital_pk"),
        )
    )
    return (
        unknown.withColumn("stem", normalize_id("delivered_pk"))
        .join(known, "stem")
        .drop("stem")
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unique key violations with the row count for each duplicate key."""
    specs = (HOSPITAL, WEEKLY_INFO, QUALITY_FEED)
    return find_key_violations(*(scan(spark, data_dir, spec) for spec in specs))


def orphan_hospital_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are missing from the hospital table and so from reports by state or type."""
    specs = (WEEKLY_INFO, HOSPITAL, QUALITY, GEO)
    return find_orphan_ids(*(scan(spark, data_dir, spec) for spec in specs))


def mistyped_hospital_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match padded and zero-stripped ids, which would load as new hospitals, to known ids."""
    specs = (WEEKLY_FEED, QUALITY_FEED, HOSPITAL)
    return find_near_miss_ids(*(scan(spark, data_dir, spec) for spec in specs))
