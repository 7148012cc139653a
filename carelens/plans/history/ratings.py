"""Rating history. Each hospital has one row per snapshot, so window partitions stay small."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from carelens.operators.ordered import build_scd2_history
from carelens.schemas import QUALITY
from carelens.sources.datasets import scan


def build_rating_periods(quality: DataFrame) -> DataFrame:
    """Build each hospital's SCD Type 2 rating history, including unrated periods."""
    return build_scd2_history(
        quality, ["hospital_pk"], "snapshot_date", ["rating"]
    ).drop("version_no")


def count_rating_transitions(quality: DataFrame) -> DataFrame:
    """Count hospitals per snapshot and transition, with their share of the `from_rating` total."""
    hospital_window = Window.partitionBy("hospital_pk").orderBy("snapshot_date")
    transitions = (
        quality.withColumn("to_rating", expr("coalesce(string(rating), 'unrated')"))
        .withColumn("from_rating", lag("to_rating").over(hospital_window))
        .filter("from_rating IS NOT NULL")
        .groupBy("snapshot_date", "from_rating", "to_rating")
        .agg(count("*").alias("hospitals"))
    )
    from_rating_window = Window.partitionBy("snapshot_date", "from_rating")
    return transitions.withColumn(
        "share", col("hospitals") / F.sum("hospitals").over(from_rating_window)
    )


def rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each hospital's ratings."""
    return build_rating_periods(scan(spark, data_dir, QUALITY))


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's rating transition matrix to measure rating stability."""
    return count_rating_transitions(scan(spark, data_dir, QUALITY))
