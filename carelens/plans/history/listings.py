"""Change history from the information files. The hospital table keeps only each first record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, when

from carelens.functions import cells
from carelens.operators.keys import distinct_dates_subquery, first_per_key
from carelens.operators.ordered import build_scd2_history
from carelens.plans.lines import hospital_candidates
from carelens.schemas import LOAD_ORDER, QUALITY_FEED
from carelens.sources.datasets import scan

TRACKED_COLUMNS = (
    "hospital_name",
    "address",
    "state",
    "hospital_type",
    "emergency_services",
)


def build_hospital_versions(lines: DataFrame) -> DataFrame:
    """Build each hospital's SCD Type 2 history from its first record in each snapshot."""
    candidates = hospital_candidates(lines).filter("hospital_pk IS NOT NULL")
    snapshots = first_per_key(candidates, ["hospital_pk", "snapshot_date"], LOAD_ORDER)
    return build_scd2_history(
        snapshots, ["hospital_pk"], "snapshot_date", TRACKED_COLUMNS
    ).drop("snapshots")


def detect_listing_changes(lines: DataFrame) -> DataFrame:
    """Return hospitals in only one of two consecutive snapshots, with their `change_type`."""
    # Each hospital's collected set is bounded by the number of snapshot dates.
    listing_dates = (
        lines.groupBy(cells.text("facility_id").alias("hospital_pk"))
        .agg(collect_set("snapshot_date").alias("listed_on"))
        .filter("hospital_pk IS NOT NULL")
        .withColumn("calendar", distinct_dates_subquery(lines, "snapshot_date"))
    )
    snapshot_pairs = (
        listing_dates.selectExpr("*", "posexplode(calendar) AS (place, snapshot_date)")
        .filter("place > 0")
        .withColumn("previous_date", expr("get(calendar, place - 1)"))
    )
    was_listed = expr("array_contains(listed_on, previous_date)")
    change_type = (
        when(was_listed, "dropped")
        .when(expr("array_min(listed_on) < snapshot_date"), "returned")
        .otherwise("added")
    )
    changed = snapshot_pairs.filter(
        was_listed != expr("array_contains(listed_on, snapshot_date)")
    )
    return changed.select(
        "snapshot_date",
        "hospital_pk",
        "previous_date",
        change_type.alias("change_type"),
    )


def hospital_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each hospital's name, address, state, type and emergency services."""
    return build_hospital_versions(scan(spark, data_dir, QUALITY_FEED))


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hospitals that were added, dropped or relisted between consecutive snapshots."""
    return detect_listing_changes(scan(spark, data_dir, QUALITY_FEED))
