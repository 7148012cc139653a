"""Graph analysis of hospitals connected by short-distance transfers."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from carelens.functions.dates import DEFAULT_END_DATE
from carelens.functions.measures import meets_threshold
from carelens.functions.sphere import AXES
from carelens.operators.components import group_by_component
from carelens.operators.keys import union_all
from carelens.operators.proximity import SpatialGrid
from carelens.plans.geography.places import (
    get_hospital_positions,
    get_positions_with_icu_beds,
)
from carelens.plans.weeks import filter_trailing_window
from carelens.runtime import materialize
from carelens.schemas import GEO, WEEKLY_INFO
from carelens.sources.datasets import scan

AREA_LINK_KM = 10
TRANSFER_KM = 25
HUB_ICU_BEDS = 30


def cluster_service_areas(geo: DataFrame, radius_km: float = AREA_LINK_KM) -> DataFrame:
    """Label each geocoded hospital with the smallest id and the size of its connected component.

    All hospitals in a small enough grid cell are connected, so the graph uses cells as nodes. Its
    size is bounded by the geographic extent, regardless of the number of hospitals.
    """
    positions = materialize(get_hospital_positions(geo), "places")
    grid = SpatialGrid.fit(positions, positions, radius_km)
    members = positions.select("hospital_pk", grid.neighbourhood().alias("node"))
    edges = grid.linked_neighbourhoods(positions)
    return group_by_component(
        members, edges, "hospital_pk", smallest="area_id", size="area_size"
    )


def compute_hops_to_hub(
    weekly: DataFrame, geo: DataFrame, radius_km: float = TRANSFER_KM
) -> DataFrame:
    """Find each geocoded hospital's nearest hub by `hops`, breaking ties by smallest hub id.

    Runs a multi-source breadth-first search from all hubs. Each iteration checks only hospitals in
    cells adjacent to the frontier, assigns each the smallest hub id among frontier hospitals in
    range, and materializes only those that match. The full edge list is never built.
    """
    positions = materialize(get_positions_with_icu_beds(weekly, geo), "places")
    grid = SpatialGrid.fit(positions, positions, radius_km)
    hubs = positions.filter(meets_threshold("icu_beds", HUB_ICU_BEDS))
    frontier = hubs.selectExpr("hospital_pk", *AXES, "hospital_pk AS hub_pk")
    levels = []
    while (frontier_grid := grid.for_subset(frontier)) is not None:
        levels.append(
            frontier.selectExpr("hospital_pk", f"{len(levels)} AS hops", "hub_pk")
        )
        nearby = grid.next_to(positions.select("hospital_pk", *AXES), frontier)
        # Only the last two levels need excluding; earlier ones are out of the frontier's range.
        candidates = nearby.join(union_all(levels[-2:]), "hospital_pk", "left_anti")
        frontier = materialize(
            frontier_grid.least_within(candidates, frontier, "hub_pk"), "ring"
        )
    visited = union_all(
        [*levels, frontier.selectExpr("hospital_pk", "0 AS hops", "hub_pk")]
    )
    return positions.select("hospital_pk").join(visited, "hospital_pk", "left")


def hospital_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into service areas connected by hops of at most 10 km."""
    return cluster_service_areas(scan(spark, data_dir, GEO))


def transfer_hops_to_icu(
    spark: SparkSession, data_dir: str, end_date: datetime.date = DEFAULT_END_DATE
) -> DataFrame:
    """Count the transfers of up to 25 km between each hospital and an ICU of 30 beds or more."""
    recent_weekly = filter_trailing_window(scan(spark, data_dir, WEEKLY_INFO), end_date)
    return compute_hops_to_hub(recent_weekly, scan(spark, data_dir, GEO))
