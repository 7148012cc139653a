"""Tests for spatial searches against a brute-force NumPy reference on skewed synthetic locations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from carelens.operators.keys import union_all
from carelens.operators.proximity import SpatialGrid
from carelens.plans.geography import backup, hotspots, networks
from carelens.plans.geography.places import get_hospital_positions
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    GEO,
    ICU_BEDS,
    ICU_USED,
    WEEKLY_INFO,
)
from tests.comparison import assert_same_rows, find_connected_components
from tests.made_up import FRIDAY, friday, table


class SyntheticLocations:
    """An antimeridian cluster with a dense core, plus duplicate, polar and collinear points."""

    def __init__(self):
        rng = np.random.default_rng(4)
        points = np.concatenate(
            [
                rng.normal((180, -40), 0.25, (900, 2)),
                rng.normal((179.9, -40.1), 0.004, (500, 2)),
                np.tile((-179.8, -39.9), (1_100, 1)),
                np.column_stack(
                    [rng.uniform(-180, 180, 60), rng.uniform(89.6, 90, 60)]
                ),
                np.column_stack([10 + 0.2 * np.arange(6), np.zeros(6)]),
            ]
        )
        points[:, 0] = (points[:, 0] + 180) % 360 - 180
        self.points = points.round(6)
        self.ids = [f"h{i:04d}" for i in rng.permutation(len(points))]
        self.beds = rng.integers(1, 20, len(points)).astype(float)
        self.beds[[0, 1, 2, 2_500, -1]] = 30
        self.used = self.beds * rng.choice([0.5, 0.85, 1.0], len(points))

        lon, lat = np.radians(self.points).T
        haversine = (
            np.sin((lat[:, None] - lat) / 2) ** 2
            + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
        )
        self.km = 2 * 6371 * np.arcsin(np.sqrt(haversine))

    def within(self, radius_km):
        return self.km.round(6) <= radius_km

    def geo(self, spark):
        geocodes = (f"POINT ({lon:.6f} {lat:.6f})" for lon, lat in self.points)
        rows = zip(self.ids, geocodes, strict=True)
        return table(
            spark,
            GEO,
            [{"hospital_pk": pk, "hospital_geocode": geocode} for pk, geocode in rows],
        )

    def weekly(self, spark, week=FRIDAY, beds_used=None):
        beds_used = self.used if beds_used is None else beds_used
        rows = [
            {"hospital_pk": pk, "collection_week": week, ICU_BEDS: beds, ICU_USED: used}
            for pk, beds, used in zip(self.ids, self.beds, beds_used, strict=True)
        ]
        return table(spark, WEEKLY_INFO, rows)


@pytest.fixture(scope="module")
def world():
    return SyntheticLocations()


def test_neighbour_counts_and_icu_bed_totals_match_brute_force(spark, world):
    is_neighbour = world.within(25) & ~np.eye(len(world.ids), dtype=bool)
    expected = zip(
        world.ids,
        world.beds,
        is_neighbour.sum(axis=1),
        is_neighbour @ world.beds,
        strict=True,
    )
    assert_same_rows(
        backup.sum_nearby_icu_beds(world.weekly(spark), world.geo(spark)), expected
    )


def test_nearest_available_icu_matches_brute_force(spark, world):
    # Fewer hospitals have free beds in later weeks, which increases the distance to the nearest one.
    rng = np.random.default_rng(5)
    used_by_week = {FRIDAY: world.used}
    for week, availability_rate in ((1, 0.1), (2, 0.005), (70, 0.02)):
        has_capacity = rng.random(len(world.ids)) < availability_rate
        used_by_week[friday(week)] = np.where(has_capacity, world.used, world.beds)

    expected, in_range = [], world.within(50)
    for week, free_beds in (
        (week, world.beds - beds_used) for week, beds_used in used_by_week.items()
    ):
        is_candidate = in_range & (free_beds.round(6) >= 1)
        for origin in np.flatnonzero(free_beds == 0):
            candidates = [
                (
                    world.ids[neighbour],
                    world.km[origin, neighbour],
                    free_beds[neighbour],
                )
                for neighbour in np.flatnonzero(is_candidate[origin])
            ]
            nearest = min(
                candidates,
                key=lambda c: (round(float(c[1]), 6), c[0]),
                default=[None] * 3,
            )
            expected.append((world.ids[origin], week, *nearest))
    weekly_df = union_all(
        world.weekly(spark, week, beds_used) for week, beds_used in used_by_week.items()
    )
    assert_same_rows(
        backup.find_nearest_available_icu(weekly_df, world.geo(spark)), expected
    )


def test_service_areas_match_connected_components(spark, world):
    edges = (
        (world.ids[a], world.ids[b]) for a, b in np.argwhere(np.triu(world.within(10)))
    )
    assert_same_rows(
        networks.cluster_service_areas(world.geo(spark)),
        find_connected_components(world.ids, edges),
    )


def test_hops_to_hub_match_breadth_first_search(spark, world):
    adjacency = world.within(25)
    frontier = {node: world.ids[node] for node in np.flatnonzero(world.beds >= 30)}
    visited, hops = {}, 0
    while frontier:
        visited |= {node: (hops, hub) for node, hub in frontier.items()}
        by_hub_desc = sorted(frontier.items(), key=lambda item: item[1], reverse=True)
        frontier = {
            neighbour: hub
            for node, hub in by_hub_desc
            for neighbour in np.flatnonzero(adjacency[node]).tolist()
            if neighbour not in visited
        }
        hops += 1

    assert hops > 5
    expected = [
        (pk, *visited.get(node, (None, None))) for node, pk in enumerate(world.ids)
    ]
    assert_same_rows(
        networks.compute_hops_to_hub(world.weekly(spark), world.geo(spark)), expected
    )


def test_hotspots_flag_clustered_outbreak_but_not_isolated_outliers(spark):
    rng = np.random.default_rng(9)
    covid_beds = rng.normal(10, 2, (20, 12))
    covid_beds[3] += 6
    covid_beds[7, 0] += 12
    covid_beds[9, 0] = 1_000
    weekly_rows, geo_rows = [], []
    for (town, i), beds in np.ndenumerate(covid_beds):
        hospital = {"hospital_pk": f"{town}-{i}"}
        weekly_rows.append(
            {**hospital, "collection_week": FRIDAY, ADULT_BEDS: 100.0, COVID_BEDS: beds}
        )
        geo_rows.append(
            {**hospital, "hospital_geocode": f"POINT ({town * 5} {10 + i / 100})"}
        )

    scores_df = hotspots.compute_hotspot_scores(
        table(spark, WEEKLY_INFO, weekly_rows), table(spark, GEO, geo_rows)
    )
    hotspots_df = scores_df.filter("is_hotspot").select("hospital_pk", "hospitals")
    assert_same_rows(hotspots_df, [(f"3-{i}", 12) for i in range(12)])


def test_spatial_grid_avoids_enumerating_all_pairs_in_dense_areas(spark, world):
    positions_df = get_hospital_positions(world.geo(spark))
    grid = SpatialGrid.fit(positions_df, positions_df, 25)
    matches_df = grid.search(
        positions_df,
        positions_df.withColumn("sites", lit(1)),
        {"sites": F.sum("sites")},
    )
    row_count, pair_count = matches_df.agg(count("*"), F.sum("sites")).first()

    assert grid.depth > 1
    assert pair_count == world.within(25).sum()
    assert row_count < pair_count / 8
