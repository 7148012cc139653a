"""Exact radius searches on the globe that avoid all-pairs comparisons in dense areas.

Space is recursively partitioned into cubic cells until no cell has more than `MAX_SITES_PER_CELL`
distinct positions. Each cell stores the bounding box and aggregated values of its sites. A search
traverses nearby cells top-down: cells fully in range are used as a whole, cells fully out of range
are pruned, and only cells that cross the search boundary are expanded. Individual sites are
compared only at the leaf level, with a bounded number per cell.

For sparse data there is one level, and a search is a plain grid join. In a dense cluster of n
sites, a search costs O(sqrt(n)) rather than O(n). Inputs must have the columns `x`, `y` and `z`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    floor,
    least,
    lit,
    nvl,
    sequence,
    shiftright,
    when,
)

from carelens.functions.sphere import AXES, max_chord_length
from carelens.operators.keys import union_all
from carelens.operators.skew import (
    HotKeys,
    can_broadcast,
    salted_join,
    get_shuffle_partitions,
)
from carelens.runtime import materialize

MAX_SITES_PER_CELL = 64

# A cell splits in four along each axis. At the deepest level, the cell size is below a nanometre.
SPLIT_BITS = 2
SPLIT_FACTOR = 2**SPLIT_BITS
MAX_LEVEL = 24

_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")

# A bounding box spans x0 to x1, and likewise for y and z. These expressions compute a query point's
# minimum and maximum distance to a box, and the bounding box of several boxes.
_MIN_DISTANCE_SQL = """sqrt(pow(greatest(x0 - x, x - x1, 0), 2)
              + pow(greatest(y0 - y, y - y1, 0), 2)
              + pow(greatest(z0 - z, z - z1, 0), 2))"""
_MAX_DISTANCE_SQL = """sqrt(pow(greatest(x - x0, x1 - x), 2)
             + pow(greatest(y - y0, y1 - y), 2)
             + pow(greatest(z - z0, z1 - z), 2))"""
_BOUNDING_BOX_AGGS = (
    "min(x0) x0",
    "max(x1) x1",
    "min(y0) y0",
    "max(y1) y1",
    "min(z0) z0",
    "max(z1) z1",
)

CandidateFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SpatialGrid:
    """Hierarchical grid for searches up to a fixed radius. Rows must also match on the `by` columns."""

    reach: float
    depth: int
    by: tuple[str, ...]
    hot_cells: HotKeys | None = None

    @classmethod
    def fit(
        cls,
        query_points: DataFrame,
        sites: DataFrame,
        distance_km: float,
        by: Sequence[str] = (),
    ) -> SpatialGrid:
        """Fit a grid to the data's density. The grid is also valid for subsets of either table."""
        reach = max_chord_length(distance_km)
        hot_cells = HotKeys(
            _explode_root_cells(query_points, reach), [*by, *_CELL_COLUMNS]
        )
        return cls(reach, _choose_grid_depth(sites, reach, by), tuple(by), hot_cells)

    def for_subset(self, sites: DataFrame) -> SpatialGrid | None:
        """Return a grid for a subset of the sites, single-level if possible, or None if it is empty."""
        if not self.depth:
            return None if sites.isEmpty() else self
        max_count = _max_points_per_cell(sites, self.reach, 0, self.by)
        if max_count > MAX_SITES_PER_CELL:
            return self
        return replace(self, depth=0) if max_count else None

    def totals_within(
        self, query_points: DataFrame, sites: DataFrame, *value_cols: str
    ) -> DataFrame:
        """Sum `value_cols` over the sites in range of each query point; null if there are none."""
        sums = {name: F.sum(name) for name in value_cols}
        return aggregate_per_query_point(
            query_points, self.search(query_points, sites, sums), sums
        )

    def least_within(
        self, query_points: DataFrame, sites: DataFrame, value_col: str
    ) -> DataFrame:
        """Return the minimum site value in range of each query point, omitting unmatched points."""
        aggregations = {value_col: F.min(value_col)}
        query_window = Window.partitionBy(*query_points.columns)

        def prune_above_minimum(candidates: DataFrame) -> DataFrame:
            level_min = F.min(when(col("_settled"), col(value_col))).over(query_window)
            bounded = candidates.withColumn("_best", least("_best", level_min))
            return bounded.filter(f"_best IS NULL OR {value_col} <= _best")

        unbounded = query_points.withColumn(
            "_best", lit(None).cast(sites.schema[value_col].dataType)
        )
        matches = self.search(unbounded, sites, aggregations, prune_above_minimum)
        return matches.groupBy(*query_points.columns).agg(
            F.min(value_col).alias(value_col)
        )

    def next_to(self, df: DataFrame, sites: DataFrame) -> DataFrame:
        """Keep the rows in root cells that overlap any site's search radius."""
        join_keys = [*self.by, *_CELL_COLUMNS]
        overlapping = _explode_root_cells(sites, self.reach).select(join_keys)
        indexed_df = _with_grid_cell(df, lit(_cell_size(self.reach, 0)))
        cells = overlapping if can_broadcast(overlapping) else overlapping.distinct()
        return indexed_df.join(cells, join_keys, "left_semi").drop(*_CELL_COLUMNS)

    def around(self, query_points: DataFrame, sites: DataFrame) -> DataFrame:
        """Pair each query point with all of the distinct sites within its adaptive `_radius`.

        The radius starts at `reach` and is halved until it overlaps no dense cell, which bounds the
        number of pairs per query point.
        """
        scale = col("_scale")
        join_keys = [*self.by, "_scale", *_CELL_COLUMNS]
        cell_size = scale * _cell_size(self.reach, 0)
        radius = scale * self.reach
        scales = explode(lit([0.5**n for n in range(SPLIT_BITS * self.depth + 1)]))
        indexed_sites = _with_grid_cell(sites.withColumn("_scale", scales), cell_size)
        dense_cells = (
            indexed_sites.groupBy(join_keys)
            .count()
            .filter(col("count") > MAX_SITES_PER_CELL)
        )
        query_cells = _explode_overlapping_cells(
            query_points.withColumn("_scale", scales), radius, cell_size
        )
        dense_overlaps = salted_join(
            query_cells,
            materialize(dense_cells, "crowded-cells"),
            join_keys,
            "left_semi",
        )
        scaled_queries = aggregate_per_query_point(
            query_points, dense_overlaps, {"_scale": nvl(F.min(scale) / 2, lit(1.0))}
        )
        site_boxes = _to_bounding_boxes(indexed_sites)
        return (
            _explode_overlapping_cells(scaled_queries, radius, cell_size)
            .join(site_boxes, join_keys)
            .withColumns(
                {
                    "_near": F.expr(_MIN_DISTANCE_SQL),
                    "_far": F.expr(_MIN_DISTANCE_SQL),
                    "_radius": radius,
                }
            )
            .filter("_near < _radius")
            .drop("_scale", *_CELL_COLUMNS)
        )

    def single_sites(
        self,
        query_points: DataFrame,
        sites: DataFrame,
        aggregations: dict[str, Column],
        prune: CandidateFilter,
    ) -> DataFrame:
        """Like `search`, but expand every cell kept by `prune` down to individual positions."""
        is_single_point = F.expr("x0 = x1 AND y0 = y1 AND z0 = z1")
        matches = self._descend(
            query_points, self._contents(sites, aggregations), is_single_point, prune
        )
        return prune(matches)

    def neighbourhood(self, suffix: str = "") -> Column:
        """Return the ID of a position's level-1 cell, whose points are all in range of each other."""
        cell_size = _cell_size(self.reach, 1)
        return concat_ws(" ", *(floor(col(axis + suffix) / cell_size) for axis in AXES))

    def linked_neighbourhoods(self, sites: DataFrame) -> DataFrame:
        """Return neighbourhood pairs `a` < `b` linked by at least one pair of sites in range."""

        def with_pair(candidates: DataFrame) -> DataFrame:
            return candidates.withColumn("b", self.neighbourhood("0")).filter("a < b")

        def prune_redundant_pairs(candidates: DataFrame) -> DataFrame:
            pairs = materialize(with_pair(candidates), "cell-pairs")
            linked = pairs.filter("_settled").dropDuplicates(["a", "b"])
            return (
                salted_join(pairs, linked, ["a", "b"], "left_anti")
                .unionByName(linked)
                .drop("b")
            )

        query_points = (
            sites.select(*AXES).distinct().withColumn("a", self.neighbourhood())
        )
        matches = self.search(query_points, sites, {}, prune_redundant_pairs)
        return with_pair(matches).select("a", "b").distinct()

    def search(
        self,
        query_points: DataFrame,
        sites: DataFrame,
        aggregations: dict[str, Column],
        prune: CandidateFilter | None = None,
    ) -> DataFrame:
        """Pair each query point with disjoint cells and sites in range, and their aggregated values.

        `prune` may drop additional cells that cannot affect the caller's result. In its input, cells
        that are fully in range are flagged as `_settled`.
        """
        levels = self._contents(sites, aggregations)
        return self._descend(query_points, levels, col("_far") < self.reach, prune)

    def _descend(
        self,
        query_points: DataFrame,
        levels: list[DataFrame],
        stop_condition: Column,
        prune: CandidateFilter | None,
    ) -> DataFrame:
        """Traverse in-range cells level by level, expanding those that do not meet `stop_condition`."""
        if self.depth:
            # Each query point fans out to many cells, which Spark cannot infer from the row size.
            query_points = query_points.repartition(
                get_shuffle_partitions(query_points), *query_points.columns
            )
        frontier = _explode_root_cells(query_points, self.reach)
        hot_keys = self.hot_cells
        matches = []
        for level, level_df in enumerate(levels):
            candidates = (
                salted_join(
                    frontier, level_df, [*self.by, *_CELL_COLUMNS], hot=hot_keys
                )
                .withColumns(
                    {
                        "_near": F.expr(_MIN_DISTANCE_SQL),
                        "_far": F.expr(_MAX_DISTANCE_SQL),
                    }
                )
                .filter(col("_near") < self.reach)
                .withColumn("_settled", stop_condition)
                .drop(*_CELL_COLUMNS)
            )
            if level == self.depth:
                matches.append(candidates)
                break
            candidates = materialize(
                (prune(candidates) if prune else candidates)[candidates.columns],
                "cells-met",
            )
            matches.append(candidates.filter("_settled"))
            child_cell_exprs = (f"inner_{axis} AS cell_{axis}" for axis in AXES)
            frontier = candidates.filter("NOT _settled").selectExpr(
                *query_points.columns, *child_cell_exprs
            )
            hot_keys = None
            if frontier.isEmpty():
                break
        return union_all(matches)

    def _contents(
        self, sites: DataFrame, aggregations: dict[str, Column]
    ) -> list[DataFrame]:
        """Build one DataFrame per level, holding child cells or, at the leaf level, distinct sites."""
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        position_cols = [*self.by, *AXES]
        points = (
            sites.groupBy(position_cols).agg(*agg_exprs)
            if aggregations
            else sites[position_cols].distinct()
        )
        if self.depth:
            points = materialize(points, "sites")
        cell_size = _cell_size(self.reach, self.depth + 1)
        child_cell = {f"inner_{axis}": floor(col(axis) / cell_size) for axis in AXES}
        parent_cell = {
            f"cell_{axis}": shiftright(f"inner_{axis}", SPLIT_BITS) for axis in AXES
        }

        levels = [
            _to_bounding_boxes(points.withColumns(child_cell)).withColumns(parent_cell)
        ]
        for level in reversed(range(self.depth)):
            cells = (
                levels[0]
                .groupBy(*self.by, *_CELL_COLUMNS)
                .agg(*map(F.expr, _BOUNDING_BOX_AGGS), *agg_exprs)
            )
            if level:
                cells = materialize(cells, "cells")
            children = cells.withColumnsRenamed(
                {f"cell_{axis}": f"inner_{axis}" for axis in AXES}
            )
            levels.insert(0, children.withColumns(parent_cell))
        return levels


def aggregate_per_query_point(
    query_points: DataFrame, matches: DataFrame, aggregations: dict[str, Column]
) -> DataFrame:
    """Aggregate the matches for each distinct query point, keeping unmatched points."""
    combined = matches.select(*query_points.columns, *aggregations).unionByName(
        query_points, allowMissingColumns=True
    )
    return combined.groupBy(*query_points.columns).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _cell_size(reach: float, level: int) -> float:
    """Return the cell side length at `level`. At level 1, the cell diagonal is just under `reach`."""
    return 0.999 * reach / math.sqrt(len(AXES)) * SPLIT_FACTOR ** (1 - level)


def _choose_grid_depth(sites: DataFrame, reach: float, by: Sequence[str]) -> int:
    """Return the first probed level with no dense cells, skipping levels certain to have some."""
    positions = sites.select(*by, *AXES).distinct()
    level = 0
    while level < MAX_LEVEL:
        max_count = _max_points_per_cell(positions, reach, level, by)
        if max_count <= MAX_SITES_PER_CELL:
            return level
        level += math.ceil(math.log(max_count / MAX_SITES_PER_CELL, SPLIT_FACTOR**2))
    return MAX_LEVEL


def _max_points_per_cell(
    sites: DataFrame, reach: float, level: int, by: Sequence[str]
) -> int:
    cell_counts = (
        _with_grid_cell(sites, lit(_cell_size(reach, level)))
        .groupBy(*by, *_CELL_COLUMNS)
        .count()
    )
    return max(
        (count for (count,) in cell_counts[["count"]].orderBy(desc("count")).take(1)),
        default=0,
    )


def _to_bounding_boxes(points: DataFrame) -> DataFrame:
    corners = {f"{axis}{bound}": col(axis) for axis in AXES for bound in (0, 1)}
    return points.withColumns(corners).drop(*AXES)


def _with_grid_cell(df: DataFrame, cell_size: Column) -> DataFrame:
    return df.withColumns(
        {f"cell_{axis}": floor(col(axis) / cell_size) for axis in AXES}
    )


def _explode_root_cells(query_points: DataFrame, reach: float) -> DataFrame:
    return _explode_overlapping_cells(
        query_points, lit(reach), lit(_cell_size(reach, 0))
    )


def _explode_overlapping_cells(
    query_points: DataFrame, radius: Column, cell_size: Column
) -> DataFrame:
    """Explode each query point into one row per cell its radius overlaps, at most two per axis."""
    for axis in AXES:
        bounds = (
            floor((col(axis) + margin * radius) / cell_size)
            for margin in (-1.001, 1.001)
        )
        query_points = query_points.withColumn(
            f"cell_{axis}", explode(sequence(*bounds))
        )
    return query_points
