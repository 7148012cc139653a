"""Find the nearest site in each period, searching once per query point rather than per period.

For sparse data, a plain join on period and cell is enough. For dense data, the search exploits the
fact that positions are fixed over time. Each position stores its periods as a bitmask, 64 per bucket
(`era`), and a cell's mask is the bitwise OR of its sites' masks. Each query point is first joined to
a bounded number of nearby sites, which resolves nearly all its periods. Only the unresolved periods
require a grid traversal.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, shiftright

from carelens.functions.measures import COMPARISON_DECIMALS
from carelens.functions.sphere import AXES, chord_to_arc_km
from carelens.operators.keys import union_all
from carelens.operators.proximity import SpatialGrid, aggregate_per_query_point
from carelens.runtime import materialize

PERIOD_BUCKET_BITS = 6
PERIODS_PER_BUCKET = 2**PERIOD_BUCKET_BITS

# Two distances that differ by more than this cannot tie after rounding.
TIE_TOLERANCE_KM = 2 * 10**-COMPARISON_DECIMALS

_SITE_COLUMNS = tuple(f"{axis}0" for axis in AXES)


def nearest_in_period(
    query_points: DataFrame,
    sites: DataFrame,
    distance_km: float,
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Add the value and `distance_km` of each query point's nearest site in its period, or nulls.

    `period_col` must be an integer column in both tables. Distances are compared to six decimal
    places, and ties are broken by the smallest value.
    """
    grid = replace(SpatialGrid.fit(query_points, sites, distance_km), hot_cells=None)
    if grid.depth:
        site_values = (
            sites.groupBy(period_col, *AXES)
            .agg(F.min(value_col))
            .toDF(period_col, *_SITE_COLUMNS, value_col)
        )
        pairs = _nearest_candidates(
            replace(grid, by=("era",)), query_points, sites, period_col
        )
        matches = pairs.join(site_values, [period_col, *_SITE_COLUMNS])
    else:
        matches = replace(grid, by=(period_col,)).search(
            query_points, sites, {value_col: F.min(value_col)}
        )
    rounded_sql = f"floor(distance_km * {10**COMPARISON_DECIMALS} + 0.5)"
    candidates = matches.withColumn(
        "distance_km", chord_to_arc_km(col("_near"))
    ).withColumn(
        "offer", expr(f"struct({rounded_sql} AS rounded, {value_col}, distance_km)")
    )
    nearest = aggregate_per_query_point(
        query_points, candidates, {"offer": F.min("offer")}
    )
    return nearest.select(
        *query_points.columns, f"offer.{value_col}", "offer.distance_km"
    )


def _nearest_candidates(
    grid: SpatialGrid, query_points: DataFrame, sites: DataFrame, period_col: str
) -> DataFrame:
    """Pair each query point with a small superset of the nearest positions in its period."""
    query_keys = [name for name in query_points.columns if name != period_col]
    query_masks = materialize(
        _aggregate_period_masks(query_points, query_keys, period_col, "wanted"),
        "seekers",
    )
    site_masks = materialize(
        _aggregate_period_masks(sites, list(AXES), period_col, "offered"), "places"
    )

    def prune(candidates: DataFrame) -> DataFrame:
        return _prune_dominated_cells(candidates, [*query_keys, "era"])

    near_matches = materialize(
        prune(grid.around(query_masks, site_masks)), "near-sites"
    )
    confirmed = near_matches.filter(col("_near") < col("_radius") - TIE_TOLERANCE_KM)
    resolved_masks = aggregate_per_query_point(
        query_masks, confirmed, {"periods": bit_or("periods")}
    )
    unresolved = resolved_masks.withColumn(
        "wanted", expr("wanted & ~nvl(periods, 0)")
    ).filter("wanted != 0")
    unresolved = materialize(unresolved.select(query_masks.columns), "seekers")
    far_matches = grid.single_sites(
        unresolved, site_masks, {"offered": bit_or("offered")}, prune
    )

    set_bits_sql = f"filter(sequence(0, {PERIODS_PER_BUCKET - 1}), bit -> getbit(periods, bit) = 1)"
    return (
        union_all(
            df.select(*query_keys, "era", "periods", "_near", *_SITE_COLUMNS)
            for df in (near_matches, far_matches)
        )
        .withColumn("bit", explode(expr(set_bits_sql)))
        .withColumn(period_col, col("era") * PERIODS_PER_BUCKET + col("bit"))
    )


def _aggregate_period_masks(
    df: DataFrame, keys: list[str], period_col: str, mask_col: str
) -> DataFrame:
    buckets = df.groupBy(*keys, shiftright(period_col, PERIOD_BUCKET_BITS).alias("era"))
    return buckets.agg(
        expr(
            f"bit_or(shiftleft(1L, int({period_col} & {PERIODS_PER_BUCKET - 1})))"
        ).alias(mask_col)
    )


def _prune_dominated_cells(candidates: DataFrame, query_keys: list[str]) -> DataFrame:
    """Keep cells with requested `periods` in which no other cell is guaranteed to have a closer site.

    Cells are swept by increasing distance from the query point. Each is tested at its minimum
    distance and dominates other cells from its maximum distance onwards.
    """
    sweep_events = expr(
        f"stack(2, _near - {TIE_TOLERANCE_KM}d, 0L, _far, offered) AS (_edge, _offer)"
    )
    distance_window = Window.partitionBy(*query_keys).orderBy("_edge")
    cumulative_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        candidates.filter("wanted & offered != 0")
        .select("*", sweep_events)
        .withColumn("_answered", bit_or("_offer").over(cumulative_window))
        .withColumn("periods", expr("wanted & offered & ~_answered"))
        .filter("periods != 0")
        .drop("_edge", "_offer", "_answered")
    )
