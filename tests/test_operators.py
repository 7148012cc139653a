"""Tests comparing distributed operators with plain Python on synthetic data with hot keys."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from carelens.operators import dated, ordered, skew
from carelens.operators.components import group_by_component
from carelens.operators.ordered import sum_consecutive_pairs, with_previous
from carelens.operators.skew import SkewAwareWindow, HotKeys, salted_join
from carelens.runtime import materialize, create_small_df
from tests.comparison import (
    assert_same_rows,
    find_connected_components,
    get_physical_plan,
)
from tests.made_up import friday

pytestmark = pytest.mark.usefixtures("large_plans")


@pytest.fixture(scope="module")
def skewed():
    """Return (key, value) rows where the keys `hot` and null each account for a third."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 3_000
        + [None] * 3_001
        + [f"k{rng.randrange(900)}" for _ in range(3_000)]
    )
    rng.shuffle(keys)
    return [(key, rng.random()) for key in keys]


@pytest.fixture
def skewed_table(spark, skewed):
    return create_small_df(spark, skewed, "key string, value double")


def create_weekly_keys_df(spark, *keys_per_week):
    rows = [
        (key, friday(week))
        for week, count in enumerate(keys_per_week)
        for key in range(count)
    ]
    return create_small_df(spark, [*rows, (0, None)], "key int, day date")


def get_max_partition_share(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_detects_only_hot_keys(skewed_table):
    hot_keys = HotKeys(skewed_table, ["key"])
    detected_df = (
        skewed_table.filter(hot_keys.include(["key"])).select("key").distinct()
    )
    assert_same_rows(detected_df, [("hot",), (None,)])
    assert not HotKeys(skewed_table.filter("key LIKE 'k%'"), ["key"]).hashes


def test_repartitioning_scales_with_row_count_and_colocates_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    df = spark.range(16_000).selectExpr("id div 2 AS key")
    repartitioned_df = skew.spread(df, ["key"], HotKeys(df, ["key"]).row_count)
    assignments = repartitioned_df.select(spark_partition_id(), "key").collect()

    assert max(Counter(partition for partition, _ in assignments).values()) < 750
    assert len(assignments) == 16_000 and set(Counter(assignments).values()) == {2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed_table, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, n int"
    )
    expected = skewed_table.join(lookup_df, "key", how).collect()
    assert_same_rows(salted_join(skewed_table, lookup_df, ["key"], how), expected)


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(8_000).selectExpr("id div 8000 AS key")
    lookup_df = create_small_df(spark, [(0, 1)], "key long, n int")
    assert (
        get_max_partition_share(salted_join(duplicates_df, lookup_df, ["key"])) <= 0.5
    )


def test_salted_join_matches_keys_of_different_types(spark):
    df = spark.range(8_000).selectExpr("id div 8000 AS key")
    assert (
        salted_join(df, create_small_df(spark, [(0,)], "key int"), ["key"]).count()
        == 8_000
    )


def test_join_is_salted_only_when_lookup_exceeds_broadcast_threshold(spark):
    duplicates_df = spark.range(8_000).selectExpr("id div 8000 AS key")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    for lookup_size, is_salted in ((10, False), (1_000, True)):
        joined_df = salted_join(
            duplicates_df, spark.range(lookup_size).toDF("key"), ["key"]
        )
        assert ("_salt" in get_physical_plan(joined_df)) == is_salted
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) != is_salted


@pytest.mark.parametrize(
    ("bound", "kept"), [(99, [3, 15, 100]), (17, [3, 100, 100]), (0, [100, 100, 100])]
)
def test_history_is_pruned_to_keys_of_late_arriving_rows(
    spark, monkeypatch, bound, kept
):
    monkeypatch.setattr(dated, "MOST_BROADCAST_KEYS", bound)
    history_df = create_weekly_keys_df(spark, 100, 100, 100, 100)
    batch_df = create_weekly_keys_df(spark, 3, 15, 90)
    pruned_df = dated.prune_to_batch(history_df, batch_df, ["key", "day"], "day")
    assert_same_rows(pruned_df, create_weekly_keys_df(spark, *kept).dropna().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_by_date_matches_plain_join(spark, how):
    df = create_weekly_keys_df(spark, 50, 50, 50, 50)
    lookup_df = create_weekly_keys_df(spark, 3, 0, 90).withColumn("found", lit(True))
    expected = df.join(lookup_df, ["key", "day"], how).collect()
    assert_same_rows(
        dated.join_by_date(df, lookup_df, ["key", "day"], "day", how), expected
    )


def test_window_aggregates_are_exact_and_avoid_partition_skew(skewed, skewed_table):
    values_by_key = defaultdict(list)
    for key, value in skewed:
        values_by_key[key].append(value)
    stats = {
        key: (len(group), statistics.median(group))
        for key, group in values_by_key.items()
    }

    window = SkewAwareWindow.of(skewed_table, ["key"]).with_aggregate(
        "size", F.count("*")
    )
    result_df = window.with_median("median", col("value")).rows()
    assert_same_rows(result_df, [(key, value, *stats[key]) for key, value in skewed])
    assert get_max_partition_share(result_df) < 0.15


@pytest.mark.parametrize("stretch_bytes", [1, 1_000, 10**9])
def test_lag_and_pairwise_sums_span_partition_boundaries(
    spark, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(ordered, "STRETCH_BYTES", stretch_bytes)
    rng = random.Random(2)
    series = {
        "long": [rng.choice([None, *range(9)]) for _ in range(3_000)],
        "short": [4, 1],
        "single": [3],
        "gappy": [1, None, 2],
    }
    rows = [
        (key, *entry) for key, values in series.items() for entry in enumerate(values)
    ]
    rng.shuffle(rows)

    def compute_expected_sum(values):
        terms = [(b - a) * b for a, b in pairwise(values) if None not in (a, b)]
        return sum(terms) if terms else None

    df = materialize(
        create_small_df(spark, rows, "key string, place int, value int"), "steps"
    )
    sums_df = sum_consecutive_pairs(
        df, ["key"], ["place"], "value", lambda a, b: (b - a) * b, "sum"
    )
    assert_same_rows(
        sums_df, [(key, compute_expected_sum(values)) for key, values in series.items()]
    )

    expected_lagged = [
        (key, i, value, series[key][i - 1] if i else None) for key, i, value in rows
    ]
    assert_same_rows(
        with_previous(df, ["key"], ["place"], "value", "previous"), expected_lagged
    )


def test_lag_splits_identical_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "STRETCH_BYTES", 1_000)
    duplicates_df = spark.range(8_000).selectExpr(
        "id div 8000 AS key", "id div 8000 AS value"
    )
    lagged_df = with_previous(duplicates_df, ["key"], ["value"], "value", "previous")
    assert lagged_df.filter("previous IS NULL").count() == 1
    assert get_max_partition_share(lagged_df) <= 0.5


def test_finds_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(range(300)))
    star_edges = [(300, leaf) for leaf in range(301, 2_500)]
    random_edges = [
        (rng.randrange(2_500, 3_000), rng.randrange(2_500, 3_000)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + [(7, 7), (1, 0)]

    nodes_df = spark.range(3_010).selectExpr("id", "id AS node")
    edges_df = create_small_df(spark, edges, "a long, b long")
    components_df = group_by_component(nodes_df, edges_df, "id", "min", "size")
    assert_same_rows(components_df, find_connected_components(range(3_010), edges))
