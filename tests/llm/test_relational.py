"""Tests for the join and prefix sum helpers shared by the corpus operators."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from carelens.llm import relational
from carelens.llm.relational import lookup_join, bloom_prefilter, with_prefix_sum
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_uses_salting_only_above_broadcast_threshold(
    spark, monkeypatch, how
):
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, 7, nullif(id, 1)) AS key")
    lookup_df = spark.range(10).selectExpr("int(id) AS key", "id AS fact")
    for threshold in (10, 9):
        monkeypatch.setattr(relational, "BROADCAST_ROWS", threshold)
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        assert ("_salt" in get_physical_plan(joined_df)) == (threshold < 10)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how).collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "SIEVE_WORDS", 100)
    filtered_df = bloom_prefilter(
        spark.range(50_000), spark.range(1_000).selectExpr("int(id) AS id"), ["id"]
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1_000 and filtered_df.count() < 5_000
    )


def test_prefix_sum_carries_across_range_buckets(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key", "id DIV 7 AS stretch")
    result_df = with_prefix_sum(df, ["key"], ["id"], col("id"), "before").select(
        "id", "before"
    )
    groups = (range(key, 100, 2) for key in (0, 1))
    assert_same_rows(
        result_df,
        [row for ids in groups for row in zip(ids, accumulate(ids, initial=0))],
    )
