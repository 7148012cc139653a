"""Tests that data quality checks detect the issues they target. All rows and errors are synthetic."""

import random

from carelens.plans.data_quality.drift import compute_file_drift
from carelens.plans.data_quality.integrity import find_near_miss_ids
from carelens.schemas import (
    ADULT_BEDS,
    HOSPITAL,
    PEDIATRIC_BEDS,
    QUALITY_FEED,
    WEEKLY_FEED,
)
from tests.comparison import assert_same_rows
from tests.made_up import FRIDAY, friday, table, make_weekly_row


def test_major_drift_flags_swapped_columns_but_not_sampling_noise(spark):
    rng = random.Random(8)

    def make_row(file_index):
        beds = [rng.lognormvariate(5, 1), rng.lognormvariate(2, 1)]
        metrics = beds[::-1] if file_index == 2 else beds
        return make_weekly_row("a", FRIDAY, *metrics, file_date=friday(file_index))

    feed_df = table(
        spark,
        WEEKLY_FEED,
        [make_row(file_index) for file_index in range(3) for _ in range(1_000)],
    )
    major_drift_df = (
        compute_file_drift(feed_df).filter("is_major").select("file_date", "metric")
    )
    assert_same_rows(
        major_drift_df, [(friday(2), ADULT_BEDS), (friday(2), PEDIATRIC_BEDS)]
    )


def test_near_miss_id_resolves_only_when_match_is_unique(spark):
    hospital_df = table(
        spark, HOSPITAL, [{"hospital_pk": pk} for pk in ("0101", "07", "007", "0")]
    )
    delivered_pks = ["0101", "101", "101", " 0101 ", "7", "1010", "00", None]
    feed_df = table(
        spark, WEEKLY_FEED, [make_weekly_row(pk, FRIDAY) for pk in delivered_pks]
    )

    result_df = find_near_miss_ids(feed_df, table(spark, QUALITY_FEED, []), hospital_df)
    assert_same_rows(
        result_df.select("delivered_pk", "line_count", "matches", "hospital_pk"),
        [("101", 2, 1, "0101"), (" 0101 ", 1, 1, "0101"), ("7", 1, 2, None)],
    )
