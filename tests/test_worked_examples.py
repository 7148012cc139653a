"""Test trend, history, coverage and timeliness jobs on synthetic data with hand-computed results."""

from datetime import timedelta

import pytest

from carelens.catalog import jobs
from carelens.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    COVID_ICU,
    ICU_BEDS,
    ICU_USED,
    METRICS,
)
from tests.comparison import assert_same_rows
from tests.made_up import (
    NAN,
    friday,
    make_quality_row,
    make_weekly_row,
    write_data_folder,
)

W0, W1, W2, W3, W4, W5, W6 = map(friday, range(7))
SATURDAY = W0 + timedelta(1)


def records(columns, *rows, **defaults):
    return [defaults | dict(zip(columns, row, strict=True)) for row in rows]


TABLES = {
    "weekly_info": records(
        [
            "hospital_pk",
            "collection_week",
            ADULT_BEDS,
            ICU_BEDS,
            ICU_USED,
            COVID_BEDS,
            COVID_ICU,
        ],
        ("a", W0, 100, 10, 9, 10, 1),
        ("a", SATURDAY, 100, 10, 10, 30, 3),
        ("a", W1, 100, 10, 9, 40, 4),
        ("a", W2, NAN, 10, 5, 20, 8),
        ("a", W6, 80, 10, 10, 5, None),
        ("b", W0, 50, 4, 1, 0, None),
        ("b", W1, 50, 0, 0, 10, None),
        ("unlisted", W1, 10, 2, 2, NAN, None),
        **dict.fromkeys(METRICS, 1),
    ),
    "hospital": records(
        ["hospital_pk", "state", "hospital_type"],
        ("a", "AA", "Acute"),
        ("b", "AA", "Kids"),
        ("c", "BB", "Acute"),
    ),
    "geo": records(
        ["hospital_pk", "fips_code"], ("a", 1001), ("b", 1001), ("unlisted", NAN)
    ),
    "quality": records(
        ["hospital_pk", "snapshot_date", "rating"],
        *[("a", W0, 3), ("a", W2, None), ("a", W3, 3), ("a", W4, 3)],
        *[("b", W1, 3), ("b", W4, 4)],
    ),
    "quality_feed": [
        make_quality_row(
            pk,
            3,
            facility_name=name,
            snapshot_date=snapshot_date,
            file_date=file_date,
            line_id=line_id,
        )
        for line_id, (file_date, snapshot_date, pk, name) in enumerate(
            [
                *[(W0, W0, "a", "Old"), (W0, W0, "b", "Same")],
                *[(W2, W2, "a", "Old"), (W2, W2, "b", "Same")],
                *[
                    (W3, W1, "a", "New"),
                    (W3, W1, "a", "Second line"),
                    (W3, W1, "c", "NA"),
                ],
            ]
        )
    ],
    "weekly_feed": [
        make_weekly_row(
            pk, W0, file_date=file_date, line_id=line_id, **{COVID_BEDS: covid_beds}
        )
        for line_id, (file_date, pk, covid_beds) in enumerate(
            [
                (W1, "a", "10"),
                (W1, "b", "5"),
                (W2, "a", "-999"),
                (W2, "d", "?"),
                (W3, "c", "1"),
            ]
        )
    ],
}

EXPECTED = {
    "hospital_covid_trend": [
        ("a", W0, 20, None, None, 20),
        ("a", W1, 40, 20, 2, 30),
        ("a", W2, 20, 40, 0.5, 80 / 3),
        ("a", W6, 5, None, None, 12.5),
        ("b", W0, 0, None, None, 0),
        ("b", W1, 10, 0, None, 5),
        ("unlisted", W1, None, None, None, None),
    ],
    "matched_hospital_growth": [
        ("AA", W1, 2, 50, 20, 2.5, 2),
        ("AA", W2, 1, 20, 40, 0.5, 0),
    ],
    "state_covid_peaks": [("AA", W1, 50, 2, W2)],
    "rolling_state_covid_share": [
        (W0, "AA", 150, 10, 100 / 15, 1),
        (SATURDAY, "AA", 250, 40, 16, 1),
        (W1, "AA", 400, 90, 22.5, 1),
        (W2, "AA", 400, 90, 22.5, 1),
        (W6, "AA", 80, 5, 6.25, 1),
    ],
    "covid_icu_lag_correlation": [
        ("AA", 0, 3, -(28**-0.5)),
        ("AA", 1, 2, 1),
        ("AA", 2, 1, None),
    ],
    "icu_strain_episodes": [
        ("a", W0, W1, 2, 95),
        ("a", W6, W6, 1, 100),
        ("unlisted", W1, W1, 1, 100),
    ],
    "fullest_icus_per_state": [("AA", 1, "a", None, 90), ("AA", 2, "b", None, 25)],
    "icu_beds_by_rating_as_of": [
        (W0, 3, 1, 10, 9),
        (SATURDAY, 3, 1, 10, 10),
        (W1, 3, 2, 5, 4.5),
        (W6, 3, 1, 10, 10),
    ],
    "county_icu_load": [
        (1001, W0, 2, 14, 10.5, 75, 1),
        (1001, W1, 1, 10, 9, 90, 1),
        (1001, W2, 1, 10, 5, 50, 0),
        (1001, W6, 1, 10, 10, 100, 1),
    ],
    "capacity_cube": [
        (W1, "state_type", "AA", "Acute", 1, 1, 100, 10, 9, 40),
        (W1, "state_type", "AA", "Kids", 1, 1, 50, 0, 0, 10),
        (W1, "state", "AA", None, 2, 2, 150, 10, 9, 50),
        (W1, "type", None, "Acute", 1, 1, 100, 10, 9, 40),
        (W1, "type", None, "Kids", 1, 1, 50, 0, 0, 10),
        *(
            (W1, grain, None, None, 1, 1, 10, 2, 2, 0)
            for grain in ("state_type", "state", "type")
        ),
        (W1, "all", None, None, 3, 3, 160, 12, 11, 50),
    ],
    "hospital_detail_history": [
        (*version, None, None, None, False)
        for version in [
            *[
                ("a", 1, W0, W1, "Old"),
                ("a", 2, W1, W2, "New"),
                ("a", 3, W2, None, "Old"),
            ],
            *[("b", 1, W0, None, "Same"), ("c", 1, W1, None, None)],
        ]
    ],
    "roster_changes": [
        (W1, "b", W0, "dropped"),
        (W1, "c", W0, "added"),
        (W2, "b", W1, "returned"),
        (W2, "c", W1, "dropped"),
    ],
    "rating_periods": [
        *[("a", W0, W2, 3, 1), ("a", W2, W3, None, 1), ("a", W3, None, 3, 2)],
        *[("b", W1, W4, 3, 1), ("b", W4, None, 4, 1)],
    ],
    "rating_transitions": [
        (W2, "3", "unrated", 1, 1),
        (W3, "unrated", "3", 1, 1),
        (W4, "3", "3", 1, 0.5),
        (W4, "3", "4", 1, 0.5),
    ],
    "reporting_gaps": [
        ("a", W3, W5, 3, False),
        ("b", W2, W6, 5, True),
        ("unlisted", W2, W6, 5, True),
    ],
    "reporting_completeness": [
        *[("AA", W0, 2, 2, 1, 100), ("AA", W1, 2, 2, 1, 100)],
        *[("AA", W2, 2, 1, 0, 50), ("AA", W6, 2, 1, 0, 50)],
        *(("BB", week, 1, 0, 0, 0) for week in (W0, W1, W2, W6)),
    ],
    "fill_weekly_capacity": [
        *(("a", week, week <= W2, 100, 1, 10) for week in (W0, W1, W2, W3, W4, W5)),
        *[("a", W6, True, 80, 1, 10), ("b", W0, True, 50, 1, 4)],
        *(("b", week, week == W1, 50, 1, 0) for week in (W1, W2, W3, W4, W5)),
        *(("unlisted", week, week == W1, 10, 1, 2) for week in (W1, W2, W3, W4, W5)),
    ],
    "late_arrivals": [(W0, 4, 2, 7, 21, 21)],
    "covid_total_revisions": [(W0, W1, 2, 15), (W0, W2, 2, 5), (W0, W3, 3, 6)],
}


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("few"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, few_rows, name):
    result_df = jobs()[name](spark, few_rows)
    if name == "capacity_cube":
        result_df = result_df.filter(result_df.collection_week == W1)
    assert_same_rows(result_df, EXPECTED[name])
