"""Check that approximate aggregates are within their stated error bounds of the exact results."""

import math

import pytest

from carelens.plans.sketches import estimates
from carelens.schemas import WEEKLY_FEED
from carelens.sqltext import expand_subqueries
from tests.comparison import connect
from tests.made_up import friday, table


@pytest.fixture(params=["usual_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(expand_subqueries(sql)).fetchall()


def test_approx_hospital_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT end_date, state, count(*), count(DISTINCT hospital_pk)
        FROM (SELECT DISTINCT collection_week AS end_date FROM weekly_info)
        JOIN weekly_info ON collection_week BETWEEN end_date - 29 AND end_date
        LEFT JOIN hospital USING (hospital_pk)
        GROUP BY end_date, ROLLUP (state)
        HAVING grouping(state) = 1 OR state IS NOT NULL
    """
    expected = {
        (end_date, state): counts
        for end_date, state, *counts in run_exact_query(data_dir, sql)
    }
    for row in estimates.approx_reporting_hospitals(spark, data_dir).collect():
        record_count, hospital_count = expected.pop((row.end_date, row.state))
        assert (row.record_count, row.grain) == (
            record_count,
            "all" if row.state is None else "state",
        )
        assert abs(row.hospitals - hospital_count) <= max(2, 0.05 * hospital_count)
    assert not expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT collection_week, hospital_type, list_sort(list(icu_used / icu_beds * 100))
        FROM {{weekly_rows}} JOIN hospital USING (hospital_pk)
        WHERE icu_beds > 0 AND icu_used IS NOT NULL AND hospital_type IS NOT NULL
        GROUP BY ALL
    """
    expected = {
        (week, hospital_type): values
        for week, hospital_type, values in run_exact_query(data_dir, sql)
    }
    for row in estimates.approx_icu_occupancy_quantiles(spark, data_dir).collect():
        values = expected.pop((row.collection_week, row.hospital_type))
        assert row.record_count == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]
    assert not expected


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = (
        ["five percent"] * 1_000
        + ["under four"] * 799
        + [f"h{n}" for n in range(18_201)]
    )
    rows = [
        {"file_date": friday(0), "hospital_pk": pk} for pk in ids + ["NA", None] * 2_000
    ]
    rows += [{"file_date": friday(1), "hospital_pk": f"h{n % 20}"} for n in range(100)]
    rows += [{"file_date": friday(2), "hospital_pk": f"h{n}"} for n in range(100)]

    heavy_hitters = (
        estimates.find_heavy_hitters(table(spark, WEEKLY_FEED, rows))
        .orderBy("file_date")
        .collect()
    )
    assert heavy_hitters[0][:3] == (friday(0), "five percent", 20_000)
    assert abs(heavy_hitters[0].line_count - 1_000) <= 200
    assert {row[1:] for row in heavy_hitters[1:]} == {
        (f"h{n}", 100, 5) for n in range(20)
    }
