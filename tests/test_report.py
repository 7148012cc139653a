"""End-to-end report tests using four small synthetic files and hand-calculated results."""

from datetime import date

import pytest

from carelens.operators import ordered
from carelens.plans.ingest.records import COUNTERS, get_audit_table
from carelens.plans.report import datasets, sections
from carelens.plans.report.publishing import (
    Report,
    build_report_from_files,
    publish,
    publish_requests,
)
from carelens.plans.report.runs import report_after_corrections
from carelens.schemas import (
    COVID_BEDS,
    GEO,
    HOSPITAL,
    ICU_BEDS,
    REPORT_RUNS,
    STORE_TABLES,
    WEEKLY_INFO,
)
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV
from carelens.sources.store import Store, create_scratch_store
from carelens.sqltext import load_statements
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    FRIDAY,
    friday,
    make_quality_row,
    table,
    make_weekly_row,
    write_csv,
    write_data_folder,
)

EARLY = friday(-4)


def at(fips_code, geocode):
    return {"fips_code": fips_code, "geocoded_hospital_address": geocode}


def listed(
    facility_id, rating, name, state, zip_code, hospital_type, emergency_services
):
    details = {
        "facility_name": name,
        "state": state,
        "zip_code": zip_code,
        "hospital_type": hospital_type,
    }
    return make_quality_row(
        facility_id, rating, **details, emergency_services=emergency_services
    )


WEEKLY_FILES = {
    "2022-09-30.csv": [
        make_weekly_row(
            "010001",
            friday(-5),
            100,
            10,
            7,
            4,
            20,
            10,
            99,
            2,
            **at(1069, "POINT (-85 31)"),
        ),
        make_weekly_row(
            "010001", EARLY, 100, 10, 7, 4, 20, 10, 10, 2, **at(1069, "POINT (0 0)")
        ),
        make_weekly_row(
            "01002F", EARLY, 50, -999999, 7, "", 10, 5, 12.5, -999, **at("", "NA")
        ),
        make_weekly_row(
            "390001", EARLY, 0, 0, 7, 0, 4, 2, 3, 1, **at(42003, "POINT (-79 40)")
        ),
        make_weekly_row("999999", EARLY, 40, "", 4, "", 8, 6, 4, "", **at(6037, "")),
    ],
    "2022-10-28.csv": [
        make_weekly_row(
            "010001", EARLY, 1, 1, 1, 1, 1, 1, 1, 1, **at(1069, "POINT (1 1)")
        ),
        make_weekly_row("010001", FRIDAY, 100, 10, 5, "", 20, 12, 16, -999),
        make_weekly_row(
            "01002F",
            FRIDAY,
            50,
            5,
            7,
            "",
            10,
            7,
            -999999,
            "",
            **at(1001, "POINT (2 2)"),
        ),
        make_weekly_row("390001", FRIDAY, 200, 0, 6, "", 6, 4, 8.5, ""),
    ],
}
QUALITY_FILES = {
    "2022-07-01": [
        listed("010001", 3, "Alpha", "AL", "36301", "Acute Care", "Yes"),
        listed(
            "01002F", "Not Available", "Beta", "AL", "05957", "Critical Access", "No"
        ),
        listed("390001", 5, "Gamma", "PA", "15213", "Childrens", ""),
        listed("390001", 1, "Gamma Again", "PA", "15213", "Childrens", "Yes"),
    ],
    "2022-11-01": [
        listed("010001", 4, "Alpha Renamed", "GA", "36301", "Acute Care", "Yes"),
        listed("01002F", 3, "Beta", "AL", "05957", "Critical Access", "No"),
        listed("360001", 0, "Delta", "OH", "43004", "Acute Care", "yes"),
    ],
}
EXPECTED = {
    "weekly_bed_summary": [
        (EARLY, 190, 10, 25, 4, 42, 23, 29.5, 3),
        (FRIDAY, 350, 15, 18, 0, 36, 23, 24.5, 0),
    ],
    "top_states_covid_increase": [("AL", 6, 1), ("PA", 6, 2)],
    "weekly_record_counts": [("2022-09-23", 4), ("2022-10-21", 3)],
    "icu_beds_by_rating": [(3, 15, 8.5), (4, 20, 11), (5, 5, 3)],
    "weekly_beds_used": [(EARLY, 25, 29.5), (FRIDAY, 18, 24.5)],
    "state_covid_share": [
        ("AL", 300, 75, 38.5, 38.5 / 3, 38.5 / 3, 1),
        ("PA", 200, 200, 8.5, 8.5, 4.25, 2),
    ],
    "utilization_by_hospital_type": [
        (EARLY, "Acute Care", 7),
        (EARLY, "Childrens", None),
        (EARLY, "Critical Access", 14),
        (FRIDAY, "Acute Care", 5),
        (FRIDAY, "Childrens", 3),
        (FRIDAY, "Critical Access", 14),
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("report")
    weekly_files = [
        write_csv(folder / name, WEEKLY_CSV, rows)
        for name, rows in WEEKLY_FILES.items()
    ]
    quality_files = [
        write_csv(folder / f"hospitals-{snapshot[:7]}.csv", QUALITY_CSV, rows, snapshot)
        for snapshot, rows in QUALITY_FILES.items()
    ]
    build_report_from_files(
        spark, weekly_files, quality_files, str(folder / "store"), "board", FRIDAY
    )
    return Store(spark, str(folder / "store"))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("weekly_info", [(5, 0, 5, 0), (4, 1, 3, 0)]),
        ("geo", [(4, 0, 4, 0), (3, 3, 0, 0)]),
        ("hospital", [(4, 1, 3, 0), (3, 2, 1, 0)]),
        ("quality", [(4, 1, 3, 0), (3, 0, 3, 0)]),
    ],
)
def test_each_file_is_audited(loaded, name, expected):
    assert_same_rows(get_audit_table(loaded, name).read().select(*COUNTERS), expected)


def test_load_keeps_first_hospital_and_location_records(loaded):
    columns = [
        "hospital_pk",
        "hospital_name",
        "state",
        "zip_code",
        "emergency_services",
    ]
    assert_same_rows(
        loaded.read(HOSPITAL).select(columns),
        [
            ("010001", "Alpha", "AL", 36301, True),
            ("01002F", "Beta", "AL", 5957, False),
            ("360001", "Delta", "OH", 43004, False),
            ("390001", "Gamma", "PA", 15213, False),
        ],
    )
    assert_same_rows(
        loaded.read(GEO),
        [
            ("010001", 1069, "POINT (-85 31)"),
            ("01002F", None, None),
            ("390001", 42003, "POINT (-79 40)"),
            ("999999", 6037, None),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_published_datasets(loaded, name):
    assert_same_rows(Report.named(loaded, "board").read()[name], EXPECTED[name])


def test_state_weekly_total_can_decrease_despite_row_level_increase(loaded):
    window_df = datasets.filter_report_window(loaded.read(WEEKLY_INFO), FRIDAY)
    ranked_df = datasets.rank_covid_increase_by_week(window_df, loaded.read(HOSPITAL))
    assert_same_rows(ranked_df.drop("end_date"), [("PA", 6, 1), ("AL", -6, 2)])


def test_republishing_overwrites_report_unless_window_is_empty(loaded):
    name = "../press [draft]"
    report = Report.named(loaded, name)
    assert not publish(loaded, name, date(2020, 1, 1))
    assert not report.folder.exists() and report.cells().isEmpty()

    assert publish(loaded, name, FRIDAY) and publish(loaded, name, friday(1))
    assert not publish(loaded, name, date(2020, 1, 1))
    assert_same_rows(report.read()["weekly_record_counts"], [("2022-10-21", 3)])


def test_requested_reports_are_retrievable_by_run_id(spark, loaded):
    end_dates = [FRIDAY, date(2020, 1, 1), FRIDAY, friday(-5)]
    requests = [
        {"run_id": run_id, "end_date": end_date}
        for run_id, end_date in enumerate(end_dates)
    ]
    summary_df = publish_requests(loaded, table(spark, REPORT_RUNS, requests))

    assert_same_rows(
        summary_df.select("run_id", "weekly_rows"), enumerate([7, 0, 7, 1])
    )
    for name, dataset_df in Report.requested(loaded).read().items():
        assert_same_rows(dataset_df.filter("run_id = 2").drop("run_id"), EXPECTED[name])
        assert not any("run_id=1" in file for file in dataset_df.inputFiles())


def test_later_request_overwrites_only_its_own_run(spark, loaded):
    store = create_scratch_store(spark, loaded.root.uri, *STORE_TABLES)
    for run_ids, end_date in (([1, 2], friday(-5)), ([2, 3], friday(1))):
        requests = [{"run_id": run_id, "end_date": end_date} for run_id in run_ids]
        publish_requests(store, table(spark, REPORT_RUNS, requests))

    counts_df = Report.requested(store).read()["weekly_record_counts"]
    assert_same_rows(
        counts_df, [("2022-09-16", 1, 1), ("2022-10-21", 3, 2), ("2022-10-21", 3, 3)]
    )


def test_report_diff_reflects_rating_correction_and_flags_deduplication(
    spark, tmp_path
):
    weekly_values = {"collection_week": FRIDAY, ICU_BEDS: 10.0}
    tables = {
        "weekly_info": [
            {"hospital_pk": pk, **weekly_values} for pk in ("rerated", "twice", "twice")
        ],
        "weekly_feed": [
            make_weekly_row("twice", FRIDAY, *[""] * 4, 10, file_date=FRIDAY, line_id=1)
        ],
        "quality": [{"hospital_pk": "rerated", "snapshot_date": EARLY, "rating": 2}],
        "quality_feed": [
            make_quality_row(
                "rerated", rating, line_id=n, file_date=friday(n), snapshot_date=EARLY
            )
            for n, rating in enumerate([2, 5, "six"])
        ],
    }
    diff_df = report_after_corrections(spark, write_data_folder(tmp_path, tables))
    assert_same_rows(
        diff_df,
        [
            ("icu_beds_by_rating", "2", "avg_total_icu_beds", 10, None, False),
            ("icu_beds_by_rating", "5", "avg_total_icu_beds", None, 10, False),
            ("weekly_record_counts", "2022-10-21", "record_count", 3, 2, True),
            ("weekly_bed_summary", "2022-10-21", ICU_BEDS, 30, 20, True),
        ],
    )


@pytest.mark.parametrize(
    "job", [sections.covid_row_change, sections.top_states_covid_increase]
)
def test_covid_changes_match_sql_across_many_range_partitions(
    spark, awkward_data, monkeypatch, job
):
    monkeypatch.setattr(ordered, "STRETCH_BYTES", 100)
    assert_matches_sql(
        job(spark, awkward_data), load_statements()[job.__name__], awkward_data
    )


def test_ranking_breaks_ties_by_state_and_excludes_null_changes(spark):
    states = "ABCDEFGHIJKL"
    hospital_df = table(
        spark, HOSPITAL, [{"hospital_pk": state, "state": state} for state in states]
    )
    rows = [
        {"hospital_pk": state, "collection_week": FRIDAY, COVID_BEDS: 1.0}
        for state in states
    ]
    window_df = datasets.filter_report_window(
        table(spark, WEEKLY_INFO, rows + rows[1:]), FRIDAY
    )

    top_states_df = datasets.rank_covid_increase_by_row(window_df, hospital_df).drop(
        "end_date"
    )
    assert_same_rows(top_states_df, [(states[rank], 0, rank) for rank in range(1, 11)])
