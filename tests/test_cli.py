"""End-to-end CLI tests, from store setup to reports and streaming tables. All files are synthetic."""

import re

import pytest

from carelens.cli import STREAMS, main
from carelens.schemas import COVID_BEDS, HOSPITAL, WEEKLY_INFO
from carelens.sources import files
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV
from carelens.sources.store import Store
from carelens.sources.table import Table
from carelens.streaming.totals import COVID_SHARES
from tests.comparison import assert_same_rows
from tests.made_up import FRIDAY, make_quality_row, make_weekly_row, write_csv


@pytest.fixture
def carelens(spark, tmp_path):
    def run(command, *args):
        return main([command, str(tmp_path / "store"), *map(str, args)], spark)

    return run


def write_weekly_file(tmp_path, file_date, covid_beds):
    row = make_weekly_row("007", FRIDAY, 200, 0, 7, 0, 10, 9, covid_beds, 1)
    return write_csv(tmp_path / f"{file_date}-capacity.csv", WEEKLY_CSV, [row]).path


def write_quality_file(tmp_path, state):
    row = make_quality_row("007", 4, state=state)
    return write_csv(
        tmp_path / f"hospitals-{state}.csv", QUALITY_CSV, [row], "2022-10-01"
    ).path


def test_load_correct_report_and_analyse(spark, carelens, tmp_path, capsys):
    for command in (
        ["setup"],
        ["load-weekly", write_weekly_file(tmp_path, "2022-10-28", 30)],
        ["load-quality", "2022-10-01", write_quality_file(tmp_path, "AA")],
        ["repair"],
        ["report", "board", "2022-10-21"],
        ["correct-weekly", write_weekly_file(tmp_path, "2022-11-04", 50)],
        ["correct-hospitals", "2022-11-01", write_quality_file(tmp_path, "BB")],
        ["clean"],
        ["compact"],
        ["mart"],
        ["report", "board", "2022-10-21", "--csv", tmp_path / "board"],
        ["report", "board", "2020-01-01"],
        [
            "run",
            "state_covid_share",
            "--end-date",
            "2022-11-01",
            "--output",
            tmp_path / "shares",
        ],
        ["teardown"],
    ):
        assert carelens(*command) == 0

    stdout = capsys.readouterr().out
    assert "published edition 1" in stdout and "nothing was published" in stdout
    assert re.search(r"covid_beds_used *\|30.0 *\|50.0", stdout)
    (counts_file,) = (tmp_path / "board/weekly_record_counts").glob("*.csv")
    assert counts_file.read_text() == "collection_week,record_count\n2022-10-21,1\n"
    shares_df = spark.read.parquet(str(tmp_path / "shares"))
    assert_same_rows(
        shares_df.select("state", "percent_beds_used_for_covid"), [("BB", 25)]
    )


def test_receive_and_follow(spark, carelens, tmp_path):
    assert carelens("setup") == 0
    (tmp_path / "inbox").mkdir()
    write_weekly_file(tmp_path / "inbox", "2022-10-28", 30)
    assert carelens("watch", tmp_path / "inbox", "--archive") == 0
    assert (
        carelens(
            "receive",
            write_quality_file(tmp_path, "AA"),
            "--snapshot-date",
            "2022-10-01",
        )
        == 0
    )
    for stream in STREAMS:
        assert carelens("follow", stream) == 0

    store = Store(spark, str(tmp_path / "store"))
    assert (store.read(WEEKLY_INFO).count(), store.read(HOSPITAL).count()) == (1, 1)
    shares_df = Table(store.root / "streams/covid-shares", COVID_SHARES).read()
    assert_same_rows(
        shares_df.select("state", "percent_beds_used_for_covid"), [("AA", 15)] * 5
    )


def test_watch_and_withdraw(spark, carelens, tmp_path, capsys):
    assert carelens("setup") == 0
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/readme.txt").write_text("not a delivery")
    paths = [
        write_weekly_file(tmp_path / "inbox", f"2022-11-0{day}", day) for day in (1, 2)
    ]
    assert carelens("watch", tmp_path / "inbox", "--single-line") == 0
    assert "no delivery day" in capsys.readouterr().out
    assert carelens("withdraw", *paths, "--wrong", paths[0]) == 0

    stored_df = Store(spark, str(tmp_path / "store")).read(WEEKLY_INFO)
    assert_same_rows(stored_df.select(COVID_BEDS), [(2,)])


def test_teardown_from_another_process_is_reported_as_partial(
    carelens, monkeypatch, capsys
):
    assert carelens("setup") == 0
    monkeypatch.setattr(files, "_folders_made_in_this_run", set())
    assert carelens("teardown") == 3
    assert "partial teardown" in capsys.readouterr().err


def test_errors_are_reported_on_one_line(carelens, tmp_path, capsys):
    assert carelens("teardown") == 1
    assert carelens("load-weekly", tmp_path / "undated.csv") == 1
    teardown_error, load_error = capsys.readouterr().err.splitlines()
    assert "does not exist" in teardown_error and "no delivery day" in load_error


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "state_covid_share: Rank the states" in capsys.readouterr().out
