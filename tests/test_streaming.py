"""Streaming tests for restarts and varying micro-batch boundaries. All data is synthetic."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from carelens.plans.ingest.loader import load_weekly_files
from carelens.plans.ingest.records import Quarantine, get_audit_table
from carelens.schemas import (
    ADULT_BEDS,
    GEO,
    HOSPITAL,
    ICU_USED,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV
from carelens.sources.store import set_up_store
from carelens.sources.table import Table
from carelens.sqltext import load_statements
from carelens.streaming import batches, inbox, intake, loads, monitors, totals
from carelens.streaming.arrivals import (
    get_archive_table,
    run_until_caught_up,
    receive,
    replay,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    FRIDAY,
    friday,
    make_quality_row,
    table,
    make_weekly_row,
    write_csv,
)


@pytest.fixture
def archive(folder):
    return Table(folder, WEEKLY_FEED).create()


def append_delivery(archive, file_week, *rows):
    feed_rows = [
        {**row, "file_date": friday(file_week), "line_id": file_week * 100 + index}
        for index, row in enumerate(rows)
    ]
    archive.append(table(archive.spark, archive.spec, feed_rows).coalesce(1))


def icu(hospital_pk, week, beds_used):
    return make_weekly_row(hospital_pk, friday(week), 1, 1, 1, 1, 100, beds_used)


def corrupt_data_files(table_folder, but):
    """Corrupt the table's Parquet files, except those in the date partition given by `but`."""
    paths = [
        path for path in table_folder.rglob("*.parquet") if f"={but}" not in str(path)
    ]
    assert paths
    for path in paths:
        path.write_bytes(b"spoilt")


def crash_before_commit(monkeypatch, table_name, job):
    """Run the job and inject a failure just before it commits to `table_name`."""
    original_commit = Table.commit

    def failing_commit(self, *args, **kwargs):
        if self.spec.name == table_name and "/audits/" not in self.folder.uri:
            raise OSError("power cut")
        original_commit(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "commit", failing_commit)
        run_until_caught_up(job)


def test_alerts_are_written_exactly_once_after_mid_batch_crash(
    folder, archive, monkeypatch
):
    append_delivery(archive, 1, icu("a", 0, 90), icu("a", 0, 10), icu("b", 9, 99))
    run_until_caught_up(monitors.keep_alerts(archive.stream(), folder))
    append_delivery(
        archive, 4, icu("a", -1, 10), icu("a", 1, 80), icu("a", 2, 79), icu("b", 3, 95)
    )
    crash_before_commit(
        monkeypatch, "alert_state", monitors.keep_alerts(archive.stream(), folder)
    )
    append_delivery(archive, 5, icu("a", 4, 89), icu("b", 4, 99))
    run_until_caught_up(monitors.keep_alerts(archive.stream(), folder))

    alerts_df = (
        Table(folder, monitors.ALERTS).read().select("line_id", "hospital_pk", "alert")
    )
    assert_same_rows(
        alerts_df, [(100, "a", "raised"), (402, "a", "cleared"), (403, "b", "raised")]
    )
    state_df = Table(folder, monitors.ALERT_STATE).read()
    assert_same_rows(state_df, [("a", friday(4), False), ("b", friday(4), True)])


def test_load_resumes_after_crash_between_table_commits(store, archive, monkeypatch):
    append_delivery(archive, 1, icu("a", 0, 1), icu("a", 0, 2), icu("b", 0, "many"))
    crash_before_commit(
        monkeypatch, "geo", loads.keep_weekly_loaded(archive.stream(), store)
    )
    assert (store.read(WEEKLY_INFO).count(), store.read(GEO).count()) == (2, 0)
    run_until_caught_up(loads.keep_weekly_loaded(archive.stream(), store))

    assert (store.read(WEEKLY_INFO).count(), store.read(GEO).count()) == (2, 2)
    assert Quarantine(store, "weekly_info").read().count() == 1
    audit_df = get_audit_table(store, "weekly_info").read()
    assert_same_rows(audit_df.select("inserted", "rejected"), [(2, 1)])


def test_bed_totals_apply_out_of_order_corrections_without_precision_loss(
    folder, archive
):
    for file_week, beds, expected in ((1, "1e30", 1e30), (3, 5, 5.25), (2, 7, 5.25)):
        append_delivery(
            archive,
            file_week,
            make_weekly_row("a", FRIDAY, beds),
            make_weekly_row("b", FRIDAY, 0.25),
        )
        run_until_caught_up(totals.keep_bed_totals(archive.stream(), folder))
        totals_df = Table(folder, totals.BED_TOTALS).read()
        assert_same_rows(totals_df.select("hospitals", ADULT_BEDS), [(2, expected)])


@pytest.mark.usefixtures("large_plans")
def test_late_rows_are_upserted_into_earlier_weeks(folder, archive):
    append_delivery(
        archive, 1, make_weekly_row("a", friday(-1), 1), make_weekly_row("a", FRIDAY, 1)
    )
    run_until_caught_up(totals.keep_bed_totals(archive.stream(), folder))
    on_time_rows = (make_weekly_row(f"h{n}", friday(1), 1) for n in range(20))
    append_delivery(
        archive,
        2,
        *on_time_rows,
        make_weekly_row("b", friday(-1), 5),
        make_weekly_row("a", FRIDAY, 7),
    )
    run_until_caught_up(totals.keep_bed_totals(archive.stream(), folder))

    totals_df = Table(folder, totals.BED_TOTALS).read()[
        ["collection_week", "hospitals", ADULT_BEDS]
    ]
    assert_same_rows(
        totals_df, [(friday(-1), 2, 6), (FRIDAY, 1, 7), (friday(1), 20, 20)]
    )


@pytest.mark.usefixtures("large_plans")
def test_small_batch_reads_only_affected_partitions_after_compaction(
    spark, folder, archive, tmp_path
):
    def build_job():
        reader = spark.readStream.schema(WEEKLY_FEED.schema).option(
            "maxFilesPerTrigger", 1
        )
        hospital_df = table(
            spark, HOSPITAL, [{"hospital_pk": pk, "state": "AA"} for pk in "ab"]
        )
        return totals.keep_covid_shares(
            reader.parquet(f"{archive.folder}/*"), hospital_df, folder
        )

    for week in range(30):
        append_delivery(archive, week, make_weekly_row("a", friday(week), 1))
    run_until_caught_up(build_job())
    assert (
        len(Table(folder, totals.COUNTED_BEDS).contents().writes)
        == 1 + 30 // 8 + 30 % 8
    )
    corrupt_data_files(tmp_path / totals.COUNTED_BEDS.name, but=friday(3))
    append_delivery(
        archive,
        30,
        make_weekly_row("a", friday(3), 50),
        make_weekly_row("b", friday(3), 7),
    )
    run_until_caught_up(build_job())

    shares_df = (
        Table(folder, totals.COVID_SHARES).read().filter(f"end_date = '{friday(7)}'")
    )
    assert_same_rows(shares_df.select("record_count", "total_beds"), [(6, 12)])


@pytest.mark.usefixtures("large_plans")
def test_corrections_and_inserts_skip_unaffected_week_partitions(
    folder, archive, tmp_path
):
    quality_archive = Table(folder, QUALITY_FEED).create()

    def run_streams():
        run_until_caught_up(totals.keep_bed_totals(archive.stream(), folder / "beds"))
        run_until_caught_up(
            totals.keep_icu_by_rating(
                archive.stream(), quality_archive.stream(), folder / "icus"
            )
        )

    append_delivery(quality_archive, 1, make_quality_row("b", 3, snapshot_date=FRIDAY))
    append_delivery(archive, 1, icu("a", -1, 10), icu("a", 0, 20))
    run_streams()
    for state_path in (
        "beds/delivered_weeks",
        "icus/counted_icus",
        "icus/counted_ratings",
    ):
        corrupt_data_files(tmp_path / state_path, but=friday(-1))
    append_delivery(archive, 2, icu("a", -1, 15), icu("b", -1, 2))
    run_streams()

    beds_df = Table(folder / "beds", totals.BED_TOTALS).read()[
        ["collection_week", ICU_USED]
    ]
    assert_same_rows(beds_df, [(friday(-1), 17), (FRIDAY, 20)])
    icu_df = Table(folder / "icus", totals.ICU_BY_RATING).read()
    assert_same_rows(icu_df.select("rating", "pairs", "avg_used_icu_beds"), [(3, 1, 2)])


def test_status_board_handles_late_files_compaction_and_crash(
    folder, archive, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 2)
    append_delivery(archive, 3, icu("a", 2, 20), icu("quiet", 0, 5), icu("a", 9, 99))
    run_until_caught_up(monitors.keep_board(archive.stream(), folder))
    append_delivery(archive, 2, icu("a", 2, 10), icu("a", 1, 11), icu("b", 1, 30))
    run_until_caught_up(monitors.keep_board(archive.stream(), folder))
    append_delivery(archive, 6, icu("c", 5, 40), icu("c", 5, 41))
    crash_before_commit(
        monkeypatch, "status_board", monitors.keep_board(archive.stream(), folder)
    )
    run_until_caught_up(monitors.keep_board(archive.stream(), folder))

    board_df = monitors.read_status_board(folder).select(
        "hospital_pk", "icu_beds_used", "silent"
    )
    active_rows = [("a", 20, False), ("b", 30, False), ("c", 41, False)]
    assert_same_rows(board_df, [*active_rows, ("quiet", 5, True)])
    board_table = Table(folder, monitors.STATUS_BOARD)
    last_write_df = board_table.read_with_write().filter(
        f"write = {board_table.last_write()}"
    )
    assert_same_rows(last_write_df.select("hospital_pk"), [("c",)])


@pytest.mark.usefixtures("large_plans")
def test_current_ratings_update_incrementally_unless_source_is_rewritten(
    store, folder, tmp_path
):
    quality_archive = Table(folder, QUALITY_FEED).create()

    def load_and_read_ratings(file_week, snapshot_week, rating):
        append_delivery(
            quality_archive,
            file_week,
            make_quality_row("a", rating, snapshot_date=friday(snapshot_week)),
        )
        run_until_caught_up(loads.keep_quality_loaded(quality_archive.stream(), store))
        ratings_df = Table(
            store.stream_folder("quality-load"), loads.CURRENT_RATINGS
        ).read()
        return ratings_df.select("snapshots", "rating")

    assert_same_rows(load_and_read_ratings(1, 0, 4), [(1, 4)])
    store.table(QUALITY).replace(store.read(QUALITY).limit(0), [friday(0)])
    assert_same_rows(load_and_read_ratings(2, -1, 3), [(1, 3)])
    corrupt_data_files(tmp_path / "store/quality", but=friday(-2))
    assert_same_rows(load_and_read_ratings(3, -2, 1), [(2, 3)])


def test_feed_health_includes_file_arriving_months_late(folder, archive):
    for file_week in (20, 0):
        append_delivery(archive, file_week, icu("a", -1, 1))
        run_until_caught_up(intake.keep_feed_health(archive.stream(), folder))

    health_df = (
        Table(folder, intake.FEED_HEALTH).read().select("end_date", "late_lines")
    )
    assert_same_rows(
        health_df, [(friday(n), n // 20) for n in (0, 1, 2, 3, 20, 21, 22, 23)]
    )


def test_either_feed_independently_updates_icu_averages_by_rating(folder, archive):
    quality_archive = Table(folder, QUALITY_FEED).create()

    def refresh_averages():
        run_until_caught_up(
            totals.keep_icu_by_rating(
                archive.stream(), quality_archive.stream(), folder
            )
        )
        icu_df = Table(folder, totals.ICU_BY_RATING).read()
        return icu_df.select("rating", "pairs", "avg_used_icu_beds")

    append_delivery(archive, 1, icu("a", 0, 10))
    assert_same_rows(refresh_averages(), [])
    append_delivery(
        quality_archive,
        1,
        *(make_quality_row(pk, 3, snapshot_date=FRIDAY) for pk in "ab"),
    )
    assert_same_rows(refresh_averages(), [(3, 1, 10)])
    append_delivery(archive, 2, icu("a", 0, 99), icu("b", 0, 30))
    assert_same_rows(refresh_averages(), [(3, 2, 20)])


@pytest.mark.parametrize("waves", [1, 7])
def test_alerts_do_not_depend_on_batch_boundaries(spark, awkward_data, folder, waves):
    replay(
        spark,
        awkward_data,
        [WEEKLY_FEED],
        partial(monitors.keep_alerts, folder=folder),
        waves,
    )
    alerts_df = Table(folder, monitors.ALERTS).read()
    assert_matches_sql(alerts_df, load_statements()["stream_icu_alerts"], awkward_data)


def test_file_is_archived_once_regardless_of_file_date(store, tmp_path):
    east, west, older, duplicate = (
        write_csv(
            tmp_path / f"{friday(file_week)}-{name}.csv", WEEKLY_CSV, [icu(pk, 0, 1)]
        )
        for file_week, name, pk in (
            (2, "east", "a"),
            (2, "west", "b"),
            (1, "", "a"),
            (2, "copy", "a"),
        )
    )
    assert receive(store, [east, west], WEEKLY_CSV) == [east, west]
    assert receive(store, [older, duplicate], WEEKLY_CSV) == [older]
    sorted_rows = store.read(WEEKLY_FEED).orderBy("file_date", "line_id").collect()
    assert [row.hospital_pk for row in sorted_rows] == ["a", "a", "b"]


@pytest.mark.parametrize("stream", [inbox.LOADING, inbox.ARCHIVING])
def test_inbox_stream_matches_batch_load(spark, store, tmp_path, stream):
    batch_store = set_up_store(spark, str(tmp_path / "by hand"))
    inbox_dir = tmp_path / "in box"
    inbox_dir.mkdir()

    def deliver_file(name, days_old, *rows, columns=None):
        delivery = write_csv(inbox_dir / name, WEEKLY_CSV, rows, columns=columns)
        os.utime(
            delivery.path, (0, os.path.getmtime(delivery.path) - days_old * 86_400)
        )
        if columns is None:
            load_weekly_files(spark, [delivery], batch_store.root.uri)

    def run_streams():
        if stream == inbox.LOADING:
            run_until_caught_up(inbox.keep_store_loaded(store, str(inbox_dir)))
        else:
            run_until_caught_up(inbox.keep_archived(store, str(inbox_dir)))
            run_until_caught_up(
                loads.keep_weekly_loaded(
                    get_archive_table(store, WEEKLY_CSV).stream(), store
                )
            )

    deliver_file("2022-10-21-west.csv", 3, icu("a", 0, 1))
    deliver_file(
        "2022-10-21-east.csv", 2, icu("a", 0, 2), icu("b", 0, 2), icu("c", 0, "two")
    )
    deliver_file("2022-10-28-broken.csv", 1, icu("c", 0, 3), columns=["hospital_pk"])
    run_streams()
    deliver_file("2022-10-14-older.csv", 30, icu("b", 0, 4), icu("c", 0, 4))
    deliver_file("2022-11-04-good.csv", 0, icu("c", 0, 5), icu("d", 0, 5))
    run_streams()

    stored_df = store.read(WEEKLY_INFO).select("hospital_pk", ICU_USED)
    assert_same_rows(stored_df, [("a", 1), ("b", 2), ("c", 4), ("d", 5)])
    for spec in (WEEKLY_INFO, GEO):
        assert_same_rows(
            store.traced(spec).read(), batch_store.traced(spec).read().collect()
        )
        audit_df, expected_df = (
            get_audit_table(s, spec.name).read() for s in (store, batch_store)
        )
        assert_same_rows(audit_df, expected_df.collect())
    ((path, reason),) = inbox.refused_files(store, stream).collect()
    assert path.endswith("broken.csv") and "lacks the columns" in reason


def test_quality_files_take_snapshot_date_from_partition_folder(store, tmp_path):
    for n in (1, 2):
        subfolder = tmp_path / f"inbox/snapshot_date={friday(-n)}"
        subfolder.mkdir(parents=True)
        write_csv(subfolder / "hospitals.csv", QUALITY_CSV, [make_quality_row("a", n)])
        run_until_caught_up(inbox.keep_store_loaded(store, str(tmp_path / "inbox")))

    assert_same_rows(store.read(QUALITY), [("a", friday(-1), 1), ("a", friday(-2), 2)])
