"""Tests for file withdrawal, table compaction and store rebuilds. All files are synthetic."""

import random

import pytest

from carelens.plans.ingest import withdrawals
from carelens.plans.ingest.loader import load_weekly_files
from carelens.plans.ingest.records import Quarantine, get_audit_table
from carelens.plans.ingest.repairs import repair_rejects
from carelens.plans.ingest.withdrawals import withdraw_file
from carelens.plans.report.publishing import publish
from carelens.plans.upkeep import cleaning, compaction, lifecycle
from carelens.schemas import ADULT_BEDS, GEO, WEEKLY_INFO
from carelens.sources import feeds, files
from carelens.sources.feeds import WEEKLY_CSV, FeedError
from carelens.sources.table import Table
from carelens.sqltext import expand_subqueries, load_statements
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import FRIDAY, friday, table, make_weekly_row, write_csv


def load_delivery(store, folder, file_week, *hospital_beds):
    rows = [
        make_weekly_row(hospital_pk, FRIDAY, bed_count)
        for hospital_pk, bed_count in hospital_beds
    ]
    delivery = write_csv(folder / f"{friday(file_week)}.csv", WEEKLY_CSV, rows)
    load_weekly_files(store.spark, [delivery], store.root.uri)
    return delivery


def beds(store):
    return store.read(WEEKLY_INFO).select("hospital_pk", ADULT_BEDS)


def expect_failure_at(patch, table_name):
    original_commit = Table.commit

    def failing_commit(self, *args, **kwargs):
        if self.spec.name == table_name:
            raise OSError("power cut")
        original_commit(self, *args, **kwargs)

    patch.setattr(Table, "commit", failing_commit)
    return pytest.raises(OSError, match="power cut")


def test_withdrawal_is_retryable_and_idempotent_after_table_rewrites(
    store, tmp_path, monkeypatch
):
    deliveries = [
        load_delivery(store, tmp_path, 1, ("old", 1)),
        load_delivery(
            store, tmp_path, 2, ("old", 2), ("both", 2), ("gone", 2), ("typo", "2,5")
        ),
        load_delivery(store, tmp_path, 3, ("both", 3), ("both", 4), ("gone", "bad")),
    ]
    cleaning.remove_exact_duplicates(store)
    compaction.compact_tables(store.spark, store.root.uri)
    with monkeypatch.context() as patch, expect_failure_at(patch, "weekly_info"):
        withdraw_file(store, deliveries, deliveries[1])
    assert_same_rows(beds(store), [("old", 1), ("both", 2), ("gone", 2)])

    result_df = withdraw_file(store, deliveries, deliveries[1]).drop(
        "table_name", "key_date"
    )
    assert_same_rows(result_df, [("both", 1, 2, friday(3)), ("gone", 1, 0, None)])
    assert withdraw_file(store, deliveries, deliveries[1]).isEmpty()
    repair_rejects(store)
    assert_same_rows(beds(store), [("old", 1), ("both", 3), ("both", 4)])
    assert_same_rows(
        store.read(GEO).select("hospital_pk"), [("old",), ("both",), ("gone",)]
    )

    withdraw_file(store, deliveries, deliveries[0])
    assert_same_rows(beds(store), [("both", 3), ("both", 4)])


def test_load_and_withdraw_job_parses_each_file_once(spark, awkward_data, monkeypatch):
    original_scan = feeds._CsvLayout.scan
    parsed_paths = []

    def spy_scan(layout, spark, paths, feed):
        parsed_paths.extend(paths)
        return original_scan(layout, spark, paths, feed)

    monkeypatch.setattr(feeds._CsvLayout, "scan", spy_scan)
    result_df = withdrawals.withdraw_loaded_files(spark, awkward_data)
    assert_matches_sql(
        result_df, load_statements()["withdraw_loaded_files"], awkward_data
    )
    assert parsed_paths and len(parsed_paths) == len(set(parsed_paths))


def test_can_withdraw_file_missing_from_delivery_list(store, tmp_path):
    bad_delivery = load_delivery(store, tmp_path, 2, ("a", 2), ("a", 2), (None, 2))
    other_deliveries = [
        load_delivery(store, tmp_path, 0),
        load_delivery(store, tmp_path, 1, ("a", 1), (None, 1)),
    ]

    result_df = withdraw_file(store, other_deliveries, bad_delivery).drop(
        "hospital_pk", "key_date"
    )
    assert_same_rows(
        result_df, [("weekly_info", 2, 1, friday(1)), ("geo", 1, 1, friday(1))]
    )
    assert_same_rows(beds(store), [("a", 1)])


@pytest.mark.usefixtures("large_plans")
def test_withdrawing_late_row_does_not_join_its_entire_week(
    store, tmp_path, monkeypatch
):
    original_join = withdrawals.salted_join
    join_input_keys = []

    def spy_join(df, withdrawn_keys_df, keys, *args):
        if keys == WEEKLY_INFO.key:
            join_input_keys.extend(df.select(*keys).collect())
        return original_join(df, withdrawn_keys_df, keys, *args)

    def write_delivery(file_week, *extra_rows):
        rows = [
            make_weekly_row(f"h{n}", friday(file_week), file_week) for n in range(10)
        ]
        return write_csv(
            tmp_path / f"{friday(file_week)}.csv", WEEKLY_CSV, [*rows, *extra_rows]
        )

    late_row = make_weekly_row("late", friday(1), 7)
    keyless_row = make_weekly_row(None, "no week")
    deliveries = [
        write_delivery(1),
        write_delivery(2, late_row),
        write_delivery(
            3, late_row, late_row, keyless_row, make_weekly_row("h0", friday(2), 3)
        ),
    ]
    load_weekly_files(store.spark, deliveries, store.root.uri)
    monkeypatch.setattr(withdrawals, "salted_join", spy_join)
    result_df = withdraw_file(store, deliveries, deliveries[1]).drop("table_name")

    deleted = [(f"h{n}", friday(2), 1, 0, None) for n in range(1, 10)]
    replaced = [
        ("late", friday(1), 1, 2, friday(3)),
        ("h0", friday(2), 1, 1, friday(3)),
    ]
    assert_same_rows(result_df, [*deleted, *replaced, ("late", None, 1, 1, friday(3))])
    assert_same_rows(
        join_input_keys, [("late", friday(1)), ("late", friday(1)), ("h0", friday(2))]
    )


def test_compaction_to_target_size_is_idempotent_and_preserves_rows(
    spark, store, monkeypatch
):
    rng = random.Random(1)
    weekly_table = store.traced(WEEKLY_INFO)
    for _ in range(6):
        ids = [f"{rng.getrandbits(128):x}" for _ in range(1_000)]
        rows = [{"hospital_pk": pk, "collection_week": FRIDAY} for pk in ids]
        rows += [{"hospital_pk": "late", "collection_week": friday(-1)}] * 2
        weekly_table.append(table(spark, weekly_table.spec, rows))
    initial_rows = weekly_table.read().collect()
    with monkeypatch.context() as patch, expect_failure_at(patch, "weekly_info"):
        compaction.compact_table(weekly_table, 100_000)
    assert_same_rows(weekly_table.read(), initial_rows)

    file_counts = compaction.compact_table(weekly_table, 100_000)
    assert_same_rows(file_counts, [(friday(-1), 6, 1), (FRIDAY, 6, 3)])
    assert_same_rows(weekly_table.read(), initial_rows)
    assert len(compaction.find_obsolete_folders(weekly_table)) == 12
    last_write = weekly_table.last_write()
    compaction.compact_table(weekly_table, 100_000)
    assert weekly_table.last_write() == last_write
    assert publish(store, "after compaction", FRIDAY)


def test_compact_store_preserves_rows_in_one_file_per_partition(spark, awkward_data):
    result_df = compaction.compact_store(spark, awkward_data)
    sql = """
        SELECT dates.*, covid_beds, 1::BIGINT AS files_after
        FROM {{resume_stopped_loads}} AS dates
        LEFT JOIN {{stream_weekly_load}}
            ON table_name = 'weekly_info' AND stored_date = collection_week
    """
    assert_matches_sql(
        result_df.drop("files_before"), expand_subqueries(sql), awkward_data
    )
    assert not result_df.filter("files_before > 2").isEmpty()


@pytest.mark.parametrize("same_process", [True, False])
def test_rebuild_discards_previous_store_state(
    store, tmp_path, monkeypatch, same_process
):
    load_delivery(store, tmp_path, 1, ("a", 1), ("typo", "1,5"))
    delivery_to_reload = load_delivery(store, tmp_path, 2, ("a", 2))
    if not same_process:
        monkeypatch.setattr(files, "_folders_made_in_this_run", set())

    counts_df = lifecycle.rebuild_store(
        store.spark, store.root.uri, [delivery_to_reload], []
    )
    weekly_stats = counts_df.filter("table_name = 'weekly_info'").first()
    assert (
        weekly_stats.rows_before,
        weekly_stats.rows_when_created,
        weekly_stats.rows_reloaded,
    ) == (1, 0, 1)
    assert (weekly_stats.bytes_left == 0) == same_process
    assert_same_rows(beds(store), [("a", 2)])
    assert_same_rows(
        get_audit_table(store, "weekly_info").read().select("inserted"), [(1,)]
    )
    assert Quarantine(store, "weekly_info").lines().isEmpty()


def test_invalid_file_aborts_rebuild_before_teardown(store, tmp_path):
    load_delivery(store, tmp_path, 1, ("a", 1))
    invalid_delivery = write_csv(
        tmp_path / f"{FRIDAY}.csv", WEEKLY_CSV, [], columns=["hospital_pk"]
    )
    with pytest.raises(FeedError, match="lacks"):
        lifecycle.rebuild_store(store.spark, store.root.uri, [invalid_delivery], [])
    assert_same_rows(beds(store), [("a", 1)])
