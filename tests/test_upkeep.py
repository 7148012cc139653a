"""Check that store maintenance jobs are idempotent and return the same data they persist."""

from carelens.functions.measures import nan_to_null_columns
from carelens.plans.history.mart import publish_mart
from carelens.plans.ingest.records import Quarantine
from carelens.plans.lines import parse_valid_weekly_lines
from carelens.plans.upkeep import cleaning, corrections
from carelens.schemas import (
    ADULT_BEDS,
    GEO,
    HOSPITAL,
    METRICS,
    QUALITY_FEED,
    STORE_TABLES,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan
from carelens.sources.store import create_scratch_store
from tests.comparison import assert_same_rows
from tests.made_up import FRIDAY, NAN, friday, table, make_weekly_row


def test_cleaning_rewrites_only_affected_weeks(spark, store):
    weekly_table = store.table(WEEKLY_INFO)
    beds = [(0, 0.0), (1, NAN), (1, 5.0), (2, -999.0)]
    rows = [
        {"hospital_pk": "a", "collection_week": friday(n), ADULT_BEDS: b}
        for n, b in beds
    ]
    weekly_table.append(table(spark, WEEKLY_INFO, rows))

    cleared_df = cleaning.nullify_missing_markers(store).filter("values_cleared > 0")
    assert_same_rows(
        cleared_df, [(friday(1), ADULT_BEDS, 1), (friday(2), ADULT_BEDS, 1)]
    )
    assert (
        cleaning.nullify_missing_markers(store).filter("values_cleared > 0").isEmpty()
    )
    stored_df = weekly_table.read_with_write().select("write", ADULT_BEDS)
    assert_same_rows(stored_df, [(1, 0), (2, None), (2, 5), (2, None)])


def test_deduplication_is_idempotent(spark, awkward_data):
    store = create_scratch_store(spark, awkward_data, WEEKLY_INFO)
    deduplicated_df = cleaning.remove_exact_duplicates(store)

    assert_same_rows(
        store.read(WEEKLY_INFO), deduplicated_df.select(WEEKLY_INFO.columns).collect()
    )
    assert not deduplicated_df.filter("copies > 1").isEmpty()
    assert cleaning.remove_exact_duplicates(store).filter("copies > 1").isEmpty()


def test_merge_weekly_is_idempotent_and_quarantines_invalid_rows(spark, awkward_data):
    store = create_scratch_store(spark, awkward_data, WEEKLY_INFO)
    feed_df = scan(spark, awkward_data, WEEKLY_FEED)
    columns = [*WEEKLY_INFO.key, *nan_to_null_columns(*METRICS)]
    merged_rows = corrections.merge_weekly(store, feed_df).select(columns).collect()
    assert_same_rows(store.read(WEEKLY_INFO).select(columns), merged_rows)

    assert (
        corrections.merge_weekly(store, feed_df)
        .filter("merge_action = 'inserted'")
        .isEmpty()
    )
    assert_same_rows(store.read(WEEKLY_INFO).select(columns), merged_rows)
    quarantined_df = Quarantine(
        store, WEEKLY_INFO.name, corrections.CORRECTION_REJECTS
    ).read()
    assert (
        quarantined_df.count()
        == feed_df.count() - parse_valid_weekly_lines(feed_df).count()
    )


def test_merge_rewrites_only_weeks_with_replaced_rows(spark, store):
    weekly_table = store.table(WEEKLY_INFO)
    rows = [
        {"hospital_pk": pk, "collection_week": friday(n)} for pk in "ab" for n in (0, 1)
    ]
    weekly_table.append(table(spark, WEEKLY_INFO, rows))
    feed_rows = [
        make_weekly_row(pk, friday(n), file_date=FRIDAY, line_id=n)
        for n, pk in enumerate("ca")
    ]
    corrections.merge_weekly(store, table(spark, WEEKLY_FEED, feed_rows))

    stored_df = weekly_table.read_with_write()
    unchanged_df = stored_df.filter("write = 1").select(*WEEKLY_INFO.key)
    assert_same_rows(unchanged_df, [("a", friday(0)), ("b", friday(0))])
    assert stored_df.count() == 5


def test_merge_does_not_materialize_superseded_rows(spark, store, monkeypatch):
    original_materialize = corrections.materialize
    materialized_counts = []

    def spy_materialize(df, purpose):
        materialized_df = original_materialize(df, purpose)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    valid_rows = [
        make_weekly_row("a", FRIDAY, n, file_date=FRIDAY, line_id=n) for n in range(50)
    ]
    # Synthetic unparseable values with the same line_id in two different files.
    invalid_rows = [
        make_weekly_row("a", FRIDAY, "many", file_date=friday(n), line_id=50)
        for n in (0, 1)
    ]
    monkeypatch.setattr(corrections, "materialize", spy_materialize)
    corrections.merge_weekly(
        store, table(spark, WEEKLY_FEED, (valid_rows + invalid_rows) * 2)
    )

    assert_same_rows(
        store.read(WEEKLY_INFO).select("hospital_pk", ADULT_BEDS), [("a", 49)]
    )
    quarantined_df = Quarantine(
        store, WEEKLY_INFO.name, corrections.CORRECTION_REJECTS
    ).read()
    expected = [(friday(n), 50, "many") for n in (0, 1)] * 2
    assert_same_rows(
        quarantined_df.select("file_date", "line_id", "bad_value"), expected
    )
    assert max(materialized_counts) == 1 + len(expected)


def test_merge_hospitals_is_idempotent(spark, awkward_data):
    store = create_scratch_store(spark, awkward_data, HOSPITAL)
    feed_df = scan(spark, awkward_data, QUALITY_FEED)
    merged_rows = (
        corrections.merge_hospitals(store, feed_df).drop("merge_action").collect()
    )

    assert (
        corrections.merge_hospitals(store, feed_df)
        .filter("merge_action != 'unchanged'")
        .isEmpty()
    )
    assert_same_rows(store.read(HOSPITAL), merged_rows)


def test_fill_locations_is_idempotent(spark, awkward_data):
    store = create_scratch_store(spark, awkward_data, GEO)
    feed_df = scan(spark, awkward_data, WEEKLY_FEED)
    filled_rows = (
        corrections.fill_locations(store, feed_df).select(GEO.columns).collect()
    )

    assert (
        corrections.fill_locations(store, feed_df)
        .filter("fips_filled OR geocode_filled")
        .isEmpty()
    )
    assert_same_rows(store.read(GEO), filled_rows)


def test_mart_is_overwritten_and_partitioned_by_week(spark, awkward_data):
    store = create_scratch_store(spark, awkward_data, *STORE_TABLES)
    initial_rows = publish_mart(store).read().collect()
    republished_df = publish_mart(store).read()

    assert_same_rows(republished_df, initial_rows)
    assert all("/report_week=" in file for file in republished_df.inputFiles())
