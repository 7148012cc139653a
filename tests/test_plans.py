"""Tests for the scans and shuffles that jobs perform, using synthetic data."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from carelens.operators import ordered, skew
from carelens.plans.ingest import records, verdicts
from carelens.plans.ingest.loader import load_lines
from carelens.plans.report import sections
from carelens.plans.sketches import estimates
from carelens.plans.trends import covid
from carelens.plans.upkeep.compaction import compact_table
from carelens.schemas import ADULT_BEDS, COVID_BEDS, GEO, WEEKLY_FEED, WEEKLY_INFO
from carelens.sources.feeds import WEEKLY_CSV
from tests.comparison import assert_same_rows, get_physical_plan
from tests.made_up import FRIDAY, friday, table, make_weekly_row


@pytest.fixture
def weekly(spark, store):
    rows = [
        {"hospital_pk": "a", "collection_week": friday(week)} for week in range(-8, 1)
    ]
    store.table(WEEKLY_INFO).append(table(spark, WEEKLY_INFO, rows))
    return store.read(WEEKLY_INFO)


@pytest.mark.usefixtures("weekly")
def test_report_prunes_partitions_and_columns(spark, store):
    plan = get_physical_plan(sections.state_covid_share(spark, store.root.uri))
    assert re.search(r"PartitionFilters: .*>= 2022-09-22.*<= 2022-10-21", plan)
    assert f"struct<hospital_pk:string,{ADULT_BEDS}:double,{COVID_BEDS}:double>" in plan


def test_report_date_filter_is_pushed_down_to_unpartitioned_scan(spark, usual_data):
    plan = get_physical_plan(sections.weekly_record_counts(spark, usual_data))
    assert "GreaterThanOrEqual(collection_week,2022-09-22)" in plan
    assert "ReadSchema: struct<collection_week:date>" in plan


def test_new_file_is_classified_without_shuffle(spark, weekly):
    rows = [
        make_weekly_row("a", friday(n), 1, file_date=friday(2), line_id=n)
        for n in (0, 1)
    ]
    classified_df = verdicts.judge(
        table(spark, WEEKLY_FEED, rows), weekly, verdicts.WEEKLY_RULE
    )
    assert "hashpartitioning" not in get_physical_plan(classified_df)


def get_shuffle_keys(df):
    """Return the partitioning columns of each shuffle exchange in the physical plan."""
    exchanges = re.findall(
        r"Arguments: (?:hash|range|shuffle)partition\w*\((.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", arguments)) for arguments in exchanges]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (sections.utilization_by_hospital_type, 1),
        (covid.rolling_state_covid_share, 4),
        (estimates.approx_reporting_hospitals, 3),
    ],
)
def test_only_partial_aggregates_are_shuffled(spark, usual_data, job, shuffles):
    shuffle_keys = get_shuffle_keys(job(spark, usual_data))
    assert len(shuffle_keys) == shuffles and not any(
        "hospital_pk" in key for key in shuffle_keys
    )


def test_top_states_shuffles_input_rows_once(spark, usual_data, monkeypatch):
    monkeypatch.setattr(ordered, "STRETCH_BYTES", 10_000)
    shuffle_keys = get_shuffle_keys(
        sections.top_states_covid_increase(spark, usual_data)
    )
    assert sum(not key <= {"end_date", "state"} for key in shuffle_keys) == 1


def test_load_classifies_each_row_once(spark, store, monkeypatch):
    original_judge = verdicts.judge
    classified_count = spark.sparkContext.accumulator(0)

    @udf
    def count_calls(outcome):
        classified_count.add(1)
        return outcome

    def judge_spy(*args):
        return original_judge(*args).withColumn(
            "outcome", count_calls.asNondeterministic()("outcome")
        )

    monkeypatch.setattr(verdicts, "judge", judge_spy)
    rows = [
        make_weekly_row("a", FRIDAY, n or "bad", file_date=friday(2), line_id=n)
        for n in range(3)
    ]
    load_lines(store, table(spark, WEEKLY_FEED, rows), [verdicts.WEEKLY_RULE])
    assert classified_count.value == len(rows)


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize(
    "rule", [verdicts.WEEKLY_RULE, verdicts.WEEKLY_FIRST_PER_KEY_RULE]
)
def test_classification_reads_each_row_once(spark, weekly, rule):
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(value):
        read_count.add(1)
        return value

    rows = [
        make_weekly_row("a", friday(n), 1, file_date=friday(2), line_id=n)
        for n in (0, 1)
    ]
    week_col = count_reads.asNondeterministic()("collection_week")
    feed_df = table(spark, WEEKLY_FEED, rows).withColumn("collection_week", week_col)
    classified_df = verdicts.judge(feed_df, weekly, rule)

    assert_same_rows(
        classified_df.select("line_id", "outcome"), [(0, "duplicate"), (1, "inserted")]
    )
    assert read_count.value == len(rows)


def test_load_counts_duplicates_without_materializing_each_row(
    spark, store, monkeypatch
):
    original_count_outcomes = records.count_outcomes
    materialized_counts = []

    def count_outcomes_spy(classified_df):
        materialized_counts.append(classified_df.count())
        return original_count_outcomes(classified_df)

    rows = [
        make_weekly_row(f"h{n % 40}", FRIDAY, 1, file_date=friday(2), line_id=n)
        for n in range(50)
    ]
    feed_df = table(spark, WEEKLY_FEED, rows)
    load_lines(store, feed_df, verdicts.WEEKLY_FEED_RULES)
    monkeypatch.setattr(records, "count_outcomes", count_outcomes_spy)
    audit_df = load_lines(store, feed_df, verdicts.WEEKLY_FEED_RULES)

    expected = [("weekly_info", 50, 50, 0, 0), ("geo", 40, 40, 0, 0)]
    assert_same_rows(audit_df.select("table_name", *records.COUNTERS), expected)
    assert sorted(materialized_counts) == [0, 1]


def test_file_checksum_is_stored_but_excluded_from_sort(spark, store, monkeypatch):
    original_spread = verdicts.spread
    sorted_columns = []

    def spread_spy(df, *args):
        sorted_columns.extend(df.columns)
        return original_spread(df, *args)

    monkeypatch.setattr(verdicts, "spread", spread_spy)
    rows = [
        make_weekly_row(f"h{n}", FRIDAY, file_date=friday(n), line_id=n)
        for n in range(2)
    ]
    audit_df = load_lines(store, table(spark, WEEKLY_FEED, rows), [verdicts.GEO_RULE])

    assert sorted_columns and "checksum" not in sorted_columns
    lineage = (
        records.get_audit_table(store, GEO.name)
        .read()
        .select("file_date", "checksum")
        .collect()
    )
    assert len({checksum for _, checksum in lineage}) == audit_df.count() == 2
    assert_same_rows(store.traced(GEO).read().select("file_date", "checksum"), lineage)


def test_compaction_avoids_per_row_case_when_over_dates(store, weekly, monkeypatch):
    fragmented_table = store.table(WEEKLY_INFO)
    plans = []
    fragmented_table.append(weekly)
    original_stage = fragmented_table.stage

    def stage_spy(df, **options):
        plans.append(get_physical_plan(df))
        return original_stage(df, **options)

    monkeypatch.setattr(fragmented_table, "stage", stage_spy)
    assert_same_rows(
        compact_table(fragmented_table), [(friday(week), 2, 1) for week in range(-8, 1)]
    )
    assert plans and not any("WHEN" in plan for plan in plans)


def test_deduplication_and_classification_share_one_shuffle(spark, store):
    feed_df = table(
        spark, WEEKLY_FEED, [make_weekly_row("a", FRIDAY, file_date=FRIDAY, line_id=1)]
    )
    classified_df = verdicts.judge(feed_df, store.read(GEO), verdicts.GEO_RULE)
    assert len(get_shuffle_keys(classified_df)) == 1


def test_deduplication_sorts_once_with_hash_as_leading_sort_key(spark, store):
    feed_df = table(
        spark, WEEKLY_FEED, [make_weekly_row("a", FRIDAY, file_date=FRIDAY, line_id=1)]
    )
    classified_df = verdicts.judge(feed_df, store.read(GEO), verdicts.GEO_RULE)
    assert re.findall(
        r"\) Sort\n.*\nArguments: \[(\w+)#", get_physical_plan(classified_df)
    ) == ["key_hash"]
    assert "key_hash" not in classified_df.columns


def test_hot_key_is_deduplicated_per_file_before_cross_file_shuffle(spark, store):
    rows = [
        make_weekly_row("a", FRIDAY, 1, file_date=friday(n % 2), line_id=n)
        for n in range(3_000)
    ]
    rows.append(make_weekly_row("b", FRIDAY, 1, file_date=FRIDAY, line_id=3_000))
    feed_df = table(spark, WEEKLY_FEED, rows)
    rule = verdicts.WEEKLY_FIRST_PER_KEY_RULE
    classified_df = verdicts.judge(feed_df, store.read(WEEKLY_INFO), rule)

    assert any("file_date" in key for key in get_shuffle_keys(classified_df))
    assert_same_rows(
        classified_df.select("line_id", "outcome", "dropped_repeats"),
        [(0, "inserted", 1_499), (1, "duplicate", 1_499), (3_000, "inserted", 0)],
    )


@pytest.fixture
def flooded(spark):
    """Return a two-file feed where ID `a` and missing IDs are hot keys only across both files."""
    ids = ["a"] * 600 + [None, "NA"] * 300 + ["b"]
    rows = [
        make_weekly_row(
            pk,
            FRIDAY,
            1,
            file_date=friday(file_index),
            line_id=file_index * len(ids) + n,
        )
        for file_index in (1, 2)
        for n, pk in enumerate(ids)
    ]
    return table(spark, WEEKLY_FEED, rows)


def test_file_summaries_identify_hot_keys(flooded):
    summaries = records.summarize_files(
        flooded, WEEKLY_CSV, {friday(3): "empty.csv"}, count_ids=True
    )
    hot_keys = records.get_hot_ids(flooded, WEEKLY_CSV, summaries)

    hot_rows_df = verdicts.WEEKLY_RULE.candidates(flooded).filter(
        hot_keys.include(WEEKLY_INFO.key)
    )
    assert_same_rows(
        hot_rows_df.groupBy("hospital_pk").count(), [("a", 1_200), (None, 1_200)]
    )
    assert hot_keys.row_count == 2_402


@pytest.mark.usefixtures("large_plans")
def test_load_detects_hot_keys_without_extra_scan(store, flooded, monkeypatch):
    original_census = skew.HotKeys._census.func
    scanned_counts = []

    def census_spy(hot_keys):
        hashes, row_count = original_census(hot_keys)
        scanned_counts.append(row_count)
        return hashes, row_count

    monkeypatch.setattr(skew.HotKeys._census, "func", census_spy)
    audit_df = load_lines(store, flooded, verdicts.WEEKLY_FEED_RULES)

    assert_same_rows(
        audit_df.select("table_name", "file_date", *records.COUNTERS),
        [
            ("weekly_info", friday(1), 1_201, 0, 601, 600),
            ("weekly_info", friday(2), 1_201, 601, 0, 600),
            ("geo", friday(1), 602, 0, 2, 600),
            ("geo", friday(2), 602, 2, 0, 600),
        ],
    )
    assert sum(scanned_counts) == 0


def test_key_hot_only_in_existing_rows_is_also_deduplicated_early(spark):
    feed_df = table(
        spark,
        WEEKLY_FEED,
        [make_weekly_row("a", FRIDAY, 1, file_date=FRIDAY, line_id=1)],
    )
    existing_df = table(
        spark, WEEKLY_INFO, [{"hospital_pk": "a", "collection_week": FRIDAY}] * 3_000
    )
    summaries = records.summarize_files(feed_df, WEEKLY_CSV, count_ids=True)
    hot_keys = records.get_hot_ids(feed_df, WEEKLY_CSV, summaries)
    classified_df = verdicts.judge(
        feed_df, existing_df, verdicts.WEEKLY_FIRST_PER_KEY_RULE, hot_keys
    )

    assert any("file_date" in key for key in get_shuffle_keys(classified_df))
    assert_same_rows(
        classified_df.select("line_id", "outcome", "dropped_repeats"),
        [(1, "duplicate", 0)],
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "rule",
    [
        verdicts.GEO_RULE,
        verdicts.WEEKLY_FIRST_PER_KEY_RULE,
        verdicts.HOSPITAL_RULE,
        verdicts.RATING_RULE,
    ],
)
def test_classification_keeps_partition_size_bounded_as_input_grows(spark, store, rule):
    date_fields = {
        "file_date": FRIDAY,
        "snapshot_date": FRIDAY,
        "collection_week": str(FRIDAY),
    }
    id_rows = [
        {"line_id": n, "hospital_pk": f"h{n}", "facility_id": f"h{n}"}
        for n in range(2_400)
    ]
    feed_df = table(spark, rule.feed.lines, [date_fields | row for row in id_rows])
    classified_df = verdicts.judge(feed_df, store.read(rule.table), rule)

    sizes = [
        size
        for _, size in classified_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(id_rows) and max(sizes) <= 150
