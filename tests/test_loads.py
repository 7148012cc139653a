"""Tests for insert-only loads, reject handling and crash recovery, using synthetic files."""

import csv
from collections import Counter
from itertools import groupby
from operator import attrgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name, spark_partition_id

from carelens.operators import skew
from carelens.plans.ingest import verdicts
from carelens.plans.ingest.drills import SimulatedCrash, load_with_simulated_crash
from carelens.plans.ingest.loader import (
    load_lines,
    load_quality_files,
    load_weekly_files,
)
from carelens.plans.ingest.records import (
    COUNTERS,
    LINE_COUNTERS,
    MalformedLines,
    Quarantine,
    get_audit_table,
)
from carelens.plans.ingest.repairs import repair_rejects
from carelens.plans.ingest.verdicts import DuplicatePolicy
from carelens.schemas import (
    ADULT_BEDS,
    GEO,
    HOSPITAL,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    WEEKLY_INFO,
)
from carelens.sources.datasets import scan
from carelens.sources.feeds import QUALITY_CSV, WEEKLY_CSV, Delivery, FeedError
from carelens.sources.store import create_scratch_store
from tests.comparison import assert_same_rows
from tests.made_up import (
    FRIDAY,
    friday,
    make_quality_row,
    table,
    make_weekly_row,
    write_csv,
)


def get_audit_counters(audit_df):
    return {
        row.table_name: tuple(row[name] for name in COUNTERS)
        for row in audit_df.collect()
    }


def load_weekly(store, path, rows, **options):
    delivery = write_csv(path, WEEKLY_CSV, rows)
    return get_audit_counters(
        load_weekly_files(store.spark, [delivery], store.root.uri, **options)
    )


def compute_expected_outcomes(candidates, existing_keys, rule):
    """Apply the load rule in plain Python, returning each line's outcome and dropped duplicates."""
    sorted_lines = sorted(candidates, key=attrgetter("file_date", "line_id"))
    outcomes, dropped_counts = {}, Counter()
    for _, lines in groupby(sorted_lines, attrgetter("file_date")):
        first_line_ids, inserted_keys = {}, set()
        for line in lines:
            key = tuple(line[name] for name in rule.table.key)
            is_duplicate_in_file = (
                first_line_ids.setdefault(key, line.line_id) != line.line_id
            )
            if None in key:
                outcomes[line.line_id] = "rejected"
            elif is_duplicate_in_file and rule.repeats is DuplicatePolicy.IGNORED:
                continue
            elif is_duplicate_in_file and rule.repeats is DuplicatePolicy.COUNTED:
                dropped_counts[first_line_ids[key]] += 1
            elif key in existing_keys:
                outcomes[line.line_id] = "duplicate"
            elif line.bad_column:
                outcomes[line.line_id] = "rejected"
            else:
                inserted_keys.add(key)
                outcomes[line.line_id] = "inserted"
        existing_keys |= inserted_keys
    return [
        (line_id, outcome, dropped_counts[line_id])
        for line_id, outcome in outcomes.items()
    ]


@pytest.mark.parametrize(
    ("feed", "rule"),
    [
        (WEEKLY_FEED, verdicts.WEEKLY_RULE),
        (WEEKLY_FEED, verdicts.WEEKLY_FIRST_PER_KEY_RULE),
        (WEEKLY_FEED, verdicts.GEO_RULE),
        (QUALITY_FEED, verdicts.HOSPITAL_RULE),
        (QUALITY_FEED, verdicts.RATING_RULE),
    ],
)
def test_batch_classification_matches_sequential_reference(
    spark, awkward_data, feed, rule
):
    feed_df = scan(spark, awkward_data, feed)
    existing_df = scan(spark, awkward_data, rule.table)
    existing_keys = set(map(tuple, existing_df.select(*rule.table.key).collect()))
    expected = compute_expected_outcomes(
        rule.candidates(feed_df).collect(), existing_keys, rule
    )

    assert len({outcome for _, outcome, _ in expected}) == 3
    classified_df = verdicts.judge(feed_df, existing_df, rule)
    assert_same_rows(
        classified_df.select("line_id", "outcome", "dropped_repeats"), expected
    )


def test_loads_valid_rows_and_quarantines_invalid_rows_with_raw_values(store, tmp_path):
    rows = [
        make_weekly_row("010", FRIDAY, "-0.5", fips_code="01069"),
        make_weekly_row("020", FRIDAY, ' 14 "beds",\nmaybe', "NA"),
        make_weekly_row("030", "2022-13-40", 1),
        make_weekly_row("N/A", FRIDAY, 1),
    ]
    counters = load_weekly(store, tmp_path / "2022-10-28.csv", rows)

    assert counters == {"weekly_info": (4, 0, 1, 3), "geo": (4, 0, 3, 1)}
    assert_same_rows(
        store.read(WEEKLY_INFO).select("hospital_pk", ADULT_BEDS), [("010", None)]
    )
    (rejects_path,) = (tmp_path / "store/rejects/weekly_info").rglob("*.csv")
    with rejects_path.open(newline="") as file:
        rejects = list(csv.DictReader(file))
    assert [
        (row["line_id"], row["hospital_pk"], row["reject_reason"]) for row in rejects
    ] == [
        ("2", "020", f"{ADULT_BEDS} is not valid"),
        ("3", "030", "collection_week is not valid"),
        ("4", "N/A", "hospital_pk is missing"),
    ]
    assert rows[1].items() <= rejects[0].items()


@pytest.mark.parametrize(("first_per_key", "beds"), [(False, [1, 2]), (True, [1])])
def test_deduplicates_within_file_only_with_first_per_key(
    store, tmp_path, first_per_key, beds
):
    rows = [make_weekly_row("a", FRIDAY, 1), make_weekly_row("a", "2022/10/21", 2)]
    load_weekly(store, tmp_path / "2022-10-28.csv", rows, first_per_key=first_per_key)

    assert_same_rows(store.read(WEEKLY_INFO).select(ADULT_BEDS), zip(beds))
    assert not list((tmp_path / "store").rglob("*.csv"))


def test_corrected_file_inserts_new_rows_and_retains_earlier_rejects(store, tmp_path):
    path = tmp_path / "2022-10-28.csv"
    rows = [make_weekly_row("a", FRIDAY, 1), make_weekly_row("b", FRIDAY, "two")]
    assert load_weekly(store, path, rows)["weekly_info"] == (2, 0, 1, 1)
    assert load_weekly(store, path, rows)["weekly_info"] == (2, 1, 0, 1)
    corrected = [
        rows[0],
        make_weekly_row("b", FRIDAY, 2),
        make_weekly_row("c", FRIDAY, "three"),
    ]
    assert load_weekly(store, path, corrected)["weekly_info"] == (3, 1, 1, 1)

    rejects_df = Quarantine(store, "weekly_info").read()
    assert_same_rows(
        rejects_df.select("hospital_pk", "bad_value"), [("b", "two"), ("c", "three")]
    )
    assert get_audit_table(store, "weekly_info").read().count() == 2


def test_unambiguous_rejects_are_repaired_and_loaded_once(store, tmp_path):
    rows = [
        make_weekly_row("comma", FRIDAY, "12,5"),
        make_weekly_row("unit", "21.10.2022", "14 beds"),
        make_weekly_row("serial", " 44855", 1),
        make_weekly_row("unclear", FRIDAY, "1,234"),
        make_weekly_row("no such day", "30.02.2022", 1),
        make_weekly_row("supplied", FRIDAY, "1,5"),
        make_weekly_row("two sites", FRIDAY, "3,5"),
        make_weekly_row("two sites", FRIDAY, 4),
    ]
    load_weekly(store, tmp_path / "2022-10-28.csv", rows)
    load_weekly(
        store, tmp_path / "2022-11-04.csv", [make_weekly_row("supplied", FRIDAY, 2)]
    )

    assert get_audit_counters(repair_rejects(store)) == {"weekly_info": (5, 1, 4, 0)}
    assert get_audit_counters(repair_rejects(store)) == {"weekly_info": (5, 5, 0, 0)}
    expected_beds = [("comma", 12.5), ("unit", 14), ("serial", 1), ("supplied", 2)]
    expected_beds += [("two sites", 3.5), ("two sites", 4)]
    stored_df = store.read(WEEKLY_INFO).select(
        "collection_week", "hospital_pk", ADULT_BEDS
    )
    assert_same_rows(stored_df, [(FRIDAY, *row) for row in expected_beds])
    assert Quarantine(store, "weekly_info").read().count() == 7


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "NA"]),
            st.sampled_from([FRIDAY, "2022/10/21", friday(1), "2022"]),
            st.sampled_from(["1", "0", "-999", "NaN", "x"]),
            st.integers(1, 3),
        ),
        min_size=12,
    )
)
def test_audit_counters_reconcile_and_reload_is_idempotent(spark, empty_data, samples):
    store = create_scratch_store(spark, empty_data, WEEKLY_INFO)
    rows = [
        make_weekly_row(*fields, file_date=friday(file_index), line_id=line_id)
        for line_id, (*fields, file_index) in enumerate(samples)
    ]
    feed_df = table(spark, WEEKLY_FEED, rows)
    first, second = (
        load_lines(store, feed_df, [verdicts.WEEKLY_RULE]).collect() for _ in range(2)
    )

    for audit in (first, second):
        assert sum(row.candidates for row in audit) == len(samples)
        assert all(
            row.candidates == sum(row[name] for name in COUNTERS[1:]) for row in audit
        )
    stored_beds = [row[ADULT_BEDS] for row in store.read(WEEKLY_INFO).collect()]
    assert len(stored_beds) == sum(row.inserted for row in first) and set(
        stored_beds
    ) <= {None, 0, 1}
    assert not any(row.inserted for row in second)


def test_malformed_lines_are_counted_and_stored_once_without_blocking_load(
    spark, store, tmp_path
):
    extra_fields = f"a,{FRIDAY},,,1,234,2,3,4,5,6,7,"
    unclosed_quote = f'b,{FRIDAY},,"POINT (1'
    path = tmp_path / "2022-10-28.csv"
    path.write_text(
        "\n".join(
            [
                ",".join(WEEKLY_CSV.required),
                extra_fields,
                unclosed_quote,
                f"a,{FRIDAY},7",
            ]
        )
    )
    for inserted in (1, 0):
        audit_df = load_weekly_files(spark, [Delivery.of(str(path))], store.root.uri)
        expected = (3, 1, 1, 1, 1 - inserted, inserted, 0)
        assert_same_rows(audit_df.select(*LINE_COUNTERS, *COUNTERS), [expected] * 2)

    assert_same_rows(store.read(GEO), [("a", 7, None)])
    malformed_df = (
        MalformedLines(store, WEEKLY_CSV).lines().drop("file_date", "checksum")
    )
    reasons = {
        extra_fields: "more cells than the header",
        unclosed_quote: "unclosed quote",
    }
    assert_same_rows(
        malformed_df,
        [(n, path.name, *item) for n, item in enumerate(reasons.items(), start=1)],
    )


def test_files_with_same_date_load_sequentially(spark, store, tmp_path):
    batches = {ids: [make_weekly_row(pk, FRIDAY) for pk in ids] for ids in ("ab", "bc")}
    files = [
        write_csv(tmp_path / f"{FRIDAY}-{ids}.csv", WEEKLY_CSV, batches[ids])
        for ids in batches
    ]
    audit_df = load_weekly_files(spark, files, store.root.uri).filter(
        "table_name = 'weekly_info'"
    )
    assert_same_rows(
        audit_df[["file_name", "inserted"]], [(files[0].name, 2), (files[1].name, 1)]
    )


def test_header_only_file_is_audited_as_empty(store, tmp_path):
    counters = load_weekly(store, tmp_path / "2022-10-28.csv", [])
    assert counters == {"weekly_info": (0, 0, 0, 0), "geo": (0, 0, 0, 0)}


def test_invalid_first_rating_blocks_valid_duplicate_but_hospital_loads(
    spark, store, tmp_path
):
    rows = [
        make_quality_row("a", 6),
        make_quality_row("a", 3),
        make_quality_row("b", -1, zip_code="12A45"),
    ]
    delivery = write_csv(tmp_path / "hospitals.csv", QUALITY_CSV, rows, str(FRIDAY))
    counters = get_audit_counters(load_quality_files(spark, [delivery], store.root.uri))

    assert counters == {"hospital": (3, 1, 1, 1), "quality": (3, 1, 1, 1)}
    assert_same_rows(
        store.read(HOSPITAL).select("hospital_pk", "zip_code"), [("a", None)]
    )
    assert_same_rows(store.read(QUALITY), [("b", FRIDAY, None)])


def test_null_key_rejects_are_spread_across_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    rows = [
        {"file_date": FRIDAY, "snapshot_date": FRIDAY, "line_id": n}
        for n in range(2_400)
    ]
    feed_df = table(spark, QUALITY_FEED, rows)
    rejects_df = verdicts.rejected(
        verdicts.judge(feed_df, store.read(HOSPITAL), verdicts.HOSPITAL_RULE)
    )

    sizes = Counter(
        partition
        for partition, _ in rejects_df.select(spark_partition_id(), "raw").collect()
    )
    assert sizes.total() == len(rows) and max(sizes.values()) <= 150


def test_large_reject_batch_is_split_across_output_files(spark, store, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    rows = [
        {"file_date": FRIDAY, "snapshot_date": FRIDAY, "line_id": n}
        for n in range(2_400)
    ]
    load_lines(store, table(spark, QUALITY_FEED, rows), [verdicts.HOSPITAL_RULE])

    rejects = (
        Quarantine(store, HOSPITAL.name)
        .lines()
        .select(input_file_name(), "line_id")
        .collect()
    )
    assert sorted(line_id for _, line_id in rejects) == list(range(len(rows)))
    assert max(Counter(part_file for part_file, _ in rejects).values()) <= 250


def test_invalid_file_aborts_load_before_any_write(spark, store, tmp_path):
    valid = write_csv(
        tmp_path / "2022-10-21.csv", WEEKLY_CSV, [make_weekly_row("a", FRIDAY, "x")]
    )
    missing_cols = write_csv(
        tmp_path / "2022-10-28.csv", WEEKLY_CSV, [], columns=["hospital_pk"]
    )
    missing_date = write_csv(
        tmp_path / "2022-11-04.csv", QUALITY_CSV, [make_quality_row("a", 1)]
    )
    paths_before = set(tmp_path.rglob("*"))

    with pytest.raises(FeedError, match="lacks"):
        load_weekly_files(spark, [valid, missing_cols], store.root.uri)
    with pytest.raises(FeedError, match="snapshot_date"):
        load_quality_files(spark, [missing_date], store.root.uri)
    assert set(tmp_path.rglob("*")) == paths_before


def test_restart_completes_partially_loaded_file_and_audits_it_once(spark, store):
    rows = [
        make_weekly_row(
            hospital_pk,
            FRIDAY,
            1,
            file_date=friday(file_index),
            line_id=file_index * 10 + offset,
        )
        for file_index in range(4)
        for offset, hospital_pk in enumerate([f"h{file_index}", f"h{file_index}", None])
    ]
    feed_df = table(spark, WEEKLY_FEED, rows)
    with pytest.raises(SimulatedCrash):
        load_with_simulated_crash(store, feed_df, verdicts.WEEKLY_FEED_RULES)
    assert_same_rows(
        store.read(WEEKLY_INFO).select("hospital_pk"), [("h0",), ("h1",)] * 2
    )
    assert_same_rows(store.read(GEO).select("hospital_pk"), [("h0",)])

    load_lines(store, feed_df, verdicts.WEEKLY_FEED_RULES)
    assert (store.read(WEEKLY_INFO).count(), store.read(GEO).count()) == (8, 4)
    for name, inserted in (("weekly_info", 2), ("geo", 1)):
        assert_same_rows(
            Quarantine(store, name).read().select("line_id"), zip([2, 12, 22, 32])
        )
        assert_same_rows(
            get_audit_table(store, name).read().select("inserted"), [(inserted,)] * 4
        )
