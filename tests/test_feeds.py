"""Tests for reading and writing feed CSV files. All files and edge-case values are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from carelens.schemas import QUALITY_FEED, WEEKLY_FEED
from carelens.sources import feeds
from carelens.sources.feeds import (
    QUALITY_CSV,
    TOO_MANY_CELLS,
    UNCLOSED_QUOTE,
    WEEKLY_CSV,
    Delivery,
    FeedError,
    find_deliveries,
    read_lines,
    write_deliveries,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.made_up import (
    FRIDAY,
    friday,
    make_quality_row,
    table,
    make_weekly_row,
    write_csv,
)

EDGE_CASE_VALUES = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
EDGE_CASE_VALUES += ["\n\n", "#hash", "Zürich \U0001f3e5", "x" * 20_000]
HEADER = ",".join(WEEKLY_CSV.required)


def collect_ordered_ids(df):
    rows = df.orderBy("file_date", "line_id").collect()
    assert [row.line_id for row in rows] == list(range(1, len(rows) + 1))
    return [row.hospital_pk for row in rows]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_field_values_round_trip_unchanged(spark, tmp_path):
    rows = [make_weekly_row(value, FRIDAY, note=value) for value in EDGE_CASE_VALUES]
    delivery = write_csv(tmp_path / "2022-10-21 100% [final].csv", WEEKLY_CSV, rows)
    assert (
        collect_ordered_ids(read_lines(spark, [delivery], WEEKLY_CSV))
        == EDGE_CASE_VALUES
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_unquoted_records_bypass_csv_parser(spark, tmp_path, monkeypatch, multi_line):
    def failing_from_csv(record, schema, options):
        return raise_error(record).cast(f"struct<{schema}>")

    monkeypatch.setattr(F, "from_csv", failing_from_csv)
    path = tmp_path / "2022-10-21.csv"
    path.write_text(f"{HEADER}\n a ,,007\n#b\\\n")
    feed_df = read_lines(
        spark, [Delivery.of(str(path), multi_line=multi_line)], WEEKLY_CSV
    )
    assert_same_rows(
        feed_df.select("hospital_pk", "collection_week", "fips_code"),
        [(" a ", None, "007"), ("#b\\", None, None)],
    )


@pytest.fixture
def parsed_copy(spark, tmp_path):
    """Return the scratch Parquet file written when a 100-row delivery is parsed."""
    rows = [make_weekly_row(f"h{i}", FRIDAY, i) for i in range(100)]
    delivery = write_csv(tmp_path / "2022-10-21.csv", WEEKLY_CSV, rows)
    input_files = read_lines(spark, [delivery], WEEKLY_CSV).inputFiles()
    (scratch_path,) = (path for path in input_files if "carelens-records" in path)
    return pq.ParquetFile(scratch_path)


def test_parsed_copy_is_zstd_compressed(parsed_copy):
    assert parsed_copy.metadata.row_group(0).column(0).compression == "ZSTD"


def test_parsed_copy_stores_source_path_only_once(parsed_copy):
    rows = parsed_copy.read().to_pylist()
    assert len(rows) == 101 and sum("2022-10-21.csv" in str(row) for row in rows) == 1


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    columns = list(QUALITY_CSV.required)
    write_csv(
        tmp_path / "2022-10-21.csv", QUALITY_CSV, [make_quality_row("a", 1, city="Ash")]
    )
    second_file_rows = [
        make_quality_row("b", 2, city="Birch"),
        make_quality_row("c", 3),
    ]
    write_csv(
        tmp_path / "2022-10-28.csv",
        QUALITY_CSV,
        second_file_rows,
        columns=columns[::-1],
    )

    feed_df = read_lines(spark, find_deliveries(spark, str(tmp_path)), QUALITY_CSV)
    assert_same_rows(
        feed_df.select(
            "file_date", "line_id", "facility_id", "hospital_overall_rating", "city"
        ),
        [
            (friday(0), 1, "a", "1", "Ash"),
            (friday(1), 1, "b", "2", "Birch"),
            (friday(1), 2, "c", "3", None),
        ],
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_spreadsheet_exports_and_gzip_files(spark, tmp_path, multi_line):
    text = f"\N{BYTE ORDER MARK}{HEADER},,x.y,X.Y\r\na,{FRIDAY}\r\n\r\nb,{FRIDAY}"
    (tmp_path / "2022-10-21.csv").write_bytes(text.encode())
    (tmp_path / "2022-10-28.csv.gz").write_bytes(gzip.compress(text.encode()))
    for path in tmp_path.iterdir():
        delivery = Delivery.of(str(path), multi_line=multi_line)
        assert collect_ordered_ids(read_lines(spark, [delivery], WEEKLY_CSV)) == [
            "a",
            "b",
        ]


@pytest.mark.usefixtures("small_splits", "large_plans")
def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    ids = [f"h{i * 7919 % 1000}" for i in range(1_000)]
    rows = [make_weekly_row(pk, FRIDAY) for pk in ids]
    path = write_csv(tmp_path / "2022-10-21.csv", WEEKLY_CSV, rows).path
    assert (
        collect_ordered_ids(
            read_lines(spark, [Delivery.of(path, multi_line=False)], WEEKLY_CSV)
        )
        == ids
    )


@pytest.mark.usefixtures("small_splits", "large_plans")
def test_line_numbering_scans_parsed_copy_once(spark, tmp_path, monkeypatch):
    original_materialize = feeds.materialize
    plans = {}

    def materialize_spy(df, purpose, **options):
        plans[purpose] = get_physical_plan(df)
        return original_materialize(df, purpose, **options)

    monkeypatch.setattr(feeds, "materialize", materialize_spy)
    populated_path = tmp_path / "2022-10-21.csv"
    empty_path = tmp_path / "2022-10-28.csv"
    populated_path.write_text("\n".join([HEADER, *["a"] * 1_500, HEADER, ",no id"]))
    empty_path.write_text(HEADER)
    deliveries = [
        Delivery.of(str(path), multi_line=False)
        for path in (populated_path, empty_path)
    ]

    ids = collect_ordered_ids(read_lines(spark, deliveries, WEEKLY_CSV))
    assert ids == ["a"] * 1_500 + ["hospital_pk", None]
    assert plans["splits"].count(") Scan parquet") == 1


@pytest.mark.usefixtures("small_splits", "large_plans")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_fields_can_span_lines_and_read_buffers(spark, tmp_path, line_end):
    csv.field_size_limit(2**21)
    rng = random.Random(6)
    raw_fields = ["plain", '5" pipe', '"a\nb"', '"""\n"""']
    raw_fields += ['",\n,"', '"\n\n"', '"a\r\nb"', '"b\rc"', '"x,""y"""']
    records = [
        f"{rng.choice(raw_fields)},{FRIDAY},{rng.choice(raw_fields)}"
        for _ in range(800)
    ]
    records[400:400] = ["", '"' + "longer than a buffer\n" * 60_000 + '"']
    text = line_end.join([HEADER, *records])
    path = tmp_path / "2022-10-21.csv"
    path.write_bytes(text.encode())

    expected = [
        row["hospital_pk"] for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert (
        collect_ordered_ids(read_lines(spark, [Delivery.of(str(path))], WEEKLY_CSV))
        == expected
    )


@pytest.mark.usefixtures("large_plans")
def test_delivery_round_trip_preserves_line_order(spark, tmp_path):
    ids = EDGE_CASE_VALUES * 5
    records = [
        make_weekly_row(value, FRIDAY, file_date=FRIDAY, line_id=i * 3, note=value)
        for i, value in enumerate(ids)
    ]
    archived_df = table(spark, WEEKLY_FEED, records[::-1])
    deliveries = write_deliveries(archived_df, WEEKLY_CSV, str(tmp_path))

    assert len(list(tmp_path.rglob("*.csv"))) > 1
    assert collect_ordered_ids(read_lines(spark, deliveries, WEEKLY_CSV)) == ids


def test_part_files_are_standalone_csvs_with_bounded_row_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "LINES_PER_PART", 10)
    ids = [f'h"{n},\n' if n % 3 else f"h{n}" for n in range(200)]
    records = [
        make_weekly_row(ids[n], FRIDAY, file_date=FRIDAY, line_id=n**3)
        for n in range(200)
    ]
    write_deliveries(
        table(spark, WEEKLY_FEED, records[::-1]), WEEKLY_CSV, str(tmp_path)
    )

    texts = (path.read_text() for path in sorted(tmp_path.rglob("*.csv")))
    ids_per_part = [
        [row["hospital_pk"] for row in csv.DictReader(io.StringIO(text))]
        for text in texts
    ]
    assert sum(ids_per_part, []) == ids and max(map(len, ids_per_part)) <= 11


def test_multi_snapshot_archive_preserves_per_row_snapshot_date(spark, tmp_path):
    rows = [
        (friday(0), 1, friday(-9)),
        (friday(0), 2, friday(-5)),
        (friday(1), 1, friday(-5)),
    ]
    columns = ["file_date", "line_id", "snapshot_date"]
    archived_df = table(
        spark, QUALITY_FEED, [dict(zip(columns, row, strict=True)) for row in rows]
    )

    deliveries = write_deliveries(archived_df, QUALITY_CSV, str(tmp_path))
    assert_same_rows(read_lines(spark, deliveries, QUALITY_CSV).select(columns), rows)


def test_rejects_file_missing_required_column(spark, tmp_path):
    columns = [name for name in WEEKLY_CSV.required if name != "fips_code"]
    delivery = write_csv(tmp_path / "2022-10-21.csv", WEEKLY_CSV, [], columns=columns)
    with pytest.raises(FeedError, match="fips_code"):
        read_lines(spark, [delivery], WEEKLY_CSV)


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (f"x,{FRIDAY},,,1,2,3,4,5,6,7,8,late, sorry", TOO_MANY_CELLS),
        (f"x,{FRIDAY},,,1,234,2,3,4,5,6,7,,", TOO_MANY_CELLS),
        ("x" + "," * 38, TOO_MANY_CELLS),
        (f'x,{FRIDAY},,,1,2,3,4,5,6,7,8,"oops', UNCLOSED_QUOTE),
        (f'"x,{FRIDAY},,,1,2,3,4,5,6,7,8,', UNCLOSED_QUOTE),
    ],
)
def test_malformed_records_are_flagged_without_affecting_other_rows(
    spark, tmp_path, multi_line, record, fault
):
    notes = [
        "",
        "",
        '""',
        '"a, ""b"""',
        '"two\nlines"' if multi_line else "",
        "",
        "",
        "",
        "",
        "",
    ]
    records = [
        f"h{n},{FRIDAY},{n},,1,2,3,4,5,6,7,8,{notes[n % 10]}" for n in range(1, 101)
    ]
    expected = [(n, f"h{n}", str(n), None, None) for n in range(1, 101)]
    for line_id in (1, 23, 46, 47, 96):
        records[line_id - 1], expected[line_id - 1] = record, (
            line_id,
            None,
            None,
            fault,
            record,
        )
    path = tmp_path / "2022-10-21.csv"
    path.write_text("\n".join([f"{HEADER},note", *records]))

    feed_df = read_lines(
        spark, [Delivery.of(str(path), multi_line=multi_line)], WEEKLY_CSV
    )
    assert_same_rows(
        feed_df[["line_id", "hospital_pk", "fips_code", "fault", "record"]], expected
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    delivery_dir = tmp_path / "2022-10-21"
    delivery_dir.mkdir()
    (delivery_dir / "1.csv").write_text(f"{HEADER}\na\n")
    (delivery_dir / "2.csv").write_text(
        ",".join(reversed(WEEKLY_CSV.required)) + "\nb\n"
    )
    with pytest.raises(FeedError, match="another header"):
        read_lines(spark, [Delivery.of(str(delivery_dir))], WEEKLY_CSV)


def test_rejects_invalid_or_truncated_gzip_file(spark, tmp_path):
    text = "\n".join([HEADER, *(f"h{i ** 3}" for i in range(50_000))])
    path = tmp_path / "2022-10-21.csv.gz"
    for content in (b"not packed at all", gzip.compress(text.encode())[:-1_000]):
        path.write_bytes(content)
        with pytest.raises(FeedError, match="2022-10-21.csv.gz"):
            read_lines(spark, [Delivery.of(str(path))], WEEKLY_CSV)


def test_rejects_missing_files_empty_files_and_duplicate_file_dates(spark, tmp_path):
    delivery = Delivery.of(str(tmp_path / "2022-10-21.csv"))
    with pytest.raises(FeedError, match="no file"):
        read_lines(spark, [delivery], WEEKLY_CSV)
    (tmp_path / "2022-10-21.csv").touch()
    with pytest.raises(FeedError, match="lacks"):
        read_lines(spark, [delivery], WEEKLY_CSV)
    with pytest.raises(FeedError, match="2 files"):
        read_lines(spark, [delivery, delivery], WEEKLY_CSV)


def test_file_date_is_derived_from_filename_or_snapshot_date():
    assert Delivery.of("2020-01-01/2022-10-21-capacity.csv").file_date == FRIDAY
    assert Delivery.of("hospitals-2021-07.csv", "2021-07-01").file_date == date(
        2021, 7, 1
    )
    for path, snapshot_date in (
        ("undated.csv", None),
        ("2022-10-21.csv", "2022-13-01"),
    ):
        with pytest.raises(FeedError):
            Delivery.of(path, snapshot_date)
