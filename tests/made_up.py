"""Builders for test rows and files. All hospitals, metrics and malformed values are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from carelens.runtime import create_small_df
from carelens.schemas import (
    METRICS,
    QUALITY_FEED,
    REPORT_RUNS,
    STORE_TABLES,
    WEEKLY_FEED,
    TableSpec,
)
from carelens.sources.feeds import Delivery, FeedFormat

NAN = float("nan")
FRIDAY = date(2022, 10, 21)


def friday(weeks: int) -> date:
    """Return `FRIDAY` offset by the given number of weeks."""
    return FRIDAY + timedelta(weeks=weeks)


def table(
    spark: SparkSession, spec: TableSpec, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the spec's schema, filling missing fields with null."""
    rows = [[record.get(name) for name in spec.columns] for record in records]
    return create_small_df(spark, rows, spec.schema)


def make_weekly_row(
    hospital_pk: str | None, week: object, *metrics: object, **fields: object
) -> dict:
    """Build a weekly capacity feed row, assigning `metrics` to columns in `METRICS` order."""
    metric_values = {
        name: str(value) for name, value in zip(METRICS, metrics, strict=False)
    }
    return {
        "hospital_pk": hospital_pk,
        "collection_week": str(week),
        **metric_values,
        **fields,
    }


def make_quality_row(facility_id: str | None, rating: object, **fields: object) -> dict:
    """Build a hospital quality feed row."""
    return {
        "facility_id": facility_id,
        "hospital_overall_rating": str(rating),
        **fields,
    }


def write_csv(
    path: Path,
    feed: FeedFormat,
    rows: Iterable[Mapping],
    snapshot_date: str | None = None,
    columns: Sequence[str] | None = None,
) -> Delivery:
    """Write rows with Python's `csv` module to simulate an upstream delivery."""
    headers = feed.required | feed.extra
    columns = columns or list(headers)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(headers[name] for name in columns)
        writer.writerows([row.get(name) for name in columns] for row in rows)
    return Delivery.of(str(path), snapshot_date)


def write_data_folder(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all seven tables as Parquet with small row groups. Omitted tables are written empty."""
    for spec in (*STORE_TABLES, WEEKLY_FEED, QUALITY_FEED, REPORT_RUNS):
        arrow_table = pa.Table.from_pylist(
            tables.get(spec.name, []), to_arrow_schema(spec.schema)
        )
        pq.write_table(arrow_table, folder / f"{spec.name}.parquet", row_group_size=500)
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with duplicate keys, tied metrics and one heavily skewed ID."""
    rng = random.Random(seed)
    ids = ["010", "10", " 010", "010 ", "a5", "A5"]
    ids += ["\xe90", "e\u03010", "\U0001f3e5", "\uff21", "#1"]
    ids += [f"h{i}" for i in range(25)]
    return {
        "weekly_info": _generate_weekly_info(rng, ids),
        "weekly_feed": _generate_weekly_feed(rng, ids),
        "quality_feed": _generate_quality_feed(rng, ids),
        "hospital": [_generate_hospital(rng, pk) for pk in ids[:28]],
        "quality": [
            {
                "hospital_pk": pk,
                "snapshot_date": day,
                "rating": rng.choice([None, 0, 3, 3, 5]),
            }
            for pk in ids[2:32]
            for day in (friday(-12), friday(-5), date(2022, 10, 1), date(2022, 11, 1))
            if rng.random() < 0.7
        ],
        "geo": [
            _generate_location(rng, pk) for pk in (*ids[:26], *ids[30:34], "only here")
        ],
        "report_runs": [
            {
                "run_id": run_id,
                "report_name": "same/name",
                "end_date": FRIDAY + timedelta(days),
            }
            for run_id, days in enumerate([0, 0, -30, 3, 43, 47, -900])
        ],
    }


_TEXTS = [
    "St Mary",
    " st  MARY\t",
    "É",
    "é",
    'The "New", \\ wing',
    "two\r\nlines",
    "",
    None,
]


def _generate_weekly_info(rng: random.Random, ids: list[str]) -> list[dict]:
    metric_values = [
        None,
        NAN,
        0.0,
        0.1,
        0.5,
        2.5,
        7.0,
        9.0,
        10.0,
        10.0,
        10.0,
        27.0,
        30.0,
        100.0,
    ]

    def make_row(hospital_pk: str, day: date) -> dict:
        metrics = {name: rng.choice(metric_values) for name in METRICS}
        return {"hospital_pk": hospital_pk, "collection_week": day, **metrics}

    days = [friday(weeks) for weeks in range(-14, 3) if weeks != -8] * 6
    days += [FRIDAY + timedelta(offset) for offset in (-30, -29, -11, -10, -3, 1, 3)]
    rows = [make_row(rng.choice(ids[:33]), rng.choice(days)) for _ in range(600)]
    rows += [make_row(ids[0], FRIDAY) for _ in range(1_200)]
    return rows + rng.choices(rows, k=200)


def _generate_weekly_feed(rng: random.Random, ids: list[str]) -> list[dict]:
    valid_values = [
        "10",
        "10",
        "9",
        "7.99",
        "8",
        " 12. ",
        ".5",
        "+1.2E1",
        "0",
        "-0",
        "-999",
    ]
    valid_values += ["NA", "", None]
    invalid_values = ["12d", "0x1p3", "1e999", "inf", "1,5", "7\n", "٣", " ", '"']
    weeks = [str(friday(offset)) for offset in range(-3, 9)] * 4
    weeks += ["2022/10/21", "2022-10-19", "2031-01-03", "1500-01-05"]
    weeks += [
        "2022-02-30",
        "2022-10/21",
        "2022",
        " 2022-10-21",
        "0000-01-01",
        "NA",
        None,
    ]

    def sample_metric() -> str | None:
        return rng.choice(invalid_values if rng.random() < 0.02 else valid_values)

    def make_row(line_id: int, hospital_pk: str | None, week: str | None) -> dict:
        return {
            "line_id": line_id,
            "file_date": friday(rng.randrange(1, 8)),
            "hospital_pk": hospital_pk,
            "collection_week": week,
            "fips_code": rng.choice(["01001", "2.5", "x", "x", None]),
            "geocoded_hospital_address": rng.choice(["POINT (1 2)", "NaN", *_TEXTS]),
            **{name: sample_metric() for name in METRICS},
            "note": rng.choice(_TEXTS),
        }

    keys = [
        (rng.choice([*ids, "new", None, "NA"]), rng.choice(weeks)) for _ in range(900)
    ]
    keys += [(ids[0], str(friday(4)))] * 1_100 + [(None, None)] * 1_100
    line_ids = rng.sample(range(-50, 100_000), len(keys))
    return [
        make_row(line_id, *key) for line_id, key in zip(line_ids, keys, strict=True)
    ]


def _generate_quality_feed(rng: random.Random, ids: list[str]) -> list[dict]:
    snapshot_dates = [date(2022, month, 1) for month in (10, 12, 11, 12, 9)]
    ratings = [
        "1",
        "0",
        " 4",
        "+5",
        "-1",
        "Not Available",
        "6",
        "-2",
        "3.0",
        "not available",
        None,
    ]

    def make_row(line_id: int, file_index: int) -> dict:
        return {
            "line_id": line_id,
            "file_date": friday(file_index),
            "snapshot_date": snapshot_dates[file_index],
            "facility_id": rng.choice([*ids, "new", None, "N/A"]),
            "facility_name": rng.choice([*_TEXTS, *["General"] * 30]),
            "address": rng.choice([*_TEXTS, *["1 Main St"] * 30]),
            "city": rng.choice(_TEXTS),
            "state": rng.choice(["AA"] * 9 + ["NA"]),
            "zip_code": rng.choice(["01207", " 7 ", "01207-0417", "2147483648", None]),
            "hospital_type": rng.choice(["Acute"] * 9 + [None]),
            "emergency_services": rng.choice(["Yes"] * 9 + ["yes", None]),
            "hospital_overall_rating": rng.choice(ratings),
            "footnote": rng.choice(_TEXTS),
        }

    return [
        make_row(line_id, rng.randrange(5))
        for line_id in rng.sample(range(10_000), 260)
    ]


def _generate_hospital(rng: random.Random, hospital_pk: str) -> dict:
    return {
        "hospital_pk": hospital_pk,
        "hospital_name": rng.choice(_TEXTS),
        "address": rng.choice([*_TEXTS, "1 Main St", "2 Main St", "3 Main St"]),
        "state": rng.choice(["AA"] * 6 + ["aa", "AA ", "", None, *"BCDEFGHIJK"]),
        "zip_code": rng.choice([1, 2, 3, None]),
        "hospital_type": rng.choice(["Acute", "Acute", "ACUTE", "a|b", None]),
        "emergency_services": rng.random() < 0.5,
    }


def _generate_location(rng: random.Random, hospital_pk: str) -> dict:
    antimeridian_points = [
        f"POINT ({(179.6 + 0.08 * step + 180) % 360 - 180:.2f} 1)" for step in range(12)
    ]
    polar_points = ["POINT (0 90)", "POINT (77 90)", "POINT (-170 89.95)"]
    invalid_points = [
        "POINT (0 0)",
        "POINT (181 1)",
        "POINT (1. 2)",
        "POINT (1 2)\n",
        None,
    ]
    return {
        "hospital_pk": hospital_pk,
        "fips_code": rng.choice([1001.0, 1001.0, 2.5, NAN, None]),
        "hospital_geocode": rng.choice(
            antimeridian_points * 2 + polar_points + invalid_points
        ),
    }
