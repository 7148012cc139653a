"""Publish complete reports from a store, as one Parquet table per dataset."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from carelens.functions.dates import window_start
from carelens.operators.keys import distinct_dates, rank_per_key, union_all
from carelens.plans.ingest.loader import load_both_feeds
from carelens.plans.report import datasets
from carelens.runtime import collect_summary, run_concurrently, create_small_df
from carelens.schemas import HOSPITAL, METRICS, QUALITY, WEEKLY_INFO
from carelens.sources.feeds import CSV_OPTIONS, Delivery
from carelens.sources.files import Location
from carelens.sources.store import Store, set_up_store


@dataclass(frozen=True)
class Section:
    """The name, key columns and schema of a published dataset."""

    name: str
    key: tuple[str, ...]
    schema: str

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns used for display."""
        return ("state_rank",) if "state_rank" in self.schema else self.key


# Report sections in display order.
SECTIONS = (
    Section(
        "weekly_bed_summary",
        ("collection_week",),
        "collection_week date, " + ", ".join(f"{metric} double" for metric in METRICS),
    ),
    Section(
        "top_states_covid_increase",
        ("state",),
        "state string, covid_cases_change double, state_rank int",
    ),
    Section(
        "weekly_record_counts",
        ("collection_week",),
        "collection_week string, record_count bigint",
    ),
    Section(
        "icu_beds_by_rating",
        ("rating",),
        "rating int, avg_total_icu_beds double, avg_used_icu_beds double",
    ),
    Section(
        "weekly_beds_used",
        ("collection_week",),
        "collection_week date, beds_used double, covid_beds_used double",
    ),
    Section(
        "state_covid_share",
        ("state",),
        "state string, total_beds double, avg_beds double, total_covid_cases double,"
        " avg_covid_cases double, percent_beds_used_for_covid double, state_rank int",
    ),
    Section(
        "utilization_by_hospital_type",
        ("collection_week", "hospital_type"),
        "collection_week date, hospital_type string, hospital_utilization double",
    ),
)

CELL_SCHEMA = (
    "section_no int, dataset string, row_no int, row_key string, measure string,"
    " measure_value double"
)

# Relative tolerance for comparing editions; absorbs floating-point error from summation order.
SUM_TOLERANCE = 1e-9


class Report:
    """A versioned report at `<folder>/edition=<number>/<dataset>`. The latest edition is current.

    Each edition is published with a single rename, so readers never see a mix of two editions.
    With `by_run`, the datasets hold multiple runs partitioned by `run_id`, and a new edition
    supersedes only the runs it contains.
    """

    def __init__(self, folder: Location, by_run: bool = False):
        self.spark = folder.spark
        self.folder = folder
        self.by_run = by_run

    @classmethod
    def named(cls, store: Store, name: str) -> Report:
        return cls(store.root / f"reports/name={quote(name, safe='')}")

    @classmethod
    def requested(cls, store: Store) -> Report:
        return cls(store.root / "requested_reports", by_run=True)

    def edition(self) -> int:
        """Return the latest edition number, or 0 if nothing is published."""
        return max(self.folder.numbers("edition"), default=0)

    def publish(self, section_dfs: Mapping[str, DataFrame]) -> None:
        """Write the datasets to staging concurrently, then publish them as a new edition."""
        staging_dir = self.folder.new_staging_folder()

        def write_dataset(name: str) -> None:
            partition_by = "run_id" if self.by_run else None
            section_dfs[name].write.parquet(
                (staging_dir / name).uri, partitionBy=partition_by
            )

        run_concurrently(
            self.spark, *(partial(write_dataset, name) for name in section_dfs)
        )
        staging_dir.publish_as(self.folder / f"edition={self.edition() + 1}")

    def read_edition(self, edition: int) -> dict[str, DataFrame]:
        """Read one edition's datasets, keyed by name."""
        run_id_ddl = ", run_id bigint" if self.by_run else ""
        return {
            section.name: self.spark.read.schema(section.schema + run_id_ddl).parquet(
                f"{self.folder.pattern}/edition={edition}/{section.name}"
            )
            for section in SECTIONS
        }

    def read(self) -> dict[str, DataFrame]:
        """Return the current datasets keyed by name, or an empty dict if nothing is published."""
        editions = self.folder.numbers("edition")
        if not (editions and self.by_run):
            return self.read_edition(editions[-1]) if editions else {}
        parts, seen_run_ids = [], set()
        for edition in reversed(editions):
            counts_dir = self.folder / f"edition={edition}/weekly_record_counts"
            if run_ids := set(counts_dir.numbers("run_id")) - seen_run_ids:
                parts.append((self.read_edition(edition), col("run_id").isin(run_ids)))
                seen_run_ids |= run_ids
        return {
            section.name: union_all(
                dfs[section.name].filter(run_filter) for dfs, run_filter in parts
            )
            for section in SECTIONS
        }

    def cells(self) -> DataFrame:
        """Return all published values in long format: one row per dataset, row key and measure."""
        section_dfs = self.read()
        if not section_dfs:
            return create_small_df(self.spark, [], CELL_SCHEMA)
        return union_all(
            _unpivot_to_cells(section_dfs[section.name], section, section_no)
            for section_no, section in enumerate(SECTIONS, start=1)
        )

    def export_csv(self, folder: str) -> None:
        """Write each dataset as a single sorted CSV file for spreadsheets and charting tools."""
        section_dfs = self.read()
        for section in SECTIONS if section_dfs else ():
            # coalesce(1) is safe at any store size: one row per state, rating or date and type.
            rows = (
                section_dfs[section.name]
                .coalesce(1)
                .sortWithinPartitions(*section.order)
            )
            rows.write.options(**CSV_OPTIONS).csv(f"{folder}/{section.name}")


def diff_report_cells(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Compare the `cells` of two editions and return the changed, added and removed values."""
    join_keys = ["dataset", "row_key", "measure"]
    old, new = col("old_value"), col("new_value")
    has_changed = F.abs(new - old) > SUM_TOLERANCE * greatest(F.abs(old), lit(1.0))
    return (
        old_cells.selectExpr(*join_keys, "measure_value AS old_value")
        .join(
            new_cells.selectExpr(*join_keys, "measure_value AS new_value"),
            join_keys,
            "full",
        )
        .filter(has_changed | (old.isNull() != new.isNull()))
    )


def build_report(
    report_rows: DataFrame, hospital: DataFrame, quality: DataFrame
) -> dict[str, DataFrame]:
    """Build all datasets, keyed by name and tagged with `end_date`. An empty window returns {}."""
    totals = collect_summary(datasets.compute_weekly_totals(report_rows)).coalesce(1)
    if totals.isEmpty():
        return {}
    return {
        "weekly_bed_summary": datasets.build_bed_summary(totals),
        "top_states_covid_increase": datasets.rank_covid_increase_by_row(
            report_rows, hospital
        ),
        "weekly_record_counts": datasets.get_record_counts(totals),
        "icu_beds_by_rating": datasets.icu_by_rating(report_rows, quality),
        "weekly_beds_used": datasets.beds_used(totals),
        "state_covid_share": datasets.covid_share(report_rows, hospital),
        "utilization_by_hospital_type": datasets.compute_utilization_by_type(
            report_rows, hospital
        ),
    }


def publish(store: Store, name: str, end_date: datetime.date) -> bool:
    """Publish the report for `end_date` under `name`, and return whether it was published.

    If the 30-day window is empty, nothing is written and any existing report of that name is kept.
    """
    report_rows = datasets.filter_report_window(store.read(WEEKLY_INFO), end_date)
    section_dfs = build_report(report_rows, store.read(HOSPITAL), store.read(QUALITY))
    if section_dfs:
        output_dfs = {
            section_name: df.drop("end_date")
            for section_name, df in section_dfs.items()
        }
        Report.named(store, name).publish(output_dfs)
    return bool(section_dfs)


def publish_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Publish a report for each request (`run_id`, `end_date`) and return a summary row per run.

    All reports share one plan per dataset, and an end date requested by multiple runs is
    computed once. No datasets are written for a run with an empty window.
    """
    runs = requests.select("run_id", "end_date")
    report_rows = datasets.build_report_windows(
        store.read(WEEKLY_INFO), distinct_dates(runs, "end_date")
    )
    section_dfs = build_report(report_rows, store.read(HOSPITAL), store.read(QUALITY))
    report = Report.requested(store)
    if section_dfs:
        report.publish(
            {
                name: df.join(runs, "end_date").drop("end_date")
                for name, df in section_dfs.items()
            }
        )
        return _summarize_runs(runs, report.read_edition(report.edition()))
    empty_dfs = {
        s.name: create_small_df(store.spark, [], f"{s.schema}, run_id bigint")
        for s in SECTIONS
    }
    return _summarize_runs(runs, empty_dfs)


def build_report_from_files(
    spark: SparkSession,
    weekly_files: Sequence[Delivery],
    quality_files: Sequence[Delivery],
    location: str,
    name: str,
    end_date: datetime.date,
) -> Report:
    """Initialize a store, load the files of both feeds, and publish the report."""
    store = set_up_store(spark, location)
    load_both_feeds(store, weekly_files, quality_files)
    publish(store, name, end_date)
    return Report.named(store, name)


def _unpivot_to_cells(
    dataset: DataFrame, section: Section, section_no: int
) -> DataFrame:
    measures = [
        name for name in dataset.columns if name not in (*section.key, "state_rank")
    ]
    stack_args = ", ".join(f"'{name}', double({name})" for name in measures)
    return rank_per_key(dataset, [], section.order, "row_no").selectExpr(
        f"{section_no} AS section_no",
        f"'{section.name}' AS dataset",
        "row_no",
        f"concat_ws('|', {', '.join(f'string({name})' for name in section.key)}) AS row_key",
        f"stack({len(measures)}, {stack_args}) AS (measure, measure_value)",
    )


def _summarize_runs(runs: DataFrame, section_dfs: Mapping[str, DataFrame]) -> DataFrame:
    run_counts = (
        section_dfs["weekly_record_counts"]
        .groupBy("run_id")
        .agg(F.sum("record_count").alias("weekly_rows"), count("*").alias("week_count"))
    )
    top_share = section_dfs["state_covid_share"].filter("state_rank = 1").alias("share")
    top_increase = (
        section_dfs["top_states_covid_increase"]
        .filter("state_rank = 1")
        .alias("increase")
    )
    return (
        runs.join(run_counts, "run_id", "left")
        .join(top_share, "run_id", "left")
        .join(top_increase, "run_id", "left")
        .withColumn("window_start", window_start("end_date"))
        .selectExpr(
            "run_id",
            "window_start",
            "coalesce(weekly_rows, 0) AS weekly_rows",
            "coalesce(week_count, 0) AS week_count",
            "weekly_rows IS NOT NULL AS published",
            "share.state AS top_share_state",
            "percent_beds_used_for_covid AS top_share_percent",
            "increase.state AS top_increase_state",
            "covid_cases_change AS top_increase",
        )
    )
