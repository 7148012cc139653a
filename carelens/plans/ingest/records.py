"""Side outputs of a load: rejected and malformed lines as CSV, and audit counters.

Each is written once per table and file, before the table's rows are committed, so rerunning or
restarting a load neither loses nor duplicates them. Files are identified by a checksum of their
dates and lines, so a corrected file redelivered under the same date gets its own records.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType

from carelens.functions import cells
from carelens.operators import skew
from carelens.plans.ingest.verdicts import (
    DUPLICATE,
    INSERTED,
    REJECTED,
    LoadRule,
    DuplicatePolicy,
)
from carelens.plans.lines import FEED_FIELDS
from carelens.runtime import create_small_df
from carelens.schemas import TableSpec, build_schema
from carelens.sources import feeds
from carelens.sources.feeds import CSV_OPTIONS, FeedFormat
from carelens.sources.store import Store
from carelens.sources.table import Table

LINE_COUNTERS = ("lines_read", "too_many_cells", "unclosed_quotes")
COUNTERS = ("candidates", "duplicates_dropped", "inserted", "rejected")

LOAD_AUDIT = TableSpec(
    "load_audit",
    build_schema(
        file_date=DateType(),
        table_name=StringType(),
        file_name=StringType(),
        checksum=StringType(),
        **dict.fromkeys((*LINE_COUNTERS, *COUNTERS), LongType()),
    ),
    key=("file_date", "table_name", "file_name", "checksum"),
)


class FileSummary(NamedTuple):
    """Metadata and statistics for one source file. The defaults describe an empty file."""

    name: str
    checksum: str = ""
    lines_read: int = 0
    too_many_cells: int = 0
    unclosed_quotes: int = 0
    frequent_ids: skew.FrequentKeys = ()


FileSummaries = Mapping[datetime.date, FileSummary]


def summarize_files(
    lines: DataFrame,
    feed: FeedFormat,
    names: Mapping[datetime.date, str] | None = None,
    count_ids: bool = False,
) -> FileSummaries:
    """Return a summary of every file in `lines` or `names`, keyed by file date.

    With `count_ids`, the same pass computes each file's `frequent_ids` for use by `get_hot_ids`.
    """
    names = names or {}
    text_cols_sql = ", ".join(f"nvl({name}, '')" for name in (*feed.required, "record"))
    fingerprint = f"xxhash64(line_id, {', '.join(feed.dates)}, {text_cols_sql})"
    projected = feeds.with_corrupt_record_columns(lines).select(
        "file_date", "fault", _hospital_id(feed), expr(f"{fingerprint} AS fingerprint")
    )
    file_stats = projected.groupBy("file_date").agg(
        expr("lpad(hex(bit_xor(fingerprint)), 16, '0')"),
        count("*"),
        count_if(col("fault") == feeds.TOO_MANY_CELLS),
        count_if(col("fault") == feeds.UNCLOSED_QUOTE),
        (
            skew.PrecomputedHotKeys.aggregate(projected, ["hospital_pk"])
            if count_ids
            else array()
        ),
    )
    stats_by_date = dict.fromkeys(names, ()) | {
        date: stats for date, *stats in file_stats.collect()
    }
    return {
        date: FileSummary(names.get(date, ""), *stats_by_date[date])
        for date in sorted(stats_by_date)
    }


def get_hot_ids(
    lines: DataFrame, feed: FeedFormat, files: FileSummaries
) -> skew.HotKeys:
    """Return skewed hospital IDs from summaries built with `count_ids`, without scanning `lines`."""
    file_stats = [(file.lines_read, file.frequent_ids) for file in files.values()]
    return skew.PrecomputedHotKeys(
        lines.select(_hospital_id(feed)), ["hospital_pk"], file_stats
    )


def _hospital_id(feed: FeedFormat) -> Column:
    id_column, *_ = feed.required
    return cells.text(id_column).alias("hospital_pk")


def lookup_file_field(files: FileSummaries, field: str) -> Column:
    """Look up the source file's `name` or `checksum` by each row's `file_date`."""
    file_dates = lit(list(map(str, files))).cast("array<date>")
    values = lit([getattr(file, field) for file in files.values()]).cast(
        "array<string>"
    )
    return map_from_arrays(file_dates, values)[col("file_date")]


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Drop lines that could not be parsed into fields."""
    return feeds.with_corrupt_record_columns(lines).filter("fault IS NULL")


def with_checksum(df: DataFrame, files: FileSummaries) -> DataFrame:
    """Add the `checksum` of each row's source file."""
    return df.withColumn("checksum", lookup_file_field(files, "checksum"))


def get_well_formed_lines(lines: DataFrame, files: FileSummaries) -> DataFrame:
    """Return the well-formed lines with their source file's `checksum`."""
    return with_checksum(drop_malformed(lines), files)


def count_outcomes(judged: DataFrame) -> DataFrame:
    """Count each file's candidate rows, in total and by outcome."""
    return judged.groupBy("file_date").agg(
        expr("count(*) + sum(dropped_repeats) AS candidates"),
        expr(
            f"count_if(outcome = '{DUPLICATE}') + sum(dropped_repeats) AS duplicates_dropped"
        ),
        expr(f"count_if(outcome = '{INSERTED}') AS inserted"),
        expr(f"count_if(outcome = '{REJECTED}') AS rejected"),
    )


def get_audit_table(store: Store, table_name: str) -> Table:
    """Return the `audits/<table>` table, which holds the counters of each delivery's first load."""
    return Table(store.records() / "audits", replace(LOAD_AUDIT, name=table_name))


def record_audit(
    store: Store, rule: LoadRule, judged: DataFrame, files: FileSummaries
) -> DataFrame:
    """Write audit counters for first-time deliveries and return the counters for all deliveries.

    Unless the rule ignores within-file duplicates, every well-formed line is a candidate, and
    `judged` does not need to include the duplicates.
    """
    counts_by_date = {
        date: counters for date, *counters in count_outcomes(judged).collect()
    }
    rows = []
    for date, file in files.items():
        candidates, _, inserted, rejected = counts_by_date.get(
            date, [0] * len(COUNTERS)
        )
        if rule.repeats is not DuplicatePolicy.IGNORED:
            candidates = file.lines_read - file.too_many_cells - file.unclosed_quotes
        duplicates = candidates - inserted - rejected
        file_fields = (
            file.name,
            file.checksum,
            *(getattr(file, name) for name in LINE_COUNTERS),
        )
        rows.append(
            (
                date,
                rule.table.name,
                *file_fields,
                candidates,
                duplicates,
                inserted,
                rejected,
            )
        )
    new_entries = audit = create_small_df(store.spark, rows, LOAD_AUDIT.schema)
    table = get_audit_table(store, rule.table.name)
    if table.exists():
        new_entries = audit.join(table.read(), list(LOAD_AUDIT.key), "left_anti")
    else:
        table.create()
    table.append(new_entries.coalesce(1))
    return audit


class _BadRecordStore:
    """Stores bad records for repair in `<folder>/file_date=<date>/checksum=<checksum>/*.csv`."""

    def __init__(self, store: Store, folder: str, text_cols: Sequence[str]):
        self.spark = store.spark
        self.root = store.root
        self.folder = store.records() / folder
        self.texts = [*text_cols, "reject_reason"]

    def lines(self) -> DataFrame:
        """Read the raw lines with their source file metadata and `reject_reason`."""
        text_fields = dict.fromkeys(self.texts, StringType())
        schema = build_schema(
            line_id=LongType(),
            **text_fields,
            file_date=DateType(),
            checksum=StringType(),
        )
        if not self.folder.exists():
            return create_small_df(self.spark, [], schema)
        return self.spark.read.csv(
            self.folder.pattern, schema, multiLine=True, **CSV_OPTIONS
        )

    def _write(self, lines: DataFrame, files: FileSummaries) -> None:
        """Write each file's bad records, skipping files that are already recorded.

        Every input line could be bad, so the number of sort tasks scales with the total line count.
        """
        staging_dir = self.root.new_staging_folder()
        line_bucket = expr(f"line_id div {skew.ROWS_PER_TASK}")
        num_tasks = skew.compute_task_count(
            lines, sum(file.lines_read for file in files.values())
        )
        (
            lines.select("file_date", "line_id", *self.texts)
            .repartition(num_tasks, "file_date", line_bucket)
            .sortWithinPartitions("file_date", "line_id")
            .write.mode("append")
            .partitionBy("file_date")
            .options(**CSV_OPTIONS)
            .csv(staging_dir.uri)
        )
        checksums = {f"file_date={date}": file.checksum for date, file in files.items()}
        for partition in staging_dir.names():
            target = self.folder / f"{partition}/checksum={checksums[partition]}"
            if not target.exists():
                (staging_dir / partition).publish_as(target)
        staging_dir.remove()


class MalformedLines(_BadRecordStore):
    """Stores a feed's unparseable lines in `malformed/<feed>`."""

    def __init__(self, store: Store, feed: FeedFormat):
        super().__init__(store, f"malformed/{feed.lines.name}", ["file_name", "record"])

    def keep(self, lines: DataFrame, files: FileSummaries) -> None:
        """Write any malformed lines from the given files."""
        if any(file.too_many_cells or file.unclosed_quotes for file in files.values()):
            malformed = lines.filter("fault IS NOT NULL").withColumnRenamed(
                "fault", "reject_reason"
            )
            self._write(
                malformed.withColumn("file_name", lookup_file_field(files, "name")),
                files,
            )


class Quarantine(_BadRecordStore):
    """Stores a table's rejected lines, each with its first `bad_column`, in `<area>/<table>`."""

    def __init__(self, store: Store, table_name: str, area: str = "rejects"):
        self.table_name = table_name
        self.fields = FEED_FIELDS[table_name]
        super().__init__(store, f"{area}/{table_name}", [*self.fields, "bad_column"])

    def keep(self, rejected: DataFrame, files: FileSummaries) -> None:
        """Write rejected candidates with their raw field values."""
        raw_rows = rejected.selectExpr("file_date", "line_id", "raw.*", "bad_column")
        reason = when(self._bad_value().isNull(), " is missing").otherwise(
            " is not valid"
        )
        self._write(
            raw_rows.withColumn("reject_reason", concat("bad_column", reason)), files
        )

    def read(self) -> DataFrame:
        """Return each rejected line's ID, first invalid column and that column's value."""
        return self.lines().select(
            lit(self.table_name).alias("table_name"),
            "line_id",
            "file_date",
            cells.text(self.fields[0]).alias("hospital_pk"),
            "bad_column",
            self._bad_value().alias("bad_value"),
        )

    def _bad_value(self) -> Column:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN string({name})" for name in self.fields
        )
        return cells.text(f"CASE bad_column {when_clauses} END")
