"""CSV I/O for the two feeds: parse deliveries into numbered lines, and write lines back out.

A *delivery* is a CSV file with a header, or a folder of part files with identical headers, read in
name order. Its *lines* hold every field as a string, plus `file_date` (the delivery date) and
`line_id` (the record's position in the delivery). A *malformed* line has null fields, with the
error reason in `fault` and the raw text in `record`.
"""

from __future__ import annotations

import csv
import datetime
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    str_to_map,
    struct,
    to_csv,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from carelens.operators.keys import union_all
from carelens.runtime import materialize, create_small_df
from carelens.schemas import (
    LOAD_ORDER,
    METRICS,
    QUALITY_FEED,
    WEEKLY_FEED,
    TableSpec,
    build_schema,
)
from carelens.sources.files import Location

# RFC 4180: quotes inside a field are doubled, and surrounding whitespace is part of the field.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The columns that describe a malformed line, and the two possible `fault` values.
CORRUPT_RECORD_SCHEMA = build_schema(fault=StringType(), record=StringType())
TOO_MANY_CELLS = "more cells than the header"
UNCLOSED_QUOTE = "unclosed quote"

_WELL_FORMED_CELL = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Holds each line's snapshot date when an archived file spans multiple snapshots.
LINE_SNAPSHOT_HEADER = "Archived Snapshot Date"

# Target lines per part file, and the number of quantiles from which part boundaries are chosen.
LINES_PER_PART = 500_000
_QUANTILES = 1_000


class FeedError(ValueError):
    """Raised when an entire delivery cannot be loaded, as opposed to individual bad lines."""


@dataclass(frozen=True)
class FeedFormat:
    """A feed's table spec and the CSV header name of each required and extra column."""

    lines: TableSpec
    required: dict[str, str]
    extra: dict[str, str]

    @property
    def dates(self) -> list[str]:
        """The date columns populated from delivery metadata rather than from CSV fields."""
        return [
            name
            for name in ("file_date", "snapshot_date")
            if name in self.lines.columns
        ]


# Header mapping for the weekly capacity files.
WEEKLY_CSV = FeedFormat(
    WEEKLY_FEED,
    required={
        "hospital_pk": "hospital_pk",
        "collection_week": "collection_week",
        "fips_code": "fips_code",
        "geocoded_hospital_address": "geocoded_hospital_address",
        **{metric: metric for metric in METRICS},
    },
    extra={"note": "note"},
)

# Header mapping for the hospital information files.
QUALITY_CSV = FeedFormat(
    QUALITY_FEED,
    required={
        "facility_id": "Facility ID",
        "facility_name": "Facility Name",
        "address": "Address",
        "city": "City",
        "state": "State",
        "zip_code": "ZIP Code",
        "county_name": "County Name",
        "hospital_type": "Hospital Type",
        "emergency_services": "Emergency Services",
        "hospital_overall_rating": "Hospital overall rating",
    },
    extra={"hospital_ownership": "Hospital Ownership", "footnote": "Footnote"},
)


@dataclass(frozen=True)
class Delivery:
    """A delivered feed file. Rating files also have a snapshot date.

    If fields may contain line breaks (`multi_line`), record boundaries can only be found by reading
    from the start, so each file or part is read by a single task. Otherwise files are splittable.
    """

    path: str
    file_date: datetime.date
    snapshot_date: datetime.date | None = None
    multi_line: bool = True

    @classmethod
    def of(
        cls,
        path: str,
        snapshot_date: datetime.date | str | None = None,
        multi_line: bool = True,
    ) -> Delivery:
        """Create a delivery dated by the `yyyy-MM-dd` in its file name, or else its snapshot date.

        The snapshot date defaults to the value of a `snapshot_date=<date>` folder in the path.
        """
        path_match = re.search(r"\bsnapshot_date=([^/]*)/", path)
        snapshot_date = snapshot_date or (path_match and path_match[1])
        snapshot = None if snapshot_date is None else _parse_date(str(snapshot_date))
        name_match = re.search(r"\d{4}-\d\d-\d\d", _file_name(path))
        file_date = _parse_date(name_match.group()) if name_match else snapshot
        if file_date is None:
            raise FeedError(f"the name of {path} holds no delivery day as yyyy-MM-dd")
        return cls(path, file_date, snapshot, multi_line)

    @property
    def name(self) -> str:
        return _file_name(self.path)

    @property
    def feed(self) -> FeedFormat:
        return WEEKLY_CSV if self.snapshot_date is None else QUALITY_CSV


def find_deliveries(spark: SparkSession, folder: str) -> list[Delivery]:
    """List a folder's deliveries. Each file or subfolder is named with its delivery date."""
    location = Location(spark, folder)
    return [Delivery.of(f"{location}/{name}") for name in location.names()]


def split_into_batches(deliveries: Iterable[Delivery]) -> list[list[Delivery]]:
    """Split deliveries into batches of strictly increasing dates, each readable in one call."""
    batches: list[list[Delivery]] = []
    for delivery in deliveries:
        if not batches or delivery.file_date <= batches[-1][-1].file_date:
            batches.append([])
        batches[-1].append(delivery)
    return batches


def require_dates(deliveries: Sequence[Delivery], feed: FeedFormat) -> None:
    """Raise `FeedError` if any delivery lacks a date required to load this feed."""
    for delivery in deliveries:
        for name in feed.dates:
            if not isinstance(getattr(delivery, name), datetime.date):
                raise FeedError(f"{delivery.path} has no valid {name}")


def require_columns(
    spark: SparkSession, deliveries: Sequence[Delivery], feed: FeedFormat
) -> None:
    """Validate that every delivery exists and has the required columns. Only headers are read."""
    for delivery in deliveries:
        _CsvLayout.of(Location(spark, delivery.path), feed, delivery.multi_line)


def read_lines(
    spark: SparkSession, deliveries: Sequence[Delivery], feed: FeedFormat
) -> DataFrame:
    """Read deliveries into lines, selecting the required columns by name and ignoring the rest.

    The CSV is parsed once, eagerly, so a missing column or unreadable file fails before anything
    is loaded. A malformed line never blocks, shifts or hides other lines. Fields missing from a
    short line are null.
    """
    for file_date, count in Counter(
        delivery.file_date for delivery in deliveries
    ).items():
        if count > 1:
            raise FeedError(
                f"{count} files are dated {file_date}; read them one after the other"
            )
    columns = ["line_id", *feed.dates, *feed.required, *CORRUPT_RECORD_SCHEMA.names]
    if not deliveries:
        return create_small_df(
            spark, [], feed.lines.extended(CORRUPT_RECORD_SCHEMA).schema
        ).selectExpr(*columns)

    deliveries_by_url = {}
    paths_by_layout = defaultdict(list)
    for delivery in deliveries:
        location = Location(spark, delivery.path)
        paths_by_layout[_CsvLayout.of(location, feed, delivery.multi_line)].append(
            location.pattern
        )
        deliveries_by_url[location.url] = delivery
    raw_df = union_all(
        layout.scan(spark, paths, feed) for layout, paths in paths_by_layout.items()
    )
    try:
        lines = _assign_line_ids(raw_df, deliveries_by_url, feed)
    except Py4JJavaError as exc:
        if read_error := re.search(r"\[FAILED_READ_FILE.*", str(exc)):
            raise FeedError(read_error.group()) from exc
        raise
    if "snapshot_date" in feed.dates:
        snapshot = coalesce(col("_snapshot").try_cast("date"), "snapshot_date")
        lines = lines.withColumn("snapshot_date", snapshot)
    return lines.selectExpr(*columns)


def with_corrupt_record_columns(lines: DataFrame) -> DataFrame:
    """Add missing `CORRUPT_RECORD_SCHEMA` columns as nulls, for well-formed lines from a table."""
    missing = [
        name for name in CORRUPT_RECORD_SCHEMA.names if name not in lines.columns
    ]
    return lines.selectExpr("*", *(f"string(NULL) AS {name}" for name in missing))


def write_deliveries(
    lines: DataFrame,
    feed: FeedFormat,
    folder: str,
    columns: Sequence[str] | None = None,
) -> list[Delivery]:
    """Export archived lines as their original deliveries, for replay or downstream use.

    Each delivery becomes a folder of part files that preserve line order; large ones are written
    in parallel. `columns` sets the CSV column order. Returns the deliveries in `folder`.
    """
    headers = feed.required | feed.extra
    columns = columns or [name for name in feed.lines.columns if name in headers]
    output_headers = {name: headers[name] for name in columns}
    snapshots = {}
    if "snapshot_date" in feed.dates:
        date_pairs = sorted(map(tuple, lines.select(*feed.dates).distinct().collect()))
        snapshots = dict(date_pairs)
        if len(snapshots) < len(date_pairs):
            output_headers["snapshot_date"] = LINE_SNAPSHOT_HEADER
    records = lines.select(
        *LOAD_ORDER, to_csv_record(list(output_headers)).alias("record")
    )
    write_parts(
        repartition_by_part(*assign_parts(records)),
        col("record"),
        output_headers.values(),
        folder,
    )
    deliveries = find_deliveries(lines.sparkSession, folder)
    return [
        replace(delivery, snapshot_date=snapshots.get(delivery.file_date))
        for delivery in deliveries
    ]


def to_csv_record(columns: Sequence[str]) -> Column:
    """Serialize columns as a CSV record, using plain concatenation unless a field needs quoting."""
    fields = [expr(f"nvl(string({name}), '')") for name in columns]
    needs_quotes = reduce(or_, (concat(*fields).contains(char) for char in '",\r\n'))
    quoted = to_csv(struct(*columns), CSV_OPTIONS)
    return when(needs_quotes, quoted).otherwise(concat_ws(",", *fields))


def assign_parts(lines: DataFrame) -> tuple[DataFrame, int]:
    """Bucket each file's lines into `line_id` ranges, numbered in load order in column `part`.

    No part spans two files. Returns the lines and the number of parts.
    """
    fractions = [i / _QUANTILES for i in range(_QUANTILES)]
    quantiles = expr(
        f"percentile_approx(line_id, array({str(fractions)[1:-1]}), {_QUANTILES})"
    )
    file_stats = (
        lines.groupBy("file_date").agg(F.count("*").alias("size"), quantiles).collect()
    )
    lines_per_core = (
        sum(row.size for row in file_stats)
        / lines.sparkSession.sparkContext.defaultParallelism
    )
    ranges = []
    for file_date, line_count, line_ids in sorted(
        file_stats, key=lambda row: str(row.file_date)
    ):
        num_parts = (
            min(math.ceil(line_count / min(lines_per_core, LINES_PER_PART)), _QUANTILES)
            if line_ids
            else 1
        )
        boundaries = sorted(
            {line_ids[_QUANTILES * n // num_parts] for n in range(1, num_parts)}
        )
        ranges += [
            (file_date, *bounds) for bounds in pairwise([None, *boundaries, None])
        ]
    part_rows = [(part, *line_range) for part, line_range in enumerate(ranges)]
    parts_df = create_small_df(
        lines.sparkSession, part_rows, "part int, day date, low long, high long"
    )
    in_range = "file_date <=> day AND (low IS NULL OR line_id > low) AND nvl(line_id <= high, true)"
    return lines.join(broadcast(parts_df), expr(in_range)).drop(
        "day", "low", "high"
    ), len(ranges)


def repartition_by_part(lines: DataFrame, num_parts: int) -> DataFrame:
    """Put each `part` in its own partition, in load order, with a 1-based row number in `place`."""
    sorted_df = lines.repartitionById(max(num_parts, 1), "part").sortWithinPartitions(
        *LOAD_ORDER
    )
    row_number = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1"
    return sorted_df.withColumn("place", expr(row_number))


def write_parts(
    df: DataFrame, record: Column, headers: Iterable[str], folder: str
) -> None:
    """Write the output of `repartition_by_part` to one subfolder per delivery.

    Each part becomes one CSV file with a header row.
    """
    header = when(col("place") == 1, ",".join(headers))
    text_df = df.select("file_date", concat_ws("\n", header, record).alias("value"))
    target = Location(df.sparkSession, folder)
    staging_dir = target.new_staging_folder()
    text_df.write.mode("append").partitionBy("file_date").text(staging_dir.uri)
    for delivery in staging_dir.names():
        for name in (staging_dir / delivery).names():
            csv_path = f"{delivery}/{name.removesuffix('.txt')}.csv"
            (staging_dir / f"{delivery}/{name}").publish_as(target / csv_path)
    staging_dir.remove()


def _file_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _parse_date(date_str: str) -> datetime.date:
    try:
        return datetime.datetime.strptime(date_str, "%Y-%m-%d").date()
    except ValueError:
        raise FeedError(f"{date_str!r} is not a date of the form yyyy-MM-dd") from None


@dataclass(frozen=True)
class _CsvLayout:
    """The header and multiline setting that deliveries must share to be read in one scan."""

    header: str
    multi_line: bool

    @classmethod
    def of(cls, location: Location, feed: FeedFormat, multi_line: bool) -> _CsvLayout:
        sample_file = location.any_file()
        if sample_file is None:
            raise FeedError(f"there is no file at {location}")
        try:
            layout = cls(
                sample_file.first_line().removeprefix(_BYTE_ORDER_MARK), multi_line
            )
            missing = [
                header
                for header in feed.required.values()
                if header not in layout.titles
            ]
        except (Py4JJavaError, csv.Error) as exc:
            raise FeedError(f"the header of {sample_file} cannot be read") from exc
        if missing:
            raise FeedError(f"{location} lacks the columns {', '.join(missing)}")
        return layout

    @property
    def titles(self) -> list[str]:
        return next(csv.reader([self.header]))

    def scan(
        self, spark: SparkSession, paths: list[str], feed: FeedFormat
    ) -> DataFrame:
        """Parse the required fields, adding a `_row` ID that increases per `_file` and `_split`."""
        headers, record = self.titles, col("record")
        # Fast path: split records without quotes on commas, which is far cheaper than CSV parsing.
        unquoted_fields = when(~record.contains('"'), split(record, ","))
        error_reason = (
            when(isnotnull("plain"), when(size("plain") > len(headers), TOO_MANY_CELLS))
            .when(record.rlike(rf"\A{_build_record_regex(len(headers))}\z"), None)
            .when(record.rlike(rf"\A{_build_record_regex()}\z"), TOO_MANY_CELLS)
            .otherwise(UNCLOSED_QUOTE)
        )
        parsed = from_csv(
            record,
            _build_string_schema(len(headers)),
            CSV_OPTIONS | {"multiLine": "true"},
        )
        split_sql = ", ".join(
            f"nullif(get(plain, {n}), '') AS _{n}" for n in range(len(headers))
        )
        fields = when(isnull("plain"), parsed).otherwise(expr(f"struct({split_sql})"))
        field_exprs = (
            (
                f"cells._{headers.index(header)} AS {name}"
                if header in headers
                else f"'' AS {name}"
            )
            for name, header in (
                feed.required | {"_snapshot": LINE_SNAPSHOT_HEADER}
            ).items()
        )
        return (
            self._records(spark, paths)
            .withColumns(
                {"_row": monotonically_increasing_id(), "plain": unquoted_fields}
            )
            .withColumn("fault", error_reason)
            .withColumn("cells", when(isnull("fault"), fields))
            .withColumn(
                "_is_header", record.isin(self.header, _BYTE_ORDER_MARK + self.header)
            )
            .withColumn("record", when(isnotnull("fault"), record))
            .selectExpr(
                "_file",
                "_split",
                "_row",
                "_is_header",
                *field_exprs,
                *CORRUPT_RECORD_SCHEMA.names,
            )
        )

    def _records(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read the raw text of each non-empty record, including headers, into column `record`."""
        metadata_exprs = (
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _split",
        )
        if not self.multi_line:
            lines = spark.read.text(paths).filter("value != ''")
            return lines.selectExpr(*metadata_exprs, "value AS record")

        # Spark only exposes raw text for records that do not match the schema, so use one that is
        # deliberately too wide. A record that does match is known to be malformed without its text.
        num_columns = 3 * len(self.titles)
        raw_df = spark.read.options(
            **CSV_OPTIONS
            | {"header": "false", "multiLine": "true", "columnPruning": "false"},
            columnNameOfCorruptRecord="text",
            unescapedQuoteHandling="STOP_AT_CLOSING_QUOTE",
        ).csv(paths, f"{_build_string_schema(num_columns)}, text string")
        text = coalesce("text", concat_ws("", "_0", lit("," * (num_columns - 1))))
        # An unclosed quote consumes input up to the end of a later quoted field. Split that text
        # into the malformed line and the complete records that follow it.
        record_regex = rf"(?=[^\r\n]){_build_record_regex()}(?![^\r\n])|[^\r\n]++"
        matches = regexp_extract_all(text, lit(record_regex), 0)
        records = when(text.contains("\n") | text.contains("\r"), matches).otherwise(
            array(text)
        )
        return raw_df.select(
            *map(expr, metadata_exprs), explode(records).alias("record")
        )


def _build_record_regex(max_fields: int | None = None) -> str:
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return f"{_WELL_FORMED_CELL}(?:,{_WELL_FORMED_CELL}){quantifier}+"


def _build_string_schema(num_columns: int) -> str:
    return ", ".join(f"_{i} string" for i in range(num_columns))


def _assign_line_ids(
    raw_df: DataFrame, deliveries_by_url: dict[str, Delivery], feed: FeedFormat
) -> DataFrame:
    """Add the delivery dates and `line_id`, sorting only per-split counts rather than records.

    File paths are often longer than the records, so only header rows retain the full path; other
    rows carry just its hash.
    """
    path_hash = xxhash64("_file")
    compact_df = raw_df.withColumns(
        {"_source": path_hash, "_file": expr("if(_is_header, _file, NULL)")}
    )
    records = materialize(compact_df, "records", packed=True)
    cumulative_window = Window.partitionBy("file_date").orderBy("_file", "_split")
    # Use the path as a grouping key, since aggregating a string would force a sort-based aggregate.
    counts = records.groupBy("_source", "_split", "_is_header", "_file").agg(
        expr("min(_row) AS _row"), expr("count(*) AS _records")
    )
    splits = (
        counts.repartition("_source")
        .groupBy("_source", "_split")
        .agg(
            expr("max(_file) AS _file"),
            expr("min(_row) + int(_split = 0) AS _first"),
            expr("sum(_records) - int(_split = 0) AS _size"),
            expr("_split = 0 AND NOT min_by(_is_header, _row) AS _lacks_header"),
        )
        .withColumn("_file", F.max("_file").over(Window.partitionBy("_source")))
        .withColumns(
            {
                name: _lookup_delivery_date(deliveries_by_url, name)
                for name in feed.dates
            }
        )
        .withColumn(
            "_shift",
            F.sum("_size").over(cumulative_window) - expr("_size + _first - 1"),
        )
    )
    splits = materialize(splits, "splits")
    if invalid_split := splits.filter("_lacks_header OR _file IS NULL").first():
        (path,) = (
            raw_df.filter(path_hash == invalid_split._source).select("_file").first()
        )
        raise FeedError(f"{path} has another header than the other parts")
    joined_df = (
        records.drop("_file")
        .join(splits, ["_source", "_split"])
        .filter("_row >= _first")
    )
    return joined_df.withColumn("line_id", expr("_row + _shift"))


def _lookup_delivery_date(deliveries_by_url: dict[str, Delivery], name: str) -> Column:
    """Look up the date `name` of the delivery matching `_file` or its parent folder."""
    entries = "\n".join(
        f"{url} {getattr(delivery, name)}"
        for url, delivery in deliveries_by_url.items()
    )
    dates = str_to_map(lit(entries), lit("\n"), lit(" "))
    folder = regexp_replace("_file", "/[^/]*$", "")
    date_str = coalesce(try_element_at(dates, "_file"), try_element_at(dates, folder))
    return date_str.try_cast("date")
