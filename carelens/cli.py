"""Set up, load, correct, follow and report on a store of hospital data."""

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from carelens.catalog import jobs
from carelens.plans.history.mart import publish_mart
from carelens.plans.ingest.loader import load_quality_files, load_weekly_files
from carelens.plans.ingest.repairs import repair_rejects
from carelens.plans.ingest.withdrawals import withdraw_file
from carelens.plans.report.publishing import (
    Report,
    publish,
    publish_requests,
    diff_report_cells,
)
from carelens.plans.upkeep import cleaning, compaction, corrections
from carelens.schemas import HOSPITAL, REPORT_RUNS, STORE_TABLES
from carelens.session import get_default_session, get_local_session
from carelens.sources.feeds import (
    QUALITY_CSV,
    WEEKLY_CSV,
    Delivery,
    FeedError,
    read_lines,
)
from carelens.sources.store import PartialTeardown, Store, set_up_store, tear_down_store
from carelens.streaming import arrivals, inbox, intake, loads, monitors, totals

Arguments = argparse.Namespace

# How many rows of a result are printed.
MAX_DISPLAY_ROWS = 100

# Each stream, as a function of the store, both feeds' lines and a folder of its own.
STREAMS = {
    "weekly-load": lambda store, weekly, quality, own: loads.keep_weekly_loaded(
        weekly, store
    ),
    "quality-load": lambda store, weekly, quality, own: loads.keep_quality_loaded(
        quality, store
    ),
    "bed-totals": lambda store, weekly, quality, own: totals.keep_bed_totals(
        weekly, own
    ),
    "covid-shares": lambda store, weekly, quality, own: totals.keep_covid_shares(
        weekly, store.read(HOSPITAL), own
    ),
    "icu-by-rating": lambda store, weekly, quality, own: totals.keep_icu_by_rating(
        weekly, quality, own
    ),
    "icu-alerts": lambda store, weekly, quality, own: monitors.keep_alerts(weekly, own),
    "status-board": lambda store, weekly, quality, own: monitors.keep_board(
        weekly, own
    ),
    "feed-health": lambda store, weekly, quality, own: intake.keep_feed_health(
        weekly, own
    ),
}

# The exit status of a command that was refused, and of a teardown that left files behind.
REFUSED, PARTIAL = 1, 3


def setup(store: Store, args: Arguments) -> None:
    """Create the four tables."""
    set_up_store(store.spark, args.store, args.start_from)


def teardown(store: Store, args: Arguments) -> None:
    """Drop the four tables. If their files remain, name them and exit with status 3."""
    tear_down_store(store.spark, args.store)


def load_weekly(store: Store, args: Arguments) -> None:
    """Load capacity files, each with its delivery day in its name."""
    _show(
        load_weekly_files(
            store.spark, _parse_input_files(args), args.store, args.first_per_key
        )
    )


def load_quality(store: Store, args: Arguments) -> None:
    """Load hospital information files as the snapshot of a date."""
    _show(load_quality_files(store.spark, _parse_input_files(args), args.store))


def withdraw(store: Store, args: Arguments) -> None:
    """Take a loaded file out again, and let in the other files' lines that it had blocked."""
    wrong = Delivery.of(args.wrong, args.snapshot_date, not args.single_line)
    keys = withdraw_file(store, _parse_input_files(args), wrong)
    _show(keys.groupBy("table_name").sum("rows_removed", "rows_now"))


def repair(store: Store, args: Arguments) -> None:
    """Load the rejected capacity lines whose bad cells have one sensible reading."""
    _show(repair_rejects(store).orderBy("file_date"))


def correct_weekly(store: Store, args: Arguments) -> None:
    """Merge capacity files so that their figures win, and fill gaps in locations from them."""
    lines = read_lines(store.spark, _parse_input_files(args), WEEKLY_CSV)
    _show(corrections.merge_weekly(store, lines).groupBy("merge_action").count())
    corrections.fill_locations(store, lines)


def correct_hospitals(store: Store, args: Arguments) -> None:
    """Merge hospital information files so that their details and ratings win."""
    lines = read_lines(store.spark, _parse_input_files(args), QUALITY_CSV)
    for merge in (corrections.merge_hospitals, corrections.merge_ratings):
        _show(merge(store, lines).groupBy("merge_action").count())


def clean(store: Store, args: Arguments) -> None:
    """Clear NaN and negative figures from the weekly table, and remove its exact repeats."""
    cleaning.nullify_missing_markers(store)
    cleaning.remove_exact_duplicates(store)


def compact(store: Store, args: Arguments) -> None:
    """Merge small data files, and name the folders that can then be deleted."""
    files = compaction.compact_tables(store.spark, args.store, args.file_mb * 2**20)
    _show(files.groupBy("table_name").sum("files_before", "files_after"))
    for table in map(store.table, STORE_TABLES):
        for folder in compaction.find_obsolete_folders(table):
            print(f"no longer read: {folder}")


def report(store: Store, args: Arguments) -> None:
    """Publish the report for the 30 days up to a date, and show what a new edition revises."""
    published = Report.named(store, args.name)
    earlier_cells = published.cells()
    if not publish(store, args.name, args.end_date):
        print(f"the 30 days up to {args.end_date} hold no data; nothing was published")
        return
    print(f"published edition {published.edition()} in {published.folder}")
    if published.edition() > 1:
        _show(
            diff_report_cells(earlier_cells, published.cells()).orderBy(
                "dataset", "row_key"
            )
        )
    if args.csv is not None:
        published.export_csv(args.csv)


def reports(store: Store, args: Arguments) -> None:
    """Publish the reports that a Parquet table of run_id and end_date asks for."""
    requests = store.spark.read.schema(REPORT_RUNS.schema).parquet(args.requests)
    _show(publish_requests(store, requests).orderBy("run_id"))


def mart(store: Store, args: Arguments) -> None:
    """Publish the analysts' table of hospital weeks."""
    print(f"published {publish_mart(store).folder}")


def receive(store: Store, args: Arguments) -> None:
    """Archive files for the streams and feed checks; with a snapshot date, information files."""
    feed = WEEKLY_CSV if args.snapshot_date is None else QUALITY_CSV
    for delivery in arrivals.receive(store, _parse_input_files(args), feed):
        print(f"archived {delivery.path}")


def watch(store: Store, args: Arguments) -> None:
    """Load the files of both feeds that are moved into a folder, and list those it refuses."""
    job = inbox.keep_archived if args.archive else inbox.keep_store_loaded
    _run_stream(job(store, args.inbox, not args.single_line), args.every)
    _show(
        inbox.refused_files(store, inbox.ARCHIVING if args.archive else inbox.LOADING)
    )


def follow(store: Store, args: Arguments) -> None:
    """Run a stream over the archived files; it keeps its results in streams/<name>."""
    feeds = (
        arrivals.get_archive_table(store, feed).stream()
        for feed in (WEEKLY_CSV, QUALITY_CSV)
    )
    _run_stream(
        STREAMS[args.stream](store, *feeds, store.stream_folder(args.stream)),
        args.every,
    )


def run(store: Store, args: Arguments) -> None:
    """Run a job on a store or data folder, which it leaves unchanged."""
    options = {} if args.end_date is None else {"end_date": args.end_date}
    result = jobs()[args.job](store.spark, args.store, **options)
    if args.output is None:
        _show(result)
    else:
        result.write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carelens", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this many of this machine's cores"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that `run` knows.")
    date = datetime.date.fromisoformat
    file_readers = (
        load_weekly,
        load_quality,
        withdraw,
        correct_weekly,
        correct_hospitals,
        receive,
    )

    def command(action: Callable[[Store, Arguments], None]) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.add_argument(
            "store", help="the store's folder, on any file system that Spark reads"
        )
        added.set_defaults(action=action, snapshot_date=None)
        if action in (load_quality, correct_hospitals):
            added.add_argument("snapshot_date", type=date)
        if action in (receive, withdraw):
            added.add_argument("--snapshot-date", type=date)
        if action in file_readers:
            added.add_argument(
                "files", nargs="+", help="CSV files, or folders of CSV parts"
            )
        if action in (*file_readers, watch):
            added.add_argument(
                "--single-line",
                action="store_true",
                help="no cell holds a line break, so many tasks can read one file",
            )
        return added

    command(setup).add_argument(
        "--start-from", metavar="DATA_DIR", help="adopt existing tables"
    )
    command(teardown)
    command(load_weekly).add_argument(
        "--first-per-key",
        action="store_true",
        help="load a hospital week once per file",
    )
    for action in (load_quality, repair, correct_weekly, correct_hospitals, clean):
        command(action)
    command(withdraw).add_argument(
        "--wrong", required=True, help="the file to take out"
    )
    command(compact).add_argument(
        "--file-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES >> 20,
        help="the size to aim at",
    )
    one_report = command(report)
    one_report.add_argument("name")
    one_report.add_argument("end_date", type=date)
    one_report.add_argument(
        "--csv", metavar="FOLDER", help="a new folder for a copy as CSV"
    )
    command(reports).add_argument("requests")
    command(mart)
    command(receive)
    watcher, stream = command(watch), command(follow)
    watcher.add_argument(
        "inbox", help="information files go into subfolders snapshot_date=<day>"
    )
    watcher.add_argument(
        "--archive", action="store_true", help="only archive them, for `follow`"
    )
    stream.add_argument("stream", choices=STREAMS)
    for endless in (watcher, stream):
        endless.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
        )
    job = command(run)
    job.add_argument("job", choices=jobs(), metavar="job")
    job.add_argument("--end-date", type=date, help="for jobs over a report window")
    job.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run" and args.end_date is not None:
        if "end_date" not in inspect.signature(jobs()[args.job]).parameters:
            parser.error(f"{args.job} takes no end date")
    spark = spark or (
        get_local_session(args.cores) if args.cores else get_default_session()
    )
    try:
        args.action(Store(spark, args.store), args)
    except (FeedError, FileExistsError, FileNotFoundError) as refusal:
        print(f"carelens: {refusal}", file=sys.stderr)
        return REFUSED
    except PartialTeardown as leftovers:
        print(f"carelens: {leftovers}", file=sys.stderr)
        return PARTIAL
    return 0


def _parse_input_files(args: Arguments) -> list[Delivery]:
    return [Delivery.of(path, args.snapshot_date) for path in args.files]


def _run_stream(job: DataStreamWriter, every: str | None) -> None:
    if every is None:
        arrivals.run_until_caught_up(job)
    else:
        job.trigger(processingTime=every).start().awaitTermination()


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
