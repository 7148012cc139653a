"""Storage for the four hospital tables and their associated audits, rejects and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.runtime import create_scratch_folder
from carelens.schemas import ORIGIN, STORE_TABLES, TableSpec
from carelens.sources.files import Location
from carelens.sources.table import Table

_SETUP = "setup"


class PartialTeardown(OSError):
    """Raised when the tables were dropped but their files remain in `folders`."""

    def __init__(self, folders: list[Location]):
        self.folders = [folder.uri for folder in folders]
        self.bytes_left = sum(folder.size() for folder in folders)
        super().__init__(
            f"partial teardown: the tables are dropped, but {self.bytes_left} bytes that an earlier"
            f" run wrote are left for you to delete in {', '.join(self.folders)}"
        )


class Store:
    """A set of tables under one root folder, with no metastore or in-memory state."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.root, spec)

    def traced(self, spec: TableSpec) -> Table:
        """Return the table with its `ORIGIN` lineage columns, which any rewrite must preserve."""
        return self.table(spec.extended(ORIGIN))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def records(self) -> Location:
        """Return the load and stream metadata folder: the root, or `setup=<n>` for later setups."""
        setup_ids = self.root.numbers(_SETUP)
        return self.root / f"{_SETUP}={setup_ids[-1]}" if setup_ids else self.root

    def stream_folder(self, name: str) -> Location:
        """Return the folder for the named stream's checkpoint and tables."""
        return self.records() / f"streams/{name}"


def set_up_store(
    spark: SparkSession, location: str, data_dir: str | None = None
) -> Store:
    """Create the four tables. If any already exists, fail without making changes.

    Tables start empty unless `data_dir` is given, in which case its rows are read in place and
    never copied or modified. Audits, rejects and checkpoints from earlier tables at the same
    location are retained but ignored.
    """
    store = Store(spark, location)
    if data_dir is not None and Location(spark, data_dir).uri == store.root.uri:
        raise FileExistsError(
            f"{store.root} holds the data to start from; choose another place"
        )
    tables = [store.table(spec) for spec in STORE_TABLES]
    existing = [
        table.spec.name for table in tables if table.exists() or table.is_plain_folder()
    ]
    if existing:
        raise FileExistsError(f"{store.root} already holds {', '.join(existing)}")
    if {"audits", "streams"} & set(store.records().names()):
        (
            store.root / f"{_SETUP}={max(store.root.numbers(_SETUP), default=1) + 1}"
        ).create()
    for table in tables:
        table.create(data_dir)
    return store


def tear_down_store(spark: SparkSession, location: str) -> None:
    """Drop the four tables and nothing else. If any is missing, fail without making changes.

    Files are deleted only for tables created by this run. Older tables become unreadable and can
    be recreated, but their owner must delete the files; `PartialTeardown` lists the folders.
    """
    tables = [Store(spark, location).table(spec) for spec in STORE_TABLES]
    for table in tables:
        table.require()
    for table in tables:
        table.drop()
    if remaining_folders := [table.folder for table in tables if table.folder.exists()]:
        raise PartialTeardown(remaining_folders)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Store:
    """Create a store in scratch space with tables seeded from a data folder.

    Jobs that write use this store when given a data folder, so the source data is not modified.
    """
    store = Store(spark, create_scratch_folder(spark, "store").uri)
    for spec in specs:
        store.table(spec).create(data_dir)
    return store
