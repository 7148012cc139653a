"""A Parquet table with atomic commits, so an interrupted job never leaves a partial write.

Each write is staged in a hidden folder and committed with a single rename to `write=<id>`:

    weekly_info/write=1/collection_week=2022-10-14/part-....parquet
    weekly_info/write=2/collection_week=2022-10-21/part-....parquet

Data files are immutable. Each write includes a small manifest listing the active writes, so
DataFrames read earlier stay valid. Concurrency is optimistic: a write that follows a read uses the
ID after the one that was read. It fails if another writer committed first, so it can neither
duplicate nor overwrite that writer's rows.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from carelens.functions.dates import is_in_dates
from carelens.schemas import TableSpec
from carelens.sources.files import Location

WRITE_ID_COLUMN = "write"

_CONTENTS = "_CONTENTS"


class TableSnapshot(NamedTuple):
    """Active write IDs, the first valid write per overwritten date, and any linked data folder."""

    writes: list[int]
    replaced: dict[str, int]
    link: str | None = None


class Table:
    """A table stored in its own folder, partitioned by its spec's date column."""

    def __init__(self, parent: Location, spec: TableSpec):
        self.spark = parent.spark
        self.folder = parent / spec.name
        self.spec = spec
        self._last_read: int | None = None

    def exists(self) -> bool:
        return bool(self.contents().writes)

    def is_plain_folder(self) -> bool:
        """Return whether the table's folder contains externally written files."""
        return any(
            not name.startswith(f"{WRITE_ID_COLUMN}=") for name in self.folder.names()
        )

    def last_write(self) -> int:
        """Return the latest write ID, or -1 if there is none. Table creation is write 0."""
        return max(self.folder.numbers(WRITE_ID_COLUMN), default=-1)

    def contents(self, as_of: int | None = None) -> TableSnapshot:
        """Return the latest snapshot, or the snapshot as of the given write ID."""
        write_ids = [
            n
            for n in self.folder.numbers(WRITE_ID_COLUMN)
            if as_of is None or n <= as_of
        ]
        if not write_ids:
            return TableSnapshot([], {})
        return TableSnapshot(
            **json.loads((self._write(write_ids[-1]) / _CONTENTS).first_line())
        )

    def create(self, data_dir: str | None = None) -> Table:
        """Create the table, either empty or linked read-only to its rows in a data folder."""
        if self.exists() or self.is_plain_folder():
            raise FileExistsError(f"table {self.folder} exists already")
        if not self.folder.exists():
            self.folder.create()
        write_id = self._next_write()
        link = data_dir and Location(self.spark, data_dir).uri
        self._publish(
            self.folder.new_staging_folder(),
            write_id,
            TableSnapshot([write_id], {}, link),
        )
        return self

    def create_if_absent(self) -> Table:
        return self if self.exists() else self.create()

    def drop(self) -> None:
        """Drop the table. Its files are deleted only if this run created it."""
        self.require()
        if self.folder.made_in_this_run:
            self.folder.remove()
        else:
            self._publish(
                self.folder.new_staging_folder(),
                self._next_write(),
                TableSnapshot([], {}),
            )

    def require(self, as_of: int | None = None) -> TableSnapshot:
        """As `contents`, but fail if the table does not exist."""
        snapshot = self.contents(as_of)
        if not snapshot.writes:
            raise FileNotFoundError(f"table {self.folder} does not exist")
        return snapshot

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version of the table, or time travel to the given write ID."""
        return self.read_with_write(as_of).drop(WRITE_ID_COLUMN)

    def read_with_write(self, as_of: int | None = None) -> DataFrame:
        """Like `read`, but include the ID of the write that added each row in column `write`."""
        write_ids, replaced, link = self.require(as_of)
        self._last_read = write_ids[-1]
        schema = StructType(
            [*self.spec.schema, StructField(WRITE_ID_COLUMN, IntegerType())]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        df = reader.parquet(
            *(
                f"{self.folder.pattern}/{WRITE_ID_COLUMN}={write_id}"
                for write_id in write_ids
            )
        )
        if link:
            linked_df = read_table(Location(self.spark, link), self.spec)
            df = df.unionByName(
                linked_df.withColumn(WRITE_ID_COLUMN, lit(write_ids[0]))
            )
        for write_id in set(replaced.values()):
            dates = [
                day
                for day, first_write_id in replaced.items()
                if first_write_id == write_id
            ]
            df = df.filter(
                (col(WRITE_ID_COLUMN) >= write_id)
                | ~is_in_dates(self.spec.partition_by, dates)
            )
        return df.selectExpr(*schema.fieldNames())

    def stream(self) -> DataFrame:
        """Stream appended rows. Commits are atomic, so no micro-batch contains a partial write."""
        reader = self.spark.readStream.schema(self.spec.schema)
        return reader.parquet(f"{self.folder.pattern}/{WRITE_ID_COLUMN}=*")

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append the rows atomically."""
        self.commit(self.stage(df), number)

    def replace(
        self, df: DataFrame, dates: Collection[datetime.date] | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions for the given dates.

        Rows for any other dates are appended to their partitions in the same commit.
        """
        self.commit(
            self.stage(df), since=0 if dates is None else None, dates=dates or ()
        )

    def stage(self, df: DataFrame, rebalance: bool = True) -> Location:
        """Write the rows to a hidden staging folder, ready for `commit`.

        Rebalancing writes a small date partition as one file and splits a large one across tasks.
        """
        staging_dir = self.folder.new_staging_folder()
        typed_df = df.selectExpr(*self.spec.columns).to(self.spec.schema)
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        if partition_cols and rebalance:
            typed_df = typed_df.hint("rebalance", *partition_cols)
        typed_df.write.mode("append").partitionBy(*partition_cols).parquet(
            staging_dir.uri
        )
        return staging_dir

    def commit(
        self,
        staging_dir: Location,
        number: int | None = None,
        since: int | None = None,
        dates: Collection[datetime.date] = (),
    ) -> None:
        """Commit a staged write under write ID `number`, which defaults to the next ID.

        It supersedes all writes from ID `since` onward and overwrites the partitions for `dates`.
        """
        number = self._next_write() if number is None else number
        write_ids, replaced, link = self.require(number - 1)
        retained_ids = [
            write_id for write_id in write_ids if since is None or write_id < since
        ]
        replaced |= dict.fromkeys(map(str, dates), number)
        snapshot = (
            TableSnapshot([*retained_ids, number], replaced, link)
            if retained_ids
            else TableSnapshot([number], {})
        )
        self._publish(staging_dir, number, snapshot)

    def replaced_writes(self, keep: int = 1) -> list[Location]:
        """Return the write folders not referenced by any of the last `keep` table versions."""
        write_ids = self.folder.numbers(WRITE_ID_COLUMN)
        referenced_ids = self.contents(write_ids[-keep:][0]).writes
        return [
            self._write(write_id)
            for write_id in write_ids[:-keep]
            if write_id not in referenced_ids
        ]

    def _next_write(self) -> int:
        return 1 + (self.last_write() if self._last_read is None else self._last_read)

    def _publish(
        self, staging_dir: Location, number: int, snapshot: TableSnapshot
    ) -> None:
        (staging_dir / _CONTENTS).write_line(json.dumps(snapshot._asdict()))
        staging_dir.publish_as(self._write(number))
        self._last_read = None

    def _write(self, number: int) -> Location:
        return self.folder / f"{WRITE_ID_COLUMN}={number}"


def read_table(folder: Location, spec: TableSpec) -> DataFrame:
    """Read the spec's `Table` from a folder, falling back to plain Parquet at `<name>[.parquet]`."""
    table = Table(folder, spec)
    if table.last_write() >= 0:
        return table.read()
    path = table.folder.pattern + ("" if table.is_plain_folder() else ".parquet")
    return folder.spark.read.schema(spec.schema).parquet(path).selectExpr(*spec.columns)
