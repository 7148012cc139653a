"""Update Parquet tables from a stream with exactly-once semantics.

Spark retries an interrupted micro-batch on restart. Each batch therefore commits under its own
write id, at most once per table, and always reads the tables as of the previous batch.

A batch appends only new or changed rows, and the latest row per key takes precedence. Every eighth
batch compacts the appends of the previous eight, every 64th those of the previous 64, and so on. A
table's folder count and write amplification thus grow logarithmically with the number of batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from carelens.operators.dated import prune_to_batch
from carelens.operators.keys import first_per_key, last_per_key
from carelens.runtime import materialize, scratch_scope
from carelens.schemas import LOAD_ORDER, TableSpec
from carelens.sources.files import Location
from carelens.sources.table import WRITE_ID_COLUMN, Table

MERGED_AT_ONCE = 8

# A retried batch needs the version before its compaction and its own write. One more version is
# retained for slow readers.
RETAINED_VERSIONS = 4


def read_latest_rows(table: Table, since: int = 0) -> DataFrame:
    """Return the latest row per key among the writes with an id of at least `since`."""
    df = table.read_with_write().filter(col(WRITE_ID_COLUMN) >= since)
    return last_per_key(df, table.spec.key, [WRITE_ID_COLUMN]).drop(WRITE_ID_COLUMN)


class BatchContext:
    """Snapshot reads and idempotent writes of a job's tables for one micro-batch."""

    def __init__(self, folder: Location, batch_id: int):
        self.folder = folder
        self.batch_id = batch_id
        # Odd write ids are reserved for compactions.
        self.write = 2 * batch_id + 2

    def before(self, spec: TableSpec) -> DataFrame:
        """Read the table as it was before this batch's changes."""
        return Table(self.folder, spec).read(as_of=self.write - 1)

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append the rows, unless an earlier attempt already did, and return the committed rows."""
        return self._write_once(spec, df, since=None)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Like `append`, but overwrite all existing rows."""
        return self._write_once(spec, df, since=0)

    def append_unseen(self, spec: TableSpec, lines: DataFrame) -> DataFrame:
        """Append and return the first line for each key not seen in an earlier batch.

        Only the table partitions matching the lines' dates are read.
        """
        deduped_df = first_per_key(lines, spec.key, LOAD_ORDER).select(*spec.columns)
        deduped_df = materialize(deduped_df, spec.name)
        existing_df = prune_to_batch(
            self.before(spec), deduped_df, spec.key, spec.partition_by
        )
        return self.append(
            spec, deduped_df.join(existing_df, list(spec.key), "left_anti")
        )

    def merge_if_due(self, spec: TableSpec) -> None:
        """Compact the preceding batches' writes if this batch falls on a compaction interval."""
        num_batches = 1
        while self.batch_id and self.batch_id % (num_batches * MERGED_AT_ONCE) == 0:
            num_batches *= MERGED_AT_ONCE
        table = Table(self.folder, spec)
        since = self.write - 2 * num_batches
        compaction_id = self.write - 1
        ids_to_compact = (
            [write_id for write_id in table.contents().writes if write_id >= since]
            if num_batches > 1
            else []
        )
        if len(ids_to_compact) > 1 and ids_to_compact[-1] < compaction_id:
            table.commit(
                table.stage(read_latest_rows(table, since=since)), compaction_id, since
            )

    def _write_once(
        self, spec: TableSpec, df: DataFrame, since: int | None
    ) -> DataFrame:
        table = Table(self.folder, spec)
        # Evaluate the rows even on a retry, or Spark would not update its state store.
        staging_dir = table.stage(df)
        if table.last_write() < self.write:
            table.commit(staging_dir, self.write, since)
        else:
            staging_dir.remove()
        for write in table.replaced_writes(keep=RETAINED_VERSIONS):
            if write.made_in_this_run:
                write.remove()
        return (
            table.read_with_write()
            .filter(col(WRITE_ID_COLUMN) == self.write)
            .drop(WRITE_ID_COLUMN)
        )


def build_foreach_batch_writer(
    stream: DataFrame,
    folder: Location,
    tables: Sequence[TableSpec],
    process_batch: Callable[[BatchContext, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` per micro-batch and keeps all state in `folder`."""
    for spec in tables:
        Table(folder, spec).create_if_absent()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = BatchContext(folder, batch_id)
        for spec in tables:
            batch.merge_if_due(spec)
        with scratch_scope():
            process_batch(batch, batch_df)

    checkpoint = (folder / "checkpoint").uri
    return stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint
    )
