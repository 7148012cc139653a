"""Runtime utilities for jobs: scratch space, materialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.sources.files import Location

_current_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to all executors.

    Uses `spark.checkpoint.dir` or the context's checkpoint directory. Only local sessions fall back
    to a temporary folder, because node-local storage would lose data on a cluster.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="carelens-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a folder under the shared folder, removed when its scope or the application ends."""
    folder = Location(
        spark, f"{get_shared_folder(spark)}/carelens-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit. Required for long-running jobs."""
    created_folders: list[Location] = []
    token = _current_scope.set(created_folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in created_folders:
            if folder.made_in_this_run:
                folder.remove()


def materialize(rows: DataFrame, purpose: str, packed: bool = False) -> DataFrame:
    """Write the rows to Parquet in the shared folder and return a DataFrame that reads them back.

    Unlike a cache, the result survives executor loss and is unaffected by changes to its inputs.
    Downstream steps benefit from column pruning, and Spark plans joins using its actual size.
    `packed` enables zstd, for copies of an entire input that are worth the extra compression.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    rows.write.mode("append").parquet(
        folder.uri, compression="zstd" if packed else None
    )
    table = spark.read.schema(rows.schema).parquet(folder.pattern)
    _materialized[table] = folder
    return table


def release_materialized(table: DataFrame) -> None:
    """Delete the files backing a `materialize` result. It must not be read afterwards."""
    _materialized.pop(table).remove()


def collect_summary(summary: DataFrame) -> DataFrame:
    """Collect a summary to the driver as a local DataFrame. Its size must not grow with the data."""
    return summary.sparkSession.createDataFrame(summary.toArrow())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow so that scans need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent Spark actions concurrently, and return their results in order.

    This keeps one action's straggler tasks from leaving the cluster idle. The threads inherit the
    caller's job group and scheduler pool, so cancelling the caller's jobs also cancels theirs.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
