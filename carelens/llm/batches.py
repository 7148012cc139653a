"""Run NumPy and Arrow code in Spark tasks, on batch slices of bounded size.

Spark's default limit is 64 MB per Arrow batch, and each task holds several times that off-heap.
Unless the session sets the limit explicitly, these helpers lower it to the size of a few slices.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.llm.corpus import sanitize_text
from carelens.runtime import get_shared_folder
from carelens.sources.files import Location

# Approximate bytes of text a task processes at a time. A longer text is never split.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to each partition's batches and cast its named output columns to `schema`."""
    spark_schema, arrow_schema = _prepare_arrow_map(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `work` to each batch slice. The `text` column must not contain nulls."""
    return map_batches(
        rows, lambda batches: map(work, slice_text_batches(batches)), schema
    )


def with_text_metric(
    rows: DataFrame, name: str, metric_func: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add a column computed from `text` by `metric_func`. Only `text` is serialized to Python."""
    _prepare_arrow_map(rows.sparkSession, f"{name} double")

    @arrow_udf("double")
    def compute_metric(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(metric_func(batch["text"]) for batch in slices)])
        )

    return rows.withColumn(name, compute_metric(sanitize_text()))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `work` to each group. The caller must choose `keys` that bound the group size."""
    spark_schema, arrow_schema = _prepare_arrow_map(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(work(group), arrow_schema), spark_schema
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches after each row where cumulative text size crosses a `SLICE_BYTES` multiple."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            run_offsets(sizes) // SLICE_BYTES, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


class EncodedWords(NamedTuple):
    """Texts as dictionary-encoded words, so each distinct word is processed only once."""

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace into flattened `codes` and per-text word `counts`."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        counts = run_sums(is_word, pc.list_value_length(tokens).to_numpy())
        return cls(encoded.dictionary, codes[is_word], counts)


def to_string_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index into them. Uses hashing, not sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - run_offsets(lengths), lengths) + np.arange(lengths.sum())


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of integers modulo 2**64. An empty run sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=prefix_sums[1:])
    starts = run_offsets(lengths)
    return prefix_sums[starts + lengths] - prefix_sums[starts]


def spanning_edges(a: np.ndarray, b: np.ndarray) -> Columns:
    """Reduce edges to one per non-root node, linking it to its connected component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_non_root = nodes[roots] != nodes
    return {"a": nodes[roots][is_non_root], "b": nodes[is_non_root]}


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def _prepare_arrow_map(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, str(2 * SLICE_BYTES)))
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship carelens to the executors, unless it was imported from an archive they already have."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    staging_folder = Location(spark, get_shared_folder(spark)).new_staging_folder()
    zip_path = staging_folder / f"carelens{staging_folder.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.url)
    _shipped_app_ids.add(app_id)
