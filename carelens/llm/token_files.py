"""Write a corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

A *shard* begins with the concatenated token ids of its documents, so a trainer can memory-map it:

    token ids (little-endian, 2 or 4 bytes each) | boundaries | doc ids | footer

Boundaries and doc ids are Elias-Fano encoded. A boundary takes about
`2 + log2(tokens per document)` bits instead of 64. The Parquet table `manifest` lists the shards
and their token offsets in the corpus. It is written last, from successful tasks only. Every task
attempt uses unique file names, so a lost executor can leave an orphaned file but cannot corrupt a
committed shard.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelens.llm import batches, elias_fano
from carelens.llm.batches import Columns
from carelens.llm.corpus import sanitize_text
from carelens.llm.elias_fano import EliasFano
from carelens.llm.relational import stored, with_prefix_sum
from carelens.llm.tokenizing import IdEncoder, broadcast_vocabulary, id_encoder
from carelens.operators.skew import get_shuffle_partitions
from carelens.sources.files import Location

MANIFEST = "manifest"

_MAGIC = b"EFTOKEN1"
# Footer fields: bytes per token id, number of leading documents with a null doc id, base doc id,
# byte sizes of the encoded boundaries and doc ids, and the magic bytes.
_FOOTER = struct.Struct("<IIqII8s")


class ShardReader:
    """Provides random access to the documents of an open shard by zero-based index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token shard")
        width, self._unnamed, self._first_id, boundary_bytes, id_bytes, _ = (
            _FOOTER.unpack(footer)
        )
        index = file.read_at(
            boundary_bytes + id_bytes, footer_offset - boundary_bytes - id_bytes
        )
        self._id_type = np.dtype(f"<u{width}")
        self._doc_ids = EliasFano(index[boundary_bytes:])
        self.boundaries = EliasFano(index[:boundary_bytes])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def doc_id(self, doc_index: int) -> int | None:
        if doc_index < self._unnamed:
            return None
        return self._first_id + self._doc_ids[doc_index - self._unnamed]

    def ids(self, doc_index: int) -> np.ndarray:
        start, end = (
            self.boundaries[i] * self._id_type.itemsize
            for i in (doc_index, doc_index + 1)
        )
        return np.frombuffer(self._file.read_at(end - start, start), self._id_type)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize each `text` in full, append `eos_id`, and write shards in ascending `doc_id` order.

    `folder` must not already contain a corpus, and Arrow must be able to open it on every executor
    (a shared mount, HDFS, S3, GCS or Azure). A shard is closed after the batch that brings it to
    at least `shard_tokens` tokens.

    A null or empty text is written as just `eos_id`. Null doc ids sort first. Duplicate rows are
    preserved, and rows with the same doc id are ordered by text. Empty input produces no shards.
    A document is never split across shards, and other columns are ignored.
    """
    target = Location(docs.sparkSession, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{target} holds a corpus already")
    if not target.exists():
        target.create()
    url = target.url
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def write_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(url)
        partition_id = TaskContext.get().partitionId()
        slices = batches.slice_text_batches(partition)
        for shard_index, first_slice in zip(count(), slices):
            file_name = (
                f"shard-{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.bin"
            )
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                encoder = id_encoder(vocabulary.value)
                stats = _write_shard(
                    file, chain([first_slice], slices), encoder, eos_id, shard_tokens
                )
            entry = {
                "stretch": partition_id,
                "number": shard_index,
                "file": file_name,
                **stats,
            }
            yield {column: [value] for column, value in entry.items()}

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = batches.map_batches(
        sorted_df,
        write_partition,
        "stretch int, number int, file string, n_docs long, n_tokens long",
    )
    manifest = with_prefix_sum(
        stored(shards, "shards"), [], ["number"], col("n_tokens"), "start"
    )
    manifest.select("file", "start", "n_tokens", "n_docs").write.parquet(
        (target / MANIFEST).uri
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's token offset in the corpus. The checksum is computed over its token
    ids, including the EOS id, as little-endian 32-bit integers.
    """
    source = Location(spark, folder)
    url = source.url

    def read_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(url)
        for entry in chain.from_iterable(batch.to_pylist() for batch in partition):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_documents(ShardReader(file), entry["start"], with_ids)

    manifest = spark.read.parquet((source / MANIFEST).pattern)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return batches.map_batches(
        manifest.repartition(
            min(max(manifest.count(), 1), get_shuffle_partitions(manifest))
        ),
        read_partition,
        f"{schema}, ids array<long>" if with_ids else schema,
    )


def _write_shard(
    file: pa.NativeFile,
    slices: Iterator[pa.RecordBatch],
    encoder: IdEncoder,
    eos_id: int,
    shard_tokens: int,
) -> dict[str, int]:
    """Write batches from `slices` until the shard is full, leaving the rest for the next shard."""
    token_dtype = np.dtype(
        "<u2" if max(encoder.highest_id, eos_id) < 1 << 16 else "<u4"
    )
    lengths, doc_ids, n_tokens = [], [], 0
    for batch in slices:
        token_ids, counts = encoder.encode(batch["text"])
        file.write(np.insert(token_ids.astype(token_dtype), np.cumsum(counts), eos_id))
        lengths.append(counts + 1)
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        n_tokens += len(token_ids) + len(counts)
        if n_tokens >= shard_tokens:
            break
    offsets = np.concatenate([[0], *lengths]).cumsum()
    non_null_ids = np.concatenate(doc_ids)
    n_docs = len(offsets) - 1
    base_id = non_null_ids[0] if len(non_null_ids) else 0
    index = [
        elias_fano.encode(offsets),
        elias_fano.encode((non_null_ids - base_id).view(np.uint64)),
    ]
    footer = _FOOTER.pack(
        token_dtype.itemsize,
        n_docs - len(non_null_ids),
        base_id,
        *map(len, index),
        _MAGIC,
    )
    file.write(b"".join([*index, footer]))
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _read_documents(
    shard: ShardReader, shard_offset: int, with_ids: bool
) -> Iterator[pa.Table]:
    rows, batch_bytes = [], 0
    for doc_index in range(len(shard)):
        token_ids = shard.ids(doc_index)
        rows.append(
            {
                "doc_id": shard.doc_id(doc_index),
                "start": shard_offset + shard.boundaries[doc_index],
                "n_tokens": len(token_ids),
                "ids_crc32": zlib.crc32(token_ids.astype("<u4")),
                "ids": token_ids if with_ids else None,
            }
        )
        batch_bytes += token_ids.nbytes
        if batch_bytes >= batches.SLICE_BYTES or doc_index == len(shard) - 1:
            yield pa.Table.from_pylist(rows)
            rows, batch_bytes = [], 0
