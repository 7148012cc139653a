"""Count the tokens of a document's fields or sections as the model will see them.

Encoding sections separately gives wrong counts because tokens merge across section boundaries.
Instead, each document is encoded once and its token character spans are joined to its section
spans. Both are in the same row, so the interval join is a task-local binary search with no shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    length,
    lit,
    size,
    struct,
    when,
)

from carelens.llm import batches
from carelens.llm.batches import Columns, run_ids, run_sums, run_offsets
from carelens.llm.corpus import sanitize_text
from carelens.llm.tokenizing import BYTE_BPE_PATTERN, broadcast_vocabulary, span_encoder

SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"

# Each rule maps a token's start and end to the anchor character that determines its section.
ALLOCATION_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}

_COUNTS_SCHEMA = (
    "doc_id long, section_no int, section string, start long, end long, "
    "n_tokens long, crossing_tokens long, doc_tokens long"
)


def concat_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate string columns into `text` and record each field's span in `sections`.

    Null fields are treated as empty, and each separator belongs to the preceding field.
    """
    parts = [concat(sanitize_text(name), lit(separator)) for name in fields[:-1]]
    parts.append(sanitize_text(fields[-1]))
    spans, start = [], lit(0)
    for name, part in zip(fields, parts, strict=True):
        end = start + length(part)
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return docs.select(
        "doc_id", concat(*parts).alias("text"), array(*spans).alias("sections")
    )


def count_section_tokens(
    docs: DataFrame,
    rank_file: str,
    sections: str | None = None,
    rule: str = "middle",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Return one row per section of each document's `text`, with its token counts.

    `sections` names a column of `(name, start, end)` spans in zero-based code points, which may
    overlap or leave gaps. If omitted, each line is a section, including its trailing newline.

    `rule` assigns a token to the section containing its `first`, `middle` or `last` character. For
    a token spanning two sections, `middle` picks the larger overlap, or the earlier section on a
    tie. Counts therefore sum to `doc_tokens` when the sections cover the text exactly once.
    `crossing_tokens` counts the tokens that lie only partly within the section.

    A null or empty text has one empty line. Spans are clipped to the text, null bounds default to
    its start or end, and a row without spans gets one unnamed section covering the whole text.
    Duplicate rows are counted separately, other columns are ignored, and empty input gives empty
    output. Texts are encoded without chunking, regardless of length.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, rank_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        encoder = span_encoder(vocabulary.value, pattern)
        token_spans = [
            encoder.spans(text) for text in batches.to_string_array(batch["text"])
        ]
        doc_tokens = np.array([len(ends) for _, ends in token_spans])
        lengths = pc.utf8_length(batch["text"]).to_numpy()
        counts, names, start, end = (
            _section_spans(batch, lengths) if sections else _line_spans(batch["text"])
        )

        # Use offsets into the concatenated texts so one sorted span array covers the whole batch.
        doc_offsets = run_offsets(lengths)
        doc_index = run_ids(counts)
        starts, ends = np.concatenate(token_spans, axis=1) + np.repeat(
            doc_offsets, doc_tokens
        )
        low = doc_offsets[doc_index] + start
        high = doc_offsets[doc_index] + end
        anchors = ALLOCATION_RULES[rule](starts, ends)
        n_overlapping = np.searchsorted(starts, high) - np.searchsorted(
            ends, low, "right"
        )
        n_contained = np.searchsorted(ends, high, "right") - np.searchsorted(
            starts, low
        )
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "section_no": batches.concat_ranges(np.zeros_like(counts), counts),
            "section": names,
            "start": start,
            "end": end,
            "n_tokens": np.searchsorted(anchors, high) - np.searchsorted(anchors, low),
            "crossing_tokens": np.where(
                low < high, n_overlapping - np.maximum(n_contained, 0), 0
            ),
            "doc_tokens": doc_tokens[doc_index],
        }

    columns = [col("doc_id"), sanitize_text()]
    if sections:
        spans = array_compact(col(sections).cast(SECTIONS_TYPE))
        default_spans = expr("array(struct(NULL, NULL, NULL))").cast(SECTIONS_TYPE)
        columns.append(
            when(size(spans) > 0, spans).otherwise(default_spans).alias("sections")
        )
    return batches.map_texts(docs.select(*columns), count_batch_tokens, _COUNTS_SCHEMA)


def _line_spans(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lines).to_numpy()
    lengths = pc.utf8_length(lines.flatten()).to_numpy() + 1
    lengths[np.cumsum(counts) - 1] -= 1
    start = run_offsets(lengths) - np.repeat(
        run_offsets(run_sums(lengths, counts)), counts
    )
    return counts, pa.repeat("line", len(start)), start, start + lengths


def _section_spans(
    batch: pa.RecordBatch, text_lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    counts = pc.list_value_length(batch["sections"]).to_numpy()
    names, start, end = batch["sections"].flatten().flatten()
    max_end = np.repeat(text_lengths, counts)
    start = np.clip(start.fill_null(0).to_numpy(), 0, max_end)
    return (
        counts,
        names,
        start,
        np.clip(pc.coalesce(end, max_end).to_numpy(), start, max_end),
    )
