"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

The mix is a sequence of *slots*, each holding one fixed-size block of tokens. Slot `i` is assigned
to the source whose range of the unit interval contains the golden-ratio point `i * phi mod 1`, so
any contiguous range of slots is within a few blocks of the target proportions. A source's documents
are reshuffled for each epoch, concatenated and split into blocks, which fill its slots in order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from carelens.llm.relational import (
    lookup_join,
    deduplicate_by_id,
    stored,
    with_prefix_sum,
)
from carelens.operators.skew import salted_join, get_shuffle_partitions

# The golden ratio's fractional part. A decimal literal keeps points exact for any slot number.
GOLDEN_RATIO_STEP = "0.618033988749894848BD"

# Unless set explicitly, the block size shrinks from `MAX_BLOCK_TOKENS` until every source has
# `SLOTS_PER_SOURCE` slots or the mix has `TARGET_SLOTS`.
MAX_BLOCK_TOKENS = 2048
SLOTS_PER_SOURCE = 1000
TARGET_SLOTS = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """The documents and slot assignments of a source mix.

    - `documents`: `doc_id`, `source`, `size`, and the source's `source_size` and `target`.
    - `pieces`: one row per document span, placed at `slot_offset` in `slot`. A span covers `tokens`
      tokens of `doc_id` starting at `first_token`, in the given `epoch` of its source.
    """

    documents: DataFrame
    pieces: DataFrame
    block_tokens: int

    def usage(self) -> DataFrame:
        """Return the documents with `taken`, their token count in the mix including repeats."""
        token_counts = self.pieces.groupBy("doc_id").agg(F.sum("tokens").alias("taken"))
        return self.documents.join(token_counts, "doc_id", "left").fillna({"taken": 0})


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources in code point order, nulls last."""
    index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit(list(map(float, pattern)))[index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total corpus size, using the `weight` of each `source`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed
    to the other sources by weight. No document is sampled more than `max_epochs` times, so the last
    slots of an exhausted source may be partial or empty. The plan is deterministic.

    A null source is treated as a regular source, and a null size as 0. Documents of size 0 and
    sources without a positive weight are not sampled. Multiple weights for a source are summed.
    Rows with a null `doc_id` cannot be scheduled and are dropped; the rest are deduplicated by id.
    Empty input gives an empty mix. A document may span any number of blocks, and other columns are
    ignored.
    """
    clamped_size = greatest(size, lit(0)).cast("long")
    raw_sizes = docs.select("doc_id", "source", clamped_size.alias("size"))
    sizes = deduplicate_by_id(stored(raw_sizes, "sizes"), "doc_id").withColumn(
        "key", _source_key()
    )
    targets = stored(_compute_targets(sizes, weights, share, max_epochs), "targets")
    documents = salted_join(sizes, targets, ["key"])

    active_targets = targets.filter("target > 0")
    stats = active_targets.agg(count("*"), F.sum("target"), F.min("target")).first()
    n_sources, total, min_target = (stat or 0 for stat in stats)
    auto_block_size = max(min_target / SLOTS_PER_SOURCE, total / TARGET_SLOTS, 1)
    block_size = block_tokens or int(min(auto_block_size, MAX_BLOCK_TOKENS))
    slots = _schedule_slots(
        active_targets, n_sources, math.ceil(round(total) / block_size)
    )
    spans = _pack_blocks(documents, block_size, max_epochs, seed).join(
        slots, ["source_no", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        spans.select("slot", "slot_offset", "doc_id", "epoch", "first_token", "tokens"),
        block_size,
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("+"), "source"), lit("-"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token target. Global windows run over sources, never documents."""
    grouped_weights = weights.filter("weight > 0").groupBy(_source_key().alias("key"))
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(grouped_weights.agg(F.sum("weight").alias("weight")), "key", "left")
    )
    cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    by_cap_per_weight = global_window.orderBy(cap / col("weight"), "key")

    # Water-filling: sources reach their caps in this order. If all earlier sources are capped, the
    # rest get `level` tokens per unit of weight. Choosing the wrong first uncapped source can only
    # underestimate the level, so the maximum is correct.
    capped_tokens = F.sum(cap).over(by_cap_per_weight) - cap
    remaining_weight = F.sum("weight").over(global_window.orderBy(desc("source_no")))
    levels = sources.withColumns(
        {
            "source_no": row_number().over(by_cap_per_weight),
            "left": share * F.sum("source_size").over(global_window) - capped_tokens,
        }
    ).withColumn("level", col("left") / remaining_weight)
    target = least(cap, F.max("level").over(global_window) * col("weight"))
    return levels.select(
        "key", "source_no", "source_size", target.cast("double").alias("target")
    )


def _schedule_slots(targets: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Assign each `slot` a `source_no` and a `block`, its rank among that source's slots."""
    by_source = Window.orderBy("source_no")
    cumulative = targets.select(
        "source_no", F.sum("target").over(by_source).alias("sum")
    )
    ranges = cumulative.withColumn(
        "high", col("sum") / F.max("sum").over(Window.partitionBy())
    )
    ranges = ranges.withColumn("low", lag("high", 1, 0.0).over(by_source))
    # Bin the ranges to allow an equi-join. With as many equal-width bins as sources, each point
    # joins to two sources on average.
    bin_id = explode(
        sequence(*(floor(col(end) * n_sources) for end in ("low", "high")))
    )
    bins = stored(
        ranges.select("source_no", "low", "high", bin_id.alias("cell")), "shares"
    )

    points = targets.sparkSession.range(n_slots).selectExpr(
        "id AS slot",
        f"id DIV {n_slots // get_shuffle_partitions(targets) + 1} AS stretch",
        f"double(CAST(id + 1 AS DECIMAL(19)) * {GOLDEN_RATIO_STEP} % 1) AS point",
    )
    assignments = (
        lookup_join(
            points.withColumn("cell", floor(col("point") * n_sources)), bins, ["cell"]
        )
        .filter("low <= point AND point < high")
        .select("source_no", "stretch", "slot")
    )
    return with_prefix_sum(assignments, ["source_no"], ["slot"], lit(1), "block").drop(
        "stretch"
    )


def _pack_blocks(
    documents: DataFrame, block_size: int, max_epochs: int, seed: int
) -> DataFrame:
    """Pack each source's documents into numbered blocks, returning one row per document span."""
    # Add one extra epoch, since a source may be assigned a few slots beyond its target.
    epochs = least(ceil(col("target") / col("source_size")) + 1, lit(max_epochs))
    n_buckets = get_shuffle_partitions(documents)
    epoch_docs = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), epochs.cast("int") - 1)))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 1)
        )
        .selectExpr(
            *("source_no", "doc_id", "size", "epoch", "draw"),
            f"epoch * {n_buckets} + shiftright(shiftright(draw, 32) * {n_buckets}, 31) AS stretch",
        )
    )
    offsets = with_prefix_sum(
        epoch_docs, ["source_no"], ["draw", "doc_id"], col("size"), "start"
    )
    return offsets.selectExpr(
        "*",
        f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})) AS block",
    ).selectExpr(
        *("source_no", "block", "doc_id", "epoch"),
        f"greatest(start - block * {block_size}, 0) AS slot_offset",
        f"greatest(block * {block_size} - start, 0) AS first_token",
        f"least(size - first_token, {block_size} - slot_offset) AS tokens",
    )
