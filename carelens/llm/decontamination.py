"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

1. Tokenize texts into word shingles, ignoring case and punctuation. Shingles are weighted by IDF
   over the benchmark items. Unknown shingles, which occur in no item, get the maximum IDF.
2. At every known shingle, start one *window* per item size, truncated only at the end of the text.
   As for an item, its SimHash is the weighted bit vote of its known shingles.
3. Use multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find all same-size items within a
   Hamming radius: at least one of the `blocks` blocks differs in at most `radius // blocks` bits.
4. Verify each candidate pair with the exact weighted Jaccard similarity of its shingle multisets.

Unknown shingles do not vote, so text unlike any item costs one lookup per word and no shuffle.
Known shingles are grouped into overlapping *passages* of bounded length, which are deduplicated
across documents so that each is searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    xxhash64,
)

from carelens.llm.relational import lookup_join, stored
from carelens.operators.skew import get_shuffle_partitions
from carelens.runtime import create_small_df

FINGERPRINT_BITS = 64

# Weights are scaled by this factor and stored as integers, so that their sums are exact.
WEIGHT_SCALE = 100

# Stride between passages, in shingles. The longest item's size is used instead if it is larger.
PASSAGE_SHINGLES = 1024

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A vote array holds the net weighted vote for each bit, followed by the total weight.
_ZERO_VOTES_SQL = f"array_repeat(0L, {FINGERPRINT_BITS + 1})"
_LEAKS_SCHEMA = "row_key long, doc_id long, item_id long, first_word long, words long, similarity double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity criteria and Hamming search parameters for leak detection.

    An exact copy has the same fingerprint as the item. A window at the default threshold falls
    within the default radius 99% of the time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 2 <= self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def block_bits(self) -> list[range]:
        bounds = [
            FINGERPRINT_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        return [range(low, high) for low, high in pairwise(bounds)]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index over the distinct benchmark items that share a shingle width."""

    width: int
    unknown_weight: int
    lightest_by_size: dict[int, int]
    weights: DataFrame
    bags: DataFrame
    prints: DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching window for each document and benchmark item found in it.

    Columns are `doc_id`, `item_id`, and the window's zero-based `first_word`, length in `words`
    and `similarity`. Ties go to the earliest window. An item shorter than a shingle is treated as a
    single shingle. Null texts and texts without words never match. Duplicate rows yield one result.
    Texts are never truncated and other columns are ignored. If either input is empty, so is the
    result.
    """
    return _find_leaks_by_row(docs, benchmark, config).drop("row_key")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and number of matched items, `n_items`.

    `item_id` and `similarity` describe the best match (lowest id on a tie), or are null and 0 if
    there is none. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    best_item_id = F.min(struct(-col("similarity"), "item_id"))["item_id"]
    leaks = _find_leaks_by_row(docs, benchmark, config)
    leak_stats = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    keyed_docs = docs.select("doc_id", _row_key())
    return lookup_join(
        keyed_docs, stored(leak_stats, "leaks"), ["row_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "item_id",
        "nvl(similarity, 0) AS similarity",
    )


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows that `flag_leaks` does not flag as contaminated, with all their columns."""
    contaminated_keys = stored(
        _find_leaks_by_row(docs, benchmark, config).select("row_key"), "leaks"
    )
    keyed_docs = docs.select(struct("*").alias("row"), _row_key())
    return lookup_join(keyed_docs, contaminated_keys, ["row_key"], "left_anti").select(
        "row.*"
    )


def join_within_radius(
    probes: DataFrame, fingerprints: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join on `size` where `fingerprint` is within the Hamming radius of `item_print`."""
    block_radius = config.radius // config.blocks
    block_masks = [_bit_mask(bits) for bits in config.block_bits]
    flip_masks = [
        _long_array_literal(
            [
                _bit_mask(flipped)
                for n in range(block_radius + 1)
                for flipped in combinations(bits, n)
            ]
        )
        for bits in config.block_bits
    ]
    blocks_sql = f"posexplode({_long_array_literal(block_masks)}) AS (block, mask)"
    index = (
        fingerprints.selectExpr("*", blocks_sql)
        .selectExpr("*", f"explode(array({', '.join(flip_masks)})[block]) AS flipped")
        .selectExpr(
            *fingerprints.columns, "block", "(item_print ^ flipped) & mask AS bits"
        )
    )
    probe_blocks = probes.selectExpr("*", blocks_sql).withColumn(
        "bits", expr("fingerprint & mask")
    )
    # Emit each pair only for its first matching block, to avoid duplicates.
    when_clauses = (
        f"WHEN bit_count(differing & {_long_literal(mask)}) <= {block_radius} THEN {block}"
        for block, mask in enumerate(block_masks)
    )
    return (
        lookup_join(
            probe_blocks, stored(index, "hamming-index"), ["size", "block", "bits"]
        )
        .withColumn("differing", expr("fingerprint ^ item_print"))
        .filter(
            f"bit_count(differing) <= {config.radius} AND block = CASE {' '.join(when_clauses)} END"
        )
        .drop("block", "bits", "mask", "differing")
    )


def _find_leaks_by_row(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    tokenized_items = benchmark.select("item_id", _words()).filter("size(words) > 0")
    items = stored(
        tokenized_items.selectExpr(
            "*",
            "xxhash64(words) AS item",
            f"least(size(words), {config.shingle_words}) AS width",
        ),
        "items",
    )
    texts = docs.select(_row_key(), "doc_id", _words())
    counts = items.groupBy("width").agg(count_distinct("item")).collect()
    matches = [
        _search_index(texts, _build_index(items, width, count), config)
        for width, count in counts
    ]
    if not matches:
        return create_small_df(docs.sparkSession, [], _LEAKS_SCHEMA)
    best_window = F.min(struct(-col("similarity"), "first_word", "words", "similarity"))
    item_ids = stored(items.select("item", "item_id"), "item-ids")
    return (
        lookup_join(reduce(DataFrame.union, matches), item_ids, ["item"])
        .groupBy("row_key", "doc_id", "item_id")
        .agg(best_window.alias("best"))
        .select(
            "row_key",
            "doc_id",
            "item_id",
            "best.first_word",
            "best.words",
            "best.similarity",
        )
    )


def _build_index(items: DataFrame, width: int, num_items: int) -> _BenchmarkIndex:
    distinct = items.filter(col("width") == width).select("item", "words").distinct()
    bags = (
        _explode_shingles(distinct, width)
        .groupBy("item", "shingle")
        .agg(F.count("*").alias("in_item"))
    )
    bags = stored(bags, "item-shingles")
    idf = ceil(WEIGHT_SCALE * log1p(num_items / F.count("*")))
    weights = stored(
        bags.groupBy("shingle").agg(idf.alias("weight")), "shingle-weights"
    )
    shingles_sql = "collect_list(struct(shingle, weight * in_item AS weight))"
    item_votes = (
        lookup_join(bags, weights, ["shingle"])
        .groupBy("item")
        .agg(
            F.sum("in_item").cast("int").alias("size"),
            expr(
                f"aggregate({shingles_sql}, {_ZERO_VOTES_SQL}, (tally, one) -> {_add_votes_sql('tally')}) AS tally"
            ),
        )
    )
    fingerprints = item_votes.withColumns(
        {
            "item_weight": col("tally")[FINGERPRINT_BITS],
            "item_print": _fingerprint("tally[bit] > 0"),
        }
    )
    fingerprints = stored(fingerprints.drop("tally"), "item-prints")
    min_weight_by_size = dict(
        fingerprints.groupBy("size").agg(F.min("item_weight")).collect()
    )
    max_idf = math.ceil(WEIGHT_SCALE * math.log1p(num_items))
    return _BenchmarkIndex(
        width, max_idf, min_weight_by_size, weights, bags, fingerprints
    )


def _search_index(
    texts: DataFrame, index: _BenchmarkIndex, config: LeakSearchConfig
) -> DataFrame:
    doc_passages = stored(_split_passages(texts, index, config), "passages")
    distinct = doc_passages.select("passage", "room", "shingles").dropDuplicates(
        ["passage"]
    )
    # Passages are small but expensive to process, so their partitions must not be coalesced by size.
    passages = stored(distinct, "searched").repartition(
        get_shuffle_partitions(texts), "passage"
    )
    candidates = join_within_radius(
        _fingerprint_windows(passages, index, config), index.prints, config
    )
    verified = stored(
        _verify_candidates(candidates, passages, index, config), "matches"
    )
    return lookup_join(doc_passages, verified, ["passage"]).selectExpr(
        *("row_key", "doc_id", "item", "similarity"),
        "bigint(origin + start) AS first_word",
        f"bigint(length + {index.width - 1}) AS words",
    )


def _split_passages(
    texts: DataFrame, index: _BenchmarkIndex, config: LeakSearchConfig
) -> DataFrame:
    """Split texts into overlapping passages of known `shingles`, with positions relative to `origin`.

    `room` is the number of positions available from `origin`. Only shingles flagged `own` start
    windows. The rest overlap with the start of the next passage.
    """
    max_item_size = max(index.lightest_by_size)
    stride = max(PASSAGE_SHINGLES, max_item_size)
    known_shingles = lookup_join(
        _explode_shingles(texts, index.width), index.weights, ["shingle"]
    )
    passage_numbers_sql = f"sequence(greatest(place - {max_item_size - 1}, 0) DIV {stride}, place DIV {stride})"
    entry_sql = f"struct(place, shingle, weight, place DIV {stride} = number AS own)"
    return (
        known_shingles.selectExpr("*", f"explode({passage_numbers_sql}) AS number")
        .groupBy("row_key", "doc_id", "text_size", "number")
        .agg(expr(f"sort_array(collect_set({entry_sql})) AS found"))
        .filter(
            expr("aggregate(found.weight, 0L, (sum, one) -> sum + one)")
            >= math.floor(config.threshold * min(index.lightest_by_size.values()))
        )
        .selectExpr("*", "found[0].place AS origin")
        .selectExpr(
            *("row_key", "doc_id", "origin"),
            f"least(text_size, element_at(found, -1).place + {max_item_size}) - origin AS room",
            "transform(found, one -> struct(one.place - origin AS place, one.shingle AS shingle,"
            " one.weight AS weight, one.own AS own)) AS shingles",
        )
        .withColumn("passage", xxhash64("room", "shingles"))
    )


def _fingerprint_windows(
    passages: DataFrame, index: _BenchmarkIndex, config: LeakSearchConfig
) -> DataFrame:
    """Compute each window's SimHash from the difference of two prefix sums of bit votes.

    A window is pruned only if the weight of its known shingles is too low to reach the threshold.
    """
    prefix_sum_sql = f"(so_far, one) -> array_append(so_far, {_add_votes_sql('element_at(so_far, -1)')})"
    gap_sql = "nvl(get(shingles, n + 1).place, room) - one.place"
    sizes_sql = ", ".join(
        f"({size}, {weight}L)" for size, weight in index.lightest_by_size.items()
    )
    # A generator with a lambda streams its rows, whereas a code-generated one buffers them all.
    starts_sql = "transform(shingles, one -> IF(one.own, one.place, NULL))"
    windows = (
        passages.selectExpr(
            *("passage", "room", "shingles"),
            f"aggregate(shingles, array({_ZERO_VOTES_SQL}), {prefix_sum_sql}) AS tallies",
            f"flatten(transform(shingles, (one, n) -> array_repeat(n + 1, {gap_sql}))) AS known_up_to",
        )
        .selectExpr("*", f"posexplode({starts_sql}) AS (first, start)")
        .filter("start IS NOT NULL")
        .selectExpr("*", f"inline(array({sizes_sql})) AS (size, lightest)")
        .selectExpr(
            "*",
            "least(size, room - start) AS length",
            "known_up_to[start + length - 1] - first AS known",
            "tallies[first] AS before",
            "tallies[first + known] AS after",
            f"after[{FINGERPRINT_BITS}] - before[{FINGERPRINT_BITS}] AS known_weight",
            f"known_weight + (length - known) * {index.unknown_weight} AS window_weight",
        )
        .filter(
            f"known_weight >= floor({config.threshold} * greatest(window_weight, lightest))"
        )
    )
    # Without this generator, every window would carry all its passage's prefix sums to the last step.
    window_cols = [
        "passage",
        "start",
        "size",
        "length",
        "first",
        "known",
        "window_weight",
    ]
    boundary_votes = windows.selectExpr(
        *window_cols, "inline(array(struct(before, after)))"
    )
    return boundary_votes.select(
        *window_cols, _fingerprint("after[bit] > before[bit]").alias("fingerprint")
    )


def _verify_candidates(
    candidates: DataFrame,
    passages: DataFrame,
    index: _BenchmarkIndex,
    config: LeakSearchConfig,
) -> DataFrame:
    """Return the best window per passage and item, if its exact similarity meets the threshold."""
    pair_keys = ["passage", "item", "start", "length", "window_weight", "item_weight"]
    window_bags = (
        candidates.join(passages, "passage")
        .select(*pair_keys, inline(F.slice("shingles", col("first") + 1, col("known"))))
        .groupBy(*pair_keys, "shingle", "weight")
        .agg(F.count("*").alias("in_window"))
    )
    best_window = F.min(struct(-col("similarity"), "start", "length", "similarity"))
    return (
        lookup_join(window_bags, index.bags, ["item", "shingle"])
        .groupBy(*pair_keys)
        .agg(expr("sum(weight * least(in_window, in_item)) AS shared"))
        .withColumn(
            "similarity", expr("shared / (window_weight + item_weight - shared)")
        )
        .filter(col("similarity") >= config.threshold)
        .groupBy("passage", "item")
        .agg(best_window.alias("best"))
        .select("passage", "item", "best.start", "best.length", "best.similarity")
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle, with its position (`place`) and the text's shingle count."""
    words_sql = ", ".join(f"get(words, place + {offset})" for offset in range(width))
    positions_sql = (
        f"IF(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    )
    return (
        texts.selectExpr("*", f"explode({positions_sql}) AS place")
        .selectExpr(
            "*",
            f"xxhash64({words_sql}) AS shingle",
            f"size(words) - {width - 1} AS text_size",
        )
        .drop("words")
    )


def _add_votes_sql(totals_sql: str) -> str:
    """Build SQL that adds the weighted bit votes of the lambda variable `one` to a vote array."""
    vote_sql = f"IF(bit = {FINGERPRINT_BITS}, 1, 2 * getbit(one.shingle, bit) - 1)"
    return f"transform({totals_sql}, (votes, bit) -> votes + {vote_sql} * one.weight)"


def _fingerprint(condition_sql: str) -> Column:
    """Build a fingerprint by setting each `bit` for which the SQL condition holds.

    One expression per bit would generate a single huge method that is memory-intensive to compile.
    """
    set_bit_sql = f"(so_far, bit) -> so_far | shiftleft(bigint({condition_sql}), bit)"
    return expr(f"aggregate(sequence(0, {FINGERPRINT_BITS - 1}), 0L, {set_bit_sql})")


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)}L"


def _long_array_literal(values: list[int]) -> str:
    return f"array({', '.join(map(_long_literal, values))})"
