"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts of every length up to the model's order. A byte is encoded
in the longest context it was observed in, after an escape from each longer one (method C, with
exclusion). Counts are fixed after training, and the predicted language is the one that encodes the
text in the fewest bits.

An n-gram (`gram`) is a byte and its context, packed into an integer below a leading sentinel bit.
Models too large to broadcast stay in a table, and compute the same code lengths with joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
)

from carelens.llm import batches
from carelens.llm.batches import Columns
from carelens.llm.corpus import sanitize_text
from carelens.llm.relational import stored
from carelens.operators.skew import salted_join
from carelens.runtime import create_small_df

UNDETERMINED = "und"
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF

# Decimal sums are order-independent, which preserves ties between languages.
_BITS_DECIMAL_TYPE = "decimal(17, 13)"

_PREDICTIONS_SCHEMA = (
    "doc_id long, lang_pred string, score double, bits_per_byte double"
)


class ContextTree:
    """N-gram counts for one language. They must include every n-gram's lower-order suffixes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_idx]
        self._counts = np.append(counts[sort_idx], 0)
        self._contexts, context_idx = np.unique(self._grams >> 8, return_inverse=True)

        parent_counts = np.zeros(len(ngrams))
        for length in range(1, order + 1):
            mask = self._grams >> 8 * (length + 1) == 1
            parent_counts[mask] = self._count(
                _truncate_context(self._grams[mask], length - 1)
            )
        # A trailing zero entry is the default for contexts not observed in this language.
        self._totals, self._kinds, self._totals_in_parent = (
            np.bincount(context_idx, weights, len(self._contexts) + 1)
            for weights in (counts[sort_idx], None, parent_counts)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each full-order n-gram."""
        probs = np.ones(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        excluded_total = excluded_distinct = np.zeros(len(ngrams))
        for length in range(self._order, -1, -1):
            truncated = _truncate_context(ngrams, length)
            idx = _find_sorted(self._contexts, truncated >> 8)
            count = self._count(truncated)
            total = self._totals[idx] - excluded_total
            distinct = self._kinds[idx] - excluded_distinct
            mask = uncoded & (distinct > 0)
            probs[mask] *= (
                np.where(count > 0, count, distinct)[mask] / (total + distinct)[mask]
            )
            uncoded &= count == 0
            excluded_total = self._totals_in_parent[idx]
            excluded_distinct = self._kinds[idx]
        probs[uncoded] /= 256 - excluded_distinct[uncoded]
        return -np.log2(probs)

    def _count(self, ngrams: np.ndarray) -> np.ndarray:
        return self._counts[_find_sorted(self._grams, ngrams)]


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, in code point order."""

    order: int
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, first, starts in _grams(texts, self.order):
            distinct, indices = batches.factorize(ngrams)
            for column, tree in enumerate(self.trees.values()):
                cost = np.where(
                    distinct & 0xFF == _START_BYTE, 0, tree.code_lengths(distinct)
                )
                bits[first : first + len(starts), column] += np.add.reduceat(
                    cost[indices], starts
                )
        return bits


@dataclass(frozen=True)
class StoredLanguageModel:
    """A model with all trees in one `nodes` table, whose `language` column indexes `languages`."""

    order: int
    languages: list[str]
    nodes: DataFrame
    max_nodes: int


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModel | StoredLanguageModel:
    """Count the n-grams of each full `text` by `lang`, ignoring rows where either is missing.

    `max_nodes` limits the broadcast size and never causes n-grams to be pruned. A larger model is
    kept in scratch storage, and is only valid while that storage exists.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")

    def count_ngrams(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches.slice_text_batches(partition):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, _, _ in _grams(texts, order):
                    values, counts = pc.value_counts(
                        ngrams[ngrams & 0xFF != _START_BYTE]
                    ).flatten()
                    yield {
                        "lang": pa.repeat(lang, len(values)),
                        "gram": values,
                        "n": counts,
                    }

    labelled = docs.select("lang", sanitize_text()).filter("lang IS NOT NULL")
    partial_counts = batches.map_batches(
        labelled, count_ngrams, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    backoffs = totals.select(
        "lang", posexplode(_backoff_ngrams(order)).alias("length", "gram"), "n"
    )
    nodes = stored(
        backoffs.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    if nodes.count() > max_nodes:
        languages = sorted(
            row.lang for row in nodes.select("lang").distinct().collect()
        )
        lang_ids = create_small_df(
            docs.sparkSession, enumerate(languages), "language int, lang string"
        )
        indexed_nodes = nodes.join(broadcast(lang_ids), "lang").drop("lang")
        return StoredLanguageModel(order, languages, indexed_nodes, max_nodes)

    node_table = nodes.toArrow()
    trees = {}
    for lang in sorted(node_table["lang"].unique().to_pylist()):
        lang_nodes = node_table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_nodes["gram"].to_numpy(), lang_nodes["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` per row, using only its text.

    The score is the language's posterior probability under a uniform prior. Ties go to the first
    language in code point order. If the text is null or has no letters, or the model has no
    languages, the result is `und` with score 0 and null bits. Duplicate rows each get a result.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    langs = np.array(model.languages or [UNDETERMINED], object)
    untrained = not model.languages

    def build_predictions(batch: pa.RecordBatch, bits: np.ndarray) -> Columns:
        min_bits = bits.min(axis=1)
        unknown = ~batch["has_letter"].to_numpy(zero_copy_only=False) | untrained
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": np.where(unknown, UNDETERMINED, langs[bits.argmin(axis=1)]),
            "score": np.where(
                unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(batch["size"].to_numpy(), 1), mask=unknown
            ),
        }

    def predict_from_bits(batch: pa.RecordBatch) -> Columns:
        return build_predictions(
            batch, batch["bits"].flatten().to_numpy().reshape(-1, len(langs))
        )

    def predict_from_text(batch: pa.RecordBatch) -> Columns:
        bits = (
            np.zeros((len(batch), 1))
            if untrained
            else bc_model.value.code_lengths(batch["text"])
        )
        return build_predictions(batch, bits)

    texts = docs.select("doc_id", sanitize_text()).withColumns(
        {"has_letter": col("text").rlike(r"\p{L}"), "size": octet_length("text")}
    )
    if isinstance(model, StoredLanguageModel):
        scored = _code_lengths_by_join(texts, model)
        return batches.map_batches(
            scored, lambda part: map(predict_from_bits, part), _PREDICTIONS_SCHEMA
        )
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return batches.map_texts(texts, predict_from_text, _PREDICTIONS_SCHEMA)


def _code_lengths_by_join(texts: DataFrame, model: StoredLanguageModel) -> DataFrame:
    """Replace `text` with `bits`, an array of its code lengths in each language.

    Code lengths of the most frequent n-grams are broadcast, so only the rest need a join.
    """
    order, n_langs = model.order, len(model.languages)

    def count_ngrams(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches.slice_text_batches(partition):
            for ngrams, _ in _iter_ngrams(batch["text"], order):
                values, counts = pc.value_counts(ngrams).flatten()
                yield {"gram": values, "n": counts}

    def count_rare_ngrams(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequent, _ = bc_lookup.value
        for batch in batches.slice_text_batches(partition):
            for ngrams, row_ids in _iter_ngrams(batch["text"], order):
                rare = _find_sorted(frequent, ngrams) == len(frequent)
                pairs = pa.table(
                    {"row": batch["row"].take(row_ids[rare]), "gram": ngrams[rare]}
                )
                grouped = pairs.group_by(["row", "gram"], use_threads=False)
                yield grouped.aggregate([("gram", "count")])

    def score_frequent_ngrams(batch: pa.RecordBatch) -> Columns:
        frequent, lengths = bc_lookup.value
        bits = np.zeros((len(batch), n_langs))
        for ngrams, row_ids in _iter_ngrams(batch["text"], order):
            indices = _find_sorted(frequent, ngrams)
            for column in range(n_langs):
                bits[:, column] += np.bincount(
                    row_ids, lengths[indices, column], len(batch)
                )
        return batch.append_column(
            "bits", pa.FixedSizeListArray.from_arrays(bits.ravel(), n_langs)
        )

    rows = stored(texts.withColumn("row", monotonically_increasing_id()), "texts")
    partial_counts = batches.map_batches(
        rows.select("text"), count_ngrams, "gram long, n long"
    )
    ngram_counts = stored(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n")), "used-grams"
    )
    costs = stored(_ngram_code_lengths(ngram_counts, model), "gram-costs")
    top_ngrams = ngram_counts.orderBy(desc("n"), "gram").limit(
        max(model.max_nodes // n_langs, 1)
    )
    lookup = costs.join(broadcast(top_ngrams), "gram", "left_semi")
    lookup = (
        lookup.withColumn("bits", col("bits").cast("double"))
        .sort("gram", "language")
        .toArrow()
    )
    # A trailing row of zeros is the default for rare n-grams.
    lookup_bits = np.append(lookup["bits"].to_numpy(), np.zeros(n_langs)).reshape(
        -1, n_langs
    )
    bc_lookup = rows.sparkSession.sparkContext.broadcast(
        (lookup["gram"].to_numpy()[::n_langs], lookup_bits)
    )

    rare_counts = batches.map_batches(
        rows, count_rare_ngrams, "row long, gram long, gram_count long"
    )
    rare_bits = (
        salted_join(stored(rare_counts, "rare-grams"), costs, ["gram"])
        .groupBy("row", "language")
        .agg(expr("double(sum(gram_count * bits)) AS bits"))
        .groupBy("row")
        .agg(expr("map_from_entries(collect_list(struct(language, bits))) AS rest"))
    )
    schema = f"{rows.drop('text').schema.toDDL()}, bits array<double>"
    total = "transform(bits, (common, language) -> common + nvl(try_element_at(rest, language), 0))"
    scored = batches.map_texts(rows, score_frequent_ngrams, schema).join(
        rare_bits, "row", "left"
    )
    return scored.withColumn("bits", expr(total)).drop("row", "rest")


def _ngram_code_lengths(ngrams: DataFrame, model: StoredLanguageModel) -> DataFrame:
    """Compute `bits` for each `gram` and `language`, matching `ContextTree.code_lengths`."""
    counts = model.nodes.selectExpr("language", "gram AS form", "n AS count")
    sentinel = "shiftleft(1L, 8 * length)"
    with_parent = model.nodes.withColumn(
        "form", expr(f"gram % {sentinel} + {sentinel}")
    )
    contexts = (
        salted_join(with_parent, counts, ["language", "form"], "left")
        .groupBy("language", shiftright("gram", 8).alias("context"))
        .agg(
            *map(
                expr,
                ("sum(n) AS total", "count(*) AS kinds", "sum(count) AS in_parent"),
            )
        )
    )
    backoffs = ngrams.select(
        "gram", posexplode(_backoff_ngrams(model.order)).alias("length", "form")
    )
    backoffs = backoffs.withColumn("context", shiftright("form", 8))
    matched = salted_join(backoffs, stored(contexts, "contexts"), ["context"])
    by_length_desc = Window.partitionBy("gram", "language").orderBy(desc("length"))
    steps = salted_join(matched, counts, ["language", "form"], "left").withColumns(
        {
            "uncoded": F.lag("count").over(by_length_desc).isNull(),
            "open_total": col("total") - F.lag("in_parent", 1, 0).over(by_length_desc),
            "open_kinds": col("kinds") - F.lag("kinds", 1, 0).over(by_length_desc),
        }
    )
    bits = expr(
        "IF(uncoded AND open_kinds > 0,"
        " log2((open_total + open_kinds) / nvl(count, open_kinds)), 0)"
        " + IF(length = 0 AND count IS NULL, log2(256 - kinds), 0)"
    )
    total_bits = F.sum(bits.cast(_BITS_DECIMAL_TYPE)).cast(_BITS_DECIMAL_TYPE)
    return steps.groupBy("gram", "language").agg(total_bits.alias("bits"))


def _backoff_ngrams(order: int) -> Column:
    """Return an array of `gram` truncated to each context length from 0 to `order`."""
    sentinels = (1 << 8 * (length + 1) for length in range(order + 1))
    return array(*(col("gram") % sentinel + sentinel for sentinel in sentinels))


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of n-grams, excluding padding, with each n-gram's row index."""
    for ngrams, first, starts in _grams(texts, order):
        row_ids = first + batches.run_ids(np.diff(starts, append=len(ngrams)))
        in_text = ngrams & 0xFF != _START_BYTE
        yield ngrams[in_text], row_ids[in_text]


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield bounded chunks of n-grams, each with its first text's index and text start offsets."""
    padded = pc.binary_join_element_wise(
        bytes([_START_BYTE] * order), texts.cast(pa.binary()), b""
    )
    sizes = pc.binary_length(padded).to_numpy()
    starts = batches.run_offsets(sizes)
    data = np.frombuffer(padded.buffers()[2], np.uint8, sizes.sum())
    for begin in range(order, len(data), batches.SLICE_BYTES):
        end = min(begin + batches.SLICE_BYTES, len(data))
        ngrams = np.ones(end - begin, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[begin - lag : end - lag]
        first, last = np.searchsorted(starts, [begin, end - 1], "right") - 1
        yield ngrams, first, np.maximum(starts[first : last + 1] - begin, 0)


def _truncate_context(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    sentinel = 1 << 8 * (context_length + 1)
    return ngrams & (sentinel - 1) | sentinel


def _find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or `len(sorted_keys)` if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        sorted_keys.take(indices, mode="clip") == keys, indices, len(sorted_keys)
    )
