"""Score text toxicity using fuzzy lexicon matches and their surrounding context.

The lexicon is learned from labelled documents and can include seed terms. Every word is matched
with the Levenshtein automaton in `fuzzy_lexicon`. A match's *evidence* measures how much more
likely it is in toxic text; fuzzy matches on benign words are ignored. Evidence is down-weighted for
quoted or reported terms and up-weighted for terms that address the reader. Logistic regression
converts the total evidence, its density and its sliding-window peak into a score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log, size, split, when, xxhash64

from carelens.llm import batches
from carelens.llm.batches import Columns, EncodedWords, run_ids, run_offsets
from carelens.llm.corpus import sanitize_text
from carelens.llm.fuzzy_lexicon import WILDCARD, MAX_EDITS, NO_TERM, FuzzyLexicon
from carelens.llm.relational import lookup_join, stored
from carelens.llm.shingles import hashed_shingle_sets
from carelens.runtime import create_small_df

QUOTATION_MARKS = "\"'`«»‘’‚“”„‹›"
PUNCTUATION = string.punctuation + QUOTATION_MARKS + "¡¿–—…"

# Reported-speech and second-person context cues in English, German, Spanish and French.
REPORTING_WORDS = (
    *("called", "quote", "quoted", "said", "says", "term", "word", "wrote"),
    *("nannte", "sagte", "schrieb", "wort"),
    *("dijo", "escribió", "llamó", "palabra"),
    *("dit", "écrit", "mot", "traité"),
)
SECOND_PERSON_WORDS = (
    *("you", "you're", "your", "yourself"),
    *("bist", "dich", "du"),
    *("eres", "tú", "usted"),
    *("toi", "tu", "vous"),
)

# Context size in words on each side of a match, and the evidence multiplier for each cue.
CONTEXT_WORDS = 6
QUOTED, REPORTED, ADDRESSED = 0.1, 0.4, 1.5

# Sliding window size in words, used to detect a local burst of toxicity in a long text.
BURST_WINDOW_WORDS = 50

# Candidate terms are whole words or stems of these lengths. Each must meet the minimum toxic
# document frequency, lift (toxic rate over clean rate) and log-likelihood ratio.
STEM_LENGTHS = (5, 7)
MIN_DOCUMENTS = 3
MIN_LIFT = 8
MIN_SIGNIFICANCE = 12

# A fuzzy match is benign if it occurs at least this often in clean text and is below MIN_LIFT. The
# model keeps the most frequent benign words, up to this many per term on average.
BENIGN_USES_THRESHOLD = 2
BENIGN_WORDS_PER_TERM = 50

# Priors: seed term evidence, the fraction of a term's occurrences with one more edit or a different
# ending, the maximum fraction of evidence retained per edit, and the regression coefficients.
SEED_EVIDENCE = 6.0
MISSPELT_SHARE = 0.1
EDIT_DISCOUNT = 0.8
PRIOR_COEFFICIENTS = (-5.0, 0.5, 1.5, 0.5)


class TermMatches(NamedTuple):
    """The lexicon matches in a batch, in position order, and the word count of each text."""

    text: np.ndarray
    position: np.ndarray
    spelling: pa.Array
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, benign words, evidence by term and edit distance, and model coefficients."""

    terms: tuple[str, ...]
    everyday: Sequence[str]
    evidence: np.ndarray
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return an intercept and log1p of total, per-100-word and peak evidence for each text."""
        matches = find_term_matches(texts, self.terms, self.everyday)
        evidence = self.evidence[matches.term, matches.edits] * matches.context
        total = np.bincount(matches.text, evidence, len(texts))
        # Round to integers so floating-point error from earlier texts cannot affect window sums.
        prefix_sums = np.concatenate([[0], np.cumsum(np.rint(evidence * 1000))])
        padded_pos = matches.position + matches.text * BURST_WINDOW_WORDS
        window_sums = (
            prefix_sums[np.searchsorted(padded_pos, padded_pos + BURST_WINDOW_WORDS)]
            - prefix_sums[:-1]
        )
        peak = np.zeros(len(texts))
        np.maximum.at(peak, matches.text, window_sums / 1000)
        density = 100 * total / np.maximum(matches.words, 1)
        return np.column_stack([np.ones(len(texts)), *np.log1p([total, density, peak])])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid((self.features(texts) * self.coefficients).sum(axis=1))


def find_term_matches(
    texts: pa.Array, terms: tuple[str, ...], benign_words: Sequence[str] = ()
) -> TermMatches:
    """Match words against `terms`, skipping benign words, and weight each match by its context."""
    words = EncodedWords.of(texts)
    normalized = _normalize_words(words.spellings)
    term_ids, edits = _get_lexicon(terms).match(normalized)
    is_benign = pc.is_in(normalized, pa.array(benign_words, pa.string())).to_numpy(
        zero_copy_only=False
    )
    positions = np.flatnonzero(((term_ids != NO_TERM) & ~is_benign)[words.codes])
    text_ids = np.searchsorted(np.cumsum(words.counts), positions, "right")
    text_start = run_offsets(words.counts)[text_ids]
    context_start = np.maximum(positions - CONTEXT_WORDS, text_start)
    context_end = np.minimum(
        positions + CONTEXT_WORDS + 1, text_start + words.counts[text_ids]
    )

    def find_positions(mask: pa.Array) -> np.ndarray:
        """Return the positions of the words selected by `mask`, prefixed with a -1 sentinel."""
        return np.append(
            -1, np.flatnonzero(mask.to_numpy(zero_copy_only=False)[words.codes])
        )

    def find_previous(cue_positions: np.ndarray, end: np.ndarray) -> np.ndarray:
        return cue_positions[np.searchsorted(cue_positions, end) - 1]

    trimmed = pc.utf8_trim(words.spellings, ".,;:!?()[]")
    quote_marks = pa.array(list(QUOTATION_MARKS))
    open_quotes = find_positions(
        pc.is_in(pc.utf8_slice_codeunits(trimmed, 0, 1), quote_marks)
    )
    close_quotes = find_positions(
        pc.is_in(pc.utf8_slice_codeunits(trimmed, -1), quote_marks)
    )
    last_open = find_previous(open_quotes, positions + 1)
    is_quoted = (
        (last_open >= context_start)
        & (last_open >= find_previous(close_quotes, positions))
        & (find_previous(close_quotes, context_end) >= positions)
    )
    is_reported = (
        find_previous(
            find_positions(pc.is_in(normalized, pa.array(REPORTING_WORDS))), positions
        )
        >= context_start
    )
    is_addressed = (
        find_previous(
            find_positions(pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS))),
            context_end,
        )
        >= context_start
    )
    mention_weights = np.where(is_quoted, QUOTED, 1) * np.where(
        is_reported, REPORTED, 1
    )
    context_weights = np.where(
        is_addressed & (mention_weights == 1), ADDRESSED, mention_weights
    )
    codes = words.codes[positions]
    return TermMatches(
        text_ids,
        positions,
        normalized.take(codes),
        term_ids[codes],
        edits[codes],
        context_weights,
        words.counts,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_labelled: int = 100_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 1 or 0.

    Uses at most `max_labelled` documents, sampled by hash, and learns at most `max_terms` terms in
    addition to the seeds. Exact duplicates and most near-duplicates are removed so that a heavily
    duplicated document cannot bias the lexicon. Null labels are ignored and conflicting labels
    resolve to 1. If either class is missing, the model uses only the seed terms and priors.
    """
    sample = _labelled_sample(docs, labels, max_labelled)
    seeds = list(dict.fromkeys(term.lower() for term in seed_terms))
    word_counts = dict(sample.groupBy("toxic").agg(F.sum("words")).collect())
    prior_evidence = SEED_EVIDENCE * EDIT_DISCOUNT ** np.arange(MAX_EDITS + 1)
    if not (word_counts.get(0) and word_counts.get(1)):
        return ToxicityModel(tuple(seeds), (), np.tile(prior_evidence, (len(seeds), 1)))

    prior_odds = word_counts[1] / word_counts[0]
    terms = tuple(
        dict.fromkeys(
            [*seeds, *_select_discriminative_terms(sample, prior_odds, max_terms)]
        )
    )
    model = ToxicityModel(
        terms, *_estimate_term_evidence(sample, terms, len(seeds), prior_odds)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return {
            "toxic": batch["toxic"],
            "features": list(model.features(batch["text"])),
        }

    examples = batches.map_texts(
        sample, extract_features, "toxic int, features array<double>"
    ).toArrow()
    features = np.stack(examples["features"].to_numpy())
    return replace(
        model,
        coefficients=_fit_logistic_regression(features, examples["toxic"].to_numpy()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, a `score` from 0 to 1, and `predicted` (1 if score >= 0.5).

    Each score depends only on the row's full text. Null or empty text scores the same as text with
    no matches. Duplicate rows are each scored, other columns are ignored, and empty input returns
    an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = batches.with_text_metric(
        docs, "score", lambda texts: broadcast_model.value.scores(texts)
    )
    return scored.select(*keep, "score", expr("int(score >= 0.5) AS predicted"))


@lru_cache(maxsize=1)
def _get_lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    """Return the automaton, cached so that a Python worker reuses its states across tasks."""
    return FuzzyLexicon(terms)


def _normalize_words(spellings: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(spellings, PUNCTUATION))


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return a sample with `toxic`, `text` and `words`, deduplicated by label and MinHash."""

    def compute_minhash(batch: pa.RecordBatch) -> Columns:
        shingle_sets = hashed_shingle_sets(batch["text"], 5)
        min_hashes = [
            int(hashes[0] >> 1) if len(hashes) else 0 for hashes in shingle_sets.each()
        ]
        return {"toxic": batch["toxic"], "text": batch["text"], "family": min_hashes}

    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    texts = lookup_join(
        docs.select("doc_id", sanitize_text()),
        stored(sampled_labels, "labels"),
        ["doc_id"],
    )
    hashed = batches.map_texts(
        texts, compute_minhash, "toxic int, text string, family long"
    )
    deduplicated = hashed.groupBy("toxic", "family").agg(F.min("text").alias("text"))
    word_count = size(split("text", r"\s+")).alias("words")
    return stored(deduplicated.select("toxic", "text", word_count), "labelled-texts")


def _select_discriminative_terms(
    sample: DataFrame, prior_odds: float, max_terms: int
) -> list[str]:
    """Select the words and stems that are significantly overrepresented in toxic documents.

    Uses sublinear term frequency: each document containing a term contributes 1 + log(count).
    """

    def count_terms(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches.slice_text_batches(partition):
            words = EncodedWords.of(batch["text"])
            text_ids = run_ids(words.counts)
            labels = batch["toxic"].to_numpy()
            for forms in _words_and_stems(_normalize_words(words.spellings)):
                terms = forms.dictionary_encode()
                pair_keys, pair_codes = batches.factorize(
                    text_ids << 32 | terms.indices.to_numpy()[words.codes]
                )
                term_ids, is_toxic = (
                    pair_keys & 0xFFFFFFFF,
                    labels[pair_keys >> 32] == 1,
                )
                # Use integer hundredths so that sums do not depend on aggregation order.
                weight = np.rint(100 + 100 * np.log(np.bincount(pair_codes)))
                contributions = {
                    "toxic": weight * is_toxic,
                    "clean": weight * ~is_toxic,
                    "docs": is_toxic,
                }
                vocab_size = len(terms.dictionary)
                sums = {
                    name: np.bincount(term_ids, values, vocab_size)
                    for name, values in contributions.items()
                }
                yield {"term": terms.dictionary, **sums}

    term_counts = batches.map_batches(
        sample, count_terms, "term string, toxic long, clean long, docs long"
    )
    toxic = F.sum("toxic") / 100
    clean = F.sum("clean") / 100
    is_candidate = (F.sum("docs") >= MIN_DOCUMENTS) & (
        toxic >= MIN_LIFT * prior_odds * clean
    )
    expected_clean = (toxic + clean) / (1 + prior_odds)
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in (
            (toxic, expected_clean * prior_odds),
            (clean, expected_clean),
        )
    )
    top_terms = (
        term_counts.filter("term != ''")
        .groupBy("term")
        .agg(when(is_candidate, log_likelihood_ratio).alias("surprise"))
        .filter(col("surprise") >= MIN_SIGNIFICANCE)
        .orderBy(desc("surprise"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (an empty string if a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        stems = pc.utf8_replace_slice(prefixes, length, length, WILDCARD)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, "")


def _estimate_term_evidence(
    sample: DataFrame, terms: tuple[str, ...], num_seeds: int, prior_odds: float
) -> tuple[list[str], np.ndarray]:
    """Return the benign words and the toxic-to-clean log rate ratios of the remaining matches."""

    def extract_matches(batch: pa.RecordBatch) -> Columns:
        matches = find_term_matches(batch["text"], terms)
        return matches._asdict() | {"toxic": batch["toxic"].take(matches.text)}

    schema = "toxic int, spelling string, term int, edits int, context double"
    # Skip quoted and reported matches: quoting a term in clean text does not make it benign.
    matches = stored(
        batches.map_texts(sample, extract_matches, schema).filter("context >= 1"),
        "hits",
    )
    benign_candidates = (
        matches.filter("edits > 0")
        .groupBy("spelling")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS clean"))
        .filter(
            f"clean >= {BENIGN_USES_THRESHOLD} AND toxic < clean * {MIN_LIFT * prior_odds}d"
        )
        .orderBy(desc("clean"), "spelling")
    )
    benign_words = [
        row.spelling
        for row in benign_candidates.take(BENIGN_WORDS_PER_TERM * len(terms))
    ]

    counts = np.zeros((2, len(terms), MAX_EDITS + 1))
    benign_df = create_small_df(
        sample.sparkSession, zip(benign_words), "spelling string"
    )
    match_counts = (
        matches.join(benign_df, "spelling", "left_anti")
        .groupBy("toxic", "term", "edits")
        .count()
    )
    for *group_key, count in match_counts.collect():
        counts[tuple(group_key)] = count
    clean, toxic = counts
    edits = np.arange(MAX_EDITS + 1)
    exact_counts = toxic[:, 0].copy()
    spellings = np.array(terms, str)
    for stem_idx in np.flatnonzero(np.strings.endswith(spellings, WILDCARD)):
        has_prefix = np.strings.startswith(
            spellings, terms[stem_idx].removesuffix(WILDCARD)
        )
        toxic[stem_idx, 0] += MISSPELT_SHARE * exact_counts[has_prefix].sum()
    toxic[:, 1:] += toxic[:, :1] * MISSPELT_SHARE ** edits[1:]
    toxic[:num_seeds] += prior_odds * np.exp(SEED_EVIDENCE * EDIT_DISCOUNT**edits)
    lift = toxic / prior_odds / (clean + 1)
    evidence = np.log(np.where(lift >= MIN_LIFT, lift, 1))
    return benign_words, np.minimum(evidence, evidence[:, :1] * EDIT_DISCOUNT**edits)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, iterations: int = 100
) -> tuple[float, ...]:
    """Fit logistic regression using damped Newton steps and a unit-variance Gaussian prior."""
    order = np.lexsort([labels, *features.T])
    features = features[order]
    labels = labels[order]
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(iterations):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + coefficients - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.abs(step).max())
    return tuple(coefficients.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
