"""Build word shingle sets for a batch of texts.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
produces a single shingle of all its words, and a text without words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carelens.llm.batches import (
    EncodedWords,
    factorize,
    concat_ranges,
    run_sums,
    run_offsets,
    to_string_array,
)

# Constants from the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class ShingleSets(NamedTuple):
    """A ragged array of sets: `members` concatenates the sorted sets, `sizes` has their lengths."""

    members: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return np.split(self.members, np.cumsum(self.sizes))[:-1]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def hashed_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingle sets as 64-bit hashes that are stable across batches."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    vocabulary = to_string_array(words.spellings.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = _shingle_counts(words, width)
    shingles = np.zeros(counts.sum(), np.uint64)
    for column in _columns(words, hashes[words.codes], width):
        shingles *= _STEP
        shingles += column
    return _deduplicate_members(ShingleSets(mix_hash64(shingles), counts))


def exact_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingle sets as collision-free integer codes, comparable only within this call."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    counts = _shingle_counts(words, width)
    shingles = np.zeros(counts.sum(), np.int64)
    for column in _columns(words, words.codes + 1, width):
        shingles = factorize(shingles << 32 | column)[1].astype(np.int64)
    return _deduplicate_members(ShingleSets(shingles, counts))


def _shingle_counts(words: EncodedWords, width: int) -> np.ndarray:
    return np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)


def _columns(
    words: EncodedWords, values: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the values at each word position across all shingles, zero-padding short texts."""
    padded_lengths = np.maximum(words.counts, width)
    padded = np.zeros(padded_lengths.sum(), values.dtype)
    padded[concat_ranges(run_offsets(padded_lengths), words.counts)] = values
    shingle_starts = concat_ranges(
        run_offsets(padded_lengths), _shingle_counts(words, width)
    )
    return (padded[offset:][shingle_starts] for offset in range(width))


def _deduplicate_members(multisets: ShingleSets) -> ShingleSets:
    for members in multisets.each():
        members.sort()
    is_first = np.ones(len(multisets.members), bool)
    is_first[1:] = multisets.members[1:] != multisets.members[:-1]
    is_first[run_offsets(multisets.sizes)[multisets.sizes > 0]] = True
    return ShingleSets(multisets.members[is_first], run_sums(is_first, multisets.sizes))
