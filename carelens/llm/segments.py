"""Pigeonhole signatures for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Sets are grouped into *bands* by size, and a pair is compared in the home band of its smaller set.
Each band hash-partitions the shingle universe into more *segments* than the maximum Hamming
distance of a similar pair in that band. A segment in which two sets differ adds at least one to
their distance, or at least two if they still differ after one deletion from either. A set can
therefore use any signatures whose lower bounds sum to more than its maximum distance: every similar
set is guaranteed to share at least one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm import batches
from carelens.llm.batches import Columns, run_ids, concat_ranges, run_sums, run_offsets
from carelens.llm.shingles import ShingleSets, hashed_shingle_sets, mix_hash64

# Ratio between the minimum sizes of consecutive bands. Wider bands need more segments, while
# narrower bands require more sets to also emit signatures for the band below.
BAND_GROWTH = Fraction(7, 4)

# Extra segments as a fraction of the minimum, so even a band's largest sets can choose signatures.
SPARE_SEGMENTS = Fraction(1, 10)

_MAX_SET_SIZE = 2**31

SIGNATURE_TYPES = {
    "signature": "long",
    "band": "byte",
    "segment": "int",
    "is_home": "boolean",
    "held": "int",
}


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError(f"{self} is out of range")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def bands(self) -> np.ndarray:
        """The minimum set size, maximum set size and segment count of each band."""
        rows, min_size = [], 1
        while min_size <= _MAX_SET_SIZE:
            max_size = math.ceil(min_size * max(BAND_GROWTH, 1 / self.ratio)) - 1
            max_distance = max_size * (1 - self.ratio) / self.ratio
            rows.append(
                (
                    min_size,
                    max_size,
                    math.floor(max_distance * (1 + SPARE_SEGMENTS)) + 1,
                )
            )
            min_size = max_size + 1
        return np.array(rows)

    def links(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    def placements(self, sets: DataFrame) -> DataFrame:
        """Return one row per `band` in which a set of size `n_shingles` can match a similar set.

        These are its home band and possibly the band below. `to_any` is its maximum Hamming
        distance to any similar set in that band, and `to_smaller` to one of equal or smaller size.
        """
        num, denom = self.ratio.as_integer_ratio()
        bands_sql = ", ".join(
            f"({band}Y AS band, {min_size}L AS smallest, {max_size}L AS largest, {n}L AS segments)"
            for band, (min_size, max_size, n) in enumerate(self.bands)
        )
        in_band = f"one.smallest <= n_shingles AND one.largest * {denom} >= n_shingles * {num}"

        def max_distance_sql(other_size: str) -> str:
            return f"(n_shingles + {other_size}) * {denom - num} DIV {denom + num}"

        max_match_size = (
            f"IF(n_shingles <= largest, n_shingles * {denom} DIV {num}, largest)"
        )
        return sets.selectExpr(
            "*", f"inline(filter(array({bands_sql}), one -> {in_band}))"
        ).selectExpr(
            *(*sets.columns, "band", "segments"),
            f"{max_distance_sql(max_match_size)} AS to_any",
            f"{max_distance_sql('least(n_shingles, largest)')} AS to_smaller",
        )

    def signatures(
        self, texts: DataFrame, *extra_cols: str, deletions: bool = False
    ) -> DataFrame:
        """Return one signature per text, band and segment, or per single-shingle deletion from it.

        The output has all input columns except `text`, plus `signature` and any `extra_cols` from
        `band`, `segment`, `is_home` and `held` (the segment's shingle count). The lowest bit of a
        signature is the parity of its band.
        """
        passthrough = texts.drop("text").dtypes
        new_fields = [
            (name, SIGNATURE_TYPES[name]) for name in ("signature", *extra_cols)
        ]

        def emit_signatures(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches.slice_text_batches(partition):
                sets = hashed_shingle_sets(batch["text"], self.shingle_words)
                for is_home in (True, False):
                    row_ids, columns = self._cut(sets, is_home, deletions)
                    yield columns | {
                        name: batch[name].take(row_ids) for name, _ in passthrough
                    }

        return batches.map_batches(
            texts, emit_signatures, ", ".join(map(" ".join, passthrough + new_fields))
        )

    def _cut(
        self, sets: ShingleSets, is_home: bool, deletions: bool
    ) -> tuple[np.ndarray, dict]:
        """Return source row indices and signature columns for the home band or the band below."""
        _, max_sizes, segment_counts = self.bands.T
        band = np.searchsorted(max_sizes, sets.sizes) - (not is_home)
        in_band = (
            (sets.sizes > 0) & (band >= 0) & self.links(max_sizes[band], sets.sizes)
        )
        members = sets.members[np.repeat(in_band, sets.sizes)]
        sizes = sets.sizes * in_band
        counts = segment_counts[band] * in_band

        # The hashes are sorted, so each segment is a contiguous run of members.
        local_segments = (members >> 33).astype(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        runs = np.repeat(run_offsets(counts), sizes) + local_segments
        run_lengths = np.bincount(runs, minlength=counts.sum())
        row_ids = run_ids(counts)
        segment = concat_ranges(np.zeros_like(counts), counts)
        seeds = mix_hash64((band[row_ids] << 32 | segment).astype(np.uint64)).view(
            np.int64
        )
        hashes = seeds + run_sums(members.view(np.int64), run_lengths)
        if deletions:
            hashes = hashes[runs] - members.view(np.int64)
            run_lengths = run_lengths[runs] - 1
            row_ids, segment = row_ids[runs], segment[runs]
        return row_ids, {
            "signature": hashes << 1 | band[row_ids] & 1,
            "band": band[row_ids],
            "segment": segment,
            "is_home": np.full(len(row_ids), is_home),
            "held": run_lengths,
        }
