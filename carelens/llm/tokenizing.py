"""Run open-source tokenizers in Spark tasks.

The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.
Each Python worker builds its tokenizer once.
"""

import base64
import os
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from carelens.llm.batches import (
    EncodedWords,
    concat_ranges,
    run_sums,
    run_offsets,
    to_string_array,
)
from carelens.llm.shingles import mix_hash64

# Pre-tokenization regex for byte-level BPE. Possessive quantifiers and matching whitespace in large
# chunks leave the matches unchanged but prevent regex stack overflows on long runs.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{4096}(?=\s\s))*+\s+(?!\S)|\s++"
)

# Per-worker cache capacity, and the exclusive limits on a cached word's bytes and token ids.
MAX_CACHED_WORDS = 1_500_000
WORD_BYTES, WORD_IDS = 24, 8

# A tokenizer is assumed to ignore whitespace if this text encodes the same whole and word by word.
_SPACING_PROBE = " It's  1 2,\n\n3 - a\tB\r\né.\x0b(x)\x0c New York "


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents, resolving relative paths against `TOKENIZER_DIR`."""
    vocabulary_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    return spark.sparkContext.broadcast(vocabulary_path.read_text(encoding="utf-8"))


class SpanEncoder:
    """A byte-level BPE encoder built from a rank file. Its tokens cover a text without gaps."""

    def __init__(self, rank_file: str, pattern: str):
        lines = map(str.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._characters_begun = np.zeros(max(ranks.values()) + 1, np.int64)
        self._begins_inside = np.zeros_like(self._characters_begun)
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._characters_begun[rank] = is_continuation.count(False)
            self._begins_inside[rank] = any(is_continuation[:1])

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's `[start, end)` character offsets; tokens may share a character."""
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        char_counts = self._characters_begun[ids]
        ends = np.cumsum(char_counts)
        return ends - char_counts - self._begins_inside[ids], ends


class IdEncoder:
    """Wraps a Hugging Face tokenizer with special tokens, padding and truncation disabled.

    If the tokenizer ignores whitespace, texts can be encoded word by word. Words repeat so often
    that caching their token ids is many times faster than encoding whole texts. The cache is a
    fixed-size hash table with two slots per bucket: one for the first word, one for the latest.
    """

    def __init__(self, definition: str):
        # Disable parallelism by default, since Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._id_type = np.min_scalar_type(self.highest_id)
        self._keys = np.zeros((MAX_CACHED_WORDS, WORD_BYTES // 8), np.uint64)
        self._counts_and_ids = np.zeros((MAX_CACHED_WORDS, WORD_IDS), self._id_type)
        (text_ids, _), (word_ids, _) = map(
            self._tokenize, ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._ignores_spacing = np.array_equal(text_ids, word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._ignores_spacing:
            return self._tokenize(to_string_array(texts).tolist())
        words = EncodedWords.of(texts)
        ids, starts, counts = self._recall(words.spellings)
        lengths = counts[words.codes]
        return ids[concat_ranges(starts[words.codes], lengths)], run_sums(
            lengths, words.counts
        )

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words via the cache; return a token id buffer and each word's offset and count."""
        keys, fits_key = _word_keys(words)
        hashes = reduce(lambda acc, part: mix_hash64(acc ^ part), keys.T, np.uint64(0))
        slots = (hashes % (MAX_CACHED_WORDS // 2)).astype(np.int64) * 2
        first_slot_keys = self._keys.take(slots, axis=0)
        slots += first_slot_keys.any(axis=1) & (first_slot_keys != keys).any(axis=1)
        misses = np.flatnonzero(
            ~fits_key | (self._keys.take(slots, axis=0) != keys).any(axis=1)
        )

        cached = self._counts_and_ids.take(slots, axis=0)
        starts = np.arange(len(words)) * WORD_IDS + 1
        counts = cached[:, 0].astype(np.int64)
        new_ids, counts[misses] = self._tokenize(
            to_string_array(words.take(misses)).tolist()
        )
        starts[misses] = cached.size + run_offsets(counts[misses])
        ids = np.concatenate([cached.ravel(), new_ids])

        to_cache = misses[fits_key[misses] & (counts[misses] < WORD_IDS)]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        entries = ids.take(
            starts[to_cache, None] + np.arange(-1, WORD_IDS - 1), mode="clip"
        )
        entries[:, 0] = counts[to_cache]
        self._keys[slots[to_cache]], self._counts_and_ids[slots[to_cache]] = (
            keys[to_cache],
            entries,
        )
        return ids, starts, counts

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), self._id_type
        )
        return ids, np.fromiter(map(len, encodings), np.int64, len(encodings))


@lru_cache(maxsize=1)
def span_encoder(rank_file: str, pattern: str) -> SpanEncoder:
    return SpanEncoder(rank_file, pattern)


@lru_cache(maxsize=1)
def id_encoder(definition: str) -> IdEncoder:
    return IdEncoder(definition)


def _word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width cache keys (word bytes plus length) and a mask of the words that fit."""
    lengths = pc.binary_length(words).to_numpy()
    prefixes = pc.binary_slice(words.cast(pa.binary()), 0, WORD_BYTES).view(pa.string())
    padded = pc.ascii_rpad(prefixes, WORD_BYTES, "\0").buffers()[2]
    keys = (
        np.frombuffer(padded, np.uint8, len(words) * WORD_BYTES)
        .reshape(-1, WORD_BYTES)
        .copy()
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < WORD_BYTES
