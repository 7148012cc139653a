"""Test that token files round-trip the tokenizer's IDs, using synthetic texts."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelens.llm import corpus, elias_fano, queries
from carelens.llm.token_files import ShardReader, read_token_files, write_token_files
from carelens.llm.tokenizing import IdEncoder
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text, create_texts_df

WORD_BPE = queries.TRAINING_TOKENIZER_FILE


def build_expected_index(tokenizer_path, rows, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        offset += len(ids)


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(numbers):
    assert (
        list(elias_fano.EliasFano(elias_fano.encode(np.array(numbers, np.uint64))))
        == numbers
    )


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = (
        np.random.default_rng(3).lognormal(5, 1.5, 5_000).astype(np.int64).cumsum()
    )
    encoded = elias_fano.encode(offsets)
    assert list(elias_fano.EliasFano(encoded)) == offsets.tolist()
    assert 8 * len(encoded) / len(offsets) < 2.3 + math.log2(offsets[-1] / len(offsets))


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(vocabularies, name):
    rng = random.Random(4)
    fragments = [*"aBΣİé.,'1 \t\n\r\x0b\x1c\x85\xa0\0\u0301\u2003中\U0001f3e5", "'s"]
    fragments += ["<|endoftext|>"]
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    encoder = IdEncoder((vocabularies / name).read_text(encoding="utf-8"))
    for _ in range(4):
        texts = [generate_text(rng, rng.randrange(12), fragments) for _ in range(300)]
        expected = [
            enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, vocabularies, tmp_path, end_id
):
    rng = random.Random(5)
    rows = [
        (doc_id, generate_text(rng, 20))
        for doc_id in rng.sample(range(10, 10**12), 600)
    ]
    rows += [(1, None), (2, ""), (None, "no id"), (3, "b"), (3, "a"), (3, "a")]
    rows += [(-(2**63), "least"), (2**63 - 1, "most"), (4, "international " * 160_000)]
    write_token_files(
        create_texts_df(spark, rows), str(tmp_path), WORD_BPE, end_id, shard_tokens=99
    )

    expected = build_expected_index(vocabularies / WORD_BPE, rows, end_id)
    assert_same_rows(read_token_files(spark, str(tmp_path), with_ids=True), expected)
    assert list(tmp_path.glob("shard-000000-0001-*")) and list(
        tmp_path.glob("shard-000001-*")
    )


@pytest.mark.usefixtures("vocabularies")
def test_ignores_partial_shard_from_failed_task_and_rejects_overwrite(spark, tmp_path):
    docs_df = create_texts_df(spark, [(1, "one")])
    write_token_files(docs_df, str(tmp_path), WORD_BPE, 2)
    (shard,) = tmp_path.glob("*.bin")
    truncated = shard.read_bytes()[:-1]
    (tmp_path / "shard-000000-0000-lost.bin").write_bytes(truncated)

    assert_same_rows(
        read_token_files(spark, str(tmp_path)).drop("ids_crc32"), [(1, 0, 2)]
    )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(truncated))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), WORD_BPE, 2)


@pytest.mark.usefixtures("vocabularies")
def test_handles_empty_input(spark):
    assert queries.tokenize(create_texts_df(spark, [])).isEmpty()


def test_corpus_index_matches_reference_tokenization(spark, vocabularies, usual_data):
    rows = (
        corpus.read(spark, usual_data, "documents").select("doc_id", "text").collect()
    )
    expected = (
        row[:-1] for row in build_expected_index(vocabularies / WORD_BPE, rows, 2)
    )
    assert_same_rows(queries.token_file_index(spark, usual_data), expected)
