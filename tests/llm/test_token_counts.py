"""Test per-section token counts on synthetic texts against another tokenizer library's offsets."""

import random

import pytest
from tokenizers import Tokenizer

from carelens.llm import corpus, queries
from carelens.llm.token_counts import SECTIONS_TYPE, count_section_tokens, concat_fields
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text, create_texts_df, with_conflicting_columns

RANKS = queries.COUNTING_RANKS_FILE


@pytest.fixture(scope="module")
def offsets(vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_assigns_tokens_to_overlapping_sections_by_rule(spark, offsets, rule):
    rng = random.Random(2)
    fragments = (
        "the",
        "ing",
        "é",
        "\U0001f3e5",
        "中",
        "\n\n",
        "'s",
        "  ",
        "12",
        "<|endoftext|>",
    )
    rows, expected = [], []
    for doc_id in range(40):
        text = generate_text(rng, 30, fragments)
        spans = [sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(4)]
        rows.append((doc_id, text, [("span", *span) for span in spans]))
        tokens = [range(*token) for token in offsets(text)]
        anchor_index = {
            "first": lambda n: 0,
            "middle": lambda n: (n - 1) // 2,
            "last": lambda n: -1,
        }[rule]
        for section_index, span in enumerate(set(range(*span)) for span in spans):
            num_assigned = sum(
                token[anchor_index(len(token))] in span for token in tokens
            )
            num_crossing = sum(
                0 < len(span.intersection(token)) < len(token) for token in tokens
            )
            expected.append(
                (doc_id, section_index, num_assigned, num_crossing, len(tokens))
            )

    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, f"doc_id long, text string, at {SECTIONS_TYPE}")
    )
    counts_df = count_section_tokens(docs_df, RANKS, "at", rule)
    assert_same_rows(counts_df.drop("section", "start", "end"), expected)


@pytest.mark.usefixtures("vocabularies")
def test_token_spanning_two_fields_is_counted_once(spark):
    schema = "doc_id long, a string, b string"
    fields_df = create_small_df(spark, [(1, "hel", "lo"), (2, None, "hello")], schema)
    counts_df = count_section_tokens(
        concat_fields(fields_df, ["a", "b"], ""), RANKS, "sections"
    )
    assert_same_rows(
        counts_df.select("doc_id", "section", "n_tokens", "crossing_tokens"),
        [(1, "a", 1, 1), (1, "b", 0, 1), (2, "a", 0, 0), (2, "b", 1, 0)],
    )


@pytest.mark.usefixtures("vocabularies")
def test_invalid_spans_are_clamped_and_missing_spans_cover_full_text(spark):
    spans = [
        None,
        [],
        [None],
        [("wide", -5, 99)],
        [("open", 3, None)],
        [("reversed", 5, 2)],
    ]
    rows = [(doc_id, "one two", sections) for doc_id, sections in enumerate(spans)]
    docs_df = create_small_df(
        spark, rows, f"doc_id long, text string, sections {SECTIONS_TYPE}"
    )
    counts_df = count_section_tokens(docs_df, RANKS, "sections")
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), enumerate([2, 2, 2, 2, 1, 0])
    )


@pytest.mark.usefixtures("vocabularies")
def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\n"),
        (3, "a"),
        (3, "a"),
        (4, " the" * 700_000),
    ]
    counts_df = count_section_tokens(
        create_texts_df(spark, [*rows, (5, "a" * 200_000)]), RANKS
    )
    expected = [
        (1, 0),
        (2, 0),
        (None, 2),
        (None, 0),
        (3, 1),
        (3, 1),
        (4, 700_000),
        (5, 50_000),
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert count_section_tokens(create_texts_df(spark, []), RANKS).isEmpty()


def test_long_unbroken_runs_are_counted_exactly(spark, offsets):
    texts = ["something" * 20_000, "a" + "\n" * 1_100_000 + "b"]
    texts += [
        "\n" * size + suffix for size in range(4094, 4100) for suffix in ("", "a", " a")
    ]
    counts_df = count_section_tokens(create_texts_df(spark, enumerate(texts)), RANKS)
    expected = enumerate(len(offsets(text)) for text in texts)
    assert_same_rows(counts_df.groupBy("doc_id").sum("n_tokens"), expected)


def test_line_token_counts_sum_to_document_total(spark, usual_data, offsets):
    docs = corpus.read(spark, usual_data, "documents").collect()
    totals_df = (
        queries.line_token_counts(spark, usual_data).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(
        totals_df, [(doc.doc_id, len(offsets(doc.text or ""))) for doc in docs]
    )
