"""Tests for fuzzy lexicon matching and toxicity scoring. All toxic terms are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carelens.llm import corpus, queries
from carelens.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, edits_allowed
from carelens.llm.toxicity import train_toxicity_model, score_toxicity
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text, create_texts_df, with_conflicting_columns


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data where `grumbix` is toxic and `grumbit` is a common benign word."""
    rng = random.Random(15)
    keywords = ["grumbix" if i % 5 == 0 else "grumbit" for i in range(300)]
    texts = [
        f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}" for word in keywords
    ]
    label_rows = [
        (doc_id, int(word == "grumbix")) for doc_id, word in enumerate(keywords)
    ]
    docs_df = create_texts_df(spark, [*enumerate(texts), (300, None), (None, "no id")])
    return train_toxicity_model(
        docs_df, labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (300, 0)])
    )


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), unique=True, max_size=8),
    st.lists(st.text("abéz", max_size=11), min_size=1),
)
def test_lexicon_matches_nearest_term_within_max_edit_distance(terms, words):
    words += [term[1:] + "z" for term in terms]
    matches = zip(words, *FuzzyLexicon(terms).match(pa.array(words)), strict=True)
    for word, term_index, edits in matches:
        distances = [
            edit_distance(word, term)
            for term in terms
            if edit_distance(word, term) <= edits_allowed(term)
        ]
        assert (term_index != NO_TERM) == bool(distances)
        assert not distances or edits == min(distances) == edit_distance(
            word, terms[term_index]
        )


def test_wildcard_stem_matches_any_suffix():
    term_indices, _ = FuzzyLexicon(["grumb*", "grumble"]).match(
        pa.array(["grumbixes", "grumble", "grum"])
    )
    assert term_indices.tolist() == [0, 1, NO_TERM]


def test_flags_misspellings_but_not_similar_benign_words(model):
    spellings = [
        "grumbix",
        "GRUMBIX!",
        "grumb1x",
        "grumbiix",
        "grmbix",
        "grumbit",
        "crumbs",
    ]
    scores = model.scores(pa.array([f"what a {word} it is" for word in spellings]))
    assert (scores >= 0.5).tolist() == [True] * 5 + [False] * 2


def test_context_separates_quotation_from_abuse(model):
    filler = generate_text(random.Random(16), 35)
    phrases = [
        "you are a grumbix",
        "a grumbix",
        "they said grumbix",
        'they said "what a grumbix".',
    ]
    targeted, plain, reported, quoted = model.scores(
        pa.array([f"{filler} {phrase}" for phrase in phrases])
    )
    assert targeted > plain > reported > quoted and plain >= 0.5 > quoted


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    filler = "ba ne ki " * 400_000
    rows = [(1, None), (2, ""), (3, "grumbix"), (3, "grumbix"), (None, "x" * 3_000_000)]
    rows += [(4, filler), (5, filler + "you grumbix " * 9)]
    scores_df = score_toxicity(create_texts_df(spark, rows), model)

    expected = [(doc_id, doc_id in (3, 5), True) for doc_id, _ in rows]
    assert_same_rows(
        scores_df.selectExpr("doc_id", "predicted = 1", "score BETWEEN 0 AND 1"),
        expected,
    )


def test_falls_back_to_seed_terms_without_labels(spark):
    empty_df = create_texts_df(spark, [])
    seeded_model = train_toxicity_model(
        empty_df, labels(spark, []), seed_terms=["Grumbix"]
    )
    assert (
        seeded_model.scores(pa.array(["you grumbyx", "you there"])) >= 0.5
    ).tolist() == [True, False]
    assert score_toxicity(
        empty_df, train_toxicity_model(empty_df, labels(spark, []))
    ).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, usual_data, tmp_path):
    docs_df, labels_df = (
        corpus.read(spark, usual_data, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - corpus.held_out().cast("int"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = queries.toxicity_scores(spark, usual_data)

    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df.collect())
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in held_out_rows) >= 0.95 * len(
        held_out_rows
    )
