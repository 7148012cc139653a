"""Test language identification against a byte-level PPM reference and on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from carelens.llm import batches, corpus, queries
from carelens.llm.language import identify_languages, train_language_model
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    SYLLABLES,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "plain": SYLLABLES,
    "rough": ("schö", "krz", "ußt", "ña", "ba", "\U0001d4b3"),
}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(1)
    return [
        (lang, generate_text(rng, 60, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(5)
    ]


def compute_code_length(train_texts, text, order):
    def iter_contexts(sample):
        data = b"\xff" * order + sample.encode()
        for i in range(order, len(data)):
            yield data[i], [data[i - length : i] for length in range(order, -1, -1)]

    counts, bits = defaultdict(Counter), 0
    for byte, contexts in (
        entry for sample in train_texts for entry in iter_contexts(sample)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for context in contexts:
            seen = {
                symbol: n
                for symbol, n in counts[context].items()
                if symbol not in excluded
            }
            if seen:
                bits -= math.log2(
                    seen.get(byte, len(seen)) / (sum(seen.values()) + len(seen))
                )
            if byte in seen:
                break
            excluded |= seen.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference_across_slices(spark, samples, order, monkeypatch):
    model = train_language_model(
        create_labelled_df(spark, [*samples, (None, "x"), ("none", None)]), order
    )
    texts = [
        "",
        "b",
        samples[0][1],
        "",
        "bane schöña ?! \0 中",
        samples[-1][1][::-1],
        "",
    ]
    monkeypatch.setattr(batches, "SLICE_BYTES", 50)

    assert list(model.trees) == list(SYLLABLES_BY_LANGUAGE)
    for lang, bits in zip(
        SYLLABLES_BY_LANGUAGE, model.code_lengths(pa.array(texts)).T, strict=True
    ):
        train_texts = [text for label, text in samples if label == lang]
        assert bits == pytest.approx(
            [compute_code_length(train_texts, text, order) for text in texts]
        )


@pytest.mark.parametrize("max_nodes", [100, 100_000])
def test_handles_edge_cases_and_scores_long_text_without_truncation(
    spark, samples, max_nodes
):
    model = train_language_model(
        create_labelled_df(spark, samples), max_nodes=max_nodes
    )
    long_text = f"{samples[0][1]} " * 1_000 + f"{samples[-1][1]} " * 6_000
    rows = [
        (1, None),
        (2, ""),
        (3, "1+3!"),
        (None, "kilo"),
        (4, "ña"),
        (4, "ña"),
        (5, long_text),
    ]
    result_df = identify_languages(create_texts_df(spark, rows), model)

    languages = ["und", "und", "und", "plain", "rough", "rough", "rough"]
    expected = [
        (row[0], lang, lang != "und") for row, lang in zip(rows, languages, strict=True)
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "lang_pred", "score BETWEEN 0.9 AND 1"), expected
    )


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("order", [1, 6])
def test_non_broadcast_model_keeps_all_ngrams(spark, samples, order):
    duplicates = [("twin", text) for lang, text in samples if lang == "plain"]
    model = train_language_model(
        create_labelled_df(spark, samples + duplicates), order, max_nodes=30
    )
    texts = ["b", samples[0][1], "bane schöña ?! \0 中", samples[-1][1][::-1]]
    predictions = identify_languages(
        create_texts_df(spark, [*enumerate(texts)] * 2), model
    ).collect()

    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        text = texts[row.doc_id]
        bits, lang = min(
            (
                compute_code_length(
                    [sample for label, sample in samples if label == lang], text, order
                ),
                lang,
            )
            for lang in SYLLABLES_BY_LANGUAGE
        )
        assert row.lang_pred == lang
        assert row.bits_per_byte == pytest.approx(bits / len(text.encode()), rel=1e-9)


def test_non_broadcast_model_handles_texts_without_ngrams(spark, samples):
    model = train_language_model(create_labelled_df(spark, samples), max_nodes=1)
    result_df = identify_languages(
        create_texts_df(spark, [(1, ""), (2, None)]).coalesce(1), model
    )
    assert_same_rows(result_df, [(1, "und", 0, None), (2, "und", 0, None)])
    assert identify_languages(create_texts_df(spark, []), model).isEmpty()


def test_breaks_language_ties_alphabetically(spark):
    model = train_language_model(
        create_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    result_df = identify_languages(create_texts_df(spark, [(1, "some")]), model)
    assert_same_rows(result_df.select("lang_pred", "score"), [("a", 0.5)])


def test_handles_empty_inputs(spark):
    model = train_language_model(create_labelled_df(spark, []))
    assert identify_languages(create_texts_df(spark, []), model).isEmpty()
    assert identify_languages(create_texts_df(spark, [(1, "a")]), model).first() == (
        1,
        "und",
        0,
        None,
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, usual_data, tmp_path
):
    docs_df = corpus.read(spark, usual_data, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(corpus.held_out(), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )

    assert len(rows) == docs_df.count() and not any(
        row.lang_pred == "xx" for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(correct) >= 0.95 * len(correct)
