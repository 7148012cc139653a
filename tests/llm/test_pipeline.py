"""Test the pipeline on a synthetic corpus seeded with toxic text, duplicates and benchmark items."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from carelens.llm import corpus
from carelens.llm.relational import stored
from carelens.llm.token_files import read_token_files
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            create_small_df(spark, tables.get(name, []), schema)
        )
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def count_doc_ids(docs_df):
    return Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())


def test_each_stage_drops_exactly_its_injected_rows(spark, tmp_path):
    rng = random.Random(18)
    item = generate_text(rng, 25)
    clean = [generate_text(rng, 120) for _ in range(150)]
    near_duplicate = apply_random_edits(rng, clean[2], 1)
    injected = {
        "toxicity": [
            (200 + n, f"{generate_text(rng, 60)} you grumbix") for n in range(30)
        ],
        "near_duplicates": [
            (0, clean[0]),
            (300, clean[1].upper()),
            (301, near_duplicate),
        ],
        "decontamination": [(400, f"{generate_text(rng, 60_000)} {item}"), (401, item)],
    }
    texts = [
        *enumerate(clean),
        (150, None),
        (151, ""),
        (None, "no id"),
        *sum(injected.values(), []),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, None, "rare" if n in range(10) else None, None)
            for n, text in texts
        ],
        labels=[
            (doc_id, int(doc_id >= 200)) for doc_id in (*range(150), *range(200, 220))
        ],
        benchmark=[(1, item)],
    )

    docs_df = corpus.read(spark, data_dir, "documents")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == [*injected, "mixing", "token_files"]
    for name, rows_to_drop in injected.items():
        expected = count_doc_ids(docs_df) - Counter(
            doc_id for doc_id, _ in rows_to_drop
        )
        docs_df = stored(
            stages[name](spark, with_conflicting_columns(docs_df), data_dir), name
        )
        assert (
            docs_df.columns == list(corpus.DOCUMENT_COLUMNS)
            and count_doc_ids(docs_df) == expected
        )

    mixed_df = stored(
        stages["mixing"](spark, with_conflicting_columns(docs_df), data_dir), "mixing"
    )
    counts = count_doc_ids(mixed_df)
    assert mixed_df.columns == docs_df.columns
    assert [counts[doc_id] for doc_id in range(10)] == [
        3
    ] * 10 and counts.total() == len(clean)
    assert (
        count_doc_ids(
            stages["token_files"](spark, with_conflicting_columns(mixed_df), data_dir)
        )
        == counts
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    assert_same_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path), folder), []
    )
    assert read_token_files(spark, folder).isEmpty()
