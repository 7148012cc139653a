"""Test the Jaccard similarity join against an all-pairs comparison of synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from carelens.llm import jaccard_join, queries
from carelens.llm.jaccard_join import (
    remove_near_duplicates,
    similar_groups,
    similar_pairs,
)
from carelens.llm.segments import Similarity
from carelens.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    find_connected_components,
)
from tests.llm.made_up import apply_random_edits, generate_text, create_texts_df


@pytest.fixture(scope="module")
def texts():
    """Generate variable-length pairs around the threshold, chains, clusters and boilerplate."""
    rng = random.Random(12)
    samples = []
    boilerplate = generate_text(rng, 60)
    cluster_base = generate_text(rng, 90)
    for size in [*range(3, 60), *range(60, 400, 9)]:
        text = generate_text(rng, size)
        samples += [
            text,
            apply_random_edits(rng, text, size // 45),
            f"{text} {generate_text(rng, size // 5)}",
        ]
        samples += [
            " ".join(text.split()[size // 7 :]),
            f"{boilerplate} {generate_text(rng, size // 4)}",
        ]
    for _ in range(40):
        samples += [apply_random_edits(rng, samples[-1], 2)]
    samples += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(150)
    ]
    rng.shuffle(samples)
    return samples


def build_shingle_sets(texts, width):
    tokenized = (text.split() for text in texts)
    return [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)}
        for w in tokenized
    ]


def links(shingle_sets, threshold):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if intersection_size := len(left & right):
            union_size = len(left) + len(right) - intersection_size
            if Fraction(intersection_size, union_size) >= Fraction(str(threshold)):
                yield a, b, intersection_size, union_size


@pytest.mark.usefixtures("no_broadcasts")
def test_groups_match_all_pairs_comparison(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    sets = build_shingle_sets(texts, 5)
    components = find_connected_components(
        range(len(sets)), (pair[:2] for pair in links(sets, 0.8))
    )
    expected = [
        (i, len(sets[i]), min_id, sets.index(sets[i])) for i, min_id, _ in components
    ]
    assert_same_rows(similar_groups(create_texts_df(spark, enumerate(texts))), expected)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.5)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, texts, width, threshold):
    sets = build_shingle_sets(texts, width)
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    expected = [
        pair for pair in links(sets, threshold) if set(pair[:2]) <= set(canonical_ids)
    ]

    docs_df = create_texts_df(spark, enumerate(texts))
    pairs_df, classes_df = similar_pairs(docs_df, Similarity(width, threshold))
    assert_same_rows(pairs_df, expected)
    assert_same_rows(classes_df.select("doc_id", "class_id"), enumerate(canonical_ids))


def test_deduplication_keeps_edge_case_rows_and_one_row_per_group(spark):
    long_text = generate_text(random.Random(13), 400_000)
    retained = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a B"),
        (6, "é"),
        (7, "É"),
    ]
    retained += [(8, "a\xa0b"), (9, long_text), (None, "a B"), (None, "a B")]
    duplicates = [
        (5, "a B"),
        (5, "z"),
        (10, "\tA\r\nb\x0b"),
        (11, f"{long_text} and more"),
    ]

    deduplicated_df = remove_near_duplicates(
        create_texts_df(spark, duplicates + retained)
    )
    assert_same_rows(deduplicated_df, create_texts_df(spark, retained).collect())


def test_handles_empty_input(spark):
    assert similar_groups(create_texts_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_brute_force_sql(spark, usual_data):
    result_df = queries.near_duplicate_groups(spark, usual_data)
    assert_matches_sql(result_df, NEAR_DUPLICATE_GROUPS_SQL, usual_data)
