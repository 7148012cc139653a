"""Test benchmark leak detection against a brute-force sliding-window search on synthetic data."""

import math
import random
import re
from collections import Counter

import pytest

from carelens.llm import decontamination, corpus, queries
from carelens.llm.decontamination import (
    PASSAGE_SHINGLES,
    LeakSearchConfig,
    find_leaks,
    flag_leaks,
    remove_leaks,
    join_within_radius,
)
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.made_up import apply_random_edits, generate_text, create_texts_df


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text):
    words = tokenize_words(text)
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def compute_max_window_similarities(texts, items):
    """Yield the maximum windowed weighted Jaccard similarity of each overlapping text-item pair."""
    bags = [Counter(shingles(item)) for item in items]
    item_freq = Counter(shingle for bag in bags for shingle in bag)

    def weight(bag):
        idf = (
            math.ceil(100 * math.log1p(len(items) / max(item_freq[s], 1))) for s in bag
        )
        return sum(map(math.prod, zip(idf, bag.values(), strict=True)))

    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, bag in enumerate(bags):
            if not bag.keys().isdisjoint(doc_shingles):
                windows = (
                    Counter(doc_shingles[i : i + bag.total()])
                    for i in range(len(doc_shingles))
                )
                yield doc_id, item_id, max(
                    weight(bag & w) / weight(bag | w) for w in windows
                )


def benchmark(spark, rows):
    return create_texts_df(spark, rows, "item_id")


@pytest.mark.parametrize(("radius", "blocks"), [(14, 5), (3, 4)])
def test_hamming_radius_join_matches_brute_force(spark, radius, blocks):
    def to_signed(bits):
        return int.from_bytes(bits.to_bytes(8), signed=True)

    rng = random.Random(6)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % (radius + 3)))
        for n in range(900)
    )
    probes = {rng.choice(fingerprints) ^ mask for mask in masks}
    expected = [
        (a, b) for a in probes for b in fingerprints if (a ^ b).bit_count() <= radius
    ]

    result_df = join_within_radius(
        create_small_df(
            spark, [(1, to_signed(fp)) for fp in probes], "size int, fingerprint long"
        ),
        create_small_df(
            spark,
            [(1, to_signed(fp)) for fp in fingerprints],
            "size int, item_print long",
        ),
        LeakSearchConfig(radius=radius, blocks=blocks),
    )
    assert_same_rows(
        result_df.select("fingerprint", "item_print"),
        (map(to_signed, pair) for pair in expected),
    )


@pytest.mark.usefixtures("without_python", "no_broadcasts")
def test_detects_verbatim_and_edited_items_with_exact_similarity(spark):
    rng = random.Random(7)
    prefix = generate_text(rng, 9)
    items = [
        f"{prefix} {generate_text(rng, size)}" for size in (6, 20, 20, 50, 90, 140)
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 30]))} {apply_random_edits(rng, item, num_edits)} {generate_text(rng, suffix_len)}"
        for item in items
        for num_edits in (0, 1, 2, 5)
        for suffix_len in (0, 25)
    ]
    texts += [
        f"{generate_text(rng, PASSAGE_SHINGLES - 9)} {items[3].upper().replace(' ', ',  ')}"
    ]
    texts += [f"{items[0]} {items[1]} {items[0]}", prefix, generate_text(rng, 200)]

    expected = [
        row for row in compute_max_window_similarities(texts, items) if row[2] >= 0.8
    ]
    assert sum(similarity < 1 for *_, similarity in expected) >= 10
    leaks_df = find_leaks(
        create_texts_df(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_edge_case_rows_are_checked_independently(spark):
    rng = random.Random(8)
    item = generate_text(rng, 20)
    items_df = benchmark(
        spark, [(2, item), (1, item), (1, item), (3, None), (4, "?"), (5, "xq zq")]
    )
    clean = [(1, None), (2, ""), (3, "clean"), (None, "xq")]
    contaminated = [
        (3, item),
        (None, item),
        (4, item),
        (4, item),
        (5, f"{generate_text(rng, 150_000)} {item}"),
    ]
    docs_df = create_texts_df(spark, [*clean, *contaminated, (6, "a Xq, zq!")])

    expected = [(doc_id, False, 0, None, 0) for doc_id, _ in clean] + [
        (6, True, 1, 5, 1)
    ]
    expected += [(doc_id, True, 2, 1, 1) for doc_id, _ in contaminated]
    assert_same_rows(flag_leaks(docs_df, items_df), expected)
    assert_same_rows(
        remove_leaks(docs_df, items_df), create_texts_df(spark, clean).collect()
    )


def test_item_longer_than_passage_matches_at_first_occurrence(spark):
    item = generate_text(random.Random(9), 2 * PASSAGE_SHINGLES)
    docs_df = create_texts_df(spark, [(1, f"three words before {item} {item}")])
    leaks_df = find_leaks(docs_df, benchmark(spark, [(None, item)]))
    assert_same_rows(leaks_df, [(1, None, 3, 2 * PASSAGE_SHINGLES, 1)])


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert flag_leaks(create_texts_df(spark, []), benchmark(spark, rows)).isEmpty()
    assert remove_leaks(create_texts_df(spark, rows), benchmark(spark, [])).count() == 1


def test_flags_exactly_the_documents_containing_benchmark_items(spark, usual_data):
    docs_df, items_df = (
        corpus.read(spark, usual_data, name) for name in ("documents", "benchmark")
    )
    phrases = [
        f" {' '.join(tokenize_words(item.text))} " for item in items_df.collect()
    ]
    texts = {
        doc.doc_id: f" {' '.join(tokenize_words(doc.text))} "
        for doc in docs_df.collect()
    }
    expected = {
        doc_id: any(phrase in text for phrase in phrases)
        for doc_id, text in texts.items()
    }

    assert any(expected.values())
    result_df = queries.benchmark_leaks(spark, usual_data).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(result_df, expected.items())


def test_plans_do_not_unroll_fingerprint_into_per_bit_expressions(spark, monkeypatch):
    stored, shift_counts = decontamination.stored, {}

    def stored_spy(df, purpose):
        shift_counts[purpose] = get_physical_plan(df).count("shiftleft")
        return stored(df, purpose)

    monkeypatch.setattr(decontamination, "stored", stored_spy)
    # Synthetic text.
    docs_df = create_small_df(
        spark, [(1, "one two three four five six")], "doc_id long, text string"
    )
    leaks_df = find_leaks(docs_df, docs_df.withColumnRenamed("doc_id", "item_id"))
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), [(1, 1, 1.0)])
    assert 0 < max(shift_counts.values()) < decontamination.FINGERPRINT_BITS
