"""Test source mixing on synthetic rows: targets against iterative redistribution, and mix ratios."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col

from carelens.llm import corpus, queries
from carelens.llm.mixing import mix_sources
from carelens.llm.relational import stored
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import with_conflicting_columns


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            src: budget * weight / sum(weights.values())
            for src, weight in weights.items()
        }
        over_cap = {
            src: 3 * sizes[src]
            for src, share in shares.items()
            if share > 3 * sizes[src]
        }
        if not over_cap:
            return shares | capped
        capped |= over_cap
        weights = {
            src: weight for src, weight in weights.items() if src not in over_cap
        }


def assert_on_target(usage_rows, tolerance):
    sizes, sampled = Counter(), Counter()
    for row in usage_rows:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    assert sampled == pytest.approx(targets, rel=0.005, abs=tolerance)
    for row in usage_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size


def documents(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, source string, text string")
    )


@pytest.mark.usefixtures("without_python", "no_broadcasts")
def test_blocks_are_full_and_every_prefix_matches_target_shares(spark):
    rng = random.Random(17)
    rows = [
        (doc_id, rng.choice("aaaabcd"), rng.randint(1, 90)) for doc_id in range(1_500)
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, source string, tokens int")
    shares = {"a": 0.2, "b": 0.3, "c": 0.5}
    weights_df = create_small_df(spark, shares.items(), "source string, weight double")
    mix = mix_sources(docs_df, col("tokens"), weights_df, share=0.5, block_tokens=32)
    chunks = stored(mix.pieces, "pieces").orderBy("slot", "slot_offset").collect()

    slots, tokens_read = defaultdict(list), Counter()
    for chunk in chunks:
        assert chunk.slot_offset == len(slots[chunk.slot])
        assert chunk.first_token == tokens_read[chunk.doc_id, chunk.epoch]
        slots[chunk.slot] += [rows[chunk.doc_id][1]] * chunk.tokens
        tokens_read[chunk.doc_id, chunk.epoch] += chunk.tokens
    assert list(slots) == list(range(len(slots)))
    assert all(slot == slot[:1] * 32 for slot in slots.values())
    assert sum(n != rows[doc_id][2] for (doc_id, _), n in tokens_read.items()) <= len(
        shares
    )
    for source, share in shares.items():
        running_counts = accumulate(slot[0] == source for slot in slots.values())
        assert (
            max(
                abs(count - share * n)
                for n, count in enumerate(running_counts, start=1)
            )
            < 3
        )


def test_handles_edge_cases_and_exhausted_sources(spark):
    rows = [(doc_id, "big", "w " * 50) for doc_id in range(10, 200)]
    rows += [
        (1, "A", "one\ttwo\xa0words"),
        (2, "blank", None),
        (3, "blank", " "),
        (4, "big", ""),
    ]
    rows += [
        (5, None, "w " * 900),
        (6, "\U0001f3e5", "w " * 400_000),
        (7, "\uff21", "w " * 70_000),
    ]
    usage_df = queries.mix_by_words(
        documents(spark, [*rows, rows[0], (None, "big", "w")])
    ).usage()

    actual = usage_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(row[0] for row in rows)
    assert {row.doc_id: row.size for row in actual if row.doc_id < 5} == {
        1: 2,
        2: 0,
        3: 0,
        4: 0,
    }
    assert_on_target(actual, tolerance=3)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    usage_df = queries.mix_by_words(documents(spark, rows)).usage()
    assert_same_rows(usage_df.select("target", "taken"), [(0, 0)] * len(rows))


def test_source_mix_is_independent_of_partitioning(request, spark, usual_data):
    baseline = queries.source_mix(spark, usual_data).collect()
    assert len(baseline) == corpus.read(spark, usual_data, "documents").count()
    assert_on_target(baseline, tolerance=0)
    request.getfixturevalue("large_plans")
    assert_same_rows(queries.source_mix(spark, usual_data), baseline)
