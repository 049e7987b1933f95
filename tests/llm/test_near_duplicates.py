"""Test similarity sketches against their definition, and duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from stampbook.llm.arrays import sizes_to_bounds, mix64, generate_seeds
from stampbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stampbook.llm.sketching import sketch_sets
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    make_random_text,
    reference_shingles,
    reference_words,
)
from tests.support import collect_sorted_rows


def reference_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        reference_shingles(reference_words(text, lower=True)) for text in texts
    ]
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            group_ids[i] != group_ids[j]
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


@pytest.mark.parametrize("elements", [1, 3, 40, 2000])
def test_sketch_matches_reference_that_runs_all_rounds(elements):
    num_bins, values = 32, generate_seeds(elements)
    expected = [1 << 64] * num_bins
    for round_index, salt in enumerate(generate_seeds(2 * num_bins)):
        for hashed in mix64(values ^ salt).tolist():
            bin_index = (
                (hashed & 0xFFFFFF) * num_bins >> 24
                if round_index < num_bins
                else round_index - num_bins
            )
            expected[bin_index] = min(
                expected[bin_index], round_index << 48 | hashed >> 16
            )
    assert (
        sketch_sets(values, np.array([0, 0, elements]), num_bins)[1].tolist()
        == expected
    )


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketch_estimates_jaccard_similarity_across_set_sizes(union):
    values = np.random.default_rng(0).integers(
        1 << 63, size=(100, union), dtype=np.uint64
    )
    subsets = values[:, : union * 4 // 5]
    full_sketches, subset_sketches = (
        sketch_sets(sets.ravel(), sizes_to_bounds(np.full(100, sets.shape[1])), 256)
        for sets in (values, subsets)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.01)
        and estimates.std() < 1.2 * (0.8 * 0.2 / 256) ** 0.5
    )


def test_transitive_matches_duplicates_and_threshold_boundary(spark):
    base_text = make_random_text(1, 200)
    words = make_random_text(2, 104).split()
    edit_chain = [
        replace_words(base_text, range(10, 10 + 20 * steps, 10))
        for steps in (3, 0, 2, 1)
    ]
    boundary_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[-88:])]
    texts = [*edit_chain, *boundary_texts, base_text.upper().replace(" ", "\n\t")]
    texts += ["a b", "A  b", "b a", "É", "é", None, None, "", " "]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, enumerate(texts)), SimilarityConfig(0.85))
    )
    assert actual == reference_duplicate_groups(texts, 85)
    assert [row[2] for row in actual] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        0,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
        15,
        16,
    ]


def test_finds_all_matches_when_buckets_exceed_block_size(spark):
    rng = random.Random(0)
    base_text = make_random_text(3, 120)
    passage = make_random_text(4, 80)
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(2, 4)), f"v{i % 3}")
        for i in range(150)
    ]
    texts += [
        f"{passage} {make_random_text(100 + i // 2, 12 + i % 2)}" for i in range(60)
    ] + [texts[0]] * 30
    rng.shuffle(texts)
    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(block_shingles=600)
    )
    assert collect_sorted_rows(actual) == reference_duplicate_groups(texts, 80)


def test_finds_matches_missed_by_hub_and_adjacent_block_comparisons(spark):
    """All texts reuse the same few passages, so near-duplicates only share buckets with many other documents."""
    rng = random.Random(1)
    passages = [make_random_text(200 + i, 40) for i in range(24)]
    samples = [rng.sample(passages, 13) for _ in range(50)]
    texts = [
        " ".join(subset) for sample in samples for subset in (sample[1:], sample[:-1])
    ]
    actual = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(band_rows=1, block_shingles=1000),
    )
    assert (
        collect_sorted_rows(actual) == reference_duplicate_groups(texts, 80)
        and actual.filter("kept").count() <= 50
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (60, make_random_text(-2, 60)),
        (None, make_random_text(-2, 60)),
    ]
    expected = [row for row in dict.fromkeys(rows) if row[0] != 60]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_sorted_rows(documents(spark, expected))


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
