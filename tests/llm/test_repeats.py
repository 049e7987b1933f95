"""Test longest previous factors and substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stampbook.llm import repeats
from stampbook.llm.arrays import flatten_bytes
from stampbook.llm.repeats import deduplicate_substrings
from stampbook.llm.suffixes import previous_factors, sort_suffixes
from stampbook.llm.tasks import map_batches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import collect_sorted_rows


def reference_remove_repeats(
    texts: list[str | None], min_length: int, keep_first: bool
) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    seen, rows = set(), []
    for doc_id, data in enumerate(encoded):
        removal_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[start : start + min_length] = [True] * min_length
            seen.add(window)
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                [{"start": span[0], "end": span[-1] + 1} for span in spans],
                remaining_bytes,
            )
        )
    return rows


@given(st.text("ab\x00", min_size=8, max_size=60))
@settings(deadline=None)
def test_longest_previous_factors(text):
    data, depth = text.encode(), 8
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    factors, sources = previous_factors(suffix_array, lcp, shortest=1)
    for start, factor, source in zip(
        suffix_array, factors, suffix_array.take(sources, mode="clip"), strict=True
    ):
        match_lengths = [
            len(commonprefix([data[start : start + depth], data[previous_start:]]))
            for previous_start in range(start)
        ]
        assert factor == max(match_lengths, default=0) and (
            not factor or match_lengths[source] == factor
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_duplicates_overlaps_and_min_length_boundary(spark, keep_first):
    long_text = make_random_text(1, 7000)
    passage = make_random_text(2, 100)
    texts = [
        long_text,
        replace_words(long_text, range(0, 7000, 37)),
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        passage[300:499],
    ]
    texts += [
        passage[300:499],
        make_random_text(3, 60) * 2,
        passage[:100],
        passage[100:200],
        "é" * 150,
        "ab" * 101,
        *EDGE_CASE_TEXTS,
    ]
    actual = deduplicate_substrings(
        documents(spark, enumerate(texts)),
        keep_first=keep_first,
        whole_characters=False,
    )
    assert collect_sorted_rows(actual) == reference_remove_repeats(
        texts, 200, keep_first
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_finds_all_repeats_in_oversized_buckets(spark, keep_first):
    rng = random.Random(0)
    texts = [
        f"{make_random_text(n, 2)} a line they all have{rng.choice('.!?')} {make_random_text(-n, 2)}"
        for n in range(120)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=80)) for _ in range(40)] + [
        make_random_text(9, 8)
    ] * 80
    rng.shuffle(texts)
    actual = deduplicate_substrings(
        documents(spark, enumerate(texts)), 24, keep_first, bucket_bytes=24 * 40
    )
    assert collect_sorted_rows(actual) == reference_remove_repeats(
        texts, 24, keep_first
    )


@given(
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=4),
    st.integers(1, 40),
    st.randoms(),
)
@settings(deadline=None)
def test_suffix_matching_agrees_with_brute_force_on_identical_runs_and_periodic_text(
    phrases, depth, rng
):
    texts = [
        "".join(rng.choice(phrases) * rng.randint(1, 9) for _ in range(3)).ljust(depth)
        for _ in range(4)
    ]
    windows = [
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    is_duplicate, is_source = repeats._match_suffixes(
        *flatten_bytes(pa.array(texts)), depth, rng.randint(1, depth)
    )
    assert is_duplicate.tolist() == [
        windows.index(window) < i for i, window in enumerate(windows)
    ]
    assert (is_duplicate | is_source).tolist() == [
        windows.count(window) > 1 for window in windows
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        repeats, "prefix_hashes", lambda data, depth: np.zeros(len(data), np.uint64)
    )
    passage = make_random_text(5, 100)[:200]
    is_duplicate, is_source = repeats._match_suffixes(
        *flatten_bytes(pa.array([f"<{passage}>", f"[{passage}]"])), 200, 40
    )
    assert np.flatnonzero(is_duplicate).tolist() == [4] and np.flatnonzero(
        is_source
    ).tolist() == [1]


def test_shuffle_size_and_sort_work_are_bounded_for_duplicate_passages(
    spark, monkeypatch
):
    shuffled_bytes = spark.sparkContext.accumulator(0)
    num_sorted_suffixes = spark.sparkContext.accumulator(0)

    def spy_sort_suffixes(data, starts, depth):
        num_sorted_suffixes.add(len(starts))
        return sort_suffixes(data, starts, depth)

    def spy_map_batches(kernel, rows, result):
        def spy_kernel(batches):
            with pytest.MonkeyPatch.context() as executor_patch:
                executor_patch.setattr(repeats, "sort_suffixes", spy_sort_suffixes)
                for output_batch in kernel(batches):
                    shuffled_bytes.add(
                        len(flatten_bytes(output_batch["text"])[0])
                        if "text" in output_batch.schema.names
                        else 0
                    )
                    yield output_batch

        return map_batches(spy_kernel, rows, result)

    monkeypatch.setattr(repeats, "map_batches", spy_map_batches)
    texts = [
        f"{make_random_text(-n, 5)} {make_random_text(100 + n % 2, 2000)} {make_random_text(200 + n, 5)}"
        for n in range(12)
    ]
    actual = deduplicate_substrings(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(actual) == reference_remove_repeats(
        texts, 200, keep_first=True
    )
    input_bytes = sum(map(len, texts))
    assert 0 < num_sorted_suffixes.value < 0.1 * input_bytes
    assert shuffled_bytes.value < 1.5 * input_bytes


def test_edge_case_rows_and_utf8_character_boundaries(spark):
    shared_text = make_random_text(4, 60)
    rows = [
        *make_edge_case_rows(),
        (70, f"é{shared_text}é"),
        (71, f"©{shared_text}è"),
        (None, shared_text),
    ]
    actual = collect_sorted_rows(
        deduplicate_substrings(documents(spark, rows)), "doc_id", "n_removed", "kept"
    )
    assert len(actual) == len(rows)
    modified_rows = [row for row in actual if row[1]]
    assert modified_rows == [
        (6, 2999, b"x"),
        (71, len(shared_text), "©è".encode()),
        (None, len(shared_text), b""),
    ]


def test_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
