"""Tests for the byte-level word kernels against regex- and tuple-based reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stampbook.llm.tasks import slices_by_size, pre_aggregate, slice_by_groups
from stampbook.llm.words import Words
from tests.llm.support import reference_words

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aAb \n\x00é😀", "longerword"]), max_size=30).map(
        "".join
    ),
    max_size=6,
)


def first_occurrence_indices(values: list) -> list[int]:
    return [values.index(value) for value in values]


@given(TEXTS)
@settings(deadline=None)
def test_word_and_shingle_encodings_match_reference(texts):
    words = Words.between_blanks(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [reference_words(text, lower=True) for text in texts]
    word_ids, vocabulary = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]
    assert words.counts.tolist() == list(map(len, expected))
    shingles = [
        doc_words[start : start + 5]
        for doc_words in expected
        for start in range(max(len(doc_words) - 4, bool(doc_words)))
    ]
    assert first_occurrence_indices(
        words.shingle_hashes(5)[0].tolist()
    ) == first_occurrence_indices(shingles)
    assert first_occurrence_indices(
        words.shingle_numbers(5)[0].tolist()
    ) == first_occurrence_indices(shingles)


def test_alphanumeric_words_ignore_unicode_case_and_punctuation():
    word_ids, vocabulary = Words.alphanumeric(
        pa.array(["“Ünï”—code!! x_2 Я"])
    ).numbered()
    assert vocabulary.take(word_ids).to_pylist() == ["ünï", "code", "x", "2", "я"]


def test_slices_by_size_does_not_split_rows():
    assert list(slices_by_size(pa.array([4, 4, 4, 50, None, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_groups_are_not_split_at_batch_boundaries():
    batches = [
        pa.record_batch({"key": keys, "text": ["x"] * len(keys)})
        for keys in ([1, 1], [1, 2], [2], [3, 4])
    ]
    actual = [
        (rows["key"].to_pylist(), offsets.tolist())
        for rows, offsets in slice_by_groups(batches, ["key"])
    ]
    assert actual == [([1, 1, 1], [0, 3]), ([2, 2, 3], [0, 2, 3]), ([4], [0, 1])]


def test_pre_aggregate_sums_across_batches():
    batches = [
        pa.record_batch({"word": ["a", "b"], "n": [1, 2]}),
        pa.record_batch({"word": ["a"], "n": [5]}),
    ]
    assert [batch.sort_by("word").to_pydict() for batch in pre_aggregate(batches)] == [
        {"word": ["a", "b"], "n": [6, 2]}
    ]
