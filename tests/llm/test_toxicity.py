"""Tests for maximal segments against a brute-force reference, and for the toxicity model on injected passages."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stampbook.llm.segments import find_maximal_segments
from stampbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support import collect_sorted_rows

# Made-up words stand in for insults.
INSULTS = ["grumblewort", "grumbleskin", "snork", "blarg"]
CLEAN_WORDS = make_random_text(0, 150).split()


def reference_best_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring positive segment (the shortest on ties), then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *reference_best_segments(scores, start, a),
            (a, b - 1, score),
            *reference_best_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


def make_clean_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(CLEAN_WORDS, k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{make_clean_text(n, 40)} {' '.join(random.Random(n).sample(INSULTS, 3))} {make_clean_text(-n, 40)}"
        for n in range(40)
    ]
    clean_texts = [
        f"{make_clean_text(100 + n, 80)} {INSULTS[n] if n < 4 else ''}"
        for n in range(160)
    ]
    duplicate_texts = [f"innocent bystander {toxic_texts[0]}"] * 200
    labels = [(n, int(n < 40 or n >= 200)) for n in range(401)] + [
        (0, 0),
        (41, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(
        spark, enumerate([*toxic_texts, *clean_texts, *duplicate_texts, None])
    )
    return fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1)
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
@settings(deadline=None, max_examples=300)
def test_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b], score) for a, b, score in segments
    ] == reference_best_segments(scores, 0, len(scores))


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(model):
    assert (
        set(model.lexicon.log_odds) == {*INSULTS, "grumb*"}
        and model.lexicon.background < 0
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Snork, blarg — GRUMBLEWORT", "grumbling snork blarg snork"]
    text = f"Éé {make_clean_text(1, 3000)} {passages[0]} {make_clean_text(2, 3000)} {passages[1]}!"
    docs = documents(
        spark,
        [
            (1, "ünï " + make_clean_text(3, 6000)),
            (2, text),
            (3, f"{make_clean_text(4, 6000)} snork"),
        ],
    )
    clean, toxic, single_insult = score_toxicity(docs.coalesce(1), model).collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert (
        clean.passages == single_insult.passages == []
        and 0 < clean.score <= single_insult.score < 0.5 < toxic.score <= 1
    )


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [*make_edge_case_rows(), (None, "snork blarg snork"), (3, "blarg " * 5000)],
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        documents(spark, make_edge_case_rows())
    )


def test_model_is_robust_to_one_mislabelled_text(spark):
    texts = [
        f"{make_clean_text(n, 60)} {'snork blarg' if n < 30 else ''}"
        for n in range(120)
    ] + ["snork " * 500]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 30) AS toxic"))
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [
        (doc_id,) for doc_id in range(30, 120)
    ]


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, empty_df.selectExpr("doc_id", "1 AS toxic"))
    assert drop_toxic(documents(spark, [(1, "snork")]), model).count() == 1
    assert score_toxicity(empty_df, model).collect() == []
