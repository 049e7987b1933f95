"""Test quality metrics against a pure-Python reference, and policies against hand-computed results."""

import random
from collections import Counter

import pytest

from stampbook.llm.quality import (
    BASE,
    RULES,
    STANDARD,
    STRICT,
    Policy,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
    compare_policies,
    evaluate_rules,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    reference_words,
)
from tests.support import collect_sorted_rows

SAMPLES = [
    make_random_text(1, 60),
    make_random_text(2, 10),
    make_random_text(3, 9),
    make_random_text(4, 20).upper(),
    make_random_text(5, 20).replace(" ", "### "),
    "\n".join([make_random_text(6, 10)] * 3),
]


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Write quality metrics to Parquet with the current rule order reversed, then read them back."""
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    build_quality_metrics(
        documents(spark, enumerate(SAMPLES)), dict(reversed(RULES.items()))
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "A ", "é#\n", " \n", "\r"]
    rows = [
        *make_edge_case_rows(),
        *((100 + size, "".join(rng.choices(fragments, k=size))) for size in range(150)),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_rows(
        build_quality_metrics(documents(spark, rows)), *columns
    )
    assert Counter(actual) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_apply_policy_returns_decisions_and_reasons(ledger):
    assert collect_sorted_rows(apply_policy(ledger), "doc_id", "kept", "reasons") == [
        (0, True, []),
        (1, True, []),
        (2, False, ["too_few_words"]),
        (3, False, ["mostly_capitals"]),
        (4, False, ["many_symbols"]),
        (5, False, ["repeated_windows", "duplicate_lines"]),
    ]


def test_ablation_distinguishes_decisive_from_redundant_rules(ledger):
    counts_by_rule = {
        rule: tuple(counts)
        for rule, *counts in collect_sorted_rows(ablate_rules(ledger))
    }
    assert list(counts_by_rule) == sorted(STANDARD.rules)
    assert counts_by_rule["too_few_words"] == (1, 1, 3)
    assert counts_by_rule["duplicate_lines"] == (1, 0, 2)
    assert counts_by_rule["long_words"] == (0, 0, 2)


def test_compare_policies_counts_documents_by_outcome(ledger):
    assert collect_sorted_rows(compare_policies(ledger, BASE, STRICT)) == [
        (False, False, 2),
        (True, False, 3),
        (True, True, 1),
    ]


def test_new_rule_can_be_evaluated_from_stored_metrics(ledger):
    policy = Policy("brief", 1, ("wordy",))
    with pytest.raises(ValueError, match="wordy"):
        apply_policy(ledger, policy)
    decisions = apply_policy(evaluate_rules(ledger, {"wordy": "n_words > 20"}), policy)
    assert collect_sorted_rows(decisions.filter("NOT kept"), "doc_id", "policy") == [
        (0, "brief/1"),
        (5, "brief/1"),
    ]


def test_empty_input(spark):
    assert {
        row[1:]
        for row in collect_sorted_rows(
            ablate_rules(build_quality_metrics(documents(spark, [])))
        )
    } == {(0, 0, 0)}
