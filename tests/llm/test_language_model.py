"""Test the lattice against exhaustive segmentation, and document scores against a count-based reference."""

from collections import Counter
from collections.abc import Iterator
from math import log, log10, prod

import numpy as np
import pyarrow as pa
import pytest

from stampbook.llm.corpus import in_fold, read_table
from stampbook.llm.language_model import fit_language_model, score_documents
from stampbook.llm.lattice import Lattice, read_pieces
from stampbook.llm.tokenizing import tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, reference_words
from tests.support import collect_sorted_rows

TOKEN_PROBABILITIES = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.1,
    b" a": 0.15,
    b"ab": 0.2,
    b"aba": 0.05,
}
TOKEN_PROBABILITIES |= {b"\xc3": 0.1, b"\xa9": 0.05, b"b a": 0.05}


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_path("piece_bpe_32k.model")


def segmentations(data: bytes) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for piece in filter(data.startswith, TOKEN_PROBABILITIES):
        yield from ([piece, *rest] for rest in segmentations(data[len(piece) :]))


def test_marginals_and_expected_counts_sum_over_all_segmentations():
    word_counts = {"ababab": 3, "a": 1, "béa": 2}
    lattice = Lattice(
        list(TOKEN_PROBABILITIES), np.log(list(TOKEN_PROBABILITIES.values()))
    )
    expected_counts = Counter()
    marginals = []
    for word, count in word_counts.items():
        paths = [
            (path, prod(map(TOKEN_PROBABILITIES.get, path)))
            for path in segmentations(f" {word}".encode())
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                expected_counts[piece] += count * probability / marginals[-1]
    assert lattice.log_marginals(pa.array(word_counts)) == pytest.approx(
        np.log(marginals)
    )
    actual = lattice.expected_uses(
        pa.array(word_counts), np.array(list(word_counts.values()))
    )
    assert actual == pytest.approx(
        [expected_counts[piece] for piece in TOKEN_PROBABILITIES]
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(
        list(TOKEN_PROBABILITIES), np.log(list(TOKEN_PROBABILITIES.values()))
    )
    assert lattice.log_marginals(pa.array(["b" * 5000])) == pytest.approx(
        [5001 * log(0.1)]
    )


def test_vocabulary_sums_to_one_and_covers_every_byte(vocabulary):
    pieces = read_pieces(vocabulary)
    assert sum(pieces.values()) == pytest.approx(1) and all(
        bytes([byte]) in pieces for byte in range(256)
    )


def test_scores_edge_case_rows_with_most_words_looked_up_by_join(spark, vocabulary):
    train_rows = [*make_edge_case_rows(), (90, "a A b a É")]
    token_counts = Counter(
        token
        for _, text in train_rows
        for token in [*reference_words(text, lower=True), None]
    )
    model = fit_language_model(documents(spark, train_rows), vocabulary, rounds=1)
    assert np.exp([*model.log_probabilities, model.log_end]).sum() == pytest.approx(1)
    lattice = Lattice(model.pieces, model.log_probabilities)

    def reference_scores(text: str | None) -> tuple:
        words = reference_words(text, lower=True)
        frequencies = [token_counts[token] for token in [*words, None]]
        base_score = sum(
            log10((count + 1) / (model.tokens + len(token_counts) + 1))
            for count in frequencies
        )
        score = (
            lattice.log_marginals(pa.array(words, pa.string())).sum() + model.log_end
        ) / log(10)
        return len(frequencies), np.count_nonzero(frequencies), score, base_score

    rows = [*train_rows, (91, "a unseen9 é")]
    scores = score_documents(documents(spark, rows), model, frequent_words=5)
    assert model.tokens == token_counts.total()
    expected = sorted(reference_scores(text) for _, text in rows)
    assert np.array(
        collect_sorted_rows(scores, "n_tokens", "n_known", "score", "base_score")
    ) == pytest.approx(np.array(expected))


def test_fitting_improves_held_out_likelihood(spark, small, vocabulary):
    docs = read_table(spark, small, "documents")
    is_held_out = in_fold(2, of=7)
    models = (
        fit_language_model(docs.filter(~is_held_out), vocabulary, rounds)
        for rounds in (0, 2)
    )
    before, after = (
        score_documents(docs.filter(is_held_out), model)
        .groupBy()
        .sum("score")
        .first()[0]
        for model in models
    )
    assert before < 1.2 * after < 0


def test_empty_training_or_scoring_input(spark, vocabulary):
    model = fit_language_model(documents(spark, []), vocabulary, rounds=1)
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), model), "n_known", "base_score"
    ) == [(0, 0.0)]
    assert score_documents(documents(spark, []), model).collect() == []
