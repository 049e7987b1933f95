"""Document scoring by marginal probability under a subword unigram language model (Kudo, 2018).

The model samples pieces independently from an existing vocabulary until it emits the end token. A text's probability
is the sum over all its segmentations. Pieces never span whitespace, so this sum factorises over words, and each word's
lattice is summed with the forward algorithm. The vocabulary's scores are the initial values and the prior for a few
rounds of expectation maximisation (EM) on the corpus word counts; the set of pieces stays fixed.

The same counts provide a baseline: a word-level unigram model with add-one smoothing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.arrays import sizes_to_bounds, count_per_group, group_indices
from stampbook.llm.lattice import Lattice, read_pieces
from stampbook.llm.tasks import (
    map_batches,
    map_column,
    slice_batches,
    materialise,
    to_struct_array,
    pre_aggregate,
)
from stampbook.llm.words import Words
from stampbook.operators.joins import lookup_join
from stampbook.sinks.files import Location
from stampbook.sinks.work import scratch_folder

MAX_FREQUENT_WORDS = 300_000
"""The maximum number of frequent words (up to 64 bytes each) to broadcast. All others are looked up with a join."""

_MAX_FREQUENT_WORD_LENGTH = 64
# The end-of-text token is the empty string, which cannot collide with any other token.
_END_TOKEN = ""
_SUMS_SCHEMA = "n_words long, n_known long, log_counts double, log_marginal double, others array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the training ``word``/``count`` table, corpus totals and piece log-probabilities."""

    words: DataFrame
    tokens: int
    distinct_tokens: int
    documents: int
    pieces: list[bytes]
    log_probabilities: np.ndarray
    log_end: float


def fit_language_model(
    docs: DataFrame,
    vocabulary_file: str,
    rounds: int = 3,
    prior_weight: float = 1000.0,
    folder: Location | None = None,
) -> LanguageModel:
    """Write word counts for ``text`` to ``folder`` (default: a new work folder) and fit piece probabilities to them.

    Text is split on ASCII whitespace, with A-Z lowercased. Every row adds one end token, including null and duplicate
    rows. The vocabulary's scores act as a prior worth ``prior_weight`` pseudo-counts. They are used unchanged if
    ``rounds`` is 0 or the input is empty.
    """
    partial_counts = map_batches(
        _count_tokens, docs.select("text"), "word string, count long"
    )
    counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), folder
    )
    end_count = F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count")))
    n_tokens, n_distinct, n_docs = (
        n or 0 for n in counts.select(F.sum("count"), F.count("*"), end_count).first()
    )
    words = counts.filter(F.col("word") != _END_TOKEN)

    scores = read_pieces(vocabulary_file)
    pieces = list(scores)
    prior = np.array([*scores.values(), 1 / len(scores)])
    probs = prior / prior.sum()
    for _ in range(rounds):
        piece_counts = (
            np.append(
                _expected_piece_counts(words, Lattice(pieces, np.log(probs[:-1]))),
                n_docs,
            )
            + prior_weight * prior
        )
        probs = piece_counts / piece_counts.sum()
    return LanguageModel(
        words, n_tokens, n_distinct, n_docs, pieces, np.log(probs[:-1]), log(probs[-1])
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``n_known`` counts tokens seen in training. ``base_score`` and ``score`` are log10 probabilities under the baseline
    and the subword model; ``perplexity`` is per token, under the subword model. Null or empty text is scored as just
    the end token. Rows are scored independently, so duplicates and null ids are preserved. Other columns are ignored.
    ``frequent_words`` only affects performance.
    """
    spark = docs.sparkSession
    scorer = spark.sparkContext.broadcast(_Scorer(model, frequent_words))
    sums = map_column(lambda texts: scorer.value.sum_words(texts), "text", _SUMS_SCHEMA)
    with scratch_folder(spark, "scores") as scratch:
        doc_sums = docs.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")
        doc_sums = materialise(
            doc_sums.withColumn("row", F.monotonically_increasing_id()), scratch
        )
        rare_words = lookup_join(
            doc_sums.select("row", F.explode("others").alias("word")),
            model.words,
            "word",
            "inner",
        )
        rare_sums = rare_words.groupBy("row").agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
        n_tokens = F.col("n_words") + 1
        log_counts = F.col("log_counts") + F.col("logs") + log10(model.documents + 1)
        score = (F.col("log_marginal") + model.log_end) / log(10)
        joined = doc_sums.join(rare_sums, "row", "left").fillna(0, ["known", "logs"])
        return materialise(
            joined.select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (F.col("n_known") + F.col("known") + int(model.documents > 0)).alias(
                    "n_known"
                ),
                (
                    log_counts
                    - n_tokens * log10(model.tokens + model.distinct_tokens + 1)
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / n_tokens).alias("perplexity"),
            )
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_ids, unique_words = Words.between_blanks(
            batch["text"].fill_null(""), lower=True
        ).numbered()
        tokens = pa.concat_arrays([unique_words, pa.array([_END_TOKEN])])
        return pa.record_batch(
            {"word": tokens, "count": np.append(np.bincount(word_ids), len(batch))}
        )

    return pre_aggregate(map(count_batch, slice_batches(batches)))


def _expected_piece_counts(words: DataFrame, lattice: Lattice) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(lattice.pieces))
        for batch in batches:
            piece_counts += lattice.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        map_batches(compute_partial_counts, words, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=len(lattice.pieces)
    )


def _select_frequent_words(words: DataFrame, max_words: int) -> DataFrame:
    """Select the most frequent short words, using a count threshold that keeps at most ``max_words``.

    ``n`` tokens have fewer than ``sqrt(2 n)`` distinct counts, so the histogram is small enough to collect.
    """
    short_words = words.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    running_total = 0
    for count, n_words in sorted(
        short_words.groupBy(F.col("count").alias("seen")).count().collect(),
        reverse=True,
    ):
        running_total += n_words
        if running_total > max_words:
            return short_words.filter(F.col("count") > count)
    return short_words


class _Scorer:
    """Model state broadcast to every task: the lattice, plus counts and log marginals for the most frequent words."""

    def __init__(self, model: LanguageModel, max_words: int):
        self.lattice = lattice = Lattice(model.pieces, model.log_probabilities)
        marginal = map_column(
            lambda words: pa.array(lattice.log_marginals(words)), "word", "double"
        )
        self.frequent = (
            _select_frequent_words(model.words, max_words)
            .withColumn("marginal", marginal)
            .toArrow()
            .combine_chunks()
        )

    @cached_property
    def _places(self) -> dict[str, int]:
        return {
            word: index for index, word in enumerate(self.frequent["word"].to_numpy())
        }

    def sum_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's total log marginal, count totals for its frequent words, and its remaining words."""
        words = Words.between_blanks(texts, lower=True)
        word_ids, unique_words = words.numbered()
        indices = np.fromiter(
            map(
                self._places.get,
                unique_words.to_numpy(zero_copy_only=False),
                repeat(-1),
            ),
            np.int64,
        )
        is_frequent = indices >= 0
        log_counts, marginals = np.zeros((2, len(unique_words)))
        log_counts[is_frequent] = np.log10(
            self.frequent["count"].to_numpy()[indices[is_frequent]] + 1
        )
        marginals[is_frequent] = self.frequent["marginal"].to_numpy()[
            indices[is_frequent]
        ]
        marginals[~is_frequent] = self.lattice.log_marginals(
            unique_words.filter(~is_frequent)
        )
        text_idx = group_indices(words.bounds)
        is_rare = ~is_frequent[word_ids]
        rare_counts = count_per_group(is_rare, words.bounds)
        return to_struct_array(
            n_words=words.counts,
            n_known=words.counts - rare_counts,
            log_counts=np.bincount(text_idx, log_counts[word_ids], len(texts)),
            log_marginal=np.bincount(text_idx, marginals[word_ids], len(texts)),
            others=pa.ListArray.from_arrays(
                sizes_to_bounds(rare_counts), unique_words.take(word_ids[is_rare])
            ),
        )
