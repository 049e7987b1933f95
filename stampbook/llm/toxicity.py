"""Toxic passage detection using maximal scoring segments of token log-odds.

The toxic-versus-clean log-odds of each word and stem are estimated from labelled documents, under a Dirichlet prior
centred on its overall frequency (Monroe, Colaresi and Quinn, 2008). All other tokens share a slightly negative score,
so a linear scan finds the passages in which toxic terms are dense. In clean text of ``n`` tokens about
``K n exp(-lambda S)`` segments reach the score ``S`` (Karlin and Altschul, 1990). This extreme-value distribution gives
each passage a p-value adjusted for document length. A document's evidence is the sum of its passages' ``-ln p``, which
logistic calibration converts to a probability. The distribution and the calibration are both fitted on out-of-fold
scores.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.arrays import distinct_per_group, group_indices
from stampbook.llm.segments import find_maximal_segments
from stampbook.llm.tasks import (
    map_batches,
    map_column,
    slice_batches,
    materialise,
    to_struct_array,
    pre_aggregate,
)
from stampbook.llm.words import Words
from stampbook.operators.rows import union_all
from stampbook.sinks.files import Location
from stampbook.sinks.work import scratch_folder

_FOLDS = 4
_STEM_LETTERS = 5
_MAX_TERM_LENGTH = 64
_TOTAL_KEY = ""
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
]
_SCAN_SCHEMA = (
    "n_tokens long, segments array<struct<start: int, end: int, log_odds: double>>"
)
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()})
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    At most ``max_examples`` labels are sampled by id hash, and the lexicon is capped at ``max_terms``.
    ``prior_sightings`` is the prior's pseudo-count per term. A term is included in the lexicon if its
    likelihood-ratio statistic is at least ``significance`` and its log-odds are at least ``least_log_odds``.
    """

    max_examples: int = 50_000
    max_terms: int = 100_000
    prior_sightings: float = 1.0
    significance: float = 12.0
    least_log_odds: float = 1.0


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems (suffixed with ``*``), plus the ``background`` score for other tokens."""

    log_odds: Mapping[str, float]
    background: float

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_tokens`` and all its maximal ``segments``, with zero-based character offsets."""
        words = Words.alphanumeric(texts)
        word_ids, vocab = words.numbered()
        terms = pa.array(self.log_odds, pa.string())
        term_indices = pc.coalesce(
            pc.index_in(vocab, terms),
            pc.index_in(_stem_words(vocab), terms),
            len(terms),
        )
        scores = np.array([*self.log_odds.values(), self.background])[
            term_indices.to_numpy()
        ][word_ids]
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        lengths = pc.utf8_length(texts).to_numpy()
        text_starts = np.cumsum(lengths) - lengths
        segments = [[] for _ in range(len(texts))]
        for row in np.unique(group_indices(words.bounds)[scores > 0]):
            span = slice(words.bounds[row], words.bounds[row + 1])
            totals = np.cumulative_sum(scores[span], include_initial=True)
            positive = np.flatnonzero(scores[span] > 0)
            offsets = np.stack(
                [words.starts[span][positive], words.ends[span][positive]]
            )
            starts, ends = (
                offsets
                - np.searchsorted(continuation_offsets, offsets)
                - text_starts[row]
            ).tolist()
            row_segments = find_maximal_segments(
                totals[positive].tolist(), totals[positive + 1].tolist()
            )
            segments[row] = [
                (starts[first], ends[last], score)
                for first, last, score in row_segments
            ]
        return to_struct_array(
            n_tokens=words.counts, segments=pa.array(segments, _SEGMENTS_ARROW_TYPE)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution's ``decay`` (lambda) and ``density`` (K), and the logistic coefficients."""

    lexicon: Lexicon
    decay: float
    density: float
    intercept: float = 0.0
    slope: float = 1.0

    def rated_segments(self, scan: Column) -> Column:
        """Add each segment's ``p_value``: the probability that clean text of equal length reaches its score."""

        def add_p_value(segment: Column, n_tokens: Column) -> Column:
            normalised_score = self.decay * segment.log_odds - F.log(
                self.density * n_tokens
            )
            return segment.withField(
                "p_value", -F.expm1(-F.exp(-F.least(normalised_score, F.lit(700))))
            )

        return F.zip_with(
            scan.segments,
            F.array_repeat(scan.n_tokens, F.size(scan.segments)),
            add_p_value,
        )

    def evidence(self, scan: Column) -> Column:
        """Combine a document's segment p-values into the logistic model's input; 0 if it has no segments."""
        p_values = self.rated_segments(scan).p_value
        return F.log1p(
            F.aggregate(p_values, F.lit(0.0), lambda acc, p_value: acc - F.log(p_value))
        )

    def probability(self, scan: Column) -> Column:
        """Return the probability that a scanned document is toxic."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.evidence(scan)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the ``text`` of the ``docs`` that ``labels`` marks as ``toxic`` (1) or not (0) by ``doc_id``.

    Labels with a null in either column and texts without words are ignored. A document with several labels is toxic
    if any of them is positive. Unless both classes have examples, the model classifies nothing as toxic.
    """
    with scratch_folder(docs.sparkSession, "toxicity") as scratch:
        examples = _prepare_training_examples(
            docs, labels, config.max_examples, scratch
        )
        lexicon, *fold_lexicons = _fit_lexicons(examples, config, scratch)

        def scan_held_out(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                for fold in batch["fold"].unique().to_pylist():
                    fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                    yield fold_batch.append_column(
                        "scan", fold_lexicons[fold].scan(fold_batch["text"])
                    )

        scans = materialise(
            map_batches(
                scan_held_out, examples, f"toxic boolean, scan struct<{_SCAN_SCHEMA}>"
            ),
            scratch,
        )
        model = _fit_extreme_values(lexicon, scans.filter("NOT toxic").select("scan.*"))
        calibration_data = scans.select(
            model.evidence(F.col("scan")), "toxic"
        ).toArrow()
        intercept, slope = _fit_logistic(
            *(column.to_numpy() for column in calibration_data.columns)
        )
        return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, alpha: float = 0.05
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (toxicity probability) and the ``passages`` significant at ``alpha``.

    A passage has zero-based ``start`` and ``end`` character offsets, ``log_odds`` and a ``p_value``. A null or empty
    text has no passages and gets the lowest score. Rows are scored independently, so duplicates and null ids pass
    through. Only ``text`` affects the score.
    """
    scan = F.col("scan")
    passages = F.filter(
        model.rated_segments(scan), lambda passage: passage.p_value <= alpha
    )
    scanned = docs.select(
        "doc_id", map_column(model.lexicon.scan, "text", _SCAN_SCHEMA).alias("scan")
    )
    return scanned.select(
        "doc_id", model.probability(scan).alias("score"), passages.alias("passages")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_toxicity`` scores below ``threshold``, keeping all columns."""
    return docs.filter(
        model.probability(map_column(model.lexicon.scan, "text", _SCAN_SCHEMA))
        < threshold
    )


def _prepare_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, scratch: Location
) -> DataFrame:
    """Return labelled texts with a ``fold``, deduplicated by minimum shingle hash so that copies cannot dominate."""
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = materialise(
        labelled.withColumn("family", map_column(_min_shingle_hash, "text", "long")),
        scratch,
    )
    texts = texts.withColumn(
        "row", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    first_rows = (
        texts.dropna(subset="family")
        .groupBy("family", "toxic")
        .agg(F.min_by("row", "doc_id").alias("row"))
    )
    deduplicated = texts.join(
        F.broadcast(materialise(first_rows.select("row"), scratch)), "row"
    )
    return deduplicated.select("text", "toxic", F.pmod("family", _FOLDS).alias("fold"))


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    hashes, bounds = Words.between_blanks(texts, lower=True).shingle_hashes(5)
    padded = np.append(hashes.view(np.int64), np.iinfo(np.int64).max)
    return pa.array(np.minimum.reduceat(padded, bounds[:-1]), mask=np.diff(bounds) == 0)


def _stem_words(words: pa.Array) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LETTERS), stems, None)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by label and fold. A word counts once per document, and also towards its stem and the total."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.alphanumeric(batch["text"])
        word_ids, vocab = words.numbered()
        word_ids, bounds = distinct_per_group(word_ids, words.bounds)
        column_indices = (
            np.asarray(batch["toxic"]) * _FOLDS + batch["fold"].to_numpy()
        )[group_indices(bounds)]
        counts = np.bincount(
            column_indices * len(vocab) + word_ids,
            minlength=len(_COUNT_COLUMNS) * len(vocab),
        )
        return pa.record_batch(
            [vocab, *counts.reshape(len(_COUNT_COLUMNS), -1)], ["term", *_COUNT_COLUMNS]
        )

    for word_counts in pre_aggregate(map(count_words, slice_batches(batches))):
        yield word_counts
        yield from pre_aggregate(
            [
                word_counts.set_column(
                    0, "term", _stem_words(word_counts["term"])
                ).drop_null()
            ]
        )
        yield pa.record_batch(
            {"term": [_TOTAL_KEY]}
            | {name: [word_counts[name].to_numpy().sum()] for name in _COUNT_COLUMNS}
        )


def _fit_lexicons(
    examples: DataFrame, config: TrainingConfig, scratch: Location
) -> list[Lexicon]:
    """Return a lexicon fitted on all examples, followed by one per fold fitted with that fold held out."""
    partial_counts = map_batches(
        _count_terms,
        examples,
        ", ".join(["term string", *(f"{n} long" for n in _COUNT_COLUMNS)]),
    )
    filtered = partial_counts.filter(F.octet_length("term") <= _MAX_TERM_LENGTH)
    counts = materialise(
        filtered.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        ),
        scratch,
    )
    totals = counts.filter(F.col("term") == _TOTAL_KEY).first() or dict.fromkeys(
        _COUNT_COLUMNS, 0
    )

    def sum_folds(
        source: DataFrame | Mapping, label: str, held_out: int
    ) -> Column | int:
        return sum(
            source[f"{label}_{fold}"] for fold in range(_FOLDS) if fold != held_out
        )

    def select_terms(held_out: int) -> DataFrame:
        class_totals = (
            sum_folds(totals, "toxic", held_out),
            sum_folds(totals, "clean", held_out),
        )
        train_counts = counts.select(
            "term",
            *(
                sum_folds(counts, label, held_out).alias(label)
                for label in ("toxic", "clean")
            ),
        )
        return _select_toxic_terms(train_counts, *class_totals, config).withColumn(
            "left_out", F.lit(held_out)
        )

    terms = union_all(map(select_terms, range(-1, _FOLDS))).collect()
    return [
        _build_lexicon({row.term: row for row in terms if row.left_out == fold})
        for fold in range(-1, _FOLDS)
    ]


def _select_toxic_terms(
    counts: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> DataFrame:
    """Select the terms significantly more frequent in toxic documents, with their relative frequency per class."""
    has_both_classes = n_toxic > 0 and n_clean > 0
    n_toxic = max(n_toxic, 1)
    n_clean = max(n_clean, 1)
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic = F.col("toxic")
    clean = F.col("clean")
    smoothed_odds = (toxic + config.prior_sightings * base_rate) / (
        clean + config.prior_sightings * (1 - base_rate)
    )
    statistic = sum(
        F.when(
            observed > 0,
            2 * observed * F.log(observed / ((toxic + clean) * expected_rate)),
        ).otherwise(0)
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    scored = counts.withColumns(
        {
            "log_odds": F.log(smoothed_odds) - log(n_toxic / n_clean),
            "statistic": statistic,
        }
    )
    is_toxic = (F.col("statistic") >= config.significance) & (
        F.col("log_odds") >= config.least_log_odds
    )
    top_terms = (
        scored.filter(is_toxic & F.lit(has_both_classes))
        .orderBy(F.desc("statistic"), "term")
        .limit(config.max_terms)
    )
    return top_terms.select(
        "term",
        "log_odds",
        (toxic / n_toxic).alias("toxic"),
        (clean / n_clean).alias("clean"),
    )


def _build_lexicon(terms: Mapping) -> Lexicon:
    """Build a lexicon whose background score is the pooled log-odds of all tokens outside ``terms``."""
    disjoint_terms = [
        row
        for term, row in terms.items()
        if term.endswith("*") or f"{term[:_STEM_LETTERS]}*" not in terms
    ]
    toxic, clean = (
        max(1 - sum(row[label] for row in disjoint_terms), 0.01)
        for label in ("toxic", "clean")
    )
    return Lexicon(
        {term: row.log_odds for term, row in terms.items()},
        min(log(toxic / clean), -0.001),
    )


def _fit_extreme_values(lexicon: Lexicon, clean_scans: DataFrame) -> ToxicityModel:
    """Fit the null distribution to clean segments' excesses over the mean score, as it only holds in the tail.

    A pseudo-count of one handles the case of no segments. The decay rate is capped at 1, the rate for exact log-odds.
    Scores are clipped at twice the highest term score; otherwise one mislabelled text would flatten the whole tail.
    """
    cap = F.lit(2 * max(lexicon.log_odds.values(), default=1.0))
    scores = clean_scans.select(F.explode("segments.log_odds").alias("own")).select(
        F.least("own", cap).alias("score")
    )
    threshold = round(scores.select(F.avg("score")).first()[0] or 0, 6)
    n_peaks, excess = (
        scores.filter(F.col("score") > threshold)
        .select(F.count("*"), F.sum(F.col("score") - threshold))
        .first()
    )
    (n_tokens,) = clean_scans.select(F.sum("n_tokens")).first()
    decay = round(min((n_peaks + 1) / ((excess or 0) + 1), 1), 6)
    return ToxicityModel(
        lexicon,
        decay,
        density=(n_peaks + 1) / ((n_tokens or 0) + 1) * exp(decay * threshold),
    )


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Platt scaling, whose smoothed targets keep both finite on separable data."""
    positives = np.count_nonzero(is_toxic)
    negatives = np.count_nonzero(~is_toxic)
    if not positives or not negatives:
        return -log(len(is_toxic) + 2), 0.0
    target = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights, ridge = np.zeros(2), 0.001 * np.eye(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, features.T @ (target - probs) - ridge @ weights)
        weights += step / max(1, np.abs(step).max())
    return round(float(weights[0]), 9), round(max(float(weights[1]), 0.0), 9)
