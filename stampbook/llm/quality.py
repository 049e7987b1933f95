"""Rule-based document quality filtering over a reusable metrics table.

``build_quality_metrics`` scans each text once and records its metrics and a bitmask of the rules it fails. A
``Policy`` lists the rules that reject a document. Applying a policy, comparing two policies, or measuring each rule's
impact only needs bitwise operations on the metrics table, so the texts are never rescanned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.arrays import (
    count_per_group,
    flatten_bytes,
    mix64,
    group_indices,
    find_run_starts,
)
from stampbook.llm.tasks import map_column, to_struct_array
from stampbook.llm.words import (
    Words,
    is_between,
    is_whitespace,
    is_letter,
    dictionary_encode_values,
)

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_repeat_words": "words in five-word windows that the text has more than once, the first included",
    "n_letter_words": "words with an ASCII letter or any character beyond ASCII",
    "n_upper": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Failure condition for each rule, in bit order. Most follow Rae et al., "Scaling language models", 2021.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letter_words": "100 * n_letter_words < 60 * n_words",
    "mostly_capitals": "100 * n_upper > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "bullet_list": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "n_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "under_fifty_words": "n_words < 50",
    "overlong": "n_words > 100000",
}

_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_BULLETS = ("- ", "* ", "•", "‣", "◦")
_ELLIPSES = ("...", "…")


@dataclass(frozen=True)
class Policy:
    """The ``rules`` that reject a document. To change a policy, add a new version so results stay reproducible."""

    name: str
    version: int
    rules: tuple[str, ...]


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STANDARD = Policy(
    "standard",
    1,
    (
        *BASE.rules,
        *(
            "short_words",
            "long_words",
            "many_symbols",
            "duplicate_lines",
            "few_letter_words",
        ),
        *("mostly_capitals", "mostly_digits", "bullet_list", "trailing_ellipses"),
    ),
)
STRICT = Policy("strict", 1, (*STANDARD.rules, "under_fifty_words", "overlong"))


def build_quality_metrics(
    docs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, the ``METRICS`` for its ``text``, and a ``failed`` bitmask of the rules it fails.

    ``rules`` maps rule names to SQL conditions on the metrics. The names are stored in the ``failed`` column's
    metadata, which Parquet preserves, so a saved table is still decoded correctly after the rules change. Null text is
    treated as empty, with all metrics zero. Rows are processed independently, so duplicate rows and null ids pass
    through. Other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in METRICS)
    metrics = docs.select(
        "doc_id", map_column(_compute_text_metrics, "text", schema).alias("measured")
    )
    return evaluate_rules(metrics.select("doc_id", "measured.*"), rules)


def evaluate_rules(metrics: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Compute the ``failed`` bitmask from stored metrics. A condition that evaluates to null counts as a pass."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = (
        F.when(F.expr(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(rules.values())
    )
    failed_bits = sum(bits, F.lit(0).cast("long"))
    return metrics.drop("failed").select(
        "*", failed_bits.alias("failed", metadata={"rules": list(rules)})
    )


def is_rejected(metrics: DataFrame, policy: Policy) -> Column:
    """Return a boolean column that is true for rows of ``metrics`` that fail any rule in ``policy``."""
    return _failed_rule_bits(metrics, policy.rules) != 0


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` name and version, a ``kept`` flag, and the rejection ``reasons`` to ``metrics``."""
    reasons = F.array_compact(
        F.array(
            *(
                F.when(_failed_rule_bits(metrics, [rule]) != 0, rule)
                for rule in policy.rules
            )
        )
    )
    result_cols = {
        "kept": ~is_rejected(metrics, policy),
        "reasons": reasons.cast("array<string>"),
    }
    return metrics.withColumns(
        {"policy": F.lit(f"{policy.name}/{policy.version}"), **result_cols}
    )


def ablate_rules(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Measure the impact of each ``rule`` in the policy.

    Counts the documents that fail the rule (``failing``), fail only that rule (``failing_only``), and would be kept if
    it were removed (``kept_without``).
    """
    failed_bits = _failed_rule_bits(metrics, policy.rules)
    rule_stats = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(_failed_rule_bits(metrics, [rule]) != 0).alias("failing"),
            F.count_if(failed_bits == _rule_bitmask(metrics, [rule])).alias(
                "failing_only"
            ),
            F.count_if(
                failed_bits.bitwiseAND(~_rule_bitmask(metrics, [rule])) == 0
            ).alias("kept_without"),
        )
        for rule in policy.rules
    )
    return metrics.select(F.array(*rule_stats).alias("rules")).select(F.inline("rules"))


def compare_policies(
    metrics: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count ``documents`` grouped by outcome under the old (``kept_before``) and new (``kept_after``) policies."""
    kept_flags = [
        (~is_rejected(metrics, old_policy)).alias("kept_before"),
        (~is_rejected(metrics, new_policy)).alias("kept_after"),
    ]
    return metrics.groupBy(*kept_flags).agg(F.count("*").alias("documents"))


def _failed_rule_bits(metrics: DataFrame, rules: Sequence[str]) -> Column:
    return F.col("failed").bitwiseAND(_rule_bitmask(metrics, rules))


def _rule_bitmask(metrics: DataFrame, rules: Sequence[str]) -> int:
    stored_rules = metrics.schema["failed"].metadata["rules"]
    if unknown := set(rules) - set(stored_rules):
        raise ValueError(f"the ledger does not record: {', '.join(sorted(unknown))}")
    return sum(1 << stored_rules.index(rule) for rule in set(rules))


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    words = Words.between_blanks(texts)
    is_continuation_byte = data & 0xC0 == 0x80
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(offsets)
        - count_per_group(is_whitespace(data) | is_continuation_byte, offsets),
        n_symbols=count_per_group(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
        ),
        n_repeat_words=count_per_group(_in_repeated_window(words), words.bounds),
        n_letter_words=count_per_group(
            np.logical_or.reduceat(is_letter(data), words.starts), words.bounds
        ),
        n_upper=count_per_group(is_between(data, "A", "Z"), offsets),
        n_digits=count_per_group(is_between(data, "0", "9"), offsets),
        **_compute_line_metrics(texts),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, offsets = words.shingle_hashes(_WINDOW)
    text_indices = group_indices(offsets)
    salted_hashes = hashes ^ mix64(text_indices.view(np.uint64))
    order = np.argsort(salted_hashes)
    run_lengths = np.diff(
        find_run_starts(salted_hashes[order], text_indices[order]), append=len(order)
    )
    repeated_windows = order[np.repeat(run_lengths > 1, run_lengths)]
    window_starts = (
        repeated_windows + (words.bounds - offsets)[text_indices[repeated_windows]]
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[window_starts[:, None] + np.arange(_WINDOW)] = True
    return is_repeated


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    text_indices = pc.list_parent_indices(split_texts).to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    is_first = np.zeros(len(lines), bool)
    is_first[
        np.unique(
            text_indices * len(lines) + dictionary_encode_values(lines)[0],
            return_index=True,
        )[1]
    ] = True
    line_masks = {
        "n_lines": has_word,
        "n_dup_lines": has_word & ~is_first,
        "n_bullet_lines": np.logical_or.reduce(
            [np.asarray(pc.starts_with(trimmed, prefix)) for prefix in _BULLETS]
        ),
        "n_ellipsis_lines": np.logical_or.reduce(
            [np.asarray(pc.ends_with(trimmed, suffix)) for suffix in _ELLIPSES]
        ),
    }
    return {
        name: np.bincount(text_indices[mask], minlength=len(texts))
        for name, mask in line_masks.items()
    }
