"""Test helpers for generating synthetic text and edge-case rows."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "rank",
    "digest",
    "offset",
    "scan",
    "sums",
    "hub",
    "shard",
    "toxic",
    "matches",
    "kept",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï cödé ΣΑΣ İ 中文 😀 é \x00 \x1c",
    "a\vb\fc\rd\n\n\ne",
    "x" * 3000,
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that texts with different seeds share no shingles."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the words at the given positions with numbered placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def reference_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0d]+", text)


def reference_shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    key: str = "doc_id",
) -> DataFrame:
    """Build a DataFrame of (id, text) rows, coalesced to two partitions, with extra columns whose names may collide."""
    schema = pa.schema({key: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{key: row_id, "text": text} for row_id, text in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .coalesce(2)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    texts = [*EDGE_CASE_TEXTS, make_random_text(-1, 20_000)]
    return [
        *enumerate(texts),
        (50, make_random_text(-2, 60)),
        (50, make_random_text(-2, 60)),
        (-7, "b c"),
        (-7, "a"),
        (None, make_random_text(-3, 60)),
    ]
