"""Benchmark contamination detection using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the document contains the item. As in
LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and the containment threshold is converted
to a Jaccard threshold per partition. Documents are split into windows the size of the partition's smallest item.

If a document has ``c`` of an item's ``q`` shingles, each of them is the minimum of both the item and its own window of
``w`` shingles with probability at least ``1 / (q + w - 1)``. One MinHash therefore detects the item with probability at
least ``c / (q + w - 1)``, regardless of document length or shingle positions, and each partition uses enough MinHashes
to meet the target false negative rate. Every candidate is then verified by exact comparison of the full shingle sets.

The corpus is scanned without a shuffle: the index is broadcast in blocks of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.arrays import (
    sizes_to_bounds,
    distinct_per_group,
    group_indices,
    concat_ranges,
    generate_seeds,
)
from stampbook.llm.sketching import bands_needed
from stampbook.llm.tasks import (
    SLICE_BYTES,
    map_column,
    slices_by_size,
    materialise,
    text_slices,
)
from stampbook.llm.words import Words
from stampbook.sinks.work import create_scratch_folder

_MATCHES_SCHEMA = "array<struct<item_id: long, shared: long, size: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "shared": pa.int64(), "size": pa.int64()})
)
# Approximate index overhead per item, excluding its text.
_INDEX_BYTES_PER_ITEM = 2000


@dataclass(frozen=True)
class ContainmentConfig:
    """A document contains an item if it has at least ``threshold`` of the item's distinct ``width``-word shingles.

    ``miss`` is the false negative rate for an item exactly at the threshold. ``block_bytes`` limits the size of the
    broadcast index: larger benchmarks are split into blocks, each requiring one pass over the corpus.
    """

    threshold: float = 0.8
    width: int = 5
    miss: float = 1e-7
    block_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def least_shared(self, size: int) -> int:
        """Return the minimum number of shared shingles needed to match an item with ``size`` shingles."""
        return ceil(Fraction(self.threshold).limit_denominator(10**6) * size)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``matches`` per row: each contained ``item_id``, with ``shared`` of ``size`` shingles.

    Words are alphanumeric runs, and matching ignores case and punctuation. Documents and items with null text or no
    words never match. An item shorter than one shingle is too weak a signal, so it only matches documents consisting of
    exactly its words. Items are deduplicated and may have null ids. Documents are processed independently, so duplicate
    rows and null ids are preserved. Other columns are ignored.
    """

    def append_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumn("matches", F.concat("matches", matches))

    initial_df = docs.select(
        "doc_id", "text", F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    matches_df = _match_in_blocks(initial_df, items, config, append_matches)
    return matches_df.select("doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_benchmark_items`` finds a match, keeping all columns."""
    return _match_in_blocks(
        docs, items, config, lambda df, matches: df.filter(F.size(matches) == 0)
    )


def _match_in_blocks(
    df: DataFrame,
    items: DataFrame,
    config: ContainmentConfig,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Match ``df`` against each block of items in turn, updating it with ``apply_matches``.

    Every pass but the last is materialised, so its broadcast index and the previous pass's output can be released
    before the next block is indexed.
    """
    spark, scratch = df.sparkSession, None
    unique_items = (
        items.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    (total_bytes,) = unique_items.select(
        F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)
    ).first()
    num_blocks = ceil((total_bytes or 0) / config.block_bytes)
    for block in range(num_blocks):
        ids, texts = (
            unique_items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
            )
            .toArrow()
            .columns
        )
        index = spark.sparkContext.broadcast(
            ItemIndex(ids.to_pylist(), texts.combine_chunks(), config)
        )
        df = apply_matches(df, _search_index(index))
        if block < num_blocks - 1:
            previous_scratch = scratch
            scratch = create_scratch_folder(spark, "decontamination")
            df = materialise(df, scratch)
            index.destroy()
            if previous_scratch:
                previous_scratch.remove()
    return df


def _search_index(index: Broadcast) -> Column:
    return map_column(lambda texts: index.value.search(texts), "text", _MATCHES_SCHEMA)


class _SizePartition:
    """A sorted MinHash index of items whose sizes differ by less than a factor of two."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: np.ndarray,
        bounds: np.ndarray,
        config: ContainmentConfig,
    ):
        sizes = np.diff(bounds)[items]
        self.window = int(sizes.min())
        collision_prob = min(
            config.least_shared(size) / (size + self.window - 1)
            for size in np.unique(sizes).tolist()
        )
        self.multipliers = generate_seeds(
            bands_needed(collision_prob, rows=1, miss=config.miss)
        )
        hashes = shingles[concat_ranges(bounds[items], sizes)]
        starts = sizes_to_bounds(sizes)[:-1]
        minima = np.concatenate(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in self.multipliers
            ]
        )
        order = np.argsort(minima)
        self.minima = minima[order]
        self.items = items[order % len(items)].astype(np.int32)
        # Prefiltering on the low bits rejects nearly all corpus MinHashes without a binary search.
        self.mask = (1 << max(16, (8 * len(minima)).bit_length())) - 1
        self.may_hold = np.zeros(self.mask + 1, bool)
        self.may_hold[minima.view(np.int64) & self.mask] = True

    def probe(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate text-item pairs that share a MinHash, packed as ``text_idx << 32 | item_idx``."""
        window_counts = -(-np.diff(bounds) // self.window)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = bounds[text_idx] + concat_ranges(0, window_counts) * self.window
        windows = shingles[
            np.minimum(
                window_starts + np.arange(self.window)[:, None],
                bounds[text_idx + 1] - 1,
            )
        ]
        permuted = np.empty_like(windows)
        for multiplier in self.multipliers:
            minima = np.multiply(windows, multiplier, out=permuted).min(axis=0)
            candidates = np.flatnonzero(
                self.may_hold[minima.view(np.int64) & self.mask]
            )
            start, end = (
                np.searchsorted(self.minima, minima[candidates], side)
                for side in ("left", "right")
            )
            if (end > start).any():
                unique = np.unique(
                    np.where(end > start, text_idx[candidates] << 32 | start, -1),
                    return_index=True,
                )[1]
                hits = (end - start)[unique]
                yield np.repeat(text_idx[candidates[unique]], hits) << 32 | self.items[
                    concat_ranges(start[unique], hits)
                ]


class ItemIndex:
    """A containment search index for one block of benchmark items, partitioned by size."""

    def __init__(
        self, ids: list[int | None], texts: pa.Array, config: ContainmentConfig
    ):
        self.ids = ids
        self.texts = texts
        self.containment = config
        self.partitions = []
        if ids:
            chunks = [
                distinct_per_group(*self._shingles(texts[rows]))
                for rows in text_slices(texts)
            ]
            shingles = np.concatenate([hashes for hashes, _ in chunks])
            sizes = np.concatenate([np.diff(bounds) for _, bounds in chunks])
            size_buckets = np.frexp(sizes)[1]
            item_groups = (
                np.flatnonzero(size_buckets == bucket)
                for bucket in np.unique(size_buckets[sizes > 0])
            )
            self.partitions = [
                _SizePartition(items, shingles, sizes_to_bounds(sizes), config)
                for items in item_groups
            ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items contained in each text."""
        shingles, bounds = self._shingles(texts)
        pairs = np.empty(0, np.int64)
        for partition in self.partitions:
            for candidates in partition.probe(shingles, bounds):
                pairs = np.union1d(pairs, candidates)
        matches = [[] for _ in range(len(texts))]
        for text_idx, item_idx, shared, size in self._overlaps(
            texts, pairs >> 32, pairs & 0xFFFFFFFF
        ):
            if shared >= self.containment.least_shared(size):
                matches[text_idx].append((self.ids[item_idx], shared, size))
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words.alphanumeric(texts).shingle_hashes(self.containment.width)

    def _overlaps(
        self, texts: pa.Array, text_idx: np.ndarray, item_idx: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield each candidate pair with its exact shared shingle count and the item's distinct shingle count."""
        (rows, text_inverse), (items, item_inverse) = np.unique_inverse(
            text_idx
        ), np.unique_inverse(item_idx)
        combined = pa.concat_arrays(
            [texts.take(rows), self.texts.take(items).cast(texts.type)]
        )
        shingles, bounds = distinct_per_group(
            *Words.alphanumeric(combined).shingle_numbers(self.containment.width)
        )
        keys = group_indices(bounds) << 32 | shingles
        starts = bounds[len(rows) + item_inverse]
        sizes = np.diff(bounds)[len(rows) + item_inverse]
        for chunk in slices_by_size(sizes, SLICE_BYTES):
            probes = (
                np.repeat(text_inverse[chunk], sizes[chunk]) << 32
                | shingles[concat_ranges(starts[chunk], sizes[chunk])]
            )
            shared = np.add.reduceat(
                keys[np.searchsorted(keys, probes)] == probes,
                sizes_to_bounds(sizes[chunk])[:-1],
            )
            yield from zip(
                *(
                    col.tolist()
                    for col in (text_idx[chunk], item_idx[chunk], shared, sizes[chunk])
                ),
                strict=True
            )
