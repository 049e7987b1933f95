"""Near-duplicate document clustering using fast similarity sketches, LSH banding, and exact verification.

The corpus is shuffled once, to fetch the candidates' texts, and candidate pairs are never materialised:

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. The members of each LSH bucket are assigned to its *hub*, the member with the fewest shingles.
3. Each hub's group is split into blocks of bounded size. A task compares the full shingle sets within a *tile* of one
   or two blocks, and returns only a spanning forest of the matches. This fully resolves single-block groups.
4. In large (multi-block) groups, every tile also includes the hub and the most representative member, so most members
   are already connected or cannot match. That leaves the *non-core* members: those outside the group's largest
   component (its *core*) that share enough shingles with other components. Their blocks are compared with all other
   blocks, so no candidate is skipped. Only this step can take superlinear time, and it is distributed across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.arrays import distinct_per_group, mix64, group_indices
from stampbook.llm.sketching import band_keys, bands_needed, sketch_sets
from stampbook.llm.tasks import (
    map_batches,
    map_column,
    materialise,
    to_struct_array,
    slice_by_groups,
)
from stampbook.llm.words import Words
from stampbook.operators.graph import compute_component_labels
from stampbook.operators.joins import lookup_join
from stampbook.sinks.files import Location
from stampbook.sinks.work import scratch_folder

_SKETCH_SCHEMA = "n_shingles long, digest_a long, digest_b long, buckets array<long>"
_TILE_KEYS = ["hub", "row", "column"]
# Approximate cap on documents per block, regardless of text length. Bounds the size of a task's overlap matrix.
_BLOCK_DOCUMENTS = 200
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    ``miss`` is the probability that a pair exactly at the threshold shares no band; it is far lower for more similar
    pairs. Increasing ``band_rows`` reduces false positive candidates but requires more bands. ``block_shingles``
    limits how much data a single task compares.
    """

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 6
    miss: float = 1e-7
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_met(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields a single
    shingle of all its words. A null or blank text has no shingles and matches nothing. Rows with the same id are
    treated as one document, which can match on any of their texts. Rows with a null id are not compared: they have no
    component and are kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        sketch = map_column(partial(_sketch_texts, similarity), "text", _SKETCH_SCHEMA)
        sketches = materialise(
            texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
            scratch,
        )
        comparable = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        digest_groups = comparable.groupBy("digest_a", "digest_b").agg(
            F.min("doc_id").alias("b"), F.count("*").alias("rows")
        )
        duplicates = lookup_join(
            comparable,
            digest_groups.filter("rows > 1"),
            ["digest_a", "digest_b"],
            "inner",
        )
        duplicates = materialise(
            duplicates.filter("doc_id != b").select("doc_id", "digest_a", "b"), scratch
        )
        deduplicated = lookup_join(
            comparable, duplicates.drop("b"), ["doc_id", "digest_a"], "anti"
        )

        members = materialise(
            _assign_blocks(_assign_hubs(deduplicated), similarity), scratch
        )
        tiled_texts = texts.join(_assign_tiles(members).hint("shuffle_hash"), "doc_id")
        candidates = materialise(tiled_texts.distinct(), scratch)
        edges = materialise(
            _verify_candidates(
                candidates.select("doc_id", "text", F.inline("tiles")), similarity
            ),
            scratch,
        )
        labels = compute_component_labels(
            edges.union(duplicates.select("doc_id", "b")), scratch
        )
        large_groups = members.filter("blocks > 1")
        if not large_groups.isEmpty():
            large_group_texts = candidates.filter("is_crowded").select("doc_id", "text")
            labels = _resolve_large_groups(
                large_groups, labels, large_group_texts, similarity, scratch
            )
        clustered = _with_component(sketches.select("doc_id", "n_shingles"), labels)
        return materialise(
            clustered.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest id in each cluster, deduplicated on id and text. Rows with a null id are always kept."""
    id_counts = (
        find_near_duplicates(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialise(id_counts.filter("NOT kept OR count > 1"))
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.join(duplicate_ids, join_condition, "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_hubs(sketches: DataFrame) -> DataFrame:
    """Return one row per document and ``hub`` for documents that share a bucket. A hub belongs to its own group.

    ``company`` is the total size of the document's shared buckets. Among variants of a text, it is highest for those
    closest to the original.
    """
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    # A text that is mostly a shared passage is the most likely match for other texts containing that passage.
    hub = F.min_by("doc_id", _with_tiebreaker("n_shingles"))
    buckets = (
        members.groupBy("bucket")
        .agg(hub.alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(members, buckets, "bucket", "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sum("size").alias("company"), F.collect_set("hub").alias("hub"))
        .withColumn("hub", F.explode("hub"))
    )


def _with_tiebreaker(count_col: str) -> Column:
    return F.shiftleft(count_col, 22) + F.pmod(F.xxhash64("doc_id"), 1 << 22)


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each hub's group into bounded blocks, adding their count (``blocks``) and index (``block``)."""
    hub_stats = members.groupBy("hub").agg(
        _count_required_blocks(F.lit(True), similarity).alias("blocks"),
        F.max_by("doc_id", _with_tiebreaker("company")).alias("typical"),
        F.min("n_shingles").alias("shortest"),
    )
    return lookup_join(members, hub_stats, "hub").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "hub"), F.col("blocks"))
    )


def _count_required_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    block_fraction = F.greatest(
        F.col("n_shingles") / similarity.block_shingles, F.lit(1 / _BLOCK_DOCUMENTS)
    )
    # Sum integer millionths so the result is order-independent and a retried task assigns the same blocks.
    return F.ceil(
        F.sum(
            F.when(
                condition, F.ceil(F.least(block_fraction, F.lit(1)) * 10**6)
            ).otherwise(0)
        )
        / 10**6
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each document the ``tiles`` for its blocks. A group's hub and representative go in all its tiles."""
    adjacent_blocks = F.array_distinct(
        F.array("block", (F.col("block") + 1) % F.col("blocks"))
    )
    in_all_tiles = F.col("doc_id").isin(F.col("hub"), F.col("typical"))
    tiles = F.when(in_all_tiles, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        adjacent_blocks
    )
    assignments = members.withColumn("column", F.explode(tiles)).withColumn(
        "row", F.lit(0)
    )
    return assignments.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_TILE_KEYS)).alias("tiles"),
        F.bool_or(F.col("blocks") > 1).alias("is_crowded"),
    )


def _resolve_large_groups(
    large_groups: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Location,
) -> DataFrame:
    """Compare each large group's non-core members with the rest of the group and return the updated ``labels``."""
    members = large_groups.join(
        _count_cross_component_shingles(
            _with_component(texts, labels), similarity, scratch
        ),
        "doc_id",
    )
    # Upper bound on similarity: a text in another component has all these shingles and is as short as the group allows.
    min_union = F.col("n_shingles") + F.greatest(
        F.col("shortest") - F.col("foreign"), F.lit(0)
    )
    candidates = members.filter(similarity.is_met(F.col("foreign"), min_union))
    candidates = materialise(
        candidates.select("hub", "doc_id", "n_shingles", "component_id"), scratch
    )
    # Groups with the same core have mostly the same members, so merge them under the core's component id.
    component_sizes = candidates.groupBy("hub", "component_id").count()
    cores = component_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "component_id")).component_id.alias("core")
    )
    is_non_core = (F.col("component_id") != F.col("core")).alias("outside")
    merged = lookup_join(candidates, cores, "hub").select(
        F.col("core").alias("hub"), "doc_id", "n_shingles", is_non_core
    )
    tiles = _build_non_core_tiles(merged.distinct(), similarity)
    edges = materialise(
        _verify_candidates(texts.join(tiles, "doc_id"), similarity), scratch
    )
    labelled_edges = _with_component(
        _with_component(edges, labels, "a").withColumnRenamed("component_id", "other"),
        labels,
        "b",
    )
    cross_edges = materialise(
        labelled_edges.filter("component_id != other")
        .select("component_id", "other")
        .toDF("a", "b"),
        scratch,
    )
    return (
        labels
        if cross_edges.isEmpty()
        else compute_component_labels(cross_edges.union(labels), scratch)
    )


def _count_cross_component_shingles(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Count each document's shingles that also occur in other components (``foreign``), omitting zero counts."""
    shingle_sets = map_column(
        partial(_shingle_sets, similarity.width), "text", "array<long>"
    )
    hashed = materialise(
        texts.select("doc_id", "component_id", shingle_sets.alias("shingle")), scratch
    )
    shingles = hashed.withColumn("shingle", F.explode("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_foreign")
    )
    shared_shingles = lookup_join(
        shingles, shingle_flags.filter("is_foreign"), "shingle", "semi"
    )
    return shared_shingles.groupBy("doc_id", "component_id").agg(
        F.count("*").alias("foreign")
    )


def _build_non_core_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles pairing each non-core block with itself, every later non-core block, and every core block."""
    is_non_core = F.col("outside")
    non_core_blocks = F.col("outer")
    core_blocks = F.col("inner")
    block = F.col("block")
    block_counts = members.groupBy("hub").agg(
        _count_required_blocks(is_non_core, similarity).alias("outer"),
        _count_required_blocks(~is_non_core, similarity).alias("inner"),
    )
    block_index = F.when(
        is_non_core, F.pmod(F.xxhash64("doc_id"), non_core_blocks)
    ).otherwise(non_core_blocks + F.pmod(F.xxhash64("doc_id"), core_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks)
        - 1,
    )
    assignments = lookup_join(
        members, block_counts.filter(non_core_blocks > 0), "hub", "inner"
    ).withColumn("block", block_index)
    return assignments.withColumn("partner", F.explode(paired_blocks)).select(
        "doc_id",
        "hub",
        F.least(block, "partner").alias("row"),
        F.greatest(block, "partner").alias("column"),
    )


def _verify_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute exact similarity within each tile and return edges ``a``, ``b`` spanning its connected components."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in slice_by_groups(batches, _TILE_KEYS):
            ids = batch["doc_id"].to_numpy()
            roots = ids[_find_tile_components(batch["text"], offsets, similarity)]
            yield pa.record_batch({"a": ids[ids != roots], "b": roots[ids != roots]})

    return map_batches(
        compute_edges,
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        "a long, b long",
    )


def _with_component(
    df: DataFrame, labels: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    labelled = lookup_join(df, labels.toDF(join_key, "component_id"), join_key)
    return labelled.withColumn("component_id", F.coalesce("component_id", join_key))


def _shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = distinct_per_group(
        *Words.between_blanks(texts, lower=True).shingle_hashes(width)
    )
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _shingle_sets(similarity.width, texts)
    hashes = shingle_sets.values.to_numpy().view(np.uint64)
    offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
    n_bands = bands_needed(similarity.threshold, similarity.band_rows, similarity.miss)
    keys = band_keys(
        sketch_sets(hashes, offsets, n_bands * similarity.band_rows),
        similarity.band_rows,
    )

    def compute_digest(values: np.ndarray) -> np.ndarray:
        return np.diff(np.cumulative_sum(values, include_initial=True)[offsets]).view(
            np.int64
        )

    buckets = pa.FixedSizeListArray.from_arrays(keys.ravel(), n_bands)
    sizes = pc.list_value_length(shingle_sets)
    return to_struct_array(
        n_shingles=sizes,
        digest_a=compute_digest(hashes),
        digest_b=compute_digest(mix64(hashes)),
        buckets=buckets,
    )


def _find_tile_components(
    texts: pa.Array, tile_offsets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the lowest index in each text's component within its tile. Shingles are compared word by word."""
    shingles, offsets = distinct_per_group(
        *Words.between_blanks(texts, lower=True).shingle_numbers(similarity.width)
    )
    roots = []
    for start, end in zip(tile_offsets[:-1], tile_offsets[1:], strict=True):
        sizes = np.diff(offsets[start : end + 1])
        overlaps = _overlaps(
            shingles[offsets[start] : offsets[end]],
            group_indices(offsets[start : end + 1]),
            end - start,
        )
        roots.append(
            start
            + _find_component_roots(
                similarity.is_met(overlaps, sizes[:, None] + sizes - overlaps)
                & (overlaps > 0)
            )
        )
    return np.concatenate(roots)


def _overlaps(shingles: np.ndarray, text_indices: np.ndarray, texts: int) -> np.ndarray:
    """Count shared shingles for each pair of texts by multiplying the incidence matrix by its transpose in chunks."""
    order = np.argsort(shingles)
    doc_freqs = np.unique_counts(shingles).counts
    rows = text_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    overlaps = np.zeros((texts, texts), np.int64)
    chunk_size = max(_MATRIX_CELLS // texts, 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((texts, columns[cells][-1] - start + 1), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
