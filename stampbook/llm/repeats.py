"""Exact substring deduplication using suffix arrays and their longest-previous-factor (LPF) arrays.

A suffix starts a duplicate if its LPF reaches the minimum length. Only suffixes sharing a prefix of that length need
to be sorted together, so the corpus's suffix array is built in independent buckets:

1. Suffixes are bucketed by their *anchor* (minimizer), a hashed substring that such suffixes are guaranteed to share.
   Adjacent suffixes usually share it too, so one row represents a run of about eighty. Runs whose anchor occurs only
   once need no sorting.
2. The bytes of the remaining runs are shuffled to their buckets. Buckets of anchors that are adjacent in some text
   share a partition key, ``parcel``, so a duplicated passage is shuffled as a few long spans instead of many
   overlapping runs.
3. Identical runs are deduplicated, keeping the earliest. A task sorts the remaining suffixes whose hash is not unique,
   and computes each one's LPF from the previous and next smaller positions in that order. Duplicates are confirmed
   by comparing bytes; hashes are only used for bucketing and pruning candidates.
4. A bucket too large for one task is split by salting. Suffixes with an earlier match in their split are resolved.
   The rest are retried with wider anchors, which separate texts that only have a line in common.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.arrays import (
    sizes_to_bounds,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    take_bytes,
)
from stampbook.llm.suffixes import (
    MAX_DEPTH,
    anchor_runs,
    prefix_hashes,
    previous_factors,
    sort_suffixes,
)
from stampbook.llm.tasks import (
    map_batches,
    slice_batches,
    slices_by_size,
    materialise,
    to_struct_array,
    slice_by_groups,
)
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import union_all
from stampbook.sinks.files import Location
from stampbook.sinks.work import scratch_folder

BUCKET_BYTES = 1 << 16
"""Approximate maximum text size per bucket. Its sort keys can take up to ``min_bytes`` times as much memory."""

# Approximate maximum number of buckets that share a partition key.
_BUCKETS_PER_PARTITION = 32
# Splitting periodic text into runs this short leaves only a few distinct runs.
_PERIODIC_RUN = 32
_SORT_BATCH_SIZE = 1 << 12
# Document sort key: the id, with nulls last, then the hash of the text.
_DOCUMENT_KEYS = ["rank", "digest"]
_SEGMENT_KEYS = [*_DOCUMENT_KEYS, "offset"]
_RUN_SCHEMA = "rank long, digest long, offset int, anchor long, start int, suffixes int, places int"
_CANDIDATE_SPAN_SCHEMA = (
    "parcel long, is_split boolean, rank long, digest long, offset int, text binary"
)
_VERDICT_SCHEMA = (
    "rank long, digest long, offset int, end int, verdict string, text binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    whole_characters: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 ``text`` is removed if it lies in a substring of ``min_bytes`` that also occurs earlier, ordered
    by id and offset, or anywhere else if ``keep_first`` is false. Duplicates may overlap but never cross documents, and
    are detected on the original input. With ``whole_characters``, spans shrink to character boundaries, so ``kept`` is
    valid UTF-8.

    Null text is treated as empty. Null ids sort last, and texts that share an id are ordered by hash. Rows with the
    same id and text count as one document: they get the same result and do not match each other. Other columns are
    ignored.
    """
    if not 0 < min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    texts = texts.withColumns(
        {
            "rank": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
            "digest": F.xxhash64("text"),
        }
    )
    segments = texts.select(*_DOCUMENT_KEYS, F.lit(0).alias("offset"), "text")
    verdicts = []
    with scratch_folder(docs.sparkSession, "repeats") as scratch:
        for width in chain(
            [max(min_bytes // 5, 1), max(min_bytes * 4 // 5, 1)], repeat(min_bytes)
        ):
            candidates = _find_candidate_spans(
                segments, min_bytes, width, max(bucket_bytes, 2 * min_bytes), scratch
            )
            partitioned = candidates.repartition("parcel").sortWithinPartitions(
                "parcel"
            )
            verdicts.append(
                materialise(
                    map_batches(
                        partial(_classify_spans, min_bytes, width),
                        partitioned,
                        _VERDICT_SCHEMA,
                    ),
                    scratch,
                )
            )
            segments = (
                verdicts[-1]
                .filter(_has_verdict("unsettled"))
                .select(*_SEGMENT_KEYS, "text")
            )
            if segments.isEmpty():
                break
        duplicates = union_all(verdicts).filter(
            _has_verdict("later")
            if keep_first
            else _has_verdict("later") | _has_verdict("source")
        )
        spans = materialise(
            duplicates.groupBy(*_DOCUMENT_KEYS).agg(
                F.collect_list(F.struct("offset", "end")).alias("spans")
            )
        )
    return map_batches(
        partial(_remove_spans, whole_characters),
        _shuffle_hash_join(texts, spans, _DOCUMENT_KEYS, "left"),
        _RESULT_SCHEMA,
    )


def _has_verdict(verdict: str) -> Column:
    return F.col("verdict") == verdict


def _shuffle_hash_join(
    texts: DataFrame, notes: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    # A hash join avoids sorting the texts. The metadata in `notes` is far smaller, so it is the build side.
    return texts.join(notes.hint("shuffle_hash"), on, how)


def _find_candidate_spans(
    segments: DataFrame, depth: int, width: int, bucket_bytes: int, scratch: Location
) -> DataFrame:
    """Return text spans covering the suffixes with a repeated anchor, each with one partition key, ``parcel``."""
    runs = materialise(
        map_batches(partial(_find_runs, depth, width), segments, _RUN_SCHEMA), scratch
    )
    avg_run_length = (depth - width) // 2 + 1
    block_hash = F.xxhash64(
        *_SEGMENT_KEYS,
        F.floor(F.col("start") / (_BUCKETS_PER_PARTITION * avg_run_length)),
    )
    # Adjacent anchors usually have the same minimum block hash and the same size, rounded up to a power of two.
    log2_splits = F.greatest(
        F.ceil(F.log2(F.sum(F.col("suffixes") + (depth - 1)) / bucket_bytes)), F.lit(0)
    )
    buckets = runs.groupBy("anchor").agg(
        F.min(block_hash).alias("home"),
        F.pow(2, log2_splits).cast("long").alias("parts"),
        F.sum("places").alias("found"),
    )
    partition_key = F.xxhash64("home", "parts", F.pmod(block_hash, F.col("parts")))
    run = F.struct(
        "start",
        "suffixes",
        partition_key.alias("parcel"),
        (F.col("parts") > 1).alias("is_split"),
    )
    candidate_runs = lookup_join(
        runs, buckets.filter("found > 1").hint("shuffle_hash"), "anchor", "inner"
    )
    segment_runs = candidate_runs.groupBy(*_SEGMENT_KEYS).agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    joined = _shuffle_hash_join(
        segments, materialise(segment_runs, scratch), _SEGMENT_KEYS
    ).dropDuplicates(_SEGMENT_KEYS)
    return map_batches(
        partial(_extract_candidate_spans, depth), joined, _CANDIDATE_SPAN_SCHEMA
    )


def _find_runs(
    depth: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        runs = anchor_runs(*flatten_bytes(batch["text"]), depth, width)
        yield pa.record_batch(
            runs | {name: batch[name].take(runs["row"]) for name in _SEGMENT_KEYS}
        )


def _extract_candidate_spans(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        runs, row = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        start, counts, partition_keys = (
            runs.field(name).to_numpy() for name in ("start", "suffixes", "parcel")
        )
        skipped = start - sizes_to_bounds(counts)[:-1]
        span_starts = find_run_starts(row, partition_keys, skipped)
        row, start, sizes = (
            row[span_starts],
            start[span_starts],
            np.add.reduceat(counts, span_starts) + depth - 1,
        )
        data, bounds = flatten_bytes(batch["text"])
        yield pa.record_batch(
            {
                name: runs.field(name).take(span_starts)
                for name in ("parcel", "is_split")
            }
            | {name: batch[name].take(row) for name in _DOCUMENT_KEYS}
            | {
                "offset": batch["offset"].to_numpy()[row] + start,
                "text": take_bytes(data, bounds[row] + start, sizes),
            }
        )


def _classify_spans(
    depth: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label spans ``later`` (duplicate), ``source`` (first occurrence) or ``unsettled`` (text kept for a retry)."""
    for candidates, _ in slice_by_groups(batches, ["parcel"], 4 * BUCKET_BYTES):
        candidates = candidates.sort_by([(name, "ascending") for name in _SEGMENT_KEYS])
        data, bounds = flatten_bytes(candidates["text"])
        is_duplicate, is_source = _match_suffixes(data, bounds, depth, width)
        counts = np.diff(bounds) - depth + 1
        is_split = np.repeat(np.asarray(candidates["is_split"]), counts)
        row_starts = sizes_to_bounds(counts)[:-1]
        masks = {
            "later": is_duplicate,
            "source": is_source & ~is_duplicate,
            "unsettled": is_split & ~is_duplicate,
        }
        for verdict, mask in masks.items():
            run_starts = np.union1d(find_run_starts(mask), row_starts)
            run_starts, sizes = (
                run_starts[mask[run_starts]],
                np.diff(run_starts, append=len(mask))[mask[run_starts]] + depth - 1,
            )
            row = np.searchsorted(row_starts, run_starts, "right") - 1
            start = run_starts - row_starts[row]
            offsets = candidates["offset"].to_numpy()[row] + start
            yield pa.record_batch(
                {name: candidates[name].take(row) for name in _DOCUMENT_KEYS}
                | {
                    "offset": offsets,
                    "end": offsets + sizes,
                    "verdict": pa.repeat(verdict, len(sizes)),
                }
                | {
                    "text": take_bytes(
                        data, bounds[row] + start, sizes * (verdict == "unsettled")
                    )
                }
            )


def _match_suffixes(
    data: np.ndarray, bounds: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over suffixes of at least ``depth`` bytes: duplicates of an earlier one, and their sources."""
    runs = anchor_runs(data, bounds, depth, width, _PERIODIC_RUN)
    starts, counts = bounds[runs["row"]] + runs["start"], runs["suffixes"]
    run_codes = (
        take_bytes(data, starts, counts + depth - 1)
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, first_runs, frequencies = np.unique(
        run_codes, return_index=True, return_counts=True
    )
    is_duplicate = np.repeat(first_runs[run_codes] < np.arange(len(run_codes)), counts)
    is_source = np.repeat(frequencies[run_codes] > 1, counts)

    starts, suffix_ids = (
        concat_ranges(offsets[first_runs], counts[first_runs])
        for offsets in (starts, sizes_to_bounds(counts))
    )
    for candidates in _iter_duplicate_indices(prefix_hashes(data, depth)[starts]):
        order, lcp = sort_suffixes(data, starts[candidates], depth)
        positions = suffix_ids[candidates[order]]
        lpf, sources = previous_factors(positions, lcp, depth)
        is_duplicate[positions[lpf >= depth]] = is_source[
            positions[sources[lpf >= depth]]
        ] = True
    return is_duplicate, is_source


def _iter_duplicate_indices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of repeated hashes in batches of a few thousand, keeping equal hashes in the same batch."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    sizes = np.diff(starts, append=len(order))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    # Text order keeps equal suffixes sorted by position, so the nearest-smaller-position search takes few steps.
    return (
        np.sort(order[concat_ranges(starts[batch], sizes[batch])])
        for batch in slices_by_size(sizes, _SORT_BATCH_SIZE)
    )


def _remove_spans(
    whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, bounds = flatten_bytes(batch["text"])
        row, starts, ends = _merge_spans(batch["spans"], bounds)
        if whole_characters:
            char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            starts, ends = (
                char_bounds[np.searchsorted(char_bounds, starts)],
                char_bounds[np.searchsorted(char_bounds, ends + 1) - 1],
            )
            row, starts, ends = (
                column[starts < ends] for column in (row, starts, ends)
            )
        span_bounds = np.searchsorted(row, np.arange(len(bounds)))
        cumulative_removed = sizes_to_bounds(ends - starts)[span_bounds]
        spans = to_struct_array(start=starts - bounds[row], end=ends - bounds[row])
        gap_starts = np.append(0, ends)
        retained_bytes, _ = flatten_bytes(
            take_bytes(data, gap_starts, np.append(starts, len(data)) - gap_starts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": np.diff(cumulative_removed),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "kept": unflatten_bytes(
                    retained_bytes, bounds - cumulative_removed, pa.binary()
                ),
            }
        )


def _merge_spans(
    spans: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans. Return row indices and batch-relative start and end offsets."""
    row = pc.list_parent_indices(spans.fill_null([])).to_numpy()
    starts, ends = (
        bounds[row] + spans.flatten().field(name).to_numpy()
        for name in ("offset", "end")
    )
    order = np.argsort(starts)
    row, starts, max_ends = (
        row[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    group_starts = find_run_starts(row, np.cumsum(starts > np.roll(max_ends, 1)))
    return (
        row[group_starts],
        starts[group_starts],
        np.maximum.reduceat(max_ends, group_starts),
    )
