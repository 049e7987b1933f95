"""Suffix arrays, longest previous factors, and the anchors (minimizers) used to partition suffixes across tasks."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from stampbook.llm.arrays import GOLDEN, find_run_starts

MAX_DEPTH = 1 << 12
"""Maximum prefix length, in bytes, used to compare suffixes."""

# A position within a block is packed into a 32-bit integer with 16 bits of hash.
_BLOCK_SIZE = 1 << 15
_MAX_RUN_LENGTH = 1 << 11
_COMPARE_BATCH_SIZE = 1 << 11


def anchor_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    depth: int,
    width: int,
    max_run_length: int = _MAX_RUN_LENGTH,
) -> dict[str, np.ndarray]:
    """Group the suffixes of at least ``depth`` bytes into runs with the same anchor, for each text in ``bounds``.

    A suffix's anchor is the ``width``-byte substring with the minimum hash in its first ``depth`` bytes, so suffixes
    sharing that prefix share an anchor. Each run has its ``anchor`` hash, its text's ``row``, its ``start`` in that
    text, its number of ``suffixes``, and its number of anchor occurrences, ``places``. That exceeds one only in
    periodic text, where a new run begins about every ``max_run_length`` suffixes.
    """
    changes, anchors = _anchor_changes(data, depth, width)
    ends = np.maximum(bounds[1:] - depth + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([changes, bounds, ends]))
    split_points = split_points[find_run_starts(split_points)]
    starts, sizes = split_points[:-1], np.diff(split_points)
    row = np.searchsorted(bounds, starts, "right") - 1
    starts, sizes, row = (column[starts < ends[row]] for column in (starts, sizes, row))
    anchor, starts = (
        anchors[np.searchsorted(changes, starts, "right") - 1],
        starts - bounds[row],
    )
    run_starts = find_run_starts(anchor, row, starts // max_run_length)
    counts = {
        "suffixes": np.add.reduceat(sizes, run_starts),
        "places": np.diff(run_starts, append=len(starts)),
    }
    return {
        "anchor": anchor[run_starts].view(np.int64),
        "row": row[run_starts],
        "start": starts[run_starts],
    } | counts


def prefix_hashes(data: np.ndarray, depth: int) -> np.ndarray:
    """Hash the first ``depth`` bytes of each suffix of ``data`` that is at least that long."""
    starts = range(0, len(data) - depth + 1, _BLOCK_SIZE)
    return np.concatenate(
        [
            _rolling_hashes(data[start : start + _BLOCK_SIZE + depth - 1], depth)
            for start in starts
        ]
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sort order and the length of each suffix's longest common prefix (LCP) with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().view(np.int64)
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARE_BATCH_SIZE):
        sorted_prefixes = prefixes[order[start - 1 : start + _COMPARE_BATCH_SIZE]]
        mismatches = np.ones((len(sorted_prefixes) - 1, depth + 1), bool)
        np.not_equal(
            sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[:, :depth]
        )
        lcp[start : start + _COMPARE_BATCH_SIZE] = mismatches.argmax(axis=1)
    return order, lcp


def previous_factors(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's longest previous factor length and the rank of the earlier suffix it matches.

    The best matches among earlier suffixes are the two nearest in sorted order: the previous and the next with a
    smaller position (Crochemore and Ilie, 2008). ``lcp`` comes from ``sort_suffixes``. Matches shorter than
    ``shortest`` bytes are pruned and reported as 0, with an undefined rank.
    """
    prev_rank, prev_lcp = _previous_smaller(positions, lcp, shortest)
    next_rank, next_lcp = _previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], shortest
    )
    next_rank = len(positions) - 1 - next_rank[::-1]
    next_lcp = next_lcp[::-1]
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_rank, next_rank
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the rank and LCP of each suffix's previous smaller position using vectorised pointer jumping."""
    nearest = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero((min_lcp >= shortest) & (positions[nearest] >= positions))
    while len(active):
        skipped = nearest[active]
        min_lcp[active], nearest[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            nearest[skipped],
        )
        active = active[
            (min_lcp[active] >= shortest)
            & (positions[nearest[active]] >= positions[active])
        ]
    return nearest, np.where(min_lcp >= shortest, min_lcp, 0)


def _anchor_changes(
    data: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets in ``data`` at which the anchor position changes, and the new anchors' hashes."""
    *_, indices = _rolling_hash_tables()
    block_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - depth + 1, _BLOCK_SIZE):
        hashes = _rolling_hashes(data[start : start + _BLOCK_SIZE + depth - 1], width)
        packed_keys = (hashes >> 48).astype(np.uint32) << 16 | indices[: len(hashes)]
        minima = _sliding_minima(packed_keys, depth - width + 1)
        changes = find_run_starts(minima)
        positions = (minima[changes] & 0xFFFF).astype(np.int64)
        block_results.append((start + changes, start + positions, hashes[positions]))
    changes, positions, anchors = map(np.concatenate, zip(*block_results, strict=True))
    run_starts = find_run_starts(positions)
    return changes[run_starts], anchors[run_starts]


def _rolling_hashes(block: np.ndarray, width: int) -> np.ndarray:
    powers, inverses, _ = _rolling_hash_tables()
    sums = np.cumulative_sum(block * powers[: len(block)], include_initial=True)
    return (sums[width:] - sums[:-width]) * inverses[: len(sums) - width]


def _sliding_minima(values: np.ndarray, window: int) -> np.ndarray:
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@cache
def _rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute powers of an odd base and of its inverse modulo 2**64, plus an index array.

    The powers let a rolling hash be computed as a difference of prefix sums.
    """
    size = _BLOCK_SIZE + MAX_DEPTH
    inverse = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
    return (
        np.cumprod(np.full(size, GOLDEN)) * GOLDEN,
        np.cumprod(np.full(size, inverse)),
        np.arange(size, dtype="u4"),
    )
