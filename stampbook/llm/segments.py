"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Sequence
from typing import NamedTuple


class _Candidate(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int
    """Index of the nearest earlier candidate that starts at a lower prefix sum, or -1."""


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return the maximal scoring segments as ``(first, last, score)`` tuples.

    A segment is maximal if it outscores all its proper subsegments and no longer such segment contains it. It begins
    and ends on a positive element, so the inputs cover only those: ``sums_before`` and ``sums_after`` hold the prefix
    sums of the whole sequence before and after each one. ``first`` and ``last`` index the positive elements.
    """
    stack: list[_Candidate] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after, strict=True)):
        first, lower = last, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].low >= low:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].high >= high:
                break
            to_merge = stack[lower]
            del stack[lower:]
            first = to_merge.first
            low = to_merge.low
            lower = to_merge.lower
        stack.append(_Candidate(first, last, low, high, lower))
    return [
        (candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in stack
    ]
