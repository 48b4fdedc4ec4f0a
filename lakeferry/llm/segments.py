"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """A span from positive element `first` to `last`, with the prefix sums before and after it."""

    first: int
    last: int
    low: float
    high: float
    # Index of the nearest earlier segment with a smaller `low`, or -1. Used as a skip pointer.
    lower: int


def maximal_segments(
    sums_before: Iterable[float], sums_after: Iterable[float]
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right.

    A maximal segment starts and ends on a positive element, so the only inputs needed are the
    sequence's prefix sums before and after each positive element.
    """
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after)):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            low = to_merge.low
            lower = to_merge.lower
        segments.append(Segment(first, last, low, high, lower))
    return segments
