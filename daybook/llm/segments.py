"""Find all maximal-scoring segments of a sequence in linear time.

Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences"
(1999). The result is equivalent to selecting the highest-scoring segment and recursing on the
elements to its left and right.
"""

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: int
    total_after: int
    # Index of the nearest preceding candidate with a lower `total_before`, or -1 if there is none.
    lower: int


def maximal_segments(
    positive_elements: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return (start, exclusive end, score) for each maximal segment, from left to right.

    `positive_elements` holds (position, running total before, running total after) for each element
    with a positive score. No segment has a prefix or suffix that sums to zero.
    """
    candidates: list[_Candidate] = []
    for position, total_before, total_after in positive_elements:
        start, lower_index = position, len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total_after:
                break
            previous = candidates[lower_index]
            del candidates[lower_index:]
            start = previous.start
            total_before = previous.total_before
            lower_index = previous.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, lower_index)
        )
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
