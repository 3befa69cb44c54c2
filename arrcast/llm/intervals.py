"""Align two tokenizations of the same bytes by coalescing tokens into minimal groups with shared boundaries."""

from typing import NamedTuple

import numpy as np

from arrcast.llm.batches import lengths_to_offsets


class CoalescedIntervals(NamedTuple):
    """Aligned token groups. Group `g` starts at byte `borders[g]` and at tokens `a_firsts[g]` and `b_firsts[g]`.

    The last element of each of these three arrays is the total count. `a_of_link` and `b_of_link` hold
    the indices of each overlapping pair of A and B tokens, in order.
    """

    borders: np.ndarray
    a_firsts: np.ndarray
    b_firsts: np.ndarray
    a_of_link: np.ndarray
    b_of_link: np.ndarray


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> CoalescedIntervals:
    """Align two token sequences given their token lengths, which must be positive and have equal sums.

    With all tokens sorted by start offset, a new group begins wherever a start is at or past the running
    maximum end offset. Each remaining token starts inside the most recent token of the other sequence,
    so every overlap within a group is found exactly once.
    """
    a_offsets = lengths_to_offsets(a_lengths)
    b_offsets = lengths_to_offsets(b_lengths)
    starts = np.concatenate([a_offsets[:-1], b_offsets[:-1]])
    ends = np.concatenate([a_offsets[1:], b_offsets[1:]])
    is_b = np.repeat([False, True], [len(a_lengths), len(b_lengths)])
    order = np.lexsort((is_b, starts))
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(order) + 1, bool)
    np.greater_equal(starts[1:], running_max_end[:-1], out=is_group_start[1:-1])

    b_prefix_counts = lengths_to_offsets(is_b[order])
    group_starts = np.flatnonzero(is_group_start)
    overlap_indices = np.flatnonzero(~is_group_start)
    b_firsts = b_prefix_counts[group_starts]
    b_counts_at_overlap = b_prefix_counts[overlap_indices + 1]
    return CoalescedIntervals(
        b_offsets[b_firsts],
        group_starts - b_firsts,
        b_firsts,
        overlap_indices - b_counts_at_overlap,
        b_counts_at_overlap - 1,
    )
