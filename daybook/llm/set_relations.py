"""Exact Jaccard similarity join within a single task, using set relations to skip work.

Implements both techniques from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Index-level skipping splits posting lists into blocks by set size, sorted by token position,
so a block scan stops at the first entry that fails the position filter. Answer-level skipping avoids
probing for a set that is highly similar to one already processed: its overlaps are computed
incrementally from that set's overlaps and the difference between the two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import (
    is_run_start,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class WeightedSets:
    """Sets in CSR layout: set `s` has `sizes[s]` elements and shared tokens `tokens[offsets[s]:offsets[s + 1]]`.

    A token's weight is the number of elements it represents. All sets list their tokens in the same
    global order, with unshared elements implicitly ordered first.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the inclusive suffix sums of token weights within each set."""
        prefix_sums = lengths_to_offsets(self.weights)
        return (
            prefix_sums[self.offsets[1:]][parent_indices(self.offsets)]
            - prefix_sums[:-1]
        )


class _Probe(NamedTuple):
    """A query set restricted to tokens in the index, with their vocabulary indices in `terms`."""

    number: int
    size: int
    terms: np.ndarray
    remaining: np.ndarray


class _DeltaProbe(NamedTuple):
    """A probe stored as a delta from a leader; its matches may be up to `slack` below the leader's required overlap."""

    probe: _Probe
    gained: np.ndarray
    lost: np.ndarray
    slack: int


class SkippingIndex:
    """Inverted index for finding sets with a Jaccard similarity of at least `threshold`."""

    def __init__(self, sets: WeightedSets, threshold: Fraction):
        self._sets = sets
        # Two sets are similar if their overlap is at least this fraction of the sum of their sizes.
        self._part = threshold.numerator
        self._whole = threshold.numerator + threshold.denominator
        self._vocabulary, first_indices, self._terms = np.unique(
            sets.tokens, return_index=True, return_inverse=True
        )
        self._weights = sets.weights[first_indices]
        self._stride = int(sets.sizes.max()) + 1

        set_indices = parent_indices(sets.offsets)
        block_keys = self._terms * self._stride + sets.sizes[set_indices]
        positions = sets.sizes[set_indices] - sets.remaining()
        order = np.lexsort((positions, block_keys))
        is_block_start = is_run_start(block_keys[order])
        self._entry_sets = set_indices[order]
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            order
        ]
        self._block_keys = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._list_starts = lengths_to_offsets(np.bincount(self._terms))

    def answers(self, sets: WeightedSets) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, indices of similar indexed sets) for each query set in `sets`."""
        for leader, followers in self._families(sets):
            overlaps = self._overlaps(
                leader, max([0, *(follower.slack for follower in followers)])
            )
            yield leader.number, self._similar(leader.size, overlaps)
            for probe, added, removed, _ in followers:
                yield probe.number, self._similar(
                    probe.size, overlaps + self._held(added) - self._held(removed)
                )

    def _needed(self, summed_sizes: np.ndarray | int) -> np.ndarray | int:
        return -(-self._part * summed_sizes // self._whole)

    def _similar(self, size: int, overlaps: np.ndarray) -> np.ndarray:
        return np.flatnonzero(overlaps >= self._needed(size + self._sets.sizes))

    def _families(self, sets: WeightedSets) -> list[tuple[_Probe, list[_DeltaProbe]]]:
        """Group consecutive sets into a leader probe and followers expressed as small deltas from it."""
        is_indexed, terms = lookup_sorted(self._vocabulary, sets.tokens)
        offsets = np.flatnonzero(is_indexed).searchsorted(sets.offsets)
        suffix_weights = sets.remaining()[is_indexed]
        groups: list[tuple[_Probe, list[_DeltaProbe]]] = []
        for set_index, size in enumerate(sets.sizes.tolist()):
            term_slice = slice(offsets[set_index], offsets[set_index + 1])
            probe = _Probe(
                set_index, size, terms[term_slice], suffix_weights[term_slice]
            )
            if groups and (follower := self._follower(groups[-1][0], probe)):
                groups[-1][1].append(follower)
            else:
                groups.append((probe, []))
        return groups

    def _follower(self, leader: _Probe, probe: _Probe) -> _DeltaProbe | None:
        """Return `probe` as a delta from `leader`, or None if probing the index directly is cheaper."""
        delta = np.zeros(len(self._vocabulary), np.int8)
        delta[probe.terms] = 1
        delta[leader.terms] -= 1
        added = np.flatnonzero(delta > 0)
        removed = np.flatnonzero(delta < 0)
        slack = int(self._weights[added].sum()) + self._needed(leader.size - probe.size)
        if len(added) + len(removed) >= len(probe.terms) or 4 * slack > leader.size:
            return None
        return _DeltaProbe(probe, added, removed, slack)

    def _overlaps(self, probe: _Probe, slack: int) -> np.ndarray:
        """Compute the overlap with each indexed set; sets more than `slack` below the required overlap may get 0."""
        candidates = self._candidates(probe, slack)
        offsets = self._sets.offsets
        probe_weights = np.zeros(len(self._vocabulary))
        probe_weights[probe.terms] = self._weights[probe.terms]
        starts = offsets[candidates]
        ends = offsets[candidates + 1]
        shared_weights = probe_weights[self._terms[concat_ranges(starts, ends)]]
        return np.bincount(
            np.repeat(candidates, ends - starts), shared_weights, len(self._sets.sizes)
        )

    def _candidates(self, probe: _Probe, slack: int) -> np.ndarray:
        """Return sets that share a token with the probe and pass the size and position filters, relaxed by `slack`."""
        min_size = max(
            -(
                (slack * self._whole - self._part * probe.size)
                // (self._whole - self._part)
            ),
            0,
        )
        max_sizes = np.minimum(
            (probe.remaining + slack) * self._whole // self._part - probe.size,
            self._stride - 1,
        )
        blocks = concat_ranges(
            self._block_keys.searchsorted(probe.terms * self._stride + min_size),
            self._block_keys.searchsorted(
                probe.terms * self._stride + max_sizes, "right"
            ),
        )
        sizes = self._block_keys[blocks] % self._stride
        max_positions = sizes - np.maximum(self._needed(probe.size + sizes) - slack, 1)
        scan_ends = self._entry_keys.searchsorted(
            blocks * self._stride + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(
                self._entry_sets[concat_ranges(self._block_starts[blocks], scan_ends)]
            )
        )

    def _held(self, terms: np.ndarray) -> np.ndarray:
        """Return each indexed set's weighted overlap with `terms`."""
        starts = self._list_starts[terms]
        ends = self._list_starts[terms + 1]
        weights = np.repeat(self._weights[terms], ends - starts)
        return np.bincount(
            self._entry_sets[concat_ranges(starts, ends)],
            weights,
            len(self._sets.sizes),
        )
