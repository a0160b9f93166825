"""Trie-based Jaccard similarity join for a bounded number of sets.

Sets are sorted in one global token order and indexed in a trie, so sets with a common prefix share a path. All probes
traverse the trie together, and the overlap with a path is computed once for all the sets below it. A probe is pruned
from a subtree as soon as its remaining tokens, or those of the subtree's longest set, are too few to reach the
threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _rank_bitmask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)


class RankedSets:
    """Sorted integer sets, encoded as `paths` of the ranks of tokens that occur in at least two sets.

    Tokens unique to one set cannot contribute to an overlap, so they are counted only in `sizes`.
    """

    def __init__(self, sets: pa.Array):
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        _, token_ids, frequencies = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[token_ids]
        ranks = (np.cumsum(frequencies > 1) - 1)[token_ids[is_shared]]
        set_ids = np.arange(len(sets)).repeat(self.sizes)[is_shared]
        self.paths = np.split(ranks, np.searchsorted(set_ids, np.arange(1, len(sets))))
        self._bits = np.zeros((ranks.max(initial=0) // 64 + 1, len(sets)), np.uint64)
        np.bitwise_or.at(self._bits, (ranks >> 6, set_ids), _rank_bitmask(ranks))
        self._from_word = np.bitwise_count(self._bits)[::-1].cumsum(
            axis=0, dtype=np.int32
        )[::-1]

    def overlaps(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with `ranks`, which must be sorted."""
        if len(ranks) == 0:
            return np.zeros(len(set_ids), np.int64)
        word_starts = np.flatnonzero(np.diff(ranks >> 6, prepend=-1))
        intersection_bits = (
            self._bits[ranks[word_starts, None] >> 6, set_ids]
            & np.bitwise_or.reduceat(_rank_bitmask(ranks), word_starts)[:, None]
        )
        return np.bitwise_count(intersection_bits).sum(axis=0, dtype=np.int64)

    def remaining(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Count the ranks in each set that are greater than or equal to `rank`."""
        word, bit = divmod(int(rank), 64)
        return self._from_word[word, set_ids] - np.bitwise_count(
            self._bits[word, set_ids] & (2**bit - 1)
        )


class _TrieNode(NamedTuple):
    """A trie node with the ranks on its incoming `edge` and bounds on its subtree. In a leaf, `lowest` is the set id."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    lowest: int
    children: list


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _build_trie(sets: RankedSets, indexed_ids: np.ndarray) -> _TrieNode:
    """Build a compressed trie of the sets in `indexed_ids`.

    In lexicographic order, each subtree is a contiguous range of sets that branches where adjacent sets have the
    shortest common prefix.
    """
    sorted_ids = np.array(
        sorted(
            indexed_ids, key=lambda set_id: sets.paths[set_id].astype(">i4").tobytes()
        )
    )
    paths = [sets.paths[set_id] for set_id in sorted_ids]
    lengths = np.array(list(map(len, paths)))
    sizes = sets.sizes[sorted_ids]
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(paths)]
    )
    roots = []
    stack = [(roots, 0, len(sorted_ids), 0)]
    while stack:
        siblings, start, end, depth = stack.pop()
        span = slice(start, end)
        span_prefix_lengths = prefix_lengths[start : end - 1]
        branch_depth = (
            span_prefix_lengths.min() if len(span_prefix_lengths) else lengths[start]
        )
        node = _TrieNode(
            paths[start][depth:branch_depth],
            lengths[span].max() - depth,
            sizes[span].min(),
            sorted_ids[span].min(),
            [],
        )
        siblings.append(node)
        if len(span_prefix_lengths):
            boundaries = [
                start,
                *(start + 1 + np.flatnonzero(span_prefix_lengths == branch_depth)),
                end,
            ]
            stack.extend(
                (node.children, *child_range, branch_depth)
                for child_range in pairwise(boundaries)
            )
    return roots[0]


def find_similar_sets(
    sets: RankedSets,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set id, matching probe ids) for each indexed set that has matches.

    A probe matches if it has a higher id than the set and their Jaccard similarity is at least `threshold`.
    """
    # Sets of sizes a and b with overlap o have Jaccard similarity >= p / q if o * (p + q) >= p * (a + b).
    size_coeff = threshold.numerator
    overlap_coeff = threshold.numerator + threshold.denominator
    stack = (
        [
            (
                _build_trie(sets, indexed_ids),
                probe_ids,
                np.zeros(len(probe_ids), np.int64),
            )
        ]
        if len(indexed_ids)
        else []
    )
    while stack:
        node, probe_ids, overlaps = stack.pop()
        min_scaled_overlap = size_coeff * (sets.sizes[probe_ids] + node.smallest_size)
        max_remaining = np.minimum(
            sets.remaining(probe_ids, node.edge[0] if len(node.edge) else 0),
            node.longest_rest,
        )
        is_candidate = (
            overlap_coeff * (overlaps + max_remaining) >= min_scaled_overlap
        ) & (probe_ids > node.lowest)
        if not is_candidate.any():
            continue
        probe_ids = probe_ids[is_candidate]
        overlaps = overlaps[is_candidate] + sets.overlaps(probe_ids, node.edge)
        if node.children:
            stack.extend((child, probe_ids, overlaps) for child in node.children)
        elif len(
            matches := probe_ids[
                overlap_coeff * overlaps >= min_scaled_overlap[is_candidate]
            ]
        ):
            yield node.lowest, matches
