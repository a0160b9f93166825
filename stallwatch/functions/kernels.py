"""Array kernels that run in Python workers on Arrow batches partitioned by Spark.

The module is pickled by value with the tasks, so executors don't need the library installed.
"""

import sys
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a table of complete groups and the row indices of the group boundaries; returns the columns to append.
GroupScan = Callable[[pa.Table, list[int]], list[pa.Array]]

_SIGNATURE_SEED = 20250101
_CACHE_BLOCK_ROWS = 32
_MAX_NODES_IN_MEMORY = 500_000


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def make_minhash_kernel(signature_size: int) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that computes each hash set's MinHash using `signature_size` fixed 64-bit permutations."""
    multipliers, increments = np.frombuffer(
        np.random.RandomState(_SIGNATURE_SEED).bytes(16 * signature_size), "<u8"
    ).reshape(2, -1)

    def compute_minhash(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        columns = [
            np.minimum.reduceat(hashes * (a | 1) + b, starts)
            for a, b in zip(multipliers, increments)
        ]
        return _to_list_array(np.stack(columns, axis=1) >> 1)

    return compute_minhash


def make_bit_slice_kernel(
    signature_size: int, num_bits: int
) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that bit-slices each signature into `num_bits` words.

    Each word packs one bit position from all signature values. The middle bits are used because they are well mixed.
    """

    def compute_bit_slices(signatures: pa.Array) -> pa.Array:
        middle_bits = (
            signatures.flatten().to_numpy().reshape(-1, signature_size) >> 24
        ).astype(np.uint16)
        return _to_list_array(
            np.hstack(
                [
                    np.packbits(middle_bits >> bit & 1, axis=1).view(np.uint64)
                    for bit in range(num_bits)
                ]
            )
        )

    return compute_bit_slices


def map_complete_groups(
    scan: GroupScan, group_col: str, output_cols: list[str]
) -> Callable:
    """Build a partition mapper that buffers sorted batches so that `scan` only receives complete groups."""

    def apply_scan(table: pa.Table) -> list[pa.RecordBatch]:
        group_keys = table[group_col].to_numpy()
        bounds = [
            0,
            *(np.flatnonzero(group_keys[1:] != group_keys[:-1]) + 1).tolist(),
            len(group_keys),
        ]
        for name, column in zip(output_cols, scan(table, bounds)):
            table = table.append_column(name, column)
        return table.combine_chunks().to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            group_keys = batch[group_col].to_numpy()
            complete_rows = np.flatnonzero(group_keys != group_keys[-1:])
            if len(complete_rows):
                yield from apply_scan(
                    pa.Table.from_batches(
                        [*buffer, batch.slice(0, complete_rows[-1] + 1)]
                    )
                )
                buffer = []
                batch = batch.slice(complete_rows[-1] + 1)
            buffer.append(batch)
        if buffer:
            yield from apply_scan(pa.Table.from_batches(buffer))

    return process_partition


def trailing_medians(value_col: str, window_size: int, min_periods: int) -> GroupScan:
    """Build a scan for the rolling median of up to `window_size` preceding rows; null with fewer than `min_periods`."""

    def scan(table: pa.Table, bounds: list[int]) -> list[pa.Array]:
        values = table[value_col].to_numpy()
        medians = np.full(len(values), np.nan)
        for start, end in pairwise(bounds):
            if end - start > min_periods:
                medians[start + 1 : end] = (
                    pd.Series(values[start : end - 1])
                    .rolling(window_size, min_periods)
                    .median()
                )
        return [pa.array(medians, from_pandas=True)]

    return scan


def window_start_times(time_col: str, window_duration: int) -> GroupScan:
    """Build a scan for each row's window start time. The first row past the end of a window starts the next one."""

    def scan(table: pa.Table, bounds: list[int]) -> list[pa.Array]:
        window_starts = table[time_col].to_numpy().tolist()
        for start, end in pairwise(bounds):
            for row in range(start + 1, end):
                if window_starts[row] < window_starts[row - 1] + window_duration:
                    window_starts[row] = window_starts[row - 1]
        return [pa.array(window_starts, pa.int64())]

    return scan


def find_root_ancestors(node_col: str, parent_col: str) -> GroupScan:
    """Build a scan for each row's root and depth. The root is the first ancestor not among the group's earlier rows."""

    def scan(table: pa.Table, bounds: list[int]) -> list[pa.Array]:
        nodes = table[node_col].to_numpy().tolist()
        roots = table[parent_col].to_numpy().tolist()
        depths = [1] * len(nodes)
        for start, end in pairwise(bounds):
            row_by_node = {}
            for row in range(start, end):
                if (parent_row := row_by_node.get(roots[row])) is not None:
                    roots[row], depths[row] = roots[parent_row], depths[parent_row] + 1
                row_by_node[nodes[row]] = row
        return [pa.array(roots, pa.int64()), pa.array(depths, pa.int64())]

    return scan


def retained_window_counts(
    item_col: str, time_col: str, window_duration: int, retention: int
) -> GroupScan:
    """Build a scan that counts the retained rows in each row's trailing window and flags those retained at the end.

    A row is evicted when another row arrives for the same item, or with a timestamp at least `retention` later.
    """

    def scan(table: pa.Table, bounds: list[int]) -> list[pa.Array]:
        items = table[item_col].to_numpy().tolist()
        times = table[time_col].to_numpy().tolist()
        counts = []
        is_retained = np.zeros(len(times), bool)
        for start, end in pairwise(bounds):
            sorted_entries, num_expired, entry_by_item = [], 0, {}
            for row in range(start, end):
                time = times[row]
                previous_entry = entry_by_item.get(items[row])
                if previous_entry:
                    index = bisect_left(sorted_entries, previous_entry, num_expired)
                    if sorted_entries[index : index + 1] == [previous_entry]:
                        del sorted_entries[index]
                entry_by_item[items[row]] = entry = (time, row)
                insort(sorted_entries, entry, num_expired)
                num_expired = bisect_left(
                    sorted_entries, (time - retention + 1,), num_expired
                )
                window_start = bisect_left(
                    sorted_entries, (time - window_duration,), num_expired
                )
                counts.append(
                    bisect_left(sorted_entries, (time + 1,), window_start)
                    - window_start
                )
            is_retained[[row for _, row in sorted_entries[num_expired:]]] = True
        return [pa.array(counts, pa.int64()), pa.array(is_retained)]

    return scan


def tile_matches(masks: Sequence[int], max_distance: int) -> GroupScan:
    """Build a scan that matches each query row in a tile against the tile's candidates (see `operators.crowds`).

    The scan returns the total match weight, the minimum Hamming distance and the latest match. To avoid double
    counting, two hashes that are equal under several masks match only in the first mask's tile.
    """
    masks, no_match_distance = np.array(masks, np.int64).view(np.uint64), 65

    def scan(table: pa.Table, bounds: list[int]) -> list[pa.Array]:
        input_cols = ("phash", "shown", "turn", "at", "owner", "weight", "mask_number")
        hashes, is_candidate, seq_numbers, times, owners, weights, mask_numbers = (
            table[name].to_numpy() for name in input_cols
        )
        hashes = hashes.view(np.uint64)
        recency = (
            np.cumsum(
                np.r_[True, (times[1:] != times[:-1]) | (owners[1:] != owners[:-1])],
                dtype=np.int32,
            )
            * no_match_distance
        )
        counts = np.zeros_like(weights)
        min_distances = np.full(len(table), no_match_distance, np.int32)
        latest_rows = np.arange(len(table))
        for start, end in pairwise(bounds):
            candidate_start = start + np.searchsorted(is_candidate[start:end], 1)
            for block_start in range(
                start,
                candidate_start if candidate_start < end else start,
                _CACHE_BLOCK_ROWS,
            ):
                queries = slice(
                    block_start, min(block_start + _CACHE_BLOCK_ROWS, candidate_start)
                )
                candidates = slice(candidate_start, end)
                diff_bits = hashes[queries, None] ^ hashes[candidates]
                distances = np.bitwise_count(diff_bits)
                is_match = (distances <= max_distance) & (
                    seq_numbers[candidates] <= seq_numbers[queries, None]
                )
                is_match &= owners[candidates] != owners[queries, None]
                for mask in masks[: mask_numbers[start]]:
                    is_match &= diff_bits & mask != 0
                counts[queries] = is_match @ weights[candidates]
                min_distances[queries] = no_match_distance - (
                    (no_match_distance - distances) * is_match
                ).max(axis=1)
                latest_rows[queries] = candidate_start + (
                    (recency[candidates] - distances) * is_match
                ).argmax(axis=1)
        latest_distances = np.bitwise_count(hashes ^ hashes[latest_rows]).astype(
            np.int32
        )
        latest_match = map(
            pa.array, (times[latest_rows], owners[latest_rows], latest_distances)
        )
        return [
            pa.array(counts),
            pa.array(min_distances, mask=min_distances == no_match_distance),
            *latest_match,
        ]

    return scan


def first_block_reaching(
    block_maxima: np.ndarray, owners: np.ndarray
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a kernel that finds, per (block, threshold), the next block whose maximum is at least the threshold.

    Only blocks with the same owner qualify. The result is null if there is none.
    """

    def find_next_block(blocks: pa.Array, thresholds: pa.Array) -> pa.Array:
        blocks = blocks.to_numpy()
        thresholds = thresholds.to_numpy()
        next_blocks = np.zeros(len(blocks), np.int32)
        for block, rows in pd.Series(blocks).groupby(blocks).indices.items():
            next_blocks[rows] = (
                block
                + 1
                + np.searchsorted(
                    np.maximum.accumulate(block_maxima[block + 1 :]), thresholds[rows]
                )
            )
        return pa.array(
            next_blocks,
            mask=(next_blocks == len(block_maxima))
            | (owners.take(next_blocks, mode="clip") != owners[blocks]),
        )

    return find_next_block


def spanning_edges(earlier_col: str, later_col: str) -> Callable:
    """Build a partition mapper that prunes redundant edges using union-find.

    It keeps each node's first edge to an earlier node and any edge that merges two components: at most two per node.
    The state is reset when it grows too large, which bounds memory and only lets some redundant edges through.
    """

    def prune_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, seen_dst_nodes = {}, set()

        def find_root(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node] = node = parents.get(parent, parent)
            return node

        for batch in batches:
            if len(parents) > _MAX_NODES_IN_MEMORY:
                parents.clear()
                seen_dst_nodes.clear()
            endpoints = np.stack(
                [batch[earlier_col].to_numpy(), batch[later_col].to_numpy()]
            )
            nodes, (src_indices, dst_indices) = np.unique(
                endpoints, return_inverse=True
            )
            roots = np.fromiter(map(find_root, nodes.tolist()), np.int64)
            is_unseen = np.fromiter(
                (node not in seen_dst_nodes for node in nodes.tolist()), bool
            )
            keep_mask = (roots[src_indices] != roots[dst_indices]) | is_unseen[
                dst_indices
            ]
            for row, (src, dst) in zip(
                np.flatnonzero(keep_mask), endpoints.T[keep_mask].tolist()
            ):
                keep_mask[row] = dst not in seen_dst_nodes or find_root(
                    src
                ) != find_root(dst)
                seen_dst_nodes.add(dst)
                parents[find_root(dst)] = find_root(src)
            yield batch.filter(keep_mask)

    return prune_edges
