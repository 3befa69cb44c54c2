"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.llm.batches import find_run_starts, rebatch_by_key
from arrcast.llm.components import merge_roots
from arrcast.sources.scratch import materialize

# Splitting a trie replicates its fingerprints once per block, which costs more than traversing a trie of this size.
FINGERPRINTS_PER_TRIE = 2**17
FINGERPRINT_BATCH_SIZE = 10_000
PAIR_BATCH_SIZE = 2**15


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, trie_size: int = FINGERPRINTS_PER_TRIE
) -> DataFrame:
    """Return edges (a, b) that group distinct `fingerprint` values into connected components by Hamming distance.

    Two fingerprints are connected if and only if a path with at most `max_distance` bits per step joins them.
    By the pigeonhole principle, when the bits are split into `max_distance + 1` blocks, similar fingerprints
    match on at least one block. Each block is therefore used as a trie prefix, and only the subtrie under
    each prefix value needs a self-join. A subtrie with more than `trie_size` fingerprints is split
    recursively on its remaining bits, which avoids skewed tasks without losing any edges.
    Each task returns a spanning forest of the edges it finds rather than all pairs.
    """

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [_refine_mask(mask, max_distance) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "prefix", FINGERPRINT_BATCH_SIZE):
            values = batch["fingerprint"].to_numpy()
            starts = np.union1d(
                find_run_starts(batch["prefix"].to_numpy()),
                find_run_starts(batch["mask"].to_numpy()),
            )
            roots = values[
                find_linked_positions(values.view(np.uint64), starts, max_distance)
            ]
            yield pa.record_batch({"a": values, "b": roots}).filter(values != roots)

    subtrie_keys = ["mask", "prefix"]
    completed_levels = []
    pending = fingerprints.select(
        "fingerprint", F.lit(_refine_mask(0, max_distance)).alias("masks")
    )
    while True:
        level = pending.selectExpr("fingerprint", "explode(masks) AS mask").selectExpr(
            "*", "fingerprint & mask prefix"
        )
        # With at most `max_distance` unmasked bits left, another split would not separate any fingerprints.
        needs_split = (F.col("count") > trie_size) & (
            64 - F.bit_count("mask") > max_distance
        )
        oversized_subtries = materialize(
            level.groupBy(*subtrie_keys).count().filter(needs_split)
        )
        if oversized_subtries.isEmpty():
            break
        completed_levels.append(level.join(oversized_subtries, subtrie_keys, "anti"))
        rows_to_split = level.join(
            oversized_subtries.withColumn("masks", refine_masks("mask")), subtrie_keys
        )
        pending = materialize(rows_to_split.select("fingerprint", "masks"))

    leaves = reduce(DataFrame.unionByName, completed_levels, level).repartition(
        *subtrie_keys
    )
    return leaves.sortWithinPartitions(*subtrie_keys, "fingerprint").mapInArrow(
        join_tries, "a long, b long"
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return `mask` extended with each block of its unset bits, as signed 64-bit integers."""
    free_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [
        mask + sum(free_bits[block :: max_distance + 1])
        for block in range(max_distance + 1)
    ]


class Tries(NamedTuple):
    """Path-compressed tries stored as arrays indexed by node. An internal node's children are `left` and `left + 1`."""

    start: np.ndarray
    size: np.ndarray
    left: np.ndarray
    all_set: np.ndarray
    all_clear: np.ndarray


def find_linked_positions(
    values: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return, for each fingerprint, the lowest index in its connected component within its own trie.

    `values` concatenates the distinct, sorted fingerprints of each trie, and `starts` holds the trie offsets.
    Nodes are traversed in pairs. The number of bits in which all fingerprints of one node differ from all
    of the other is a lower bound on their distance and never decreases with depth, so a pair is pruned
    once it exceeds `max_distance`.
    """
    tries = _build_tries(values, starts)
    roots = np.arange(len(values))
    component_ids = _label_node_components(tries, roots)
    left_children = tries.left[tries.size > 1]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > PAIR_BATCH_SIZE:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
            continue
        set_a = tries.all_set[a]
        clear_a = tries.all_clear[a]
        set_b = tries.all_set[b]
        clear_b = tries.all_clear[b]
        lower_bound = np.bitwise_count(set_a & clear_b | clear_a & set_b)
        all_within_distance = (
            64 - np.bitwise_count(set_a & set_b | clear_a & clear_b) <= max_distance
        )
        if all_within_distance.any():
            roots = merge_roots(
                roots,
                tries.start[a[all_within_distance]],
                tries.start[b[all_within_distance]],
            )
            component_ids = _label_node_components(tries, roots)

        to_expand = np.flatnonzero(
            (lower_bound <= max_distance)
            & ~all_within_distance
            & (component_ids[a] != component_ids[b])
        )
        if len(to_expand):
            a, b = a[to_expand], b[to_expand]
            larger = np.where(tries.size[a] >= tries.size[b], a, b)
            children = tries.left[larger]
            smaller = a + b - larger
            stack.append(
                (
                    np.concatenate([children, children + 1]),
                    np.concatenate([smaller, smaller]),
                )
            )
    return roots


def _label_node_components(tries: Tries, roots: np.ndarray) -> np.ndarray:
    """Return a label per node. Two nodes share a label only if all their fingerprints are already connected."""
    run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
    is_single_component = run_ids[tries.start] == run_ids[tries.start + tries.size - 1]
    return np.where(
        is_single_component,
        roots[tries.start],
        -1 - np.arange(len(is_single_component)),
    )


def _build_tries(values: np.ndarray, starts: np.ndarray) -> Tries:
    """Build all tries level by level, splitting each node between the adjacent values with the highest differing bit."""
    padded = np.append(values, np.uint64(0))
    diff_bits = padded ^ np.roll(padded, -1)
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    split_keys = np.bitwise_count(diff_bits).astype(np.int64) << 32 | np.arange(
        1, len(diff_bits) + 1
    )

    def reduce_ranges(
        ufunc: np.ufunc, array: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(array, np.column_stack([starts, stops]).ravel())[::2]

    levels, node_count, stops = [], 0, np.append(starts[1:], len(values))
    while len(starts):
        is_internal = stops - starts > 1
        node_count = node_count + len(starts)
        all_set, any_set = (
            reduce_ranges(ufunc, padded, starts, stops)
            for ufunc in (np.bitwise_and, np.bitwise_or)
        )
        levels.append(
            (
                starts,
                stops - starts,
                node_count + 2 * (np.cumsum(is_internal) - 1),
                all_set,
                ~any_set,
            )
        )
        starts, stops = starts[is_internal], stops[is_internal]
        split_points = (
            reduce_ranges(np.maximum, split_keys, starts, stops - 1) & 0xFFFFFFFF
        )
        starts, stops = (
            np.column_stack([starts, split_points]).ravel(),
            np.column_stack([split_points, stops]).ravel(),
        )
    return Tries(*map(np.concatenate, zip(*levels)))
