"""Finds pairs of 64-bit values within a small Hamming distance using a binary trie self-join.

A sorted array forms an implicit binary trie: a node is an index range, and its children are the
two subranges in which the next bit is 0 and 1.
"""

from collections.abc import Iterator

import numpy as np

_BITS = 64
_PAIRS_PER_STEP = 1 << 16


def find_close_pairs(
    values: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs in the same trie within Hamming distance `max_distance`.

    Node pairs are expanded from each trie's root. Each mismatched bit adds one to the distance,
    and a pair is pruned with its subtrees once it exceeds the limit. Pairs are processed
    depth-first in bounded batches, so memory does not grow with the number of matches.

    Args:
        values: Unsigned values, distinct and ascending within each trie.
        bounds: The start offset of each trie in `values`, followed by the final end offset.
    """
    bit_prefix_sums = np.zeros((_BITS, len(values) + 1), np.int32)
    for bit in range(_BITS):
        bit_prefix_sums[bit, 1:] = np.cumsum(values >> np.uint64(bit) & np.uint64(1))
    starts, ends = bounds[:-1], bounds[1:]
    stack = [(_BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        pairs = _expand_node_pairs(pairs, bit_prefix_sums[bit], max_distance)
        left, left_end, right, right_end, _ = pairs
        # When both nodes hold a single value, compute their Hamming distance directly.
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_close = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        if is_close.any():
            yield left[is_close], right[is_close]
        internal_pairs = pairs[:, ~is_leaf_pair]
        for start in range(0, internal_pairs.shape[1], _PAIRS_PER_STEP):
            stack.append((bit - 1, internal_pairs[:, start : start + _PAIRS_PER_STEP]))


def label_components(
    values: np.ndarray, bounds: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each value with the smallest index in its `find_close_pairs` connected component."""
    parents = np.arange(len(values))
    for left, right in find_close_pairs(values, bounds, max_distance):
        while (needs_merge := parents[left] != parents[right]).any():
            left = parents[left[needs_merge]]
            right = parents[right[needs_merge]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
    return parents


def _expand_node_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand each node pair into its child pairs, pruning those that cannot contain a match."""
    left, left_end, right, right_end, distances = pairs
    left_split = left_end - (bit_prefix_sums[left_end] - bit_prefix_sums[left])
    right_split = right_end - (bit_prefix_sums[right_end] - bit_prefix_sums[right])
    children = np.hstack(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ]
    )
    left, left_end, right, right_end, distances = children
    both_nonempty = (left < left_end) & (right < right_end)
    # Drop values paired with themselves and the symmetric duplicate of each sibling pair.
    is_ordered = left < right_end - 1
    return children[:, both_nonempty & is_ordered & (distances <= max_distance)]
