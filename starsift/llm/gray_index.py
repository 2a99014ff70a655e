"""A tree index over fingerprints in Gray code order, for Hamming distance search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The depth-first search processes this many node pairs at a time to bound memory usage.
_PAIRS_PER_STEP = 1 << 16


class _Level(NamedTuple):
    """One tree level. All fingerprints under a node match its `pattern` on the bits in `mask`."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one binary tree per page, a run of fingerprints sorted by Gray code rank.

    Adjacent fingerprints in Gray code order share their leading bits and, unlike in numeric order,
    a carry flips only one of them. Each node stores the bits common to its whole subtree.
    """

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray):
        level = _Level(~np.zeros_like(fingerprints), fingerprints)
        self._levels = [level]
        while page_sizes.max() > 1:
            n_nodes = len(level.mask)
            offsets = np.arange(n_nodes) - np.repeat(
                np.cumsum(page_sizes) - page_sizes, page_sizes
            )
            left_children = np.flatnonzero(offsets % 2 == 0)
            ones = np.bitwise_and.reduceat(level.pattern, left_children)
            zeros = np.bitwise_and.reduceat(level.mask & ~level.pattern, left_children)
            level = _Level(ones | zeros, ones, np.append(left_children, n_nodes))
            self._levels.append(level)
            page_sizes = (page_sizes + 1) // 2

    def near_pairs(
        self, left_pages: np.ndarray, right_pages: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of fingerprints whose Hamming distance is at most `max_distance`.

        Page pairs must satisfy left <= right. At each level, a node pair adds the mismatches among
        bits that are newly fixed in both nodes. The pair is pruned once the total exceeds
        `max_distance`.
        """
        zeros = np.zeros(len(left_pages), np.uint64)
        stack = [
            (
                len(self._levels) - 1,
                left_pages,
                right_pages,
                zeros,
                zeros.astype(np.uint8),
            )
        ]
        while stack:
            height, a, b, counted_mask, distance = stack.pop()
            mask, pattern, children = self._levels[height]
            fixed_mask = mask[a] & mask[b]
            distance = distance + np.bitwise_count(
                (pattern[a] ^ pattern[b]) & fixed_mask & ~counted_mask
            )
            candidates = np.flatnonzero(distance <= max_distance)
            a, b = a[candidates], b[candidates]
            if children is None:
                yield a[a != b], b[a != b]
                continue
            parent, a, b = _child_pairs(children, a, b)
            frontier = (
                a,
                b,
                fixed_mask[candidates[parent]],
                distance[candidates[parent]],
            )
            for start in range(0, len(a), _PAIRS_PER_STEP):
                stack.append(
                    (
                        height - 1,
                        *(x[start : start + _PAIRS_PER_STEP] for x in frontier),
                    )
                )


def _child_pairs(
    children: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand node pairs to unordered child pairs, as arrays of (parent pair index, left, right)."""
    left = children[a, None] + [0, 0, 1, 1]
    right = children[b, None] + [0, 1, 0, 1]
    is_valid = (
        (left < children[a + 1, None])
        & (right < children[b + 1, None])
        & (left <= right)
    )
    return np.nonzero(is_valid)[0], left[is_valid], right[is_valid]
