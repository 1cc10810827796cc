"""Signature trees over sets, with a dual-tree traversal for finding similar pairs.

A leaf stores one set's token bitmap and size. An internal node stores the bitwise OR of its
children's bitmaps and the range of their sizes. This gives an upper bound on the overlap between
any set under one node and any set under another, so entire pairs of subtrees can be pruned.

Most trees have only a few leaves, so many are stored and traversed together, level by level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from footreach.kernels.arrays import concatenated_ranges
from footreach.llm.texts import lengths_to_offsets

FANOUT = 4

_WORDS_PER_STEP = 1 << 17


class _Level(NamedTuple):
    """The nodes at one level of the forest.

    ``hidden`` counts tokens lost to hash collisions: the maximum of set size minus bitmap popcount
    over the sets under a node.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    child_offsets: np.ndarray | None = None

    def parents(self, child_starts: np.ndarray) -> "_Level":
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.maximum.reduceat(self.hidden, child_starts),
            np.append(child_starts, len(self.bitmaps)),
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a mask of node pairs whose Jaccard upper bound is at least ``percent``."""
        overlap = _bit_counts(self.bitmaps[left] & self.bitmaps[right])
        overlap += np.minimum(self.hidden[left], self.hidden[right])
        overlap = np.minimum(
            overlap, np.minimum(self.largest[left], self.largest[right])
        )
        size_sum = np.maximum(self.smallest[left], overlap) + np.maximum(
            self.smallest[right], overlap
        )
        return 100 * overlap >= percent * (size_sum - overlap)

    def child_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each node pair into all of its child pairs with left index <= right index."""
        starts = self.child_offsets[:-1, None]
        ends = self.child_offsets[1:, None]
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        left_children = starts[left] + left_offsets
        right_children = starts[right] + right_offsets
        is_valid = (
            (left_children < ends[left])
            & (right_children < ends[right])
            & (left_children <= right_children)
        )
        return left_children[is_valid], right_children[is_valid]


class SignatureForest:
    """A collection of signature trees, where tree ``i`` indexes sets ``offsets[i]:offsets[i + 1]``.

    Pruning works best when each tree's sets are sorted by size. ``bitmaps`` has one row of 64-bit
    words per set. Hash collisions between tokens can only cause false positives. If the bitmaps
    are collision-free (``is_exact``), tokens that occur in only one set need no bit, and the
    traversal returns exactly the similar pairs.
    """

    def __init__(
        self,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        offsets: np.ndarray,
        is_exact: bool,
    ):
        collision_counts = (
            np.zeros_like(sizes) if is_exact else sizes - _bit_counts(bitmaps)
        )
        self._levels = [_Level(bitmaps, sizes, sizes, collision_counts)]
        self.visited_pairs = 0
        while offsets[-1] >= len(offsets):
            parent_counts = -(-np.diff(offsets) // FANOUT)
            parent_indices = concatenated_ranges(
                np.zeros_like(parent_counts), parent_counts
            )
            child_starts = offsets[:-1].repeat(parent_counts) + FANOUT * parent_indices
            self._levels.append(self._levels[-1].parents(child_starts))
            offsets = lengths_to_offsets(parent_counts)

    def similar_pairs(
        self, left_trees: np.ndarray, right_trees: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs of sets that pass the similarity bound for each (left, right) tree pair.

        Each right tree index must be at least its left tree index. The traversal is depth-first
        with a bounded batch size, so memory use does not grow with the number of pairs.
        """
        batch_size = max(
            _WORDS_PER_STEP // max(self._levels[0].bitmaps.shape[1], FANOUT**2), 1
        )
        stack = [(len(self._levels) - 1, left_trees, right_trees)]
        while stack:
            height, left, right = stack.pop()
            if len(left) > batch_size:
                stack.append((height, left[batch_size:], right[batch_size:]))
                left = left[:batch_size]
                right = right[:batch_size]
            level = self._levels[height]
            self.visited_pairs += len(left)
            is_candidate = level.may_reach(left, right, percent)
            if height == 0:
                is_candidate &= left != right
                yield left[is_candidate], right[is_candidate]
            elif is_candidate.any():
                stack.append(
                    (
                        height - 1,
                        *level.child_pairs(left[is_candidate], right[is_candidate]),
                    )
                )


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
