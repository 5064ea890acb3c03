"""Signature trees over a bounded number of sets, with a similarity join by dual-tree traversal.

Each leaf is one set's bitmap, with a bit for each token that could be shared. Each node stores the
OR and AND of its descendants' bitmaps and the range of their set sizes. For two nodes, the ORs give
an upper bound on the overlap of any pair of their sets and the ANDs a lower bound, so a node pair
is pruned or accepted in full once either bound is conclusive. At the leaves both bounds are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from fundloom.llm.arrays import popcount, owners

FAN_OUT = 4

# Approximate number of bitmap words processed per traversal step.
_STEP_WORDS = 1 << 18


@dataclass(frozen=True)
class TreeLevel:
    """Nodes at one height. Node ``n`` has up to ``FAN_OUT`` children, from ``n * FAN_OUT``."""

    any_has: np.ndarray
    all_have: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    weight: np.ndarray

    def __len__(self) -> int:
        return len(self.weight)

    def parents(self) -> TreeLevel:
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.any_has, child_offsets),
            np.bitwise_and.reduceat(self.all_have, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
            np.add.reduceat(self.weight, child_offsets),
        )


class SignatureTree:
    """A tree over selected rows of the input arrays. ``rows`` holds their indices in leaf order."""

    def __init__(
        self,
        rows: np.ndarray,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self.rows = rows[
            np.lexsort((bitmaps[rows, 0], popcount(bitmaps[rows]), sizes[rows]))
        ]
        bitmaps = bitmaps[self.rows]
        sizes = sizes[self.rows]
        self.levels = [TreeLevel(bitmaps, bitmaps, sizes, sizes, weights[self.rows])]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].parents())

    def level(self, height: int) -> TreeLevel:
        """Return the level at ``height`` above the leaves, clamped to the root."""
        return self.levels[min(height, len(self.levels) - 1)]


def find_similar_nodes(
    left: SignatureTree, right: SignatureTree, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield heights with node pairs whose sets are all similar, covering each set pair once.

    In a self-join, symmetric duplicates are skipped and a node may pair with itself.
    """

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    batch_size = max(_STEP_WORDS // left.levels[0].any_has.shape[1], 1)
    root = np.zeros(1, np.int64)
    stack = [(max(len(left.levels), len(right.levels)) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        left_level = left.level(height)
        right_level = right.level(height)
        max_overlap = popcount(left_level.any_has[a] & right_level.any_has[b])
        max_overlap = np.minimum(
            max_overlap, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        is_candidate = meets_threshold(
            max_overlap, left_level.smallest[a] + right_level.smallest[b]
        )
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield height, a, b
            continue
        min_overlap = popcount(left_level.all_have[a] & right_level.all_have[b])
        is_match = meets_threshold(
            min_overlap, left_level.largest[a] + right_level.largest[b]
        )
        yield height, a[is_match], b[is_match]
        child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a = (a[~is_match, None] * FAN_OUT + child_a).ravel()
        b = (b[~is_match, None] * FAN_OUT + child_b).ravel()
        is_valid = (a < len(left.level(height - 1))) & (
            b < len(right.level(height - 1))
        )
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )


def link_sets(
    tokens: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    right_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Similarity-join the sets in ``right_mask`` with the rest, or self-join if it selects none.

    ``tokens`` may omit tokens unique to one set, but ``sizes`` must count them. Returns, for each
    set, the minimum index in its connected component and the total weight of its similar sets.
    """
    bitmaps = _build_bitmaps(tokens, bounds, right_mask)
    left = right = SignatureTree(np.flatnonzero(~right_mask), bitmaps, sizes, weights)
    if right_mask.any():
        right = SignatureTree(np.flatnonzero(right_mask), bitmaps, sizes, weights)
    roots = np.arange(len(sizes))
    match_weights = np.zeros(len(sizes), np.int64)
    for height, a, b in find_similar_nodes(left, right, threshold):
        if not len(a):
            continue
        span = FAN_OUT**height
        is_distinct = (a != b) | (left is not right)
        _union_components(roots, left.rows[a * span], right.rows[b * span])
        for tree, nodes, other_weights in (
            (left, a, right.level(height).weight[b]),
            (right, b[is_distinct], left.level(height).weight[a[is_distinct]]),
        ):
            ancestors = np.arange(len(tree.rows)) // span
            increments = np.bincount(nodes, other_weights, ancestors[-1] + 1).astype(
                np.int64
            )[ancestors]
            match_weights[tree.rows] += increments
            _union_components(
                roots,
                tree.rows[increments > 0],
                tree.rows[ancestors[increments > 0] * span],
            )
        self_matches = left.rows[
            np.isin(np.arange(len(left.rows)) // span, a[~is_distinct])
        ]
        match_weights[self_matches] -= weights[self_matches]
    return roots, match_weights


def _build_bitmaps(
    tokens: np.ndarray, bounds: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set, using only tokens shared by at least one pair being compared."""
    rows = owners(bounds)
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    if right_mask.any():
        right_counts = np.bincount(
            token_ids[right_mask[rows]], minlength=len(token_counts)
        )
        is_shared = (right_counts > 0) & (right_counts < token_counts)
    token_mask = is_shared[token_ids]
    words, bits = np.divmod((np.cumsum(is_shared) - 1)[token_ids[token_mask]], 64)
    bitmaps = np.zeros((len(bounds) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows[token_mask], words), np.uint64(1) << bits.astype(np.uint64)
    )
    return bitmaps


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair in place. ``roots`` maps each element to its component's minimum index."""
    while (disconnected := roots[a] != roots[b]).any():
        a = roots[a[disconnected]]
        b = roots[b[disconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
