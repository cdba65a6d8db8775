"""Signature tree for a Jaccard similarity self-join over the token sets of one tile."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from segmentry.llm.arrays import sizes_to_offsets, offsets_to_run_ids

FANOUT = 4
MAX_BITMAP_WORDS = 128
_PAIRS_PER_STEP = 512


class _Level(NamedTuple):
    """The nodes of one tree level, each covering ``span`` consecutive sets."""

    span: int
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maximum number of bit collisions within any single set under the node.
    hidden: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return _Level(
            self.span * FANOUT,
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Return whether each node pair's Jaccard upper bound is at least ``percent``."""
        overlap = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[a], self.hidden[b])
        overlap = np.minimum(overlap, np.minimum(self.largest[a], self.largest[b]))
        sizes = np.maximum(self.smallest[a], overlap) + np.maximum(
            self.smallest[b], overlap
        )
        return 100 * overlap >= percent * (sizes - overlap)


class SignatureTree:
    """Tree of token sets in which each node stores its leaves' ORed bitmaps and size range.

    Args:
        tokens: each set's tokens that may occur in other sets. Similar sets should be adjacent.
        sizes: each set's size, including tokens unique to that set.
    """

    def __init__(self, tokens: Sequence[np.ndarray], sizes: np.ndarray):
        self._tokens, self._sizes = tokens, sizes
        self._levels = [self._leaves()]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self.pairs_visited = 0

    def links(self, percent: int, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield both indices and the overlap of each similar pair of sets in different components.

        The caller may merge component ``labels`` in place while iterating; the traversal
        then prunes node pairs that fall within a single component.
        """
        for left, right in self._traverse(percent, labels):
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                if labels[a] == labels[b]:
                    continue
                overlap = len(
                    np.intersect1d(self._tokens[a], self._tokens[b], assume_unique=True)
                )
                if 100 * overlap >= percent * (
                    self._sizes[a] + self._sizes[b] - overlap
                ):
                    yield a, b, overlap

    def _leaves(self) -> _Level:
        set_ids = offsets_to_run_ids(
            sizes_to_offsets([len(tokens) for tokens in self._tokens])
        )
        _, token_ids, frequencies = np.unique(
            np.concatenate(self._tokens), return_inverse=True, return_counts=True
        )
        shared = frequencies > 1
        n_words = min(int(shared.sum()) // 64 + 1, MAX_BITMAP_WORDS)
        set_ids = set_ids[shared[token_ids]]
        token_ids = token_ids[shared[token_ids]]
        bits = np.zeros((len(self._sizes), 64 * n_words), bool)
        bits[set_ids, np.cumsum(shared)[token_ids] % (64 * n_words)] = True
        collisions = np.bincount(set_ids, minlength=len(bits)) - bits.sum(axis=1)
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        return _Level(1, bitmaps, self._sizes, self._sizes, collisions)

    def _traverse(self, percent: int, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse node pairs depth-first from (root, root) and yield candidate leaf pairs."""
        children = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
        stack = [(len(self._levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, pairs = stack.pop()
            level = self._levels[height]
            self.pairs_visited += pairs.shape[1]
            starts = np.arange(0, len(labels), level.span)
            min_labels = np.minimum.reduceat(labels, starts)[pairs].min(axis=0)
            pairs = pairs[
                :, min_labels < np.maximum.reduceat(labels, starts)[pairs].max(axis=0)
            ]
            pairs = pairs[:, level.may_link(*pairs, percent)]
            if height == 0:
                yield pairs
                continue
            a, b = pairs = (pairs[:, :, None] * FANOUT + children).reshape(2, -1)
            pairs = pairs[:, (a <= b) & (b < len(self._levels[height - 1].bitmaps))]
            for start in range(0, pairs.shape[1], _PAIRS_PER_STEP):
                stack.append((height - 1, pairs[:, start : start + _PAIRS_PER_STEP]))
