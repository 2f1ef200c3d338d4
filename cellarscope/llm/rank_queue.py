"""A priority queue for keys in a small integer range, such as vocabulary ranks."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions by rank, indexed by a hierarchical bitmap of non-empty buckets.

    Each bit in the lowest level tracks a bucket, and each bit in a higher level tracks a word in
    the level below. Finding the minimum rank takes one find-first-set per level (three for 262,144
    ranks), regardless of queue size. Individual entries cannot be deleted, so callers must skip
    stale ones.
    """

    def __init__(self, size: int):
        self._ranks = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Enqueue each position at its rank, ignoring ranks beyond the queue's range."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks < self._ranks)]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(order)]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the non-empty bucket with the lowest rank and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
