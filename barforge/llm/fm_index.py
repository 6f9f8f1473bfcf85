"""A compressed full-text index over word ids, searched backwards for many patterns at once.

The text is kept only as its Burrows-Wheeler transform in a wavelet tree: one bit
row for each binary digit of the ids, each row with running counts of its ones. One
step of a search puts one more word before every pattern and costs two
counts a digit, whatever the length of the text.
"""

from __future__ import annotations

import numpy as np


def suffix_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` ids (prefix doubling)."""
    ranks, known = ids.astype(np.int64), 1
    while True:
        follows = np.zeros(len(ids), dtype=np.int64)
        follows[:-known] = ranks[known:] + 1
        keys = ranks * (int(ranks.max()) + 2) + follows
        order = np.argsort(keys)
        known *= 2
        keys = keys[order]
        ranks[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        if known >= min(depth, len(ids)) or ranks[order[-1]] == len(ids) - 1:
            return order


class BitRow:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.blocks.view(np.uint8)[:len(packed)] = packed
        self.before = np.zeros(len(self.blocks), dtype=np.int32)
        np.cumsum(np.bitwise_count(self.blocks[:-1]), out=self.before[1:])
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, ends: np.ndarray) -> np.ndarray:
        block = ends >> 6
        mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)


class FMIndex:
    """Index of ``ids``, which end with 0, for patterns of up to ``depth`` ids without 0."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.order = suffix_order(ids, depth)
        rest = ids[self.order - 1]
        self.first = np.zeros(int(ids.max()) + 2, dtype=np.int64)
        np.cumsum(np.bincount(ids), out=self.first[1:])
        self.rows: list[tuple[int, BitRow]] = []
        for digit in reversed(range(int(ids.max()).bit_length())):
            bits = (rest >> digit & 1).astype(bool)
            self.rows.append((digit, BitRow(bits)))
            rest = np.concatenate([rest[~bits], rest[bits]])
        # Where each id's occurrences begin below the last row.
        symbols = np.arange(len(self.first) - 1)
        self.base = self._descend(symbols, np.zeros(len(symbols), dtype=np.int64))

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for digit, row in self.rows:
            ones = row.ones(ends)
            ends = np.where(symbols >> digit & 1, row.zeros + ones, ends - ones)
        return ends

    def extend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bounds in suffix order after ``symbols`` are put before the patterns."""
        return self.first[symbols] + self._descend(symbols, ends) - self.base[symbols]

    def search(self, patterns: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each patterns[begin:begin + length] from its last id backwards.

        The patterns must stand in the index. Returns how many ids matched before only one
        occurrence was left (at most ``length``), and the bounds of the
        occurrences in suffix order.
        """
        last = patterns[begins + length - 1]
        low, high = self.first[last], self.first[last + 1]
        matched = np.full(len(begins), length)
        active = np.arange(len(begins))
        for step in range(1, length):
            alone = high[active] - low[active] == 1
            matched[active[alone]] = step
            active = active[~alone]
            symbols = patterns[begins[active] + length - 1 - step]
            low[active], high[active] = self.extend(symbols, low[active]), self.extend(symbols, high[active])
        return matched, low, high
