"""A wavelet matrix: how often a symbol occurs before a place, for many places at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """The number of set bits before a place, from a count for every 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __call__(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """Ranks of the symbols 0 to 2**bits - 1 in an array of them. Each level holds one bit of
    every symbol, in an order that puts symbols with a 0 in the level above first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            zeros = symbols[~ones]
            self.levels.append((bit, BitRanks(ones), len(zeros)))
            symbols = np.concatenate([zeros, symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the symbols before each place are `symbol`."""
        start = np.zeros(1, np.int64)
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                start, at = zeros + ones(start), zeros + ones(at)
            else:
                start, at = start - ones(start), at - ones(at)
        return at - start
