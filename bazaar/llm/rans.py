"""Static range asymmetric numeral coding of integer symbols, many lanes at a time.

Symbol i belongs to lane i mod LANES. Each lane keeps a 64-bit state and gives up
32-bit words when it grows; one step codes one symbol of every lane with a few
array operations. States saved every CHECKPOINT steps let a reader start there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT = 256
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Shares of 2**bits given to the symbols; every symbol that occurs gets at least one."""

    symbols: np.ndarray
    shares: np.ndarray
    bits: int

    @classmethod
    def from_counts(cls, symbols: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        order = np.argsort(symbols)
        symbols, counts = np.asarray(symbols, np.uint32)[order], np.asarray(counts, np.float64)[order]
        if not len(symbols):
            return cls(symbols, np.zeros(0, np.uint64), 0)
        bits = max(16, len(symbols).bit_length() + 2)
        shares = 1 + np.floor(counts * (((1 << bits) - len(symbols)) / counts.sum())).astype(np.int64)
        shares[np.argmax(shares)] += (1 << bits) - shares.sum()
        return cls(symbols, shares.astype(np.uint64), bits)

    def __post_init__(self):
        self.starts = np.cumsum(self.shares, dtype=np.uint64) - self.shares
        self.place = np.zeros(int(self.symbols.max(initial=0)) + 1, np.uint32)
        self.place[self.symbols] = np.arange(len(self.symbols))
        self.of_slot = np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.shares.astype(np.int64))


@dataclass
class Coded:
    """The words of a run of symbols, and the lanes' states and word offsets at the checkpoints."""

    n: int
    words: np.ndarray
    states: np.ndarray
    offsets: np.ndarray


def encode(symbols: np.ndarray, table: FrequencyTable) -> Coded:
    at = table.place[symbols]
    shares, starts = table.shares[at], table.starts[at]
    steps, bits = -(-len(symbols) // LANES), np.uint64(table.bits)
    full = np.uint64(63 - table.bits)
    state = np.full(LANES, LOWEST, np.uint64)
    words: list = [None] * steps
    states = np.zeros((-(-steps // CHECKPOINT), LANES), np.uint64)
    for t in range(steps - 1, -1, -1):
        share, start = shares[t * LANES : (t + 1) * LANES], starts[t * LANES : (t + 1) * LANES]
        x = state[: len(share)]
        large = x >= (share << full)
        words[t] = x[large].astype(np.uint32)  # the low 32 bits
        x[large] >>= WORD
        whole, rest = np.divmod(x, share)
        x[:] = (whole << bits) + rest + start
        if t % CHECKPOINT == 0:
            states[t // CHECKPOINT] = state
    before = np.cumsum([0, *map(len, words)])[:-1][::CHECKPOINT] if steps else np.zeros(0)
    return Coded(len(symbols), np.concatenate([np.zeros(0, np.uint32), *words]), states, before.astype(np.int64))


def decode(coded: Coded, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Symbols first to last - 1, read from the checkpoint before `first`."""
    last = coded.n if last is None else min(last, coded.n)
    if first >= last:
        return np.zeros(0, np.uint32)
    k = first // (LANES * CHECKPOINT)
    state, at = coded.states[k].copy(), int(coded.offsets[k])
    begin, bits, mask = k * CHECKPOINT, np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    found = np.empty((-(-last // LANES) - begin) * LANES, np.uint32)
    for t in range(begin, -(-last // LANES)):
        x = state[: min(LANES, coded.n - t * LANES)]
        slot = x & mask
        which = table.of_slot[slot]
        found[(t - begin) * LANES :][: len(x)] = which
        x[:] = table.shares[which] * (x >> bits) + slot - table.starts[which]
        small = np.flatnonzero(x < LOWEST)
        x[small] = (x[small] << WORD) | coded.words[at : at + len(small)]
        at += len(small)
    return table.symbols[found[first - begin * LANES : last - begin * LANES]]
