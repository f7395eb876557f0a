"""Word-pair trie in Elias-Fano levels that are mapped from files."""

from __future__ import annotations

import tempfile

import numpy as np

from fleetledger.llm.shingles import U64

BLOCK = 1 << 16
NOT_FOUND = 255
# A probability is kept as a multiple of this share of a decade, down to 10**-8.
STEP = 8 / 254


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in a nameless file, which the system may drop from
    memory and which disappears with the last reference."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """Non-decreasing numbers: low bits side by side, high bits in unary."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        wanted = max(0, (top // max(1, self.size)).bit_length() - 1)
        self.low_bits = next(b for b in (8, 16, 32, 64) if b >= min(wanted, 64)) if wanted else 8
        high = (values >> U64(self.low_bits)).astype(np.int64) if self.low_bits < 64 else np.zeros(self.size, np.int64)
        ones = high + np.arange(self.size)
        bits = np.zeros((int(ones[-1]) + 8) // 8 if self.size else 0, np.uint8)
        np.bitwise_or.at(bits, ones >> 3, (128 >> (ones & 7)).astype(np.uint8))
        self.low, self.high = mapped(values.astype(f"u{self.low_bits // 8}")), mapped(bits)
        self.marks = ones[::BLOCK]  # where each block begins among the high bits
        self.heads = values[::BLOCK].copy()

    def block(self, i: int) -> np.ndarray:
        """Numbers ``i * BLOCK`` up to the next block."""
        first = int(self.marks[i])
        stop = int(self.marks[i + 1]) if i + 1 < len(self.marks) else len(self.high) * 8
        ones = np.flatnonzero(np.unpackbits(self.high[first >> 3 : (stop + 7) >> 3])) + (first >> 3 << 3)
        low = self.low[i * BLOCK : (i + 1) * BLOCK].astype(U64)
        ones = ones[ones >= first][: len(low)]
        high = (ones - np.arange(i * BLOCK, i * BLOCK + len(low))).astype(U64)
        return low | high << U64(self.low_bits) if self.low_bits < 64 else low

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted numbers: the place of the first one not below each, and
        whether it is equal."""
        place, equal = np.full(len(wanted), self.size), np.zeros(len(wanted), bool)
        owner = np.maximum(np.searchsorted(self.heads, wanted, "right") - 1, 0)
        cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(wanted) and self.size else []
        for start, stop in zip(cuts, [*cuts[1:], len(wanted)]):
            values = self.block(owner[start])
            found = np.searchsorted(values, wanted[start:stop])
            place[start:stop] = found + owner[start] * BLOCK
            equal[start:stop] = values[np.minimum(found, len(values) - 1)] == wanted[start:stop]
        return place, equal


class PairTrie:
    """First level: contexts with pointers into the second, which holds the
    words that follow each and the discounted probability of every one."""

    def __init__(self, contexts: np.ndarray, pointers: np.ndarray, followers: np.ndarray, log_probs: np.ndarray):
        self.contexts, self.pointers = EliasFano(contexts), EliasFano(pointers.astype(U64))
        # Each context's followers are raised by the last number before them,
        # so that the level never decreases.
        counts = np.diff(pointers)
        last = followers[pointers[1:] - 1].astype(U64) + U64(1) if len(contexts) else np.zeros(0, U64)
        self.raised = mapped(np.r_[U64(0), np.cumsum(last)[:-1]] if len(contexts) else last)
        self.followers = EliasFano(np.repeat(self.raised, counts) + followers)
        self.levels = mapped(np.clip(np.round(-log_probs / STEP), 0, NOT_FOUND - 1).astype(np.uint8))

    def lookup(self, contexts: np.ndarray, owner: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Quantised probability of each follower of ``contexts[owner]``, or
        ``NOT_FOUND``.  Contexts and the followers of each are sorted."""
        place, known = self.contexts.successor(contexts)
        out = np.full(len(followers), NOT_FOUND, np.uint8)
        asked = np.flatnonzero(known[owner])
        wanted = self.raised[place[owner[asked]]] + followers[asked]
        found, equal = self.followers.successor(wanted)
        # A number of this context's range only; ranges don't overlap.
        out[asked[equal]] = self.levels[found[equal]]
        return out


def log10_of(levels: np.ndarray) -> np.ndarray:
    return -levels.astype(float) * STEP
