"""64-bit hashes of words and word runs for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE = b" \t\n\v\f\r"
U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
# Texts are hashed in slabs of about this many bytes; a longer text is a slab of its own.
SLAB_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=U64) * BASE)
    codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = U64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.r_[U64(1), np.full(size, b, U64)]) for b in (BASE, inverse))


def window_hashes(data: np.ndarray, width: int | np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``width`` bytes, or word hashes, at each of ``starts``, or at
    every start.  A-Z hash like any other byte here."""
    if starts is None:
        size = max(0, len(data) - width + 1)
        if size > SLAB_BYTES:
            return np.concatenate([window_hashes(data[i : i + SLAB_BYTES + width - 1], width) for i in range(0, size, SLAB_BYTES)])
        starts = np.arange(size)
    powers, inverse = _powers(max(SLAB_BYTES * 2, 1 << int(len(data)).bit_length()))
    codes = data if data.dtype == U64 else mix(np.arange(1, 257, dtype=U64) * BASE)[data]
    total = np.r_[U64(0), np.cumsum(codes * powers[: len(data)])]
    return mix((total[starts + width] - total[starts]) * inverse[starts])


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The hashes of the words of each text, in order."""
    out: list[np.ndarray] = []
    slab: list[bytes] = []
    size = 0
    for text in texts:
        if slab and size + len(text) > SLAB_BYTES:
            out += _hash_slab(slab)
            slab, size = [], 0
        slab.append(text)
        size += len(text) + 1
    return out + _hash_slab(slab) if slab else out


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in bytes that end with white space."""
    white = np.zeros(256, bool)
    white[list(WHITE)] = True
    inside = np.r_[False, ~white[data]]
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2]


def _hash_slab(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    starts, ends = word_places(data)
    powers, inverse = _powers(max(SLAB_BYTES * 2, 1 << int(len(data)).bit_length()))
    total = np.r_[U64(0), np.cumsum(_byte_codes()[data] * powers[: len(data)])]
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(U64))
    stops = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, stops[:-1]))


def shingle_set(words: np.ndarray, run: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``run`` words; with fewer words
    the whole sequence is the only one, and no words give none."""
    if not len(words):
        return words
    run = min(run, len(words))
    out = np.full(len(words) - run + 1, run, U64)
    for i in range(run):
        out = mix(out + words[i : len(words) - run + 1 + i])
    return np.unique(out)
