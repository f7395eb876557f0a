"""Suffix arrays of many short texts by two-stage sorting."""

from __future__ import annotations

import numpy as np


def _refined(rank: np.ndarray, some: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Splits groups of equal rank by ``key``.  A rank is the place of the
    group's first member, so groups outside ``some`` keep theirs.  Returns the
    members of ``some`` that still share a rank."""
    order = np.argsort(rank[some].astype(np.int64) * (int(key.max()) + 1) + key)
    some, key = some[order], key[order]
    del order
    group = rank[some]
    new_group = np.r_[True, group[1:] != group[:-1]]
    new_part = new_group | np.r_[True, key[1:] != key[:-1]]
    place = np.arange(len(some), dtype=np.int32)
    rank[some] = group + np.maximum.accumulate(place * new_part) - np.maximum.accumulate(place * new_group)
    alone = new_part & np.r_[new_part[1:], True]
    return some[~alone]


def _sort_rising(text: np.ndarray, rising: np.ndarray) -> np.ndarray:
    """Order of the suffixes that are smaller than their successors.

    The bytes from one such suffix to the next are its first letter; letters
    are compared seven bytes at a time, then whole suffixes by doubling.
    """
    ends = np.r_[rising[1:], rising[-1]] + 1
    rank, left, done = np.zeros(len(rising), np.int32), np.arange(len(rising), dtype=np.int32), 0
    padded = np.r_[text, np.zeros(8, text.dtype)]
    while len(left):
        packed = np.zeros(len(left), np.int64)
        for i in range(done, done + 7):
            at = rising[left] + i
            # A letter that has ended sorts after any longer one with its bytes:
            # there, the same byte begins a suffix greater than its successor.
            packed = packed << 9 | np.where(at < ends[left], padded[np.minimum(at, len(text))], 511)
        packed = np.unique(packed, return_inverse=True)[1].astype(np.int32)
        left = _refined(rank, left, packed)
        done += 7
        left = left[np.isin(rank[left], rank[left[ends[left] - rising[left] > done]])] if len(left) else left
    # Every end mark is a letter of its own.
    marks = np.flatnonzero(text[rising] == 0)
    rank[marks] = np.arange(len(marks))
    step = 1
    sizes = np.bincount(rank, minlength=len(rank))
    left = np.flatnonzero(sizes[rank] > 1).astype(np.int32)
    while len(left):
        left = _refined(rank, left, rank[np.minimum(left + step, len(rank) - 1)])
        step *= 2
    return rising[np.argsort(rank)]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that begins a byte later."""
    change = np.sign(np.r_[text[1:], 1].astype(np.int16) - text)
    place = np.where(change != 0, np.arange(len(text), dtype=np.int32), np.int32(len(text) - 1))
    follows = np.minimum.accumulate(place[::-1])[::-1]
    return (change[follows] > 0) | (text == 0)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, as 32-bit numbers.

    ``text`` holds numbers from 1 to 256, and each part of it ends with a 0;
    end marks are smaller than all else and ordered by position.  Only suffixes
    smaller than their successors are sorted directly.  The others follow from
    one scan over the buckets of first bytes: each bucket, once in order, puts
    the suffixes that begin one byte earlier into theirs.
    """
    smaller = _smaller_than_next(text)
    sorted_directly = _sort_rising(text, np.flatnonzero(smaller).astype(np.int32))
    bounds = np.searchsorted(text[sorted_directly], np.arange(258))
    buckets: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []

    def induce(scanned: np.ndarray, first: int) -> np.ndarray:
        """Hands on the suffixes one byte earlier; returns those of this bucket."""
        earlier = scanned[scanned > 0] - 1
        earlier = earlier[~smaller[earlier]]
        firsts = text[earlier]
        order = np.argsort(firsts, kind="stable")
        firsts, earlier = firsts[order], earlier[order]
        cuts = np.flatnonzero(np.r_[True, firsts[1:] != firsts[:-1]]) if len(firsts) else []
        here = earlier[:0]
        for start, stop in zip(cuts, [*cuts[1:], len(firsts)]):
            if firsts[start] == first:
                here = earlier[start:stop]
            else:
                buckets[firsts[start]].append(earlier[start:stop])
        return here

    for first in range(257):
        wave = np.concatenate(buckets[first]) if buckets[first] else sorted_directly[:0]
        buckets[first] = []  # complete, and no longer needed
        while len(wave):
            out.append(wave)
            wave = induce(wave, first)
        rest = sorted_directly[bounds[first] : bounds[first + 1]]
        if len(rest):
            out.append(rest)
            induce(rest, first)
    return np.concatenate(out)
