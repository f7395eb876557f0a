"""Periodic runs: stretches of words that repeat the same few words over and over.

A run is a stretch with smallest period ``q`` of at least ``max(6, 4 * q)``
words that no neighbouring word extends.  Runs are found with string
synchronising sets, scale by scale:

1. Periods below ``SMALL`` come from comparing the text with itself, shifted.
2. At scale ``t`` a position is selected when, of the ``t``-word windows that
   start in the next ``t + 1`` positions, one with the smallest hash starts at
   either end.  Equal contexts of ``2 * t`` words are selected alike.  Windows
   inside a run of period up to ``t / 4``, found at an earlier scale, don't
   take part; they would fill the set.
3. A run with a period from ``t`` to ``2 * t - 1`` holds a selected position
   whose context comes again exactly one period later, so neighbouring equal
   contexts propose all periods.  Each proposal is extended word by word.

Many texts are searched at once, as one array of word numbers in which every
text ends with a number of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.shingles import U64, mix
from fleetledger.llm.tables import text_key

SMALL = 8
LEAST_WORDS, LEAST_POWER = 6, 4
# Texts are searched together up to this many words; a longer one is alone.
SLAB_WORDS = 1 << 18
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, U64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def _extend(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First word and length of the stretch around ``at`` that keeps ``period``."""
    end, step = at, 64
    while end < len(words) - period:
        here = words[end : min(end + step, len(words) - period)]
        differ = np.flatnonzero(here != words[end + period : end + period + len(here)])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(here), step * 2
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 2
    return start, end + period - start


def _small_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs with periods below ``SMALL``, as rows of start, length and period."""
    found = []
    for period in range(1, min(SMALL, len(words))):
        same = np.r_[False, words[period:] == words[:-period], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(LEAST_WORDS, LEAST_POWER * period)
        found.append(np.stack([starts[long], lengths[long], np.full(long.sum(), period)], 1))
    return found


def _proposals(words: np.ndarray, windows: np.ndarray, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that neighbouring equal contexts propose."""
    taking_part = np.where(periodic, np.iinfo(U64).max, windows)
    least = _window_min(taking_part, scale + 1)
    ends = np.minimum(taking_part[: len(least)], taking_part[scale:])
    chosen = np.flatnonzero((ends == least) & (least != np.iinfo(U64).max))
    contexts = mix(windows[chosen] + mix(windows[chosen + scale] + U64(scale)))
    order = np.lexsort((chosen, contexts))
    chosen, contexts = chosen[order], contexts[order]
    apart = chosen[1:] - chosen[:-1]
    fits = (contexts[1:] == contexts[:-1]) & (apart >= scale) & (apart < 2 * scale)
    return chosen[:-1][fits], apart[fits]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of an array of word numbers, as rows of start, length and
    period in order of start and period."""
    found = _small_periods(words)
    windows, width, scale = mix(words.astype(U64)), 1, SMALL
    while LEAST_POWER * scale <= len(words):
        while width < scale:  # a hash of each window, from those of its halves
            windows = mix(windows[:-width] + mix(windows[width:] + U64(width)))
            width *= 2
        known = np.concatenate(found)
        known = known[(known[:, 2] * 4 <= scale) & (known[:, 1] >= scale)]
        inside = np.zeros(len(windows) + 1, np.int64)
        np.add.at(inside, known[:, 0], 1)
        np.add.at(inside, known[:, 0] + known[:, 1] - scale + 1, -1)
        at, periods = _proposals(words, windows, scale, np.cumsum(inside[:-1]) > 0)
        order = np.lexsort((at, periods))
        rows, reached = [], (0, 0)  # the last stretch: its period and its end
        for i, period in zip(at[order].tolist(), periods[order].tolist()):
            if reached[0] == period and i + period <= reached[1]:
                continue
            start, length = _extend(words, i, period)
            reached = (period, start + length)
            if length >= LEAST_POWER * period:
                rows.append((start, length, period))
        found.append(np.array(rows, np.int64).reshape(-1, 3))
        scale *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A stretch also keeps the multiples of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slabs(texts: list[str | None]):
    """Groups of split texts with their numbers."""
    slab, size = [], 0
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        if slab and size + len(words) > SLAB_WORDS:
            yield slab
            slab, size = [], 0
        slab.append((number, words))
        size += len(words)
    if slab:
        yield slab


def _describe(slab: list[tuple[int, list[bytes]]]):
    """Runs and collapsed text of each text of a slab."""
    sizes = np.array([len(words) for _, words in slab])
    codes, _ = pd.factorize(np.array([w for _, words in slab for w in words], object))
    starts = np.r_[0, np.cumsum(sizes + 1)]
    numbers = np.arange(starts[-1]) + len(codes)  # ends of texts keep these
    inside = np.ones(starts[-1], bool)
    inside[starts[1:] - 1] = False
    numbers[inside] = codes
    runs = find_runs(numbers)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    gone = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(gone) == 0
    bounds = np.searchsorted(owner, np.arange(len(slab) + 1))
    for i, (_, words) in enumerate(slab):
        own = runs[bounds[i] : bounds[i + 1]] - [starts[i], 0, 0]
        if len(own):
            keep = stays[starts[i] : starts[i] + len(words)]
            words = [w for w, k in zip(words, keep.tolist()) if k]
        yield own, b" ".join(words)


def _runs_of(texts: pa.Array) -> pa.Array:
    texts = texts.to_pylist()
    counts, runs, collapsed = [], [], []
    for slab in _slabs(texts):
        counts += [len(words) for _, words in slab]
        for own, text in _describe(slab):
            runs.append(own)
            collapsed.append(text.decode())
    rows = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    structs = pa.StructArray.from_arrays([pa.array(rows[:, i], pa.int64()) for i in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), structs)
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_words, runs, collapsed`` for every row.

    ``runs`` lists start (words from 0), length and period in words, by start
    and period.  ``collapsed`` is the text with each run cut down to its first
    period, words joined by one space.  Words are told apart exactly, with their
    case.  Null and empty texts have no words; repeated rows get equal results;
    other columns are not used.
    """
    search = F.arrow_udf(_runs_of, f"struct<n_words: bigint, runs: {RUN_TYPE}, collapsed: string>")
    return docs.select("doc_id", text_key().alias("text_key"), search(F.col("text")).alias("r")).select("doc_id", "text_key", "r.*")


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most repeats, told exactly; of equal ones the first to
    start, then the one with the shortest period.  Null without runs."""
    return F.expr(
        f"reduce({runs}, {runs}[0], (best, r) -> if(r.length * best.period > best.length * r.period, r, best))"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """One line for each document: its number of runs, the strongest one, and
    hashes of all runs and of the collapsed text, to compare versions by."""
    found = periodic_runs(docs).withColumn("top", F.when(F.size("runs") > 0, strongest_run()))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
