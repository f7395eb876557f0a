"""Functions that run in Python workers: memory, and ranges of bytes or words."""

from __future__ import annotations

import os
import random
import tempfile
import tracemalloc
import uuid
from functools import lru_cache

import pyarrow as pa

from fleetledger.llm import memory, repeats


def test_memory_is_released_after_longer_calls_only(monkeypatch):
    released = []
    monkeypatch.setattr(memory, "release_memory", lambda: released.append(1))

    @memory.releases_memory
    def double(rows):
        return rows * 2

    assert double([1]) == [1, 1] and not released
    monkeypatch.setattr(memory, "WORTH_SECONDS", -1)
    assert double([2]) == [2, 2] and released == [1]


def test_releasing_memory_keeps_values():
    kept = [bytes([i]) * 10_000 for i in range(100)]
    memory.release_memory()
    assert all(k == bytes([i]) * 10_000 for i, k in enumerate(kept))


def test_a_worker_keeps_a_cache_only_for_the_work_that_fills_it(monkeypatch):
    monkeypatch.setattr(memory, "_kept", {})
    vocabulary = memory.kept_for_own_work(lru_cache(lambda name: [name]))

    @memory.releases_memory
    def own(rows):
        return vocabulary("words")

    @memory.releases_memory
    def other(rows):
        return vocabulary.cache_info().currsize

    other.__wrapped__.__module__ = "elsewhere"
    assert own([]) is own([])
    assert other([]) == 0


def test_sorting_suffixes_takes_a_bounded_multiple_of_the_text():
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 9))) for _ in range(2_000)]
    common = " ".join(rnd.choices(words, k=40))
    pieces = [f"{' '.join(rnd.choices(words, k=30))} {common} {' '.join(rnd.choices(words, k=30))}".encode() for _ in range(1_500)]
    repeats.repeated_starts(pieces[:2], 100)
    tracemalloc.start()
    found = repeats.repeated_starts(pieces, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(len(f) > 100 for f in found)
    assert peak < 50 * sum(map(len, pieces))


def test_hashes_of_common_passages_stay_in_arrays():
    texts = pa.array(["".join(random.Random(i).choices("abcdefgh ", k=600)) for i in range(1_000)])
    places = pa.array([[{"first": 0, "last": 199, "copies": 1}, {"first": 100, "last": 200, "copies": 2}]] * 1_000)
    repeats.hashed_strings(texts[:1], places[:1], 400, False)
    tracemalloc.start()
    found = repeats.hashed_strings(texts, places, 400, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(s["first"], s["copies"], len(s["strings"])) for s in found[7].as_py()] == [(0, 1, 200), (100, 2, 101)]
    assert peak < 25 * 301_000


def test_ranges_of_bytes_and_words_are_removed_together(spark):
    rows = [
        ("one  żółw three four", [(1, 3, True), (0, 2, False)]),  # words 1 and 2, bytes 0 and 1
        ("one two", [(0, 2, True), (1, 5, False)]),
        ("one two", []),
        ("one two", None),
        (None, None),
    ]
    table = spark.createDataFrame(rows, "text string, spans array<struct<start: int, stop: int, words: boolean>>")
    found = table.select(repeats.remove_spans(table.text, table.spans).alias("r")).select("r.*").collect()
    assert [(bytes(r.kept).decode(), r.n_removed, r.n_spans) for r in found] == [
        ("e   four", 15, 2),
        ("", 7, 1),
        ("one two", 0, 0),
        ("one two", 0, 0),
        ("", 0, 0),
    ]


def test_one_suffix_array_holds_a_small_share_of_the_text(spark, monkeypatch):
    """Workers of an executor sort beside each other, so each gets little text."""
    rnd, sizes = random.Random(1), tempfile.mkdtemp(prefix="sizes-")
    common = ["".join(rnd.choices("abcdefgh ", k=60)) for _ in range(100)]
    texts = ["".join(rnd.choices("ijklmnop ", k=30)) + c + "".join(rnd.choices("qrstuvwx ", k=30)) for c in common for _ in range(3)]
    sort = repeats.repeated_starts

    def noted(pieces, length):
        with open(f"{sizes}/{uuid.uuid4().hex}", "w") as file:
            file.write(str(sum(map(len, pieces))))
        return sort(pieces, length)

    monkeypatch.setattr(repeats, "SORTED_BYTES", 20_000)
    monkeypatch.setattr(repeats, "repeated_starts", noted)
    assert repeats.find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40).count() == 300
    held = [int(open(f"{sizes}/{name}").read()) for name in os.listdir(sizes)]
    assert sum(held) > 20_000 and max(held) < 15_000
