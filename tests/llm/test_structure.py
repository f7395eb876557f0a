"""Periodic runs, SimHash classes and the conversation trie on small, made-up
rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from fleetledger.llm import prefix_trie, runs, simhash

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period and no smaller one, by trying them all."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = "".join("=" if a == b else "." for a, b in zip(words, words[period:]))
        for m in re.finditer("=+", same):
            stretch = words[m.start() : m.end() + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((m.start(), len(stretch), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods_tried():
    rnd = random.Random(1)
    for _ in range(400):
        words: list[int] = []
        while len(words) < rnd.choice([0, 5, 30, 200, 700]):
            size = rnd.choice([1, 2, 3, 8, 9, 16, 17, 33, 60])
            unit = [0] * size + [1] if rnd.random() < 0.4 else rnd.choices(range(rnd.choice([1, 2, 3, 50])), k=size)
            words += (unit * 9)[: rnd.randint(1, 9 * len(unit))] + rnd.choices(range(50), k=rnd.choice([0, 0, 1, 5]))
        assert [tuple(r) for r in runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_cube_free_words_have_no_runs():
    """The parity of binary digits never repeats anything three times, and
    collides under polynomial hashes."""
    assert len(runs.find_runs(np.array([i.bit_count() % 2 for i in range(1 << 13)]))) == 0


def test_runs_of_documents(spark, monkeypatch):
    monkeypatch.setattr(runs, "SLAB_WORDS", 50)
    loop = "x " + "la di da " * 5 + "End"
    texts = [loop, None, "", " \n", "a a a a a", "A a a a a a a", loop + " " + "\t".join(str(i) for i in range(300)), loop, "é é " * 8]
    rows = [(i, t, 0, "k") for i, t in enumerate(texts)] + [(None, loop, 0, "k"), (0, loop, 0, "k")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int, text_key string")
    found = runs.periodic_runs(table).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text or "")
        spans = plain_runs(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in spans)]
        expected[doc_id, len(words), tuple(spans), " ".join(kept)] += 1
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == expected
    report = {r.doc_id: r for r in runs.run_report(table).collect()}
    assert tuple(report[0])[1:6] == (1, 1, 15, 3, 5000)
    assert tuple(report[1])[1:6] == (0, None, None, None, None)
    assert report[0].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()


def test_strongest_run_breaks_ties_by_start(spark):
    table = spark.createDataFrame([(1, "b b b b b b x " + "a a a a a a y " + "c d " * 4)], "doc_id long, text string")
    assert tuple(runs.run_report(table).first())[1:6] == (3, 0, 6, 1, 6000)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("size", [1, 64, 65, 700])
def test_close_pairs_match_all_pairs(size):
    rnd = random.Random(size)
    prints = [rnd.getrandbits(64)]
    while len(prints) < size:
        near = rnd.choice(prints)
        for _ in range(rnd.randint(0, 4)):
            near ^= 1 << rnd.randrange(64)
        prints.append(near if rnd.random() < 0.5 else rnd.getrandbits(64))
    found = {pair for a, b in simhash.close_pairs(np.array(prints, np.uint64)) for pair in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for j in range(size) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 2}


@pytest.mark.parametrize("block", [simhash.BLOCK, 16])
def test_simhash_classes_match_all_pairs(spark, monkeypatch, block):
    """A small ``block`` splits the band values that many have in common."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rnd = random.Random(9)
    texts = [" ".join(rnd.choices("abcdeÉF", k=rnd.randint(0, 60))) for _ in range(150)]
    texts += [" ".join([f"w{i}" for i in range(900)] + ["tail", str(n)]) for n in range(60)] + [None, "", " ", texts[0].upper()]
    rows = [*enumerate(texts), (None, texts[3]), (5, texts[5])]
    prints = [plain_fingerprint(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= simhash.RADIUS:
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min(r[0] for r, y in zip(rows, label) if x == y and r[0] is not None) for x in set(label)}
    found = simhash.simhash_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter((r[0], f"{p:016x}", least[x]) for r, p, x in zip(rows, prints, label))
    assert max(Counter(label).values()) > 40


def test_slots_are_minimal_and_checked():
    digests = np.frombuffer(b"".join(hashlib.md5(b"%d" % i).digest() for i in range(5000)), "V16")
    table = prefix_trie.SlotTable(digests[:-1])
    assert sorted(table.slots(digests[:-1]).tolist()) == list(range(4999))
    with pytest.raises(KeyError):
        table.slots(digests[-1:])


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    sums, out = {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(WORD, node[-1][1])) if node else 0
        leaves = sum(sums[n][0] for n in below[node]) or 1
        saved = sum(sums[n][1] for n in below[node]) + (len(members[node]) - 1) * words
        sums[node] = leaves, saved
        named = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out[min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]), leaves, saved, named] += 1
    return out


def test_trie_matches_counted_prefixes(spark):
    """Invented chats of a few sentences, many of which begin alike."""
    rnd = random.Random(12)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "one two\tthree four"), ("user", "hi")]
    talks = {i: rnd.choices(said, k=rnd.randint(0, 6)) for i in range(-5, 300)} | {2000 + i: said * 8 for i in range(2100)}
    rows = [(c, n if n else None, role or None, text or None, 1) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    found = prefix_trie.prefix_trie(turns, every)
    assert Counter(tuple(r)[1:] for r in found.collect()) == plain_trie(talks)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert runs.run_report(none).count() == simhash.simhash_classes(none).count() == 0
