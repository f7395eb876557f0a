"""Corpus operators on small, made-up rows, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetledger.llm import bpe, decontamination, fingerprints, jaccard, language, licenses, repeats, scoring, toxicity, urls
from fleetledger.llm.graph import components
from fleetledger.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, lang string, words string, text_key string"


def corpus() -> list[tuple]:
    """Invented texts: near and exact copies, null, empty, blank and long ones,
    a repeated row, a null id; two columns are named like working columns."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 160))) for _ in range(60)]
    texts += [t.replace(" ", "  ", 3).upper() if i % 2 else t + " tail" for i, t in enumerate(texts[:20])]
    texts += [texts[3], texts[3], None, "", "  \n", "one", "one two", "ab " * 900, texts[5] + "\n" + texts[6] + "🙂"]
    rows = [(i, t, "xx", "w", "k") for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, texts[9], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    df = spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    assert {r.node: r.component for r in components(df).collect()} == label


@pytest.mark.parametrize("run, percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, run, percent):
    rows, sets = corpus(), []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets.append({tuple(words[i : i + run]) for i in range(max(1, len(words) - run + 1))} if words else set())
    label, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min(r[0] for r, y in zip(rows, label) if x == y and r[0] is not None) for x in set(label)}
    expected = Counter((r[0], len(s), least[x], n) for r, s, x, n in zip(rows, sets, label, links))
    found = jaccard.near_copies(docs, run, percent).select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert Counter(map(tuple, found)) == expected
    kept = jaccard.keep_one_copy(docs, run, percent)
    assert kept.columns == docs.columns
    assert kept.count() == len({x for x, s in zip(label, sets) if s}) + sum(not s for s in sets)


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " tail"), (7, texts[2]), (7, texts[3]), (7, texts[3])]
    kept = jaccard.keep_one_copy(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.text[0] for r in kept.collect()) == Counter("abcd")


def test_pipeline_drops_copies_with_a_longer_tail(spark):
    words = [f"w{i}" for i in range(230)]
    table = spark.createDataFrame([(1, " ".join(words[:200])), (2, " ".join(words)), (3, " ".join(words[100:]))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_copy_stage(spark, table, "").collect()} == {1, 3}


def test_suffix_array_sorts_suffixes():
    import numpy as np

    rnd = random.Random(3)
    for _ in range(100):
        text = [c for _ in range(3) for c in [*rnd.choices([1, 2, 256], k=rnd.randint(1, 20)), 0]]
        ends = [i for i, c in enumerate(text) if c == 0]
        keyed = {i: [(c, 0) for c in text[i : next(e for e in ends if e >= i)]] + [(0, next(e for e in ends if e >= i))] for i in range(len(text))}
        assert suffix_array(np.array(text, np.int16)).tolist() == sorted(keyed, key=keyed.get)


@pytest.mark.parametrize("sorted_bytes", [repeats.SORTED_BYTES, 100])
def test_repeats_match_counted_strings(docs, monkeypatch, sorted_bytes):
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)
    length, rows = 40, corpus()
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = Counter()
    for row, d in zip(rows, data):
        gone = {j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(i, i + length)}
        expected[row[0], len(gone), bytes(c for i, c in enumerate(d) if i not in gone)] += 1
    keyed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    joined = repeats.join_rows(keyed, repeats.find_repeats(docs, length), "left")
    found = joined.select("doc_id", repeats.remove_spans(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.n_removed", "r.kept")
    assert Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in found.collect()) == expected
    cut = repeats.drop_repeats(docs, length)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_no_suffix_array_grows_with_the_texts_around_a_passage(spark, monkeypatch):
    rnd = random.Random(6)
    passage = "".join(rnd.choices("abcdefgh ", k=60))
    texts = ["".join(rnd.choices("ijklmnop ", k=80)) + passage + "".join(rnd.choices("qrstuvwx ", k=80)) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted, crowded = repeats._counted_strings, []
    monkeypatch.setattr(repeats, "SORTED_BYTES", 1000)
    monkeypatch.setattr(repeats, "_counted_strings", lambda docs, places, *how: crowded.append(places.count()) or counted(docs, places, *how))
    found = repeats.find_repeats(table, 40).collect()
    assert crowded and crowded[0] >= 200
    seen = Counter(t[i : i + 40] for t in texts for i in range(len(t) - 39))
    for row in found:
        text = texts[row.doc_id]
        expected = {j for i in range(len(text) - 39) if seen[text[i : i + 40]] > 1 for j in range(i, i + 40)}
        assert {j for span in row.spans for j in range(*span)} == expected
    assert len(found) == 200


def test_report_has_text_without_short_passages(spark, tmp_path):
    """The figures count long strings alone; the text loses shorter passages too."""
    passage = " ".join(f"w{i}" for i in range(55))  # under 400 bytes
    texts = [f"first {passage} żółw", f"second {passage} end", "alone", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeats.repeat_report(spark, str(tmp_path)).collect()}
    assert [found[i].text for i in range(4)] == ["first  żółw", "second  end", "alone", None]
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), 0, 0)
        assert found[i].kept_sha256 == hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("sorted_bytes", [repeats.SORTED_BYTES, 60])
def test_pipeline_cuts_passages_of_over_50_short_words(spark, monkeypatch, sorted_bytes):
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)
    passage, short, long = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 51), ("s", 50), ("long" * 5, 20)))
    around = [[" ".join(f"{side}{doc}x{i}" for i in range(30)) for side in "ab"] for doc in range(6)]
    texts = [f"{a}é {p} {b}" for (a, b), p in zip(around, [passage, passage, short, short, long, long])]
    table = spark.createDataFrame([*enumerate(texts), (9, None)], "doc_id long, text string")
    cut = {r.doc_id: r.text for r in corpus_pipeline.repeat_stage(spark, table, "").collect()}
    assert all(passage.split()[i] not in cut[d].split() for d in (0, 1) for i in range(51))
    assert all(long.split()[i] not in cut[d].split() for d in (4, 5) for i in range(20))
    assert cut[2] == texts[2] and cut[3] == texts[3] and cut[9] is None
    # A string of bytes also takes what both texts share beside the passage.
    assert all(a[:-3] in cut[d] and b[1:] in cut[d] for d, (a, b) in enumerate(around))


def test_scores_match_word_counts(docs):
    rows = [(r[0], [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(r[1])), None]) for r in corpus()]
    counts = Counter(w for i, words in rows if i is not None and i % 3 for w in words)
    n, v = sum(counts.values()), len(counts)
    marked = docs.withColumn("learns", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).withColumn("held_out", ~F.col("learns"))
    found = scoring.score_texts(marked).collect()
    expected = Counter(
        (i, len(w), sum(counts[x] > 0 for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6)) for i, w in rows
    )
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_tokens_match_plain_merging(docs):
    tiktoken = pytest.importorskip("tiktoken")
    content = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=bpe.PIECE.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    for row in bpe.tokenize(docs, content).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")
    assert "".join(bpe.decode_stream([[0], [1]], {0: b"a\xf0\x9f", 1: b"\x99\x82"})) == "a🙂"


def test_licenses_and_their_places(spark):
    text = "Under the MIT license; under the mit-license. CC BY-NC!"
    rows = [(1, text), (2, None), (3, ""), (4, "the mit license"), (1, text)]
    found = licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 5
    assert tuple(by_id[1])[1:7] == (11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit")
    assert tuple(by_id[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert by_id[4].n_base == 0


def test_url_decisions_reach_aliases(spark):
    pages = [(1, "http://a.NET/x"), (2, "http://b.com/1"), (3, "http://c.com/2"), (4, None), (5, "no scheme"), (6, "https://x.example.net/en/?q"), (7, "http://net")]
    links = [("http://a.NET/x", "http://b.com/1"), ("http://c.com/2", "http://b.com/1"), ("http://c.com/2", None)]
    pages, links = spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "a string, b string")
    found = {r.page_id: tuple(r)[1:5] for r in urls.judge_urls(pages, links).collect()}
    assert found[1] == ("a.net", "/x", "net/", "block")
    assert found[2][3] == found[3][3] == "block" and found[2][2] is None
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2:] == ("example.net/en/", "allow") and found[7][2:] == (None, "allow")
    allowed = links.union(spark.createDataFrame([("http://b.com/1", "http://o.org/fr/")], "a string, b string"))
    assert {r.verdict for r in urls.judge_urls(pages, allowed).filter("page_id in (2, 3)").collect()} == {"allow"}


def test_fingerprints_follow_the_next_document(docs):
    rows = sorted(((r[0] is not None, r[0] or 0, r[1] or "", r[0]) for r in corpus()))
    texts = [r[2] for r in rows]
    expected = Counter()
    for r, text, after in zip(rows, texts, [*texts[1:], texts[0]]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        expected[r[3], len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    found = fingerprints.fingerprint_report(docs).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_likeness_counts_common_anchors_in_place(spark):
    """Invented words.  Every text has an anchor, also of five or six words."""
    rnd = random.Random(7)
    shared = [f"s{i}" for i in range(500)]
    long = [" ".join([*(f"{side}{i}" for i in range(1500)), *shared, *(f"{side}x{i}" for i in range(1500))]) for side in "ab"]
    short = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(n)) for n in (5, 6) for _ in range(150)]
    five = [" ".join(["same"] * 4 + [f"end{i}"]) for i in range(20)]
    texts = [*long, *short, *five]
    found = {r.doc_id: r for r in fingerprints.fingerprint_report(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert 0.05 < found[0].near_next < 0.1
    assert all(r.fingerprint for r in found.values()) and len({r.fingerprint for r in found.values()}) == len(texts)
    assert all(found[i].near_next == 0 for i in range(1, 2 + len(short)))
    rows = fingerprints.with_anchors(spark.createDataFrame([(t,) for t in texts[:9]], "text string"), "text", "found").collect()
    pairs = {p for t in texts[:9] for p in zip(t.split(), t.split()[1:])}
    hashes = {(r.a, r.b): r.h for r in spark.createDataFrame([*pairs], "a string, b string").withColumn("h", F.xxhash64("a", "b")).collect()}
    for row in rows:
        words = row.text.split()
        inner = [hashes[p] for p in zip(words, words[1:])]
        starts = [i for i in range(len(words) - 4) if min(inner[i : i + 4]) in (inner[i], inner[i + 3])]
        assert [a.at for a in row.found] == (starts or [0])


def test_pages_with_other_queries_are_other_pages(spark):
    """Invented pages; relative links are those of the page itself."""

    def page(n, url, link=""):
        return n, url, f'<link rel="canonical" href="{link}">' if link else "<p>"

    pages = [
        page(1, "http://a.com/?p=1", "http://b.net/x"), page(2, "http://a.com/?p=2"), page(3, "http://a.com/?p=3", "?p=1"),
        page(4, "http://b.net/y"), page(5, "http://c.com/d/e.html", "//b.net/z"), page(6, "https://www.c.com/d/e/"),
        page(7, "http://c.com/d/f", "e"), page(8, "http://c.com/g", "#top"), page(9, "http://c.com/h", "/d/e"), page(10, None, "/x"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    blocked = {r.page_id for r in urls.judge_urls(table, urls.page_links(table)).filter("verdict = 'block'").collect()}
    assert blocked == {1, 3, 4, 5, 6, 7, 9}


@pytest.mark.parametrize("stage", ["repeats", "leaks", "copies"])
def test_other_columns_keep_their_values(spark, stage):
    """Columns named like working columns, in invented documents."""
    text = " ".join(f"w{i}" for i in range(90))
    names = ["text_key", "spans", "leak_id", "row", "kept", "node", "a.b"]
    rows = [(i, t, *(f"{n}{i}" for n in names)) for i, t in enumerate([text + " one", text + " two two two", "other words in here", None])]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, "other words in here too")], "item_id long, text string")
    out = {"repeats": lambda: repeats.drop_repeats(table, 100, n_words=51), "leaks": lambda: decontamination.drop_leaks(table, items), "copies": lambda: jaccard.keep_one_copy(table)}[stage]()
    assert out.columns == table.columns
    kept = {r[0]: tuple(r)[2:] for r in out.collect()}
    assert len(kept) == (3 if stage == "copies" else 4) and all(kept[i] == rows[i][2:] for i in kept)


def test_leaks_are_found_and_dropped(spark, docs):
    item = corpus()[30][1] + " " + corpus()[31][1]
    more = docs.unionByName(spark.createDataFrame([(900, f"before it {item} and after", None, None, None)], SCHEMA))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "not in any of the documents here")], "item_id long, text string")
    found = decontamination.find_leaks(more, items).filter("doc_id = 900").collect()
    assert [(r.item_id, r.start_word, r.similarity) for r in found] == [(1, 2, 1.0)]
    kept = decontamination.drop_leaks(more, items)
    assert kept.columns == more.columns and kept.filter("doc_id = 900").count() == 0
    assert kept.filter("text is null").count() == 1


def test_leaks_far_in_fingerprint_are_found(spark):
    """Made-up items, whose last words are others in the documents."""
    rnd = random.Random(4)
    items = [(i, [f"w{rnd.randrange(10**6)}" for _ in range(44)]) for i in range(300)]
    texts = [(i, " ".join(words[:40] + ["other", "words", "stand", "here"])) for i, words in items]
    table, wanted = spark.createDataFrame(texts, "doc_id long, text string"), [(i, " ".join(words)) for i, words in items]
    found = decontamination.find_leaks(table, spark.createDataFrame(wanted, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}
    assert max(r.distance for r in found) > decontamination.RADIUS


def test_languages_and_toxicity_learn_from_labels(spark):
    """Made-up languages and a made-up insult."""
    rnd = random.Random(8)
    parts = {"aa": ["lor", "em", "ip", "sum"], "bb": ["zük", "yt", "övk", "ak"]}
    rows = [(i, " ".join("".join(rnd.choices(parts[lang], k=rnd.randint(2, 3))) for _ in range(60)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows = [(i, t + " you gruntwort" * 3 if i % 5 == 0 else t, lang) for i, t, lang in rows]
    table = spark.createDataFrame([*rows, (500, None, None), (501, "12 3!", None)], "doc_id long, text string, lang string")
    learned = language.train_languages(table.filter("doc_id < 60"))
    found = table.select("doc_id", "lang", language.predict_language(F.col("text"), learned).alias("p")).select("doc_id", "lang", "p.*").collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels)
    scored = table.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).filter("doc_id between 80 and 119").collect()
    assert all((r.s >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in scored)
    assert toxicity.train_toxicity(table, labels.limit(0)) is None


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    marked = none.withColumn("learns", F.lit(True)).withColumn("held_out", F.lit(False))
    for result in (
        jaccard.near_copies(none), repeats.find_repeats(none), scoring.score_texts(marked), licenses.license_report(none),
        fingerprints.fingerprint_report(none), decontamination.find_leaks(docs, items), language.keep_known_languages(none, language.train_languages(none)),
    ):
        assert result.count() == 0
