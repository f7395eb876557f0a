"""Removal of long byte strings that occur more than once, by suffix arrays.

1. Every string of ``length`` bytes has an anchor: the run of bytes in it with
   the smallest hash.  Equal strings have equal anchors at equal places, so the
   text around one anchor value is all that has to be sorted together.
2. Strings around an anchor that lie in equal pieces of text are repeats.
3. Where pieces with one anchor differ, one of each kind is sorted in a suffix
   array.  Neighbours in it with ``length`` bytes in common are repeats too.
4. An anchor with more different pieces than one array should hold has the hash
   of each string counted instead, over all tasks.

Passages can be counted in words as well: then word hashes stand for the bytes,
and hashes of strings are compared in place of a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.memory import release_memory, releases_memory
from fleetledger.llm.shingles import SLAB_BYTES, U64, mix, window_hashes, word_hashes, word_places
from fleetledger.llm.suffixes import suffix_array
from fleetledger.llm.tables import checkpointed, packed, read_table, text_key, unpacked

LENGTH = 400
ANCHOR_BYTES = 200
# The most text from one anchor in a suffix array.  On average an array holds a
# quarter of this, for an executor's workers sort beside each other, and sorting
# takes some 40 times the text.
SORTED_BYTES = 2_000_000
PASSAGE_WORDS = 51  # shortest passage, counted in words, that is cut from training text
COLUMNS = ("anchor", "piece", "first", "last", "times")
PLACE = 20  # low bits of an anchor's hash that give way to its place


def _units(text: str | None, words: bool) -> np.ndarray:
    """The bytes of a text, or the hashes of its words."""
    data = (text or "").encode()
    return word_hashes([data])[0] if words else np.frombuffer(data, np.uint8)


def find_anchors(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """For each run of string starts with one anchor: its hash, the hash of the
    text that these strings cover, the first and last start, and ``times`` 1.

    Text that repeats itself at short distance has the same run over and over.
    Such runs are known to be repeats: one of them stands for all, with their
    number as ``times``, and joined ranges that cover them follow with 0.
    """
    run = min(ANCHOR_BYTES, (length + 1) // 2)
    found = []
    step = SLAB_BYTES // 2  # places within a slab fit into PLACE bits
    for base in range(0, max(0, len(data) - length + 1), step):
        part = data[base : base + step + length - 1]
        hashes = window_hashes(part, run)
        least = (hashes >> U64(PLACE) << U64(PLACE)) | np.arange(len(hashes), dtype=U64)
        width, span = length - run + 1, 1
        while span < width:
            shift = min(span, width - span)
            least = np.minimum(least[:-shift], least[shift:])
            span += shift
        at = (least & U64((1 << PLACE) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        covered = window_hashes(part, last - first + length, first)
        piece = mix(covered + mix((at[first] - first).astype(U64)))
        found.append((hashes[at[first]], piece, first + base, last + base))
    if not found:
        return dict.fromkeys(COLUMNS, np.zeros(0, U64))
    anchor, piece, first, last = (np.concatenate(c) for c in zip(*found))
    _, one, group, times = np.unique(anchor ^ mix(piece), return_index=True, return_inverse=True, return_counts=True)
    known = times[group] > 1
    start, stop = first[known], last[known]
    opens = np.flatnonzero(np.r_[True, start[1:] > stop[:-1] + 1][: len(start)])
    start, stop = start[opens], np.maximum.reduceat(stop, opens) if len(opens) else stop
    name = mix(start.astype(U64) + anchor[:1])  # of no use but to deal the ranges out
    parts = (anchor[one], name), (piece[one], name), (first[one], start), (last[one], stop), (times, np.zeros(len(start), int))
    return dict(zip(COLUMNS, map(np.concatenate, parts)))


def _anchors(text: Column, length: int, words: bool) -> Column:
    kind = "array<struct<anchor: bigint, piece: bigint, first: int, last: int, times: int>>"

    @F.arrow_udf(kind)
    @releases_memory
    def anchors(texts: pa.Array) -> pa.Array:
        each = [find_anchors(_units(t, words), length) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(e["anchor"]) for e in each)])
        columns = [
            pa.array(np.concatenate([e[name] for e in each]).astype(U64).view(np.int64).astype(dtype))
            for name, dtype in (("anchor", np.int64), ("piece", np.int64), ("first", np.int32), ("last", np.int32), ("times", np.int32))
        ]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, list(COLUMNS)))

    return anchors(text)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Of each piece, the starts of strings that occur at another start too."""
    parts = []
    for p in pieces:
        parts += [np.frombuffer(p, np.uint8).astype(np.int16) + 1, np.zeros(1, np.int16)]
    text = np.concatenate(parts)
    order = suffix_array(text)
    stops = np.cumsum([len(p) + 1 for p in pieces])
    fits = np.ones(len(text), bool)
    for start, stop in zip([0, *stops[:-1]], stops):
        fits[max(start, stop - length) : stop] = False
    long = order[fits[order]]  # shorter suffixes never stand between equal strings
    del order, fits
    hashes = window_hashes((text - 1).astype(np.uint8), length)
    same = hashes[long[1:]] == hashes[long[:-1]]
    twice = np.zeros(len(text), bool)
    twice[long[1:][same]] = True
    twice[long[:-1][same]] = True
    return [np.flatnonzero(t) for t in np.split(twice, stops[:-1])]


def repeated_word_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """The same for pieces of word hashes."""
    each = [window_hashes(np.frombuffer(p, U64), length) for p in pieces]
    _, group, times = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    stops = np.cumsum([len(e) for e in each])
    return [np.flatnonzero(t) for t in np.split(times[group] > 1, stops[:-1])]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.diff(starts) != 1
    return starts[np.r_[True, cut]], starts[np.r_[cut, True]]


def hashed_strings(texts: pa.Array, places: pa.Array, length: int, words: bool) -> pa.Array:
    """For each text and each of its places, ``first``, ``copies`` and the hashes of
    the strings that start there.  A common passage gives very many hashes, so they
    stay in arrays of numbers."""
    firsts, copies, hashes, counts = [], [], [np.zeros(0, U64)], []
    for text, wanted in zip(texts, places.to_pylist()):
        data = _units(text.as_py(), words)
        for w in wanted:
            hashes.append(window_hashes(data[w["first"] : w["last"] + length], length))
            firsts.append(w["first"])
            copies.append(w["copies"])
        counts.append(len(wanted))
    offsets = pa.array(np.cumsum([len(h) for h in hashes]), pa.int32())
    strings = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(hashes).view(np.int64)))
    rows = pa.StructArray.from_arrays([pa.array(firsts, pa.int32()), pa.array(copies, pa.int64()), strings], ["first", "copies", "strings"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), rows)


def _counted_strings(docs: DataFrame, places: DataFrame, length: int, words: bool) -> DataFrame:
    """``doc_id, text_key, start, stop`` of the strings that start from ``first``
    to ``last`` at one of ``places`` and at another start among them."""

    @F.arrow_udf("array<struct<first: int, copies: bigint, strings: array<bigint>>>")
    def hashed(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = hashed_strings(texts, wanted, length, words)
        release_memory()
        return out

    wanted = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last", "copies")).alias("places"))
    found = join_rows(docs, wanted, "inner").dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.inline(hashed("text", "places")))
    strings = checkpointed(found.select("doc_id", "text_key", "first", "copies", F.posexplode("strings").alias("at", "string")))
    twice = strings.groupBy("string").agg(F.count("*").alias("starts")).filter("starts > 1")
    start = F.col("first") + F.col("at")
    return strings.filter("copies = 1").join(twice, "string").select("doc_id", "text_key", start.alias("start"), (start + length).alias("stop"))


def find_repeats(docs: DataFrame, length: int = LENGTH, words: bool = False) -> DataFrame:
    """``doc_id, text_key, spans``: the byte ranges ``(start, stop)``, which may
    overlap, that strings of ``length`` bytes cover which also start elsewhere,
    in any document.  Texts without one, null and short ones are left out.
    With ``words``, length and ranges count words instead of bytes."""
    docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    anchors = docs.select("doc_id", "text_key", F.inline(_anchors(F.col("text"), length, words)))
    same_anchor = Window.partitionBy("anchor")
    same_piece = Window.partitionBy("anchor", "piece")
    counted = (
        anchors.withColumn("copies", F.sum("times").over(same_piece))
        .withColumn("nth", F.row_number().over(same_piece.orderBy("doc_id", "text_key", "first")))
        .withColumn("with_anchor", F.sum("times").over(same_anchor))
        .withColumn("sorts", F.expr("nth = 1 and copies < with_anchor"))
        .withColumn("load", F.sum(F.expr(f"if(sorts, last - first + {length}, 0)")).over(same_anchor))
        .withColumn("copies", F.expr("if(times = 0, 2, copies)"))
        .filter("sorts or copies > 1")
    )
    counted = checkpointed(counted.select("doc_id", "text_key", "anchor", "first", "last", "copies", "sorts", F.expr(f"load > {SORTED_BYTES}").alias("crowded")))
    size = F.expr(f"last - first + {length}")
    total, crowded = counted.filter("sorts").agg(F.sum(F.when(~F.col("crowded"), size)), F.max("crowded")).first()
    buckets = 4 * (total or 0) // SORTED_BYTES + 1

    @F.pandas_udf("array<struct<bucket: bigint, first: int, copies: bigint, piece: binary>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, places in batches:
            rows = []
            for text, wanted in zip(texts, places):
                data = _units(text, words)
                rows.append([(w["bucket"], w["first"], w["copies"], data[w["first"] : w["last"] + length].tobytes()) for w in wanted])
            yield pd.Series(rows)

    @releases_memory
    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        out, search = [], repeated_word_starts if words else repeated_starts
        for row, starts in zip(rows.itertuples(), search(rows.piece.tolist(), length)):
            if row.copies == 1 and len(starts):
                out += [(row.doc_id, row.text_key, row.first + a, row.first + b + length) for a, b in zip(*_runs(starts))]
        return pd.DataFrame(out, columns=["doc_id", "text_key", "start", "stop"]).astype({"doc_id": "Int64"})

    place = F.struct(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"), "first", "last", "copies")
    wanted = counted.filter("sorts and not crowded").groupBy("doc_id", "text_key").agg(F.collect_list(place).alias("places"))
    pieces = join_rows(docs, wanted, "inner").dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.inline(cut("text", "places")))
    sorted_out = pieces.groupBy("bucket").applyInPandas(sort_bucket, "doc_id long, text_key long, start int, stop int")
    equal = counted.filter("copies > 1").select("doc_id", "text_key", F.col("first").alias("start"), F.expr(f"last + {length}").alias("stop"))
    spans = equal.unionByName(sorted_out)
    if crowded:
        spans = spans.unionByName(_counted_strings(docs, counted.filter("sorts and crowded"), length, words))
    spans = spans.groupBy("doc_id", "text_key")
    return spans.agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins what was found for a document, by id and text, also for null ids."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    on = docs["doc_id"].eqNullSafe(found["found_id"]) & (docs["text_key"] == found["found_key"])
    return docs.join(found, on, how).drop("found_id", "found_key")


def _in_bytes(data: bytes, spans: Iterable) -> list[tuple[int, int]]:
    """Byte ranges, in order, for ``spans``; those marked ``words`` count words."""
    if not any("words" in s and s["words"] for s in spans):
        return sorted((s["start"], s["stop"]) for s in spans)
    starts, ends = word_places(np.frombuffer(data + b"\n", np.uint8))
    return sorted((int(starts[s["start"]]), int(ends[s["stop"] - 1])) if s["words"] else (s["start"], s["stop"]) for s in spans)


def remove_spans(text: Column, spans: Column) -> Column:
    """``(kept binary, n_bytes, n_removed, n_spans)`` after removing ranges of
    bytes, or of words where they are marked ``words``; those that touch or overlap
    count as one."""

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = []
            for text, found in zip(texts, ranges):
                data, kept, stop, n_spans = (text or "").encode(), [], 0, 0
                for first, last in _in_bytes(data, found) if found is not None else ():
                    if first > stop or not n_spans:
                        kept.append(data[stop:first])
                        n_spans += 1
                    stop = max(stop, last)
                kept = b"".join([*kept, data[stop:]])
                rows.append((kept, len(data), len(data) - len(kept), n_spans))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
        release_memory()

    return remove(text, spans)


def find_passages(docs: DataFrame, length: int, n_words: int) -> DataFrame:
    """``find_repeats`` by bytes and by words together; ``words`` marks the spans
    that count words."""
    both = [f.select("doc_id", "text_key", F.inline("spans"), F.lit(w).alias("words")) for f, w in ((find_repeats(docs, length), False), (find_repeats(docs, n_words, words=True), True))]
    return both[0].unionByName(both[1]).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop", "words")).alias("spans"))


def _valid_text(text: Column, kept: Column) -> Column:
    """``kept`` as text, without characters that a cut left incomplete; ``text``
    where nothing was cut."""
    return F.when(kept.isNull(), text).otherwise(F.regexp_replace(F.make_valid_utf8(kept.cast("string")), "\uFFFD", ""))


def drop_repeats(docs: DataFrame, length: int = LENGTH, n_words: int | None = None) -> DataFrame:
    """``docs`` with repeated strings removed from ``text``, and with ``n_words``
    also repeated passages of so many words, however short.  Characters that a
    cut leaves incomplete go too.  All rows and columns stay; null stays null."""
    found = find_passages(docs, length, n_words) if n_words else find_repeats(docs, length)
    joined = join_rows(packed(docs, "text"), found, "left")
    cut = joined.withColumn("kept", F.when(F.col("spans").isNotNull(), remove_spans(F.col("text"), F.col("spans"))["kept"]))
    return unpacked(cut.withColumn("text", _valid_text(F.col("text"), F.col("kept"))), docs.columns)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of the rest, of every document
    after removing long strings; and its ``text`` for training, which loses
    repeated passages of ``PASSAGE_WORDS`` words as well."""
    docs = read_table(spark, folder, "documents").select("doc_id", text_key().alias("text_key"), "text")
    joined = join_rows(docs, find_passages(docs, LENGTH, PASSAGE_WORDS), "left")
    strings = F.filter("spans", lambda s: ~s["words"])
    cut = joined.select("doc_id", "text", remove_spans(F.col("text"), strings).alias("r"), F.when(F.col("spans").isNotNull(), remove_spans(F.col("text"), F.col("spans"))["kept"]).alias("kept"))
    return cut.select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", F.sha2("r.kept", 256).alias("kept_sha256"), _valid_text(F.col("text"), F.col("kept")).alias("text"))
