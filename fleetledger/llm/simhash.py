"""Near copies by SimHash: classes of documents whose fingerprints differ in at
most a few bits.

1. A fingerprint has a bit set when over half of the document's word shingles
   have it set in their hash.
2. Fingerprints within the radius are equal in one of ``RADIUS + 1`` bands of
   bits, so only fingerprints with a band in common are compared.
3. They are compared bit-sliced: each bit of up to 64 fingerprints is one
   machine word, a few carry-save counters hold 64 distances at once, and a
   word is left aside once all its distances are beyond the radius.
4. Linked fingerprints are joined into connected components.

Bands are dealt into groups of about ``BLOCK`` fingerprints; a band value that
more have in common is split into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.graph import components
from fleetledger.llm.shingles import U64
from fleetledger.llm.tables import checkpointed, read_table, text_key

RUN = 3
RADIUS = 2
SEED = 42
BLOCK = 4096
STRIP = 512  # fingerprints compared with all others of a group at a time
FULL = U64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None) -> int:
    """64 majority bits of the XXH64 hashes of all runs of ``RUN`` words; with
    fewer words the whole sequence is the only run, and no words give zero."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z, and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    run = min(RUN, len(words))
    spans = zip(starts[: len(words) - run + 1].tolist(), ends[run - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(prints: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places, the first the smaller one, of fingerprints that differ
    in at most ``radius`` bits; a few at a time."""
    planes, digits = bit_planes(prints), (radius + 1).bit_length()
    begin = (1 << digits) - (radius + 1)  # counters overflow beyond the radius
    for low in range(0, len(prints), STRIP):
        rows = np.arange(low, min(low + STRIP, len(prints)))
        masks = np.where(np.unpackbits(prints[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, FULL, U64(0))
        columns = np.arange(low // 64, planes.shape[1])
        row, column = (x.ravel() for x in np.meshgrid(np.arange(len(rows)), columns, indexing="ij"))
        counters = [np.full(len(row), FULL if begin >> k & 1 else 0, U64) for k in range(digits)]
        beyond = np.zeros(len(row), U64)
        for bit in range(64):
            carry = planes[bit][column] ^ masks[bit][row]
            for k, digit in enumerate(counters):
                counters[k], carry = digit ^ carry, digit & carry
            beyond |= carry
            if bit % 8 == 7:
                open_ = beyond != FULL
                row, column, beyond = row[open_], column[open_], beyond[open_]
                counters = [c[open_] for c in counters]
        near = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, place = np.nonzero(near)
        a, b = rows[row[word]], column[word] * 64 + place
        later = (b > a) & (b < len(prints))
        yield a[later], b[later]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all places that the pairs connect the smallest of their labels."""
    while True:
        ends = np.sort([label[a], label[b]], axis=0)
        differ = ends[0] != ends[1]
        if not differ.any():
            return
        np.minimum.at(label, ends[1][differ], ends[0][differ])
        while (label[label] != label).any():
            label[:] = label[label]


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    prints = np.unique(group["print"].to_numpy().view(U64))
    label = np.arange(len(prints))
    for a, b in close_pairs(prints):
        join_labels(label, a, b)
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)})


def close_prints(prints: DataFrame) -> DataFrame:
    """``print, component`` for every distinct value of ``print`` (bigint) that
    is within the radius of another, or linked with it by others."""
    bands = RADIUS + 1
    ends = [64 * k // bands for k in range(bands + 1)]
    band = F.array(*[F.shiftrightunsigned(F.shiftleft("print", 64 - high), 64 - high + low) for low, high in zip(ends, ends[1:])])
    dealt = prints.select("print", F.posexplode(band).alias("band", "value"))
    sizes = dealt.groupBy("band", "value").agg(F.count("*").alias("n"))
    groups = max(1, bands * prints.count() // BLOCK)
    crowded = sizes.filter(F.col("n") > BLOCK).select("band", "value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(crowded, ["band", "value"], "left")
    own = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(-1).alias("low"), F.lit(-1).alias("high")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    )
    # Few-member values share a group; a crowded one has groups of its own.
    value = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("band", "value"), F.lit(groups))).otherwise(F.col("value"))
    band = F.when(F.col("blocks").isNull(), -1).otherwise(F.col("band"))
    spread = dealt.select("print", band.alias("band"), value.alias("value"), F.explode(pairs).alias("pair")).select("print", "band", "value", "pair.*")
    links = spread.groupBy("band", "value", "low", "high").applyInPandas(_compare, "a long, b long")
    return components(links).withColumnRenamed("node", "print")


def simhash_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id`` for every row.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    id of the documents that links lead to, itself included.  Null texts and
    texts without words all have fingerprint zero and are linked like any other;
    repeated rows get equal results.  Null ids never name a class unless all its
    ids are null.  Other columns are not used.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py()) for t in texts], U64).view(np.int64), pa.int64())

    rows = checkpointed(docs.select("doc_id", text_key().alias("text_key"), hashed(F.col("text")).alias("print")))
    prints = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("least_id")))
    joined = prints.join(close_prints(prints.select("print")), "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = joined.join(least, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(classes, "print").select("doc_id", "text_key", digits.alias("fingerprint"), "component_id")


def simhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and class of near copies of every document."""
    return simhash_classes(read_table(spark, folder, "documents")).drop("text_key")
