"""Benchmark decontamination: documents that hold the text of a benchmark item.

1. A window as long as an item can only be similar to it if both share a word
   shingle, so windows are laid where a shingle of the document occurs in the
   benchmark, aligned with the item.
2. Each window gets a 60-bit SimHash of its words.  Fingerprints are looked up
   in a multi-index: four blocks of 15 bits, each stored with every value up to
   two bits away.  Of two fingerprints that differ in at most 11 bits, one block
   differs in at most two, so none within that radius is missed.
3. Similar texts can differ in more bits.  An item lacks few of its shingles in
   a window similar to it, so one more than that, the rarest in the benchmark,
   are looked up too: one of them is in every such window.
4. All pairs found are compared exactly: shared over all shingles, each weighted
   by the times it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.licenses import license_words
from fleetledger.llm.tables import checkpointed, packed, read_table, text_key, unpacked

SHINGLE = 5
BLOCKS, BLOCK_BITS, FLIPS = 4, 15, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
# Largest benchmark index, in rows of about 40 bytes, that is sent to every task.
BROADCAST_ROWS = 500_000


def _add_bits(shift: int, mask: int) -> Callable[[Column, Column], Column]:
    return lambda total, word: total + F.shiftright(word, shift).bitwiseAND(F.lit(mask))


def simhash(hashes: Column, size: Column) -> Column:
    """Bitwise majority over the low 60 bits of hashes.  Four 15-bit counters
    share a long, so 15 sums give all 60 counts, for up to 16,383 words."""
    ones = sum(1 << i * BLOCK_BITS for i in range(BLOCKS))
    half = 1 << BLOCK_BITS - 1
    over_half = (F.lit(half - 1) - F.floor(size / 2)) * F.lit(ones)
    out = F.lit(0).cast("bigint")
    for shift in range(BLOCK_BITS):
        counts = F.aggregate(hashes, F.lit(0).cast("bigint"), _add_bits(shift, ones))
        bits = F.shiftright((counts + over_half).bitwiseAND(F.lit(ones * half)), BLOCK_BITS - 1)
        out = out.bitwiseOR(F.shiftleft(bits, shift))
    return out


def _fingerprinted(windows: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` and ``shingles`` (the n-th repeat of a shingle gets
    a hash of its own, so that set operations respect how often each occurs)."""

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + j) for j in range(SHINGLE)])

    hashed = windows.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn(
        "plain",
        F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE), shingle),
    )
    repeat = F.transform(
        "plain",
        lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice("plain", F.lit(1), i), lambda other: other == h))),
    )
    return hashed.withColumn("fingerprint", simhash(F.col("word_hashes"), F.size("words"))).withColumn(
        "shingles", repeat
    ).drop("word_hashes", "plain")


def _bounded(index: DataFrame) -> DataFrame:
    """Broadcast hint only below ``BROADCAST_ROWS``; a shuffle join beyond."""
    return F.broadcast(index) if index.count() <= BROADCAST_ROWS else index


def _telling_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """``item_id, shingle``: the rarest shingles of each item, one more than a
    window with ``min_similarity`` can lack."""
    listed = items.select("item_id", "shingles", F.explode("shingles").alias("shingle"))
    rarity = listed.groupBy("shingle").agg(F.count("*").alias("n_items"))
    order = Window.partitionBy("item_id", "shingles").orderBy("n_items", "shingle")
    lacking = F.floor(F.size("shingles") * (1 - min_similarity) + 1e-6)
    ranked = listed.join(rarity, "shingle").withColumn("nth", F.row_number().over(order))
    return ranked.filter(F.col("nth") <= lacking + 1).select("item_id", "shingle").distinct()


def find_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in documents:
    ``doc_id, text_key, item_id, start_word, n_words, distance, similarity``,
    one row per document and item (the most similar window, the first of equals).

    Words are lower-cased runs of letters and digits.  Items and documents of
    fewer than five words, null or empty texts have no shingles and no match;
    rows equal in id and text count once.
    """
    items = items.select("item_id", license_words(F.col("text")).alias("words")).filter(F.size("words") >= SHINGLE)
    items = checkpointed(_fingerprinted(items.dropDuplicates()))

    def shingled(rows: DataFrame, *keep: str) -> DataFrame:
        at = rows.select(*keep, "words", F.posexplode_outer("words").alias("at", "word"))
        run = [F.col("word")] + [F.get("words", F.col("at") + i) for i in range(1, SHINGLE)]
        return at.select(*keep, "words", "at", run[-1].alias("last_word"), F.xxhash64(*run).alias("shingle"))

    seeds = (
        shingled(items, "item_id")
        .filter(F.col("last_word").isNotNull())
        .select("shingle", F.col("at").alias("item_at"), F.size("words").alias("n_words"))
        .distinct()
    )
    texts = docs.select("doc_id", text_key().alias("text_key"), license_words(F.col("text")).alias("words"))
    hits = shingled(texts, "doc_id", "text_key").join(_bounded(checkpointed(seeds)), "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.size("words") - F.col("n_words")))
    windows = hits.select(
        "doc_id", "text_key", start.alias("start_word"), F.slice("words", start + 1, F.col("n_words")).alias("words")
    ).dropDuplicates()
    windows = windows.filter(F.size("words") >= SHINGLE).withColumn("n_words", F.size("words"))
    windows = checkpointed(_fingerprinted(windows).drop("words"))

    def block(fingerprint: str, i: int) -> Column:
        return F.shiftright(fingerprint, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))

    flips = [sum(1 << b for b in c) for n in range(FLIPS + 1) for c in combinations(range(BLOCK_BITS), n)]
    near = F.explode(F.array(*[F.lit(x).cast("bigint") for x in flips]))
    keys = [F.named_struct(F.lit("block"), F.lit(i), F.lit("value"), block("fingerprint", i)) for i in range(BLOCKS)]
    index = (
        items.select("item_id", F.col("fingerprint").alias("item_fingerprint"), near.alias("flip"), F.array(*keys).alias("keys"))
        .select("item_id", "item_fingerprint", "flip", F.inline("keys"))
        .select("item_id", "item_fingerprint", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    place = ["doc_id", "text_key", "start_word", "n_words"]
    within = (
        windows.select(*place, "fingerprint", "shingles", F.inline(F.array(*keys)))
        .join(_bounded(index), ["block", "value"])
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    )
    sharing = windows.select(*place, "fingerprint", "shingles", F.explode("shingles").alias("shingle")).join(
        _bounded(checkpointed(_telling_shingles(items, min_similarity))), "shingle"
    )
    pair = [*place, "fingerprint", "shingles", "item_id"]
    compared = (
        within.select(pair)
        .unionByName(sharing.select(pair))
        .dropDuplicates([*place, "item_id"])
        .join(
            items.select(F.col("item_id").alias("id"), F.col("fingerprint").alias("item_fingerprint"), F.col("shingles").alias("wanted")),
            F.col("item_id").eqNullSafe(F.col("id")),
        )
        .withColumn("distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))))
        .withColumn("similarity", F.size(F.array_intersect("shingles", "wanted")) / F.size(F.array_union("shingles", "wanted")))
        .filter(F.col("similarity") >= min_similarity)
    )
    best = F.max_by(F.struct("start_word", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("start_word")))
    return compared.groupBy("doc_id", "text_key", "item_id").agg(best.alias("best")).select("doc_id", "text_key", "item_id", "best.*")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns
    and all other rows stay, those with null id or text too."""
    leaks = find_leaks(docs, items).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    rows = packed(docs)
    clean = rows.join(leaks, rows["doc_id"].eqNullSafe(F.col("leak_id")) & (rows["text_key"] == F.col("leak_key")), "left_anti")
    return unpacked(clean, docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")
