"""Document fingerprints from closed syncmers.

A run of five words is an anchor when the smallest hash among its inner word
pairs is the first or the last of them.  That depends on the run alone, so a
passage has the same anchors in every document.  Each anchor is tied to the next
one by their distance in words; two texts are alike as far as they have these
ties in common, that is, the same anchors at the same places of a passage.  All
anchors of a text are compared.  The 64 smallest serve as its printed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import read_table

RUN, INNER = 5, 2
KEPT = 64
GAP = r"[\x20\x09-\x0D]+"
# Documents with neighbouring ids that one window partition holds at most.
CHUNK_IDS = 1024


def with_anchors(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the anchors of ``text`` as ``(at, hash)`` in order of their
    first word.  A text without any, as a short one can be, has the hash of the
    whole text as its only anchor; null counts as empty."""
    words, pairs = f"{out}_words", f"{out}_pairs"
    inner = RUN - INNER + 1
    rows = rows.withColumn(words, F.split(F.coalesce(text, F.lit("")), GAP))
    rows = rows.withColumn(
        pairs, F.transform(F.slice(words, 1, F.greatest(F.size(words) - INNER + 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    )

    def anchor(first: Column, i: Column) -> Column:
        rest = [F.get(pairs, i + j) for j in range(1, inner)]
        closed = F.least(first, rest[-1]) <= F.least(*rest[:-1])
        return F.when(closed, F.struct(i.alias("at"), F.xxhash64(first, *rest[1:]).alias("hash")))

    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash")))
    runs = F.array_compact(F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - inner + 1, F.lit(0))), anchor))
    return rows.withColumn(out, runs).withColumn(out, F.when(F.size(out) == 0, whole).otherwise(F.col(out))).drop(words, pairs)


def sketch(anchors: str) -> Column:
    """The smallest distinct anchor hashes, in order."""
    return F.slice(F.array_sort(F.array_distinct(F.col(f"{anchors}.hash"))), 1, KEPT)


def ties(anchors: str) -> Column:
    """Distinct hashes of each anchor with the next one and their distance."""

    def tie(anchor: Column, i: Column) -> Column:
        after = F.get(anchors, i + 1)
        return F.xxhash64(anchor["hash"], after["hash"], after["at"] - anchor["at"])

    return F.array_distinct(F.transform(anchors, tie))


def likeness(a: str, b: str) -> Column:
    """Common ties over all ties of both texts (0 to 1)."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def as_text(values: Column) -> Column:
    return F.array_join(F.transform(values, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text with that of the next document by
    ascending id (after the last, the first); equal ids are ordered by text and
    null ids come first.  Null texts become empty.

    Ids are cut into chunks, and the head of each chunk is added at the end of
    the chunk before, so that no task sorts the whole table.
    """
    chunk = F.coalesce(F.floor(F.col("doc_id") / CHUNK_IDS), F.lit(-(1 << 62)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), chunk.alias("chunk"))
    heads = rows.groupBy("chunk").agg(F.min("doc_id").alias("head_id"))
    # One row per chunk; the head of the first chunk follows the last one.
    order = Window.orderBy("chunk")
    before = heads.select("chunk", "head_id", F.lag("chunk").over(order).alias("to_chunk"))
    last = heads.agg(F.max("chunk").alias("last_chunk"))
    before = before.crossJoin(F.broadcast(last)).select("chunk", "head_id", F.coalesce("to_chunk", "last_chunk").alias("to_chunk"))
    borrowed = (
        rows.alias("r")
        .join(before.alias("h"), (F.col("r.chunk") == F.col("h.chunk")) & F.col("r.doc_id").eqNullSafe(F.col("h.head_id")))
        .select("doc_id", "text", F.col("to_chunk").alias("chunk"), F.lit(True).alias("borrowed"))
    )
    both = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    follow = Window.partitionBy("chunk").orderBy("borrowed", "doc_id", "text")
    return both.withColumn("next_text", F.lead("text").over(follow)).filter("not borrowed").select("doc_id", "text", "next_text")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited copy of it, whose last quarter
    is replaced by the beginning of the next document, with the likeness of the
    text to both.  Empty texts have the fingerprint of the empty text."""
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    rows = with_next_text(docs).withColumn("edited", F.concat(F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter)))
    for name in ("text", "edited", "next_text"):
        rows = with_anchors(rows, name, f"{name}_anchors").withColumn(f"{name}_ties", ties(f"{name}_anchors"))
    return rows.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(sketch("text_anchors")).alias("fingerprint"),
        as_text(sketch("edited_anchors")).alias("edited_fingerprint"),
        likeness("text_ties", "edited_ties").alias("near_edited"),
        likeness("text_ties", "next_text_ties").alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of its edited copy, and their likeness."""
    return fingerprint_report(read_table(spark, folder, "documents"))
