"""Join of documents whose word shingles overlap: classes of near copies.

1. Documents with the same set of shingles are one node from the start.
2. Linked sets lack few of each other's shingles.  So of any part of its
   shingles, chosen by hash, a set must have most in common with other sets;
   all others are done.
3. Of the sets that are left, each is listed under the rarest shingles of that
   part, as many as it may lack and one more.  Linked sets meet in one of these lists at
   least.  Sets that meet, and are of similar size, form groups.
4. Within a group a T-occurrence search finds the links: of a set's inverted
   lists the short ones are merged, for a partner must be in one of them, and
   the long ones are only probed for these candidates (DivideSkip).  Groups of
   any size are split into blocks, and every pair of blocks is compared.
5. Linked sets are joined into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.graph import components
from fleetledger.llm.memory import release_memory, releases_memory
from fleetledger.llm.shingles import U64, mix, shingle_set, word_hashes
from fleetledger.llm.tables import checkpointed, read_table, text_key

RUN = 3
PERCENT = 90
# Largest block of a group, in sets and in shingles; two blocks meet in a task.
BLOCK_SETS, BLOCK_SHINGLES = 2_000, 1_000_000
# Shingles that are counted together, and documents that are packed together; two
# bytes name a document among them.
BUCKET, BATCH_DOCS = 1 << 20, 1 << 12
PACKED = ["bucket", "batch", "keys", "owners", "common", "names", "known"]


def may_lack(size, percent: int):
    """How many of a set's shingles a linked set can lack."""
    return size - -(-percent * size // 100)


def _sampled(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The shingles below a hash, 2.5 times as many as a linked set may lack; the
    same ones in every set."""
    return shingles[shingles <= U64(max(1, min(200, 5 * (100 - percent))) * ((1 << 64) // 200) - 1)]


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _set_name(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def _described(docs: DataFrame, run: int, percent: int) -> DataFrame:
    """Size and digest of each row's set, and how many of its sampled shingles
    must be in other sets if it is linked (``needed``)."""

    @F.arrow_udf("struct<n_shingles: bigint, digest: binary, needed: bigint>")
    @releases_memory
    def describe(texts: pa.Array) -> pa.Array:
        counts, digests, needed = [], [], []
        for words in word_hashes([(t or "").encode() for t in texts.to_pylist()]):
            found = shingle_set(words, run)
            counts.append(len(found))
            digests.append(_digest(found))
            needed.append(len(_sampled(found, percent)) - may_lack(len(found), percent))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(needed, pa.int64())], ["n_shingles", "digest", "needed"])

    return docs.select("doc_id", text_key().alias("text_key"), describe(F.col("text")).alias("d")).select("doc_id", "text_key", "d.*")


def _shared_counts(docs: DataFrame, run: int, percent: int, n_shingles: int) -> DataFrame:
    """``set, shared``: how many sampled shingles of a set other sets have too;
    never too few.  ``n_shingles`` is about the number of all shingles.

    Shingles go to buckets of about ``BUCKET`` of them, packed: six bytes for one
    of a document.  What a batch of documents has in common is counted there and
    sent once, so however frequent a shingle is, no task gets all documents that
    have it.
    """
    buckets = n_shingles * min(200, 5 * (100 - percent)) // 200 // BUCKET + 1

    def packed_rows(places: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        order = np.argsort(places, kind="stable")
        return np.searchsorted(places[order], np.arange(buckets + 1)), [v[order] for v in values]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), BATCH_DOCS):
                sets = [shingle_set(w, run) for w in word_hashes([(t or "").encode() for t in batch.text[low : low + BATCH_DOCS]])]
                names, first = np.unique([_set_name(_digest(s)) for s in sets], return_index=True)
                sets = [_sampled(sets[i], percent) for i in first]
                owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
                hashes = np.concatenate([*sets, np.zeros(0, U64)])
                _, one, group, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                known = np.bincount(owner[times[group] > 1], minlength=len(sets)).astype(np.int32)
                hashes = mix(hashes)
                places, keys = (hashes >> U64(32)) % U64(buckets), hashes.astype(np.uint32)
                alone, common = times[group] == 1, one[times > 1]
                at, (own_keys, owners) = packed_rows(places[alone], keys[alone], owner[alone])
                also, (common_keys,) = packed_rows(places[common], keys[common])
                name = int.from_bytes(blake2b(names.tobytes(), digest_size=8).digest(), "big", signed=True)
                rows = [
                    (b, name, own_keys[at[b] : at[b + 1]].tobytes(), owners[at[b] : at[b + 1]].tobytes(), common_keys[also[b] : also[b + 1]].tobytes(), None, None)
                    for b in np.flatnonzero((at[1:] > at[:-1]) | (also[1:] > also[:-1])).tolist()
                ]
                yield pd.DataFrame([*rows, (name % buckets, name, None, None, None, names.tobytes(), known.tobytes())], columns=PACKED)
        release_memory()

    @releases_memory
    def find_common(rows: pd.DataFrame) -> pd.DataFrame:
        whole, parts = rows[rows.names.notna()], rows[rows.names.isna()]
        keys, common = (np.frombuffer(b"".join(c), np.uint32) for c in (parts["keys"], parts.common))
        _, group, times = np.unique(np.concatenate([keys, common, common]), return_inverse=True, return_counts=True)
        shared = times[group[: len(keys)]] > 1
        stops = np.cumsum([len(k) // 4 for k in parts["keys"]])
        owners = [np.frombuffer(o, np.uint16)[s].tobytes() for o, s in zip(parts.owners, np.split(shared, stops[:-1]))]
        return pd.concat([whole[["batch", "owners", "names", "known"]], parts[["batch", "names", "known"]].assign(owners=owners)])

    @releases_memory
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows[rows.names.notna()].iloc[0]
        names, known = np.frombuffer(whole["names"], np.int64), np.frombuffer(whole["known"], np.int32)
        found = np.bincount(np.frombuffer(b"".join(rows.owners.dropna()), np.uint16), minlength=len(names))
        return pd.DataFrame({"set": names, "shared": known + found})

    rows = docs.select("text").mapInPandas(index, "bucket long, batch long, keys binary, owners binary, common binary, names binary, known binary")
    told = rows.groupBy("bucket").applyInPandas(find_common, "batch long, owners binary, names binary, known binary")
    return told.groupBy("batch").applyInPandas(add_up, "set long, shared long").groupBy("set").agg(F.max("shared").alias("shared"))


def _groups(texts: DataFrame, run: int, percent: int) -> DataFrame:
    """``node, component`` of sets that meet in lists of their rarest shingles;
    ``texts`` has ``node, text, n_shingles``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, owners, sizes = [], [], []
            for node, words in zip(batch.column(0).to_pylist(), word_hashes([t.encode() for t in batch.column(1).to_pylist()])):
                found = shingle_set(words, run)
                some = _sampled(found, percent)
                # Where a linked set can lack all sampled shingles, its like are
                # also looked for among all shingles, in lists of their own.
                for listed in [some] if len(some) > may_lack(len(found), percent) else [some, mix(found)]:
                    lists.append(listed)
                    owners.append(2 * node + (listed is not some))
                    sizes.append(len(listed))
            columns = np.repeat(np.array(owners, np.int64), sizes), np.concatenate(lists).view(np.int64), np.repeat(np.array(sizes, np.int64), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "shingle", "listed"])
        release_memory()

    every = texts.select("node", "text").mapInArrow(spread, "entry long, shingle long, listed long")
    # A shingle that no other set here has comes first in the order, but leads
    # nowhere, so it only counts.
    counts = every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    common = every.join(counts, "shingle").groupBy("entry").agg(F.max("listed").alias("listed"), F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    size = F.col("n_shingles")
    wanted = size - F.ceil(size * percent / 100) + 1 - (F.col("listed") - F.size("common"))
    ranked = common.withColumn("node", F.expr("entry div 2")).join(texts.select("node", "n_shingles"), "node").where(wanted > 0)
    rarest = ranked.select("node", size.alias("size"), F.explode(F.slice("common", 1, wanted.cast("int"))).alias("s"))
    # Linked sets are in the same class of sizes or in neighbouring ones.
    size_class = F.floor(F.log(F.col("size").cast("double")) / math.log(100.1 / percent))
    listed = checkpointed(rarest.select("node", F.col("s.shingle").alias("shingle"), F.explode(F.array(size_class, size_class + 1)).alias("size_class")))
    hubs = listed.groupBy("shingle", "size_class").agg(F.min("node").alias("hub"))
    met = listed.join(hubs, ["shingle", "size_class"]).where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(met)


def search_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """For each set, the later ones in order of size that it is linked with.

    Only pairs that meet ``left`` in one set and ``right`` in the other count.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    values, rank = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    places = np.argsort(rank, kind="stable")
    postings = owner[places]  # inverted lists, one after another, each in order of size
    first = np.r_[0, np.cumsum(np.bincount(rank, minlength=len(values)))]
    keys = rank[places] * len(order) + postings
    stops, out = np.cumsum(sizes), []
    for at, size in enumerate(sizes):
        lists = rank[stops[at] - size : stops[at]]
        lengths = first[lists + 1] - first[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        needed = -(-percent * size // 100)
        short, long = lists[: size - needed + 1], lists[size - needed + 1 :]
        merged = np.concatenate([postings[first[s] : first[s + 1]] for s in short])
        near, common = np.unique(merged[merged > at], return_counts=True)
        fits = (size * 100 >= percent * sizes[near]) & ((left[order[at]] & right[order[near]]) | (right[order[at]] & left[order[near]]))
        near, common = near[fits], common[fits]
        if not len(near):
            continue
        if len(near) * len(long) * 8 < (first[long + 1] - first[long]).sum():
            wanted = long[:, None] * len(order) + near[None, :]
            found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            common = common + (keys[found] == wanted).sum(0)
        elif len(long):
            rest = np.concatenate([postings[first[s] : first[s + 1]] for s in long])
            common = common + np.bincount(rest, minlength=len(order))[near]
        linked = near[100 * common >= percent * (size + sizes[near] - common)]
        if len(linked):
            out.append((int(order[at]), order[linked]))
    return out


def _links(blocks: DataFrame, run: int, percent: int) -> DataFrame:
    """Per block and linked set: ``node``, a set that it is joined to, and the
    number of documents that it is linked with there."""

    @releases_memory
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["node", "side"]).reset_index(drop=True)
        left, right = (rows.side != 1).to_numpy(), (rows.side != 0).to_numpy()
        sets = [shingle_set(w, run) for w in word_hashes([t.encode() for t in rows.text])]
        node, copies = rows.node.to_numpy(), rows.copies.to_numpy()
        label, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for at, others in search_links(sets, left, right, percent):
            links[at] += copies[others].sum()
            links[others] += copies[at]
            joined = np.unique(label[[at, *others]])
            label[np.isin(label, joined)] = joined[0]
        keep = links > 0
        return pd.DataFrame({"node": node[keep], "joined": node[label[keep]], "links": links[keep]})

    return blocks.groupBy("component", "low", "high").applyInPandas(search, "node long, joined long, links long")


def near_copies(docs: DataFrame, run: int = RUN, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, n_links, class_key`` for
    every row.

    Two documents are linked when their shingles in common make ``percent`` of
    all their shingles.  ``component_id`` is the smallest id that links lead
    to, and ``n_links`` counts the rows a document is linked with.  Null texts
    and texts without words have no shingles and stay alone; repeated rows are
    copies of each other; null ids never name a component unless all are null.
    ``class_key`` tells classes apart also where ids are null or repeated; it is
    null for texts without words and differs from run to run.
    """
    rows = checkpointed(_described(docs, run, percent))
    some = rows.filter("n_shingles > 0")
    sets = some.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"),
        F.max("needed").alias("needed"),
        F.min(F.struct("text_key", "doc_id")).alias("one"),
    )
    # Numbered once and kept: the numbers must not change when a task is repeated.
    sets = checkpointed(sets.withColumn("node", F.monotonically_increasing_id()))
    name = F.conv(F.hex(F.substr("digest", F.lit(1), F.lit(8))), 16, -10).cast("long")
    shared = _shared_counts(docs, run, percent, sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0)
    open_ = sets.withColumn("set", name).join(shared, "set").where("shared >= needed").select("node", "one", "n_shingles")
    every = docs.select(F.struct(text_key().alias("text_key"), F.col("doc_id")).alias("one"), "text")
    # The texts still in question are fetched once.
    texts = checkpointed(open_.join(every, "one").dropDuplicates(["node"]).select("node", "n_shingles", "text"))
    groups = _groups(texts, run, percent)
    groups = groups.join(sets, "node")
    sizes = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    dealt = groups.join(sizes, "component").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "node", "copies", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    found = checkpointed(_links(dealt.join(texts.select("node", "text"), "node"), run, percent))
    joined = components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = joined.join(links, "node").join(sets.select("node", "digest", "least_id"), "node")
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = linked.join(least, "component").select("digest", "component", "component_id", "links")
    of_set = sets.select("digest", "node", "least_id", "copies").join(linked, "digest", "left").select(
        "digest",
        F.coalesce("component_id", "least_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("class_key"),
    )
    alone = F.col("n_shingles") == 0
    return rows.join(of_set, "digest", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"),
        "class_key",
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copies(read_table(spark, folder, "documents")).drop("text_key", "class_key")


def keep_one_copy(docs: DataFrame, run: int = RUN, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each class of near copies: the smallest id, and
    of rows equal in id the smallest hash of the text.  Documents without words
    are no copies of each other and all stay, as do all columns."""
    classes = near_copies(docs, run, percent)
    name = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), "text_key"]
    order = Window.partitionBy("class_key").orderBy("no_id", "id", "text_key")
    kept = classes.filter("n_shingles > 0").select("class_key", *name).withColumn("nth", F.row_number().over(order)).filter("nth = 1")
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", text_key().alias("text_key")).select("row", *name)
    worded = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    again = Window.partitionBy("id", "no_id", "text_key").orderBy("nth")
    joined = marked.join(kept, ["id", "no_id", "text_key"], "left").withColumn("again", F.row_number().over(again))
    return joined.filter(~worded | (F.col("nth").isNotNull() & (F.col("again") == 1))).select("row.*")
