"""Trie of conversation prefixes: how many conversations begin alike, and how
many words need not be processed again when a prefix is kept.

A node is a distinct sequence of first turns and is named by a digest chained
over its turns, so equal prefixes get equal names wherever they are met.

1. Every conversation becomes one row with the digests of all its prefixes.
   Members, smallest member and ends of a node are counted over all of them.
2. Each node belongs to its smallest member, whose prefixes hold all nodes above
   it too.  So the sums over subtrees can be built from shards of conversations:
   a shard gives each of its prefixes a slot by a minimal perfect hash, scatters
   what its conversations own into flat arrays, and adds each depth to the one
   above through an array of parent slots.
3. The shards' arrays are summed by node.  A prefix that very many conversations
   share is thereby met once in each shard, never by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.shingles import U64, mix
from fleetledger.llm.tables import checkpointed

ROOT = hashlib.blake2b(b"", digest_size=16).digest()
# Ids that end at one node are packed by ranges this wide before they are hashed.
ID_RANGE = 1 << 10


class SlotTable:
    """Minimal perfect hash of distinct 16-byte digests: each gets one of
    ``len(digests)`` slots.

    Keys that hash to a place of their own get the next slots in order of place;
    the others try again at the next level.  ``slots`` compares every digest that
    it looks up with the one stored in its slot.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        self.digests = np.empty_like(digests)
        rest, given = digests, 0
        while len(rest):
            places = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            ranks = np.cumsum(alone) - 1 + given
            self.levels.append((np.where(alone, ranks, -1), 2 * len(rest)))
            settled = alone[places]
            self.digests[ranks[places[settled]]] = rest[settled]
            given += int(settled.sum())
            rest = rest[~settled]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        halves = np.ascontiguousarray(digests).view(U64).reshape(-1, 2)
        return (mix(halves[:, 0] + mix(halves[:, 1] + U64(level))) % U64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        out = np.full(len(digests), -1)
        for level, (ranks, size) in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            out[open_] = ranks[self._places(digests[open_], level, size)]
        if (self.digests[out] != digests).any():
            raise KeyError("a digest has no slot")
        return out


def _as_digests(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), "V16")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, nodes, words`` for every conversation: the digests of its
    prefixes from the root on, and the number of words in each one's last turn.

    Turns are ordered by ``turn`` (null first), then by role and by a hash of
    the text.  ``conversations`` (``conv_id``) names further ones, which may have
    no turns.  Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        "conv_id",
        F.struct(
            F.col("turn"),
            role.alias("role"),
            F.unhex(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text))).alias("said"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("turn"),
    )
    listed = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        named = conversations.filter("conv_id is not null").select("conv_id").distinct()
        listed = named.join(listed, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.expr("array()")))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for turns in batch.said:
                path = [ROOT]
                for digest in turns:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
                paths.append(path)
            yield pd.DataFrame({"conv_id": batch.conv_id, "nodes": paths, "words": batch.words})

    flat = listed.select("conv_id", F.col("turns.said").alias("said"), F.col("turns.words").alias("words"))
    return flat.mapInPandas(chain, "conv_id long, nodes array<binary>, words array<int>")


def _subtree_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of a shard over the subtrees of its prefixes.

    A row is a conversation with its prefixes (``nodes``) and, of the last
    ones, which it owns, how many conversations have them and end there."""
    for batch in batches:
        depths = np.concatenate([np.arange(len(n)) for n in batch.nodes])
        every = _as_digests([d for nodes in batch.nodes for d in nodes])
        table = SlotTable(np.unique(every))
        slot, size = table.slots(every), len(table.digests)
        depth, parent = np.zeros(size, np.int64), np.full(size, -1)
        depth[slot] = depths
        below = np.flatnonzero(depths > 0)
        parent[slot[below]] = slot[below - 1]
        owned = slot[np.concatenate([np.arange(len(n)) >= len(n) - len(o) for n, o in zip(batch.nodes, batch.saved)])]
        leaves, saved, children = (np.zeros(size, np.int64) for _ in range(3))
        leaves[owned] = np.concatenate(batch.leaf.to_list())
        saved[owned] = np.concatenate(batch.saved.to_list())
        np.add.at(children, parent[owned[depth[owned] > 0]], 1)
        order = np.argsort(depth, kind="stable")
        bounds = np.searchsorted(depth[order], np.arange(depth.max() + 2))
        for d in range(int(depth.max()), 0, -1):
            here = order[bounds[d] : bounds[d + 1]]
            np.add.at(leaves, parent[here], leaves[here])
            np.add.at(saved, parent[here], saved[here])
        yield pd.DataFrame({"node": [d.tobytes() for d in table.digests], "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _hashed_ends(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at
    a node, ascending, joined by commas.

    Ids are packed by ranges before the shuffle, and a task holds one range of a
    node at a time, so a node where very many end needs little memory."""
    last = paths.select(F.element_at("nodes", -1).alias("node"), "conv_id", F.expr(f"floor(conv_id / {ID_RANGE})").alias("range"))
    packed = last.groupBy("node", "range").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.node, batch.ids):
                text = ",".join(map(str, ids)).encode()
                if at == node:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    ordered = packed.repartition("node").sortWithinPartitions("node", "range")
    return ordered.select("node", "ids").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns``
    (``conv_id, turn, role, text``), the empty one included.

    ``conv_id`` is the smallest member, a conversation that begins with the
    prefix; ``depth`` its number of turns; ``parent_conv_id`` the smallest member
    of the prefix one turn shorter (root: null); ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, prefixes one turn longer, and prefixes below it,
    itself included, that none goes on from.  ``saved_tokens`` sums over the
    subtree the words of a last turn for every member but one.  ``ends_sha256``
    hashes the ids of the conversations that end here (``_hashed_ends``).

    ``conversations`` and nulls are treated as in ``conversation_paths``; null
    roles and texts are empty.  Rows repeated whole are turns said twice.
    Without conversations there are no nodes.  One conversation must fit in a
    task, as digests; any number of them may share a prefix.
    """
    paths = checkpointed(conversation_paths(turns, conversations))
    met = paths.select("conv_id", F.size("nodes").alias("n"), F.posexplode("nodes").alias("depth", "node"), "words")
    met = met.select("node", "depth", "conv_id", (F.col("depth") == F.col("n") - 1).cast("int").alias("ends"), F.when(F.col("depth") > 0, F.expr("words[depth - 1]")).otherwise(0).alias("words"))
    nodes = checkpointed(
        met.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"))
    )
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaf")
    owned = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), leaf))).alias("own"))
    shards = paths.join(owned, "conv_id").select("nodes", F.col("own.saved").alias("saved"), F.col("own.leaf").alias("leaf"))
    parts = shards.mapInPandas(_subtree_sums, "node binary, n_children long, n_leaves long, saved_tokens long")
    sums = parts.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    # Of the nodes that a conversation owns, only the first hangs on another's.
    above = paths.join(owned.select("conv_id", F.expr("own[0].depth").alias("first")), "conv_id").filter("first > 0")
    above = above.select("conv_id", F.col("first").alias("depth"), F.expr("nodes[first - 1]").alias("above"))
    root = nodes.filter("depth = 0").select(F.col("conv_id").alias("root_conv_id"))
    inner = nodes.filter("depth > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("owner"))
    hung = above.filter("depth > 1").join(inner, "above").select("conv_id", "depth", F.col("owner").alias("hangs_on"))
    hung = hung.unionByName(above.filter("depth = 1").crossJoin(F.broadcast(root)).select("conv_id", "depth", F.col("root_conv_id").alias("hangs_on")))
    parent = F.when(F.col("depth") > 0, F.coalesce("hangs_on", "conv_id"))
    return nodes.join(sums, "node").join(_hashed_ends(paths), "node", "left").join(hung, ["conv_id", "depth"], "left").select(
        "node",
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        parent.alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
