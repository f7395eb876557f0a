"""Language-model scores of documents under word pairs learned from them.

The model is a bigram model with absolute discounting, interpolated with
smoothed word frequencies.  It is never in one place: words are dealt by hash to
shards, each of which counts the pairs that begin with its words, keeps them as
an Elias-Fano trie and answers for them.  Documents travel in batches; a batch
asks every shard once, about its distinct pairs, and sums up the answers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.shingles import U64, word_hashes
from fleetledger.llm.tables import in_fold, read_table, text_key
from fleetledger.llm.trie import NOT_FOUND, PairTrie, log10_of

DISCOUNT = 0.75
BATCH_BYTES = 8_000_000
END = np.uint32(0)


class _Batch:
    """Tokens of the documents of a batch, their distinct words and pairs."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values(["text_key", "doc_id"], kind="stable").reset_index(drop=True)
        words = word_hashes([(t or "").encode() for t in self.rows.text])
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.doc = np.repeat(np.arange(len(words)), self.sizes)
        tokens = np.concatenate(words) if words else np.zeros(0, U64)
        self.last = np.diff(self.doc, append=-1) != 0
        follower = np.where(self.last, END, np.r_[tokens[1:], tokens[:1]].astype(np.uint32) | np.uint32(1))
        self.words, self.word = np.unique(tokens, return_inverse=True)
        pairs, self.pair = np.unique(self.word.astype(U64) << U64(32) | follower, return_inverse=True)
        self.owner, self.followers = (pairs >> U64(32)).astype(np.int64), pairs.astype(np.uint32)
        self.learned = np.bincount(self.pair, self.rows.learns.to_numpy()[self.doc], len(pairs)).astype(np.uint32)

    def cuts(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the words, and the pairs, of each shard begin."""
        shard = (self.words >> U64(32)) * U64(shards) >> U64(32)
        words = np.searchsorted(shard, np.arange(shards + 1, dtype=U64))
        return words, np.searchsorted(self.owner, words)


def _ask(shards: int):
    kind = "shard int, batch int, docs long, words binary, pairs binary, followers binary, learned binary"

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        batch = _Batch(rows)
        words, pairs = batch.cuts(shards)
        each = np.bincount(batch.owner, minlength=len(batch.words)).astype(np.uint32)
        out = [
            (s, rows.batch.iloc[0], int(rows.learns.sum()), batch.words[a:b].tobytes(), each[a:b].tobytes(), batch.followers[c:d].tobytes(), batch.learned[c:d].tobytes())
            for s, (a, b, c, d) in enumerate(zip(words, words[1:], pairs, pairs[1:]))
        ]
        return pd.DataFrame(out, columns=["shard", "batch", "docs", "words", "pairs", "followers", "learned"])

    return ask, kind


def _joined(parts: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype)


def answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Learns the pairs of one shard and answers every batch: how often each of
    its words was seen, the weight left for unseen followers, and the quantised
    probability of each pair; besides, totals of the shard."""
    sizes = [len(w) // 8 for w in rows.words]
    asked, each = _joined(rows.words, U64), _joined(rows.pairs, np.uint32)
    contexts, context = np.unique(asked, return_inverse=True)
    followers, learned = _joined(rows.followers, np.uint32), _joined(rows.learned, np.uint32)
    owner = np.repeat(context, each)
    seen = np.bincount(owner, learned, len(contexts)).astype(np.int64)
    taught = np.flatnonzero(learned)
    pairs, pair = np.unique(owner[taught].astype(U64) << U64(32) | followers[taught], return_inverse=True)
    counts = np.bincount(pair, learned[taught], len(pairs))
    pair_owner = (pairs >> U64(32)).astype(np.int64)
    kinds = np.bincount(pair_owner, minlength=len(contexts))
    known = np.flatnonzero(kinds)
    log_probs = np.log10((counts - DISCOUNT) / seen[pair_owner])
    trie = PairTrie(contexts[known], np.r_[0, np.cumsum(kinds[known])], pairs.astype(np.uint32), log_probs)
    left = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1).astype(np.float32)
    out, word, totals = [], 0, (int(seen.sum()), int((seen > 0).sum()), int(rows.docs.sum()))
    for row, size in zip(rows.itertuples(), sizes):
        own = context[word : word + size]
        word += size
        mine = np.repeat(np.arange(size), np.frombuffer(row.pairs, np.uint32))
        levels = trie.lookup(np.frombuffer(row.words, U64), mine, np.frombuffer(row.followers, np.uint32))
        out.append((row.batch, row.shard, *totals, seen[own].tobytes(), left[own].tobytes(), levels.tobytes()))
    return pd.DataFrame(out, columns=["batch", "shard", "tokens", "kinds", "docs", "seen", "left", "levels"])


def summed(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Scores of a batch from the answers of all shards."""
    batch, answers = _Batch(rows), answers.sort_values("shard")
    docs = int(answers.docs.max())
    total, kinds = int(answers.tokens.sum()) + docs, int(answers.kinds.sum()) + (docs > 0)
    seen = np.r_[_joined(answers.seen, np.int64)[batch.word], docs]  # of each token; the end stands last
    left, levels = _joined(answers.left, np.float32)[batch.word], _joined(answers.levels, np.uint8)[batch.pair]
    alone = (seen + 1) / (total + kinds + 1)
    following = np.where(batch.last, len(batch.word), np.arange(1, len(batch.word) + 1))
    after = np.where(levels == NOT_FOUND, 0, 10 ** log10_of(levels)) + left * alone[following]
    n = len(batch.rows)

    def per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(batch.doc, values, n)

    first = np.cumsum(batch.sizes) - batch.sizes
    opening = np.where(batch.sizes > 0, alone[np.minimum(first, len(batch.word))], alone[-1])
    return pd.DataFrame(
        {
            "doc_id": batch.rows.doc_id.astype("Int64"),
            "held_out": batch.rows.held_out,
            "n_tokens": batch.sizes + 1,
            "n_known": (per_doc(seen[:-1] > 0) + (docs > 0)).astype(np.int64),
            "train_tokens": total,
            "base_score": per_doc(np.log10(alone[:-1])) + np.log10(alone[-1]),
            "score": per_doc(np.log10(after)) + np.log10(opening),
        }
    )


def score_texts(docs: DataFrame, learns: str = "learns", held_out: str = "held_out") -> DataFrame:
    """Scores every row of ``docs`` by a model of the rows where ``learns`` is true.

    Words are runs without ASCII white space, A-Z in lower case; each text ends
    with one more token.  Null texts are empty and have only that one.
    ``base_score`` adds the logarithms of add-one word frequencies, ``score``
    those of the model; with nothing learned all words are equally unknown.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // BATCH_BYTES + 1)).cast("int")
    rows = docs.select("doc_id", text_key().alias("text_key"), "text", F.col(learns).alias("learns"), F.col(held_out).alias("held_out"), key.alias("batch"))
    ask, kind = _ask(shards)
    answers = rows.groupBy("batch").applyInPandas(ask, kind).groupBy("shard").applyInPandas(
        answer, "batch int, shard int, tokens long, kinds long, docs long, seen binary, left binary, levels binary"
    )
    return rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    held_out = in_fold(7, 2)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learns"))
    return score_texts(docs)
