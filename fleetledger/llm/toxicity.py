"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one of words that are frequent in
ordinary texts, one that holds these and, besides, the words and word beginnings
which set toxic texts apart.  A window of words that the second encodes in fewer
bytes has toxic words.  A logistic calibration turns the savings of all windows
of a text into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.compression import compressor, labelled_sample
from fleetledger.llm.tables import in_fold, read_table, text_key

SAMPLE_DOCS = 4_000  # training texts per class
SAMPLE_CHARS = 10_000  # longest training text
DICTIONARY_BYTES = 120_000
WINDOW_BYTES = 120
LEVEL = 12
THRESHOLD = 0.3
SHORTEST, LONGEST = 4, 10  # characters of a word beginning
MIN_DOCS_SHARE, MIN_LOG_ODDS = 0.004, 3.0

WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _one_word_a_line(text: str | None) -> bytes:
    return ("\n" + "\n".join(WORD.findall((text or "").lower())) + "\n").encode()


def _features(text: str | None, ordinary, toxic) -> tuple[float, ...]:
    data = _one_word_a_line(text)
    saved = []
    for i in range(0, len(data), WINDOW_BYTES):
        window = data[i : i + WINDOW_BYTES]
        saved.append(len(ordinary.compress(window)) - len(toxic.compress(window)))
    clear = [s for s in saved if s >= 2]
    return sum(saved) / len(data), max(saved), sum(clear) / len(data), len(clear) / len(saved), len(data) ** -0.5


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    def beginnings(texts: list[str]) -> Counter:
        seen: Counter = Counter()
        for t in texts:
            words = set(WORD.findall(t.lower()))
            seen.update({w[:n] for w in words for n in range(SHORTEST, LONGEST + 1) if n <= len(w)})
        return seen

    bad, good = beginnings(toxic), beginnings(ordinary)
    least = max(4, MIN_DOCS_SHARE * len(toxic))

    def marks_toxic(part: str) -> bool:
        share_bad, share_good = (bad[part] + 0.5) / (len(toxic) + 1), (good[part] + 0.5) / (len(ordinary) + 1)
        return bad[part] >= least and math.log(share_bad / share_good) > MIN_LOG_ODDS

    marks = sorted((p for p in bad if marks_toxic(p)), key=lambda p: (bad[p], p))
    words = Counter(w for t in ordinary for w in set(WORD.findall(t.lower())))
    # The most frequent words stand last, where they are cheapest to copy.
    frequent = sorted(words, key=lambda w: (-words[w], w))[:DICTIONARY_BYTES]
    usual = ("\n" + "\n".join(reversed(frequent)) + "\n").encode()[-DICTIONARY_BYTES:]
    return usual, ("\n" + "\n".join(marks) + "\n").encode() + usual


def _calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps on standardised features, with each
    class weighted to its share ``y`` in the labelled texts."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    a = np.c_[np.ones(len(x)), (x - mean) / scale]
    w, ridge = np.zeros(a.shape[1]), 1e-3 * len(y) * np.eye(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
    return mean, scale, w


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Model from a bounded sample of labelled texts; None when there are none
    of one class.  Rows without id, text or label teach nothing."""
    keys = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", text_key().alias("text_key"))
    marked = keys.join(labels.select("doc_id", "toxic").filter("toxic in (0, 1)").distinct(), "doc_id")
    rows = labelled_sample(docs, marked, "toxic", SAMPLE_DOCS).select("toxic", "rank", "text").collect()
    rows.sort(key=lambda r: (r.toxic, r.rank))
    toxic, ordinary = ([r.text for r in rows if r.toxic == c] for c in (1, 0))
    if not toxic or not ordinary:
        return None
    shares = {r.toxic: r["count"] for r in labels.filter("toxic in (0, 1)").groupBy("toxic").count().collect()}
    usual, bad = _dictionaries(toxic, ordinary)
    by = compressor(usual, LEVEL), compressor(bad, LEVEL)
    x = np.array([_features(t, *by) for t in toxic + ordinary], float)
    y = np.r_[np.ones(len(toxic)), np.zeros(len(ordinary))]
    mean, scale, w = _calibrate(x, y)
    # The sample holds as many texts of either class as it can; the intercept
    # is moved to the share of toxic texts among all labelled ones.
    w[0] += math.log(shares[1] / shares[0]) - math.log(len(toxic) / len(ordinary))
    return ToxicityModel(usual, bad, mean, scale, w)


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score of a whole text, 0 to 1; null counts as empty, and without a model
    every score is 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        by = model and (compressor(model.ordinary, LEVEL), compressor(model.toxic, LEVEL))
        for texts in batches:
            if not by or not len(texts):
                yield pd.Series(np.zeros(len(texts)))
                continue
            x = (np.array([_features(t, *by) for t in texts], float) - model.mean) / model.scale
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.weights[0] + x @ model.weights[1:], -30, 30))))

    return score(text)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = train_toxicity(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
