"""Language identification by compression.

Each language has a zstandard dictionary of sample text.  A document is encoded
with each of them, in windows, and belongs to the language that makes it
smallest.  Where the runner-up is almost as small, the document is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.compression import compressor, labelled_sample
from fleetledger.llm.memory import begin_work
from fleetledger.llm.tables import in_fold, read_table, text_key

SAMPLE_DOCS = 120  # training texts per language
SAMPLE_CHARS = 20_000  # longest training text
DICTIONARY_BYTES = 8_000
WINDOW_BYTES = 1_000
LEVEL = 6
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
# Smallest saving over the runner-up, as a share of its size.
MIN_MARGIN = 0.005


def _plain_words(text: str) -> bytes:
    """Words in lower case; of a word said several times in a row, the first."""
    words = WORD.findall(text.lower())
    return " ".join(w for before, w in zip(["", *words], words) if w != before).encode()


def train_languages(docs: DataFrame) -> dict[str, bytes]:
    """Dictionary of each value of ``lang``, from a bounded sample of ``docs``.
    Null texts and languages teach nothing."""
    labelled = docs.filter(F.length("text") <= SAMPLE_CHARS).select("lang", text_key().alias("text_key"))
    sample = labelled_sample(docs, labelled, "lang", SAMPLE_DOCS)
    rows = sample.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "text"))).alias("texts")).collect()
    out = {}
    for row in rows:
        texts = [_plain_words(t.text) for t in row.texts]
        share = -(-DICTIONARY_BYTES // len(texts))
        # The middle of each text, so that shared openings don't fill the space.
        parts = [t[max(0, len(t) - share) // 2 :][:share] for t in texts]
        out[row.lang] = b" ".join(parts)[:DICTIONARY_BYTES]
    return dict(sorted(out.items()))


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``(lang_pred, score, margin)`` of a whole text.

    ``score`` is the weight of the language among all when sizes are compared
    (0 to 1); of equal sizes the first name wins.  Null texts, texts without a
    letter, and any text when no language was learned are ``und`` with score 0.
    """
    letter = regex.compile(r"\p{L}")

    def sizes(data: bytes, by: list) -> list[int]:
        return [
            sum(len(c.compress(data[i : i + WINDOW_BYTES])) for i in range(0, max(1, len(data)), WINDOW_BYTES)) for c in by
        ]

    @F.pandas_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        begin_work(__name__)
        names = list(dictionaries)
        by = [compressor(d, LEVEL) for d in dictionaries.values()]
        for texts in batches:
            rows = []
            for t in texts:
                if not names or t is None or not letter.search(t):
                    rows.append((UNKNOWN, 0.0, 0.0))
                    continue
                found = sizes(_plain_words(t), by)
                least = min(found)
                others = sorted(found)[1:] or [2 * least]
                weight = 1 / sum((least / s) ** 50 for s in found)
                rows.append((names[found.index(least)], weight, 1 - least / others[0]))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "margin"])

    return predict(text)


def keep_known_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` without rejected texts: those without a letter, and those where
    two languages are closer than ``MIN_MARGIN``.  Columns stay as they are."""
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), predict_language(F.col("text"), dictionaries).alias("found"))
    kept = found.filter((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.margin") >= MIN_MARGIN))
    return kept.select("row.*")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    dictionaries = train_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", "found.*").withColumn("rejected", F.col("margin") < MIN_MARGIN)
