"""Prepares ``documents`` for training a language model, stage by stage.

Each stage works on all that the one before kept, and its result is written as
Parquet before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.bpe import read_ranks, tokenize
from fleetledger.llm.decontamination import drop_leaks
from fleetledger.llm.jaccard import keep_one_copy
from fleetledger.llm.language import keep_known_languages, train_languages
from fleetledger.llm.repeats import PASSAGE_WORDS, drop_repeats
from fleetledger.llm.tables import read_table
from fleetledger.session import run_folder


def language_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return keep_known_languages(docs, train_languages(docs))


def near_copy_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near copies: texts that have four
    fifths of their five-word runs in common."""
    return keep_one_copy(docs, run=5, percent=80)


def repeat_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of over 50 words, or of 400 bytes, that occur more than once;
    ``n_chars`` follows the text."""
    cut = drop_repeats(docs, n_words=PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def token_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each text and their number."""
    encoded = tokenize(docs, read_ranks())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("n_tokens", F.size("token_ids")).withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("language", language_stage),
    ("near_copies", near_copy_stage),
    ("repeats", repeat_stage),
    ("benchmark", benchmark_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the results stay in a folder of this run
    under the shared checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
