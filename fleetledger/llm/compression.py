"""Zstandard with raw-content dictionaries, and bounded samples to fill them."""

from __future__ import annotations

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import text_key


def compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Compressor that may copy from ``dictionary`` and writes no extra header fields."""
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def labelled_sample(docs: DataFrame, labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """``rank, text`` and ``label`` of up to ``per_label`` different texts of
    each label: those with the smallest hashes, so that the choice depends on
    neither ids nor row order.

    ``labelled`` has the ``text_key`` and the label of the texts to choose from.
    Only these are sorted; the chosen texts are fetched from ``docs`` afterwards.
    """
    order = Window.partitionBy(label).orderBy("text_key")
    chosen = labelled.filter(F.col(label).isNotNull()).select(label, "text_key").distinct()
    chosen = chosen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_label)
    # At most ``per_label`` short rows for each label.
    texts = docs.select("text", text_key().alias("text_key")).join(F.broadcast(chosen), "text_key")
    return texts.dropDuplicates([label, "text_key"]).drop("text_key")
