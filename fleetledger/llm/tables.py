"""Reading corpus tables, naming rows, and cutting the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.session import checkpointed

__all__ = ["checkpointed", "in_fold", "packed", "read_table", "text_key", "unpacked"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """64-bit hash of a text.  With doc_id it names a row, also where ids are
    null or repeated; rows equal in both get equal results."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def packed(docs: DataFrame, *apart: str) -> DataFrame:
    """``doc_id, text_key``, the columns ``apart``, and all others in ``row``, so
    that no working column meets one of the same name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in apart]
    return docs.select("doc_id", text_key().alias("text_key"), *apart, F.struct(*others).alias("row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of a packed table, in their order."""
    inside = set(rows.schema["row"].dataType.fieldNames())
    return rows.select(*[F.col(f"row.`{c}`").alias(c) if c in inside else F.col(f"`{c}`") for c in columns])


def in_fold(modulus: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """Whether crc32 of the id, written as text, leaves ``remainder``; rows
    without an id never do."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % modulus == remainder, F.lit(False))
