"""Shipment rows extracted from report pages as the pages arrive.

Pages (``report_id, page_no, text``) are read as a stream, split into lines
and matched against the shipment grammar; matches are appended to a Parquet
folder by the file sink, whose commit log makes every micro-batch land
exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fleetledger.operators import shipments as SH

PAGE_SCHEMA = StructType(
    [
        StructField("report_id", StringType()),
        StructField("page_no", IntegerType()),
        StructField("text", StringType()),
    ]
)
PAGE_KEYS = ["report_id", "page_no", "line_pos"]


def page_stream(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    return spark.readStream.schema(PAGE_SCHEMA).option("pathGlobFilter", glob).parquet(folder)


def run_shipment_stream(pages: DataFrame, out_dir: str, *, available_now: bool = True):
    """Append shipment rows of arriving pages to ``out_dir/shipments``."""
    shipments = SH.extract_shipments(SH.pages_to_lines(pages), PAGE_KEYS)
    writer = (
        shipments.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_dir}/shipments")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/shipments")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_shipments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed shipment rows (the sink's log hides partial batches)."""
    return spark.read.parquet(f"{out_dir}/shipments")
