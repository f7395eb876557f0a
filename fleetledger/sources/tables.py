"""Parquet tables of report input, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_LINES = ("report_id", "line_no", "line")
WIDE_COLUMNS = tuple("abcdefghijklmno")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a stream, be it one file or a folder of files.  Spark
    streams a single file only where it is the match of a pattern."""
    return f"{table_path(data_dir, name).removesuffix('t')}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered one-column report lines: ``report_id, line_no, line``."""
    return read_table(spark, data_dir, "report_lines").select(*REPORT_LINES)


def wide_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of 15-column reports as lines: the first cell is the line text."""
    return read_table(spark, data_dir, "wide_lines").select("report_id", "line_no", "a").withColumnRenamed("a", "line")


def pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pdf_pages").select("report_id", "page_no", "text")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival log of the input folder.  ``arrived_at`` is a UTC wall-clock
    time; it is published as that instant, whatever the session's time zone."""
    files = read_table(spark, data_dir, "report_files")
    return files.select("file_id", "path", "file_name", "size_bytes", _utc(files, "arrived_at"))


def _utc(df: DataFrame, column: str) -> Column:
    """A time as an instant; without a zone it is a UTC wall-clock time."""
    time = F.col(column)
    if dict(df.dtypes)[column] == "timestamp_ntz":
        time = F.concat(time.cast("string"), F.lit("Z")).cast("timestamp")
    return time.alias(column)


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lines of each delivery: ``delivery_id, line_no, line``."""
    return read_table(spark, data_dir, "delivery_lines").select("delivery_id", "line_no", "line")


def delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log as a stream, ``arrived_at`` as an instant."""
    schema = read_table(spark, data_dir, "deliveries").schema
    log = spark.readStream.schema(schema).parquet(stream_path(data_dir, "deliveries"))
    return log.select("delivery_id", "report_id", _utc(log, "arrived_at"))
