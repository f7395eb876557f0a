"""Input folder listings: which files are reports and which report each names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.dates import report_month_start

REPORT_SUFFIX = ".csv"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_report_file(file_name) -> Column:
    """Report files end in ``.csv`` exactly (``.CSV`` or ``.csv.part`` do not)."""
    return _col(file_name).endswith(REPORT_SUFFIX)


def named_report(file_name) -> Column:
    """Report named by a report file: no leading underscores, no final ``.csv``."""
    c = _col(file_name)
    stem = F.regexp_replace(F.regexp_replace(c, r"^_+", ""), r"\.csv$", "")
    return F.when(is_report_file(c), stem)


def latest_per_path(files: DataFrame) -> DataFrame:
    """The folder as it stands: the latest arrival of every path
    (latest ``arrived_at``, ties by larger ``file_id``)."""
    latest = F.max(F.struct("arrived_at", "file_id", "file_name", "size_bytes")).alias("_l")
    return files.groupBy("path").agg(latest).select(
        "path",
        F.col("_l.file_name").alias("file_name"),
        F.col("_l.size_bytes").alias("size_bytes"),
        F.col("_l.arrived_at").alias("arrived_at"),
    )


def report_manifest(files: DataFrame) -> DataFrame:
    listing = latest_per_path(files)
    return listing.select(
        "path",
        "file_name",
        "size_bytes",
        "arrived_at",
        is_report_file("file_name").alias("is_report"),
        named_report("file_name").alias("report_id"),
    )


def manifest_resends(files: DataFrame) -> DataFrame:
    """Reports whose file arrived more than once, with the arrival that counts."""
    reports = files.where(is_report_file("file_name")).withColumn("report_id", named_report("file_name"))
    return (
        reports.groupBy("report_id")
        .agg(
            F.count(F.lit(1)).alias("n_arrivals"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.max(F.struct("arrived_at", "file_id")).getField("file_id").alias("latest_file_id"),
        )
        .where(F.col("n_arrivals") >= 2)
    )


def folder_listing(spark, folder: str) -> DataFrame:
    """Files directly in ``folder`` as ``path, file_name, size_bytes, arrived_at``.

    Only file metadata is read.  Spark's file listing skips names starting
    with ``_`` or ``.``.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return listing.select(
        F.col("path"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("arrived_at"),
    )


def late_report_files(files: DataFrame, max_days: int = 12) -> DataFrame:
    """Reports whose first non-empty file came more than ``max_days`` days after
    the end of the month they are named after."""
    counted = files.where(is_report_file("file_name") & (F.col("size_bytes") > 0))
    first = counted.groupBy(named_report("file_name").alias("report_id")).agg(F.min("arrived_at").alias("arrived_at"))
    month_end = F.last_day(report_month_start(F.col("report_id")))
    # The UTC day, whatever the zone of the session.
    arrival_day = F.date_from_unix_date(F.expr("cast(unix_micros(arrived_at) div 86400000000 as int)"))
    delays = first.select("report_id", month_end.alias("month_end"), "arrived_at", F.datediff(arrival_day, month_end).cast("bigint").alias("delay_days"))
    return delays.where(F.col("delay_days") > max_days)
