"""Report files of a folder, processed as they appear.

The folder itself is the stream: each new ``.csv`` file is one event, and only
its name, size and time are read to discover it.  A batch of files is then read
by the report CSV reader, split over tasks like any input, and every file gets
an outcome of its own:

* ``wrong_width``: some record has another number of fields than expected, or
  the quotes don't close;
* ``failed``: a total of the report does not parse, so it is withheld;
* ``processed``: its report tables are written.

A bad file is left out whole and changes nothing about the others.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.layout import DEFAULT_LAYOUT, ReportLayout
from fleetledger.plans import bundle as B
from fleetledger.plans.records import build_records
from fleetledger.sources.csv_reports import file_name, read_report_csv
from fleetledger.streaming.arrivals import start, written

OUTCOMES = "report_id string, status string, n_lines bigint, n_records bigint"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def file_stream(spark: SparkSession, folder: str, *, max_files: int = 10_000) -> DataFrame:
    """``path`` and ``size_bytes`` of the report files in ``folder`` as they
    appear, at most ``max_files`` of them in a batch.  File contents are not read.
    Files without any byte don't appear: Spark's file sources skip them."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    return files.option("maxFilesPerTrigger", max_files).load(folder).select("path", F.col("length").alias("size_bytes"))


class FolderProcessor:
    """``foreachBatch`` handler that writes report tables and outcomes."""

    def __init__(self, out_dir: str, *, width: int = 1, header: bool = True, layout: ReportLayout = DEFAULT_LAYOUT, tables: Collection[str] = B.TABLES):
        self.out_dir, self.width, self.header, self.layout, self.tables = out_dir, width, header, layout, tables

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, target = batch.sparkSession, f"{self.out_dir}/outcomes/batch_id={epoch_id}"
        if written(spark, target):
            return  # this batch was completed before a restart
        # The names of one batch are the list of files that Spark is to read.
        paths = [r.path for r in batch.select("path").collect()]
        if not paths:
            return
        named = batch.select(F.regexp_replace(file_name("path"), r"\.csv\z", "").alias("report_id")).distinct()
        read = read_report_csv(spark, paths, width=self.width, header=self.header)
        lines, rejected = read.lines, read.rejected.select("report_id", F.lit("wrong_width").alias("rejected"))
        result = B.write_bundle(spark, build_records(lines, self.layout), f"{self.out_dir}/bundle", reports=named, tables=self.tables)
        texts = lines.where("line <> ''").groupBy("report_id").agg(F.count("*").alias("n_lines"))
        records = result.records.groupBy("report_id").agg(F.count("*").alias("n_records"))
        failed = result.withheld.withColumn("failed", F.lit("failed"))
        told = named
        for found in (rejected, failed, texts, records):
            told = told.join(found, "report_id", "left")
        zero = F.lit(0).cast("bigint")
        outcomes = told.select(
            "report_id",
            F.coalesce("rejected", "failed", F.lit("processed")).alias("status"),
            F.when(F.col("rejected").isNull(), F.coalesce("n_lines", zero)).alias("n_lines"),
            F.coalesce("n_records", zero).alias("n_records"),
        )
        outcomes.write.mode("overwrite").parquet(target)


def run_folder_stream(spark: SparkSession, folder: str, out_dir: str, *, available_now: bool = True, **how):
    """Start processing the files of ``folder``; ``how`` goes to ``FolderProcessor``."""
    return start(file_stream(spark, folder), FolderProcessor(out_dir, **how), f"{out_dir}/_checkpoints/files", available_now)


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last outcome of each file: a later batch counts where a file came again."""
    rows = spark.read.schema(f"{OUTCOMES}, batch_id long").parquet(f"{out_dir}/outcomes")
    latest = rows.groupBy("report_id").agg(F.max_by(F.struct("status", "n_lines", "n_records"), "batch_id").alias("o"))
    return latest.select("report_id", "o.*")
