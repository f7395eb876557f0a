"""Processing report files as they arrive in the input folder.

Arrivals (``file_id, path, file_name, size_bytes, arrived_at``) are read as a
Structured Streaming source.  Each micro-batch is handled by ``foreachBatch``:

1. every arrival is classified: ``not_csv`` (not a ``.csv`` name), ``empty``
   (no bytes, or no lines for its report), ``failed`` (a total of the report
   does not parse) or ``processed``;
2. the report job runs on the lines of the batch's accepted reports only, and
   writes those of their tables that are asked for, which replace all earlier
   tables of these reports;
3. the outcomes of the batch are written once under ``batch_id=<epoch>``;
4. tables that this run has written and no report needs any more are removed.

A batch that is replayed after a failure replaces its own tables and adds no
duplicates; the checkpoint records which arrivals were consumed, so a restart
resumes after them.
Reports never affect each other: each one's tables come only from its lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetledger.layout import DEFAULT_LAYOUT, ReportLayout
from fleetledger.operators import manifest as MF
from fleetledger.plans import bundle as B
from fleetledger.plans.records import build_records
from fleetledger.sources.csv_reports import read_report_csv

ARRIVAL_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("file_name", StringType()),
        StructField("size_bytes", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)
OUTCOME_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("report_id", StringType()),
        StructField("status", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)
COUNT_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("status", StringType()), StructField("n_files", LongType())]
)

# Loads the ordered lines of the given reports: a frame of ``report_id`` and
# ``path`` (the latest arrived file of each accepted report in the batch).
LineLoader = Callable[[DataFrame], DataFrame]


def arrival_stream(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Arrival records in ``folder`` (Parquet files matching ``glob``) as a stream."""
    return spark.readStream.schema(ARRIVAL_SCHEMA).option("pathGlobFilter", glob).parquet(folder)


def classify(arrivals: DataFrame, present: DataFrame, withheld: DataFrame) -> DataFrame:
    """Outcome of each arrival.

    ``present`` lists reports that have lines and ``withheld`` the reports
    whose totals do not parse (both one ``report_id`` column).
    """
    named = arrivals.select(
        "file_id",
        "file_name",
        "size_bytes",
        "arrived_at",
        MF.is_report_file("file_name").alias("_is_report"),
        MF.named_report("file_name").alias("report_id"),
    )
    has = present.select("report_id", F.lit(True).alias("_present"))
    bad = withheld.select("report_id", F.lit(True).alias("_withheld"))
    joined = named.join(has, "report_id", "left").join(bad, "report_id", "left")
    status = (
        F.when(~F.col("_is_report"), F.lit("not_csv"))
        .when((F.col("size_bytes") == 0) | F.col("_present").isNull(), F.lit("empty"))
        .when(F.col("_withheld").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("processed"))
    )
    return joined.select("file_id", "file_name", "report_id", status.alias("status"), "arrived_at")


class ArrivalProcessor:
    """``foreachBatch`` handler writing report tables and outcomes under
    ``out_dir``; ``tables`` names the report tables that are needed."""

    def __init__(self, load_lines: LineLoader, out_dir: str, layout: ReportLayout = DEFAULT_LAYOUT, tables: Collection[str] = B.TABLES):
        self.load_lines = load_lines
        self.out_dir = out_dir
        self.layout = layout
        self.tables = tables
        self.versions: list[str] = []

    def outcome_path(self, epoch_id: int) -> str:
        return f"{self.out_dir}/outcomes/batch_id={epoch_id}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if written(spark, self.outcome_path(epoch_id)):
            return  # this batch was completed before a restart
        arrivals = batch.select(*ARRIVAL_SCHEMA.fieldNames())
        latest = F.max(F.struct("arrived_at", "file_id", "path")).getField("path")
        accepted = (
            arrivals.where(MF.is_report_file("file_name") & (F.col("size_bytes") > 0))
            .groupBy(MF.named_report("file_name").alias("report_id"))
            .agg(latest.alias("path"))
        )
        lines = self.load_lines(accepted)
        result = build_records(lines, self.layout)
        bundle_dir = f"{self.out_dir}/bundle"
        self.versions.append(uuid.uuid4().hex)
        result = B.write_bundle(spark, result, bundle_dir, reports=accepted, tables=self.tables, version=self.versions[-1])
        present = lines.select("report_id").distinct()
        outcomes = classify(arrivals, present, result.withheld)
        outcomes.write.mode("overwrite").parquet(self.outcome_path(epoch_id))
        if len(self.versions) > 1:
            gone = B.remove_superseded(spark, bundle_dir, self.versions)
            self.versions = [v for v in self.versions if v not in gone]


def csv_folder_loader(spark: SparkSession, root: str, width: int = 1) -> LineLoader:
    """Content loader reading the arrived report CSV files themselves.

    Arrival paths are relative to ``root``.  The batch's paths are the file
    list Spark reads (file listing always happens on the driver); the files
    are then read, split and numbered by executors like any CSV input.
    Files of the wrong width are left out, so their arrivals come out empty
    (``streaming.folders`` records them as such).
    Spark's file sources skip names starting with ``_`` or ``.`` as hidden
    files, so such arrivals also come out empty with this loader.
    """
    def load(accepted: DataFrame) -> DataFrame:
        paths = [f"{root.rstrip('/')}/{r.path}" for r in accepted.select("path").collect()]
        schema = "report_id string, line_no bigint, line string"
        if not paths:
            return spark.createDataFrame([], schema)
        lines = read_report_csv(spark, paths, width=width).lines
        return lines.withColumn("report_id", F.regexp_replace("report_id", r"^_+", ""))

    return load


def written(spark: SparkSession, path: str) -> bool:
    """True when a complete dataset (with its ``_SUCCESS`` marker) exists."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def run_arrivals(
    spark: SparkSession,
    arrivals: DataFrame,
    load_lines: LineLoader,
    out_dir: str,
    *,
    layout: ReportLayout = DEFAULT_LAYOUT,
    tables: Collection[str] = B.TABLES,
    available_now: bool = True,
):
    """Start the arrival stream; with ``available_now`` it processes what has
    arrived and stops.  Returns the streaming query."""
    return start(arrivals, ArrivalProcessor(load_lines, out_dir, layout, tables), f"{out_dir}/_checkpoints/arrivals", available_now)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    """Start a stream whose batches ``handler`` takes, once or every minute."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        spark.read.schema(OUTCOME_SCHEMA)
        .parquet(f"{out_dir}/outcomes")
        .select("file_id", "file_name", "report_id", "status")
    )


def read_vehicle_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quantity and stops per vehicle, from the latest tables of each report."""
    return summary_of(B.read_bundle(spark, f"{out_dir}/bundle"))


def summary_of(bundle: DataFrame) -> DataFrame:
    rows = bundle.where("sheet = 'mpal_stop'")

    def slot(number: int):
        return F.max(F.when(F.col("slot") == number, F.col("value")))

    return rows.groupBy("report_id", "reg_number").agg(slot(1).alias("mpal"), slot(2).cast("bigint").alias("stops"))


def run_outcome_counts(spark: SparkSession, out_dir: str, *, available_now: bool = True):
    """Streaming count of arrivals per UTC arrival day and outcome.

    Reads the outcome files as a stream and keeps the running counts in the
    streaming state; each trigger rewrites the (small) count table whole.
    """
    outcomes = spark.readStream.schema(OUTCOME_SCHEMA).parquet(f"{out_dir}/outcomes")
    counts = outcomes.groupBy(F.to_date("arrived_at").alias("day"), "status").agg(F.count(F.lit(1)).alias("n_files"))
    target = f"{out_dir}/outcome_counts"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/outcome_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outcome_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{out_dir}/outcome_counts")
