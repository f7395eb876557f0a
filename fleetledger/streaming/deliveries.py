"""Recurring report deliveries: only what is new or corrected is processed.

A report can be delivered again, unchanged or corrected.  Each micro-batch of
deliveries (``delivery_id, report_id, arrived_at``) is handled so:

1. Every delivery's lines are summed up in a key of its content, which is kept
   with its outcome.  A delivery with the content of the report's latest earlier
   one is ``unchanged``, one without lines ``empty``; neither is looked at again.
2. The record rules run on each of the others alone.  One with a total that does
   not parse is ``failed``: its rejected totals are written, and the report's
   earlier tables stay.
3. The others are ``processed``.  The latest one of each report replaces the
   report's tables in the bundle, once the new ones are complete.
4. Sums per vehicle and day of every processed delivery go to ``vehicle_days``,
   the history that corrections and month closings are told from.
5. The outcomes are written last and complete the batch.

A batch that is replayed after a failure replaces its own files.  What a batch
finds depends on the deliveries before it alone, so the results are the same
however the stream is cut into batches.  Deliveries must come in the order of
``arrived_at`` and, of equal times, ``delivery_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions import measures as M
from fleetledger.layout import DEFAULT_LAYOUT, ReportLayout
from fleetledger.operators.ordered import sequence_keys
from fleetledger.plans import bundle as B
from fleetledger.plans.records import build_records, records_from_kept
from fleetledger.session import run_folder
from fleetledger.sinks.files import stage
from fleetledger.streaming.arrivals import start, written

DELIVERY_SCHEMA = "delivery_id long, report_id string, arrived_at timestamp"
OUTCOME_SCHEMA = f"{DELIVERY_SCHEMA}, status string, n_records long, content string"
DAY_SCHEMA = "delivery_id long, reg_number string, date string, mpal double, stops long, amount double"
ORDER = ["arrived_at", "delivery_id"]

# Loads ``delivery_id, line_no, line`` of the given deliveries (``delivery_id``).
LineLoader = Callable[[DataFrame], DataFrame]


def vehicle_day_sums(records: DataFrame) -> DataFrame:
    """Quantity, stops and paid amount per delivery, vehicle and date text."""
    paid = records.withColumn("amount", M.paid_amount("line"))
    return paid.groupBy(F.col("report_id").cast("long").alias("delivery_id"), "reg_number", "date").agg(
        M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"), M.total("amount").alias("amount")
    )


class DeliveryProcessor:
    """``foreachBatch`` handler; everything is written under ``out_dir``.

    ``tables`` names the report tables that are needed, and ``monthly`` says
    whether the fleet totals of every month are kept current."""

    def __init__(self, load_lines: LineLoader, out_dir: str, layout: ReportLayout = DEFAULT_LAYOUT, tables: Collection[str] = B.TABLES, monthly: bool = False):
        self.load_lines, self.out_dir, self.layout, self.monthly = load_lines, out_dir, layout, monthly
        self.tables = [t for t in tables if t != "rejects"]
        self.versions: list[str] = []

    def _path(self, table: str, epoch_id: int) -> str:
        return f"{self.out_dir}/{table}/batch_id={epoch_id}"

    def _compared(self, batch: DataFrame, lines: DataFrame, epoch_id: int) -> DataFrame:
        """The batch with the key of each delivery's content, null if it has no
        lines, and whether the one before had the same."""
        keys = sequence_keys(lines, ["delivery_id"], ["line_no"], "line")
        told = batch.join(keys, "delivery_id", "left").withColumn("new", F.lit(True))
        if epoch_id > 0 and written(batch.sparkSession, self._path("outcomes", 0)):
            known = read_outcomes(batch.sparkSession, self.out_dir).where(F.col("batch_id") < epoch_id).where("content is not null")
            last = known.join(batch.select("report_id").distinct(), "report_id", "left_semi").groupBy("report_id").agg(F.max(F.struct(*ORDER, "content")).alias("l"))
            told = told.unionByName(last.select("l.delivery_id", "report_id", "l.arrived_at", "l.content", F.lit(False).alias("new")))
        earlier = Window.partitionBy("report_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
        before = F.last("content", ignorenulls=True).over(earlier)
        return told.withColumn("same", F.coalesce(F.col("content") == before, F.lit(False))).where("new").drop("new")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if written(spark, self._path("outcomes", epoch_id)):
            return  # this batch was completed before a restart
        batch = batch.select("delivery_id", "report_id", "arrived_at")
        lines = self.load_lines(batch.select("delivery_id"))
        compared = stage(spark, self._compared(batch, lines, epoch_id), run_folder(spark, "stage/deliveries"))
        changed = compared.where("content is not null and not same").select("delivery_id")
        each = lines.join(changed, "delivery_id", "left_semi").select(F.col("delivery_id").cast("string").alias("report_id"), "line_no", "line")
        kept = stage(spark, build_records(each, self.layout).kept, run_folder(spark, "stage/kept"))
        result = records_from_kept(kept)

        failed = result.withheld.select(F.col("report_id").cast("long").alias("delivery_id"), F.lit(True).alias("failed"))
        counts = result.records.groupBy(F.col("report_id").cast("long").alias("delivery_id")).agg(F.count("*").alias("n_records"))
        status = F.when(F.col("content").isNull(), "empty").when(F.col("same"), "unchanged").when(F.col("failed"), "failed").otherwise("processed")
        outcomes = compared.join(failed, "delivery_id", "left").join(counts, "delivery_id", "left").select(
            "delivery_id", "report_id", "arrived_at", status.alias("status"), F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"), "content"
        )
        outcomes = stage(spark, outcomes, run_folder(spark, "stage/outcomes"))

        result.rejects.withColumnRenamed("report_id", "delivery_id").write.mode("overwrite").parquet(self._path("rejects", epoch_id))
        vehicle_day_sums(result.records).write.mode("overwrite").parquet(self._path("vehicle_days", epoch_id))
        latest = latest_processed(outcomes)
        if self.tables:
            self._replace_tables(spark, kept, latest)
        if self.monthly:
            self._update_months(spark, outcomes, latest, epoch_id)
        outcomes.write.mode("overwrite").parquet(self._path("outcomes", epoch_id))

    def _replace_tables(self, spark: SparkSession, kept: DataFrame, latest: DataFrame) -> None:
        named = latest.select(F.col("delivery_id").cast("string").alias("key"), F.col("report_id").alias("name"))
        current = kept.join(named, F.col("report_id") == F.col("key")).withColumn("report_id", F.col("name")).drop("key", "name")
        bundle_dir = f"{self.out_dir}/bundle"
        self.versions.append(uuid.uuid4().hex)
        B.write_bundle(spark, records_from_kept(current), bundle_dir, reports=latest, tables=self.tables, version=self.versions[-1])
        if len(self.versions) > 1:
            gone = B.remove_superseded(spark, bundle_dir, self.versions)
            self.versions = [v for v in self.versions if v not in gone]

    def _update_months(self, spark: SparkSession, outcomes: DataFrame, latest: DataFrame, epoch_id: int) -> None:
        """Totals of the months whose reports have changed, from the deliveries
        now in force.  A month's old totals are replaced whole, which takes back
        what a corrected report had before."""
        month = F.substr("report_id", F.lit(1), F.lit(7)).alias("month")
        months = latest.select(month).distinct()
        known = outcomes.select("delivery_id", "report_id", "arrived_at", "status")
        if epoch_id > 0 and written(spark, self._path("outcomes", 0)):
            earlier = read_outcomes(spark, self.out_dir).where(F.col("batch_id") < epoch_id)
            known = known.unionByName(earlier.select(known.columns))
        in_force = latest_processed(known.select("*", month).join(months, "month", "left_semi"))
        days = spark.read.schema(f"{DAY_SCHEMA}, batch_id long").parquet(f"{self.out_dir}/vehicle_days").where(F.col("batch_id") <= epoch_id)
        totals = days.join(in_force.select("delivery_id", "report_id", month), "delivery_id").groupBy("month", "reg_number").agg(
            F.count_distinct("report_id").alias("n_reports"), M.total("mpal").alias("mpal"), F.sum("stops").alias("stops")
        )
        # A month without any total still replaces what it had.
        months.join(totals, "month", "left").write.mode("overwrite").parquet(self._path("fleet_totals", epoch_id))


def latest_processed(outcomes: DataFrame) -> DataFrame:
    """``report_id, delivery_id, arrived_at`` of each report's latest processed delivery."""
    latest = outcomes.where("status = 'processed'").groupBy("report_id").agg(F.max(F.struct(*ORDER)).alias("l"))
    return latest.select("report_id", "l.delivery_id", "l.arrived_at")


def run_deliveries(deliveries: DataFrame, load_lines: LineLoader, out_dir: str, *, available_now: bool = True, **how):
    """Start the delivery stream; ``how`` goes to ``DeliveryProcessor``."""
    return start(deliveries, DeliveryProcessor(load_lines, out_dir, **how), f"{out_dir}/_checkpoints/deliveries", available_now)


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All outcomes so far, with the batch that each came in."""
    return spark.read.schema(f"{OUTCOME_SCHEMA}, batch_id long").parquet(f"{out_dir}/outcomes")


def delivery_outcomes(outcomes: DataFrame) -> DataFrame:
    """``delivery_id, report_id, status, n_records, in_force`` for each delivery;
    in force is the latest processed one of each report."""
    in_force = latest_processed(outcomes).select("delivery_id", F.lit(True).alias("in_force"))
    joined = outcomes.join(in_force, "delivery_id", "left")
    return joined.select("delivery_id", "report_id", "status", "n_records", F.coalesce("in_force", F.lit(False)).alias("in_force"))


def read_vehicle_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sums per vehicle and day of every processed delivery."""
    return spark.read.schema(DAY_SCHEMA).parquet(f"{out_dir}/vehicle_days")


def read_fleet_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``month, reg_number, n_reports, mpal, stops`` over all reports in force."""
    rows = spark.read.schema("month string, reg_number string, n_reports long, mpal double, stops long, batch_id long").parquet(f"{out_dir}/fleet_totals")
    latest = rows.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["month", "batch_id"], "left_semi").where("reg_number is not null").drop("batch_id")
