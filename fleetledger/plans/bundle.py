"""The report bundle: five named tables of every report, written once per run.

Sheets, in their long form ``report_id, sheet, reg_number, date, slot, value``:

* ``mpal_stop``: vehicle summary; slot 1 holds the quantity, slot 2 the stops.
* ``mpal``: quantity grid of date text by vehicle, zeros included (slot 0).
* ``mpal-perday``: each vehicle-day's quantities in line order, slot 1..N.
* ``stops``: stops grid of calendar day (``yyyy-MM-dd``) by vehicle (slot 0).
* ``del_rec``: completeness check counts, zeros included (slot 0).

The run writes the kept totals once and derives rejects, records and sheets
from them, so a lost executor only repeats the step it was running, and the
cost follows the reports of the run, not those written before.

Nothing is ever overwritten.  Every run writes its tables under a version of its
own (``records/version=<v>/report_id=<r>``), then lists its reports in
``versions``, and last adds one row to ``commits``.  Until that row is there,
readers see the tables of earlier runs; afterwards each report's latest version
counts, also where it has fewer rows than before.  A run that stops on the way
leaves files that nobody reads.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from fleetledger.operators import reports as R
from fleetledger.plans.records import RecordSet, records_from_kept
from fleetledger.session import run_folder
from fleetledger.sinks.files import append_version, read_by_report, remove_versions, stage

SHEETS = ("mpal_stop", "mpal", "mpal-perday", "stops", "del_rec")
TABLES = ("rejects", "records", *SHEETS)

SHEET_SCHEMA = StructType(
    [
        StructField("report_id", StringType()),
        StructField("reg_number", StringType()),
        StructField("date", StringType()),
        StructField("slot", IntegerType()),
        StructField("value", DoubleType()),
    ]
)
BUNDLE_COLUMNS = ["report_id", "sheet", "reg_number", "date", "slot", "value"]

RECORD_SCHEMA = StructType(
    [
        StructField("report_id", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reg_number", StringType()),
        StructField("date", StringType()),
        StructField("mpal", DoubleType()),
        StructField("stops", LongType()),
    ]
)
REJECT_SCHEMA = StructType(
    [
        StructField("report_id", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


class RejectedReports(Exception):
    """Raised by a run with ``on_error="fail"`` when any total does not parse."""


def _long(df: DataFrame, reg, date, slot, value) -> DataFrame:
    return df.select(
        "report_id",
        F.col(reg).alias("reg_number") if isinstance(reg, str) else reg.alias("reg_number"),
        date.cast("string").alias("date"),
        F.lit(slot).cast("int").alias("slot") if isinstance(slot, int) else slot.cast("int").alias("slot"),
        value.cast("double").alias("value"),
    )


def sheet_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The five sheets of ``records`` in the long sheet schema."""
    summary = R.vehicle_summary(records)
    stop_rows = summary.select(
        "report_id", "reg_number", F.explode(F.array(
            F.struct(F.lit(1).alias("slot"), F.col("mpal").alias("value")),
            F.struct(F.lit(2).alias("slot"), F.col("stops").cast("double").alias("value")),
        )).alias("cell")
    )
    per_day = R.daily_mpal_list(records).select(*R.KEY, F.posexplode("mpal_list").alias("before", "mpal"))
    stops = R.stops_matrix(records)
    return {
        "mpal_stop": _long(stop_rows, "reg_number", F.lit(None), F.col("cell.slot"), F.col("cell.value")),
        "mpal": _long(R.mpal_matrix(records), "reg_number", F.col("date"), 0, F.col("mpal")),
        "mpal-perday": _long(per_day, "reg_number", F.col("date"), F.col("before") + 1, F.col("mpal")),
        "stops": _long(stops, "reg_number", F.date_format("day", "yyyy-MM-dd"), 0, F.col("stops")),
        "del_rec": _long(R.completeness_check(records), "reg_number", F.col("date"), 0, F.col("n_totals")),
    }


def write_bundle(
    spark: SparkSession,
    result: RecordSet,
    out_dir: str,
    *,
    on_error: str = "quarantine",
    reports: DataFrame | None = None,
    tables: Collection[str] = TABLES,
    version: str | None = None,
) -> RecordSet:
    """Write rejects, records and the five sheets under ``out_dir``.

    ``on_error="fail"`` raises before anything is written when any kept total
    does not parse; ``"quarantine"`` writes those totals to ``rejects`` and
    leaves their reports out of every other table.  All earlier tables of the
    run's reports are replaced: those of ``reports`` (``report_id``), or, when it
    is not given, of the reports with kept totals.  ``tables`` names those that
    are needed; the others are not worked out.  ``version`` names the run, for
    callers that clean up after themselves.  Returns the tables of this run.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"unknown on_error {on_error!r}")
    if unknown := set(tables) - set(TABLES):
        raise ValueError(f"unknown tables {sorted(unknown)}")
    kept = stage(spark, result.kept, run_folder(spark, "stage/kept"))
    result = records_from_kept(kept)
    if on_error == "fail" and result.rejects.limit(1).count() > 0:
        raise RejectedReports("some kept totals have measures that do not parse")
    version = version or uuid.uuid4().hex
    if "rejects" in tables:
        append_version(result.rejects, f"{out_dir}/rejects", version)
    if "records" in tables:
        append_version(result.records.select(*RECORD_SCHEMA.fieldNames()), f"{out_dir}/records", version)
    sheets = [t.withColumn("sheet", F.lit(name)) for name, t in sheet_tables(result.records).items() if name in tables]
    if sheets:
        # One write job for all sheets: ``sheets/sheet=<name>`` is the dataset
        # of one sheet, partitioned by report below it.
        append_version(reduce(DataFrame.unionByName, sheets), f"{out_dir}/sheets", version, "sheet")
    commit_version(spark, out_dir, kept if reports is None else reports, version)
    return result


def commit_version(spark: SparkSession, out_dir: str, reports: DataFrame, version: str) -> None:
    """From now on ``version`` counts for ``reports`` (``report_id``)."""
    reports.select("report_id").distinct().withColumn("version", F.lit(version)).write.mode("append").parquet(f"{out_dir}/versions")
    commit = spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("at"))
    commit.coalesce(1).write.mode("append").parquet(f"{out_dir}/commits")


def latest_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``report_id, version``: the version that counts for each report."""
    versions = spark.read.schema("report_id string, version string").parquet(f"{out_dir}/versions")
    commits = spark.read.schema("version string, at long").parquet(f"{out_dir}/commits")
    return versions.join(commits, "version").groupBy("report_id").agg(F.max_by("version", "at").alias("version"))


def remove_superseded(spark: SparkSession, out_dir: str, own_versions: Collection[str]) -> list[str]:
    """Remove the tables of those of ``own_versions`` that no report needs any
    more, and return them.  Only for versions that the caller has written
    itself; a version that some report still has stays whole."""
    needed = latest_versions(spark, out_dir).where(F.col("version").isin(*own_versions)).select("version").distinct()
    unneeded = sorted(set(own_versions) - {r.version for r in needed.collect()})
    for name, levels in (("rejects", ""), ("records", ""), *[("sheets", f"sheet={s}/") for s in SHEETS]):
        remove_versions(spark, f"{out_dir}/{name}/{levels}", unneeded)
    return unneeded


def _read(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """Rows of each report's latest version."""
    rows = read_by_report(spark, f"{out_dir}/{name}", StructType([*schema.fields, StructField("version", StringType())]))
    return rows.join(latest_versions(spark, out_dir), ["report_id", "version"], "left_semi").select(*schema.fieldNames())


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Validated records of a written bundle."""
    return _read(spark, out_dir, "records", RECORD_SCHEMA)


def read_bundle(spark: SparkSession, out_dir: str) -> DataFrame:
    """All five sheets of a written bundle in one long table."""
    schema = StructType([*SHEET_SCHEMA.fields, StructField("sheet", StringType())])
    return _read(spark, out_dir, "sheets", schema).select(*BUNDLE_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "rejects", REJECT_SCHEMA)
