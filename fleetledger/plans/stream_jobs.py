"""Streaming jobs: each takes ``(spark, data_dir)``, runs its stream over the
tables in ``data_dir`` until everything present is processed, and returns the
resulting table.

The arrival log ``report_files.parquet`` is the stream of arrivals; the
content of an arrived report file is that report's rows of
``report_lines.parquet``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.dates import ordered_day
from fleetledger.functions.text import trimmed
from fleetledger.layout import DEFAULT_LAYOUT
from fleetledger.operators import corrections as C
from fleetledger.operators import plates as P
from fleetledger.operators import reports as R
from fleetledger.plans.bundle import TABLES, read_records
from fleetledger.plans.records import build_records
from fleetledger.session import run_folder
from fleetledger.sources import tables as T
from fleetledger.streaming import arrivals as A
from fleetledger.streaming import deliveries as D
from fleetledger.streaming import shipments as SS


def _lines_loader(spark: SparkSession, data_dir: str) -> A.LineLoader:
    def load(reports: DataFrame) -> DataFrame:
        lines = T.report_lines(spark, data_dir)
        return lines.join(reports, "report_id", "left_semi")

    return load


def _run_arrivals(spark: SparkSession, data_dir: str, job: str, tables: Collection[str] = TABLES) -> str:
    out = run_folder(spark, job)
    stream = A.arrival_stream(spark, T.stream_path(data_dir, "report_files"), "*")
    A.run_arrivals(spark, stream, _lines_loader(spark, data_dir), out, tables=tables).awaitTermination()
    return out


def process_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every arrival, with the bundles of processed reports written."""
    return A.read_outcomes(spark, _run_arrivals(spark, data_dir, "arrivals"))


def arrival_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per UTC arrival day and outcome, counted by a streaming aggregate."""
    out = _run_arrivals(spark, data_dir, "arrival_counts", tables=())
    A.run_outcome_counts(spark, out).awaitTermination()
    return A.read_outcome_counts(spark, out)


def stream_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle summary kept current per report as report files arrive."""
    return A.read_vehicle_summary(spark, _run_arrivals(spark, data_dir, "stream_summary", tables=("mpal_stop",)))


# --- recurring deliveries -------------------------------------------------------


def _run_deliveries(spark: SparkSession, data_dir: str, job: str, **how) -> str:
    out = run_folder(spark, job)

    def load(wanted: DataFrame) -> DataFrame:
        return T.delivery_lines(spark, data_dir).join(wanted, "delivery_id", "left_semi")

    stream = T.delivery_stream(spark, data_dir)
    D.run_deliveries(stream, load, out, **how).awaitTermination()
    return out


def process_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every delivery, with the tables of processed reports written."""
    out = _run_deliveries(spark, data_dir, "deliveries")
    return D.delivery_outcomes(D.read_outcomes(spark, out))


def running_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of every vehicle over the reports in force."""
    return D.read_fleet_totals(spark, _run_deliveries(spark, data_dir, "fleet_totals", tables=(), monthly=True))


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-days that each corrected report changes."""
    out = _run_deliveries(spark, data_dir, "corrections", tables=())
    return C.correction_changes(D.read_outcomes(spark, out), D.read_vehicle_days(spark, out))


def month_close_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reports were worth at the close of their month, and are worth now."""
    out = _run_deliveries(spark, data_dir, "month_close", tables=())
    return C.month_close_adjustments(D.read_outcomes(spark, out), D.read_vehicle_days(spark, out))


def report_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of day, month and year in each report in force, and its dates."""
    out = _run_deliveries(spark, data_dir, "date_order", tables=("records",))
    return R.report_date_order(read_records(spark, f"{out}/bundle"))


def misprinted_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates that are probably misprints of another plate one character away."""
    return P.misprinted_plates(P.delivered_plates(T.delivery_lines(spark, data_dir)))


def fleet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every vehicle carried and was paid per day, over all reports in
    force, with genuine plates, dates in their report's own order, and only
    reprinted totals dropped."""
    out = _run_deliveries(spark, data_dir, "ledger", tables=("records",))
    lines = T.delivery_lines(spark, data_dir)
    in_force = D.latest_processed(D.read_outcomes(spark, out)).select("delivery_id", "report_id")
    layout = DEFAULT_LAYOUT.with_options(strict_markers=True, dedup_scope="reprint")
    records = build_records(lines.join(in_force, "delivery_id").select("report_id", "line_no", "line"), layout).records
    dates = R.report_date_order(read_records(spark, f"{out}/bundle")).select("report_id", "date_order").distinct()
    dated = records.join(dates, "report_id", "left").withColumn("day", ordered_day("date", "date_order"))
    named = P.corrected(dated.withColumn("vehicle", trimmed("reg_number")), P.misprinted_plates(P.delivered_plates(lines)))
    return R.fleet_ledger(named)


def stream_shipment_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows of page text, extracted as the pages arrive."""
    out = run_folder(spark, "shipment_stream")
    pages = SS.page_stream(spark, T.stream_path(data_dir, "pdf_pages"), "*")
    SS.run_shipment_stream(pages, out).awaitTermination()
    return SS.read_shipments(spark, out)
