"""Shipment jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fleetledger.functions import measures as M
from fleetledger.functions import shipments as S
from fleetledger.functions import text as T
from fleetledger.layout import DEFAULT_LAYOUT
from fleetledger.operators import shipments as SH
from fleetledger.operators.ordered import forward_fill
from fleetledger.plans import records as REC
from fleetledger.session import run_folder
from fleetledger.sinks.files import read_csv_text, write_csv
from fleetledger.sources import tables

PAGE_KEYS = ["report_id", "page_no", "line_pos"]
SHIPMENT_CSV_SCHEMA = StructType(
    [StructField(k, StringType()) for k in PAGE_KEYS] + [StructField(f, StringType()) for f in S.SHIPMENT_FIELDS]
)


def pages_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every page with text, in page order."""
    return SH.pages_to_lines(tables.pdf_pages(spark, data_dir))


def _page_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.extract_shipments(SH.pages_to_lines(tables.pdf_pages(spark, data_dir)), PAGE_KEYS)


def _write_and_read_back(spark: SparkSession, shipments: DataFrame, job: str) -> DataFrame:
    out = run_folder(spark, job)
    write_csv(shipments, out)
    back = read_csv_text(spark, out, SHIPMENT_CSV_SCHEMA)
    return back.select(
        "report_id",
        F.col("page_no").cast(IntegerType()).alias("page_no"),
        F.col("line_pos").cast(IntegerType()).alias("line_pos"),
        *S.SHIPMENT_FIELDS,
    )


def extract_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows of page text, written as CSV and returned as written."""
    return _write_and_read_back(spark, _page_shipments(spark, data_dir), "shipments")


def recover_shipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged shipment rows of page text, with the number of their damages."""
    return SH.recover_shipments(SH.pages_to_lines(tables.pdf_pages(spark, data_dir)), PAGE_KEYS)


def write_shipments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shipment rows as CSV with a header and read them back unchanged."""
    return _write_and_read_back(spark, _page_shipments(spark, data_dir), "shipments_csv")


def parse_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment fields of report lines that hold a shipment row."""
    lines = tables.report_lines(spark, data_dir).where(S.may_hold_shipment("line"))
    return SH.fields_of_matches(REC.distinct_lines(lines), ["report_id", "line_no"], "line")


def shipments_by_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows of report lines with the vehicle and date section they sit in.

    Marker lines and shipment lines are filled together; a shipment sees
    only markers at a lower line number.
    """
    lines = tables.report_lines(spark, data_dir).where(F.col("line").isNotNull())
    marker = T.is_marker_line("line", DEFAULT_LAYOUT)
    reg = F.when(marker, T.vehicle_key("line"))
    date = F.when(marker, T.section_date("line"))
    rows = lines.select(
        "report_id",
        "line_no",
        F.when(S.may_hold_shipment("line"), F.col("line")).alias("ship_line"),
        reg.alias("reg_number"),
        date.alias("date"),
    ).where(F.col("ship_line").isNotNull() | F.col("reg_number").isNotNull() | F.col("date").isNotNull())
    filled = forward_fill(rows, ["reg_number", "date"], strictly_before=True, needed="ship_line")
    candidates = filled.where(F.col("ship_line").isNotNull())
    return SH.fields_of_matches(candidates, ["report_id", "line_no", "reg_number", "date"], "ship_line")


def shipment_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.route_totals(_page_shipments(spark, data_dir))


def shipment_number_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.number_repeats(_page_shipments(spark, data_dir))


def shipment_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.parse_audit(tables.pdf_pages(spark, data_dir))


def shipment_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, vehicle and date text: the shipment rows found in the
    report's text against the report's kept totals.

    ``n_shipments`` and ``shipment_mpal`` come from the shipment rows of the
    vehicle-day section (decimal-comma quantities summed);
    ``n_totals`` and ``total_mpal`` from its validated records.  A side with
    nothing gives 0 and null sums; ``mpal_gap`` is total minus shipments when
    both exist.  Withheld reports have no rows.
    """
    ships = shipments_by_vehicle_day(spark, data_dir).where(
        F.col("reg_number").isNotNull() & F.col("date").isNotNull()
    )
    qty = M.parse_mpal("mpal")
    ship_sums = ships.groupBy("report_id", "reg_number", "date").agg(
        F.count(F.lit(1)).alias("n_shipments"), M.total(qty).alias("shipment_mpal")
    )
    result = REC.build_records(tables.report_lines(spark, data_dir))
    ship_sums = ship_sums.join(result.withheld, "report_id", "left_anti")
    total_sums = result.records.groupBy("report_id", "reg_number", "date").agg(
        F.count(F.lit(1)).alias("n_totals"), M.total("mpal").alias("total_mpal")
    )
    both = ship_sums.join(total_sums, ["report_id", "reg_number", "date"], "full")
    return both.select(
        "report_id",
        "reg_number",
        "date",
        F.coalesce("n_shipments", F.lit(0)).cast("bigint").alias("n_shipments"),
        F.col("shipment_mpal").cast("double").alias("shipment_mpal"),
        F.coalesce("n_totals", F.lit(0)).cast("bigint").alias("n_totals"),
        F.col("total_mpal").cast("double").alias("total_mpal"),
        (F.col("total_mpal") - F.col("shipment_mpal")).cast("double").alias("mpal_gap"),
    )


def shipment_cost_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and amounts per month, cost code and account, with subtotals
    per cost code and per month (``level`` tells them apart)."""
    amount = M.parse_amount("kwota")
    codes = ["month", "kosztow", "konto"]
    accounts = _page_shipments(spark, data_dir).withColumn("month", F.substr("report_id", F.lit(1), F.lit(7))).groupBy(*codes).agg(
        F.count("*").alias("n"), M.total(amount).alias("paid"), F.count_if(amount.isNull()).alias("bad")
    )
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "account", 1, "cost_code", 3, "month")]), F.col("left_out").cast("int"))
    sums = accounts.rollup(*codes).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("n_shipments"), M.total("paid").alias("amount"), F.sum("bad").alias("n_no_amount")
    )
    return sums.where("left_out < 7").select(level.alias("level"), *codes, "n_shipments", F.coalesce("amount", F.lit(0.0)).alias("amount"), "n_no_amount")
