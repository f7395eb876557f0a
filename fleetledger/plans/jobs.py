"""Report jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` is a folder with the input tables as ``<name>.parquet``
(``report_lines``, ``wide_lines``, ``pdf_pages``, ``report_files``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetledger.functions import measures as M
from fleetledger.functions import text as T
from fleetledger.layout import DEFAULT_LAYOUT, WIDE_LAYOUT, ReportLayout
from fleetledger.operators import manifest as MF
from fleetledger.operators import reports as R
from fleetledger.plans import bundle as B
from fleetledger.plans import records as REC
from fleetledger.session import run_folder
from fleetledger.sinks.files import read_by_report, stage, write_by_report
from fleetledger.sinks.sheets import grid_sheets, read_sheets, write_sheets
from fleetledger.sources import tables

CHECK_SCHEMA = StructType(
    [
        StructField("report_id", StringType()),
        StructField("reg_number", StringType()),
        StructField("date", StringType()),
        StructField("n_totals", LongType()),
        StructField("color", StringType()),
    ]
)

# Calendar of the daily-stops fill: September 2024, inclusive.
CALENDAR_START = dt.date(2024, 9, 1)
CALENDAR_END = dt.date(2024, 9, 30)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.report_lines(spark, data_dir)


def _records(spark: SparkSession, data_dir: str, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    return REC.build_records(_lines(spark, data_dir), layout).records


def _staged_records(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Records written once for jobs that read them in several branches
    (label sets, sums, withheld checks of grids and calendars)."""
    return stage(spark, _records(spark, data_dir), run_folder(spark, f"stage/{job}"))


# --- line-level steps -------------------------------------------------------


def filter_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that can open a vehicle, open a day or carry totals."""
    # Filtering first keeps the copy-removing shuffle to marker lines only.
    return REC.distinct_lines(REC.marker_lines(_lines(spark, data_dir)))


def strip_vehicle_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null line with the registration prefix removed where it leads."""
    lines = REC.distinct_lines(_lines(spark, data_dir).where(F.col("line").isNotNull()))
    return lines.select("report_id", "line_no", T.strip_vehicle_marker("line").alias("stripped"))


def vehicle_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle each marker line names, or null."""
    return filter_marker_lines(spark, data_dir).select("report_id", "line_no", T.vehicle_key("line").alias("reg_number"))


def date_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two-digit date token of each marker line."""
    return filter_marker_lines(spark, data_dir).select("report_id", "line_no", T.date_token("line").alias("token"))


def section_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text of marker lines that open a day."""
    return filter_marker_lines(spark, data_dir).select("report_id", "line_no", T.section_date("line").alias("date"))


def total_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value tokens of every total line."""
    lines = REC.distinct_lines(_lines(spark, data_dir).where(T.is_total_line("line")))
    return lines.select("report_id", "line_no", T.total_tokens("line").alias("tokens"))


def _picked(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = total_tokens(spark, data_dir)
    return tokens.select(
        "report_id",
        "line_no",
        T.pick_token("tokens", DEFAULT_LAYOUT.mpal_token).alias("mpal_text"),
        T.pick_token("tokens", DEFAULT_LAYOUT.stops_token).alias("stops_text"),
    )


def pick_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and stop-count tokens of each total, by position."""
    return _picked(spark, data_dir)


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed quantity and stop count of totals that have both tokens."""
    picked = _picked(spark, data_dir).where(F.col("mpal_text").isNotNull() & F.col("stops_text").isNotNull())
    mpal = M.parse_mpal("mpal_text")
    stops = M.parse_stops("stops_text")
    return picked.select(
        "report_id",
        "line_no",
        M.as_double(mpal).alias("mpal"),
        stops.alias("stops"),
        (mpal.isNotNull() & stops.isNotNull()).alias("ok"),
    )


def forward_fill_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker lines with the latest vehicle and latest date carried down."""
    return REC.filled_markers(_lines(spark, data_dir)).select("report_id", "line_no", "reg_number", "date")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals that have a vehicle, a date and both measure tokens."""
    placed = REC.placed_totals(_lines(spark, data_dir))
    return placed.select("report_id", "line_no", "reg_number", "date", T.total_tokens("line").alias("tokens"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed totals after dropping repeats of an earlier token list in the report."""
    kept = REC.kept_totals(_lines(spark, data_dir))
    return kept.select(
        "report_id", "line_no", "reg_number", "date", T.total_tokens("line").alias("tokens"), "copies"
    )


# --- records and report tables ------------------------------------------------


def report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated total records of every report that is not withheld."""
    return REC.records_output(_records(spark, data_dir))


def process_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report job: validated records, with rejects and the five report
    tables written per report into a fresh run folder.  Returns the records
    as written."""
    out = run_folder(spark, "process_reports")
    B.write_bundle(spark, REC.build_records(_lines(spark, data_dir)), out)
    return REC.records_output(B.read_records(spark, out))


def write_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five report tables of every report; return them in long form."""
    out = run_folder(spark, "report_bundle")
    B.write_bundle(spark, REC.build_records(_lines(spark, data_dir)), out)
    return B.read_bundle(spark, out)


def report_grid_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each report's grids as sheets with its own columns; return their rows."""
    out = run_folder(spark, "grid_sheets")
    records = _staged_records(spark, data_dir, "grid_sheets")
    write_sheets(spark, grid_sheets(records), records, out)
    return read_sheets(spark, out)


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept totals whose measures do not parse; each withholds its report.

    The rejects table is written per report and returned as written.
    """
    out = run_folder(spark, "rejects")
    write_by_report(REC.build_records(_lines(spark, data_dir)).rejects, out)
    return read_by_report(spark, out, B.REJECT_SCHEMA)


def strict_vehicle_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records where only genuine registration lines open a vehicle."""
    return REC.records_output(_records(spark, data_dir, DEFAULT_LAYOUT.with_options(strict_markers=True)))


def dedup_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records where repeats are dropped only within one vehicle and day."""
    return REC.records_output(_records(spark, data_dir, DEFAULT_LAYOUT.with_options(dedup_scope="vehicle_day")))


def page_reprint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records where only totals reprinted after a page break are dropped;
    ``restored`` marks those that the usual rule loses."""
    found = _records(spark, data_dir, DEFAULT_LAYOUT.with_options(dedup_scope="reprint"))
    usual = _records(spark, data_dir).select("report_id", "line_no", F.lit(False).alias("restored"))
    return REC.records_output(found).join(usual, ["report_id", "line_no"], "left").withColumn("restored", F.coalesce("restored", F.lit(True)))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and stops per vehicle in each report."""
    return R.vehicle_summary(_records(spark, data_dir))


def daily_mpal(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_mpal(_records(spark, data_dir))


def daily_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_stops(_records(spark, data_dir))


def daily_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_total_count(_records(spark, data_dir))


def daily_mpal_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_mpal_list(_records(spark, data_dir))


def max_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_list_length(_records(spark, data_dir))


def vehicle_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vehicle_day_records(_records(spark, data_dir))


def mpal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mpal_matrix(_staged_records(spark, data_dir, "mpal_matrix"))


def stops_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stops_matrix(_staged_records(spark, data_dir, "stops_matrix"))


def count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_matrix(_staged_records(spark, data_dir, "count_matrix"))


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check table of every report, written per report and returned as written."""
    out = run_folder(spark, "completeness_check")
    write_by_report(R.completeness_check(_staged_records(spark, data_dir, "completeness_check")), out)
    return read_by_report(spark, out, CHECK_SCHEMA)


def count_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_colors(_records(spark, data_dir))


def missing_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_vehicle_days(_staged_records(spark, data_dir, "missing_vehicle_days"))


def completeness_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.completeness_rate(_records(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.calendar_fill(R.dated_stops(_staged_records(spark, data_dir, "calendar_fill")), CALENDAR_START, CALENDAR_END)


def daily_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_fleet_totals(_records(spark, data_dir))


def top_vehicles_by_mpal(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_vehicles_by_mpal(R.vehicle_summary(_records(spark, data_dir)))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_report(R.vehicle_summary(_records(spark, data_dir)))


def late_section_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_section_dates(_records(spark, data_dir))


def idle_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.idle_report_days(_staged_records(spark, data_dir, "idle_report_days"))


def month_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_fleet_totals(_records(spark, data_dir))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ambiguous_dates(_records(spark, data_dir))


def parse_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_dates(_records(spark, data_dir))


def day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.day_first_stops(_staged_records(spark, data_dir, "day_first_dates"))


def vehicle_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vehicle_month_history(_records(spark, data_dir))


def approx_distinct_vehicles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_vehicles_per_month(R.vehicle_month_history(_records(spark, data_dir)))


def approx_daily_stops_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_stops_quantiles(R.daily_stops(_records(spark, data_dir)))


def mpal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered quantities spread into slots up to the longest list of any report.

    The width is one number brought to the driver; the spreading itself is a
    per-row generator.
    """
    records = _staged_records(spark, data_dir, "mpal_columns")
    width = R.daily_total_count(records).agg(F.max("n_totals")).first()[0] or 0
    return R.mpal_columns(R.daily_mpal_list(records), width)


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per report: size, withheld flag and fleet totals."""
    lines = _lines(spark, data_dir)
    result = REC.build_records(lines)
    sizes = lines.select("report_id", "line_no").distinct().groupBy("report_id").agg(F.count(F.lit(1)).alias("n_lines"))
    stats = R.report_record_stats(result.records)
    withheld = result.withheld.withColumn("withheld", F.lit(True))
    out = sizes.join(withheld, "report_id", "left").join(stats, "report_id", "left")
    return out.select(
        "report_id",
        "n_lines",
        F.coalesce("withheld", F.lit(False)).alias("withheld"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles"),
        F.coalesce("n_vehicle_days", F.lit(0)).cast("bigint").alias("n_vehicle_days"),
        M.as_double("mpal").alias("mpal"),
        F.col("stops").cast("bigint").alias("stops"),
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, how every total line was kept or dropped."""
    lines = _lines(spark, data_dir)
    totals = (
        lines.where(T.is_total_line("line"))
        .select("report_id", "line_no")
        .distinct()
        .groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("n_total_lines"))
    )
    kept = (
        REC.kept_totals(lines)
        .groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("n_kept"), F.sum("copies").alias("n_placed"))
    )
    out = totals.join(kept, "report_id", "left")
    n_kept = F.coalesce("n_kept", F.lit(0))
    n_placed = F.coalesce("n_placed", F.lit(0))
    return out.select(
        "report_id",
        "n_total_lines",
        n_kept.cast("bigint").alias("n_kept"),
        (n_placed - n_kept).cast("bigint").alias("n_repeats"),
        (F.col("n_total_lines") - n_placed).cast("bigint").alias("n_unplaced"),
    )


def skewed_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle summary of the report with the most distinct lines."""
    lines = _lines(spark, data_dir)
    sizes = lines.select("report_id", "line_no").distinct().groupBy("report_id").agg(F.count(F.lit(1)).alias("n"))
    # A one-row table (the limit is the feature: pick the largest report), so
    # broadcasting it is bounded by construction.
    largest = sizes.orderBy(F.col("n").desc(), F.col("report_id").asc()).limit(1).select("report_id")
    return R.vehicle_summary(REC.build_records(lines.join(F.broadcast(largest), "report_id", "left_semi")).records)


# --- 15-column reports ----------------------------------------------------------


def _wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return REC.build_records(tables.wide_report_lines(spark, data_dir), WIDE_LAYOUT).records


def section_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-cell date text of day-opening rows of 15-column reports."""
    lines = tables.wide_report_lines(spark, data_dir)
    return REC.marker_lines(lines, WIDE_LAYOUT).select(
        "report_id", "line_no", T.section_date("line", WIDE_LAYOUT).alias("date")
    )


def wide_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated records of 15-column reports (whole-cell date rule)."""
    return REC.records_output(_wide_records(spark, data_dir))


def process_wide_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report job on 15-column reports: writes their five report tables
    and returns daily stops on the September 2024 calendar."""
    out = run_folder(spark, "process_wide_reports")
    wide = tables.wide_report_lines(spark, data_dir)
    written = B.write_bundle(spark, REC.build_records(wide, WIDE_LAYOUT), out)
    return R.calendar_fill(R.dated_stops(written.records), CALENDAR_START, CALENDAR_END)


# --- settlement questions -------------------------------------------------------


def vehicle_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of days without a kept total, per vehicle and month."""
    return R.vehicle_day_gaps(_staged_records(spark, data_dir, "vehicle_day_gaps"))


def double_settled_days(spark: SparkSession, data_dir: str, name_chars: int = 3) -> DataFrame:
    """Vehicle-days that more than one report settles.  Vehicles are told apart
    by the first characters of their plates, which is their fleet."""
    days = R.vehicle_days_by_report(_records(spark, data_dir), name_chars)
    return R.double_settled_days(stage(spark, days, run_folder(spark, "stage/double_settled_days")))


def vehicle_settlement_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vehicle is paid in each report, in all and per stop."""
    return R.vehicle_settlement_values(_records(spark, data_dir))


# --- input folder -----------------------------------------------------------------


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files present in the input folder, marked as report files or not."""
    return MF.report_manifest(tables.report_files(spark, data_dir))


def manifest_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose file arrived more than once."""
    return MF.manifest_resends(tables.report_files(spark, data_dir))


def late_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that arrived more than 12 days after their settlement month."""
    return MF.late_report_files(tables.report_files(spark, data_dir))
