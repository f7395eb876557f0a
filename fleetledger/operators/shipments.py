"""Shipment rows found in report text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import shipments as S
from fleetledger.functions import text as T


def pages_to_lines(pages: DataFrame) -> DataFrame:
    """Split each page's text on ``\\n`` into ``report_id, page_no, line_pos, line``.

    Empty pieces are kept, including the one after a final ``\\n``; pages
    without text give no rows.  Splitting is per row, so no page is moved.
    """
    return pages.where(F.col("text").isNotNull()).select(
        "report_id",
        "page_no",
        F.posexplode(F.split("text", "\n", -1)).alias("line_pos", "line"),
    ).select("report_id", "page_no", F.col("line_pos").cast("int").alias("line_pos"), "line")


def extract_shipments(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Shipment fields of every line that holds a shipment row.

    ``keys`` are the columns that identify a line and are kept in front.
    """
    candidates = lines.where(S.may_hold_shipment("line"))
    return fields_of_matches(candidates, keys, "line")


def recover_shipments(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Fields of damaged shipment rows: of lines that hold no whole one.  Codes
    lose their hyphen; ``n_damages`` counts what was wrong."""
    damaged = lines.where(S.may_hold_shipment("line", S.DAMAGED_RUN) & ~S.has_shipment("line"))
    found = fields_of_matches(damaged, keys, "line", S.damaged_text)
    codes = {c: F.replace(F.col(c), F.lit("-"), F.lit("")) for c in ("start_kod", "stop_kod")}
    return found.withColumn("n_damages", S.n_damages("start_kod", "stop_kod", "nr", "konto")).withColumns(codes)


def fields_of_matches(lines: DataFrame, keys: list[str], line_col: str, text_of: Callable[[str], Column] = S.shipment_text) -> DataFrame:
    """Shipment fields of the rows of ``lines`` whose ``line_col`` holds a
    shipment row.

    The pattern runs once per line: its result is projected first, and rows
    without a match are dropped by exploding an empty list rather than by a
    filter (the optimizer would copy the pattern into a pushed-down filter).
    """
    text = lines.select(*keys, F.col(line_col).alias("_line"), text_of(line_col).alias("_text"))
    hit = F.when(S.matched_text("_text", "_line"), F.array(S.split_text("_text")))
    found = text.select(*keys, F.explode(F.coalesce(hit, F.array().cast("array<array<string>>"))).alias("_fields"))
    return found.select(*keys, *S.field_columns("_fields"))


def route_totals(shipments: DataFrame) -> DataFrame:
    """Count, quantity and distance per origin and destination code."""
    mpal = F.replace(F.col("mpal"), F.lit(","), F.lit(".")).try_cast("decimal(38,12)")
    return (
        shipments.groupBy("start_kod", "stop_kod")
        .agg(F.count(F.lit(1)).alias("n_shipments"), F.sum(mpal).alias("mpal"), F.sum(F.col("km").try_cast("bigint")).alias("km"))
        .select("start_kod", "stop_kod", "n_shipments", F.col("mpal").cast("double").alias("mpal"), F.col("km").cast("bigint"))
    )


def number_repeats(shipments: DataFrame) -> DataFrame:
    """Shipment numbers found on two or more rows."""
    per_report = shipments.groupBy("nr", "report_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_report.groupBy("nr")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_reports"))
        .where(F.col("n_rows") >= 2)
        .select("nr", F.col("n_rows").cast("bigint"), "n_reports")
    )


def parse_audit(pages: DataFrame) -> DataFrame:
    """Per report: pages, text-less pages, lines, shipment-like lines and matches."""
    page_stats = pages.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("n_null_pages"),
    )
    lines = pages_to_lines(pages).select("report_id", "line", S.shipment_text("line").alias("_text"))
    cand = T.shipment_candidate("line")
    hit = S.matched_text("_text", "line")
    line_stats = lines.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(cand, 1)).alias("n_candidates"),
        F.count(F.when(hit, 1)).alias("n_matched"),
        F.count(F.when(cand & ~hit, 1)).alias("n_unmatched"),
    )
    out = page_stats.join(line_stats, "report_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "report_id",
        "n_pages",
        "n_null_pages",
        *[F.coalesce(c, zero).alias(c) for c in ("n_lines", "n_candidates", "n_matched", "n_unmatched")],
    )
