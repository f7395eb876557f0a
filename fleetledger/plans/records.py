"""From ordered report lines to validated total records.

The steps, all on DataFrames:

``lines`` -> marker lines -> vehicle / date / total extraction
-> forward fill of vehicle and date (chunked, skew-safe)
-> placed totals (vehicle, date and enough tokens)
-> keep-first on the token list (aggregate, map-side combined)
-> measure parsing -> withholding of every report with a bad measure.

``lines`` has the columns ``report_id string, line_no bigint, line string``.
Rows equal in ``(report_id, line_no)`` are copies and count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import measures as M
from fleetledger.functions import text as T
from fleetledger.layout import DEFAULT_LAYOUT, ReportLayout
from fleetledger.operators.ordered import forward_fill, keep_first

KEY = ["report_id", "reg_number", "date"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(report_id, line_no)``; copies collapse map-side."""
    return lines.dropDuplicates(["report_id", "line_no"])


def marker_lines(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Lines that can open a vehicle, open a day or carry totals (copies kept)."""
    keyed = F.col("report_id").isNotNull() & F.col("line_no").isNotNull()
    return lines.where(keyed & T.is_marker_line("line", layout)).select("report_id", "line_no", "line")


def sectioned_markers(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Marker lines with the vehicle and date each one names (not yet filled)."""
    return marker_lines(lines, layout).select(
        "report_id",
        "line_no",
        "line",
        T.vehicle_key("line", layout).alias("reg_number"),
        T.section_date("line", layout).alias("date"),
    )


def filled_markers(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT, *, keep_all: bool = True) -> DataFrame:
    """Marker lines carrying the latest vehicle and, independently, the latest date.

    With ``keep_all=False`` only the lines that matter downstream are
    shuffled: lines naming a vehicle or a date, and totals long enough to be
    records.  Their ``line`` is kept only for those totals.
    """
    marked = sectioned_markers(lines, layout)
    if not keep_all:
        eligible = T.is_total_line("line", layout) & (T.token_count("line") >= layout.min_tokens)
        marked = marked.where(F.col("reg_number").isNotNull() | F.col("date").isNotNull() | eligible).select(
            "report_id", "line_no", F.when(eligible, F.col("line")).alias("line"), "reg_number", "date"
        )
    needed = None if keep_all else "line"
    return forward_fill(marked, ["reg_number", "date"], chunk_width=layout.chunk_width, needed=needed)


def placed_totals(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Totals with a vehicle, a date and both measure tokens, before keep-first."""
    filled = filled_markers(lines, layout, keep_all=False)
    return filled.where(
        F.col("line").isNotNull() & F.col("reg_number").isNotNull() & F.col("date").isNotNull()
    )


def reprinted_lines(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``report_id, line_no`` of marker lines that a page repeats at its start
    from the end of the page before, as printed after a page break.

    The longest such stretch counts, told by exact text; the page before still
    has what it repeated itself.  Page lines belong to no page.  Only reports
    that are cut into pages are looked at, and a task holds two pages at a time.
    """
    page_line = F.col("line").rlike(layout.page_pattern)
    before_all = F.lit(-(1 << 63)).cast("long")
    found = lines.where(page_line | T.is_marker_line("line", layout)).select(
        "report_id", "line_no", F.md5("line").alias("text"), F.when(page_line, F.col("line_no")).alias("page")
    )
    starts = found.where("page is not null").select("report_id", "page").distinct()
    order = Window.partitionBy("report_id").orderBy("page")
    steps = starts.select("report_id", "page", F.coalesce(F.lag("page").over(order), before_all).alias("before"))
    paged = found.join(starts.select("report_id").distinct(), "report_id", "left_semi")
    filled = forward_fill(paged, ["page"], chunk_width=layout.chunk_width).withColumn("page", F.coalesce("page", before_all))
    texts = filled.where("line_no <> page").groupBy("report_id", "page").agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    last = texts.select("report_id", F.col("page").alias("before"), F.col("lines.text").alias("old"))
    pairs = steps.join(texts, ["report_id", "page"]).join(last, ["report_id", "before"]).withColumn("new", F.col("lines.text"))

    def repeats(text: Column, at: Column) -> Column:
        """Length of the stretch from ``at`` to the end of the old page, if the new one begins with it."""
        length = F.size("old") - at
        return F.when((text == F.get("new", F.lit(0))) & (F.slice("new", F.lit(1), length) == F.slice("old", at + 1, length)), length)

    longest = F.coalesce(F.array_max(F.transform("old", repeats)), F.lit(0))
    return pairs.select("report_id", F.explode(F.slice("lines.line_no", F.lit(1), longest)).alias("line_no"))


def kept_totals(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Placed totals after keep-first, with ``copies`` and the parsed measures.

    ``reason`` is ``'mpal'`` or ``'stops'`` for a total whose measure does not
    parse, else null.
    """
    placed = placed_totals(lines, layout)
    if layout.dedup_scope == "reprint":
        kept = placed.join(reprinted_lines(lines, layout), ["report_id", "line_no"], "left_anti").withColumn("copies", F.lit(1).cast("long"))
    else:
        group = ["report_id", *(["reg_number", "date"] if layout.dedup_scope == "vehicle_day" else []), "_tokens_key"]
        keyed = placed.withColumn("_tokens_key", T.token_key("line"))
        kept = keep_first(keyed, group, carry=["line", "reg_number", "date"], copies_col="copies").drop("_tokens_key")
    pieces = F.split("line", " ", -1)
    mpal_text = F.get(pieces, layout.mpal_token)
    stops_text = F.get(pieces, layout.stops_token)
    return kept.select(
        "report_id",
        "line_no",
        "line",
        "reg_number",
        "date",
        "copies",
        M.parse_mpal(mpal_text).alias("mpal"),
        M.parse_stops(stops_text).alias("stops"),
        M.reject_reason(mpal_text, stops_text).alias("reason"),
    )


@dataclass(frozen=True)
class RecordSet:
    """Lazy tables of one report run.

    * ``kept``: totals after keep-first, validated or not (``reason``).
    * ``rejects``: kept totals whose measures fail; their reports are withheld.
    * ``withheld``: one row per withheld ``report_id``.
    * ``records``: validated records of the reports that are not withheld,
      each with its quantity and stops.
    """

    kept: DataFrame
    rejects: DataFrame
    withheld: DataFrame
    records: DataFrame


def build_records(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> RecordSet:
    return records_from_kept(kept_totals(lines, layout))


def records_from_kept(kept: DataFrame) -> RecordSet:
    """Rejects, withheld reports and records of a table of kept totals
    (as made by ``kept_totals``, possibly written and read back)."""
    rejects = kept.where(F.col("reason").isNotNull()).select("report_id", "line_no", "line", "reason")
    withheld = rejects.select("report_id").distinct()
    # The withheld side is tiny; adaptive execution broadcasts it once its
    # measured size is below the broadcast threshold, and falls back to a
    # shuffle join (skew-split by adaptive execution) otherwise.
    records = (
        kept.where(F.col("reason").isNull())
        .join(withheld, "report_id", "left_anti")
        .select("report_id", "line_no", "line", "reg_number", "date", "mpal", "stops")
    )
    return RecordSet(kept=kept, rejects=rejects, withheld=withheld, records=records)


def records_output(records: DataFrame) -> DataFrame:
    """Records in their published form (``mpal`` as double)."""
    return records.select(
        "report_id", "line_no", "line", "reg_number", "date", M.as_double("mpal").alias("mpal"), "stops"
    )
