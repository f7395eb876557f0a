"""Report tables computed from validated records.

``records`` has ``report_id, line_no, line, reg_number, date, mpal, stops``
Every table is keyed by ``report_id`` first,
so reports never mix.  Grids are stored long (one row per cell); a wide
pivot is only a view of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import dates as D
from fleetledger.functions import measures as M
from fleetledger.operators.ordered import positions

KEY = ["report_id", "reg_number", "date"]
GRID_PARTS = 16


def _dbl(c: str):
    return M.as_double(c).alias(c)


# --- aggregates -----------------------------------------------------------


def vehicle_summary(records: DataFrame) -> DataFrame:
    """Total quantity and stops per vehicle of each report."""
    return (
        records.groupBy("report_id", "reg_number")
        .agg(M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"))
        .select("report_id", "reg_number", _dbl("mpal"), "stops")
    )


def vehicle_day_totals(records: DataFrame) -> DataFrame:
    """Per vehicle-day: quantity sum, stops sum and record count."""
    return records.groupBy(*KEY).agg(
        M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"), F.count(F.lit(1)).alias("n_totals")
    )


def daily_mpal(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY).agg(M.total("mpal").alias("mpal")).select(*KEY, _dbl("mpal"))


def daily_stops(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY).agg(F.sum("stops").alias("stops"))


def daily_total_count(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_totals"))


def _ordered_mpal_list():
    """Quantities of a vehicle-day in line order, repeats kept."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("line_no"), M.as_double("mpal").alias("m"))))
    return F.transform(pairs, lambda p: p.getField("m"))


def daily_mpal_list(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY).agg(_ordered_mpal_list().alias("mpal_list"))


def vehicle_day_records(records: DataFrame) -> DataFrame:
    """The daily table: sums, count and the ordered quantity list in one row."""
    return records.groupBy(*KEY).agg(
        M.total("mpal").alias("mpal"),
        F.sum("stops").alias("stops"),
        F.count(F.lit(1)).alias("n_totals"),
        _ordered_mpal_list().alias("mpal_list"),
    ).select(*KEY, _dbl("mpal"), "stops", "n_totals", "mpal_list")


def max_list_length(records: DataFrame) -> DataFrame:
    """Longest vehicle-day list of each report."""
    return (
        daily_total_count(records)
        .groupBy("report_id")
        .agg(F.max("n_totals").cast("int").alias("max_len"))
    )


def daily_fleet_totals(records: DataFrame) -> DataFrame:
    """Whole-fleet totals per report and date text."""
    return (
        vehicle_day_totals(records)
        .groupBy("report_id", "date")
        .agg(M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"), F.count(F.lit(1)).alias("n_vehicles"))
        .select("report_id", "date", _dbl("mpal"), "stops", "n_vehicles")
    )


def month_fleet_totals(records: DataFrame) -> DataFrame:
    """Fleet totals per settlement month (the ``YYYY_MM`` of the report name)."""
    per_vehicle = records.groupBy("report_id", "reg_number").agg(
        F.count(F.lit(1)).alias("n"), M.total("mpal").alias("mpal"), F.sum("stops").alias("stops")
    )
    return (
        per_vehicle.groupBy(F.substr("report_id", F.lit(1), F.lit(7)).alias("month"))
        .agg(
            F.count_distinct("report_id").alias("n_reports"),
            F.count(F.lit(1)).alias("n_vehicles"),
            F.sum("n").alias("n_records"),
            M.total("mpal").alias("mpal"),
            F.sum("stops").alias("stops"),
        )
        .select("month", "n_reports", "n_vehicles", "n_records", _dbl("mpal"), "stops")
    )


def report_record_stats(records: DataFrame) -> DataFrame:
    """Per report: record, vehicle and vehicle-day counts and sums."""
    return (
        vehicle_day_totals(records)
        .groupBy("report_id")
        .agg(
            F.sum("n_totals").alias("n_records"),
            F.count_distinct("reg_number").alias("n_vehicles"),
            F.count(F.lit(1)).alias("n_vehicle_days"),
            M.total("mpal").alias("mpal"),
            F.sum("stops").alias("stops"),
        )
    )


# --- grids ----------------------------------------------------------------


def report_grid(records: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Every ``row_col`` value of a report crossed with every ``col_col`` value
    of the same report.

    The grid is the requested output, so its size is the product of the two
    label sets of each report.  Vehicles are dealt into ``GRID_PARTS`` parts and
    days repeated for each, so several tasks build the grid of a large report.
    """
    def labels(column: str) -> DataFrame:
        part = F.pmod(F.xxhash64(column), F.lit(GRID_PARTS)) if column == "reg_number" else F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1)))
        return records.select("report_id", column).distinct().withColumn("part", part)

    return labels(row_col).join(labels(col_col), ["report_id", "part"]).drop("part")


def mpal_matrix(records: DataFrame) -> DataFrame:
    """Quantity per date text and vehicle of each report, zero where none."""
    sums = records.groupBy(*KEY).agg(M.total("mpal").alias("mpal"))
    grid = report_grid(records, "date", "reg_number")
    return grid.join(sums, KEY, "left").select(
        "report_id", "date", "reg_number", M.as_double(F.coalesce("mpal", F.lit(0))).alias("mpal")
    )


def count_matrix(records: DataFrame) -> DataFrame:
    """Record count per vehicle and date text of each report, zero where none."""
    counts = daily_total_count(records)
    grid = report_grid(records, "reg_number", "date")
    return grid.join(counts, KEY, "left").select(
        *KEY, F.coalesce("n_totals", F.lit(0)).cast("bigint").alias("n_totals")
    )


def completeness_check(records: DataFrame) -> DataFrame:
    """Every vehicle-day cell with its count and check colour."""
    return count_matrix(records).withColumn("color", M.count_color("n_totals"))


def count_colors(records: DataFrame) -> DataFrame:
    """Each total count that occurs in a check table, with its colour."""
    empty = completeness_rate(records).where("n_orange > 0").select(F.lit(0).cast("bigint").alias("n_totals"))
    counts = daily_total_count(records).select("n_totals").unionByName(empty).distinct()
    return counts.select("n_totals", M.count_color("n_totals").alias("color"))


def missing_vehicle_days(records: DataFrame) -> DataFrame:
    """Vehicle-days whose vehicle and date both occur in the report, never together."""
    present = records.select(*KEY).distinct()
    return report_grid(records, "reg_number", "date").join(present, KEY, "left_anti").select(*KEY)


def completeness_rate(records: DataFrame) -> DataFrame:
    """Check cells of each report by colour.  Cells without a total are those
    that remain of vehicles times dates, so no grid is built."""
    def n(color: str):
        return F.count_if(M.count_color("n_totals") == color).alias(f"n_{color}")

    cells = (F.count_distinct("reg_number") * F.count_distinct("date")).alias("n_cells")
    rates = daily_total_count(records).groupBy("report_id").agg(cells, F.count("*").alias("n_days"), n("red"), n("green"), n("blue"))
    return rates.select(
        "report_id",
        "n_cells",
        (F.col("n_cells") - F.col("n_days")).alias("n_orange"),
        "n_red",
        "n_green",
        "n_blue",
        (F.col("n_green") / F.col("n_cells")).alias("green_share"),
    )


# --- dated tables -----------------------------------------------------------


def with_parsed_day(records: DataFrame, day_fn=D.parse_report_date) -> tuple[DataFrame, DataFrame]:
    """Records with ``day``, minus reports that have a record without a day.

    Returns ``(dated_records, reports_without_day)``.
    """
    dated = records.withColumn("day", day_fn(F.col("date")))
    undated = dated.where(F.col("day").isNull()).select("report_id").distinct()
    return dated.join(undated, "report_id", "left_anti"), undated


def stops_matrix(records: DataFrame) -> DataFrame:
    """Stops per calendar day and vehicle of each report, zero where none."""
    dated, _ = with_parsed_day(records)
    sums = dated.groupBy("report_id", "day", "reg_number").agg(F.sum("stops").alias("stops"))
    grid = report_grid(dated, "day", "reg_number")
    return grid.join(sums, ["report_id", "day", "reg_number"], "left").select(
        "report_id", "day", "reg_number", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops")
    )


def dated_stops(records: DataFrame) -> DataFrame:
    """Stops per calendar day and vehicle of each report, on days with totals."""
    dated, _ = with_parsed_day(records)
    return dated.groupBy("report_id", "day", "reg_number").agg(F.sum("stops").alias("stops"))


def calendar_fill(stops: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily stops of every vehicle on each day from ``start`` to ``end``.

    ``stops`` has ``report_id, day, reg_number, stops``.  Days without a row
    get 0; days outside the range are dropped.  The calendar is generated per
    vehicle from the range parameters, so its size is bounded by them.
    """
    days = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))
    vehicles = stops.select("report_id", "reg_number").distinct()
    calendar = vehicles.select("report_id", "reg_number", F.explode(days).alias("day"))
    in_range = stops.where(F.col("day").between(F.lit(start), F.lit(end)))
    return calendar.join(in_range, ["report_id", "reg_number", "day"], "left").select(
        "report_id", "reg_number", "day", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops")
    )


def day_first_stops(records: DataFrame) -> DataFrame:
    """Daily stops per vehicle with dates read day first; reports with an
    invalid date are withheld."""
    dated, _ = with_parsed_day(records, D.day_first_day)
    return dated.groupBy("report_id", "reg_number", "day").agg(F.sum("stops").alias("stops"))


def late_section_dates(records: DataFrame) -> DataFrame:
    """Records dated (day first) outside the month their report is named after."""
    day = D.day_first_day(F.col("date"))
    month = D.report_month_start(F.col("report_id"))
    return (
        records.select("report_id", "line_no", "reg_number", "date", day.alias("day"), month.alias("_month"))
        .where(F.col("day").isNotNull() & (F.trunc("day", "month") != F.col("_month")))
        .drop("_month")
    )


def idle_report_days(records: DataFrame) -> DataFrame:
    """Days of each report's month on which none of its records falls."""
    reports = records.select("report_id").distinct()
    month = D.report_month_start(F.col("report_id"))
    calendar = reports.select(
        "report_id", F.explode(F.sequence(month, F.last_day(month), F.expr("interval 1 day"))).alias("day")
    )
    used = records.select("report_id", D.day_first_day(F.col("date")).alias("day")).where(
        F.col("day").isNotNull()
    ).distinct()
    return calendar.join(used, ["report_id", "day"], "left_anti")


def report_dates(records: DataFrame) -> DataFrame:
    """Each distinct date text of the records with its calendar day."""
    return records.select("date").distinct().select("date", D.parse_report_date(F.col("date")).alias("day"))


def report_date_order(records: DataFrame) -> DataFrame:
    """The order in which each report writes its dates, told from the dates
    themselves, and every date text read that way.

    Each distinct text votes for all orders that make it a valid day of the
    report's month.  Without votes, or with several orders ahead, the order is null.
    """
    texts = records.select("report_id", "date").distinct()
    month = D.report_month_start(F.col("report_id"))
    votes = texts.groupBy("report_id").agg(*[F.count_if(F.trunc(read("date"), "month") == month).alias(name) for name, read in D.DATE_ORDERS.items()])
    most = F.greatest(*D.DATE_ORDERS)
    ahead = F.filter(F.array(*[F.when(F.col(name) == most, F.lit(name)) for name in D.DATE_ORDERS]), lambda name: name.isNotNull())
    told = votes.select("report_id", F.when((most > 0) & (F.size(ahead) == 1), ahead[0]).alias("date_order"), most.alias("n_votes"))
    return texts.join(told, "report_id").select("report_id", "date", "date_order", "n_votes", D.ordered_day("date", "date_order").alias("day"))


def ambiguous_dates(records: DataFrame) -> DataFrame:
    """Date texts whose month-first and day-first readings are different days."""
    per_report = records.groupBy("date", "report_id").agg(F.count(F.lit(1)).alias("n"))
    per_date = per_report.groupBy("date").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_reports")
    )
    mf = D.month_first_day(F.col("date"))
    dfst = D.day_first_day(F.col("date"))
    return (
        per_date.select("date", mf.alias("month_first"), dfst.alias("day_first"), "n_records", "n_reports")
        .where(F.col("month_first").isNotNull() & F.col("day_first").isNotNull())
        .where(F.col("month_first") != F.col("day_first"))
    )


def vehicle_month_history(records: DataFrame) -> DataFrame:
    """Monthly quantity and stops per vehicle across all reports (day-first dates)."""
    day = D.day_first_day(F.col("date"))
    dated = records.select("report_id", "reg_number", "mpal", "stops", F.trunc(day, "month").alias("month")).where(
        F.col("month").isNotNull()
    )
    per_report = dated.groupBy("reg_number", "month", "report_id").agg(
        M.total("mpal").alias("mpal"), F.sum("stops").alias("stops")
    )
    return (
        per_report.groupBy("reg_number", "month")
        .agg(F.count(F.lit(1)).alias("n_reports"), M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"))
        .select("reg_number", "month", "n_reports", _dbl("mpal"), "stops")
    )


# --- settlement questions ------------------------------------------------------


def with_settlement_day(records: DataFrame) -> DataFrame:
    """Adds ``month_start`` of the report and ``day``, read as lies nearer to it;
    both null where the report is not named after a month."""
    dated = records.withColumn("month_start", D.report_month_start(F.col("report_id")))
    return dated.withColumn("day", D.nearest_day("date", "month_start"))


def vehicle_day_gaps(records: DataFrame) -> DataFrame:
    """Longest run of days without a record, per vehicle and month in which a
    report has it; the earliest of equally long ones."""
    dated = with_settlement_day(records)
    months = dated.where("month_start is not null").select("reg_number", "month_start").distinct()
    days = dated.where("day is not null").select("reg_number", "day").distinct()
    used = months.join(days.withColumn("month_start", F.trunc("day", "month").cast("date")), ["reg_number", "month_start"], "left")
    # At most 31 days each; those before and after the month close it off.
    edges = used.groupBy("reg_number", "month_start").agg(F.sort_array(F.collect_set("day")).alias("days")).withColumn(
        "days",
        F.concat(F.array(F.date_sub("month_start", 1)), "days", F.array(F.date_add(F.last_day("month_start"), 1))),
    )

    def gap(day, i):
        after = F.get("days", i + 1)
        length = F.coalesce(F.datediff(after, day) - 1, F.lit(0))
        return F.struct(length.alias("n"), (-i).alias("order"), F.date_add(day, 1).alias("first"), F.date_sub(after, 1).alias("last"))

    longest = edges.withColumn("gap", F.array_max(F.transform("days", gap)))
    return longest.select(
        "reg_number",
        F.date_format("month_start", "yyyy_MM").alias("month"),
        F.col("gap.n").cast("bigint").alias("gap_days"),
        F.when(F.col("gap.n") > 0, F.col("gap.first")).alias("gap_start"),
        F.when(F.col("gap.n") > 0, F.col("gap.last")).alias("gap_end"),
    )


def vehicle_days_by_report(records: DataFrame, name_chars: int) -> DataFrame:
    """Sums per vehicle (the first ``name_chars`` characters of its plate), day and report."""
    vehicle = F.substr("reg_number", F.lit(1), F.lit(name_chars)).alias("vehicle")
    dated = with_settlement_day(records).where("day is not null")
    return dated.groupBy(vehicle, "day", "report_id").agg(M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"))


def double_settled_days(vehicle_days: DataFrame) -> DataFrame:
    """Rows of vehicle-days that two or more reports settle, with their number."""
    reports = vehicle_days.groupBy("vehicle", "day").agg(F.count("*").alias("n_reports")).where("n_reports > 1")
    return vehicle_days.join(reports, ["vehicle", "day"]).select("vehicle", "day", "report_id", "mpal", "stops", "n_reports")


def fleet_ledger(records: DataFrame) -> DataFrame:
    """Totals per ``vehicle`` and ``day`` over all reports; records without a day
    form one row per vehicle."""
    paid = records.withColumn("amount", M.paid_amount("line")).groupBy("vehicle", "day")
    return paid.agg(
        F.count_distinct("report_id").alias("n_reports"), F.count("*").alias("n_totals"), M.total("mpal").alias("mpal"), F.sum("stops").alias("stops"), M.total("amount").alias("amount")
    )


def vehicle_settlement_values(records: DataFrame) -> DataFrame:
    """Paid amount per vehicle of each report, in all and per stop.  A total
    whose line doesn't end in an amount in PLN counts in ``n_no_amount``."""
    paid = records.withColumn("amount", M.paid_amount("line")).groupBy("report_id", "reg_number").agg(
        M.total("amount").alias("amount"), F.count_if(F.col("amount").isNull()).alias("n_no_amount"), F.sum("stops").alias("stops")
    )
    return paid.withColumn("amount_per_stop", F.when(F.col("stops") > 0, F.col("amount") / F.col("stops")))


# --- ranking and spreading ----------------------------------------------------


def top_vehicles_by_mpal(summary: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` vehicles with the largest quantity per report.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task sends at most ``k`` rows per report.
    """
    w = Window.partitionBy("report_id").orderBy(F.col("mpal").desc(), F.col("reg_number").asc())
    return (
        summary.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("report_id", F.col("rank").cast("int").alias("rank"), "reg_number", "mpal", "stops")
    )


def order_report(summary: DataFrame) -> DataFrame:
    """Display position of each vehicle in ascending code-point order.

    Positions come from a range-partitioned sort, so a report with a very
    large fleet is ranked by many tasks.
    """
    ranked = positions(summary, ["report_id"], ["reg_number"], name="pos")
    return ranked.select("report_id", "pos", "reg_number", "mpal", "stops")


def mpal_columns(daily: DataFrame, width: int) -> DataFrame:
    """Spread each ordered quantity list into slots 1..``width``.

    ``daily`` holds ``mpal_list``; slots beyond a list's length are null.
    """
    slots = F.sequence(F.lit(1), F.lit(int(width)))
    return daily.select(*KEY, "mpal_list", F.explode(slots).alias("slot")).select(
        *KEY, F.col("slot").cast("int").alias("slot"), F.get("mpal_list", F.col("slot") - 1).alias("mpal")
    )


def approx_daily_stops_quantiles(daily_stops_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of vehicle-day stops per report (mergeable sketch)."""
    q = F.percentile_approx(F.col("stops").cast("double"), [0.5, 0.9], accuracy)
    return daily_stops_df.groupBy("report_id").agg(q.alias("q")).select(
        "report_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_distinct_vehicles_per_month(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per month, estimated with a HyperLogLog++ sketch."""
    return history.groupBy("month").agg(
        F.approx_count_distinct("reg_number", rsd).cast("double").alias("n_vehicles")
    )
