"""What corrected reports change, told from the versions of each report.

``outcomes`` has one row per delivery (``delivery_id, report_id, arrived_at,
status``) and ``vehicle_days`` the sums of every processed one (``delivery_id,
reg_number, date, mpal, stops, amount``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import measures as M
from fleetledger.functions.dates import report_month_start

MEASURES = ["mpal", "stops", "amount"]


def correction_changes(outcomes: DataFrame, vehicle_days: DataFrame) -> DataFrame:
    """Vehicle-days whose sums differ between a processed delivery and the one
    before it of the same report, or that only one of the two has.

    Every delivery's sums take part as the new side of its own comparison and
    as the old side of the next one's, so one grouping puts both sides together.
    """
    order = Window.partitionBy("report_id").orderBy("arrived_at", "delivery_id")
    steps = outcomes.where("status = 'processed'").select(
        "report_id", "delivery_id", F.lag("delivery_id").over(order).alias("previous_id"), F.lead("delivery_id").over(order).alias("next_id")
    )
    sides = steps.select(
        F.col("delivery_id").alias("own"),
        F.explode(F.array(
            F.struct(F.lit("new").alias("side"), "report_id", F.col("delivery_id").alias("delivery_id"), F.col("previous_id").alias("previous_id")),
            F.struct(F.lit("old").alias("side"), "report_id", F.col("next_id").alias("delivery_id"), F.col("delivery_id").alias("previous_id")),
        )).alias("s"),
    ).select("own", "s.*").where("delivery_id is not null and previous_id is not null")
    days = vehicle_days.withColumnRenamed("delivery_id", "own").join(sides, "own")
    sums = F.struct(*MEASURES)
    both = days.groupBy("delivery_id", "previous_id", "report_id", "reg_number", "date").agg(
        F.max(F.when(F.col("side") == "old", sums)).alias("old"), F.max(F.when(F.col("side") == "new", sums)).alias("new")
    )
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "delivery_id", "previous_id", "report_id", "reg_number", "date",
        *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in MEASURES for side in ("old", "new")],
    )


def month_close_adjustments(outcomes: DataFrame, vehicle_days: DataFrame, close_day: int = 16) -> DataFrame:
    """Amount of each report when its month was closed, its amount now, and the
    difference.  A month closes when ``close_day`` of the next month begins, UTC;
    a delivery at that moment is too late.  Reports not named after a month are
    left out."""
    month = report_month_start(F.col("report_id"))
    closing = F.unix_date(F.date_add(F.add_months(month, 1), close_day - 1)).cast("long") * 86_400_000_000
    done = outcomes.where("status = 'processed'").where(month.isNotNull())
    order = F.struct("arrived_at", "delivery_id")
    chosen = done.groupBy("report_id").agg(
        F.max(F.when(F.unix_micros("arrived_at") < closing, order)).getField("delivery_id").alias("closed_id"), F.max(order).getField("delivery_id").alias("current_id")
    )
    asked = chosen.select("report_id", F.explode(F.array(F.struct(F.lit(0).alias("at"), F.col("closed_id").alias("delivery_id")), F.struct(F.lit(1).alias("at"), F.col("current_id").alias("delivery_id")))).alias("a"))
    paid = asked.select("report_id", "a.*").join(vehicle_days.select("delivery_id", "amount"), "delivery_id").groupBy("report_id").agg(
        *[M.total(F.when(F.col("at") == at, F.col("amount"))).alias(name) for at, name in enumerate(("closed", "current"))]
    )
    closed, current = F.coalesce("closed", F.lit(0.0)), F.coalesce("current", F.lit(0.0))
    return chosen.join(paid, "report_id", "left").select(
        "report_id", "closed_id", "current_id", closed.alias("closed_amount"), current.alias("current_amount"), M.difference(current, closed).alias("adjustment")
    )
