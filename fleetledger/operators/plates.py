"""Registration plates that are probably misprints of another one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import text as T
from fleetledger.layout import DEFAULT_LAYOUT, ReportLayout


def delivered_plates(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``plate, delivery_id`` of every plate that a delivery has, once."""
    plate = T.trimmed(T.strip_vehicle_marker("line", layout)).alias("plate")
    return lines.where(F.col("line").startswith(layout.vehicle_prefix)).select(plate, "delivery_id").where("plate <> ''").distinct()


def near_plates(plates: DataFrame) -> DataFrame:
    """``a, b``: all pairs of plates that one inserted, deleted or replaced
    character tells apart, in both directions.

    Each plate is listed under itself and under what is left of it without each
    of its characters.  With one character replaced, two plates leave the same
    text at the same place; with one more, the longer leaves the shorter.  Plates
    in one list differ in one character of one place, so no list grows with the
    number of plates.
    """
    without = F.transform(
        F.sequence(F.lit(1), F.length("plate")),
        lambda at: F.struct(at.alias("at"), F.concat(F.substr("plate", F.lit(1), at - 1), F.substr("plate", at + 1)).alias("rest")),
    )
    left = plates.select("plate", F.inline(without))
    replaced = left.alias("x").join(left.alias("y"), ["rest", "at"]).where("x.plate <> y.plate").select(F.col("x.plate").alias("a"), F.col("y.plate").alias("b"))
    longer = left.select(F.col("plate").alias("a"), F.col("rest").alias("plate")).distinct().join(plates, "plate").select("a", F.col("plate").alias("b"))
    return replaced.unionByName(longer).unionByName(longer.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def misprinted_plates(delivered: DataFrame) -> DataFrame:
    """Near plates that no delivery has both of: the one in fewer deliveries is
    taken for a misprint of the other.  Genuine vehicles with near plates mostly
    meet in some delivery, and plates equally frequent don't tell."""
    counts = delivered.groupBy("plate").agg(F.count("*").alias("n"))
    pairs = near_plates(counts.select("plate")).select(F.col("a").alias("misprint"), F.col("b").alias("plate"))
    told = (
        pairs.join(counts.select(F.col("plate").alias("misprint"), F.col("n").alias("n_misprint")), "misprint")
        .join(counts.withColumnRenamed("n", "n_plate"), "plate")
        .where("n_misprint < n_plate")
    )
    # Looked up from the rarer plate's deliveries.
    there = told.join(delivered.withColumnRenamed("plate", "misprint"), "misprint").join(delivered, ["plate", "delivery_id"], "left_semi")
    return told.join(there, ["misprint", "plate"], "left_anti").select("misprint", "plate", "n_misprint", "n_plate")


def corrected(vehicles: DataFrame, misprints: DataFrame) -> DataFrame:
    """``vehicles`` with misprints in ``vehicle`` replaced, once, by the plate that
    most deliveries have; of equal ones by the first."""
    best = misprints.groupBy("misprint").agg(F.min(F.struct(-F.col("n_plate"), "plate")).getField("plate").alias("_plate"))
    joined = vehicles.join(best, F.col("vehicle") == F.col("misprint"), "left")
    return joined.withColumn("vehicle", F.coalesce("_plate", "vehicle")).drop("_plate", "misprint")
