"""Settlement questions on small made-up reports, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetledger.operators import manifest as MF
from fleetledger.operators import reports as R
from fleetledger.plans import shipment_jobs
from fleetledger.plans.records import build_records

from support import sf_dir
from test_report_rules import report


def day(month: int, number: int) -> dt.date:
    return dt.date(2024, month, number)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def september_and_october(spark):
    # 02-10-24 lies in October's report as 24-10-02 and in September's as a late entry.
    september = [
        "Nr rej. AB 1", "Data 01-09-24", "Razem 1,0 0 4 / 5 2 10,50 PLN", "Razem 2,0 0 4 / 5 0 nic PLN",
        "Data 11-09-24", "Razem 3,0 0 4 / 5 2 1,25 PLN", "Data 02-10-24", "Razem 4,0 0 4 / 5 1 1,00 PLN",
        "Nr rej. CD 2", "Data 15-09-24", "Razem 5,0 0 4 / 5 0 7,00 EUR",
    ]
    october = ["Nr rej. AB 1", "Data 2024-10-02", "Razem 6,5 0 4 / 5 3 2,00 PLN"]
    lines = report(spark, september, "2024_09_x").unionByName(report(spark, october, "2024_10_x"))
    return build_records(lines).records


def test_vehicle_day_gaps(spark):
    assert rows(R.vehicle_day_gaps(september_and_october(spark))) == [
        ("AB 1", "2024_09", 19, day(9, 12), day(9, 30)),
        ("AB 1", "2024_10", 29, day(10, 3), day(10, 31)),
        ("CD 2", "2024_09", 15, day(9, 16), day(9, 30)),
    ]


def test_gap_of_full_and_tied_months(spark):
    full = ["Nr rej. V", *[x for d in range(1, 31) for x in (f"Data {d:02}-09-24", f"Razem {d},0 0 4 / 5 2 1,00 PLN")]]
    tied = ["Nr rej. W", "Data 10-02-23", "Razem 1,0 0 4 / 5 2 1,00 PLN", "Data 19-02-23", "Razem 2,0 0 4 / 5 2 1,00 PLN"]
    lines = report(spark, full, "2024_09_x").unionByName(report(spark, tied, "2023_02_x"))
    assert rows(R.vehicle_day_gaps(build_records(lines).records)) == [
        ("V", "2024_09", 0, None, None),
        ("W", "2023_02", 9, dt.date(2023, 2, 1), dt.date(2023, 2, 9)),
    ]


def test_double_settled_days(spark):
    found = R.double_settled_days(R.vehicle_days_by_report(september_and_october(spark), 3))
    assert rows(found) == [("AB ", day(10, 2), "2024_09_x", 4.0, 1, 2), ("AB ", day(10, 2), "2024_10_x", 6.5, 3, 2)]


def test_vehicle_settlement_values(spark):
    assert rows(R.vehicle_settlement_values(september_and_october(spark))) == [
        ("2024_09_x", "AB 1", 12.75, 1, 5, 2.55),
        ("2024_09_x", "CD 2", None, 1, 0, None),
        ("2024_10_x", "AB 1", 2.0, 0, 3, 2.0 / 3),
    ]


def test_late_report_files_in_any_time_zone(spark):
    files = [
        (1, "2024_09_a.csv", 5, "2024-10-12 23:59:59"), (2, "2024_09_b.csv", 5, "2024-10-13 00:00:00"),
        (3, "_2024_09_a.csv", 5, "2024-12-01 00:00:00"), (4, "2024_09_c.csv", 0, "2024-12-01 00:00:00"),
        (5, "2024_13_d.csv", 5, "2024-12-01 00:00:00"), (6, "2024_09_e.CSV", 5, "2024-12-01 00:00:00"),
    ]
    table = spark.createDataFrame(files, "file_id long, file_name string, size_bytes long, at string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        table = table.withColumn("arrived_at", F.to_timestamp(F.concat("at", F.lit("Z"))))
        assert rows(MF.late_report_files(table).drop("arrived_at")) == [("2024_09_b", day(9, 30), 13)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cost_account_levels_add_up(spark):
    folder = sf_dir("sf0.001")
    n = shipment_jobs.extract_shipments(spark, folder).count()
    levels = shipment_jobs.shipment_cost_accounts(spark, folder).groupBy("level").agg(F.sum("n_shipments"), F.round(F.sum("amount"), 2))
    found = rows(levels)
    assert [(r[0], r[1]) for r in found] == [("account", n), ("cost_code", n), ("month", n)]
    assert len({r[2] for r in found}) == 1
