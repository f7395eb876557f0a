"""Reprinted pages, date orders, misprinted plates and damaged shipment rows,
on invented reports and against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re

from fleetledger.functions import shipments as FS
from fleetledger.layout import DEFAULT_LAYOUT
from fleetledger.operators import plates as P
from fleetledger.operators import reports as R
from fleetledger.operators import shipments as SH
from fleetledger.plans.records import build_records, reprinted_lines
from fleetledger.sources import tables

from support import sf_dir
from test_report_rules import report


def test_reprints_are_dropped_and_equal_totals_stay(spark):
    zero = "Razem 0 0 0 / 0 0 0,00 PLN"
    lines = [
        "Nr rej. A1", "Data 02-03-25", zero, "Nr rej. B2", "Data 02-03-25", "Razem 1,5 0 4 / 5 2 1,00 PLN",
        "Strona 2", "Data 02-03-25", "Razem 1,5 0 4 / 5 2 1,00 PLN", zero,  # the first two are printed again
        "Strona 3 Razem", zero, "Razem 2 0 4 / 5 2 1,00 PLN",
        "Strona 4", "Strona 5", "Razem 2 0 4 / 5 2 1,00 PLN",  # an empty page lies between
    ]
    layout = DEFAULT_LAYOUT.with_options(dedup_scope="reprint", chunk_width=4)
    table = report(spark, lines, "R").unionByName(report(spark, [zero] * 3, "without pages"))
    first = min(r.line_no for r in table.where("report_id = 'R'").collect())
    assert sorted(r.line_no - first for r in reprinted_lines(table, layout).collect()) == [7, 8, 11]
    kept = sorted((r.line_no - first, r.reg_number) for r in build_records(table, layout).records.collect())
    assert [n for n, _ in kept] == [2, 5, 9, 12, 15]


def test_reports_tell_the_order_of_their_dates(spark):
    dates = {
        "2025_03_day": ["02-03-25", "13-03-25", "28-02-25"],
        "2025_03_month": ["03-02-25", "03-13-25"],
        "2025_03_year": ["25-03-02", "25-02-28"],
        "2025_03_unsure": ["03-03-25"],
        "2025_03_none": ["41-41-41"],
        "other": ["02-03-25"],
    }
    table = spark.createDataFrame([(r, d) for r, ds in dates.items() for d in ds * 2], "report_id string, date string")
    found = {(r.report_id, r.date): (r.date_order, r.n_votes, r.day) for r in R.report_date_order(table).collect()}
    assert found["2025_03_day", "02-03-25"] == ("dmy", 2, dt.date(2025, 3, 2))
    assert found["2025_03_day", "28-02-25"][2] == dt.date(2025, 2, 28)
    assert found["2025_03_month", "03-02-25"] == ("mdy", 2, dt.date(2025, 3, 2))
    assert found["2025_03_year", "25-02-28"] == ("ymd", 1, dt.date(2025, 2, 28))
    assert found["2025_03_unsure", "03-03-25"] == (None, 1, None)
    assert found["2025_03_none", "41-41-41"] == found["other", "02-03-25"] == (None, 0, None)
    assert len(found) == 10


def is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character, by trying them all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_plates_match_all_pairs(spark):
    rnd = random.Random(3)
    plates = sorted({"".join(rnd.choices("AB1Ż𝟙", k=rnd.randint(1, 5))) for _ in range(150)})
    found = [(r.a, r.b) for r in P.near_plates(spark.createDataFrame([(p,) for p in plates], "plate string")).collect()]
    assert sorted(found) == sorted((a, b) for a in plates for b in plates if is_near(a, b))


def test_misprints_never_meet_the_genuine_plate(spark):
    delivered = {1: ["QZ 100", "QZ 101", "QX 7"], 2: ["QZ 100", "QZ 101", "QX 7"], 3: ["QZ 10", "QX 8"], 4: ["QZ 100", " QZ 1O1 "], 5: ["QX 8"], 6: [""]}
    lines = spark.createDataFrame([(d, f"Nr rej. {p}") for d, ps in delivered.items() for p in ps * 2], "delivery_id long, line string")
    found = P.misprinted_plates(P.delivered_plates(lines))
    assert {tuple(r) for r in found.collect()} == {("QZ 10", "QZ 100", 1, 3), ("QZ 10", "QZ 101", 1, 2), ("QZ 1O1", "QZ 101", 1, 2)}
    vehicles = spark.createDataFrame([("QZ 10",), ("QX 7",), (None,)], "vehicle string")
    assert {r.vehicle for r in P.corrected(vehicles, found).collect()} == {"QZ 100", "QX 7", None}


def test_damaged_rows_match_a_plain_search(spark):
    lines = SH.pages_to_lines(tables.pdf_pages(spark, sf_dir("sf0.01")))
    keys = ["report_id", "page_no", "line_pos"]
    expected = set()
    for row in lines.collect():
        match = None if re.search(FS.SHIPMENT_PATTERN, row.line) else re.search(FS.DAMAGED_PATTERN, row.line)
        if match:
            start, town, stop, *rest = match.groups()
            damages = ("-" in start) + ("-" in stop) + (len(match[6]) != 15) + (match[15] is None)
            expected.add((*row[:3], start.replace("-", ""), town, stop.replace("-", ""), *rest, damages))
    found = [tuple(r) for r in SH.recover_shipments(lines, keys).collect()]
    assert len(found) == len(expected) > 50 and set(found) == expected and all(r[-1] for r in found)
