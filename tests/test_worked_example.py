"""Jobs on two small invented reports, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from fleetledger.plans import jobs, shipment_jobs

REPORTS = {
    "2025_03_one": [
        "Data wydruku 2025-04-02 10:11",
        "Nr rej. AA1",
        "Data 04-03-25 Km",
        "Razem 10,5 0 1 / 1 4 100,00 PLN",
        "Razem 2 0 1 / 1 1 10,00 PLN",
        "Razem 2 0 1 / 1 1 10,00 PLN",  # printed twice
        "Data 28-02-25 Km",  # a late entry
        "Razem 3 0 1 / 1 2 5,50 PLN",
        "Nr rej. BB2",
        "Data 04-03-25 Km",
        "Razem 4 0 1 / 1 6 20,00 PLN",
        "Razem 1 0 5",  # too short
    ],
    "2025_03_two": ["Razem 9 0 1 / 1 1 1,00 PLN", "Nr rej. CC3", "Data 14-03-25 Km", "Razem 7 0 1 / 1 3 7,00 PLN"],
    "2025_03_withheld": ["Nr rej. DD4", "Data 05-03-25", "Razem x 0 1 / 1 2 1,00 PLN"],
}
ONE, TWO = "2025_03_one", "2025_03_two"
NUMBER = "123456789012345"
PAGES = [
    (ONE, 1, f"Strona 1\n25100 Kielce 26600 Radom Baza {NUMBER} 10,5 120 Z1 3 1000,5 / 1100 1 45,60 12 4001\n"),
    (ONE, 2, None),
    (TWO, 1, f"25100 Kielce 26600 Radom Baza {NUMBER} 2 80 Z1 3 10 / 11 1 5,00 12 4001\n25100 Kielce {NUMBER[1:]} cut off"),
]


def march(*but: int) -> set[dt.date]:
    return {dt.date(2025, 3, d) for d in range(1, 32) if d not in but}


def day(month: int, number: int) -> dt.date:
    return dt.date(2025, month, number)


EXPECTED = {
    jobs.dedup_audit: {(ONE, 6, 4, 1, 1), (TWO, 2, 1, 0, 1), ("2025_03_withheld", 1, 1, 0, 0)},
    jobs.month_fleet_totals: {("2025_03", 2, 3, 5, 26.5, 16)},
    jobs.daily_fleet_totals: {(ONE, "04-03-25", 16.5, 11, 2), (ONE, "28-02-25", 3.0, 2, 1), (TWO, "14-03-25", 7.0, 3, 1)},
    jobs.late_section_dates: {(ONE, 8, "AA1", "28-02-25", day(2, 28))},
    jobs.idle_report_days: {(ONE, d) for d in march(4)} | {(TWO, d) for d in march(14)},
    jobs.ambiguous_dates: {("04-03-25", day(4, 3), day(3, 4), 3, 1)},
    jobs.day_first_dates: {(ONE, "AA1", day(3, 4), 5), (ONE, "AA1", day(2, 28), 2), (ONE, "BB2", day(3, 4), 6), (TWO, "CC3", day(3, 14), 3)},
    jobs.completeness_rate: {(ONE, 4, 1, 2, 1, 0, 0.25), (TWO, 1, 0, 1, 0, 0, 0.0)},
    jobs.missing_vehicle_days: {(ONE, "BB2", "28-02-25")},
    jobs.mpal_columns: {
        (report, plate, date, slot, value)
        for report, plate, date, values in (
            (ONE, "AA1", "04-03-25", (10.5, 2.0)), (ONE, "AA1", "28-02-25", (3.0, None)), (ONE, "BB2", "04-03-25", (4.0, None)), (TWO, "CC3", "14-03-25", (7.0, None)),
        )
        for slot, value in enumerate(values, 1)
    },
    jobs.skewed_report_summary: {(ONE, "AA1", 15.5, 7), (ONE, "BB2", 4.0, 6)},
    shipment_jobs.shipment_route_totals: {("25100", "26600", 2, 12.5, 200)},
    shipment_jobs.shipment_number_repeats: {(NUMBER, 2, 2)},
    shipment_jobs.shipment_parse_audit: {(ONE, 2, 1, 3, 1, 1, 0), (TWO, 1, 0, 2, 2, 1, 1)},
    jobs.report_manifest: {
        ("input/_a.csv", "_a.csv", 7, dt.datetime(2025, 4, 3), True, "a"),
        ("input/a.CSV", "a.CSV", 0, dt.datetime(2025, 4, 1), False, None),
    },
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="worked-")
    lines = [(r, n, line) for r, ls in REPORTS.items() for n, line in enumerate(ls, 1)]
    spark.createDataFrame(lines, "report_id string, line_no long, line string").write.parquet(f"{out}/report_lines.parquet")
    spark.createDataFrame(PAGES, "report_id string, page_no int, text string").write.parquet(f"{out}/pdf_pages.parquet")
    files = [(1, "input/_a.csv", "_a.csv", 5, dt.datetime(2025, 4, 2)), (2, "input/a.CSV", "a.CSV", 0, dt.datetime(2025, 4, 1)), (3, "input/_a.csv", "_a.csv", 7, dt.datetime(2025, 4, 3))]
    spark.createDataFrame(files, "file_id long, path string, file_name string, size_bytes long, arrived_at timestamp").write.parquet(f"{out}/report_files.parquet")
    return out


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_is_the_one_worked_out(spark, folder, job):
    rows = [tuple(r) for r in job(spark, folder).collect()]
    assert len(rows) == len(EXPECTED[job]) and set(rows) == EXPECTED[job]
