"""Streams read a table alike, be it one Parquet file or a folder of several."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger.plans import stream_jobs

DAY = dt.datetime(2025, 3, 10, 12)
# Reports, files and deliveries made up for the test.
LINES = ["Nr rej. XY1", "Data 03-02-25", "Razem 1,5 0 4 / 5 2 10,50 PLN", "Data 14-02-25", "Razem 2,5 0 4 / 5 3 20,00 PLN"]
CORRECTED = [*LINES[:4], "Razem 4,5 0 4 / 5 3 30,00 PLN"]
SHIPMENT = "25100 Kielce 26600 Radom Magazyn 123456789012345 2,5 78 A1 3 450,5 / 520,0 1 120,50 10 4010"
DELIVERED = [("2025_02_a", 0, LINES), ("2025_02_b", 1, LINES), ("2025_02_a", 60, CORRECTED)]
TABLES = {
    "report_lines": [{"report_id": r, "line_no": n, "line": line} for r in ("2025_02_a", "2025_02_b") for n, line in enumerate(LINES)],
    "report_files": [{"file_id": n, "path": f"in/{name}", "file_name": name, "size_bytes": 9, "arrived_at": DAY} for n, name in enumerate(["2025_02_a.csv", "2025_02_b.csv", "notes.txt"])],
    "deliveries": [{"delivery_id": n, "report_id": r, "arrived_at": DAY + dt.timedelta(days=days)} for n, (r, days, _) in enumerate(DELIVERED)],
    "delivery_lines": [{"delivery_id": d, "line_no": n, "line": line} for d, (_, _, lines) in enumerate(DELIVERED) for n, line in enumerate(lines)],
    "pdf_pages": [{"report_id": r, "page_no": 1, "text": f"Data\n{SHIPMENT}"} for r in ("2025_02_a", "2025_02_b")],
}


@pytest.fixture(scope="module")
def root() -> str:
    root = tempfile.mkdtemp(prefix="table-folders-")
    for name, rows in TABLES.items():
        table = pa.Table.from_pylist(rows)
        if name == "pdf_pages":
            table = table.set_column(1, "page_no", table["page_no"].cast(pa.int32()))
        os.makedirs(f"{root}/parts/{name}.parquet")
        os.makedirs(f"{root}/files", exist_ok=True)
        pq.write_table(table, f"{root}/files/{name}.parquet")
        for part, at in enumerate((0, 1)):
            pq.write_table(table.slice(at, None if at else 1), f"{root}/parts/{name}.parquet/part-{part}.parquet")
    return root


@pytest.mark.parametrize("name", [
    "arrival_outcome_counts",
    "correction_changes",
    "fleet_ledger",
    "month_close_adjustments",
    "process_arrivals",
    "process_deliveries",
    "running_fleet_totals",
    "report_date_order",
    "stream_shipment_extraction",
    "stream_vehicle_summary",
])
def test_folders_give_the_rows_of_single_files(spark, root, name):
    job = getattr(stream_jobs, name)
    parts, files = ([tuple(r) for r in job(spark, f"{root}/{kind}").collect()] for kind in ("parts", "files"))
    assert sorted(parts, key=repr) == sorted(files, key=repr) != []
