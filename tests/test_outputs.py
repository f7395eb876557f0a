"""Written outputs: the report bundle, shipment CSV and the streams."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from fleetledger.plans import bundle as B
from fleetledger.plans.records import build_records
from fleetledger.sinks import sheets as S
from fleetledger.sinks.files import read_csv_text, write_csv
from fleetledger.streaming import arrivals as A
from fleetledger.streaming import folders as F
from fleetledger.streaming import shipments as SS

from support import sf_dir
from test_report_rules import EDGE, SAMPLE, report

SAMPLE_B = ["Nr rej. QZ7", "Data 03-03-25", "Razem 4,25 0 7 / 9 3 8,00 PLN"]


def test_bundle_rerun_keeps_one_copy(spark):
    out = tempfile.mkdtemp(prefix="bundle-")
    lines = report(spark, EDGE, "A").unionByName(report(spark, SAMPLE, "B"))
    B.write_bundle(spark, build_records(lines), out)
    first = sorted(tuple(r) for r in B.read_bundle(spark, out).collect())
    B.write_bundle(spark, build_records(lines), out)
    B.write_bundle(spark, build_records(report(spark, SAMPLE, "B")), out)
    again = sorted(tuple(r) for r in B.read_bundle(spark, out).collect())
    assert first == again
    sheets = {r[1] for r in first}
    assert sheets == set(B.SHEETS)
    summary = sorted((r[0], r[2], r[4], r[5]) for r in first if r[1] == "mpal_stop")
    assert ("A", "AA100", 1, 19.5) in summary and ("A", "AA100", 2, 6.0) in summary


def test_fail_policy_raises_before_writing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="bundle-fail-"), "b")
    lines = report(spark, EDGE + ["Razem abc 0 1 / 1 2"])
    with pytest.raises(B.RejectedReports):
        B.write_bundle(spark, build_records(lines), out, on_error="fail")
    assert not os.path.exists(out)


def test_quarantine_writes_rejects(spark):
    out = tempfile.mkdtemp(prefix="bundle-q-")
    lines = report(spark, EDGE + ["Razem abc 0 1 / 1 2"], "BAD").unionByName(report(spark, SAMPLE, "OK"))
    B.write_bundle(spark, build_records(lines), out)
    assert [(r.report_id, r.reason) for r in B.read_rejects(spark, out).collect()] == [("BAD", "mpal")]
    assert {r.report_id for r in B.read_bundle(spark, out).collect()} == {"OK"}


def test_resend_replaces_a_report_and_nothing_else(spark):
    # Made-up reports; the second version of A has a corrupted total.
    out = tempfile.mkdtemp(prefix="bundle-resend-")

    def write(lines, name):
        return B.write_bundle(spark, build_records(report(spark, lines, name)), out).withheld.count()

    def tables():
        sheets = {r.report_id for r in B.read_bundle(spark, out).collect()}
        records = {(r.report_id, r.mpal) for r in B.read_records(spark, out).collect()}
        return sheets, records, {r.report_id for r in B.read_rejects(spark, out).collect()}

    day = ["Nr rej. XY1", "Data 02-03-25"]
    good, bad, other = ([*day, f"Razem {q} 0 4 / 5 2 1,00 PLN"] for q in ("1,5", "abc", "2,5"))
    assert write(SAMPLE_B, "B") == 0 and write(good, "A") == 0
    kept = {("B", 4.25)}
    assert tables() == ({"A", "B"}, kept | {("A", 1.5)}, set())
    assert write(bad, "A") == 1
    assert tables() == ({"B"}, kept, {"A"})
    assert write(other, "A") == 0
    assert tables() == ({"A", "B"}, kept | {("A", 2.5)}, set())


@pytest.mark.parametrize("failing", range(5))
def test_a_stopped_run_leaves_the_old_tables(spark, monkeypatch, failing):
    """The writes of a run: rejects, records, sheets, versions and the commit."""
    out = tempfile.mkdtemp(prefix="bundle-stop-")
    B.write_bundle(spark, build_records(report(spark, EDGE, "A").unionByName(report(spark, SAMPLE, "B"))), out)

    def tables():
        return [sorted(map(tuple, read(spark, out).collect()), key=str) for read in (B.read_bundle, B.read_records, B.read_rejects)]

    before, n, write = tables(), [0], DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if path.startswith(out):
            n[0] += 1
            if n[0] > failing:
                raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        B.write_bundle(spark, build_records(report(spark, SAMPLE_B, "A")), out)
    assert tables() == before
    monkeypatch.undo()
    B.write_bundle(spark, build_records(report(spark, SAMPLE_B, "A")), out)
    assert {r.mpal for r in B.read_records(spark, out).where("report_id = 'A'").collect()} == {4.25}


def test_only_superseded_tables_of_the_run_are_removed(spark):
    out = tempfile.mkdtemp(prefix="bundle-clean-")

    def write(version, *names):
        lines = reduce(DataFrame.unionByName, [report(spark, SAMPLE_B, n) for n in names])
        B.write_bundle(spark, build_records(lines), out, version=version)

    write("v1", "A", "B")
    write("v2", "A")
    write("v3", "C")
    write("v4", "A", "C")
    before = sorted(map(tuple, B.read_bundle(spark, out).collect()), key=str)
    assert B.remove_superseded(spark, out, ["v1", "v2", "v4"]) == ["v2"]
    left = {f for _, folders, _ in os.walk(out) for f in folders if f.startswith("version=")}
    assert left == {"version=v1", "version=v3", "version=v4"}
    assert sorted(map(tuple, B.read_bundle(spark, out).collect()), key=str) == before


def test_files_of_a_folder_have_outcomes_of_their_own(spark):
    # Made-up files: b has a corrupted total, c two fields, d only blank lines, +é a line break in quotes.
    inbox, out = tempfile.mkdtemp(prefix="folder-"), tempfile.mkdtemp(prefix="folder-out-")

    def put(name, lines):
        with open(os.path.join(inbox, name), "w", encoding="utf-8") as fh:
            fh.write("".join(f"{ln}\n" for ln in lines))

    put("a.csv", [f'"{ln}"' for ln in SAMPLE_B] + ["", '""', '" "'])
    put("b.csv", [f'"{ln}"' for ln in [*SAMPLE_B, "Razem abc 0 1 / 1 2"]])
    put("c.csv", ['"x","y"'])
    put("d.csv", ["", ""])
    put("+é %41.csv", ['"Uwagi\nRazem"', *[f'"{ln}"' for ln in SAMPLE_B]])
    put("f.txt", ["x"])
    F.run_folder_stream(spark, inbox, out, header=False).awaitTermination()
    expected = {("a", "processed", 4, 1), ("b", "failed", 4, 0), ("c", "wrong_width", None, 0), ("d", "processed", 0, 0), ("+é %41", "processed", 4, 1)}
    assert {tuple(r) for r in F.read_outcomes(spark, out).collect()} == expected
    put("g.csv", [f'"{ln}"' for ln in SAMPLE_B])
    F.run_folder_stream(spark, inbox, out, header=False).awaitTermination()
    assert {tuple(r) for r in F.read_outcomes(spark, out).collect()} == expected | {("g", "processed", 3, 1)}
    assert {r.report_id for r in B.read_records(spark, f"{out}/bundle").collect()} == {"a", "+é %41", "g"}


def test_shipment_csv_round_trip(spark):
    rows = [("r", 1, 0, "Łódź", None, "Skład & Log", "450,5")]
    df = spark.createDataFrame(rows, "report_id string, page_no int, line_pos int, a string, b string, c string, d string")
    out = tempfile.mkdtemp(prefix="csv-rt-")
    write_csv(df, out)
    write_csv(df, out)
    schema = spark.createDataFrame([], ",".join(f"{c} string" for c in df.columns)).schema
    back = read_csv_text(spark, out, schema).collect()
    assert [tuple(r) for r in back] == [("r", "1", "0", "Łódź", None, "Skład & Log", "450,5")]


def test_arrivals_restart_adds_nothing(spark):
    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="arrivals-")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    shutil.copy(os.path.join(data, "report_files.parquet"), os.path.join(inbox, "part-0.parquet"))

    def load(reports):
        return spark.read.parquet(os.path.join(data, "report_lines.parquet")).join(reports, "report_id", "left_semi")

    A.run_arrivals(spark, A.arrival_stream(spark, inbox), load, out).awaitTermination()
    first = sorted(tuple(r) for r in A.read_outcomes(spark, out).collect())
    summary = sorted(tuple(r) for r in A.read_vehicle_summary(spark, out).collect())
    # A restart over the same checkpoint finds nothing new.
    A.run_arrivals(spark, A.arrival_stream(spark, inbox), load, out).awaitTermination()
    assert sorted(tuple(r) for r in A.read_outcomes(spark, out).collect()) == first
    # A second arrival file resends the same reports: outcomes grow, the
    # summary is replaced per report and keeps one copy.
    shutil.copy(os.path.join(data, "report_files.parquet"), os.path.join(inbox, "part-1.parquet"))
    A.run_arrivals(spark, A.arrival_stream(spark, inbox), load, out).awaitTermination()
    assert len(A.read_outcomes(spark, out).collect()) == 2 * len(first)
    assert sorted(tuple(r) for r in A.read_vehicle_summary(spark, out).collect()) == summary
    A.run_outcome_counts(spark, out).awaitTermination()
    counts = A.read_outcome_counts(spark, out).collect()
    assert sum(r.n_files for r in counts) == 2 * len(first)


def test_shipment_stream_restart(spark):
    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="ship-stream-")
    def pages():
        return SS.page_stream(spark, data, "pdf_pages.parquet")

    SS.run_shipment_stream(pages(), out).awaitTermination()
    n = SS.read_shipments(spark, out).count()
    SS.run_shipment_stream(pages(), out).awaitTermination()
    assert SS.read_shipments(spark, out).count() == n > 0


def test_arrivals_from_csv_files(spark):
    # Made-up arrivals and report files; 2025_03_b.csv holds a corrupted total.
    import datetime as dt

    root = tempfile.mkdtemp(prefix="inbox-root-")
    os.makedirs(os.path.join(root, "input"))

    def put(name, text):
        with open(os.path.join(root, "input", name), "w", encoding="utf-8") as fh:
            fh.write(text)

    good = "A\n" + "".join(f'"{ln}"\n' for ln in EDGE)
    bad = "A\n" + "".join(f'"{ln}"\n' for ln in SAMPLE + ["Razem abc 0 1 / 1 2"])
    put("2025_03_a.csv", good)
    put("2025_03_b.csv", bad)
    put("notes.txt", "x")
    put("2025_03_empty.csv", "")
    t = dt.datetime(2025, 4, 2, 8, 0)
    rows = [
        (1, "input/2025_03_a.csv", "2025_03_a.csv", len(good), t),
        (2, "input/2025_03_b.csv", "2025_03_b.csv", len(bad), t),
        (3, "input/notes.txt", "notes.txt", 1, t),
        (4, "input/2025_03_empty.csv", "2025_03_empty.csv", 0, t),
        (5, "input/2025_03_a.csv", "2025_03_a.csv", len(good), t + dt.timedelta(days=1)),
    ]
    log = tempfile.mkdtemp(prefix="arrival-log-")
    spark.createDataFrame(rows, A.ARRIVAL_SCHEMA).write.mode("overwrite").parquet(os.path.join(log, "log"))
    out = tempfile.mkdtemp(prefix="arrivals-csv-")
    stream = A.arrival_stream(spark, os.path.join(log, "log"))
    A.run_arrivals(spark, stream, A.csv_folder_loader(spark, root), out).awaitTermination()
    got = sorted((r.file_id, r.report_id, r.status) for r in A.read_outcomes(spark, out).collect())
    assert got == [
        (1, "2025_03_a", "processed"),
        (2, "2025_03_b", "failed"),
        (3, None, "not_csv"),
        (4, "2025_03_empty", "empty"),
        (5, "2025_03_a", "processed"),
    ]
    summary = sorted((r.report_id, r.reg_number, r.mpal, r.stops) for r in A.read_vehicle_summary(spark, out).collect())
    assert summary == [
        ("2025_03_a", "AA100", 19.5, 6),
        ("2025_03_a", "BB200", 15.0, 15),
        ("2025_03_a", "Suma Razem 99", 1.5, 1),
    ]


def test_sheets_keep_labels_and_replace_those_of_a_report(spark):
    """Invented plates with quotes, commas, dots and line breaks."""
    out = tempfile.mkdtemp(prefix="sheets-")
    plates = ['a "b", c.d', "b\nb", " é ", "zz"]
    lines = [ln for i, p in enumerate(plates) for ln in (f"Nr rej. {p}", "Data 02-03-25", f"Razem {i},5 0 4 / 5 {i} 1,00 PLN")]

    def write(*text):
        records = build_records(report(spark, list(text), "A").unionByName(report(spark, SAMPLE_B, "B"))).records
        S.write_sheets(spark, S.grid_sheets(records), spark.createDataFrame([("A",), ("B",)], "report_id string"), out)
        return {(r.report_id, r.sheet, r.row_label): (r.pos, r.col_labels, r.cells) for r in S.read_sheets(spark, out).collect()}

    found = write(*lines)
    assert found["A", "mpal", "02-03-25"] == (1, sorted(plates), [2.5, 0.5, 1.5, 3.5])
    assert [found["A", "del_rec", p] for p in sorted(plates)] == [(i, ["02-03-25"], [1.0]) for i in range(1, 5)]
    assert found["B", "stops", "2025-03-03"] == (1, ["QZ7"], [3.0])
    again = write("Nr rej. X", "Data 41-41-25", "Razem 1 0 4 / 5 2 1,00 PLN")
    assert {k for k in again if k[0] == "A"} == {("A", "mpal", "41-41-25"), ("A", "del_rec", "X")}
    assert {k for k in again if k[0] == "B"} == {k for k in found if k[0] == "B"}
