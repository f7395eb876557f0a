"""Report CSV files read back in file order."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from fleetledger.sources import csv_records
from fleetledger.sources.csv_reports import read_report_csv


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_positions_across_many_blocks(spark):
    folder = tempfile.mkdtemp(prefix="csv-order-")
    lines = [f"Razem {i},5 0 1 / 2 3 4,00 PLN" if i % 5 else f"Nr rej. V{i}" for i in range(6000)]
    body = "A\n" + "".join(f'"{ln}"\n' if i % 97 else "\n" for i, ln in enumerate(lines))
    write(folder, "2024_01_big.csv", body)
    write(folder, "2024_02_small.csv", 'A\n"Nr rej. X"\n"a, ""quoted"" b"\n""\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_report_csv(spark, folder).lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r.line_no, r.line) for r in got if r.report_id == "2024_01_big")
    kept = [ln for i, ln in enumerate(lines) if i % 97]
    assert big == list(enumerate(kept, start=1))
    small = sorted((r.line_no, r.line) for r in got if r.report_id == "2024_02_small")
    assert small == [(1, "Nr rej. X"), (2, 'a, "quoted" b'), (3, "")]


def test_records_across_chunks_of_a_block(spark, monkeypatch):
    """A block is sorted in chunks, however many lines it has."""
    monkeypatch.setattr(csv_records, "_CHUNK_BITS", 3)
    folder = tempfile.mkdtemp(prefix="csv-chunks-")
    texts = [f"{i}" + "\n" * (i % 12) + "end" for i in range(300)]
    write(folder, "r.csv", "A\n" + "".join(f'"{t}"\n' for t in texts))
    lines = read_report_csv(spark, folder).lines
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == list(enumerate(texts, 1))


def test_wrong_width_rejects_whole_file(spark):
    # Made-up files; bad.csv is deliberately malformed (a two-field record).
    folder = tempfile.mkdtemp(prefix="csv-width-")
    write(folder, "good.csv", 'A\n"one"\n"two"\n')
    write(folder, "bad.csv", 'A\n"one"\n"two","three"\n"four"\n')
    result = read_report_csv(spark, folder)
    assert sorted({r.report_id for r in result.lines.collect()}) == ["good"]
    assert [r.report_id for r in result.rejected.collect()] == ["bad"]


def test_wide_files_keep_first_cell(spark):
    folder = tempfile.mkdtemp(prefix="csv-wide-")
    header = ",".join("ABCDEFGHIJKLMNO")
    rows = [
        '"Nr rej. Q1"' + "," * 14,
        "," * 14,
        '"Data 01-09-24","Kilometry","Stopy"' + "," * 12,
        ',"x"' + "," * 13,
        '"Razem 1,0 0 1 / 1 2 3,00 PLN"' + "," * 14,
    ]
    write(folder, "w1.csv", header + "\n" + "\n".join(rows) + "\n")
    write(folder, "w2.csv", header + "\n" + '"short","row"\n')
    result = read_report_csv(spark, folder, width=15)
    got = sorted((r.report_id, r.line_no, r.line) for r in result.lines.collect())
    assert got == [
        ("w1", 1, "Nr rej. Q1"),
        ("w1", 2, "Data 01-09-24"),
        ("w1", 3, None),
        ("w1", 4, "Razem 1,0 0 1 / 1 2 3,00 PLN"),
    ]
    assert [r.report_id for r in result.rejected.collect()] == ["w2"]


def plain_records(text: str) -> list[str]:
    """Records of a file, read from its start to its end."""
    out, record, inside = [], "", False
    for line in text.split("\n"):
        record += line
        inside ^= line.count('"') % 2 == 1
        if inside:
            record += "\n"
        else:
            out.append(record.removesuffix("\r"))
            record = ""
    return [r for r in out if r.strip()]


@pytest.mark.parametrize("block", [700, 1 << 20])
def test_line_breaks_in_quotes_at_every_place(spark, block):
    """Invented remarks with breaks, quotes and blank lines inside, cut into
    blocks at any place; the other file has no breaks."""
    rnd = random.Random(block)
    parts = ["\n", "\n\n", '""', ",", "\r\n", " ", "Razem 1,5", "é", "x" * 40, '\n""\n']
    records = ['"' + "".join(rnd.choices(parts, k=rnd.randint(0, 9))) + '"' + rnd.choice(["", "\r"]) for _ in range(400)]
    text = "A\n" + "".join(r + "\n" * rnd.choice([1, 1, 1, 2]) for r in records)
    folder = tempfile.mkdtemp(prefix="csv-breaks-")
    write(folder, "2024_03 +é.csv", text)
    write(folder, "plain.csv", "A\n" + "".join(f'"line {i}"\n\n' for i in range(400)))
    write(folder, "unclosed.csv", 'A\n"one"\n"two\nthree\n')
    options = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)
    try:
        read = read_report_csv(spark, folder)
        got, rejected = read.lines.collect(), read.rejected.collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    expected = [r[1:-1].replace('""', '"') for r in plain_records(text)[1:]]
    assert sorted((r.line_no, r.line) for r in got if r.report_id == "2024_03 +é") == [*enumerate(expected, 1)]
    assert sorted((r.line_no, r.line) for r in got if r.report_id == "plain") == [(i + 1, f"line {i}") for i in range(400)]
    assert [r.report_id for r in rejected] == ["unclosed"]


def test_files_without_a_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-bare-")
    write(folder, "a.csv", '"Nr rej. X"\n\n"Data 01-02-24"\n')
    assert sorted(tuple(r) for r in read_report_csv(spark, folder, header=False).lines.collect()) == [("a", 1, "Nr rej. X"), ("a", 2, "Data 01-02-24")]


def test_cells_are_parsed_once(spark):
    """Filters that use a line several times must not parse it each time."""
    folder = tempfile.mkdtemp(prefix="csv-once-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as out:
        out.write('"Nr rej. XY1"\n"Data 02-03-25"\n')
    lines = read_report_csv(spark, folder, header=False).lines
    found = lines.where("line like 'Data%' or line like 'Razem%' or line rlike 'Nr rej'").where("length(line) > 3")
    filters = [row for row in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in row]
    assert found.count() == 2
    assert filters and not any("from_csv" in row and "Data" in row for row in filters)
