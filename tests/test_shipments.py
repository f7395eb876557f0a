"""Shipment grammar cases and page splitting."""

from __future__ import annotations

from fleetledger.functions.shipments import SHIPMENT_FIELDS
from fleetledger.operators.shipments import extract_shipments, pages_to_lines

# Shipment rows here are made up for the tests.
BASE = "25100 Kielce 26600 Radom Magazyn 123456789012345 2,5 78 A1 3 450,5 / 520,0 1 120,50 10 4010"


def extract(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows = extract_shipments(df, ["line_no"]).collect()
    return {r.line_no: r for r in rows}


def test_base_line(spark):
    r = extract(spark, [BASE])[0]
    assert [r[f] for f in SHIPMENT_FIELDS] == [
        "25100", "Kielce", "26600", "Radom", "Magazyn", "123456789012345", "2,5", "78", "A1", "3",
        "450,5", "520,0", "120,50", "10", "4010",
    ]


def test_variants(spark):
    lines = [
        BASE.replace("Kielce", "Łódź"),
        BASE.replace("Magazyn", "Hurt Nowak"),
        BASE.replace("A1 3", "A1"),
        BASE.replace("25100", "25-100").replace("26600", "26-600"),
        BASE[: BASE.index("120,50") + len("120,50")],
        BASE.replace(" ", "\u00a0").replace("\u00a0/\u00a0", " / "),
        "prefix text " + BASE + " trailing",
        BASE.replace("123456789012345", "12345678901234"),
    ]
    got = extract(spark, lines)
    assert got[0].start_miasto == "Łódź"
    assert (got[1].stop_miasto, got[1].miejsce) == ("Radom Hurt", "Nowak")
    assert got[2].staw is None and got[2].stref == "A1"
    assert 3 not in got and 4 not in got and 7 not in got
    assert got[5].nr == "123456789012345" and got[5].start_kod == "25100"
    assert got[6].start_kod == "25100" and got[6].konto == "4010"


def test_pages_to_lines_keeps_empty_pieces(spark):
    pages = spark.createDataFrame(
        [("r", 1, "a\n\nb\n"), ("r", 2, None), ("r", 3, "x\r\ny")], "report_id string, page_no int, text string"
    )
    got = sorted((r.page_no, r.line_pos, r.line) for r in pages_to_lines(pages).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (3, 0, "x\r"), (3, 1, "y")]


def test_shipment_total_reconciliation_matches_brute_force(spark, tmp_path):
    from fleetledger.plans.shipment_jobs import shipment_total_reconciliation

    ship = "25100 Kielce 26600 Radom Magazyn 123456789012{:03d} {} 78 A1 3 450,5 / 520,0 1 120,50 10 4010"
    lines = [
        "Nr rej. AA100",
        "Data 01-03-25 KM Stopy",
        ship.format(1, "2,5"),
        ship.format(2, "1"),
        "Razem 3,5 0 100 / 120 3 50,00 PLN",
        "Data 02-03-25 KM Stopy",
        ship.format(3, "4,0"),
        "Razem 4,5 0 100 / 120 3 50,00 PLN",
        "Nr rej. BB200",
        "Data 03-03-25 KM Stopy",
        ship.format(4, "7"),
    ]
    rows = [("R1", i + 1, ln) for i, ln in enumerate(lines)]
    spark.createDataFrame(rows, "report_id string, line_no long, line string").write.parquet(
        str(tmp_path / "report_lines.parquet")
    )
    got = {
        (r.reg_number, r.date): (r.n_shipments, r.shipment_mpal, r.n_totals, r.total_mpal, r.mpal_gap)
        for r in shipment_total_reconciliation(spark, str(tmp_path)).collect()
    }
    assert got == {
        ("AA100", "01-03-25"): (2, 3.5, 1, 3.5, 0.0),
        ("AA100", "02-03-25"): (1, 4.0, 1, 4.5, 0.5),
        ("BB200", "03-03-25"): (1, 7.0, 0, None, None),
    }
