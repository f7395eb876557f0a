"""Report rules on small hand-built reports.

The first group checks single rules; the edge-case report exercises every one
that is easy to get wrong.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetledger.functions import measures as M
from fleetledger.functions import text as T
from fleetledger.layout import DEFAULT_LAYOUT
from fleetledger.operators import reports as R
from fleetledger.plans.records import build_records, kept_totals

# Report lines below are made up for these tests, including the malformed
# totals used to trigger withholding.
SAMPLE = [
    "Rozliczenie miesięczne",
    "Nr rej. GD 5T61",
    "Data 07-11-24 Kilometry Stopy",
    "80100 Gdańsk 81300 Gdynia Port",
    "Razem 3,25 0 118 / 126 7 212,00 PLN",
    "Razem 0,75 0 12 / 12 1 18,40 PLN",
    "Data 08-11-24 Kilometry Stopy",
    "Razem 12 0 64 / 70 2 99,99 PLN",
]

EDGE = [
    "Razem 9,9 0 1 / 1 9 1,00 PLN",
    "Nr rej. AA100",
    "Data 01-03-25 KM Stopy",
    "25100 Kielce 26600 Radom",
    "Razem 10,5 0 100 / 120 3 50,00 PLN",
    "Razem 10,5 0 100 / 120 3 50,00 PLN",
    "Razem 2,0 0 40 / 45 1 20,00 PLN",
    "Data 13-03-25 KM Stopy",
    "Razem 7 0 70 / 80 2 30,00 PLN",
    "Razem 1,0 0 5",
    "Nr rej. BB200",
    "Razem 4,5 0 10 / 12 5 15,00 PLN",
    "Data wydruku",
    "Razem 9,9 0 1 / 1 9 1,00 PLN",
    "Razem 0,6 0 3 / 4 1 2,00 PLN",
    "Data 02-04-25 KM Stopy",
    "Razem 7 0 70 / 80 2 30,00 PLN",
    "Suma Razem 99",
    "Razem 1,5 0 8 / 9 1 4,00 PLN",
]


def report(spark, lines, report_id="R1", start=1):
    rows = [(report_id, start + i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "report_id string, line_no long, line string")


def one(df, col):
    return [r[col] for r in df.collect()]


def test_strip_vehicle_marker(spark):
    cases = {"Nr rej. Q Nr rej. ": "Q ", "  Nr rej. X": "  Nr rej. X", "Nr rej.X": "Nr rej.X", "Nr rej. ": "", "Uwagi": "Uwagi"}
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    assert {r.line: r.s for r in df.select("line", T.strip_vehicle_marker("line").alias("s")).collect()} == cases


def test_marker_lines_hold_a_marker_word(spark):
    others = ["razem 1", "DATA 1", None, "Data", "Rozliczenie miesięczne", "80100 Gdańsk 81300 Gdynia Port"]
    kept = report(spark, [*SAMPLE, *others, "Nr rejestracyjny", "w Razem"]).where(T.is_marker_line("line"))
    assert not set(one(kept, "line")) & set(others)
    assert kept.count() == 8


def test_vehicle_key(spark):
    named = {
        "Nr rej. GD 5T61": "GD 5T61", "Data 07-11-24": None, "  Razem 1": "  Razem 1", "Suma Razem 9": "Suma Razem 9",
        "Nr rej. ": None, "Nr rej. Razem 5": None, "Data 1\nrest": "\nrest",
    }
    df = spark.createDataFrame([(line,) for line in named], "line string")
    assert {r.line: r.v for r in df.select("line", T.vehicle_key("line").alias("v")).collect()} == named


def test_dates(spark):
    df = spark.createDataFrame(
        [("Data 03-03-25 KM",), ("Data 2024-09-02",), ("Data wydruku 2024-10-03 12:41",), ("Data wydruku",), ("Razem 03-03-25",)],
        "line string",
    )
    got = one(df.select(T.section_date("line").alias("d")), "d")
    assert got == ["03-03-25", "24-09-02", "24-10-03", None, None]
    wide = DEFAULT_LAYOUT.with_options(date_rule="whole_cell")
    got = one(df.select(T.section_date("line", wide).alias("d")), "d")
    assert got == ["03-03-25 KM", "2024-09-02", "wydruku 2024-10-03 12:41", "wydruku", None]


def test_whole_cell_date_trims_unicode_space(spark):
    wide = DEFAULT_LAYOUT.with_options(date_rule="whole_cell")
    df = spark.createDataFrame([("Data 2025-11-07\t",), ("Data   ",)], "line string")
    assert one(df.select(T.section_date("line", wide).alias("d")), "d") == ["2025-11-07", None]


def test_tokens_and_measures(spark):
    df = spark.createDataFrame([(SAMPLE[4],), ("Razem",), ("Razem  1,0 0 1 / 1 2",)], "line string")
    toks = df.select(T.total_tokens("line").alias("t"))
    rows = toks.select(T.pick_token("t", 1).alias("m"), T.pick_token("t", 6).alias("s")).collect()
    assert (rows[0].m, rows[0].s) == ("3,25", "7")
    assert (rows[1].m, rows[1].s) == (None, None)
    assert (rows[2].m, rows[2].s) == ("", "1")


def test_parse_measures(spark):
    df = spark.createDataFrame(
        [("0,25", "12"), ("118", "0"), ("7", "4,0"), ("nan", "1"), ("1e3", "1"), ("", "1"), ("1,2,3", "1")],
        "m string, s string",
    )
    rows = df.select(
        M.as_double(M.parse_mpal("m")).alias("mpal"), M.parse_stops("s").alias("stops"), M.reject_reason("m", "s").alias("why")
    ).collect()
    assert (rows[0].mpal, rows[0].stops, rows[0].why) == (0.25, 12, None)
    assert (rows[1].mpal, rows[1].stops) == (118.0, 0)
    assert (rows[2].mpal, rows[2].stops, rows[2].why) == (7.0, None, "stops")
    assert [r.why for r in rows[3:]] == ["mpal"] * 4


def test_quantities_of_any_length(spark):
    long = "9" * 27
    df = spark.createDataFrame([(long,), ("0,0000000000001",), ("4\r",), ("0,1",), ("0,2",)], "m string")
    parsed = df.select("m", M.parse_mpal("m").alias("q"))
    assert one(parsed, "q") == [float(long), 1e-13, None, 0.1, 0.2]
    assert one(parsed.where("m in ('0,1', '0,2')").select(M.total("q").alias("t")), "t") == [0.3]
    assert one(parsed.select(M.total("q").alias("t")), "t") == [float(long)]


def test_count_colors(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (-1,)], "n long")
    assert one(df.select(M.count_color("n").alias("c")), "c") == ["orange", "red", "green", "blue", "white"]


def test_sample_summary(spark):
    summary = R.vehicle_summary(build_records(report(spark, SAMPLE)).records)
    got = sorted((r.reg_number, r.mpal, r.stops) for r in summary.collect())
    assert got == [("GD 5T61", 16.0, 10)]


# --- the edge-case report ------------------------------------------------------


@pytest.fixture(scope="module")
def edge_records(spark):
    return build_records(report(spark, EDGE)).records.cache()


def test_edge_daily_table(edge_records):
    daily = R.vehicle_day_records(edge_records).collect()
    got = sorted((r.reg_number, r.date, r.mpal, r.stops, r.n_totals, tuple(r.mpal_list)) for r in daily)
    assert got == [
        ("AA100", "01-03-25", 12.5, 4, 2, (10.5, 2.0)),
        ("AA100", "13-03-25", 7.0, 2, 1, (7.0,)),
        ("BB200", "13-03-25", 15.0, 15, 3, (4.5, 9.9, 0.6)),
        ("Suma Razem 99", "02-04-25", 1.5, 1, 1, (1.5,)),
    ]


def test_edge_summary_and_grids(edge_records):
    summary = sorted((r.reg_number, r.mpal, r.stops) for r in R.vehicle_summary(edge_records).collect())
    assert summary == [("AA100", 19.5, 6), ("BB200", 15.0, 15), ("Suma Razem 99", 1.5, 1)]
    mpal = R.mpal_matrix(edge_records).collect()
    assert len(mpal) == 9 and sum(1 for r in mpal if r.mpal == 0) == 5
    stops = R.stops_matrix(edge_records).collect()
    assert len(stops) == 9
    assert sorted({r.day for r in stops}) == [dt.date(2025, 1, 3), dt.date(2025, 2, 4), dt.date(2025, 3, 13)]
    check = R.completeness_check(edge_records).collect()
    colors = sorted(r.color for r in check)
    assert colors == ["blue", "green", "orange", "orange", "orange", "orange", "orange", "red", "red"]


def test_edge_calendar(edge_records):
    cal = R.calendar_fill(R.stops_matrix(edge_records), dt.date(2025, 3, 12), dt.date(2025, 3, 14)).collect()
    assert len(cal) == 9
    nonzero = sorted((r.reg_number, r.day, r.stops) for r in cal if r.stops)
    assert nonzero == [("AA100", dt.date(2025, 3, 13), 2), ("BB200", dt.date(2025, 3, 13), 15)]


def test_edge_dedup_within_vehicle_day(spark):
    layout = DEFAULT_LAYOUT.with_options(dedup_scope="vehicle_day")
    records = build_records(report(spark, EDGE), layout).records
    got = {r.reg_number: (r.mpal, r.stops) for r in R.vehicle_summary(records).collect()}
    assert got["BB200"] == (22.0, 17)


def test_edge_strict_markers(spark):
    layout = DEFAULT_LAYOUT.with_options(strict_markers=True)
    records = build_records(report(spark, EDGE), layout).records
    got = {r.reg_number for r in R.vehicle_summary(records).collect()}
    assert got == {"AA100", "BB200"}


def test_reports_do_not_affect_each_other(spark):
    both = report(spark, EDGE, "A").unionByName(report(spark, EDGE, "B", start=500))
    summary = R.vehicle_summary(build_records(both).records).collect()
    per = {}
    for r in summary:
        per.setdefault(r.report_id, set()).add((r.reg_number, r.mpal, r.stops))
    assert per["A"] == per["B"] and len(per["A"]) == 3


def test_copies_and_order_do_not_matter(spark):
    lines = report(spark, EDGE)
    shuffled = lines.unionByName(lines.where(F.col("line_no") % 3 == 0)).repartition(7)
    a = sorted(tuple(r) for r in build_records(lines).records.collect())
    b = sorted(tuple(r) for r in build_records(shuffled).records.collect())
    assert a == b


@pytest.mark.parametrize(
    "bad, reason",
    [
        ("Razem abc 0 1 / 1 2", "mpal"),
        ("Razem 1,0 0 1 / 1 4,0", "stops"),
        ("Razem  1,0 0 1 / 1 2", "mpal"),
    ],
)
def test_bad_total_withholds_report(spark, bad, reason):
    lines = report(spark, EDGE + [bad]).unionByName(report(spark, SAMPLE, "OK"))
    result = build_records(lines)
    assert {r.report_id for r in result.records.collect()} == {"OK"}
    rejects = result.rejects.collect()
    assert [(r.report_id, r.line_no, r.reason) for r in rejects] == [("R1", len(EDGE) + 1, reason)]


def test_keep_first_counts_copies(spark):
    kept = kept_totals(report(spark, EDGE)).collect()
    copies = {r.line_no: r.copies for r in kept}
    assert copies[5] == 2 and copies[9] == 2 and 6 not in copies and 17 not in copies
