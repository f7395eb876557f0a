"""Forward fill and keep-first against brute-force Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetledger.operators.ordered import forward_fill, keep_first, positions


def brute_fill(rows, strictly_before=False):
    """rows: (report, line_no, a, b) with unique (report, line_no)."""
    out = {}
    by_report = {}
    for r in rows:
        by_report.setdefault(r[0], []).append(r)
    for rep, rs in by_report.items():
        rs.sort(key=lambda r: r[1])
        last = [None, None]
        for r in rs:
            if strictly_before:
                out[(rep, r[1])] = tuple(last)
            for i in (0, 1):
                if r[2 + i] is not None:
                    last[i] = r[2 + i]
            if not strictly_before:
                out[(rep, r[1])] = tuple(last)
    return out


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        rep = rnd.choice(["a", "b", "c"])
        line_no = rnd.randrange(0, 2000)
        if (rep, line_no) in seen:
            continue
        seen.add((rep, line_no))
        va = rnd.choice([None, None, None, f"v{rnd.randrange(9)}"])
        vb = rnd.choice([None, None, "", f"d{rnd.randrange(9)}"])
        rows.append((rep, line_no, va, vb))
    return rows


SCHEMA = "report_id string, line_no long, a string, b string"


@pytest.mark.parametrize("chunk_width", [1, 7, 64, 1 << 16])
@pytest.mark.parametrize("strict", [False, True])
def test_forward_fill_matches_brute_force(spark, chunk_width, strict):
    rows = random_rows(chunk_width + strict)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Copies of some rows must not change anything.
    df = df.unionByName(df.sample(fraction=0.1, seed=3))
    got = forward_fill(df, ["a", "b"], chunk_width=chunk_width, strictly_before=strict).collect()
    expected = brute_fill(rows, strictly_before=strict)
    assert len(got) == len(rows)
    assert {(r.report_id, r.line_no): (r.a, r.b) for r in got} == expected


def test_keep_first_matches_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("xy"), i, rnd.choice(["k1", "k2", "k3", "hot", "hot", "hot"]), f"t{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "report_id string, line_no long, key string, payload string")
    got = keep_first(df, ["report_id", "key"], carry=["payload"], copies_col="n").collect()
    first, count = {}, {}
    for rep, ln, key, pay in rows:
        k = (rep, key)
        count[k] = count.get(k, 0) + 1
        if k not in first or ln < first[k][0]:
            first[k] = (ln, pay)
    assert {(r.report_id, r.key): (r.line_no, r.payload) for r in got} == first
    assert {(r.report_id, r.key): r.n for r in got} == count


def test_positions_match_brute_force(spark):
    rnd = random.Random(7)
    # One dominant group plus small ones, with odd keys (leading space, case).
    rows = [("big", f"k{i:05d}") for i in rnd.sample(range(100000), 3000)]
    rows += [(f"r{g}", k) for g in range(20) for k in {" a", "A", "a", f"z{g}", "Ż"}]
    df = spark.createDataFrame(rows, "report_id string, reg_number string").repartition(6)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.report_id, r.reg_number): r.pos for r in positions(df, ["report_id"], ["reg_number"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    expected = {}
    for rep in {r[0] for r in rows}:
        keys = sorted(k for r, k in rows if r == rep)
        expected.update({(rep, k): i + 1 for i, k in enumerate(keys)})
    assert got == expected


def test_positions_with_payload_over_many_partitions(spark):
    n = 300_000
    keys = F.format_string("%07d", F.pmod(F.col("id") * 7919, F.lit(n)))
    df = spark.range(0, n, 1, 16).select(
        F.lit("r").alias("report_id"), keys.alias("reg_number"), F.rand(1).alias("mpal"), F.col("id").alias("stops")
    )
    out = positions(df, ["report_id"], ["reg_number"])
    assert out.filter(F.col("pos") != F.col("reg_number").cast("int") + 1).count() == 0
    assert out.select("pos").distinct().count() == n
