"""Approximate jobs within their stated bounds, and plan shape checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetledger.operators import reports as R
from fleetledger.plans import jobs
from fleetledger.plans.records import build_records
from fleetledger.sources import tables

from support import sf_dir


@pytest.fixture(scope="module")
def records(spark):
    return build_records(tables.report_lines(spark, sf_dir("sf0.01"))).records.cache()


def test_distinct_vehicles_within_five_percent(records):
    history = R.vehicle_month_history(records)
    exact = {r.month: r.n for r in history.groupBy("month").agg(F.countDistinct("reg_number").alias("n")).collect()}
    approx = {r.month: r.n_vehicles for r in R.approx_distinct_vehicles_per_month(history).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_stop_quantiles_within_rank_bound(records):
    daily = R.daily_stops(records)
    values = {}
    for r in daily.collect():
        values.setdefault(r.report_id, []).append(r.stops)
    got = {r.report_id: (r.p50, r.p90) for r in R.approx_daily_stops_quantiles(daily).collect()}
    assert got.keys() == values.keys()
    for rep, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[rep]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (rep, q, est)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["vehicle_summary", "completeness_check", "stops_matrix", "report_overview"])
def test_no_python_and_no_global_window(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_pushes_marker_filter_and_prunes(spark):
    plan = _plan(jobs.vehicle_summary(spark, sf_dir("sf0.001")))
    assert "StringContains(line,Nr rej)" in plan
    assert "ReadSchema: struct<report_id:string,line_no:bigint,line:string>" in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.manifest_resends(spark, sf_dir("sf0.001"))
    assert "ReadSchema: struct<file_id:bigint,file_name:string,arrived_at:" in _plan(df)
