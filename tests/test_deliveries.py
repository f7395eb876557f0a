"""Recurring deliveries: the same results however they arrive in batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fleetledger.operators import corrections as C
from fleetledger.operators.ordered import sequence_keys
from fleetledger.plans import bundle as B
from fleetledger.streaming import deliveries as D

DAY = dt.datetime(2025, 3, 10, 12)


def text(*totals: str, plate: str = "XY1") -> list[str | None]:
    return [f"Nr rej. {plate}", "Data 03-02-25", None, *[f"Razem {t} 0 4 / 5 2 10,50 PLN" for t in totals]]


# Invented deliveries: report, days after the first, lines.
DELIVERIES = [
    ("2025_02_a", 0, text("1,5", "2,5")),
    ("2025_02_b", 0, text("4", plate="QZ7")),
    ("2025_02_a", 1, text("1,5", "2,5")),  # sent again as it was
    ("2025_02_a", 2, text("1,5", "3")),  # corrected before the month is closed
    ("2025_02_a", 3, []),
    ("2025_02_b", 6, text("4", "abc", plate="QZ7")),  # a corrupted total
    ("2025_02_b", 7, text("4", "abc", plate="QZ7")),
    ("2025_02_a", 8, text("1,5", plate="ZZ9")),  # corrected afterwards, another vehicle
    ("2025_02_b", 9, text("4", plate="QZ7")),
    ("monthless", 9, text("7")),
]
EXPECTED = [
    ("processed", 2, False), ("processed", 1, False), ("unchanged", 0, False), ("processed", 2, False), ("empty", 0, False),
    ("failed", 0, False), ("unchanged", 0, False), ("processed", 1, True), ("processed", 1, True), ("processed", 1, True),
]


@pytest.mark.parametrize("batch", [3, 10])
def test_outcomes_and_totals_do_not_depend_on_batches(spark, batch):
    inbox, out = tempfile.mkdtemp(prefix="deliveries-"), tempfile.mkdtemp(prefix="deliveries-out-")
    rows = [(n, name, DAY + dt.timedelta(days=days)) for n, (name, days, _) in enumerate(DELIVERIES)]
    # Other line numbers each time; only the order of lines matters.
    lines = spark.createDataFrame([(n, k * (n + 1), line) for n, (_, _, ls) in enumerate(DELIVERIES) for k, line in enumerate(ls)], "delivery_id long, line_no long, line string")

    def load(wanted):
        return lines.join(wanted, "delivery_id", "left_semi")

    def run():
        stream = spark.readStream.schema(D.DELIVERY_SCHEMA).parquet(inbox)
        D.run_deliveries(stream, load, out, monthly=True).awaitTermination()

    for at in range(0, len(rows), batch):
        part = spark.createDataFrame(rows[at : at + batch], D.DELIVERY_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(inbox)
        run()
    run()  # nothing new
    outcomes = D.read_outcomes(spark, out)
    found = {r.delivery_id: (r.status, r.n_records, r.in_force) for r in D.delivery_outcomes(outcomes).collect()}
    assert [found[n] for n in range(len(rows))] == EXPECTED
    totals = {tuple(r) for r in D.read_fleet_totals(spark, out).collect()}
    assert totals == {("2025_02", "ZZ9", 1, 1.5, 2), ("2025_02", "QZ7", 1, 4.0, 2), ("monthle", "XY1", 1, 7.0, 2)}
    assert {(r.report_id, r.mpal) for r in B.read_records(spark, f"{out}/bundle").collect()} == {("2025_02_a", 1.5), ("2025_02_b", 4.0), ("monthless", 7.0)}
    days = D.read_vehicle_days(spark, out)
    changes = {tuple(r) for r in C.correction_changes(outcomes, days).collect()}
    assert changes == {
        (3, 0, "2025_02_a", "XY1", "03-02-25", 4.0, 4.5, 4, 4, 21.0, 21.0),
        (7, 3, "2025_02_a", "XY1", "03-02-25", 4.5, None, 4, None, 21.0, None),
        (7, 3, "2025_02_a", "ZZ9", "03-02-25", None, 1.5, None, 2, None, 10.5),
    }
    closed = {tuple(r) for r in C.month_close_adjustments(outcomes, days).collect()}
    assert closed == {("2025_02_a", 3, 7, 21.0, 10.5, -10.5), ("2025_02_b", 1, 8, 10.5, 10.5, 0.0)}
    exactly = {tuple(r)[:2] for r in C.month_close_adjustments(outcomes.withColumn("arrived_at", outcomes.arrived_at - dt.timedelta(hours=12)), days, close_day=10).collect()}
    assert exactly == {("2025_02_a", None), ("2025_02_b", None)}


def test_content_keys_tell_order_and_nulls(spark):
    groups = [["a", "b"], ["b", "a"], ["a", "b"], ["a", None, "b"], ["a", "", "b"], [None], [""], ["a", "b", "b"]]
    rows = [(g, 10 * g + n, value) for g, values in enumerate(groups) for n, value in enumerate(values)]
    keys = {r.g: r.content for r in sequence_keys(spark.createDataFrame(rows, "g long, n long, v string"), ["g"], ["n"], "v").collect()}
    assert keys[0] == keys[2] and len(set(keys.values())) == len(groups) - 1


def test_a_stopped_batch_is_done_again(spark, monkeypatch):
    """The first attempt stops before the outcomes are written."""
    inbox, out = tempfile.mkdtemp(prefix="deliveries-stop-"), tempfile.mkdtemp(prefix="deliveries-stop-out-")
    spark.createDataFrame([(1, "2025_02_a", DAY)], D.DELIVERY_SCHEMA).write.parquet(os.path.join(inbox, "log"))
    lines = spark.createDataFrame([(1, n, line) for n, line in enumerate(text("1,5"))], "delivery_id long, line_no long, line string")

    def run():
        stream = spark.readStream.schema(D.DELIVERY_SCHEMA).parquet(os.path.join(inbox, "log"))
        D.run_deliveries(stream, lambda wanted: lines.join(wanted, "delivery_id", "left_semi"), out, monthly=True).awaitTermination()

    update = D.DeliveryProcessor._update_months

    def stopping(self, *args):
        update(self, *args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(D.DeliveryProcessor, "_update_months", stopping)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    assert [tuple(r) for r in D.read_fleet_totals(spark, out).collect()] == [("2025_02", "XY1", 1, 1.5, 2)]
    assert D.read_vehicle_days(spark, out).count() == B.read_records(spark, f"{out}/bundle").count() == 1
