"""Report folders whose files the tasks write themselves."""

from __future__ import annotations

import os
import tempfile

from fleetledger.plans import bundle as B
from fleetledger.plans.records import build_records
from fleetledger.sinks.files import read_by_report
from fleetledger.sinks.partitions import write_partitions

from test_report_rules import SAMPLE, report

# Made-up report names with characters that folder names escape.
NAMES = ["a b", "x=1/2", "50%", 'q"[1]:é', "", None]


def files(folder: str) -> dict[str, list[str]]:
    return {os.path.relpath(at, folder): names for at, _, names in os.walk(folder) if "=" in os.path.basename(at) and names}


def test_same_folders_and_rows_as_sparks_writer(spark):
    rows = [(name, "v", i, None if i % 3 == 0 else f"{i}ł", i / 7) for name in NAMES for i in range(50)]
    df = spark.createDataFrame(rows, "report_id string, version string, n long, line string, mpal double").repartition(3, "report_id")
    own, usual = (f"{tempfile.mkdtemp(prefix='partitions-')}/t" for _ in range(2))
    keys = ["version", "report_id"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        write_partitions(df.sortWithinPartitions(*keys), own, keys)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    df.write.partitionBy(*keys).parquet(usual)
    assert set(files(own)) == set(files(usual))
    told = [sorted(map(tuple, spark.read.schema(df.schema).parquet(p).select(*df.columns).collect()), key=str) for p in (own, usual)]
    assert told[0] == told[1] and len(told[0]) == len(rows)


def test_lines_of_text_keep_their_order(spark):
    out = f"{tempfile.mkdtemp(prefix='partitions-')}/t"
    rows = [(name, f"{name} {i:03} é") for name in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "report_id string, value string").repartition("report_id").sortWithinPartitions("report_id", "value")
    write_partitions(df, out, ["report_id"], "text")
    for name in ("a", "b"):
        (file,) = files(out)[f"report_id={name}"]
        with open(f"{out}/report_id={name}/{file}", encoding="utf-8") as text:
            assert text.read() == "".join(f"{v}\n" for n, v in rows if n == name)


def test_report_tables_have_one_plain_file_each(spark):
    """Checksum files show that files came through Hadoop's local file system,
    which starts processes for each of them."""
    out = tempfile.mkdtemp(prefix="partitions-bundle-")
    B.write_bundle(spark, build_records(report(spark, SAMPLE, "A").unionByName(report(spark, SAMPLE, "B"))), out)
    found = {at: names for at, names in files(out).items() if "report_id=" in at}
    assert len(found) == 2 * (1 + len(B.SHEETS))
    assert all(len(names) == 1 and not names[0].startswith(".") for names in found.values())


def test_folders_are_listed_by_few_tasks(spark):
    out = f"{tempfile.mkdtemp(prefix='partitions-')}/t"
    df = spark.range(100).selectExpr("cast(id as string) report_id", "id n").coalesce(1).sortWithinPartitions("report_id")
    write_partitions(df, out, ["report_id"])
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.sparkContext.setJobGroup("listing", "")
    found = read_by_report(spark, out, df.schema)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert found.count() == 100 and spark.conf.get(name) == before
