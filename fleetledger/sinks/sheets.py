"""Report grids as spreadsheet-like files: one CSV file per report and grid.

The first record of a sheet holds its column labels, each further one a row
label and that row's cells.  Every sheet has the columns of its own report, which
a table of all reports could not have.  Rows are put together by many tasks, also
those of one report; only their finished text meets in the task that writes the
file.  Sheets are versioned like the other report tables (``plans.bundle``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators import reports as R
from fleetledger.plans.bundle import commit_version, latest_versions
from fleetledger.sinks.partitions import write_partitions
from fleetledger.sources.csv_records import quoted, read_csv_records, split_fields


def sheet_rows(grid: DataFrame, sheet: str, row: Column, column: str, value: str) -> DataFrame:
    """``report_id, sheet, row_label, col_labels, cells`` of a full grid; labels
    ascend by code point."""
    cells = F.array_sort(F.collect_list(F.struct(F.col(column).alias("label"), F.col(value).cast("double").alias("value"))))
    rows = grid.groupBy("report_id", row.alias("row_label")).agg(cells.alias("cells"))
    return rows.select("report_id", F.lit(sheet).alias("sheet"), "row_label", F.col("cells.label").alias("col_labels"), F.col("cells.value").alias("cells"))


def grid_sheets(records: DataFrame) -> DataFrame:
    """Rows of the three grids of every report: quantity by date and vehicle,
    stops by day and vehicle, number of totals by vehicle and date."""
    sheets = [
        sheet_rows(R.mpal_matrix(records), "mpal", F.col("date"), "reg_number", "mpal"),
        sheet_rows(R.stops_matrix(records), "stops", F.date_format("day", "yyyy-MM-dd"), "reg_number", "stops"),
        sheet_rows(R.count_matrix(records), "del_rec", F.col("reg_number"), "date", "n_totals"),
    ]
    return reduce(DataFrame.unionByName, sheets)


def write_sheets(spark: SparkSession, rows: DataFrame, reports: DataFrame, out_dir: str) -> None:
    """Write the sheets in ``rows``; they replace all earlier ones of ``reports``
    (``report_id``), also where a report has fewer grids than before."""
    version = uuid.uuid4().hex
    keys = ["sheet", "version", "report_id"]
    named = rows.withColumn("version", F.lit(version))
    # Every row has the same labels; those of the first row become the heading.
    heads = named.groupBy(*keys).agg(F.min_by("col_labels", "row_label").alias("labels")).select(
        *keys, F.lit(None).cast("string").alias("row_label"), F.concat_ws(",", F.lit('""'), F.transform("labels", quoted)).alias("value")
    )
    lines = named.select(*keys, "row_label", F.concat_ws(",", quoted(F.col("row_label")), F.col("cells").cast("array<string>")).alias("value"))
    ordered = lines.unionByName(heads).repartition("sheet", "report_id").sortWithinPartitions(*keys, F.asc_nulls_first("row_label"))
    write_partitions(ordered.select(*keys, "value"), f"{out_dir}/grids", keys, "text")
    commit_version(spark, out_dir, reports, version)


def read_sheets(spark: SparkSession, out_dir: str) -> DataFrame:
    """``report_id, sheet, row_label, pos, col_labels, cells`` of all sheets as
    they stand; ``pos`` counts the rows of a sheet from 1."""
    records = read_csv_records(spark, f"{out_dir}/grids").records

    def level(name: str) -> Column:
        return F.url_decode(F.replace(F.regexp_extract("path", f"/{name}=([^/]*)/", 1), F.lit("+"), F.lit("%2B"))).alias(name)

    told = records.withColumn("fields", split_fields("record")).select(
        "path", level("sheet"), level("version"), level("report_id"), "record_no", F.get("fields", 0).alias("row_label"), F.slice("fields", 2, F.size("fields") - 1).alias("rest")
    )
    told = told.join(latest_versions(spark, out_dir), ["report_id", "version"], "left_semi")
    heads = told.where("record_no = 1").select("path", F.col("rest").alias("col_labels"))
    rows = told.where("record_no > 1").join(heads, "path")
    return rows.select("report_id", "sheet", "row_label", (F.col("record_no") - 1).cast("int").alias("pos"), "col_labels", F.col("rest").cast("array<double>").alias("cells"))
