"""Report CSV files read into the ordered line table.

A report file is a CSV export with one record per line of the report, mostly
after a header record.  One-column files hold the line text; spreadsheet
(15-column) files hold the line's first cell in column ``A``.  File order
carries meaning: ``csv_records`` finds each record and its position, however
the file is cut into parts.  A file with any record of the wrong width is
rejected whole, and so is one whose quotes don't close.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.sources.csv_records import BLANK, parsed_fields, read_csv_records

_BAD = "_bad_record"


@dataclass(frozen=True)
class ReportFiles:
    """``lines``: ``report_id, line_no, line``; ``rejected``: ``report_id, file_name``."""

    lines: DataFrame
    rejected: DataFrame


def file_name(path: str | Column) -> Column:
    return F.substring_index(path, "/", -1)


def read_report_csv(spark: SparkSession, paths: str | list[str], *, width: int = 1, header: bool = True) -> ReportFiles:
    """Read report CSV files of ``width`` columns into ordered lines.

    ``report_id`` is the file name without its final ``.csv``.  For one column
    the record text is the line; for more columns the first cell is the line
    (null when empty) and records whose cells are all empty are skipped.
    ``line_no`` is the 1-based position among the kept records; with ``header``
    the first one is the column names and no line.
    """
    empty_cells = rf'\A(""|)(,(""|)){{{width - 1}}}\r?\z'
    found = read_csv_records(spark, paths, skip=BLANK if width == 1 else f"{BLANK}|{empty_cells}")
    names = string.ascii_lowercase[:width]
    schema = ", ".join(f"{name} string" for name in [*names, _BAD])
    # Unpacked from a list of one, the cells are parsed once.  Later filters would
    # otherwise be moved below the parsing, and parse again for each use of a cell.
    parsed = found.records.select("path", "record_no", F.inline(F.array(parsed_fields("record", schema, _BAD))))
    wrong = parsed.where(F.col(_BAD).isNotNull()).select("path").unionByName(found.unclosed).distinct()
    named = F.regexp_replace(file_name("path"), r"\.csv\z", "").alias("report_id")
    line = F.col("a") if width == 1 else F.nullif(F.col("a"), F.lit(""))
    first = 1 if header else 0
    lines = parsed.where(F.col("record_no") > first).join(wrong, "path", "left_anti")
    return ReportFiles(
        lines=lines.select(named, (F.col("record_no") - first).alias("line_no"), line.alias("line")),
        rejected=wrong.select(named, file_name("path").alias("file_name")),
    )


def read_line_archive(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``record_no, delivery_id, line_no, line`` of an archive of delivered
    lines: CSV files with these columns after the first, and a header record.

    ``record_no`` is the position in the file, from 1 after the header.  ``line``
    is the exact text, with its line breaks; an empty field is null.
    """
    fields = parsed_fields("record", f"delivery_id long, line_no long, line string, {_BAD} string", _BAD)
    rows = read_csv_records(spark, paths).records.where("record_no > 1").select((F.col("record_no") - 1).alias("record_no"), fields.alias("r"))
    return rows.select("record_no", "r.delivery_id", "r.line_no", F.nullif("r.line", F.lit("")).alias("line"))
