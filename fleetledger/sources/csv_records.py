"""CSV records with their positions, from files that are read in parts.

A record can hold line breaks inside quotes, and a file is cut into blocks at
any place, also inside quotes.  Whether a line starts inside a quoted field
depends on how many quotes come before it in the file, which no reader of a
single block knows.  So each block is summed up first, by its number of quotes,
and the small table of blocks tells where every block begins:

* Lines are numbered in the scan itself, where they come in file order, and
  written once.  All counts are taken from the written lines, so they hold
  together even when executors are lost in between.
* In a file whose lines all have an even number of quotes, each line that isn't
  blank is a record, and its position is its number within the block plus the
  records of earlier blocks.
* The lines of other files are dealt out by chunks of a block.  The quotes before
  a line tell if it continues a record, and the pieces of a record are put
  together, wherever the chunks end.

No group that is sorted holds more than one chunk, or one record.  Quotes must
only stand in quoted fields, doubled, as CSV writers put them.  A file whose last
quote isn't closed has no records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.session import few_listing_tasks, run_folder
from fleetledger.sinks.files import stage

BLANK = r"\A[\x00-\x20]*\z"
_CHUNK = ["path", "block", "chunk"]
_CHUNK_BITS = 16  # at most 65,536 lines are sorted together


@dataclass(frozen=True)
class CsvRecords:
    """``records``: ``path, record_no, record`` (text without its line end, from
    1 in each file); ``unclosed``: ``path`` of files that end inside quotes."""

    records: DataFrame
    unclosed: DataFrame


def _scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines up to each line feed, with file, block and number of quotes."""
    with few_listing_tasks(spark):
        lines = spark.read.option("lineSep", "\n").text(paths)
    text = F.col("value")
    return lines.select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        text.alias("line"),
        (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"),
    )


def _numbered(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Lines with ``id``, ascending within a block, and the chunk of the block
    that each is in, written once."""
    numbered = stage(spark, lines.withColumn("id", F.monotonically_increasing_id()), run_folder(spark, "stage/csv_lines"))
    return numbered.withColumn("chunk", F.shiftright("id", _CHUNK_BITS))


def _earlier(column: str) -> Column:
    """Sum over the earlier chunks of the file."""
    order = Window.partitionBy("path").orderBy("block", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(order), F.lit(0))


def _lines_as_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    places = blocks.select(*_CHUNK, (_earlier("n") - F.col("first") + 1).alias("shift"))
    return lines.join(places, _CHUNK).select("path", (F.col("id") + F.col("shift")).alias("record_no"), F.col("line").alias("record"))


def _joined_lines(lines: DataFrame, skip: str) -> DataFrame:
    """Records of files in which some go over several lines."""
    before = Window.partitionBy(*_CHUNK).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    begins = lines.groupBy(*_CHUNK).agg(F.sum("quotes").alias("n")).select(*_CHUNK, _earlier("n").alias("earlier"))
    quotes_before = F.col("earlier") + F.coalesce(F.sum("quotes").over(before), F.lit(0))
    told = lines.join(begins, _CHUNK).withColumn("inside", quotes_before % 2 == 1)
    told = told.where(F.col("inside") | ~F.col("line").rlike(skip))
    told = told.withColumn("ends", (F.col("inside") == (F.col("quotes") % 2 == 1)).cast("int"))
    told = told.withColumn("nth", F.coalesce(F.sum("ends").over(before), F.lit(0)))
    ended = told.groupBy(*_CHUNK).agg(F.sum("ends").alias("n")).select(*_CHUNK, _earlier("n").alias("shift"))
    pieces = told.join(ended, _CHUNK).withColumn("record_no", F.col("nth") + F.col("shift") + 1)
    alone = ~F.col("inside") & (F.col("ends") == 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "id", "line")))
    several = pieces.where(~alone).groupBy("path", "record_no").agg(F.array_join(parts["line"], "\n").alias("record"))
    return pieces.where(alone).select("path", "record_no", F.col("line").alias("record")).unionByName(several)


def read_csv_records(spark: SparkSession, paths: str | list[str], *, skip: str = BLANK) -> CsvRecords:
    """Records of CSV files in file order; lines outside quotes that match the
    pattern ``skip`` are no records."""
    lines = _numbered(spark, _scan(spark, paths).where(~F.col("line").rlike(skip)))
    blocks = lines.groupBy(*_CHUNK).agg(F.min("id").alias("first"), F.count("*").alias("n"), F.sum("quotes").alias("quotes"), F.count_if(F.col("quotes") % 2 == 1).alias("odd"))
    blocks = stage(spark, blocks, run_folder(spark, "stage/csv_blocks"))
    files = blocks.groupBy("path").agg(F.sum("odd").alias("odd"), (F.sum("quotes") % 2 == 1).alias("unclosed"))
    broken = files.where("odd > 0")
    records = _lines_as_records(lines.join(broken, "path", "left_anti"), blocks)
    if not broken.isEmpty():
        # Here blank lines may be text, so these files are read once more.
        whole = _numbered(spark, _scan(spark, paths).join(broken.where("not unclosed"), "path", "left_semi"))
        records = records.unionByName(_joined_lines(whole, skip))
    ended = F.regexp_replace("record", r"\r\z", "")
    return CsvRecords(records.select("path", "record_no", ended.alias("record")), files.where("unclosed").select("path"))


def quoted(text: str | Column) -> Column:
    """Text as a quoted CSV field."""
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def split_fields(record: str | Column) -> Column:
    """All fields of a record as an array, for records of any width.  Empty
    fields must be quoted."""
    fields = F.regexp_extract_all(record, F.lit(r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,"]++)'), 1)
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def parsed_fields(record: str | Column, schema: str, bad_column: str) -> Column:
    """Fields of a record as a struct.  Text is kept exactly; an empty field
    without quotes is null.  ``bad_column``, which ``schema`` names too, holds the
    record where it has another number of fields."""
    options = {
        "multiLine": "true",
        "escape": '"',
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": bad_column,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "",
        # Never part of a report: no text reads as null.
        "nullValue": "\u0000",
        "maxCharsPerColumn": "-1",
    }
    return F.from_csv(record, schema, options)
