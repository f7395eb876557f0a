"""Writers for report outputs.

Every dataset is written with Spark's writers into a folder the caller names.
Tables of one run are partitioned by ``report_id``, and rewriting a report
replaces exactly its partitions; tables that outlive a run keep versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.session import few_listing_tasks
from fleetledger.sinks.partitions import write_partitions


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column; a rerun replaces the folder.
    Spaces at the edges of a field are kept."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared all-text schema."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def write_by_report(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``report_id``; only the partitions present in
    ``df`` are replaced.

    The rebalance hint gathers each partition into one writer task, so it
    gets one file, while adaptive execution splits a dominant report across
    tasks and packs small ones together.
    """
    writer = df.hint("rebalance", "report_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("report_id").parquet(path)


def append_version(df: DataFrame, path: str, version: str, *above: str) -> None:
    """Add ``df`` as a version of its own, partitioned by the columns ``above``
    it and by ``report_id`` below it.  Files of other versions stay as they are."""
    keys = [*above, "version", "report_id"]
    versioned = df.withColumn("version", F.lit(version)).hint("rebalance", *above, "report_id")
    write_partitions(versioned.sortWithinPartitions(*keys), path, keys)


def remove_versions(spark: SparkSession, path: str, versions: list[str]) -> None:
    """Remove versions that ``append_version`` has written in this run."""
    for version in versions:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version={version}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_by_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset partitioned by report; ``schema`` names ``report_id`` as
    text so partition values are never reinterpreted."""
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the written table.

    Used where a job reads the same intermediate table in several branches:
    the branches then scan the written table instead of each recomputing its
    lineage, and a lost executor only repeats work after this point.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
