"""Datasets with a folder for each report, in which most files are small.

Spark's writer creates every file through Hadoop, whose local file system starts
several processes for each one to set its permissions.  That takes much longer
than writing a report of usual size.  So where a dataset is in a local or mounted
folder, the tasks write its files with Arrow, into the folders that Spark's writer
would take.  In all other stores Spark's writer does it.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_partitions(df: DataFrame, path: str, keys: Sequence[str], kind: str = "parquet") -> None:
    """Add the rows of ``df`` to the dataset at ``path``, partitioned by the text
    columns ``keys``.  The rows of each task must be sorted by them.  ``kind`` is
    ``parquet``, or ``text`` for a single further column of lines."""
    folder = _local_folder(df.sparkSession, path)
    if folder is not None:
        # No rows are left then; Spark's writer still makes and marks the dataset.
        df = df.mapInArrow(_files_writer(folder, keys, kind), df.schema)
    writer = df.write.mode("append").partitionBy(*keys)
    if kind == "text":
        writer.text(path)
    else:
        writer.parquet(path)


def _local_folder(spark: SparkSession, path: str) -> str | None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(target).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _files_writer(folder: str, keys: Sequence[str], kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes one file for each partition and task, and returns no rows.  A task
    that runs again replaces its files, which only appear when they are whole.

    All helpers are in here, so workers need not have this package."""
    run = uuid.uuid4().hex

    def named(value: str | None) -> str:
        """Name of a partition as Spark writes it."""
        return _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
        """Stretches of rows with equal keys: their folder and the other columns."""
        for batch in batches:
            codes = [batch.column(k).dictionary_encode("encode").indices.to_numpy() for k in keys]
            changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in codes], axis=0)) + 1
            rest = batch.select([c for c in batch.schema.names if c not in keys])
            for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
                if end > start:
                    yield "/".join(f"{k}={named(batch.column(k)[start].as_py())}" for k in keys), rest.slice(start, end - start)

    def write_parquet(path: str, rows: Iterator[pa.RecordBatch]) -> None:
        first = next(rows)
        with pq.ParquetWriter(path, first.schema, store_schema=False) as out:
            for piece in chain([first], rows):
                out.write_batch(piece)

    def write_text(path: str, rows: Iterator[pa.RecordBatch]) -> None:
        with open(path, "wb") as out:
            for piece in rows:
                out.writelines(line + b"\n" for line in piece.column(0).cast(pa.binary()).to_pylist())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.{kind}"
        for partition, found in groupby(pieces(batches), itemgetter(0)):
            target = f"{folder}/{partition}"
            os.makedirs(target, exist_ok=True)
            unfinished = f"{target}/.{name}.{task.taskAttemptId()}"
            (write_text if kind == "text" else write_parquet)(unfinished, (piece for _, piece in found))
            os.replace(unfinished, f"{target}/{name}")
        yield from ()

    return write
