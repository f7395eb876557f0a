"""Operators whose meaning depends on line order inside a report.

A report is one ordered sequence of lines, and one report can hold a large
share of all lines.  A plain window partitioned by report would put such a
report into one task, so the forward fill here works in line-number chunks:

1. every line gets ``chunk = line_no div chunk_width``;
2. a window partitioned by ``(report, chunk)`` fills values inside the chunk;
3. the last row of each chunk gives the chunk's last non-null values;
4. a window over the small chunk table carries the last value of earlier
   chunks into each chunk;
5. a join on ``(report, chunk)`` patches lines that saw no value inside
   their own chunk.

The lines are shuffled once, on ``(report, chunk)``; the chunk summary reads
that same shuffle, and no task handles more than one chunk of one report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.session import checkpointed

_CHUNK = "_chunk"


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    *,
    partition_by: Sequence[str] = ("report_id",),
    order_by: str = "line_no",
    chunk_width: int = 1 << 16,
    strictly_before: bool = False,
    drop_copies: bool = True,
    needed: str | None = None,
) -> DataFrame:
    """Replace each column by its latest non-null value at or before the row.

    Columns are filled independently.  With ``strictly_before`` only rows at a
    lower ``order_by`` count, so a row never sees its own value.  Rows are
    never carried across ``partition_by`` groups.  ``drop_copies`` keeps one
    row per ``(partition_by, order_by)``: rows equal on those are copies.
    ``needed`` names a column that is non-null on the rows whose filled values
    are used later; values carried from earlier chunks are then joined only
    into chunks holding such rows (the others keep their in-chunk values).
    The result does not depend on the physical order of ``df``.
    """
    keys = [*partition_by, _CHUNK]
    base = df.withColumn(_CHUNK, F.expr(f"{order_by} div {int(chunk_width)}"))

    in_chunk = Window.partitionBy(*keys).orderBy(order_by)
    upto = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rangeBetween(Window.unboundedPreceding, -1)

    # One window pass over one shuffle: the in-chunk fill, the neighbours
    # used to drop copies and to find each chunk's last row, and the running
    # count of needed rows.  The chunk summary below is taken from the same
    # window output, so both branches read the same shuffle.
    extra = [F.last(c, ignorenulls=True).over(upto).alias(f"_all_{c}") for c in columns]
    if strictly_before:
        extra += [F.last(c, ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns]
    extra += [F.lag(order_by).over(in_chunk).alias("_prev"), F.lead(order_by).over(in_chunk).alias("_next")]
    if needed:
        extra.append(F.count(needed).over(upto).alias("_needed"))
    windowed = base.select(*base.columns, *extra)
    own = "_in_" if strictly_before else "_all_"

    local = windowed
    if drop_copies:
        local = local.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(order_by)))

    # The last row of a chunk holds the chunk's last non-null values (and its
    # count of needed rows); carry them across the small table of chunks.
    summary_cols = [*keys, *[f"_all_{c}" for c in columns], *(["_needed"] if needed else [])]
    summary = windowed.where(F.col("_next").isNull()).select(*summary_cols)
    earlier = Window.partitionBy(*partition_by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        *[F.last(f"_all_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns],
        *(["_needed"] if needed else []),
    )
    if needed:
        carry = carry.where(F.col("_needed") > 0).drop("_needed")

    joined = local.join(carry, keys, "left")
    filled = [F.coalesce(F.col(f"{own}{c}"), F.col(f"_carry_{c}")).alias(c) for c in columns]
    others = [c for c in df.columns if c not in columns]
    return joined.select(*others, *filled).select(*df.columns)


def keep_first(
    df: DataFrame,
    group_by: Sequence[str],
    *,
    order_by: str = "line_no",
    carry: Sequence[str] = (),
    copies_col: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` of each group.

    Implemented as an aggregate over ``min(struct(order_by, ...))`` so a group
    of many copies is reduced map-side before the shuffle; a hot group never
    lands whole in one task.  ``copies_col`` names an optional count of the
    group's rows.
    """
    carried = [c for c in carry if c not in group_by and c != order_by]
    first = F.min(F.struct(F.col(order_by), *[F.col(c) for c in carried])).alias("_first")
    aggs = [first]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(*group_by).agg(*aggs)
    cols = [*group_by, F.col(f"_first.{order_by}").alias(order_by), *[F.col(f"_first.{c}").alias(c) for c in carried]]
    if copies_col:
        cols.append(copies_col)
    return out.select(*cols)


def positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    name: str = "pos",
) -> DataFrame:
    """Add the 1-based position of each row within its ``partition_by`` group,
    ascending by ``order_by`` (which should make rows unique in a group).

    A window partitioned by the group would rank a huge group in one task.
    Instead the rows are range-partitioned on ``(partition_by, order_by)``
    (boundaries from a sample, so a big group spreads over many tasks) and
    sorted; every task numbers its rows in that order, a small table of row
    counts per task and group gives each task's offset within the group, and
    the position is ``offset + index within the task``.  The numbered rows are
    checkpointed: counts and rows must come from one and the same partitioning.
    """
    keys = [*partition_by, *order_by]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ordered.select(
        *df.columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    numbered = checkpointed(numbered)
    counts = numbered.groupBy("_part", *partition_by).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *partition_by, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, ["_part", *partition_by]).select(
        *df.columns, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int").alias(name)
    )


def sequence_keys(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str, *, name: str = "content") -> DataFrame:
    """``partition_by`` and a key of each group's values in order: equal keys
    mean equal sequences, null being equal to null only.

    Every value is hashed with its position, twice with 64 bits, and the hashes
    are combined in any order, so a large group is summed up by many tasks.
    """
    told = df.select(*partition_by, *order_by, F.col(value).isNull().alias("_null"), F.xxhash64(value).alias("_a"), F.xxhash64(F.lit(1), value).alias("_b"))
    placed = positions(told, partition_by, order_by, name="_pos")
    halves = [F.hex(F.bit_xor(F.xxhash64("_pos", "_null", h))) for h in ("_a", "_b")]
    return placed.groupBy(*partition_by).agg(F.concat_ws("-", F.count("*").cast("string"), *halves).alias(name))
