"""Surrogate keys and ranks without a single-partition window.

A global ``row_number()`` moves every row into one task. Dense numbers are given here by range-partitioning
the rows on the ordering and sorting each partition; the number of rows per partition gives each partition
its offset. Keys that only need to be unused are given without any sort or count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import written


def assign_sequence(df: DataFrame, order: list[Column | str], name: str, start: Column | int = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (ties in any fixed order).

    The input is written once, so sampling its ranges doesn't run it again. The sorted rows are written with
    their partition and position, which fixes both; only one count per partition meets in one place.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ordered = written(df, "sequence-input").repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = written(ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}), "sequence")
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_off") + position).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def assign_unused(df: DataFrame, name: str, start: int) -> DataFrame:
    """Add ``name`` with distinct values from ``start`` on, with gaps and in no order.

    The result must be written before it is used more than once.
    """
    return df.withColumn(name, F.lit(start) + F.monotonically_increasing_id())


def next_key(existing: DataFrame, key: str) -> int:
    """The first unused key above the maximum of ``existing[key]`` (1 on an empty table)."""
    row = existing.agg(F.max(key).alias("m")).first()
    return int(row["m"] or 0) + 1
