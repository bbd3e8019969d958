"""Small helpers shared by the text operators: row keys, written intermediates, gapless numbering, key filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import configure, scratch_path

#: Columns of ``row_key``.
KEY = ["key_id", "key_text"]
#: Rows that one window of ``number_rows`` holds on average.
NUMBERED_TOGETHER = 50_000
#: Bits of a ``key_filter`` (2 MiB), whatever the number of keys.
FILTER_BITS = 1 << 24


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two never-null columns that tell rows apart, also where ids are null or repeat with other texts.

    Rows equal in both id and text share a key; every operator gives such rows the same result. Without an id
    a second hash of the text stands for it, as one short hash can't tell a large number of texts apart.
    """
    return [
        F.coalesce(F.col(id_col).cast("long"), F.xxhash64(F.col(text_col))).alias(KEY[0]),
        F.hash(F.col(text_col), F.col(id_col).isNull()).alias(KEY[1]),
    ]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table, not the work before it.
    """
    spark = df.sparkSession
    configure(spark)
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str, rows: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Rows are dealt into hashed blocks of about ``NUMBERED_TOGETHER`` rows; each block is numbered alone and
    shifted by the sizes of the group's earlier blocks. ``rows`` is the number of rows of ``df``.
    """
    blocks = rows // NUMBERED_TOGETHER + 1
    dealt = df.withColumn("row_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    by_block = [*group, "row_block"]
    before = Window.partitionBy(*group).orderBy("row_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*by_block)
        .agg(F.count("*").alias("block_rows"))
        .select(*by_block, F.coalesce(F.sum("block_rows").over(before), F.lit(0)).alias("block_shift"))
    )
    inside = F.row_number().over(Window.partitionBy(*by_block).orderBy(*order)) - 1
    return (
        dealt.withColumn("row_inside", inside)
        .join(shifts, by_block)
        .withColumn(name, F.col("row_inside") + F.col("block_shift"))
        .drop("row_block", "row_inside", "block_shift")
    )


def key_filter(keys: DataFrame, hashed: Column) -> np.ndarray:
    """A fixed-size bitmap of hashed keys: a key it lacks is surely absent from ``keys``.

    It only spares work before an exact join, so false hits don't matter. Its size doesn't depend on the
    number of keys; Spark merges the bits and the driver receives at most ``FILTER_BITS / 64`` longs.
    """
    bit = F.pmod(hashed, F.lit(FILTER_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    words = (
        keys.select(F.floor(bit / 64).alias("word"), one.alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    table = words.toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_filter(bitmap: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Which hashed keys (64-bit values) may be in a ``key_filter``."""
    bit = hashed.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def may_match(df: DataFrame, bitmap: np.ndarray, hashed: Column) -> Column:
    """A Boolean column: whether the row's hashed key may be in the filter. Only the hash goes to Python."""
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        return pa.array(in_filter(shared.value, values.to_numpy(zero_copy_only=False)))

    return test(hashed)


def only_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows that may have a key in ``keys``, so that a join shuffles few texts besides the ones it needs."""
    hashed = F.xxhash64(*KEY)
    return texts.where(may_match(texts, key_filter(keys, hashed), hashed))


def without_rows(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All rows of ``docs`` but those whose ``row_key`` is in ``gone``. Texts of rows that surely stay aren't shuffled."""
    gone = written(gone.select(*KEY).distinct(), "removed-rows")
    rows, hashed = docs.select(F.struct(*docs.columns).alias("doc"), *row_key(id_col, text_col)), F.xxhash64(*KEY)
    rows = rows.withColumn("may_go", may_match(rows, key_filter(gone, hashed), hashed))
    checked = rows.where("may_go").join(gone, KEY, "left_anti").select("doc")
    return rows.where("not may_go").select("doc").unionByName(checked).select("doc.*")


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the number of values of each row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values))
