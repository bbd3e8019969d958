"""K-d tree sharding: split a corpus along its metadata into shards of near equal size.

The tree starts with all rows. Each node is split along the dimension in which its rows spread widest, at the
weighted median (or the share that fits the shards on either side), until a leaf is one shard. Medians are
found from histograms that Spark sums, for all nodes of a level at once; the driver only sees a bounded
number of buckets. Neighbours in source, language, length and id end up in the same shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import KEY, number_rows, row_key, written

#: Bits of a position: a scaled value, then a hash of the row, so that equal values can be split too.
VALUE_BITS, TIE_BITS = 20, 32
#: Histogram buckets of a node per pass.
BUCKETS = 4096
#: Part of a shard that a split may be off.
TOLERANCE = 0.0005


@dataclass
class Node:
    """Part of the tree: ``shards`` shards from ``first`` on; after a split, rows below ``cut`` go ``low``."""

    first: int
    shards: int
    axis: str = ""
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    def column(self) -> Column:
        """The first shard of the leaf (so far) that a row falls into."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.axis) < self.cut, self.low.column()).otherwise(self.high.column())


def _number(column: Column, kind: str) -> Column:
    """A value on a line: numbers as they are, text by its first characters in alphabetical order."""
    if kind != "string":
        return column.cast("double")
    return sum((F.ascii(F.substring(column, i, 1)) / float(256**i) for i in range(2, 7)), F.ascii(F.substring(column, 1, 1)) / 256.0)


def _split(points: DataFrame, leaves: list[Node], axes: list[str]) -> None:
    """Split every node of a level at its weighted median."""
    total = {
        r.leaf: r
        for r in points.groupBy("leaf")
        .agg(F.sum("size").alias("size"), *(F.min(a).alias(f"low_{a}") for a in axes), *(F.max(a).alias(f"high_{a}") for a in axes))
        .collect()
    }
    search = {}
    for node in leaves:
        if row := total.get(node.first):
            node.axis = max(axes, key=lambda a: row[f"high_{a}"] - row[f"low_{a}"])
            wanted = row.size * (node.shards // 2) / node.shards
            search[node.first] = [row[f"low_{node.axis}"], row[f"high_{node.axis}"] + 1, wanted, TOLERANCE * row.size / node.shards]
        else:
            node.axis = axes[0]
    axis = {n.first: n.axis for n in leaves}
    while search:
        # Each node's range is cut into equal buckets; the one that holds the median is the next range.
        case = lambda value: F.coalesce(*(F.when(F.col("leaf") == leaf, value(leaf)) for leaf in search))
        at = case(lambda leaf: F.col(axis[leaf]))
        low, high = case(lambda leaf: F.lit(search[leaf][0])), case(lambda leaf: F.lit(search[leaf][1]))
        width = {leaf: -(-(s[1] - s[0]) // BUCKETS) for leaf, s in search.items()}
        bucket = F.floor((at - low) / case(lambda leaf: F.lit(width[leaf])))
        found = (
            points.where((at >= low) & (at < high)).groupBy("leaf", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        )
        buckets: dict[int, list] = {}
        for row in sorted(found, key=lambda r: (r.leaf, r.bucket)):
            buckets.setdefault(row.leaf, []).append(row)
        for node in leaves:
            if node.first not in search:
                continue
            start, _, wanted, slack = search[node.first]
            for row in buckets[node.first]:
                if row.size >= wanted:
                    break
                wanted -= row.size
            begin = start + row.bucket * width[node.first]
            if row.n == 1 or row.size <= slack or width[node.first] == 1:
                node.cut = begin if wanted < row.size / 2 else begin + width[node.first]
                del search[node.first]
            else:
                search[node.first] = [begin, begin + width[node.first], wanted, slack]


def shard_rows(
    docs: DataFrame, shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text", overhead: int = 16
) -> DataFrame:
    """One row per input row: id, size (UTF-8 bytes and ``overhead``), text_crc32, shard and slot (from 0).

    Null texts have no bytes and null metadata comes first. Rows with equal metadata are told apart by a hash
    of id and text; rows equal in both share a position and so a shard. Fewer rows than shards leave some
    shards empty. Only the id and the results are returned; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    kinds = [docs.schema[d].dataType.simpleString() for d in dimensions]
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            *row_key(id_col, text_col),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            *(_number(F.col(d), k).alias(a) for a, d, k in zip(axes, dimensions, kinds)),
        ),
        "points",
    )
    known = rows.agg(F.count("*").alias("n"), *(F.min(a).alias(f"low_{a}") for a in axes), *(F.max(a).alias(f"high_{a}") for a in axes)).first()
    tie = F.xxhash64(*KEY).bitwiseAND(F.lit(2**TIE_BITS - 1))

    def position(axis: str) -> Column:
        low, high = known[f"low_{axis}"], known[f"high_{axis}"]
        part = (F.col(axis) - low) / (high - low) if low is not None and high > low else F.lit(0.0)
        return F.coalesce(F.floor(part * (2**VALUE_BITS - 1)), F.lit(0)).cast("long") * 2**TIE_BITS + tie

    points = written(rows.select("id", *KEY, "size", "text_crc32", *(position(a).alias(a) for a in axes)), "positions")
    root = Node(0, shards)
    level = [root] if known.n else []
    while level := [n for n in level if n.shards > 1]:
        _split(points.withColumn("leaf", root.column()), level, axes)
        for node in level:
            half = node.shards // 2
            node.low, node.high = Node(node.first, half), Node(node.first + half, node.shards - half)
        level = [child for node in level for child in (node.low, node.high)]
    sharded = points.select("id", *KEY, "size", "text_crc32", root.column().alias("shard"))
    return number_rows(sharded, ["shard"], KEY, "slot", known.n).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
