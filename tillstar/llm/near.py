"""Near-duplicate groups from SetSketch registers, confirmed on full shingle sets.

Every set gets registers that hold, on an exponential scale, the least of its elements' hashes; equal sets
have equal registers, and registers of a union are the larger of the two. Documents meet where a band of
registers is equal, the Jaccard similarity is estimated from all registers by maximum likelihood with the
known set sizes, and links are confirmed by intersecting the full sets.

Equal sets are one node from the start. In each band's bucket every set is first compared with one pivot
only, so the work grows with the bucket, not with its square. Sets of one bucket that are still in different
components are then compared with each other, inside a join that lets only likely pairs out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillstar.llm import words as w
from tillstar.llm.common import KEY, key_filter, lists, may_match, only_keys, row_key, written
from tillstar.llm.components import components

#: Registers of a sketch; four 16-bit registers make one long.
REGISTERS = 512
#: The first longs are the bands. Two sets of similarity 0.75 share no band with a chance of 0.000005.
BANDS = 32
#: Base and rate of the exponential scale.
SCALE, RATE = 1.001, 20.0
#: Longs of a parity map, and the name of each one's column. Its 2048 bits tell sets of up to some hundred shingles apart.
PARITY = [f"parity_{i}" for i in range(32)]
#: Standard deviations by which an estimate may fall short of the threshold before a pair is passed over.
MARGIN = 5.0

_SEEDS = w.mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(chunk: w.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and their numbers; shorter texts are one shingle."""
    hashes = chunk.word_hashes(lower=True)
    length = np.minimum(chunk.counts, size)
    fits = np.where(chunk.counts > 0, chunk.counts - length + 1, 0)
    document = np.repeat(np.arange(len(fits)), fits)
    start = np.arange(len(document)) - np.repeat(np.cumsum(fits) - fits, fits) + chunk.offsets[document]
    grams = w.Rolling(hashes).of(start, length[document])
    order = np.lexsort((grams, document))
    grams, document = grams[order], document[order]
    first = np.ones(len(grams), dtype=bool)
    first[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return grams[first], np.bincount(document[first], minlength=len(fits))


def registers(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sketch of each non-empty set: one row of 16-bit registers."""
    low, high = grams.astype(np.uint32), (grams >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(counts) - counts
    least = np.empty((REGISTERS, len(counts)), dtype=np.uint32)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat(low * _SEEDS[2 * i] + high * _SEEDS[2 * i + 1], first)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 2**16 - 1).astype(np.uint16)


def parity_maps(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each set, bits that tell whether an odd number of its elements falls on them.

    Two maps never differ in more bits than the sets differ in elements. ``grams`` are sorted in each set, so
    that elements of one long are neighbours.
    """
    maps = np.zeros((len(counts), len(PARITY)), dtype=np.uint64)
    if len(grams):
        place = np.repeat(np.arange(len(counts)), counts) * len(PARITY) + (grams >> np.uint64(59)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        maps.ravel()[place[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (grams >> np.uint64(53) & np.uint64(63)), first)
    return maps.view(np.int64)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column("text")):
                grams, counts = shingle_sets(chunk, size)
                full = np.flatnonzero(counts)
                packed = np.zeros((0, REGISTERS // 4), dtype=np.int64)
                names = np.zeros((0, 2), dtype=np.uint64)
                if len(full):
                    first = (np.cumsum(counts) - counts)[full]
                    packed = np.ascontiguousarray(registers(grams, counts[full])).view(np.int64)
                    names = np.stack([np.add.reduceat(grams, first), np.add.reduceat(w.mix(grams + np.uint64(1)), first)], axis=1)
                ids, sizes = np.full(len(counts), None, dtype=object), np.zeros(len(counts), dtype=np.int64)
                ids[full] = [x.tobytes() for x in names]
                sizes[full] = REGISTERS // 4
                rows = batch.slice(chunk.first, len(counts))
                yield pa.record_batch(
                    [*(rows.column(k) for k in ["id", *KEY]), pa.array(counts.astype(np.int64)), pa.array(ids, pa.binary()), lists(packed.ravel(), sizes)],
                    names=["id", *KEY, "n_shingles", "set_id", "registers"],
                )

    return sketch


def _full_sets(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column("text")):
                grams, counts = shingle_sets(chunk, size)
                yield pa.record_batch(
                    [batch.column("set_id").slice(chunk.first, len(counts)), lists(grams.view(np.int64), counts), *parity_maps(grams, counts).T.copy()],
                    names=["set_id", "shingles", *PARITY],
                )

    return find


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of sets of known sizes, from rows of registers.

    With u and v the sizes' shares, a register is larger on one side with probability u - vJ, on the other
    with v - uJ, and equal with J. The likelihood's derivative is a quadratic in J; its smaller root counts.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    u = n_a / (n_a + n_b)
    v = 1 - u
    square, linear, constant = a.shape[1] * u * v, same * (u * u + v * v) + more * v * v + less * u * u, same * u * v
    return (linear - np.sqrt(np.maximum(linear * linear - 4 * square * constant, 0))) / (2 * square)


@F.arrow_udf(DoubleType())
def _likely(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    rows = [x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1).view(np.uint16) for x in (a, b)]
    return pa.array(estimate(*rows, n_a.to_numpy(), n_b.to_numpy()))


def _equal_registers(a: Column, b: Column) -> Column:
    """Number of equal 16-bit registers of two arrays of longs."""

    def different(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        for n in (8, 4, 2, 1):
            z = z.bitwiseOR(F.shiftrightunsigned(z, n))
        return F.bit_count(z.bitwiseAND(F.lit(0x0001000100010001)))

    return F.lit(REGISTERS) - F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda total, x: total + x)


def _low_bits(values: str) -> list[Column]:
    """The lowest bit of every register, packed into longs: a short digest that one instruction compares."""
    packed = []
    for first in range(0, REGISTERS // 4, 16):
        bits = F.lit(0).cast("long")
        for i in range(16):
            bits = bits.bitwiseOR(F.shiftleft(F.get(values, F.lit(first + i)).bitwiseAND(F.lit(0x0001000100010001)), i))
        packed.append(bits)
    return packed


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 75, keys: bool = False
) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the least id it is linked to, over any steps), kept.

    Documents are linked if 100 * common shingles >= ``percent`` * all shingles of the two. Words are runs
    of characters other than ASCII white space, A-Z lower-cased; a text with fewer words than a shingle is
    one shingle. Null, empty and blank texts have no shingle and are linked with nothing. ``kept`` marks the
    rows that carry their component's least id, so rows repeating that id stay together. A null id is never
    the least one; documents without any id in their component are kept. Only the id and the results are
    returned, whatever else the input has; ``keys`` adds the columns of ``row_key`` and ``chosen``, which holds
    for one key of each component, and for texts without a shingle. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketched = written(
        texts.mapInArrow(
            _sketches(shingle), f"id {id_type}, {KEY[0]} long, {KEY[1]} int, n_shingles long, set_id binary, registers array<long>"
        ),
        "sketches",
    )
    sets = written(
        sketched.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.first("n_shingles").alias("n"), F.first("registers").alias("registers"), F.min(F.struct(*KEY)).alias("one")),
        "sets",
    )
    banded = sets.select("set_id", F.posexplode(F.slice("registers", 1, BANDS)).alias("band", "value"))
    buckets = written(
        banded.groupBy("band", "value").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last")).where("pivot <> last").drop("last"),
        "buckets",
    )
    members = written(banded.join(buckets, ["band", "value"]), "bucket-members")

    candidates = sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
    wanted = candidates.select("one.*", "set_id")
    full = written(
        only_keys(texts, wanted).join(wanted, KEY).select("set_id", "text").mapInArrow(
            _full_sets(shingle), ", ".join(["set_id binary, shingles array<long>", *(f"{c} long" for c in PARITY)])
        ),
        "full-sets",
    )
    slack = MARGIN * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda table, key, *columns: table.select(F.col("set_id").alias(key), *(F.col(c).alias(f"{c}_{key}") for c in columns))
        likely = (
            pairs.join(side(candidates, "a", "n", "registers"), "a")
            .join(side(candidates, "b", "n", "registers"), "b")
            .where(_likely("registers_a", "registers_b", "n_a", "n_b") >= percent / 100 - slack)
            .select("a", "b", "n_a", "n_b")
        )
        both = likely.join(side(full, "a", "shingles"), "a").join(side(full, "b", "shingles"), "b")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return (
            both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), common.alias("common"))
            .where(F.col("common") * 100 >= percent * (F.col("n") - F.col("common")))
            .select("a", "b")
        )

    pairs = members.where("set_id <> pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    groups = components(confirmed(pairs))

    # Buckets whose sets are still in several components.
    label = F.coalesce("label", "set_id").alias("label")
    labelled = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("band", "value", "set_id", "pivot", label)
    split = labelled.groupBy("band", "value").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("band", "value")
    rest = written(
        labelled.join(split, ["band", "value"]).where("set_id <> pivot").join(candidates.select("set_id", "n", "registers"), "set_id")
        .join(full.drop("shingles"), "set_id")
        .drop("pivot")
        .withColumns({f"bits_{i}": bits for i, bits in enumerate(_low_bits("registers"))}),
        "open-buckets",
    )
    a, b = rest.alias("a"), rest.alias("b")
    same_band = F.zip_with(F.slice("a.registers", 1, BANDS), F.slice("b.registers", 1, BANDS), lambda x, y: x == y)
    # Low bits of different registers are equal half of the time. This cheap test goes before the exact ones.
    apart = (1 - percent / 100) / 2
    most = int(REGISTERS * apart + (MARGIN + 1) * np.sqrt(REGISTERS * apart * (1 - apart)))
    differing = sum((F.bit_count(F.col(f"a.bits_{i}").bitwiseXOR(F.col(f"b.bits_{i}"))) for i in range(REGISTERS // 64)), F.lit(0))
    # Exact: sets differ in at least as many shingles as their parity maps in bits.
    n = F.col("a.n") + F.col("b.n")
    odd = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in PARITY), F.lit(0))
    crossing = a.join(
        b,
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.value") == F.col("b.value"))
        & (F.col("a.set_id") < F.col("b.set_id"))
        & (F.col("a.label") != F.col("b.label"))
        & (differing <= most)
        & ((n - odd) * (100 + percent) >= 2 * percent * n)
        & (F.array_position(same_band, True) == F.col("a.band") + 1)  # a pair counts in its first common band
        & (_equal_registers(F.col("a.registers"), F.col("b.registers")) >= int((percent / 100 - slack) * REGISTERS)),
    ).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    bridges = confirmed(crossing)
    for end in ("a", "b"):
        bridges = bridges.join(groups.select(F.col("node").alias(end), F.col("label").alias("to")), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    joined = components(bridges).select(F.col("node").alias("label"), F.col("label").alias("joined"))

    rows = (
        sketched.select("id", *KEY, "n_shingles", "set_id")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("label", F.coalesce("label", "set_id"))
        .join(joined, "label", "left")
        .withColumn("label", F.coalesce("joined", "label"))
        .select("id", *KEY, "n_shingles", "label")
    )
    rows = written(rows, "labelled")
    least = [F.min("id").alias("component_id")]
    if keys:
        least.append(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *KEY)).alias("one"))
    least = written(rows.where("label is not null").groupBy("label").agg(*least), "least-ids")
    chosen = F.col("label").isNull() | ((F.col("one.key_id") == F.col("key_id")) & (F.col("one.key_text") == F.col("key_text")))
    return (
        rows.join(least, "label", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
            *([*KEY, chosen.alias("chosen")] if keys else []),
        )
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, with exactly one row of each group of near duplicates.

    It has the group's least id; a null id counts only where no row has one. Repeated rows, copies under one
    id and copies without an id are duplicates like any others. Texts without a word all stay.
    """
    found = near_duplicates(docs, id_col, text_col, keys=True).where("n_shingles > 0")
    touched = written(
        found.groupBy(*KEY).agg(F.count("*").alias("n"), F.bool_and("chosen").alias("chosen")).where("n > 1 or not chosen").drop("n"), "duplicate-rows"
    )
    hashed = F.xxhash64(*KEY)
    worded = F.coalesce(F.col(text_col).rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *row_key(id_col, text_col), worded.alias("worded"))
    rows = rows.withColumn("may_go", F.col("worded") & may_match(rows, key_filter(touched, hashed), hashed))
    # Rows that share a key are in one group, so one of them is enough whether or not the group keeps it.
    single = rows.where("may_go").dropDuplicates(KEY).join(touched.where("not chosen"), KEY, "left_anti")
    return rows.where("not may_go").select("doc").unionByName(single.select("doc")).select("doc.*")
