"""Mending a damaged star schema: members stored twice, facts without a member, repeated and wrong facts.

What is wrong is small next to the fact. So the corrections are worked out first, as small tables (keys that
move, natural keys stored twice), and each fact then meets them in left joins that the planner broadcasts when
their measured size allows. The fact itself is never sorted or shuffled by key to find its damage twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.text import is_cancellation_invoice
from tillstar.operators import star
from tillstar.operators.keys import assign_sequence, next_key
from tillstar.session import written

#: Surrogate and business key of each dimension, and (as SQL) the business key that a fact's own columns point to.
DIMENSIONS = {
    "product_dim": ("product_sk", "stock_code", "stock_code"),
    "country_dim": ("country_sk", "country", f"'{sales.UNKNOWN_COUNTRY}'"),
    "date_dim": ("date_sk", "day_date", "cast(invoice_date as date)"),
}


class Corrections(NamedTuple):
    """What has to change: the mended dimensions, the keys that move in each, and the fact kept per repeated key."""

    dimensions: dict[str, DataFrame]
    moves: dict[str, DataFrame]
    kept: DataFrame


def _members(name: str, keys: DataFrame) -> DataFrame:
    """Attributes of members that are known only by their business key."""
    if name == "product_dim":
        return keys.withColumn("description", F.lit(sales.NO_DESCRIPTION))
    if name == "date_dim":
        return keys.withColumns(star.calendar(F.col("day_date")))
    return keys


def _mend_dimension(name: str, dim: DataFrame, facts: DataFrame, clock) -> tuple[DataFrame, DataFrame]:
    """The dimension with one member per business key and all that facts need, and the facts' keys that move.

    The member with the least key stays. A fact whose member is missing moves to the one its own columns name,
    which is added if it is missing too. A NULL business key equals nothing and names no member.
    """
    sk, key, named = DIMENSIONS[name]
    least = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(sk).alias("to"))
    heirs = dim.select(F.col(sk).alias("from"), key).join(least, key, "left").select("from", F.coalesce("to", "from").alias("to"))

    # One row for each pair of key and named member that the facts hold, however many facts share it.
    used = written(facts.select(F.col(sk).alias("from"), F.expr(named).alias("named")).distinct(), f"used-{sk}")
    orphans = used.join(heirs.select("from"), "from", "left_anti")
    absent = orphans.select(F.col("named").alias(key)).where(F.col(key).isNotNull()).distinct().join(least, key, "left_anti")
    stamp = F.lit(clock).cast("timestamp")
    added = assign_sequence(_members(name, absent), [key], sk, start=next_key(dim, sk)).withColumns({"created_at": stamp, "updated_at": stamp})
    added = written(added.select(*[F.col(c).cast(dim.schema[c].dataType) for c in dim.columns]), f"added-{name}")

    homes = least.unionByName(added.select(key, F.col(sk).alias("to"))).withColumnRenamed(key, "named")
    moves = used.join(heirs, "from").where("from <> to").select("from", "named", "to").unionByName(
        orphans.join(homes, "named").select("from", "named", "to")
    )
    survivors = dim.join(heirs.where("from <> to").select(F.col("from").alias(sk)), sk, "left_anti")
    return survivors.select(*dim.columns).unionByName(added), written(moves, f"moves-{sk}")


def corrections(facts: DataFrame, dimensions: dict[str, DataFrame], clock) -> Corrections:
    """Work out all corrections of a star schema. ``dimensions`` maps the names of ``DIMENSIONS`` to tables."""
    mended = {name: _mend_dimension(name, dim, facts, clock) for name, dim in dimensions.items()}
    latest = F.max(F.struct("updated_at", (-F.col("sale_sk")).alias("order"), "sale_sk"))["sale_sk"]
    kept = (
        facts.dropna(subset=sales.FACT_KEY).groupBy(*sales.FACT_KEY)
        .agg(F.count(F.lit(1)).alias("n"), latest.alias("kept_sk"))
        .where("n > 1").drop("n")
    )
    return Corrections({n: d for n, (d, _) in mended.items()}, {n: m for n, (_, m) in mended.items()}, written(kept, "kept-facts"))


def mend_facts(facts: DataFrame, found: Corrections, clock) -> DataFrame:
    """All facts with their mended values, ``removed`` (a reject reason or NULL) and ``changed``.

    Of facts with one natural key the latest stays, of equally late ones that with the least ``sale_sk``. Flag
    and total follow from invoice number, quantity and price. Sales without a positive quantity and facts
    without a positive price are removed. ``updated_at`` becomes the clock where a value changed.
    """
    rows = facts
    for name, (sk, _, named) in DIMENSIONS.items():
        moves = found.moves[name].select(F.col("from").alias("_from"), F.col("named").alias("_named"), F.col("to").alias(f"_{sk}"))
        rows = rows.withColumn("_target", F.expr(named))
        rows = rows.join(moves, rows[sk].eqNullSafe(moves["_from"]) & rows["_target"].eqNullSafe(moves["_named"]), "left").drop("_from", "_named", "_target")
    rows = rows.join(found.kept, sales.FACT_KEY, "left")

    total = F.coalesce((F.col("quantity") * F.col("unit_price")).try_cast("decimal(20,4)"), F.col("line_total"))
    new: dict[str, Column] = {sk: F.coalesce(f"_{sk}", sk) for sk, _, _ in DIMENSIONS.values()}
    new |= {"is_cancellation": is_cancellation_invoice(F.col("invoice_no")), "line_total": total}
    changed = F.lit(False)
    for name, value in new.items():
        changed = changed | ~F.col(name).eqNullSafe(value)
    removed = (
        F.when(F.col("kept_sk") != F.col("sale_sk"), sales.DUPLICATE)
        .when((F.col("quantity") <= 0) & ~new["is_cancellation"], sales.BAD_QUANTITY)
        .when(F.col("unit_price") <= 0, sales.BAD_PRICE)
    )
    rows = rows.withColumns({"removed": removed, "changed": changed, **{f"_new_{n}": v for n, v in new.items()}})
    updated = F.when(F.col("changed"), F.lit(clock).cast("timestamp")).otherwise(F.col("updated_at"))
    final = {n: F.col(f"_new_{n}").cast(facts.schema[n].dataType) for n in new} | {"updated_at": updated}
    return rows.select(*[final.get(c, F.col(c)).alias(c) for c in sales.FACT_COLUMNS], "removed", "changed")


def removed_rows(mended: DataFrame, countries: DataFrame, products: DataFrame, batch_id: str, clock) -> DataFrame:
    """Quarantine rows, but for their id, of the facts that can't stay, with the fields as text like any other reject."""
    gone = mended.where(F.col("removed").isNotNull())
    gone = gone.join(countries.select("country_sk", "country"), "country_sk", "left").join(products.select("product_sk", "description"), "product_sk", "left")
    text = {
        "quantity": F.col("quantity").cast("string"),
        "invoice_date": F.date_format("invoice_date", sales.INVOICE_TIME_FORMAT),
        "unit_price": F.col("unit_price").cast("string"),
        "customer_id": F.col("customer_id").cast("string"),
        "batch_id": F.lit(batch_id),
        "reason": F.col("removed"),
        "detail": F.concat(F.lit("removed from the fact, sale_sk "), F.col("sale_sk").cast("string")),
        "rejected_at": F.lit(clock).cast("timestamp"),
    }
    names = [c for c in sales.QUARANTINE_SCHEMA.fieldNames() if c != "reject_id"]
    return gone.select(*[text.get(c, F.col(c)).alias(c) for c in names])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the repaired fact without updated_at, which is a clock where a value changed.

REPAIRED_FACT_SQL = """
WITH p AS (SELECT stock_code, MIN(product_sk) AS sk FROM product_dim WHERE stock_code IS NOT NULL GROUP BY stock_code),
c AS (SELECT country, MIN(country_sk) AS sk FROM country_dim WHERE country IS NOT NULL GROUP BY country),
d AS (SELECT day_date, MIN(date_sk) AS sk FROM date_dim WHERE day_date IS NOT NULL GROUP BY day_date),
np AS (
  SELECT stock_code, (SELECT MAX(product_sk) FROM product_dim) + ROW_NUMBER() OVER (ORDER BY stock_code) AS sk
  FROM (SELECT DISTINCT stock_code FROM sales_fact f WHERE stock_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM product_dim m WHERE m.product_sk = f.product_sk)
    AND NOT EXISTS (SELECT 1 FROM p WHERE p.stock_code = f.stock_code)) x
), nd AS (
  SELECT day_date, (SELECT MAX(date_sk) FROM date_dim) + ROW_NUMBER() OVER (ORDER BY day_date) AS sk
  FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS day_date FROM sales_fact f WHERE invoice_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM date_dim m WHERE m.date_sk = f.date_sk)
    AND NOT EXISTS (SELECT 1 FROM d WHERE d.day_date = CAST(f.invoice_date AS DATE))) x
), f AS (
  SELECT s.*, ROW_NUMBER() OVER (PARTITION BY invoice_no, stock_code, source_file, row_seq
      ORDER BY updated_at DESC, sale_sk) AS copy,
    COALESCE(upper(left(invoice_no, 1)) = 'C', false) AS cancels
  FROM sales_fact s
)
SELECT f.sale_sk, f.invoice_no, f.stock_code, f.source_file, f.row_seq,
  COALESCE(p1.sk, pm.product_sk, p2.sk, np.sk, f.product_sk) AS product_sk,
  COALESCE(c1.sk, cm.country_sk, (SELECT sk FROM c WHERE country = 'UNKNOWN'),
    (SELECT MAX(country_sk) + 1 FROM country_dim)) AS country_sk,
  COALESCE(d1.sk, dm.date_sk, d2.sk, nd.sk, f.date_sk) AS date_sk,
  f.customer_id, f.quantity, f.unit_price,
  CAST(CAST(f.quantity AS DECIMAL(10,0)) * f.unit_price AS DECIMAL(20,4)) AS line_total, f.cancels AS is_cancellation,
  f.invoice_date, f.batch_id, f.created_at
FROM f
LEFT JOIN product_dim pm ON pm.product_sk = f.product_sk LEFT JOIN p p1 ON p1.stock_code = pm.stock_code
LEFT JOIN p p2 ON p2.stock_code = f.stock_code LEFT JOIN np ON np.stock_code = f.stock_code
LEFT JOIN country_dim cm ON cm.country_sk = f.country_sk LEFT JOIN c c1 ON c1.country = cm.country
LEFT JOIN date_dim dm ON dm.date_sk = f.date_sk LEFT JOIN d d1 ON d1.day_date = dm.day_date
LEFT JOIN d d2 ON d2.day_date = CAST(f.invoice_date AS DATE) LEFT JOIN nd ON nd.day_date = CAST(f.invoice_date AS DATE)
WHERE f.copy = 1 AND f.unit_price > 0 AND (f.quantity > 0 OR f.cancels)
"""
