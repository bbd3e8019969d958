"""Star-schema loading: dimension members, type-1 upserts, surrogate keys and the fact merge.

Dimensions are merged with one join between the batch's distinct members (aggregated map-side first, so
the hot ``DELIVERY CHARGE`` code is one row per task before the shuffle) and the current dimension.
New members get keys above the current maximum from the distributed sequence of
:mod:`tillstar.operators.keys`, in business-key order.

The natural key of a fact includes its landing file, so the merge only needs the facts that are stored with
the batch's own files. The dimension keys are resolved with equi-joins on the deduplicated members (smallest key per
business key); the planner broadcasts them when their measured size allows and otherwise adaptive
execution splits the skewed product partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.operators.keys import assign_sequence, assign_unused, next_key
from tillstar.session import written


def _stamp(df: DataFrame, clock) -> DataFrame:
    ts = F.lit(clock).cast("timestamp")
    return df.withColumns({"created_at": ts, "updated_at": ts})


# ---------------------------------------------------------------------------------------------
# Members of a batch


def product_members(valid: DataFrame) -> DataFrame:
    """One row per stock code: the description of its latest line (invoice time, then position).

    A NULL business key is no member, here and in the other dimensions.
    """
    order = F.struct(F.col("invoice_date"), F.col("source_file"), F.col("row_seq"))
    return valid.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(F.max_by("description", order).alias("description"))


def country_members(valid: DataFrame) -> DataFrame:
    return valid.select("country").where(F.col("country").isNotNull()).distinct()


def calendar(day: Column, month_names=sales.MONTH_NAMES, weekday_names=sales.WEEKDAY_NAMES) -> dict[str, Column]:
    """Calendar attributes of a date column; weekday labels follow ISO order (Monday first)."""
    months = F.array(*[F.lit(m) for m in month_names])
    weekdays = F.array(*[F.lit(w) for w in weekday_names])
    return {
        "day": F.dayofmonth(day).cast("smallint"),
        "month": F.month(day).cast("smallint"),
        "month_name": F.element_at(months, F.month(day)),
        "quarter": F.quarter(day).cast("smallint"),
        "year": F.year(day).cast("smallint"),
        "weekday_name": F.element_at(weekdays, F.weekday(day) + 1),
    }


CALENDAR_ATTRS = ["day", "month", "month_name", "quarter", "year", "weekday_name"]


def date_members(valid: DataFrame, month_names=sales.MONTH_NAMES, weekday_names=sales.WEEKDAY_NAMES) -> DataFrame:
    days = valid.select(F.col("invoice_date").cast("date").alias("day_date")).where(F.col("day_date").isNotNull()).distinct()
    return days.withColumns(calendar(F.col("day_date"), month_names, weekday_names))


# ---------------------------------------------------------------------------------------------
# Dimension merges


def upsert_products(dim: DataFrame, valid: DataFrame, clock) -> DataFrame:
    """Type-1 product upsert: every row of a known code takes the incoming description; new codes
    get new keys in ascending binary code order."""
    incoming = product_members(valid).select("stock_code", F.col("description").alias("_new"), F.lit(True).alias("_in"))
    current = dim.select(*sales.PRODUCT_COLUMNS).join(incoming, "stock_code", "left")
    hit = F.col("_in").isNotNull()
    changed = hit & ~F.col("description").eqNullSafe(F.col("_new"))
    kept = current.select(
        "product_sk",
        "stock_code",
        F.when(hit, F.col("_new")).otherwise(F.col("description")).alias("description"),
        "created_at",
        F.when(changed, F.lit(clock).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    new = incoming.join(dim.select("stock_code"), "stock_code", "left_anti").select(
        "stock_code", F.col("_new").alias("description")
    )
    new = assign_sequence(new, ["stock_code"], "product_sk", start=next_key(dim, "product_sk"))
    return kept.unionByName(_stamp(new, clock).select(*sales.PRODUCT_COLUMNS))


def insert_countries(dim: DataFrame, valid: DataFrame, clock) -> DataFrame:
    """Add absent countries with keys in ascending binary order; existing rows never change."""
    new = country_members(valid).join(dim.select("country"), "country", "left_anti")
    new = assign_sequence(new, ["country"], "country_sk", start=next_key(dim, "country_sk"))
    return dim.select(*sales.COUNTRY_COLUMNS).unionByName(_stamp(new, clock).select(*sales.COUNTRY_COLUMNS))


def upsert_dates(
    dim: DataFrame, valid: DataFrame, clock, month_names=sales.MONTH_NAMES, weekday_names=sales.WEEKDAY_NAMES
) -> DataFrame:
    """Calendar members for every invoice date of the batch; gaps are not filled."""
    incoming = date_members(valid, month_names, weekday_names)
    renamed = incoming.select("day_date", *[F.col(a).alias(f"_{a}") for a in CALENDAR_ATTRS], F.lit(True).alias("_in"))
    current = dim.select(*sales.DATE_COLUMNS).join(renamed, "day_date", "left")
    hit = F.col("_in").isNotNull()
    changed = F.lit(False)
    for a in CALENDAR_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_{a}"))
    changed = hit & changed
    kept = current.select(
        "date_sk",
        "day_date",
        *[F.when(hit, F.col(f"_{a}")).otherwise(F.col(a)).alias(a) for a in CALENDAR_ATTRS],
        "created_at",
        F.when(changed, F.lit(clock).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    new = incoming.join(dim.select("day_date"), "day_date", "left_anti")
    new = assign_sequence(new, ["day_date"], "date_sk", start=next_key(dim, "date_sk"))
    return kept.unionByName(_stamp(new, clock).select(*sales.DATE_COLUMNS))


# ---------------------------------------------------------------------------------------------
# Fact


def resolve_keys(valid: DataFrame, products: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    """Valid lines with their product, country and date keys (smallest key per business key).

    Left joins keep lines without a member so the caller can report them instead of losing them.
    """
    pk = products.groupBy("stock_code").agg(F.min("product_sk").alias("product_sk"))
    ck = countries.groupBy("country").agg(F.min("country_sk").alias("country_sk"))
    dk = dates.groupBy("day_date").agg(F.min("date_sk").alias("date_sk"))
    return (
        valid.withColumn("day_date", F.col("invoice_date").cast("date"))
        .join(pk, "stock_code", "left")
        .join(ck, "country", "left")
        .join(dk, "day_date", "left")
        .drop("day_date")
    )


MERGED_COLUMNS = [
    "product_sk", "country_sk", "date_sk", "customer_id", "quantity", "unit_price", "line_total",
    "is_cancellation", "invoice_date", "batch_id",
]


def merge_facts(facts: DataFrame, lines: DataFrame, files: DataFrame, batch_id: str, clock, first_key: int) -> DataFrame:
    """Merge keyed lines into the fact on the natural key; no fact is deleted.

    A match overwrites the merged columns and ``updated_at``; ``sale_sk`` and ``created_at`` stay.
    Unmatched lines are inserted with unused keys from ``first_key`` on. ``facts`` holds at least all facts
    of the lines' landing files, which ``files`` names once each (column ``source_file``). Only facts of those
    files can match, so the others take no part in the join, nor do lines of files that the fact doesn't know.
    """
    ts = F.lit(clock).cast("timestamp")
    incoming = lines.select(*sales.FACT_KEY, *[c for c in MERGED_COLUMNS if c != "batch_id"]).withColumn("batch_id", F.lit(batch_id))
    stored = facts.select(*sales.FACT_COLUMNS).join(files, "source_file", "left_semi").withColumn("_stored", F.lit(True))
    known = written(stored.select("source_file").distinct(), "known-files")
    new_side = incoming.join(known, "source_file", "left_semi").select(
        *sales.FACT_KEY, *[F.col(c).alias(f"_n_{c}") for c in MERGED_COLUMNS], F.lit(True).alias("_hit")
    )
    hit, insert = F.col("_hit").isNotNull(), F.col("_stored").isNull()
    matched = stored.join(new_side, sales.FACT_KEY, "full").select(
        "sale_sk",
        *sales.FACT_KEY,
        *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in MERGED_COLUMNS],
        F.when(insert, ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(hit, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        insert.alias("_insert"),
    )
    fresh = incoming.join(known, "source_file", "left_anti").withColumns(
        {"sale_sk": F.lit(None).cast("bigint"), "created_at": ts, "updated_at": ts, "_insert": F.lit(True)}
    )
    placed = assign_unused(matched.unionByName(fresh), "_new", first_key)
    placed = placed.withColumn("sale_sk", F.when(F.col("_insert"), F.col("_new")).otherwise(F.col("sale_sk")))
    others = facts.join(files, "source_file", "left_anti")
    return others.select(*sales.FACT_COLUMNS).unionByName(placed.select(*sales.FACT_COLUMNS))


def replace_facts(facts: DataFrame, lines: DataFrame, files: DataFrame, batch_id: str, clock, first_key: int) -> DataFrame:
    """The fact once its rows of ``files`` (column ``source_file``) are replaced by the keyed ``lines`` of those files.

    A line that was stored before keeps its ``sale_sk`` and ``created_at`` (those of the smallest key if it was
    stored twice). Stored facts without a line are left out, even if no line of their file is valid.
    """
    ts = F.lit(clock).cast("timestamp")
    old = facts.join(files, "source_file", "left_semi").groupBy(*sales.FACT_KEY).agg(F.min(F.struct("sale_sk", "created_at")).alias("_old"))
    placed = assign_unused(lines.drop("batch_id").join(old, sales.FACT_KEY, "left"), "_new", first_key)
    current = placed.withColumns(
        {
            "sale_sk": F.coalesce("_old.sale_sk", "_new"),
            "created_at": F.coalesce("_old.created_at", ts),
            "updated_at": ts,
            "batch_id": F.lit(batch_id),
        }
    )
    others = facts.join(files, "source_file", "left_anti")
    return others.select(*sales.FACT_COLUMNS).unionByName(current.select(*sales.FACT_COLUMNS))


# ---------------------------------------------------------------------------------------------
# Previews of what a batch would change


def product_description_changes(valid: DataFrame, products: DataFrame) -> DataFrame:
    incoming = product_members(valid).select("stock_code", F.col("description").alias("new_description"))
    return (
        products.join(incoming, "stock_code")
        .where(~F.col("description").eqNullSafe(F.col("new_description")))
        .select("product_sk", "stock_code", F.col("description").alias("old_description"), "new_description")
    )


def new_dimension_members(
    valid: DataFrame, products: DataFrame, countries: DataFrame, dates: DataFrame
) -> DataFrame:
    p = (
        valid.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
        .join(products.select("stock_code"), "stock_code", "left_anti")
        .select(F.lit("product").alias("dimension"), F.col("stock_code").alias("member"), "lines")
    )
    c = (
        valid.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
        .join(countries.select("country"), "country", "left_anti")
        .select(F.lit("country").alias("dimension"), F.col("country").alias("member"), "lines")
    )
    d = (
        valid.groupBy(F.col("invoice_date").cast("date").alias("day_date")).agg(F.count(F.lit(1)).alias("lines"))
        .join(dates.select("day_date"), "day_date", "left_anti")
        .select(F.lit("date").alias("dimension"), F.date_format("day_date", "yyyy-MM-dd").alias("member"), "lines")
    )
    return p.unionByName(c).unionByName(d)


def fact_merge_summary(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """How keyed lines would merge: INSERT, UPDATE (a merged column differs) or SAME.

    Lines of files that the fact doesn't know are inserts without a comparison.
    """
    compared = [c for c in MERGED_COLUMNS if c != "batch_id"]
    files = written(lines.select("source_file").distinct(), "merged-files")
    candidates = facts.join(files, "source_file", "left_semi").select(*sales.FACT_KEY, *compared)
    known = written(candidates.select("source_file").distinct(), "known-files")
    renamed = candidates.select(*sales.FACT_KEY, *[F.col(c).alias(f"_f_{c}") for c in compared], F.lit(True).alias("_hit"))
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    hit = F.col("_hit").isNotNull()
    joined = lines.join(known, "source_file", "left_semi").select(*sales.FACT_KEY, *compared).join(renamed, sales.FACT_KEY, "left")
    joined = joined.select(*sales.FACT_KEY, hit.alias("_matched"), (hit & differs).alias("_differs"))
    fresh = lines.join(known, "source_file", "left_anti").select(*sales.FACT_KEY, F.lit(False).alias("_matched"), F.lit(False).alias("_differs"))
    per_line = joined.unionByName(fresh).groupBy(*sales.FACT_KEY).agg(F.max("_matched").alias("matched"), F.max("_differs").alias("any_diff"))
    action = F.when(~F.col("matched"), "INSERT").when(F.col("any_diff"), "UPDATE").otherwise("SAME")
    counts = per_line.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("lines"))
    spark = facts.sparkSession
    all_actions = spark.createDataFrame([("INSERT",), ("UPDATE",), ("SAME",)], "action string")
    return all_actions.join(counts, "action", "left").select("action", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the previews, over the classification SQL's valid lines; the
# tests use it as an independent statement of what the previews return.


def _valid_lines_sql(classified_sql: str) -> str:
    return f"SELECT * FROM ({classified_sql}) c WHERE reason IS NULL"


def product_description_changes_sql(classified_sql: str) -> str:
    return f"""
WITH v AS ({_valid_lines_sql(classified_sql)}), incoming AS (
  SELECT stock_code, description AS new_description FROM (
    SELECT stock_code, description, ROW_NUMBER() OVER (
        PARTITION BY stock_code ORDER BY invoice_date DESC NULLS LAST, source_file DESC, row_seq DESC) AS rn
    FROM v
  ) t WHERE rn = 1
)
SELECT p.product_sk, p.stock_code, p.description AS old_description, i.new_description
FROM product_dim p JOIN incoming i ON p.stock_code = i.stock_code
WHERE p.description IS DISTINCT FROM i.new_description
"""


def new_dimension_members_sql(classified_sql: str) -> str:
    return f"""
WITH v AS ({_valid_lines_sql(classified_sql)})
SELECT 'product' AS dimension, stock_code AS member, CAST(COUNT(*) AS BIGINT) AS lines FROM v
WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.stock_code = v.stock_code) GROUP BY stock_code
UNION ALL
SELECT 'country', country, CAST(COUNT(*) AS BIGINT) FROM v
WHERE NOT EXISTS (SELECT 1 FROM country_dim c WHERE c.country = v.country) GROUP BY country
UNION ALL
SELECT 'date', strftime(CAST(invoice_date AS DATE), '%Y-%m-%d'), CAST(COUNT(*) AS BIGINT) FROM v
WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.day_date = CAST(v.invoice_date AS DATE))
GROUP BY CAST(invoice_date AS DATE)
"""


def _member_keys_sql(dim: str, key: str, sk: str, incoming: str) -> str:
    """Smallest key per business key after the batch's absent members get max + 1, + 2, ... in key order."""
    return f"""(
  SELECT {key}, MIN({sk}) AS {sk} FROM (
    SELECT {key}, {sk} FROM {dim}
    UNION ALL
    SELECT {key}, (SELECT COALESCE(MAX({sk}), 0) FROM {dim}) + ROW_NUMBER() OVER (ORDER BY {key} ASC NULLS FIRST)
    FROM (SELECT DISTINCT {key} FROM ({incoming}) i
          WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = i.{key})) n
  ) u GROUP BY {key}
)"""


def fact_merge_summary_sql(classified_sql: str) -> str:
    valid = f"SELECT *, CAST(invoice_date AS DATE) AS day_date FROM ({_valid_lines_sql(classified_sql)}) c"
    compared = [c for c in MERGED_COLUMNS if c != "batch_id"]
    differs = " OR ".join(f"k.{c} IS DISTINCT FROM f.{c}" for c in compared)
    return f"""
WITH v AS ({valid}),
pk AS {_member_keys_sql("product_dim", "stock_code", "product_sk", "SELECT stock_code FROM v")},
ck AS {_member_keys_sql("country_dim", "country", "country_sk", "SELECT country FROM v")},
dk AS {_member_keys_sql("date_dim", "day_date", "date_sk", "SELECT day_date FROM v")},
k AS (
  SELECT v.invoice_no, v.stock_code, v.source_file, v.row_seq, pk.product_sk, ck.country_sk, dk.date_sk,
    v.customer_id, v.quantity, v.unit_price, v.line_total, v.is_cancellation, v.invoice_date
  FROM v LEFT JOIN pk ON v.stock_code = pk.stock_code LEFT JOIN ck ON v.country = ck.country
    LEFT JOIN dk ON v.day_date = dk.day_date
), m AS (
  SELECT bool_or(f.sale_sk IS NOT NULL) AS matched, bool_or(f.sale_sk IS NOT NULL AND ({differs})) AS any_diff
  FROM k LEFT JOIN sales_fact f ON k.invoice_no = f.invoice_no AND k.stock_code = f.stock_code
    AND k.source_file = f.source_file AND k.row_seq = f.row_seq
  GROUP BY k.invoice_no, k.stock_code, k.source_file, k.row_seq
), a AS (
  SELECT CASE WHEN NOT matched THEN 'INSERT' WHEN any_diff THEN 'UPDATE' ELSE 'SAME' END AS action FROM m
)
SELECT x.action, CAST(COUNT(a.action) AS BIGINT) AS lines
FROM (VALUES ('INSERT'), ('UPDATE'), ('SAME')) x(action) LEFT JOIN a ON a.action = x.action GROUP BY x.action
"""


def merged_files_sql(classified_sql: str) -> str:
    """Facts, inserts, updates, units and net value of each landing file once the valid lines are merged."""
    key = " AND ".join(f"f.{c} = v.{c}" for c in sales.FACT_KEY)
    return f"""
WITH v AS ({_valid_lines_sql(classified_sql)}), a AS (
  SELECT f.source_file, 1 AS stored, v.source_file IS NOT NULL AS hit,
    CASE WHEN v.source_file IS NULL THEN f.quantity ELSE v.quantity END AS quantity,
    CASE WHEN v.source_file IS NULL THEN f.line_total ELSE v.line_total END AS line_total
  FROM sales_fact f LEFT JOIN v ON {key}
  UNION ALL
  SELECT source_file, 0, FALSE, quantity, line_total FROM v WHERE NOT EXISTS (SELECT 1 FROM sales_fact f WHERE {key})
)
SELECT source_file, CAST(SUM(stored) AS BIGINT) AS facts_before, CAST(SUM(1 - stored) AS BIGINT) AS inserted,
  CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS updated, CAST(COUNT(*) AS BIGINT) AS facts_after,
  CAST(SUM(quantity) AS BIGINT) AS units_after, CAST(SUM(line_total) AS DECIMAL(24,4)) AS net_value_after
FROM a GROUP BY source_file
"""
