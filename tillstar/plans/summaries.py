"""Stored sales summaries that follow a growing fact without aggregating it again.

The fact's rows lie in folders that never change once written. For each folder a table of partial sums is
stored beside it: one row per part, summary, member and invoice. A summary of the current fact merges the
partial sums of its parts, so after a load only the folder that the load wrote is aggregated. Invoices stay in
the partial sums because one invoice may lie in several files and must still count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.sources.warehouse import FactPart, Warehouse, fact_part, path_exists

#: The member (as SQL) that a fact belongs to in each summary.
SUMMARIES = {
    "OVERALL": "'ALL'",
    "PRODUCT": "stock_code",
    "COUNTRY": "cast(country_sk as string)",
    "MONTH": "date_format(invoice_date, 'yyyy-MM')",
}
_SUMS_DDL = (
    "summary string, member string, invoice_no string, gross decimal(38,4), cancelled decimal(38,4), units bigint, "
    "sale boolean, cancellation boolean, part int"
)


def partial_sums(facts: DataFrame) -> DataFrame:
    """Sums per part (a column of ``facts``), summary, member and invoice."""
    sale = ~F.col("is_cancellation")
    members = F.array(*[F.struct(F.lit(name).alias("summary"), F.expr(member).alias("member")) for name, member in SUMMARIES.items()])
    return (
        facts.select(F.inline(members), "part", "invoice_no", "is_cancellation", "line_total", "quantity")
        .groupBy("summary", "member", "invoice_no", "part")
        .agg(
            F.coalesce(F.sum(F.when(sale, F.col("line_total"))), F.lit(0)).cast("decimal(38,4)").alias("gross"),
            F.coalesce(F.sum(F.when(~sale, F.abs("line_total"))), F.lit(0)).cast("decimal(38,4)").alias("cancelled"),
            F.coalesce(F.sum(F.when(sale, F.col("quantity").cast("bigint"))), F.lit(0)).alias("units"),
            F.bool_or(sale).alias("sale"),
            F.bool_or(~sale).alias("cancellation"),
        )
        .select("summary", "member", "invoice_no", "gross", "cancelled", "units", "sale", "cancellation", "part")
    )


def _stored(wh: Warehouse, folder: str | None) -> str:
    return f"{wh.root}/fact_sums/{folder or 'seed'}"


def store_sums(wh: Warehouse, parts: list[FactPart]) -> list[str | None]:
    """Aggregate the folders of ``parts`` that have no stored sums yet; returns those folders."""
    missing = [f for f in {p.folder for p in parts} if not path_exists(wh.spark, f"{_stored(wh, f)}/_SUCCESS")]
    for folder in missing:
        # All rows of the folder, also of parts that a later load has replaced: the sums then hold for good.
        if folder is None:
            rows = wh.facts([p._replace(folder=None) for p in parts]).withColumn("part", fact_part(len(parts)))
        else:
            rows = wh.spark.read.schema(f"{sales.TABLE_DDL['sales_fact']}, part int").parquet(f"{wh.root}/fact_rows/{folder}")
        partial_sums(rows).write.mode("overwrite").parquet(_stored(wh, folder))
    return missing


def read_sums(wh: Warehouse, parts: list[FactPart]) -> DataFrame:
    """The partial sums of ``parts``, which ``store_sums`` has stored."""
    found = []
    for folder in {p.folder for p in parts}:
        mine = [p.part for p in parts if p.folder == folder]
        found.append(wh.spark.read.schema(_SUMS_DDL).parquet(_stored(wh, folder)).where(F.col("part").isin(mine)))
    return reduce(DataFrame.unionByName, found)


def merge_sums(sums: DataFrame) -> DataFrame:
    """One row per summary and member. An invoice counts once, however many parts hold lines of it."""
    invoices = sums.groupBy("summary", "member", "invoice_no").agg(
        *[F.sum(c).alias(c) for c in ("gross", "cancelled", "units")], *[F.bool_or(c).alias(c) for c in ("sale", "cancellation")]
    )
    known = F.col("invoice_no").isNotNull()
    money = lambda c: F.sum(c).cast("decimal(24,4)")
    return invoices.groupBy("summary", "member").agg(
        money(F.col("gross")).alias("gross_revenue"),
        money(F.col("cancelled")).alias("cancelled_value"),
        money(F.col("gross") - F.col("cancelled")).alias("net_revenue"),
        F.sum("units").alias("units_sold"),
        F.count_if(known & F.col("sale")).alias("sale_invoices"),
        F.count_if(known & F.col("cancellation")).alias("cancelled_invoices"),
    )


def refresh_summaries(wh: Warehouse) -> DataFrame:
    """Bring the stored summaries up to date with the published fact and return them."""
    parts = wh.fact_parts()
    store_sums(wh, parts)
    path = f"{wh.root}/fact_summaries/version={wh.published_batch('sales_fact') or 'seed'}"
    merge_sums(read_sums(wh, parts)).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def restated_months(wh: Warehouse, before: list[FactPart], after: list[FactPart]) -> DataFrame:
    """Months whose net revenue, units or sale invoices differ between two states of the fact.

    Only months with an invoice in a part that changed are merged again, from stored sums. Facts are read only
    from folders without stored sums, so never from the parts that both states share.
    """
    store_sums(wh, before)
    store_sums(wh, after)
    replaced = [p for p in (*before, *after) if (p in before) != (p in after)]
    months = lambda parts: read_sums(wh, parts).where((F.col("summary") == "MONTH") & F.col("member").isNotNull())
    touched = months(replaced or before).where(F.lit(bool(replaced))).select("member").distinct()
    figures = {"net_revenue": "decimal(24,4)", "units_sold": "bigint", "sale_invoices": "bigint"}
    merged = {
        state: merge_sums(months(parts).join(touched, "member", "left_semi")).select("member", *[F.col(c).alias(f"{c}_{state}") for c in figures])
        for state, parts in (("before", before), ("after", after))
    }
    both = merged["before"].join(merged["after"], "member", "full")
    both = both.withColumns({f"{c}_{state}": F.coalesce(f"{c}_{state}", F.lit(0)).cast(kind) for c, kind in figures.items() for state in merged})
    differs = reduce(lambda x, y: x | y, [F.col(f"{c}_before") != F.col(f"{c}_after") for c in figures])
    change = (F.col("net_revenue_after") - F.col("net_revenue_before")).cast("decimal(24,4)").alias("revenue_change")
    return both.where(differs).select(
        F.to_date(F.concat("member", F.lit("-01"))).alias("month_start"),
        "net_revenue_before", "net_revenue_after", change,
        "units_sold_before", "units_sold_after", "sale_invoices_before", "sale_invoices_after",
    )
