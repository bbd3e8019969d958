"""Presentation reports that combine the latest run with the whole fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.money import percent
from tillstar.operators import audit, kpis
from tillstar.sources.warehouse import Warehouse

# position, metric, unit, source column of the one-row wide frame
RUN_REPORT_METRICS = [
    (10, "source_rows", "rows"),
    (20, "staged_rows", "rows"),
    (30, "null_customers", "rows"),
    (40, "duplicates", "rows"),
    (50, "bad_quantity", "rows"),
    (60, "bad_price", "rows"),
    (70, "rejected", "rows"),
    (80, "rejected_pct", "percent"),
    (90, "fact_lines", "rows"),
    (100, "cancellation_lines", "rows"),
    (110, "units_sold", "units"),
    (120, "gross_revenue", "GBP"),
    (130, "cancelled_value", "GBP"),
    (140, "net_revenue", "GBP"),
    (150, "avg_ticket", "GBP per invoice"),
    (160, "cancellation_rate_pct", "percent"),
]


def run_report(wh: Warehouse) -> DataFrame:
    """Sixteen metrics: load figures of the latest successful run, then headline fact figures.

    Everything is aggregated into one wide row (one pass per table) and unpivoted, so no table is
    scanned once per metric. No rows when no run succeeded.
    """
    spark = wh.spark
    run = audit.latest_success(wh.run_log()).select(
        "batch_id", "source_rows", "staged_rows", F.col("rejected_rows").alias("rejected")
    )
    row = run.first()
    if row is None:
        return spark.createDataFrame([], "position int, metric string, value decimal(24,4), unit string")
    b = row["batch_id"]
    staged = wh.batch("staging", b)
    null_customers = (
        staged.agg(F.count_if(F.col("customer_id").isNull()).alias("null_customers"))
        if staged is not None
        else spark.createDataFrame([(0,)], "null_customers bigint")
    )
    r = F.col("reason")
    rejects = wh.quarantine().where(F.col("batch_id") == b).agg(
        F.count_if(r == sales.DUPLICATE).alias("duplicates"),
        F.count_if(r == sales.BAD_QUANTITY).alias("bad_quantity"),
        F.count_if(r == sales.BAD_PRICE).alias("bad_price"),
    )
    overall = kpis.overall_kpis(wh.table("sales_fact"))
    wide = (
        run.crossJoin(null_customers)
        .crossJoin(rejects)
        .crossJoin(overall)
        .withColumn("rejected_pct", percent(F.col("rejected"), F.col("source_rows")))
    )
    stack = "stack({n}, {rows}) as (position, metric, unit, value)".format(
        n=len(RUN_REPORT_METRICS),
        rows=", ".join(f"{p}, '{m}', '{u}', cast({m} as decimal(24,4))" for p, m, u in RUN_REPORT_METRICS),
    )
    return wide.select(F.expr(stack)).select(
        F.col("position").cast("int"), "metric", F.col("value").cast("decimal(24,4)"), "unit"
    )
