"""What the lines say about products over time: their descriptions and the demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import written


def description_history(valid: DataFrame) -> DataFrame:
    """Every description a product has had, with the dates it held; the product dimension only keeps the last one.

    A day's description is that of its latest line (invoice time, then position). Lines are reduced to one row per
    product and day before the days are put in order, so even the busiest product is a short group.
    """
    latest = F.max_by("description", F.struct("invoice_date", "source_file", "row_seq"))
    known = valid.where("stock_code is not null and invoice_date is not null")
    days = known.groupBy("stock_code", F.to_date("invoice_date").alias("valid_from")).agg(latest.alias("description"))
    in_order = Window.partitionBy("stock_code").orderBy("valid_from")
    before = F.struct(F.lag("description").over(in_order).alias("d"), F.row_number().over(in_order).alias("n"))
    starts = days.withColumn("_before", before).where("_before.n = 1 or not (description <=> _before.d)")
    return starts.select(
        "stock_code",
        F.row_number().over(in_order).alias("version"),
        "description",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
    )


def description_history_sql(classified_sql: str) -> str:
    return f"""
WITH days AS (
  SELECT stock_code, CAST(invoice_date AS DATE) AS day, description FROM ({classified_sql}) c
  WHERE reason IS NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_code, CAST(invoice_date AS DATE)
                             ORDER BY invoice_date DESC, source_file DESC, row_seq DESC) = 1
), starts AS (
  SELECT * FROM days QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY stock_code ORDER BY day)
)
SELECT stock_code, CAST(row_number() OVER w AS INTEGER) AS version, description, day AS valid_from, lead(day) OVER w - 1 AS valid_to
FROM starts WINDOW w AS (PARTITION BY stock_code ORDER BY day)
"""


FORECAST_SCHEMA = "stock_code string, week_start date, kind string, forecast_units double, actual_units bigint"


def demand_forecast(facts: DataFrame, weeks: int = 4, spans: tuple[int, ...] = (1, 2, 4, 8, 13, 26, 52)) -> DataFrame:
    """Each product's expected units in the next ``weeks`` weeks, and the same forecast for the last known ones as a check.

    A product is expected to sell its mean of the latest weeks. How many weeks is the same for all products: the one of
    ``spans`` that would have forecast the ``weeks`` weeks before best, by squared error over all products. The check uses
    nothing from the weeks it is checked on. All of it comes from one aggregate over the sales.
    """
    spark = facts.sparkSession
    sold = facts.where("not is_cancellation")
    latest = sold.agg(F.max(F.to_date("invoice_date"))).first()[0]
    if latest is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    tomorrow = latest + dt.timedelta(days=1)
    ahead = tomorrow - dt.timedelta(days=tomorrow.weekday())  # the Monday after the last known week

    # Weeks back from `ahead`: 1 is the last known week, 0 or less isn't over yet.
    age = F.floor((F.date_diff(F.lit(ahead), F.to_date("invoice_date")) + 6) / 7)
    units = F.col("quantity").cast("bigint")

    def total(newest: int, oldest: int):
        return F.coalesce(F.sum(F.when(age.between(newest, oldest), units)), F.lit(0))

    # Forecasts made at the end of the known weeks, before the check weeks, and one such stretch earlier.
    cuts = [0, weeks, 2 * weeks]
    means = [(total(c + 1, c + s) / s).alias(f"mean_{c}_{s}") for c in cuts for s in spans]
    actual = [total(a, a).alias(f"week_{a}") for a in range(1, 2 * weeks + 1)]
    products = written(sold.groupBy("stock_code").agg(*means, *actual), "weekly-units")

    def error(cut: int, span: int):
        each = [F.pow(F.greatest(F.col(f"mean_{cut}_{span}"), F.lit(0)) - F.col(f"week_{a}"), 2) for a in range(cut - weeks + 1, cut + 1)]
        return F.sum(sum(each[1:], each[0])).alias(f"error_{cut}_{span}")

    errors = products.agg(*[error(c, s) for c in cuts[1:] for s in spans]).first()

    def forecast(cut: int):
        best = min(spans, key=lambda s: errors[f"error_{cut + weeks}_{s}"])
        return F.greatest(F.col(f"mean_{cut}_{best}"), F.lit(0)).cast("double")

    rows = []
    for a in range(weeks, -weeks, -1):
        known = a > 0
        rows.append(
            F.struct(
                F.lit(ahead - dt.timedelta(weeks=a)).alias("week_start"),
                F.lit("CHECK" if known else "FORECAST").alias("kind"),
                forecast(weeks if known else 0).alias("forecast_units"),
                (F.col(f"week_{a}") if known else F.lit(None)).cast("bigint").alias("actual_units"),
            )
        )
    return products.select("stock_code", F.inline(F.array(*rows)))
