"""Sales indicators over the fact: revenues, units, invoices, ticket and cancellation rate.

Definitions shared by every report: a sale is a line with ``is_cancellation`` false; gross revenue is
the sum of sale line totals, cancelled value the sum of absolute cancellation totals, and net revenue
gross minus cancelled (``batch_kpis`` alone uses the signed sum of all totals). Invoices are distinct
``invoice_no`` texts, case mattering. Sums and ratios are 0 on empty input.

Plan shape. Counting several distinct invoice sets in one aggregate makes Spark ``Expand`` every line
once per distinct set. Instead the lines are first aggregated to (report keys, invoice) grain - a
map-side partial aggregate that also absorbs hot products and invoices - and the distinct counts become
plain conditional counts over that much smaller grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum, percent, ratio_4
from tillstar.operators.keys import assign_sequence
from tillstar.session import checkpoint_root, written

def _sale() -> Column:
    return ~F.col("is_cancellation")


def _cancel() -> Column:
    return F.col("is_cancellation")


def _invoice_grain(facts: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    """Aggregate fact lines to (keys, invoice_no)."""
    return facts.groupBy(*keys, "invoice_no").agg(
        F.sum(F.when(_sale(), F.col("line_total"))).alias("_gross"),
        F.sum(F.when(_cancel(), F.abs(F.col("line_total")))).alias("_cancelled"),
        F.sum(F.when(F.col("is_cancellation").isNotNull(), F.col("line_total"))).alias("_signed"),
        F.sum(F.when(_sale(), F.col("quantity").cast("bigint"))).alias("_units"),
        F.sum(F.when(_cancel(), F.abs(F.col("quantity").cast("bigint")))).alias("_units_c"),
        F.count_if(_sale()).alias("_sale_lines"),
        F.count_if(_cancel()).alias("_cancel_lines"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("customer_id").isNull()).alias("_null_cust"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        *extra,
    )


def _measures(grain: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    """Aggregate invoice-grain rows to report keys with the shared measures."""
    known = F.col("invoice_no").isNotNull()
    return grain.groupBy(*keys).agg(
        money_sum(F.col("_gross")).alias("gross_revenue"),
        money_sum(F.col("_cancelled")).alias("cancelled_value"),
        money_sum(F.col("_signed")).alias("signed_revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("_units_c"), F.lit(0)).cast("bigint").alias("units_cancelled"),
        F.count_if(known & (F.col("_sale_lines") > 0)).alias("sale_invoices"),
        F.count_if(known & (F.col("_cancel_lines") > 0)).alias("cancelled_invoices"),
        F.count_if(known).alias("total_invoices"),
        F.coalesce(F.sum("_cancel_lines"), F.lit(0)).cast("bigint").alias("cancellation_lines"),
        F.coalesce(F.sum("_null_cust"), F.lit(0)).cast("bigint").alias("null_customer_lines"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("fact_lines"),
        F.min("_first").alias("first_invoice_at"),
        F.max("_last").alias("last_invoice_at"),
        *extra,
    )


def sales_measures(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Shared measures per ``keys`` (all rows when ``keys`` is empty), plus ``net_revenue``."""
    m = _measures(_invoice_grain(facts, keys), keys)
    return m.withColumn("net_revenue", (F.col("gross_revenue") - F.col("cancelled_value")).cast("decimal(20,4)"))


def _month(c: str = "invoice_date") -> Column:
    return F.trunc(F.col(c).cast("date"), "month")


# ---------------------------------------------------------------------------------------------


def overall_kpis(facts: DataFrame) -> DataFrame:
    """Headline indicators over the whole fact, one row."""
    m = sales_measures(facts, [])
    return m.select(
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "units_sold",
        "units_cancelled",
        (F.col("units_sold") - F.col("units_cancelled")).alias("units_net"),
        ratio_4(F.col("net_revenue"), F.col("sale_invoices")).alias("avg_ticket"),
        percent(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancellation_rate_pct"),
        "sale_invoices",
        "cancelled_invoices",
        "total_invoices",
        "cancellation_lines",
        "null_customer_lines",
        "fact_lines",
        F.col("first_invoice_at").cast("timestamp_ntz").alias("first_invoice_at"),
        F.col("last_invoice_at").cast("timestamp_ntz").alias("last_invoice_at"),
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Per calendar month with facts: revenues, units, invoices and cancellation rate."""
    m = sales_measures(facts.withColumn("month_start", _month()), ["month_start"])
    return monthly_columns(m)


def monthly_columns(m: DataFrame) -> DataFrame:
    return m.select(
        "month_start",
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "units_sold",
        "sale_invoices",
        "cancelled_invoices",
        percent(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancellation_rate_pct"),
    )



def product_ranking(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per (stock_code, description) of joined members: units, revenues, sale invoices, dense rank."""
    joined = facts.drop("stock_code", "description").join(
        products.select("product_sk", "stock_code", "description"), "product_sk"
    )
    # One row per product, used twice below: written once so the fact is aggregated once.
    checkpoint_root(facts.sparkSession)
    m = sales_measures(joined, ["stock_code", "description"]).checkpoint(eager=True)
    ranked_keys = assign_sequence(
        m.select("units_cancelled", "units_sold", "stock_code")
        .withColumn("units_net", F.col("units_sold") - F.col("units_cancelled"))
        .select("units_net", "stock_code")
        .distinct(),
        [F.desc("units_net"), F.asc("stock_code")],
        "rank_units",
    )
    m = m.withColumn("units_net", F.col("units_sold") - F.col("units_cancelled"))
    return m.join(ranked_keys, ["units_net", "stock_code"]).select(
        "stock_code",
        "description",
        F.col("units_sold").alias("units_gross"),
        "units_cancelled",
        "units_net",
        "net_revenue",
        "gross_revenue",
        "cancelled_value",
        "sale_invoices",
        "rank_units",
    )


def _measures_and_members(facts: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """Shared measures per ``key`` and the number of its distinct known values of ``member``.

    The fact is aggregated once, to (key, member, invoice); both results come from that much smaller table.
    """
    grain = written(_invoice_grain(facts, [key, member]), "invoices")
    sums = [c for c in grain.columns if c.startswith("_") and c not in ("_first", "_last")]
    invoices = grain.groupBy(key, "invoice_no").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    m = _measures(invoices, [key]).withColumn("net_revenue", (F.col("gross_revenue") - F.col("cancelled_value")).cast("decimal(20,4)"))
    known = grain.where(F.col(member).isNotNull()).select(F.col(key).alias("_of"), member).distinct()
    members = known.groupBy("_of").agg(F.count(F.lit(1)).alias(name))
    return m.join(members, F.col(key).eqNullSafe(F.col("_of")), "left").drop("_of").fillna(0, subset=[name])


def country_ranking(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country text: revenues, units sold, sale invoices, known customers and rank by net revenue."""
    joined = facts.join(countries.select("country_sk", "country"), "country_sk")
    m = _measures_and_members(joined, "country", "customer_id", "known_customers")
    ranked = assign_sequence(m, [F.desc("net_revenue"), F.asc("country")], "rank_revenue")
    return ranked.select(
        "country",
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "units_sold",
        "sale_invoices",
        F.col("known_customers").cast("bigint"),
        "rank_revenue",
    )


def customer_ranking(facts: DataFrame) -> DataFrame:
    """Per identified customer: revenues, units, invoices, countries and rank by net revenue."""
    known = facts.where(F.col("customer_id").isNotNull())
    m = _measures_and_members(known, "customer_id", "country_sk", "countries")
    ranked = assign_sequence(m, [F.desc("net_revenue"), F.asc("customer_id")], "rank_revenue")
    return ranked.select(
        "customer_id",
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "units_sold",
        "sale_invoices",
        "cancelled_invoices",
        F.col("countries").cast("bigint"),
        "rank_revenue",
    )


def top_products(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of the product ranking (rank, then description with NULL first).

    Only the k best rows are taken (a distributed top-k); their dense rank is computed among
    themselves, which equals the global rank because every better row is among them.
    """
    joined = facts.drop("stock_code", "description").join(
        products.select("product_sk", "stock_code", "description"), "product_sk"
    )
    m = sales_measures(joined, ["stock_code", "description"]).withColumn(
        "units_net", F.col("units_sold") - F.col("units_cancelled")
    )
    top = m.orderBy(F.desc("units_net"), F.asc("stock_code"), F.asc_nulls_first("description")).limit(k)
    w = Window.orderBy(F.desc("units_net"), F.asc("stock_code"))
    return top.withColumn("rank_units", F.dense_rank().over(w).cast("bigint")).select(
        "stock_code",
        "description",
        F.col("units_sold").alias("units_gross"),
        "units_cancelled",
        "units_net",
        "net_revenue",
        "gross_revenue",
        "cancelled_value",
        "sale_invoices",
        "rank_units",
    )


def top_countries(facts: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The k best countries by net revenue (ties by country text)."""
    joined = facts.join(countries.select("country_sk", "country"), "country_sk")
    m = _measures_and_members(joined, "country", "customer_id", "known_customers")
    top = m.orderBy(F.desc("net_revenue"), F.asc("country")).limit(k)
    w = Window.orderBy(F.desc("net_revenue"), F.asc("country"))
    return top.withColumn(
        "rank_revenue", F.row_number().over(w).cast("bigint")
    ).select(
        "country",
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "units_sold",
        "sale_invoices",
        F.col("known_customers").cast("bigint"),
        "rank_revenue",
    )


def fact_profile(facts: DataFrame) -> DataFrame:
    """Distinct invoices, products, countries and dates, and the gross ticket."""
    m = sales_measures(facts, [])
    # Distinct combinations first: several distinct counts repeat each of their input rows.
    dims = facts.select("product_sk", "country_sk", "date_sk").distinct().agg(
        F.count_distinct("product_sk").alias("products"),
        F.count_distinct("country_sk").alias("countries"),
        F.count_distinct("date_sk").alias("dates"),
    )
    return m.crossJoin(dims).select(
        F.col("total_invoices").alias("invoices"),
        "products",
        "countries",
        "dates",
        "sale_invoices",
        "gross_revenue",
        ratio_4(F.col("gross_revenue"), F.col("sale_invoices")).alias("gross_ticket"),
    )


def invoice_totals(facts: DataFrame) -> DataFrame:
    """One row per invoice text: lines, signed quantity and value, cancellation, customers, time."""
    return (
        facts.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("net_quantity"),
            money_sum(F.col("line_total")).alias("net_value"),
            F.coalesce(F.max(F.col("is_cancellation")), F.lit(False)).alias("is_cancellation"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("invoice_date").cast("timestamp_ntz").alias("first_invoice_at"),
            F.max("invoice_date").cast("timestamp_ntz").alias("last_invoice_at"),
        )
    )


def country_monthly_trend(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country text and month: revenues, invoices and cancellation rate."""
    joined = facts.join(countries.select("country_sk", "country"), "country_sk").withColumn("month_start", _month())
    m = sales_measures(joined, ["country", "month_start"])
    return m.select(
        "country",
        "month_start",
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "sale_invoices",
        "cancelled_invoices",
        percent(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancellation_rate_pct"),
    )


def product_monthly_units(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units and net revenue per stock code and month (a key with several members counts per member)."""
    joined = facts.drop("stock_code").join(products.select("product_sk", "stock_code"), "product_sk").withColumn("month_start", _month())
    m = joined.groupBy("stock_code", "month_start").agg(
        F.coalesce(F.sum(F.when(_sale(), F.col("quantity").cast("bigint"))), F.lit(0)).cast("bigint").alias("units_gross"),
        F.coalesce(F.sum(F.when(_cancel(), F.abs(F.col("quantity").cast("bigint")))), F.lit(0)).cast("bigint").alias("units_cancelled"),
        money_sum(F.when(_sale(), F.col("line_total"))).alias("_g"),
        money_sum(F.when(_cancel(), F.abs(F.col("line_total")))).alias("_c"),
    )
    return m.select(
        "stock_code",
        "month_start",
        "units_gross",
        "units_cancelled",
        (F.col("units_gross") - F.col("units_cancelled")).alias("units_net"),
        (F.col("_g") - F.col("_c")).cast("decimal(20,4)").alias("net_revenue"),
    )


def weekday_revenue(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and invoices per weekday label of the date dimension."""
    joined = facts.join(dates.select("date_sk", "weekday_name"), "date_sk")
    m = sales_measures(joined, ["weekday_name"])
    return m.select("weekday_name", "gross_revenue", "cancelled_value", "net_revenue", "sale_invoices", "fact_lines")


def quarterly_revenue(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, units and invoices per (year, quarter) of the date dimension."""
    joined = facts.join(dates.select("date_sk", "year", "quarter"), "date_sk")
    m = sales_measures(joined, ["year", "quarter"])
    return m.select(
        F.col("year").cast("smallint"),
        F.col("quarter").cast("smallint"),
        "gross_revenue",
        "cancelled_value",
        "net_revenue",
        "units_sold",
        "sale_invoices",
    )


def country_cancellation_rates(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country text: invoices, cancelled invoices, rate, cancellation lines and value."""
    joined = facts.join(countries.select("country_sk", "country"), "country_sk")
    m = sales_measures(joined, ["country"])
    return m.select(
        "country",
        "total_invoices",
        "cancelled_invoices",
        percent(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancellation_rate_pct"),
        "cancellation_lines",
        "cancelled_value",
    )


def batch_kpis(facts: DataFrame, batch_id: str, computed_at) -> DataFrame:
    """One batch's indicators from the fact rows it last wrote; net revenue is the signed sum."""
    m = _measures(_invoice_grain(facts.where(F.col("batch_id") == F.lit(batch_id)), []), [])
    return m.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(computed_at).cast("timestamp").alias("computed_at"),
        "gross_revenue",
        "cancelled_value",
        F.col("signed_revenue").alias("net_revenue"),
        "units_sold",
        "units_cancelled",
        "sale_invoices",
        "cancelled_invoices",
        ratio_4(F.col("signed_revenue"), F.col("sale_invoices")).alias("avg_ticket"),
        percent(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancellation_rate_pct"),
        "fact_lines",
        "null_customer_lines",
    )


def dirty_lines_monthly_revenue(classified: DataFrame) -> DataFrame:
    """Monthly indicators straight from classified landing lines (valid lines only, no dimensions)."""
    valid = classified.where(F.col("reason").isNull()).select(
        "invoice_no",
        F.col("is_cancel").alias("is_cancellation"),
        F.col("qty").alias("quantity"),
        "line_total",
        F.col("cust").alias("customer_id"),
        F.col("ts").alias("invoice_date"),
    )
    return monthly_trend(valid)


# ---------------------------------------------------------------------------------------------
# Approximate distinct counts (HyperLogLog++), for facts too large for exact distinct counts.

APPROX_RSD = 0.01


def approx_distinct_customers_by_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    joined = facts.join(countries.select("country_sk", "country"), "country_sk")
    return joined.groupBy("country").agg(
        F.approx_count_distinct("customer_id", APPROX_RSD).cast("double").alias("known_customers_approx")
    )


def approx_monthly_invoices(facts: DataFrame) -> DataFrame:
    return (
        facts.withColumn("month_start", _month())
        .groupBy("month_start")
        .agg(
            F.approx_count_distinct(F.when(_sale(), F.col("invoice_no")), APPROX_RSD).cast("double").alias("sale_invoices_approx"),
            F.approx_count_distinct(F.when(_cancel(), F.col("invoice_no")), APPROX_RSD).cast("double").alias("cancelled_invoices_approx"),
            F.approx_count_distinct("invoice_no", APPROX_RSD).cast("double").alias("total_invoices_approx"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Quarantine reports


def rejects_by_reason(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def rejects_all_time(quarantine: DataFrame) -> DataFrame:
    return (
        quarantine.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc("reason"))
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests as independent statements of the measures.
# Ratios are rounded half up in scaled integers, because DuckDB divides decimals in floating point.


def _monthly_sql(source: str) -> str:
    return f"""
WITH m AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
    COALESCE(SUM(line_total) FILTER (WHERE NOT is_cancellation), 0) AS gross,
    COALESCE(SUM(abs(line_total)) FILTER (WHERE is_cancellation), 0) AS cancelled,
    COALESCE(SUM(quantity) FILTER (WHERE NOT is_cancellation), 0) AS units,
    COUNT(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS sale_inv,
    COUNT(DISTINCT invoice_no) FILTER (WHERE is_cancellation) AS canc_inv,
    COUNT(DISTINCT invoice_no) AS all_inv
  FROM ({source}) t GROUP BY 1
)
SELECT month_start, strftime(month_start, '%Y-%m') AS year_month,
  CAST(gross AS DECIMAL(20,4)) AS gross_revenue,
  CAST(cancelled AS DECIMAL(20,4)) AS cancelled_value,
  CAST(gross - cancelled AS DECIMAL(20,4)) AS net_revenue,
  CAST(units AS BIGINT) AS units_sold,
  CAST(sale_inv AS BIGINT) AS sale_invoices,
  CAST(canc_inv AS BIGINT) AS cancelled_invoices,
  CAST(CASE WHEN all_inv = 0 THEN 0
       ELSE CAST((2 * canc_inv * 1000000 + all_inv) // (2 * all_inv) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(9,4))
    AS cancellation_rate_pct
FROM m
"""


MONTHLY_TREND_SQL = _monthly_sql("SELECT * FROM sales_fact")

def dirty_lines_monthly_revenue_sql(classified_sql: str) -> str:
    """Monthly revenue over the valid rows of a classification query."""
    return _monthly_sql(f"SELECT * FROM ({classified_sql}) c WHERE reason IS NULL")

OVERALL_KPIS_SQL = """
WITH a AS (
  SELECT
    COALESCE(SUM(line_total) FILTER (WHERE NOT is_cancellation), 0) AS gross,
    COALESCE(SUM(abs(line_total)) FILTER (WHERE is_cancellation), 0) AS cancelled,
    COALESCE(SUM(quantity) FILTER (WHERE NOT is_cancellation), 0) AS units,
    COALESCE(SUM(abs(quantity)) FILTER (WHERE is_cancellation), 0) AS units_c,
    COUNT(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS sale_inv,
    COUNT(DISTINCT invoice_no) FILTER (WHERE is_cancellation) AS canc_inv,
    COUNT(DISTINCT invoice_no) AS all_inv,
    COUNT(*) FILTER (WHERE is_cancellation) AS canc_lines,
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_cust,
    COUNT(*) AS lines,
    MIN(invoice_date) AS first_at, MAX(invoice_date) AS last_at
  FROM sales_fact
), n AS (SELECT *, CAST((gross - cancelled) * 10000 AS HUGEINT) AS net_units FROM a)
SELECT CAST(gross AS DECIMAL(20,4)) AS gross_revenue,
  CAST(cancelled AS DECIMAL(20,4)) AS cancelled_value,
  CAST(gross - cancelled AS DECIMAL(20,4)) AS net_revenue,
  CAST(units AS BIGINT) AS units_sold,
  CAST(units_c AS BIGINT) AS units_cancelled,
  CAST(units - units_c AS BIGINT) AS units_net,
  CAST(CASE WHEN sale_inv = 0 THEN 0
       WHEN net_units >= 0 THEN CAST((2 * net_units + sale_inv) // (2 * sale_inv) AS DECIMAL(38,0)) * 0.0001
       ELSE -CAST((-2 * net_units + sale_inv) // (2 * sale_inv) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(20,4)) AS avg_ticket,
  CAST(CASE WHEN all_inv = 0 THEN 0
       ELSE CAST((2 * canc_inv * 1000000 + all_inv) // (2 * all_inv) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(9,4))
    AS cancellation_rate_pct,
  CAST(sale_inv AS BIGINT) AS sale_invoices, CAST(canc_inv AS BIGINT) AS cancelled_invoices,
  CAST(all_inv AS BIGINT) AS total_invoices, CAST(canc_lines AS BIGINT) AS cancellation_lines,
  CAST(null_cust AS BIGINT) AS null_customer_lines, CAST(lines AS BIGINT) AS fact_lines,
  first_at AS first_invoice_at, last_at AS last_invoice_at
FROM n
"""

REJECTS_BY_REASON_SQL = """
SELECT batch_id, reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM reject_history GROUP BY batch_id, reason
"""

REJECTS_ALL_TIME_SQL = """
SELECT reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM reject_history GROUP BY reason
"""


def pct_sql(part: str, whole: str) -> str:
    """100 x part / whole, 4 places half up, 0 when whole is 0 (counts only)."""
    return (
        f"CAST(CASE WHEN {whole} = 0 THEN 0 ELSE CAST((2 * {part} * 1000000 + {whole}) // (2 * {whole}) "
        f"AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(9,4))"
    )


def _money_ratio_sql(money: str, count: str) -> str:
    """money / count, 4 places half up (away from zero for negatives), 0 when count is 0."""
    v = f"CAST(({money}) * 10000 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {count} = 0 THEN 0 "
        f"WHEN {v} >= 0 THEN CAST((2 * {v} + {count}) // (2 * {count}) AS DECIMAL(38,0)) * 0.0001 "
        f"ELSE -CAST((-2 * {v} + {count}) // (2 * {count}) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(20,4))"
    )


# Sums over sales and cancellations shared by the grouped reports below.
_SALE_SUMS_SQL = """
    COALESCE(SUM(line_total) FILTER (WHERE NOT is_cancellation), 0) AS gross,
    COALESCE(SUM(abs(line_total)) FILTER (WHERE is_cancellation), 0) AS cancelled,
    COALESCE(SUM(quantity) FILTER (WHERE NOT is_cancellation), 0) AS units,
    COALESCE(SUM(abs(quantity)) FILTER (WHERE is_cancellation), 0) AS units_c,
    COUNT(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS sale_inv,
    COUNT(DISTINCT invoice_no) FILTER (WHERE is_cancellation) AS canc_inv,
    COUNT(DISTINCT invoice_no) AS all_inv"""

_MONEY_SQL = """CAST(gross AS DECIMAL(20,4)) AS gross_revenue, CAST(cancelled AS DECIMAL(20,4)) AS cancelled_value,
  CAST(gross - cancelled AS DECIMAL(20,4)) AS net_revenue"""

COUNTRY_RANKING_SQL = f"""
WITH g AS (
  SELECT d.country, {_SALE_SUMS_SQL}, COUNT(DISTINCT f.customer_id) AS customers
  FROM sales_fact f JOIN country_dim d ON f.country_sk = d.country_sk GROUP BY d.country
)
SELECT country, {_MONEY_SQL}, CAST(units AS BIGINT) AS units_sold, CAST(sale_inv AS BIGINT) AS sale_invoices,
  CAST(customers AS BIGINT) AS known_customers,
  CAST(DENSE_RANK() OVER (ORDER BY gross - cancelled DESC, country ASC) AS BIGINT) AS rank_revenue
FROM g
"""

TOP_COUNTRIES_SQL = f"SELECT * FROM ({COUNTRY_RANKING_SQL}) r WHERE rank_revenue <= 10"

PRODUCT_RANKING_SQL = f"""
WITH g AS (
  SELECT p.stock_code, p.description, {_SALE_SUMS_SQL}
  FROM sales_fact f JOIN product_dim p ON f.product_sk = p.product_sk GROUP BY p.stock_code, p.description
)
SELECT stock_code, description, CAST(units AS BIGINT) AS units_gross, CAST(units_c AS BIGINT) AS units_cancelled,
  CAST(units - units_c AS BIGINT) AS units_net, CAST(gross - cancelled AS DECIMAL(20,4)) AS net_revenue,
  CAST(gross AS DECIMAL(20,4)) AS gross_revenue, CAST(cancelled AS DECIMAL(20,4)) AS cancelled_value,
  CAST(sale_inv AS BIGINT) AS sale_invoices,
  CAST(DENSE_RANK() OVER (ORDER BY units - units_c DESC, stock_code ASC) AS BIGINT) AS rank_units
FROM g
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_RANKING_SQL}) r ORDER BY rank_units ASC, description ASC NULLS FIRST LIMIT 10
"""

CUSTOMER_RANKING_SQL = f"""
WITH g AS (
  SELECT customer_id, {_SALE_SUMS_SQL}, COUNT(DISTINCT country_sk) AS countries
  FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, {_MONEY_SQL}, CAST(units AS BIGINT) AS units_sold, CAST(sale_inv AS BIGINT) AS sale_invoices,
  CAST(canc_inv AS BIGINT) AS cancelled_invoices, CAST(countries AS BIGINT) AS countries,
  CAST(DENSE_RANK() OVER (ORDER BY gross - cancelled DESC, customer_id ASC) AS BIGINT) AS rank_revenue
FROM g
"""

FACT_PROFILE_SQL = f"""
WITH a AS (
  SELECT COUNT(DISTINCT invoice_no) AS inv, COUNT(DISTINCT product_sk) AS p, COUNT(DISTINCT country_sk) AS c,
    COUNT(DISTINCT date_sk) AS d, COUNT(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS sale_inv,
    COALESCE(SUM(line_total) FILTER (WHERE NOT is_cancellation), 0) AS gross
  FROM sales_fact
)
SELECT CAST(inv AS BIGINT) AS invoices, CAST(p AS BIGINT) AS products, CAST(c AS BIGINT) AS countries,
  CAST(d AS BIGINT) AS dates, CAST(sale_inv AS BIGINT) AS sale_invoices, CAST(gross AS DECIMAL(20,4)) AS gross_revenue,
  {_money_ratio_sql("gross", "sale_inv")} AS gross_ticket
FROM a
"""

INVOICE_TOTALS_SQL = """
SELECT invoice_no, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS net_quantity,
  CAST(SUM(line_total) AS DECIMAL(20,4)) AS net_value, bool_or(is_cancellation) AS is_cancellation,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
  MIN(invoice_date) AS first_invoice_at, MAX(invoice_date) AS last_invoice_at
FROM sales_fact GROUP BY invoice_no
"""

COUNTRY_MONTHLY_TREND_SQL = f"""
WITH g AS (
  SELECT d.country, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month_start, {_SALE_SUMS_SQL}
  FROM sales_fact f JOIN country_dim d ON f.country_sk = d.country_sk GROUP BY 1, 2
)
SELECT country, month_start, {_MONEY_SQL}, CAST(sale_inv AS BIGINT) AS sale_invoices,
  CAST(canc_inv AS BIGINT) AS cancelled_invoices, {pct_sql("canc_inv", "all_inv")} AS cancellation_rate_pct
FROM g
"""

PRODUCT_MONTHLY_UNITS_SQL = f"""
WITH g AS (
  SELECT p.stock_code, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month_start, {_SALE_SUMS_SQL}
  FROM sales_fact f JOIN product_dim p ON f.product_sk = p.product_sk GROUP BY 1, 2
)
SELECT stock_code, month_start, CAST(units AS BIGINT) AS units_gross, CAST(units_c AS BIGINT) AS units_cancelled,
  CAST(units - units_c AS BIGINT) AS units_net, CAST(gross - cancelled AS DECIMAL(20,4)) AS net_revenue
FROM g
"""

WEEKDAY_REVENUE_SQL = f"""
WITH g AS (
  SELECT d.weekday_name, {_SALE_SUMS_SQL}, COUNT(*) AS lines
  FROM sales_fact f JOIN date_dim d ON f.date_sk = d.date_sk GROUP BY d.weekday_name
)
SELECT weekday_name, {_MONEY_SQL}, CAST(sale_inv AS BIGINT) AS sale_invoices, CAST(lines AS BIGINT) AS fact_lines
FROM g
"""

QUARTERLY_REVENUE_SQL = f"""
WITH g AS (
  SELECT d.year, d.quarter, {_SALE_SUMS_SQL}
  FROM sales_fact f JOIN date_dim d ON f.date_sk = d.date_sk GROUP BY d.year, d.quarter
)
SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS SMALLINT) AS quarter, {_MONEY_SQL},
  CAST(units AS BIGINT) AS units_sold, CAST(sale_inv AS BIGINT) AS sale_invoices
FROM g
"""

COUNTRY_CANCELLATION_RATES_SQL = f"""
WITH g AS (
  SELECT d.country, {_SALE_SUMS_SQL}, COUNT(*) FILTER (WHERE is_cancellation) AS canc_lines
  FROM sales_fact f JOIN country_dim d ON f.country_sk = d.country_sk GROUP BY d.country
)
SELECT country, CAST(all_inv AS BIGINT) AS total_invoices, CAST(canc_inv AS BIGINT) AS cancelled_invoices,
  {pct_sql("canc_inv", "all_inv")} AS cancellation_rate_pct, CAST(canc_lines AS BIGINT) AS cancellation_lines,
  CAST(cancelled AS DECIMAL(20,4)) AS cancelled_value
FROM g
"""
