"""Questions about customers, baskets and corrected files that the sales fact answers.

Each function has a DuckDB statement of its result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum, percent
from tillstar.functions.text import clean_text
from tillstar.operators.keys import assign_sequence
from tillstar.session import written


def withdrawn_facts(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Facts of files that were delivered again without the fact's line."""
    files = lines.select("source_file").distinct()
    keys = lines.select("source_file", "row_seq", *(clean_text(F.col(c)).alias(c) for c in ("invoice_no", "stock_code")))
    gone = facts.join(keys, ["source_file", "row_seq", "invoice_no", "stock_code"], "left_anti").join(files, "source_file", "left_semi")
    return gone.select("sale_sk", "source_file", "row_seq", "invoice_no", "stock_code", "quantity", "line_total", "batch_id")


WITHDRAWN_FACTS_SQL = r"""
WITH lines AS (
  SELECT source_file, row_seq, nullif(regexp_replace(invoice_no, '^\s+|\s+$', '', 'g'), '') AS invoice_no,
         nullif(regexp_replace(stock_code, '^\s+|\s+$', '', 'g'), '') AS stock_code
  FROM redelivered_lines)
SELECT sale_sk, source_file, row_seq, invoice_no, stock_code, quantity, line_total, batch_id
FROM sales_fact f
WHERE source_file IN (SELECT source_file FROM lines)
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE (l.source_file, l.row_seq, l.invoice_no, l.stock_code)
                  = (f.source_file, f.row_seq, f.invoice_no, f.stock_code))
"""


def match_cancellations(facts: DataFrame) -> DataFrame:
    """Each cancellation line with the same customer's latest earlier sale of that product.

    Sales and cancellations of a customer and product are read in time order once. Lines without a customer
    match nothing and skip that step, so they never meet in one group.
    """
    sale = F.when(~F.col("is_cancellation"), F.struct("sale_sk", "invoice_no", "invoice_date"))
    so_far = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy("invoice_date", "is_cancellation", "sale_sk")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = facts.where("customer_id is not null").withColumn("_sale", F.last(sale, ignorenulls=True).over(so_far)).where("is_cancellation")
    unknown = facts.where("customer_id is null and is_cancellation").withColumn("_sale", F.lit(None).cast(known.schema["_sale"].dataType))
    return known.unionByName(unknown).select(
        "sale_sk",
        "invoice_no",
        "stock_code",
        "customer_id",
        F.abs("line_total").cast("decimal(20,4)").alias("cancelled_value"),
        F.col("_sale.sale_sk").alias("original_sale_sk"),
        F.col("_sale.invoice_no").alias("original_invoice_no"),
        F.date_diff(F.to_date("invoice_date"), F.to_date("_sale.invoice_date")).alias("days_since_sale"),
    )


MATCH_CANCELLATIONS_SQL = """
SELECT c.sale_sk, c.invoice_no, c.stock_code, c.customer_id, CAST(abs(c.line_total) AS DECIMAL(20,4)) AS cancelled_value,
       s.sale_sk AS original_sale_sk, s.invoice_no AS original_invoice_no,
       CAST(date_diff('day', CAST(s.invoice_date AS DATE), CAST(c.invoice_date AS DATE)) AS INTEGER) AS days_since_sale
FROM sales_fact c
LEFT JOIN sales_fact s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
  AND NOT s.is_cancellation AND s.invoice_date <= c.invoice_date
WHERE c.is_cancellation
QUALIFY row_number() OVER (PARTITION BY c.sale_sk ORDER BY s.invoice_date DESC NULLS LAST, s.sale_sk DESC) = 1
"""


#: Pairs of products that one task counts, at most some 300 MB of them.
PAIRS_PER_TASK = 2_000_000


def products_bought_together(facts: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` common invoices, with support, confidence and lift.

    Only products that reach that number alone can be in a pair, so the others leave before invoices are
    joined with themselves. Pairs are counted map-side first. An invoice has far more pairs than lines, so the
    number of pairs, not the size of the lines, decides over how many tasks the invoices are spread.
    """
    lines = facts.where("not is_cancellation").select("invoice_no", "stock_code").distinct()
    alone = lines.groupBy("stock_code").agg(F.count("*").alias("invoices"))
    often = alone.where(F.col("invoices") >= min_invoices)
    basket = written(lines.join(often.select("stock_code"), "stock_code", "left_semi"), "baskets")
    n = F.col("count")
    expected = basket.groupBy("invoice_no").count().agg(F.sum(n * (n - 1) / 2).alias("pairs")).first()["pairs"] or 0
    basket = basket.repartition(1 + int(expected // PAIRS_PER_TASK), "invoice_no")
    a, b = (basket.select("invoice_no", F.col("stock_code").alias(f"stock_code_{x}")) for x in "ab")
    pairs = (
        a.join(b, "invoice_no")
        .where("stock_code_a < stock_code_b")
        .groupBy("stock_code_a", "stock_code_b")
        .agg(F.count("*").alias("invoices_both"))
        .where(F.col("invoices_both") >= min_invoices)
    )
    for x in "ab":
        pairs = pairs.join(often.select(F.col("stock_code").alias(f"stock_code_{x}"), F.col("invoices").alias(f"invoices_{x}")), f"stock_code_{x}")
    both, of_a, of_b, n = (F.col(c).cast("double") for c in ("invoices_both", "invoices_a", "invoices_b", "n"))
    return pairs.crossJoin(lines.select("invoice_no").distinct().agg(F.count("*").alias("n"))).select(
        "stock_code_a",
        "stock_code_b",
        "invoices_both",
        "invoices_a",
        "invoices_b",
        (both / n).alias("support"),
        (both / of_a).alias("confidence_a_b"),
        (both / of_b).alias("confidence_b_a"),
        (both * n / (of_a * of_b)).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT invoice_no, stock_code FROM sales_fact WHERE NOT is_cancellation),
     alone AS (SELECT stock_code, count(*) AS invoices FROM basket GROUP BY stock_code),
     total AS (SELECT count(DISTINCT invoice_no)::DOUBLE AS n FROM basket),
     pairs AS (SELECT a.stock_code AS x, b.stock_code AS y, count(*) AS n_both
               FROM basket a JOIN basket b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
               GROUP BY ALL HAVING count(*) >= 10)
SELECT x AS stock_code_a, y AS stock_code_b, n_both AS invoices_both, a.invoices AS invoices_a, b.invoices AS invoices_b,
       n_both / n AS support, n_both::DOUBLE / a.invoices AS confidence_a_b, n_both::DOUBLE / b.invoices AS confidence_b_a,
       n_both * n / (a.invoices::DOUBLE * b.invoices) AS lift
FROM pairs JOIN alone a ON a.stock_code = x JOIN alone b ON b.stock_code = y CROSS JOIN total
"""


def customer_retention(facts: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month, and for how much."""
    month = F.trunc("invoice_date", "month").alias("month")
    bought = facts.where("not is_cancellation and customer_id is not null").groupBy("customer_id", month).agg(F.sum("line_total").alias("revenue"))
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    size = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    later = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    return (
        bought.join(first, "customer_id")
        .groupBy("cohort_month", later)
        .agg(F.count("*").alias("active_customers"), money_sum(F.col("revenue")).alias("gross_revenue"))
        .join(size, "cohort_month")
        .select(
            "cohort_month",
            "month_number",
            "cohort_customers",
            "active_customers",
            percent(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
            "gross_revenue",
        )
    )


CUSTOMER_RETENTION_SQL = """
WITH sale AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, line_total
              FROM sales_fact WHERE NOT is_cancellation AND customer_id IS NOT NULL),
     first AS (SELECT customer_id, min(month) AS cohort_month FROM sale GROUP BY customer_id),
     size AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month),
     active AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS n, sum(line_total) AS revenue
                FROM sale JOIN first USING (customer_id) GROUP BY cohort_month, month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number, cohort_customers,
       n AS active_customers,
       CAST(CAST((2000000 * n + cohort_customers) // (2 * cohort_customers) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) AS retention_pct,
       CAST(revenue AS DECIMAL(20,4)) AS gross_revenue
FROM active JOIN size USING (cohort_month)
"""


def customer_scores(facts: DataFrame, grades: int = 5) -> DataFrame:
    """Each buying customer's recency, frequency and revenue, graded from 1 to ``grades`` (best) among all customers.

    A grade follows from how many customers are strictly worse. That number is the first place of the customer's
    value when all are sorted from the worst on, so equal values get equal grades.
    """
    sale = ~F.col("is_cancellation")
    value = F.when(sale, F.col("line_total")).otherwise(-F.abs("line_total"))
    by_invoice = facts.where("customer_id is not null").groupBy("customer_id", "invoice_no").agg(
        F.max(F.when(sale, F.to_date("invoice_date"))).alias("day"), F.sum(value).alias("revenue"), F.max(sale).alias("sold")
    )
    bought = by_invoice.groupBy("customer_id").agg(
        F.max("day").alias("last_sale"), F.count_if("sold").alias("sale_invoices"), money_sum(F.col("revenue")).alias("net_revenue")
    )
    scored = written(bought.where("sale_invoices > 0"), "customers")
    whole = scored.agg(F.count("*").alias("_n"), F.max("last_sale").alias("_latest"))
    for measure, score in {"last_sale": "recency_score", "sale_invoices": "frequency_score", "net_revenue": "revenue_score"}.items():
        placed = assign_sequence(scored.select(measure), [measure], "_worse", start=0).groupBy(measure).agg(F.min("_worse").alias(score))
        scored = scored.join(placed, measure)
    grade = {c: F.expr(f"int(1 + ({grades} * {c}) div _n)") for c in ("recency_score", "frequency_score", "revenue_score")}
    return scored.crossJoin(F.broadcast(whole)).select(
        "customer_id",
        "last_sale",
        F.date_diff("_latest", "last_sale").alias("recency_days"),
        "sale_invoices",
        "net_revenue",
        *[g.alias(c) for c, g in grade.items()],
    )


CUSTOMER_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, CAST(max(invoice_date) FILTER (WHERE NOT is_cancellation) AS DATE) AS last_sale,
    count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS sale_invoices,
    CAST(sum(CASE WHEN is_cancellation THEN -abs(line_total) ELSE line_total END) AS DECIMAL(20,4)) AS net_revenue
  FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or(NOT is_cancellation)
)
SELECT customer_id, last_sale, CAST(max(last_sale) OVER () - last_sale AS INTEGER) AS recency_days, sale_invoices, net_revenue,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY sale_invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM c
"""
