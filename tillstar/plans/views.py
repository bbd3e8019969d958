"""The warehouse under SQL names: nine tables and six indicator views.

Every relation is a temporary view that is kept as SQL text over folders, not as a stored DataFrame. Spark
resolves the text in each query, so a query sees the loads that have succeeded by then. Setting the views up
computes no figures. The current version of a table is found by a scalar subquery on its partition column:
Spark evaluates it first and lists only the folders it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar import sales
from tillstar.operators import quality
from tillstar.plans.reports import RUN_REPORT_METRICS
from tillstar.sources.warehouse import Warehouse, path_exists

TABLES = ["run_log", "staging", "valid_lines", "quarantine", "dim_product", "dim_country", "dim_date", "fact_sales", "kpi_snapshot"]
VIEWS = ["overall_kpis", "product_ranking", "country_ranking", "monthly_trend", "rejects_by_reason", "run_report"]

#: Stored name of each dimension.
_VERSIONS = {"dim_product": "product_dim", "dim_country": "country_dim", "dim_date": "date_dim"}


def _files(path: str) -> str:
    return "parquet.`{}`".format(path.replace("`", "``"))


def _names(ddl: str) -> str:
    return ", ".join(part.split()[0] for part in ddl.split(", "))


def table_statements(wh: Warehouse) -> dict[str, str]:
    """The SELECT behind each warehouse table."""
    def seed(name: str, columns: str, condition: str = "true") -> str:
        if not wh.seed or not path_exists(wh.spark, f"{wh.seed}/{name}.parquet"):
            return ""
        return f" UNION ALL SELECT {columns} FROM {_files(f'{wh.seed}/{name}.parquet')} WHERE {condition}"

    run_columns = ", ".join(sales.RUN_LOG_SCHEMA.fieldNames())
    runs = _files(f"{wh.root}/load_runs")
    # A run's second RUNNING row only updates its counters.
    run_log = f"SELECT DISTINCT {run_columns} FROM {runs} WHERE status <> '{sales.RUNNING}' OR source_rows + staged_rows = 0" + seed("load_runs", run_columns)
    # A load that was taken back has a FAILED row after its SUCCESS row.
    succeeded = (
        f"SELECT batch_id, max(started_at) AS started_at FROM {runs} WHERE status <> '{sales.RUNNING}' "
        f"GROUP BY batch_id HAVING max_by(status, coalesce(ended_at, started_at)) = '{sales.SUCCESS}'"
    )

    latest = f"(SELECT max_by(batch_id, struct(started_at, batch_id)) FROM ({succeeded}))"
    # The load whose version is current (NULL before the first one), and its list of fact parts. Named once in
    # each statement, so that Spark looks up their folders once.
    parts = _files(f"{wh.root}/sales_fact")
    current = (
        f"v AS (SELECT CAST(version AS STRING) AS version, part, folder FROM {parts}), "
        f"c AS (SELECT max_by(batch_id, struct(started_at, batch_id)) AS id FROM ({succeeded}) WHERE batch_id IN (SELECT version FROM v))"
    )
    no_version = "(SELECT id FROM c) IS NULL"

    def version(table: str) -> str:
        columns = _names(sales.TABLE_DDL[table])
        own = f"SELECT {columns} FROM {_files(f'{wh.root}/{table}')} WHERE CAST(version AS STRING) = (SELECT id FROM c)"
        return f"WITH {current} {own}" + seed(table, columns, no_version)

    fact = _names(sales.TABLE_DDL["sales_fact"])
    listed = (
        "p AS (SELECT collect_list(concat(folder, '/', part)) AS stored, collect_list(CASE WHEN folder IS NULL THEN part END) AS in_seed, "
        "greatest(1, count(*)) AS n FROM v WHERE version = (SELECT id FROM c))"
    )
    written = "array_contains((SELECT stored FROM p), concat('load=', `load`, '/', part))"
    in_seed = f"{no_version} OR array_contains((SELECT in_seed FROM p), CAST(pmod(xxhash64(source_file), (SELECT n FROM p)) AS INT))"
    rejects = ", ".join(sales.QUARANTINE_SCHEMA.fieldNames())
    snapshot = _names(sales.TABLE_DDL["kpi_snapshot"])
    return {
        "run_log": run_log,
        "staging": f"SELECT * EXCEPT (batch) FROM {_files(f'{wh.root}/staging')} WHERE CAST(batch AS STRING) = {latest}",
        "valid_lines": f"SELECT * EXCEPT (batch) FROM {_files(f'{wh.root}/valid_lines')} WHERE CAST(batch AS STRING) = {latest}",
        "quarantine": f"SELECT {rejects} FROM {_files(f'{wh.root}/reject_history')}" + seed("reject_history", rejects),
        **{name: version(table) for name, table in _VERSIONS.items()},
        "fact_sales": f"WITH {current}, {listed} SELECT {fact} FROM {_files(f'{wh.root}/fact_rows')} WHERE {written}" + seed("sales_fact", fact, in_seed),
        "kpi_snapshot": f"SELECT {snapshot} FROM {_files(f'{wh.root}/kpi_snapshot')} WHERE batch_id IN (SELECT batch_id FROM ({succeeded}))",
    }


def _measures(source: str, keys: str = "") -> str:
    """Sums of the lines of ``source`` per key, counted over invoices first, so no line is repeated for a distinct count."""
    by_invoice, by_key = f"{keys}, invoice_no" if keys else "invoice_no", f"GROUP BY {keys}" if keys else ""
    return f"""
SELECT {f'{keys},' if keys else ''}
  CAST(COALESCE(SUM(gross), 0) AS DECIMAL(20,4)) AS gross_revenue, CAST(COALESCE(SUM(cancelled), 0) AS DECIMAL(20,4)) AS cancelled_value,
  CAST(COALESCE(SUM(gross), 0) - COALESCE(SUM(cancelled), 0) AS DECIMAL(20,4)) AS net_revenue,
  COALESCE(SUM(units), 0) AS units_sold, COALESCE(SUM(returned), 0) AS units_cancelled,
  COUNT(invoice_no) FILTER (WHERE sale_lines > 0) AS sale_invoices,
  COUNT(invoice_no) FILTER (WHERE cancel_lines > 0) AS cancelled_invoices, COUNT(invoice_no) AS total_invoices,
  COALESCE(SUM(cancel_lines), 0) AS cancellation_lines, COALESCE(SUM(unknown), 0) AS null_customer_lines,
  COALESCE(SUM(lines), 0) AS fact_lines, MIN(first_at) AS first_invoice_at, MAX(last_at) AS last_invoice_at
FROM (
  SELECT {by_invoice}, SUM(line_total) FILTER (WHERE NOT is_cancellation) AS gross,
    SUM(abs(line_total)) FILTER (WHERE is_cancellation) AS cancelled,
    SUM(CAST(quantity AS BIGINT)) FILTER (WHERE NOT is_cancellation) AS units,
    SUM(abs(CAST(quantity AS BIGINT))) FILTER (WHERE is_cancellation) AS returned,
    COUNT(*) FILTER (WHERE NOT is_cancellation) AS sale_lines, COUNT(*) FILTER (WHERE is_cancellation) AS cancel_lines,
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS unknown, COUNT(*) AS lines,
    MIN(invoice_date) AS first_at, MAX(invoice_date) AS last_at
  FROM ({source}) GROUP BY {by_invoice}
) {by_key}"""


def _share(part: str, whole: str) -> str:
    return f"CAST(COALESCE(ROUND(CAST({part} AS DECIMAL(20,0)) * 100 / NULLIF(CAST({whole} AS DECIMAL(20,0)), 0), 4), 0) AS DECIMAL(9,4))"


OVERALL = f"""
SELECT gross_revenue, cancelled_value, net_revenue, units_sold, units_cancelled, units_sold - units_cancelled AS units_net,
  CAST(COALESCE(ROUND(net_revenue / NULLIF(CAST(sale_invoices AS DECIMAL(20,0)), 0), 4), 0) AS DECIMAL(20,4)) AS avg_ticket,
  {_share('cancelled_invoices', 'total_invoices')} AS cancellation_rate_pct, sale_invoices, cancelled_invoices, total_invoices,
  cancellation_lines, null_customer_lines, fact_lines, first_invoice_at, last_invoice_at
FROM ({_measures('SELECT * FROM fact_sales')})"""

MONTHLY = f"""
SELECT month_start, date_format(month_start, 'yyyy-MM') AS year_month, gross_revenue, cancelled_value, net_revenue, units_sold,
  sale_invoices, cancelled_invoices, {_share('cancelled_invoices', 'total_invoices')} AS cancellation_rate_pct
FROM ({_measures("SELECT *, trunc(CAST(invoice_date AS DATE), 'month') AS month_start FROM fact_sales", 'month_start')})"""

COUNTRIES = f"""
WITH f AS (SELECT f.*, d.country FROM fact_sales f JOIN dim_country d ON f.country_sk = d.country_sk)
SELECT m.country, gross_revenue, cancelled_value, net_revenue, units_sold, sale_invoices, COALESCE(known_customers, 0) AS known_customers,
  CAST(DENSE_RANK() OVER (ORDER BY net_revenue DESC, m.country) AS BIGINT) AS rank_revenue
FROM ({_measures('SELECT * FROM f', 'country')}) m
LEFT JOIN (SELECT country, COUNT(customer_id) AS known_customers FROM (SELECT DISTINCT country, customer_id FROM f) GROUP BY country) c
  ON c.country <=> m.country"""

# Products are ranked within bands of similar size, and each band starts where the higher ones end, so no
# single task sorts all products.
PRODUCTS = f"""
WITH m AS (
  SELECT *, units_sold - units_cancelled AS units_net,
    CAST(sign(units_sold - units_cancelled) * floor(log2(1 + abs(units_sold - units_cancelled))) AS INT) AS band
  FROM ({_measures('SELECT f.* EXCEPT (stock_code), d.stock_code, d.description FROM fact_sales f JOIN dim_product d ON f.product_sk = d.product_sk', 'stock_code, description')})
), b AS (
  SELECT band, SUM(COUNT(*)) OVER (ORDER BY band DESC) - COUNT(*) AS higher
  FROM (SELECT DISTINCT band, units_net, stock_code FROM m) GROUP BY band
)
SELECT stock_code, description, units_sold AS units_gross, units_cancelled, units_net, net_revenue, gross_revenue, cancelled_value,
  sale_invoices, higher + DENSE_RANK() OVER (PARTITION BY m.band ORDER BY units_net DESC, stock_code) AS rank_units
FROM m JOIN b ON m.band = b.band"""

REJECTS = "SELECT batch_id, reason, COUNT(*) AS row_count FROM quarantine GROUP BY batch_id, reason"

REPORT = f"""
WITH r AS (
  SELECT max_by(struct(batch_id, source_rows, staged_rows, rejected_rows), struct(started_at, batch_id)) AS run
  FROM run_log WHERE status = '{sales.SUCCESS}'
), w AS (
  SELECT run.*, run.rejected_rows AS rejected, {_share('run.rejected_rows', 'run.source_rows')} AS rejected_pct, q.*, k.*,
    (SELECT COUNT(*) FROM staging WHERE customer_id IS NULL) AS null_customers
  FROM r CROSS JOIN overall_kpis k CROSS JOIN (
    SELECT COUNT(*) FILTER (WHERE reason = '{sales.DUPLICATE}') AS duplicates, COUNT(*) FILTER (WHERE reason = '{sales.BAD_QUANTITY}') AS bad_quantity,
      COUNT(*) FILTER (WHERE reason = '{sales.BAD_PRICE}') AS bad_price
    FROM quarantine WHERE batch_id = (SELECT run.batch_id FROM r)
  ) q
  WHERE run IS NOT NULL
)
SELECT stack({len(RUN_REPORT_METRICS)}, {', '.join(f"{p}, '{m}', CAST({m} AS DECIMAL(24,4)), '{u}'" for p, m, u in RUN_REPORT_METRICS)})
  AS (position, metric, value, unit) FROM w"""

INDICATORS = dict(zip(VIEWS, [OVERALL, PRODUCTS, COUNTRIES, MONTHLY, REJECTS, REPORT]))


def _prepare(wh: Warehouse) -> None:
    """Give a warehouse that has had no load yet the empty files in which Spark can look up its columns."""
    spark, none, clock = wh.spark, "none", None
    lines = quality.stage_lines(spark.createDataFrame([], sales.RAW_SCHEMA), none, clock)
    empty = {
        "load_runs": spark.createDataFrame([], sales.RUN_LOG_SCHEMA),
        "staging/batch=none": lines,
        "valid_lines/batch=none": quality.valid_lines(quality.classify_staged(lines), none, clock),
        "reject_history/batch=none": spark.createDataFrame([], sales.QUARANTINE_SCHEMA),
        "kpi_snapshot/batch=none": spark.createDataFrame([], sales.TABLE_DDL["kpi_snapshot"]),
        **{f"{name}/version=none": spark.createDataFrame([], sales.TABLE_DDL[name]) for name in _VERSIONS.values()},
        "sales_fact/version=none": spark.createDataFrame([], "part int, folder string, last_key bigint"),
        "fact_rows/load=none/part=0": spark.createDataFrame([], sales.TABLE_DDL["sales_fact"]),
    }
    for folder, rows in empty.items():
        if not path_exists(spark, f"{wh.root}/{folder.split('/')[0]}"):
            rows.write.parquet(f"{wh.root}/{folder}")


def register_views(wh: Warehouse) -> list[tuple[str, str]]:
    """Make the warehouse's tables and indicators readable by name in SQL; returns (name, kind) pairs.

    Spark looks up the columns of each folder in one file footer; no figure is computed.
    """
    _prepare(wh)
    for name, select in {**table_statements(wh), **INDICATORS}.items():
        wh.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {select}")
    return [(name, "TABLE") for name in TABLES] + [(name, "VIEW") for name in VIEWS]


def view_catalog(spark, registered: list[tuple[str, str]]) -> DataFrame:
    """One row per relation with the rows that a reader of it gets now."""
    counts = [f"SELECT '{name}' AS relation, '{kind}' AS kind, COUNT(*) AS row_count FROM {name}" for name, kind in registered]
    return spark.sql(" UNION ALL ".join(counts))
