"""The run log: state rows of each load and the reports that read them.

Every run appends a ``RUNNING`` row when it starts and a final ``SUCCESS`` or ``FAILED`` row when it
ends, both with the same ``batch_id`` and ``started_at``. The log is small (one or two rows per run), so
its reports use plain windows; the quarantine side of the reports is aggregated before any join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.money import percent
from tillstar.operators import kpis

def _final() -> Column:
    return F.col("status").isin(sales.SUCCESS, sales.FAILED)


def latest_success(run_log: DataFrame) -> DataFrame:
    """The SUCCESS row with the greatest started_at (ties: greatest batch_id); zero or one row."""
    return (
        run_log.where(F.col("status") == F.lit(sales.SUCCESS))
        .orderBy(F.desc("started_at"), F.desc("batch_id"))
        .limit(1)
    )


def latest_run(run_log: DataFrame) -> DataFrame:
    return latest_success(run_log).select("batch_id", "started_at")


def run_summary(run_log: DataFrame) -> DataFrame:
    return latest_success(run_log).select(*sales.RUN_LOG_SCHEMA.fieldNames())


def compare_runs(run_log: DataFrame) -> DataFrame:
    """fact_rows of each SUCCESS row against the previous one; the last two rows are kept.

    Only the last three rows matter (the last two and the one before them), so a distributed top-k
    takes them and the lag is computed among those three.
    """
    ok = run_log.where(F.col("status") == F.lit(sales.SUCCESS)).select("batch_id", "started_at", "fact_rows")
    last3 = ok.orderBy(F.desc("started_at"), F.desc("batch_id")).limit(3)
    w = Window.orderBy(F.asc("started_at"), F.asc("batch_id"))
    from_end = Window.orderBy(F.desc("started_at"), F.desc("batch_id"))
    lagged = last3.withColumn("previous_fact_rows", F.lag("fact_rows").over(w)).withColumn(
        "_from_end", F.row_number().over(from_end)
    )
    return lagged.where(F.col("_from_end") <= 2).select(
        "batch_id",
        "started_at",
        "fact_rows",
        "previous_fact_rows",
        (F.col("fact_rows") - F.col("previous_fact_rows")).alias("delta"),
    )


def run_throughput(run_log: DataFrame) -> DataFrame:
    """Duration and source rows per second of each successful run (latest SUCCESS row per batch)."""
    ok = run_log.where(F.col("status") == F.lit(sales.SUCCESS))
    w = Window.partitionBy("batch_id").orderBy(F.desc_nulls_last("ended_at"))
    last = ok.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / F.lit(1_000_000.0)
    return last.select(
        "batch_id",
        "started_at",
        "source_rows",
        seconds.alias("duration_seconds"),
    ).withColumn(
        "rows_per_second",
        F.when(F.col("duration_seconds") > 0, F.col("source_rows").cast("double") / F.col("duration_seconds")),
    )


def unfinished_runs(run_log: DataFrame) -> DataFrame:
    """Runs that need a restart: never closed, or failed with no later success for the same source."""
    per_run = run_log.groupBy("batch_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("source_path").alias("source_path"),
        F.count_if(F.col("status") == sales.SUCCESS).alias("_ok"),
        F.count_if(F.col("status") == sales.FAILED).alias("_failed"),
    )
    successes = run_log.where(F.col("status") == sales.SUCCESS).select(
        F.col("batch_id").alias("_sb"), F.col("source_path").alias("_sp"), F.col("started_at").alias("_ss")
    )
    failed = per_run.where((F.col("_failed") > 0) & (F.col("_ok") == 0))
    retried = failed.join(
        successes,
        (F.col("source_path").eqNullSafe(F.col("_sp"))) & (F.col("_ss") > F.col("started_at")) & (F.col("_sb") != F.col("batch_id")),
        "left_semi",
    )
    not_retried = failed.join(retried.select("batch_id"), "batch_id", "left_anti").withColumn(
        "kind", F.lit("FAILED_NOT_RETRIED")
    )
    unfinished = per_run.where((F.col("_ok") == 0) & (F.col("_failed") == 0)).withColumn("kind", F.lit("UNFINISHED"))
    return unfinished.unionByName(not_retried).select("batch_id", "kind", "started_at", "source_path")


def _run_rejects(quarantine: DataFrame, run: DataFrame) -> DataFrame:
    return quarantine.join(F.broadcast(run.select("batch_id")), "batch_id", "left_semi")


def reject_samples(quarantine: DataFrame, run_log: DataFrame, n: int = 7) -> DataFrame:
    """The first n rejects of each reason in the latest successful run, by row number."""
    rows = _run_rejects(quarantine, latest_success(run_log))
    w = Window.partitionBy("reason").orderBy("row_seq", "source_file", "reject_id")
    return (
        rows.withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= n)
        .select(
            "reason", "sample_rank", "reject_id", "source_file", "row_seq", "invoice_no", "stock_code",
            "description", "quantity", "unit_price", "detail",
        )
    )


def reject_shares(quarantine: DataFrame, run_log: DataFrame) -> DataFrame:
    """Rejects of the latest successful run per reason and their share of its source rows."""
    run = latest_success(run_log)
    counts = _run_rejects(quarantine, run).groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("row_count"))
    # The run is one row (the latest success), so broadcasting it is bounded.
    return counts.join(F.broadcast(run.select("batch_id", "source_rows")), "batch_id").select(
        "reason", "row_count", percent(F.col("row_count"), F.col("source_rows"), zero_when_empty=False).alias("pct_of_source")
    )


def reject_trend_by_run(quarantine: DataFrame, run_log: DataFrame) -> DataFrame:
    """Quarantine counts per finished run (latest final row per batch)."""
    w = Window.partitionBy("batch_id").orderBy(F.desc_nulls_last("ended_at"), F.desc("status"))
    finals = run_log.where(_final()).withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    r = F.col("reason")
    counts = quarantine.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_if(r == sales.TYPE_ERROR).alias("type_errors"),
        F.count_if(r == sales.DUPLICATE).alias("duplicates"),
        F.count_if(r == sales.BAD_QUANTITY).alias("bad_quantity"),
        F.count_if(r == sales.BAD_PRICE).alias("bad_price"),
    )
    cols = ["rejects", "type_errors", "duplicates", "bad_quantity", "bad_price"]
    return (
        finals.select("batch_id", "started_at", "status", "source_rows")
        .join(counts, "batch_id", "left")
        .fillna(0, subset=cols)
        .withColumn("rejected_pct", percent(F.col("rejects"), F.col("source_rows"), zero_when_empty=False))
    )


# ---------------------------------------------------------------------------------------------
# State rows


def new_batch_id(existing: DataFrame | None = None) -> str:
    """A fresh random version-4 UUID in lower-case canonical text, unused by ``existing``."""
    while True:
        candidate = str(uuid.uuid4())
        if existing is None or existing.where(F.col("batch_id") == candidate).limit(1).count() == 0:
            return candidate


def state_row(spark: SparkSession, **values) -> DataFrame:
    """One run-log row with the log's schema; counters default to 0."""
    row = {f: values.get(f) for f in sales.RUN_LOG_SCHEMA.fieldNames()}
    for c in sales.RUN_COUNTERS:
        row[c] = int(row[c] or 0)
    return spark.createDataFrame([tuple(row[f] for f in sales.RUN_LOG_SCHEMA.fieldNames())], sales.RUN_LOG_SCHEMA)


def latest_state(run_log: DataFrame, batch_id: str) -> dict | None:
    """The batch's latest state row: latest started_at, then a final row over RUNNING, then the row
    with the most counted rows (a RUNNING row updated with counts)."""
    rows = (
        run_log.where(F.col("batch_id") == F.lit(batch_id))
        .orderBy(
            F.desc("started_at"),
            F.when(_final(), 1).otherwise(0).desc(),
            F.desc_nulls_last("ended_at"),
            F.desc("source_rows"),
        )
        .limit(1)
        .collect()
    )
    return rows[0].asDict() if rows else None




# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests as independent statements of the reports.
# Run-log times are stored with a time zone; reports show them as UTC wall-clock times, as Spark does.

_LATEST_SUCCESS_SQL = """
SELECT * FROM load_runs WHERE status = 'SUCCESS' ORDER BY started_at DESC, batch_id DESC LIMIT 1
"""

LATEST_RUN_SQL = f"SELECT batch_id, started_at AT TIME ZONE 'UTC' AS started_at FROM ({_LATEST_SUCCESS_SQL}) l"

RUN_SUMMARY_SQL = f"""
SELECT batch_id, started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at, status,
  source_path, source_rows, staged_rows, valid_rows, rejected_rows,
  duplicate_rows, fact_rows, error_message
FROM ({_LATEST_SUCCESS_SQL}) l
"""

RUN_THROUGHPUT_SQL = """
WITH s AS (
  SELECT DISTINCT batch_id, started_at, ended_at, source_rows FROM load_runs WHERE status = 'SUCCESS'
), r AS (
  SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS dur,
    ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY ended_at DESC NULLS LAST) AS rn
  FROM s
)
SELECT batch_id, started_at AT TIME ZONE 'UTC' AS started_at, source_rows, dur AS duration_seconds,
  CASE WHEN dur > 0 THEN source_rows / dur END AS rows_per_second
FROM r WHERE rn = 1
"""

UNFINISHED_RUNS_SQL = """
WITH b AS (
  SELECT batch_id, MIN(started_at) AS started_at, MIN(source_path) AS source_path,
    bool_or(status = 'SUCCESS') AS has_success, bool_or(status = 'FAILED') AS has_failed
  FROM load_runs GROUP BY batch_id
)
SELECT batch_id, 'UNFINISHED' AS kind, started_at AT TIME ZONE 'UTC' AS started_at, source_path FROM b WHERE NOT has_success AND NOT has_failed
UNION ALL
SELECT batch_id, 'FAILED_NOT_RETRIED', started_at AT TIME ZONE 'UTC', source_path FROM b
WHERE has_failed AND NOT has_success AND NOT EXISTS (
  SELECT 1 FROM load_runs o
  WHERE o.status = 'SUCCESS' AND o.batch_id <> b.batch_id AND o.source_path IS NOT DISTINCT FROM b.source_path
    AND o.started_at > b.started_at
)
"""

COMPARE_RUNS_SQL = """
WITH s AS (
  SELECT batch_id, started_at, fact_rows,
    LAG(fact_rows) OVER (ORDER BY started_at, batch_id) AS prev,
    ROW_NUMBER() OVER (ORDER BY started_at DESC, batch_id DESC) AS from_end
  FROM load_runs WHERE status = 'SUCCESS'
)
SELECT batch_id, started_at AT TIME ZONE 'UTC' AS started_at, fact_rows, prev AS previous_fact_rows, fact_rows - prev AS delta FROM s WHERE from_end <= 2
"""

REJECT_TREND_BY_RUN_SQL = f"""
WITH f AS (
  SELECT batch_id, started_at, status, source_rows,
    ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY ended_at DESC NULLS LAST) AS rn
  FROM load_runs WHERE status IN ('SUCCESS', 'FAILED')
), r AS (
  SELECT batch_id, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE reason = 'TYPE_ERROR') AS te, COUNT(*) FILTER (WHERE reason = 'DUPLICATE') AS dup,
    COUNT(*) FILTER (WHERE reason = 'BAD_QUANTITY') AS bq, COUNT(*) FILTER (WHERE reason = 'BAD_PRICE') AS bp
  FROM reject_history GROUP BY batch_id
), j AS (
  SELECT f.batch_id, f.started_at, f.status, f.source_rows, COALESCE(n, 0) AS n, COALESCE(te, 0) AS te,
    COALESCE(dup, 0) AS dup, COALESCE(bq, 0) AS bq, COALESCE(bp, 0) AS bp
  FROM f LEFT JOIN r ON f.batch_id = r.batch_id WHERE f.rn = 1
)
SELECT batch_id, started_at AT TIME ZONE 'UTC' AS started_at, status, source_rows, CAST(n AS BIGINT) AS rejects, CAST(te AS BIGINT) AS type_errors,
  CAST(dup AS BIGINT) AS duplicates, CAST(bq AS BIGINT) AS bad_quantity, CAST(bp AS BIGINT) AS bad_price,
  CASE WHEN source_rows = 0 THEN NULL ELSE {kpis.pct_sql("n", "source_rows")} END AS rejected_pct
FROM j
"""

REJECT_SHARES_SQL = f"""
WITH l AS ({_LATEST_SUCCESS_SQL}), g AS (
  SELECT r.reason, COUNT(*) AS n, MIN(l.source_rows) AS src FROM reject_history r JOIN l ON r.batch_id = l.batch_id
  GROUP BY r.reason
)
SELECT reason, CAST(n AS BIGINT) AS row_count,
  CASE WHEN src = 0 THEN NULL ELSE {kpis.pct_sql("n", "src")} END AS pct_of_source
FROM g
"""

REJECT_SAMPLES_SQL = f"""
WITH l AS ({_LATEST_SUCCESS_SQL}), r AS (
  SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.reason ORDER BY r.row_seq, r.source_file, r.reject_id) AS rk
  FROM reject_history r JOIN l ON r.batch_id = l.batch_id
)
SELECT reason, CAST(rk AS INTEGER) AS sample_rank, reject_id, source_file, row_seq, invoice_no, stock_code,
  description, quantity, unit_price, detail
FROM r WHERE rk <= 7
"""
