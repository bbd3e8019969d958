"""Named jobs over a folder of tables.

Every job takes a Spark session and the folder holding the warehouse's tables as
``<folder>/<table>.parquet`` (the landing batch ``invoice_lines``, ``landing_files``, ``file_manifest``,
the later inbox ``inbox_workbooks`` and the warehouse as earlier loads left it) and returns a DataFrame. Jobs that load write to a fresh
warehouse under the session's checkpoint folder, seeded from the given tables, which are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.text import row_fingerprint
from tillstar.operators import audit, checks, customers, kpis, products, quality, star
from tillstar.plans import load as loading
from tillstar.plans import maintenance, reports, scenarios, summaries, undo, views
from tillstar.session import configure, scratch_path, written
from tillstar.sources import jdbc, manifest, workbooks
from tillstar.streaming import landing
from tillstar.sources.warehouse import Warehouse


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [_read(spark, folder, n) for n in names]


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    """The landing batch with every row's reason. Cleaned lines are stored, as finding the duplicates reads them three times."""
    (raw,) = _tables(spark, folder, "invoice_lines")
    cleaned = written(quality.stage_lines(raw, "", None).drop("row_hash"), "cleaned-lines")
    return quality.classify_staged(cleaned.withColumn("row_hash", row_fingerprint(sales.RAW_FIELDS)))


MEMBER_COLUMNS = [*sales.POSITION, "stock_code", "description", "country", "invoice_date"]


def _valid(spark: SparkSession, folder: str, columns: list[str] = MEMBER_COLUMNS) -> DataFrame:
    """Valid lines of the landing batch, written once: what uses them several times classifies nothing again."""
    # Rejects are few and left out on reading: a filter before the write would parse every line twice.
    lines = written(quality.typed_view(_classified(spark, folder)).select("reason", *columns), "valid-lines")
    return lines.where(F.col("reason").isNull()).drop("reason")


def _fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with all that a fact takes from them."""
    return _valid(spark, folder, [c for c in quality.CLASSIFIED_COLUMNS if c != "reason"])


def _warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, scratch_path(spark, name), seed=folder)


def _loaded(spark: SparkSession, folder: str, name: str) -> tuple[Warehouse, DataFrame]:
    """A fresh warehouse after one load of the folder's landing batch, and its latest successful run.

    When the load fails (it is then logged FAILED), the latest successful run is an earlier one.
    """
    wh = _warehouse(spark, folder, name)
    raw = _read(spark, folder, "invoice_lines")
    loading.load_batch(wh, raw, source_path=f"{folder}/invoice_lines.parquet", raise_errors=False)
    return wh, audit.latest_success(wh.run_log())


def _batch_or_empty(wh: Warehouse, name: str, batch_id: str | None, like: DataFrame) -> DataFrame:
    df = wh.batch(name, batch_id) if batch_id else None
    return df if df is not None else like.where(F.lit(False))


# -- landing batch ---------------------------------------------------------------------------


def _staged_run(spark, folder, name: str) -> tuple[Warehouse, str, DataFrame]:
    """A fresh warehouse with an open run, its landing batch staged and the source rows on the run log."""
    wh = _warehouse(spark, folder, name)
    batch_id = loading.open_run(wh, f"{folder}/invoice_lines.parquet").first()["batch_id"]
    raw = _read(spark, folder, "invoice_lines")
    staged = wh.write_batch("staging", batch_id, quality.stage_lines(raw, batch_id, loading.now()))
    loading.record_source_count(wh, batch_id, raw.count(), staged.count())
    return wh, batch_id, staged


def classify_lines(spark, folder):
    """Classify the landing batch; its valid lines and quarantine rows are stored."""
    wh, batch_id, staged = _staged_run(spark, folder, "classify")
    classified, _ = loading.classify_batch(wh, staged, batch_id, loading.now())
    return quality.typed_view(classified)


def stage_lines(spark, folder):
    """Stage the landing batch and return the staging table's rows."""
    _, _, staged = _staged_run(spark, folder, "stage")
    return staged.select("batch_id", *sales.POSITION, *sales.RAW_FIELDS, "row_hash", "loaded_at")


def dirty_lines_monthly_revenue(spark, folder):
    return kpis.dirty_lines_monthly_revenue(_classified(spark, folder))


def profile_source(spark, folder):
    (raw,) = _tables(spark, folder, "invoice_lines")
    return quality.profile_source(raw)


def quality_waterfall(spark, folder):
    return quality.quality_waterfall(_classified(spark, folder))


def duplicate_crosscheck(spark, folder):
    return quality.duplicate_crosscheck(_classified(spark, folder))


def top_duplicate_groups(spark, folder, k: int = 10):
    (raw,) = _tables(spark, folder, "invoice_lines")
    return quality.top_duplicate_groups(quality.stage_lines(raw, "", None), k)


def rejects_by_source_file(spark, folder):
    return quality.rejects_by_source_file(_classified(spark, folder))


# -- fact reports ----------------------------------------------------------------------------


def overall_kpis(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return kpis.overall_kpis(f)


def monthly_trend(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return kpis.monthly_trend(f)


def product_ranking(spark, folder):
    f, p = _tables(spark, folder, "sales_fact", "product_dim")
    return kpis.product_ranking(f, p)


def country_ranking(spark, folder):
    f, c = _tables(spark, folder, "sales_fact", "country_dim")
    return kpis.country_ranking(f, c)


def customer_ranking(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return kpis.customer_ranking(f)


def top_products(spark, folder, k: int = 10):
    f, p = _tables(spark, folder, "sales_fact", "product_dim")
    return kpis.top_products(f, p, k)


def top_countries(spark, folder, k: int = 10):
    f, c = _tables(spark, folder, "sales_fact", "country_dim")
    return kpis.top_countries(f, c, k)


def fact_profile(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return kpis.fact_profile(f)


def invoice_totals(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return kpis.invoice_totals(f)


def country_monthly_trend(spark, folder):
    f, c = _tables(spark, folder, "sales_fact", "country_dim")
    return kpis.country_monthly_trend(f, c)


def product_monthly_units(spark, folder):
    f, p = _tables(spark, folder, "sales_fact", "product_dim")
    return kpis.product_monthly_units(f, p)


def weekday_revenue(spark, folder):
    f, d = _tables(spark, folder, "sales_fact", "date_dim")
    return kpis.weekday_revenue(f, d)


def quarterly_revenue(spark, folder):
    f, d = _tables(spark, folder, "sales_fact", "date_dim")
    return kpis.quarterly_revenue(f, d)


def country_cancellation_rates(spark, folder):
    f, c = _tables(spark, folder, "sales_fact", "country_dim")
    return kpis.country_cancellation_rates(f, c)


def approx_distinct_customers_by_country(spark, folder):
    f, c = _tables(spark, folder, "sales_fact", "country_dim")
    return kpis.approx_distinct_customers_by_country(f, c)


def approx_monthly_invoices(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return kpis.approx_monthly_invoices(f)


# -- quarantine and run log ------------------------------------------------------------------


def rejects_by_reason(spark, folder):
    (q,) = _tables(spark, folder, "reject_history")
    return kpis.rejects_by_reason(q)


def rejects_all_time(spark, folder):
    (q,) = _tables(spark, folder, "reject_history")
    return kpis.rejects_all_time(q)


def latest_run(spark, folder):
    (r,) = _tables(spark, folder, "load_runs")
    return audit.latest_run(r)


def run_summary(spark, folder):
    (r,) = _tables(spark, folder, "load_runs")
    return audit.run_summary(r)


def compare_runs(spark, folder):
    (r,) = _tables(spark, folder, "load_runs")
    return audit.compare_runs(r)


def run_throughput(spark, folder):
    (r,) = _tables(spark, folder, "load_runs")
    return audit.run_throughput(r)


def unfinished_runs(spark, folder):
    (r,) = _tables(spark, folder, "load_runs")
    return audit.unfinished_runs(r)


def reject_samples(spark, folder, n: int = 7):
    q, r = _tables(spark, folder, "reject_history", "load_runs")
    return audit.reject_samples(q, r, n)


def reject_shares(spark, folder):
    q, r = _tables(spark, folder, "reject_history", "load_runs")
    return audit.reject_shares(q, r)


def reject_trend_by_run(spark, folder):
    q, r = _tables(spark, folder, "reject_history", "load_runs")
    return audit.reject_trend_by_run(q, r)


# -- warehouse checks ------------------------------------------------------------------------


def fact_key_duplicates(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return checks.fact_key_duplicates(f)


def dimension_key_duplicates(spark, folder):
    p, c, d = _tables(spark, folder, "product_dim", "country_dim", "date_dim")
    return checks.dimension_key_duplicates(p, c, d)


def orphan_facts(spark, folder):
    f, p, c, d = _tables(spark, folder, "sales_fact", "product_dim", "country_dim", "date_dim")
    return checks.orphan_facts(f, p, c, d)


def rule_violations(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return checks.rule_violations(f)


def idempotency_gap(spark, folder):
    (f,) = _tables(spark, folder, "sales_fact")
    return checks.idempotency_gap(f)


def check_constraints(spark, folder):
    f, p, c, d = _tables(spark, folder, "sales_fact", "product_dim", "country_dim", "date_dim")
    return checks.constraint_violations(f, p, c, d)


# -- previews of a batch ---------------------------------------------------------------------


def product_description_changes(spark, folder):
    (p,) = _tables(spark, folder, "product_dim")
    return star.product_description_changes(_valid(spark, folder), p)


def new_dimension_members(spark, folder):
    p, c, d = _tables(spark, folder, "product_dim", "country_dim", "date_dim")
    return star.new_dimension_members(_valid(spark, folder, ["stock_code", "country", "invoice_date"]), p, c, d)


def fact_merge_summary(spark, folder):
    f, p, c, d = _tables(spark, folder, "sales_fact", "product_dim", "country_dim", "date_dim")
    clock = loading.now()
    valid = _fact_lines(spark, folder)
    # Stored, so that their real size decides whether all lines have to move to find their keys.
    p2 = written(star.upsert_products(p, valid, clock), "products")
    c2 = written(star.insert_countries(c, valid, clock), "countries")
    d2 = written(star.upsert_dates(d, valid, clock), "dates")
    return star.fact_merge_summary(f, star.resolve_keys(valid, p2, c2, d2))


# -- loads -----------------------------------------------------------------------------------


def full_load(spark, folder):
    wh = _warehouse(spark, folder, "full-load")

    def raw():
        return _read(spark, folder, "invoice_lines")

    return loading.load_batch(wh, raw, source_path=f"{folder}/invoice_lines.parquet", raise_errors=False)


def _dimensions(wh: Warehouse, valid: DataFrame, names: list[str]) -> list[DataFrame]:
    """Upsert dimensions from valid lines and write them; returns the tables as read back."""
    upserts = {"product_dim": star.upsert_products, "country_dim": star.insert_countries, "date_dim": star.upsert_dates}
    return [wh.write_version(n, "dimension-load", upserts[n](wh.table(n), valid, loading.now())) for n in names]


def load_product_dim(spark, folder):
    return _dimensions(_warehouse(spark, folder, "products"), _valid(spark, folder), ["product_dim"])[0]


def load_country_dim(spark, folder):
    return _dimensions(_warehouse(spark, folder, "countries"), _valid(spark, folder, ["country"]), ["country_dim"])[0]


def load_date_dim(spark, folder):
    return _dimensions(_warehouse(spark, folder, "dates"), _valid(spark, folder, ["invoice_date"]), ["date_dim"])[0]


def load_fact(spark, folder):
    """Merge the landing batch's valid lines into the fact and return the written fact."""
    wh, valid = _warehouse(spark, folder, "fact"), _fact_lines(spark, folder)
    members = _dimensions(wh, valid, ["product_dim", "country_dim", "date_dim"])
    loading.merge_into_fact(wh, star.resolve_keys(valid, *members), "fact-load", loading.now(), lines=valid.count())
    return wh.table("sales_fact", "fact-load")


def fact_partition_merge(spark, folder):
    """Load files that a store sent again, and report each file's facts before and after."""
    return scenarios.redeliver(_warehouse(spark, folder, "redelivery"), _read(spark, folder, "redelivered_lines"))


def snapshot_batch_kpis(spark, folder):
    """Snapshot the indicators of the batch that last wrote the fact and store them.

    The batch is the one on the most recently updated fact row (ties: greatest batch id), found with
    one partial/final aggregate; the snapshot reads only that batch's fact rows.
    """
    wh = _warehouse(spark, folder, "snapshot")
    facts = wh.table("sales_fact")
    latest = facts.agg(F.max_by("batch_id", F.struct("updated_at", "batch_id")).alias("b")).first()["b"]
    if latest is None:
        return spark.createDataFrame([], wh.table("kpi_snapshot").select(*sales.KPI_COLUMNS).schema)
    stored = loading.snapshot_batch(wh, facts, latest, loading.now())
    return stored.where(F.col("batch_id") == latest).select(*sales.KPI_COLUMNS)


def open_run(spark, folder):
    wh = _warehouse(spark, folder, "open-run")
    return loading.open_run(wh, f"{folder}/invoice_lines.parquet")


def close_run(spark, folder):
    """Stage and classify the landing batch under a new run, then close it."""
    wh, batch_id, staged = _staged_run(spark, folder, "close-run")
    loading.classify_batch(wh, staged, batch_id, loading.now())
    return loading.close_run(wh, batch_id, loading.now())


def fail_run(spark, folder):
    """Open a run and mark it FAILED with an error message."""
    wh = _warehouse(spark, folder, "fail-run")
    run = loading.open_run(wh, f"{folder}/invoice_lines.parquet")
    return loading.fail_run(wh, run.first()["batch_id"], "load interrupted by operator")


def run_report(spark, folder):
    wh, _ = _loaded(spark, folder, "run-report")
    return reports.run_report(wh)


def reconcile_rows(spark, folder):
    wh, run = _loaded(spark, folder, "reconcile")
    staging, valid, rejects = _run_tables(spark, folder, wh, run)
    return checks.reconcile_rows(run, staging, valid, rejects)


def _run_tables(spark, folder, wh: Warehouse, run: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staging, valid lines and quarantine rows of a run (empty when the run left none here)."""
    first = run.first()
    b = first["batch_id"] if first else None
    none = quality.stage_lines(spark.createDataFrame([], sales.RAW_SCHEMA), "", None)
    staging = _batch_or_empty(wh, "staging", b, none)
    valid = _batch_or_empty(wh, "valid_lines", b, quality.valid_lines(quality.classify_staged(none), "", None))
    rejects = wh.quarantine().where(F.col("batch_id") == F.lit(b))
    return staging, valid, rejects


def scorecard(spark, folder):
    """The twelve checks after loading the batch; expectations come from the inputs themselves."""
    raw, seed_fact = _tables(spark, folder, "invoice_lines", "sales_fact")
    expected_source = raw.count()
    classified = _classified(spark, folder)
    counts = classified.agg(
        F.count_if(F.col("reason") == sales.DUPLICATE).alias("d"), F.count_if(F.col("reason").isNull()).alias("v")
    ).first()
    expected_facts = seed_fact.count() + counts["v"]
    wh, run = _loaded(spark, folder, "scorecard")
    staging, valid, rejects = _run_tables(spark, folder, wh, run)
    return checks.scorecard(
        run,
        staging,
        valid,
        rejects,
        wh.table("sales_fact"),
        wh.table("product_dim"),
        wh.table("country_dim"),
        wh.table("date_dim"),
        expected_duplicates=counts["d"],
        expected_fact_rows=expected_facts,
        expected_source_rows=expected_source,
    )


def baseline_diff(spark, folder):
    """Latest load against expectations computed from the inputs (plus one metric nobody measures)."""
    raw, seed_fact = _tables(spark, folder, "invoice_lines", "sales_fact")
    classified = _classified(spark, folder)
    c = classified.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("reason") == sales.DUPLICATE).alias("duplicates"),
        F.count_if(F.col("reason") == sales.BAD_QUANTITY).alias("bad_quantity"),
        F.count_if(F.col("reason") == sales.BAD_PRICE).alias("bad_price"),
        F.count_if(F.col("reason").isNull() & F.col("is_cancel")).alias("new_cancellations"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    ).first()
    s = seed_fact.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_cancellation").alias("c")).first()
    expected = [
        ("source_rows", c["source_rows"]),
        ("duplicates", c["duplicates"]),
        ("bad_quantity", c["bad_quantity"]),
        ("bad_price", c["bad_price"]),
        ("cancellation_lines", s["c"] + c["new_cancellations"]),
        ("fact_rows", s["n"] + c["valid"]),
        ("type_errors", 0),
    ]
    wh, run = _loaded(spark, folder, "baseline")
    staging, _, rejects = _run_tables(spark, folder, wh, run)
    return checks.baseline_diff(staging, rejects, wh.table("sales_fact"), expected)


def reload_same_source(spark, folder):
    return scenarios.reload_same_source(_warehouse(spark, folder, "reload"), _read(spark, folder, "invoice_lines"))


def resume_after_failure(spark, folder):
    return scenarios.resume_after_failure(
        _warehouse(spark, folder, "resume"),
        _warehouse(spark, folder, "resume-clean"),
        _read(spark, folder, "invoice_lines"),
        stop_after="fact",
    )


# -- landing files ---------------------------------------------------------------------------


def read_workbooks(spark, folder):
    (files,) = _tables(spark, folder, "landing_files")
    return workbooks.read_workbooks(files)


def verify_manifest(spark, folder):
    m, files = _tables(spark, folder, "file_manifest", "landing_files")
    return manifest.verify_manifest(m, files)


def load_from_workbooks(spark, folder):
    """Parse every inbox workbook, then load the rows; unreadable files are reported, not loaded."""
    wh = _warehouse(spark, folder, "workbooks")
    return loading.load_workbooks(wh, f"{folder.rstrip('/')}/inbox_workbooks.parquet", raise_errors=False)


# -- streams ---------------------------------------------------------------------------------


def _landing_glob(folder: str) -> str:
    # A glob that matches exactly the landing table's file; a stream source needs a folder or glob.
    return f"{folder.rstrip('/')}/invoice_lines.parq[u]et"


def streaming_reject_counts(spark, folder):
    configure(spark)
    return landing.run_reject_counts(spark, _landing_glob(folder), scratch_path(spark, "stream-counts"))


def streaming_monthly_revenue(spark, folder):
    configure(spark)
    return landing.run_monthly_revenue(spark, _landing_glob(folder), scratch_path(spark, "stream-monthly"))


def stream_load_landing(spark, folder):
    """Outcome counts of the continuous load (also when the run fails on data it must not publish)."""
    wh = _warehouse(spark, folder, "stream-load")
    try:
        landing.stream_load(wh, _landing_glob(folder))
    except loading.LoadError:
        pass
    batch_id = wh.run_log().where(F.col("source_path") == _landing_glob(folder)).first()["batch_id"]
    return landing.outcome_counts(wh, batch_id)


# -- ad-hoc SQL and external databases -------------------------------------------------------


def register_views(spark, folder):
    """Open the warehouse as earlier loads left it by SQL name, and count each relation's rows."""
    return views.view_catalog(spark, views.register_views(_warehouse(spark, folder, "views")))


def adhoc_sql_views(spark, folder):
    """Load the landing batch, open the warehouse's tables and indicators by SQL name, and count their rows."""
    wh = _warehouse(spark, folder, "sql-views")
    loading.load_batch(wh, _read(spark, folder, "invoice_lines"), source_path=f"{folder}/invoice_lines.parquet", raise_errors=False)
    return views.view_catalog(spark, views.register_views(wh))


def export_to_database(spark, folder):
    """Round trip of the warehouse tables through the configured database.

    Without a configured URL an embedded Derby database under the checkpoint folder is used; it runs
    inside the Spark process and needs no server.
    """
    f, p, c, d = _tables(spark, folder, "sales_fact", "product_dim", "country_dim", "date_dim")
    url = None
    if spark.conf.get(jdbc.CONF_PREFIX + "url", None) is None:
        url = f"jdbc:derby:{scratch_path(spark, 'derby').replace('file:', '')};create=true"
    options = jdbc.connection_options(spark, url)
    return jdbc.round_trip(
        {
            "sales_fact": (f, "sale_sk"),
            "product_dim": (p, "product_sk"),
            "country_dim": (c, "country_sk"),
            "date_dim": (d, "date_sk"),
        },
        options,
        prefix="WH_",
    )


# -- upkeep of the warehouse -------------------------------------------------------------------


def repair_warehouse(spark, folder):
    """Mend the warehouse that earlier loads left and return its repaired fact."""
    return maintenance.repair_warehouse(_warehouse(spark, folder, "repair"))


def publish_gate(spark, folder):
    """Merge the landing batch, and let it publish only if it breaks no declared constraint anew."""
    wh = _warehouse(spark, folder, "gate")
    source = f"{folder}/invoice_lines.parquet"
    run = loading.load_batch(wh, _read(spark, folder, "invoice_lines"), source_path=source, raise_errors=False, gate=True)
    return wh.batch("publish_gate", run.first()["batch_id"])


def workbook_receipts(spark, folder):
    """Load the later inbox and say of each workbook whether all of its rows arrived."""
    wh = _warehouse(spark, folder, "receipts")
    inbox = f"{folder.rstrip('/')}/inbox_workbooks.parquet"
    run = loading.load_workbooks(wh, inbox, raise_errors=False)
    return maintenance.workbook_receipts(wh, spark.read.parquet(inbox), run.first()["batch_id"])


def restated_months(spark, folder):
    """Load files that a store sent again and show which months' reported figures that changes."""
    wh = _warehouse(spark, folder, "restated")
    before = wh.fact_parts()
    summaries.store_sums(wh, before)
    loading.load_batch(wh, _read(spark, folder, "redelivered_lines"), source_path="redelivery", raise_errors=False)
    return summaries.restated_months(wh, before, wh.fact_parts())


def refresh_stored_summaries(spark, folder):
    """Store the fact's summaries, load files sent again, and update the summaries from the changed parts only."""
    wh = _warehouse(spark, folder, "summaries")
    summaries.refresh_summaries(wh)
    loading.load_batch(wh, _read(spark, folder, "redelivered_lines"), source_path="redelivery", raise_errors=False)
    return summaries.refresh_summaries(wh)


def replace_redelivered_files(spark, folder):
    """Load files that a store sent again in place of their earlier versions, and return the fact."""
    wh = _warehouse(spark, folder, "replacement")
    loading.load_batch(wh, _read(spark, folder, "redelivered_lines"), source_path="redelivery", raise_errors=False, replace_files=True)
    return wh.table("sales_fact")


def undo_load(spark, folder):
    """Load files sent again, then the landing batch; take the first load back and return the fact."""
    wh = _warehouse(spark, folder, "undo")
    wrong = loading.load_batch(wh, _read(spark, folder, "redelivered_lines"), source_path="redelivery", raise_errors=False).first()
    loading.load_batch(wh, _read(spark, folder, "invoice_lines"), source_path=f"{folder}/invoice_lines.parquet", raise_errors=False)
    return undo.undo_load(wh, wrong["batch_id"])


# -- customers, products, baskets and corrected files ------------------------------------------


def withdrawn_facts(spark, folder):
    return customers.withdrawn_facts(*_tables(spark, folder, "sales_fact", "redelivered_lines"))


def match_cancellations(spark, folder):
    return customers.match_cancellations(*_tables(spark, folder, "sales_fact"))


def products_bought_together(spark, folder):
    return customers.products_bought_together(*_tables(spark, folder, "sales_fact"))


def customer_retention(spark, folder):
    return customers.customer_retention(*_tables(spark, folder, "sales_fact"))


def customer_scores(spark, folder):
    return customers.customer_scores(*_tables(spark, folder, "sales_fact"))


def product_description_history(spark, folder):
    return products.description_history(_valid(spark, folder))


def demand_forecast(spark, folder):
    return products.demand_forecast(*_tables(spark, folder, "sales_fact"))
