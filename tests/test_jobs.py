"""Named jobs over the odd-rows tables (NULLs, repeated rows and keys)."""

from pyspark.sql import functions as F

from tillstar import sales
from tillstar.operators import quality
from tillstar.plans import jobs
from tillstar.sources import workbooks


def test_load_based_reports_survive_a_refused_load(spark, data_dir):
    folder = f"{data_dir}/odd"
    run = jobs.full_load(spark, folder).first()
    # The odd copy holds valid lines without an invoice number, which the fact cannot hold.
    assert run["status"] == sales.FAILED and "NOT NULL" in run["error_message"]
    report = jobs.run_report(spark, folder).collect()
    assert [r["position"] for r in report] == list(range(10, 170, 10))
    card = {r["n"]: r for r in jobs.scorecard(spark, folder).collect()}
    assert sorted(card) == list(range(1, 13))


def test_checks_on_odd_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    gap = jobs.idempotency_gap(spark, folder).first()
    dups = jobs.fact_key_duplicates(spark, folder).first()
    assert gap["gap"] == dups["surplus_rows"]
    constraints = {r["constraint_name"]: r["violations"] for r in jobs.check_constraints(spark, folder).collect()}
    assert len(constraints) == 16 and all(v is not None for v in constraints.values())
    profile = jobs.profile_source(spark, folder).first()
    waterfall = {r["step"]: r["row_count"] for r in jobs.quality_waterfall(spark, folder).collect()}
    assert profile["source_rows"] == waterfall["source_rows"]


def test_rankings_are_dense_and_complete(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ranks = [r["rank_revenue"] for r in jobs.customer_ranking(spark, folder).orderBy("rank_revenue").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    prod = jobs.product_ranking(spark, folder)
    top = jobs.top_products(spark, folder, 5).collect()
    best = prod.orderBy("rank_units", F.asc_nulls_first("description")).limit(5).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in best]


def test_inbox_workbooks_reach_the_fact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = jobs.load_from_workbooks(spark, folder).first()
    assert run["status"] == sales.SUCCESS and run["error_message"] is None
    rows = workbooks.read_workbooks(spark.read.parquet(f"{folder}/inbox_workbooks.parquet")).count()
    assert run["source_rows"] == run["staged_rows"] == rows == run["valid_rows"] + run["rejected_rows"]
    assert run["fact_rows"] == run["valid_rows"] > 0


def test_dimension_and_fact_jobs_on_odd_tables(spark, data_dir):
    """NULL business keys of valid lines add no member; known rows stay; new ones get the next keys in order."""
    folder = f"{data_dir}/odd"
    valid = quality.classify_lines(spark.read.parquet(f"{folder}/invoice_lines.parquet")).where("reason is null")
    business = {"product_dim": "stock_code", "country_dim": "country", "date_dim": "day_date"}
    for name, key in business.items():
        before = spark.read.parquet(f"{folder}/{name}.parquet")
        after = getattr(jobs, f"load_{name}")(spark, folder)
        sk = f"{name[:-4]}_sk"
        incoming = valid.select(F.col("invoice_date").cast("date").alias(key) if key == "day_date" else F.col(key))
        new = sorted(r[0] for r in incoming.dropna().distinct().join(before, key, "left_anti").collect())
        last = before.agg(F.max(sk)).first()[0]
        added = after.where(F.col(sk) > last).orderBy(sk).collect()
        assert [(r[sk], r[key]) for r in added] == [(last + i, k) for i, k in enumerate(new, 1)], name
        assert after.count() == before.count() + len(new)
    facts = jobs.load_fact(spark, folder)
    assert facts.count() >= spark.read.parquet(f"{folder}/sales_fact.parquet").count()


def test_approximate_counts_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["country"]: r["known_customers"] for r in jobs.country_ranking(spark, folder).collect()}
    for r in jobs.approx_distinct_customers_by_country(spark, folder).collect():
        assert abs(r["known_customers_approx"] - exact[r["country"]]) <= 0.05 * exact[r["country"]]
    months = {r["month_start"]: r for r in jobs.monthly_trend(spark, folder).collect()}
    approx = jobs.approx_monthly_invoices(spark, folder).collect()
    assert len(approx) == len(months)
    for r in approx:
        for kind in ("sale", "cancelled"):
            want = months[r["month_start"]][f"{kind}_invoices"]
            assert abs(r[f"{kind}_invoices_approx"] - want) <= 0.05 * want


def test_reload_and_reconciliation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    again = jobs.reload_same_source(spark, folder).first()
    assert again["fact_rows_first"] == again["fact_rows_second"] and again["success_runs"] == 2 and again["changed_keys"] == 0
    assert again["quarantine_added_first"] == again["quarantine_added_second"] > 0
    rows = jobs.reconcile_rows(spark, folder).first()
    assert rows["source_rows"] == spark.read.parquet(f"{folder}/invoice_lines.parquet").count()
    assert rows["source_minus_staged"] == 0 and rows["valid_rows"] == again["facts_b2"]
