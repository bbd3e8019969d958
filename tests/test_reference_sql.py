"""Each report and check job against an independent DuckDB statement of what it returns."""

import glob
import os

import pytest

from tillstar.operators import audit, checks, customers, kpis, products, quality, star
from tillstar.plans import jobs
from tillstar.sources import manifest

CASES = {
    "overall_kpis": (jobs.overall_kpis, kpis.OVERALL_KPIS_SQL),
    "monthly_trend": (jobs.monthly_trend, kpis.MONTHLY_TREND_SQL),
    "country_ranking": (jobs.country_ranking, kpis.COUNTRY_RANKING_SQL),
    "top_countries": (jobs.top_countries, kpis.TOP_COUNTRIES_SQL),
    "product_ranking": (jobs.product_ranking, kpis.PRODUCT_RANKING_SQL),
    "top_products": (jobs.top_products, kpis.TOP_PRODUCTS_SQL),
    "customer_ranking": (jobs.customer_ranking, kpis.CUSTOMER_RANKING_SQL),
    "fact_profile": (jobs.fact_profile, kpis.FACT_PROFILE_SQL),
    "invoice_totals": (jobs.invoice_totals, kpis.INVOICE_TOTALS_SQL),
    "country_monthly_trend": (jobs.country_monthly_trend, kpis.COUNTRY_MONTHLY_TREND_SQL),
    "product_monthly_units": (jobs.product_monthly_units, kpis.PRODUCT_MONTHLY_UNITS_SQL),
    "weekday_revenue": (jobs.weekday_revenue, kpis.WEEKDAY_REVENUE_SQL),
    "quarterly_revenue": (jobs.quarterly_revenue, kpis.QUARTERLY_REVENUE_SQL),
    "country_cancellation_rates": (jobs.country_cancellation_rates, kpis.COUNTRY_CANCELLATION_RATES_SQL),
    "rejects_by_reason": (jobs.rejects_by_reason, kpis.REJECTS_BY_REASON_SQL),
    "rejects_all_time": (jobs.rejects_all_time, kpis.REJECTS_ALL_TIME_SQL),
    "fact_key_duplicates": (jobs.fact_key_duplicates, checks.FACT_KEY_DUPLICATES_SQL),
    "idempotency_gap": (jobs.idempotency_gap, checks.IDEMPOTENCY_GAP_SQL),
    "orphan_facts": (jobs.orphan_facts, checks.ORPHAN_FACTS_SQL),
    "dimension_key_duplicates": (jobs.dimension_key_duplicates, checks.DIMENSION_KEY_DUPLICATES_SQL),
    "rule_violations": (jobs.rule_violations, checks.RULE_VIOLATIONS_SQL),
    "streaming_monthly_revenue": (
        jobs.streaming_monthly_revenue, kpis.dirty_lines_monthly_revenue_sql(quality.CLASSIFIED_LINES_SQL)
    ),
    "streaming_reject_counts": (jobs.streaming_reject_counts, quality.REJECTS_BY_SOURCE_FILE_SQL),
    "stream_load_landing": (jobs.stream_load_landing, quality.OUTCOME_COUNTS_SQL),
    "verify_manifest": (jobs.verify_manifest, manifest.VERIFY_MANIFEST_SQL),
    "fact_merge_summary": (jobs.fact_merge_summary, star.fact_merge_summary_sql(quality.CLASSIFIED_LINES_SQL)),
    "check_constraints": (jobs.check_constraints, checks.CHECK_CONSTRAINTS_SQL),
    "product_description_changes": (
        jobs.product_description_changes, star.product_description_changes_sql(quality.CLASSIFIED_LINES_SQL)
    ),
    "new_dimension_members": (jobs.new_dimension_members, star.new_dimension_members_sql(quality.CLASSIFIED_LINES_SQL)),
    "rejects_by_source_file": (jobs.rejects_by_source_file, quality.REJECTS_BY_SOURCE_FILE_SQL),
    "quality_waterfall": (jobs.quality_waterfall, quality.QUALITY_WATERFALL_SQL),
    "profile_source": (jobs.profile_source, quality.PROFILE_SOURCE_SQL),
    "duplicate_crosscheck": (jobs.duplicate_crosscheck, quality.DUPLICATE_CROSSCHECK_SQL),
    "top_duplicate_groups": (jobs.top_duplicate_groups, quality.TOP_DUPLICATE_GROUPS_SQL),
    "latest_run": (jobs.latest_run, audit.LATEST_RUN_SQL),
    "run_summary": (jobs.run_summary, audit.RUN_SUMMARY_SQL),
    "run_throughput": (jobs.run_throughput, audit.RUN_THROUGHPUT_SQL),
    "unfinished_runs": (jobs.unfinished_runs, audit.UNFINISHED_RUNS_SQL),
    "compare_runs": (jobs.compare_runs, audit.COMPARE_RUNS_SQL),
    "reject_trend_by_run": (jobs.reject_trend_by_run, audit.REJECT_TREND_BY_RUN_SQL),
    "reject_shares": (jobs.reject_shares, audit.REJECT_SHARES_SQL),
    "reject_samples": (jobs.reject_samples, audit.REJECT_SAMPLES_SQL),
    "withdrawn_facts": (jobs.withdrawn_facts, customers.WITHDRAWN_FACTS_SQL),
    "match_cancellations": (jobs.match_cancellations, customers.MATCH_CANCELLATIONS_SQL),
    "products_bought_together": (jobs.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_retention": (jobs.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    "customer_scores": (jobs.customer_scores, customers.CUSTOMER_SCORES_SQL),
    "product_description_history": (
        jobs.product_description_history, products.description_history_sql(quality.CLASSIFIED_LINES_SQL)
    ),
}


def _key(t):
    return tuple("" if v is None else str(v) for v in t)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    duckdb = pytest.importorskip("duckdb")
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[: -len('.parquet')]} AS SELECT * FROM '{path}'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    want = sorted(map(_key, con.execute(sql).fetchall()))
    got = sorted(map(_key, (tuple(r) for r in job(spark, folder).collect())))
    assert got == want
