import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_raw
from tillstar import sales
from tillstar.operators import checks, kpis
from tillstar.plans import load as loading
from tillstar.plans.reports import run_report
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Warehouse

CLOCK = dt.datetime(2024, 7, 5, 6, 0, 0)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "test"))


def test_edge_load_kpis(spark, wh):
    run = loading.load_batch(wh, edge_raw(spark), source_path="edge", clock=CLOCK).first()
    assert run["status"] == sales.SUCCESS
    assert (run["source_rows"], run["valid_rows"], run["rejected_rows"], run["duplicate_rows"], run["fact_rows"]) == (15, 6, 9, 2, 6)
    facts = wh.table("sales_fact")
    k = kpis.overall_kpis(facts).first()
    assert k["gross_revenue"] == Decimal("260.0020")
    assert k["cancelled_value"] == Decimal("53.0000")
    assert k["net_revenue"] == Decimal("207.0020")
    assert k["avg_ticket"] == Decimal("69.0007")
    assert k["cancellation_rate_pct"] == Decimal("40.0000")
    assert (k["sale_invoices"], k["cancelled_invoices"], k["units_sold"]) == (3, 2, 66)
    snap = wh.table("kpi_snapshot").first()
    assert snap["net_revenue"] == Decimal("223.0020") and snap["avg_ticket"] == Decimal("74.3340")
    names = {r["stock_code"]: r["description"] for r in wh.table("product_dim").collect()}
    assert names == {"A": "MUG RED", "B": sales.NO_DESCRIPTION, "D": sales.NO_DESCRIPTION}
    ranking = {r["stock_code"]: (r["units_net"], r["rank_units"]) for r in kpis.product_ranking(facts, wh.table("product_dim")).collect()}
    assert ranking == {"A": (56, 1), "D": (3, 2), "B": (2, 3)}
    countries = {r["country"]: r["net_revenue"] for r in kpis.country_ranking(facts, wh.table("country_dim")).collect()}
    assert countries == {"France": Decimal("195.0000"), "Spain": Decimal("12.0000"), "UNKNOWN": Decimal("0.0020")}
    monthly = {r["year_month"]: (r["net_revenue"], r["cancellation_rate_pct"]) for r in kpis.monthly_trend(facts).collect()}
    assert monthly == {"2010-12": (Decimal("240.0020"), Decimal("0.0000")), "2011-01": (Decimal("-33.0000"), Decimal("66.6667"))}
    sunday = wh.table("date_dim").where(F.col("day_date") == dt.date(2010, 12, 5)).first()
    assert sunday["weekday_name"] == "Sunday" and sunday["month_name"] == "December"
    report = {r["metric"]: r["value"] for r in run_report(wh).collect()}
    assert report["source_rows"] == 15 and report["net_revenue"] == Decimal("207.0020")
    assert report["rejected_pct"] == Decimal("60.0000")


def test_rerun_is_idempotent(spark, wh):
    raw = edge_raw(spark)
    b1 = loading.load_batch(wh, raw, clock=CLOCK).first()["batch_id"]
    f1 = wh.table("sales_fact").select("sale_sk", *sales.FACT_KEY, "created_at").collect()
    b2 = loading.load_batch(wh, raw, clock=CLOCK + dt.timedelta(days=1)).first()["batch_id"]
    f2 = wh.table("sales_fact")
    assert sorted(map(tuple, f1)) == sorted(map(tuple, f2.select("sale_sk", *sales.FACT_KEY, "created_at").collect()))
    assert f2.where(F.col("batch_id") == b2).count() == 6
    assert f2.where(F.col("updated_at") > F.col("created_at")).count() == 6
    assert wh.quarantine().groupBy("batch_id").count().where(F.col("batch_id").isin(b1, b2)).count() == 2
    assert checks.idempotency_gap(f2).first()["gap"] == 0


def test_changed_batch_updates_and_keeps(spark, wh):
    loading.load_batch(wh, edge_raw(spark), clock=CLOCK)
    changed = [r for r in EDGE_ROWS if r[0] != 4]
    changed = [(2, "1001", "A", "MUG", "9", "2010-12-01 08:26:00", "16", "100", "France", None)] + changed[1:]
    changed.append((40, "1012", "E", "BOWL", "1", "2011-02-01 09:00:00", "3", "103", "Spain", None))
    loading.load_batch(wh, edge_raw(spark, changed), clock=CLOCK + dt.timedelta(days=1))
    facts = {r["row_seq"]: r for r in wh.table("sales_fact").collect()}
    assert facts[2]["unit_price"] == Decimal("16.0000") and facts[2]["line_total"] == Decimal("144.0000")
    assert 4 in facts
    products = {r["stock_code"]: r["product_sk"] for r in wh.table("product_dim").collect()}
    assert products["E"] == max(products.values())


def test_missing_source_fails_and_changes_nothing(spark, wh):
    loading.load_batch(wh, edge_raw(spark), clock=CLOCK)
    before = wh.table("sales_fact").count()

    def missing():
        return spark.read.parquet(f"{wh.root}/no-such-folder")

    with pytest.raises(Exception):
        loading.load_batch(wh, missing, source_path="missing", clock=CLOCK + dt.timedelta(hours=1))
    last = wh.run_log().orderBy(F.desc("started_at"), F.desc("ended_at")).first()
    assert last["status"] == sales.FAILED and last["error_message"]
    assert wh.table("sales_fact").count() == before


def test_null_date_on_valid_line_fails_before_publishing(spark, wh):
    rows = EDGE_ROWS[:1] + [(50, "2000", "Z", "X", "1", None, "1", "1", "Spain", None)]
    with pytest.raises(loading.LoadError):
        loading.load_batch(wh, edge_raw(spark, rows), clock=CLOCK)
    assert wh.table("sales_fact").count() == 0
    assert wh.run_log().where(F.col("status") == sales.FAILED).count() == 1


def test_damaged_warehouse_is_reported(spark, wh):
    loading.load_batch(wh, edge_raw(spark), clock=CLOCK)
    facts = wh.table("sales_fact")
    one = facts.limit(1)
    damaged = facts.unionByName(one.withColumn("sale_sk", F.lit(999)))
    damaged = damaged.withColumn(
        "line_total", F.when(F.col("sale_sk") == 999, F.lit(Decimal("1.0000")).cast("decimal(20,4)")).otherwise(F.col("line_total"))
    )
    products = wh.table("product_dim")
    products = products.unionByName(products.limit(1).withColumn("product_sk", F.lit(777)))
    assert checks.fact_key_duplicates(damaged).first()["duplicated_keys"] == 1
    assert checks.rule_violations(damaged).first()["total_mismatch"] == 1
    assert {r["dimension"]: r["duplicated_keys"] for r in checks.dimension_key_duplicates(products, wh.table("country_dim"), wh.table("date_dim")).collect()}["product"] == 1
    orphans = checks.orphan_facts(damaged, products.where(F.col("stock_code") != "A"), wh.table("country_dim"), wh.table("date_dim")).first()
    assert orphans["missing_product"] > 0
    v = {r["constraint_name"]: r["violations"] for r in checks.constraint_violations(damaged, products, wh.table("country_dim"), wh.table("date_dim")).collect()}
    assert v["fact_natural_key"] == 2 and v["product_code_unique"] == 2 and v["fact_pk"] == 0
