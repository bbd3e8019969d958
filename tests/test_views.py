"""SQL names of the warehouse: the same rows as the reports, and always the current ones."""

import datetime as dt

from edge import edge_raw
from tillstar.operators import kpis
from tillstar.plans import load as loading
from tillstar.plans import reports, views
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Warehouse

MORE = [(2, "2001", "NEW", "LAMP", "1", "2011-03-04 09:30:00", "2", "101", "Norway", None)]  # made up


def _reports(wh):
    facts = wh.table("sales_fact")
    return {
        "overall_kpis": kpis.overall_kpis(facts),
        "product_ranking": kpis.product_ranking(facts, wh.table("product_dim")),
        "country_ranking": kpis.country_ranking(facts, wh.table("country_dim")),
        "monthly_trend": kpis.monthly_trend(facts),
        "rejects_by_reason": kpis.rejects_by_reason(wh.quarantine()),
        "run_report": reports.run_report(wh),
        "fact_sales": facts,
        "dim_product": wh.table("product_dim"),
        "quarantine": wh.quarantine(),
        "kpi_snapshot": wh.table("kpi_snapshot"),
    }


def _check(spark, wh):
    for name, want in _reports(wh).items():
        got = spark.sql(f"SELECT * FROM {name}")
        assert got.dtypes == want.dtypes, name
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_views_follow_the_warehouse(spark, data_dir):
    wh = Warehouse(spark, scratch_path(spark, "views"), seed=f"{data_dir}/sf0.001")
    registered = views.register_views(wh)
    assert len(registered) == 15
    _check(spark, wh)  # nothing loaded yet: the seed's tables
    loading.load_batch(wh, edge_raw(spark))
    loading.load_batch(wh, edge_raw(spark, MORE, "more.xlsx"), clock=loading.now() + dt.timedelta(seconds=1))
    _check(spark, wh)
    counts = {r["relation"]: r["row_count"] for r in views.view_catalog(spark, registered).collect()}
    assert counts["staging"] == counts["valid_lines"] == 1 and counts["kpi_snapshot"] == 2 and counts["run_report"] == 16
    facts = counts["fact_sales"]
    loading.load_batch(wh, edge_raw(spark, MORE, "stopped.xlsx"), stop_after="snapshot", raise_errors=False)
    assert spark.sql("SELECT COUNT(*) AS n FROM fact_sales").first()["n"] == facts  # not published
