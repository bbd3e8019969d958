"""Plan-shape checks: the hot paths stay inside built-in operators and avoid plans that do not scale."""

from tillstar.operators import kpis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpis_aggregate_without_expand(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/sales_fact.parquet")
    for df in (kpis.overall_kpis(facts), kpis.monthly_trend(facts)):
        plan = _plan(df)
        assert "Expand" not in plan
        assert "HashAggregate" in plan
        assert "Python" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/sales_fact.parquet")
    df = kpis.batch_kpis(facts, "some-batch", None)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,some-batch)]" in plan
