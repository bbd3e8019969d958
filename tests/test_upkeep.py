"""Repair, publish gate, workbook receipts, stored summaries and restated months."""

import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_raw
from tillstar import sales
from tillstar.operators import checks, kpis, repair
from tillstar.plans import load as loading
from tillstar.plans import maintenance, summaries
from tillstar.session import scratch_path
from tillstar.sources import workbooks
from tillstar.sources.warehouse import Warehouse

CLOCK = dt.datetime(2024, 7, 5, 6, 0, 0)
TABLES = ["sales_fact", "product_dim", "country_dim", "date_dim"]
#: Made-up lines of another file: one sound, one with a NULL product.
SOUND = [(2, "2001", "A", "MUG", "1", "2011-03-04 09:30:00", "2", "101", "Spain", None)]
NULL_PRODUCT = [(2, "2001", None, "MUG", "1", "2011-03-04 09:30:00", "2", "101", "Spain", None)]


def rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def seeded(spark, folder):
    return Warehouse(spark, scratch_path(spark, "upkeep"), seed=folder)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repair_matches_its_sql_and_ends(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    db = duckdb.connect()
    for path in glob.glob(f"{folder}/*_*.parquet"):
        db.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    wh = seeded(spark, folder)
    old = wh.quarantine().count()
    facts = maintenance.repair_warehouse(wh, CLOCK)
    columns = [c for c in sales.FACT_COLUMNS if c not in ("updated_at", "created_at")]
    want = db.execute(f"SELECT {', '.join(columns)} FROM ({repair.REPAIRED_FACT_SQL})").fetchall()
    assert rows(facts.select(*columns)) == sorted(tuple(str(v) for v in r) for r in want)
    removed = spark.read.parquet(f"{folder}/sales_fact.parquet").count() - len(want)
    assert removed > 0 and wh.quarantine().count() == old + removed
    broken = {r[0]: r[1] for r in checks.violating_rows(*[wh.table(t) for t in TABLES]).groupBy("constraint_name").count().collect()}
    assert not broken
    before, parts = {t: rows(wh.table(t)) for t in TABLES}, wh.fact_parts()
    maintenance.repair_warehouse(wh, CLOCK + dt.timedelta(days=1))
    assert {t: rows(wh.table(t)) for t in TABLES} == before and wh.fact_parts() == parts
    assert wh.quarantine().count() == old + removed


def test_repair_moves_facts_and_removes_what_cannot_stay(spark):
    wh = Warehouse(spark, scratch_path(spark, "damaged"))
    loading.load_batch(wh, edge_raw(spark), clock=CLOCK)
    facts, products = wh.table("sales_fact"), wh.table("product_dim")
    # Made-up damage: A stored twice, its facts under the copy; D deleted; one fact stored twice; a wrong total; a zero price.
    copy = products.where("stock_code = 'A'").withColumn("product_sk", F.lit(50).cast("bigint"))
    damaged = facts.withColumns({
        "product_sk": F.when(F.col("stock_code") == "A", 50).otherwise(F.col("product_sk")).cast("bigint"),
        "line_total": F.when(F.col("row_seq") == 4, F.lit(1)).otherwise(F.col("line_total")).cast("decimal(20,4)"),
        "unit_price": F.when(F.col("row_seq") == 5, F.lit(0)).otherwise(F.col("unit_price")).cast("decimal(18,4)"),
    })
    twice = damaged.where("row_seq = 2").withColumns({"sale_sk": F.lit(9999).cast("bigint"), "updated_at": F.col("updated_at") + F.expr("interval 1 hour")})
    seed = scratch_path(spark, "damaged-seed")
    damaged.unionByName(twice).write.parquet(f"{seed}/sales_fact.parquet")
    products.where("stock_code <> 'D'").unionByName(copy).write.parquet(f"{seed}/product_dim.parquet")
    for name in ("country_dim", "date_dim"):
        wh.table(name).write.parquet(f"{seed}/{name}.parquet")

    wh = seeded(spark, seed)
    found = {r["row_seq"]: r for r in maintenance.repair_warehouse(wh, CLOCK).collect()}
    codes = {r["stock_code"]: r["product_sk"] for r in wh.table("product_dim").collect()}
    assert sorted(codes) == ["A", "B", "D"] and codes["A"] < 50 and codes["D"] == 51
    assert all(r["product_sk"] == codes[r["stock_code"]] for r in found.values())
    assert found[2]["sale_sk"] == 9999 and found[4]["line_total"] == found[4]["quantity"] * found[4]["unit_price"] and 5 not in found
    gone = {r["row_seq"]: (r["reason"], r["invoice_no"], r["country"]) for r in wh.quarantine().collect()}
    assert gone == {2: (sales.DUPLICATE, "1001", "France"), 5: (sales.BAD_PRICE, "1002", "UNKNOWN")}


def test_gate_lets_old_damage_pass_and_new_damage_block(spark, data_dir):
    wh = seeded(spark, f"{data_dir}/sf0.001")
    before = {t: wh.table(t).count() for t in TABLES}
    run = loading.load_batch(wh, edge_raw(spark, NULL_PRODUCT, "bad.xlsx"), gate=True, raise_errors=False).first()
    gate = {r["constraint_name"]: r for r in wh.batch("publish_gate", run["batch_id"]).collect()}
    assert sorted(gate) == sorted(checks.CONSTRAINTS)
    assert [n for n, r in gate.items() if r["status"] == "BLOCKED"] == ["fact_not_null"] and gate["fact_not_null"]["new_violations"] == 1
    assert run["status"] == sales.FAILED and {t: wh.table(t).count() for t in TABLES} == before
    assert gate["fk_product"]["violations_before"] == gate["fk_product"]["violations_after"] > 0

    run = loading.load_batch(wh, edge_raw(spark, SOUND, "good.xlsx"), gate=True).first()
    gate = wh.batch("publish_gate", run["batch_id"])
    assert run["status"] == sales.SUCCESS and run["fact_rows"] == 1 and gate.where("status <> 'OK'").count() == 0
    assert wh.table("sales_fact").count() == before["sales_fact"] + 1


def test_gate_counts_new_rows_among_old_damage(spark):
    wh = Warehouse(spark, scratch_path(spark, "gate"))
    loading.load_batch(wh, edge_raw(spark), clock=CLOCK)
    tables = [wh.table(t) for t in TABLES]
    facts = tables[0]
    twice = facts.unionByName(facts.where("row_seq = 2").withColumn("sale_sk", F.lit(999).cast("bigint")))
    worse = twice.unionByName(facts.where("row_seq = 4").withColumns({"sale_sk": F.lit(999).cast("bigint"), "unit_price": F.lit(-1).cast("decimal(18,4)")}))
    gate = checks.publish_gate(checks.violating_rows(twice, *tables[1:]), checks.violating_rows(worse, *tables[1:]))
    found = {r[0]: tuple(r)[1:] for r in gate.where("violations_after > 0").collect()}
    assert found == {
        "fact_pk": (0, 2, 2, "BLOCKED"), "price_positive": (0, 1, 1, "BLOCKED"), "fact_natural_key": (2, 4, 1, "BLOCKED"),
    }


def test_receipts_show_a_lost_row(spark, data_dir):
    wh = Warehouse(spark, scratch_path(spark, "receipts"))
    inbox = f"{data_dir}/sf0.001/inbox_workbooks.parquet"
    files = spark.read.parquet(inbox)
    parsed = workbooks.read_workbooks(files)
    one = parsed.groupBy("source_file").agg(F.max("row_seq").alias("row_seq")).orderBy("source_file").limit(1)
    lossy = parsed.join(one, ["source_file", "row_seq"], "left_anti").select(*parsed.columns)
    run = loading.load_batch(wh, lossy, source_path=inbox).first()
    found = {r["source_file"]: r for r in maintenance.workbook_receipts(wh, files, run["batch_id"]).collect()}
    assert len(found) == files.count()
    readable = {r[0] for r in parsed.select("source_file").distinct().collect()}
    lost = one.first()["source_file"]
    for name, r in found.items():
        assert r["status"] == ("LOST" if name == lost else "OK" if name in readable else "UNREADABLE")
    assert found[lost]["source_rows"] == found[lost]["staged_rows"] + 1


def test_summaries_follow_a_load_that_changes_one_part(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = seeded(spark, folder)
    before = wh.fact_parts()
    old = kpis.monthly_trend(wh.table("sales_fact"))
    old = {r["month_start"]: (r["net_revenue"], r["units_sold"], r["sale_invoices"]) for r in old.collect()}
    summaries.refresh_summaries(wh)
    loading.load_batch(wh, spark.read.parquet(f"{folder}/redelivered_lines.parquet"))
    after = wh.fact_parts()
    written = {p.folder for p in after if p.folder}
    assert len(written) == 1 and any(p.folder is None for p in after)
    got = {r["month_start"]: tuple(r)[1:] for r in summaries.restated_months(wh, before, after).collect()}
    assert summaries.store_sums(wh, after) == []  # the load's own folder was the only one without sums

    facts = wh.table("sales_fact")
    new = {r["month_start"]: (r["net_revenue"], r["units_sold"], r["sale_invoices"]) for r in kpis.monthly_trend(facts).collect()}
    want = {}
    for month in new:
        x, y = old.get(month, (0, 0, 0)), new[month]
        if x != y:
            want[month] = (x[0], y[0], y[0] - x[0], x[1], y[1], x[2], y[2])
    assert got == want and want

    stored = {(r["summary"], r["member"]): tuple(r)[2:] for r in summaries.refresh_summaries(wh).collect()}
    anew = summaries.merge_sums(summaries.partial_sums(facts.withColumn("part", F.lit(0))))
    assert stored == {(r["summary"], r["member"]): tuple(r)[2:] for r in anew.collect()}
    whole = kpis.overall_kpis(facts).first()
    assert stored["OVERALL", "ALL"][2:5] == (whole["net_revenue"], whole["units_sold"], whole["sale_invoices"])


def test_months_without_a_change_are_left_out(spark):
    wh = Warehouse(spark, scratch_path(spark, "same"))
    loading.load_batch(wh, edge_raw(spark), clock=CLOCK)
    before = wh.fact_parts()
    assert summaries.restated_months(wh, before, before).count() == 0
    loading.load_batch(wh, edge_raw(spark, EDGE_ROWS[:1]))  # one line again, as it was
    assert wh.fact_parts() != before and summaries.restated_months(wh, before, wh.fact_parts()).count() == 0
