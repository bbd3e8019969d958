"""Steps whose cost must not grow faster than the tables: what they move, write and hold. All lines are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_raw
from tillstar import sales
from tillstar.operators import checks, customers, quality
from tillstar.plans import load as loading
from tillstar.plans import jobs, undo
from tillstar.session import checkpoint_root, scratch_path, written
from tillstar.sources.warehouse import Warehouse, fact_part

CLOCK = dt.datetime(2024, 7, 5, 6, 0, 0)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rdd_files(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {f for folder, _, files in os.walk(root) if "/rdd-" in folder for f in files}


def test_delivery_in_many_files_stays_where_it_is(spark):
    path = scratch_path(spark, "many-files")
    n = spark.sparkContext.defaultParallelism
    edge_raw(spark, EDGE_ROWS * n).repartition(n).write.parquet(path)
    many = spark.read.parquet(path)
    assert len(many.inputFiles()) >= n
    assert "Exchange" not in _plan(quality.stage_lines(many, "b", CLOCK))
    got = quality.classify_lines(many)
    assert got.count() == len(EDGE_ROWS) * n
    # Every line arrives n times; one copy of each valid line stays.
    assert got.where("reason is null").count() == sum(r[9] is None for r in EDGE_ROWS)


def test_delivery_in_half_as_many_files_as_cores_stays_where_it_is(spark):
    path = scratch_path(spark, "some-files")
    n = (spark.sparkContext.defaultParallelism + 1) // 2
    edge_raw(spark, EDGE_ROWS * n).repartition(n).write.parquet(path)
    some = quality.stage_lines(spark.read.parquet(path), "b", CLOCK)
    assert "Exchange" not in _plan(some) and some.count() == len(EDGE_ROWS) * n


def test_only_possible_copies_move_to_find_duplicates(spark):
    lines = [(i, f"80{i}", "A", "MUG", "1", "2011-01-04 09:30:00", "2", "101", "Spain", None) for i in range(1, 501)]
    again = [(1000 + i, *lines[i][1:]) for i in range(5)]
    staged = written(quality.stage_lines(edge_raw(spark, lines + again), "b", CLOCK), "staged")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the repeated lines were too many for a broadcast
    try:
        copies, others = quality.split_copies(staged)
        assert "Exchange hashpartitioning" not in _plan(others)
        assert copies.count() < 20 and copies.count() + others.count() == 505
        reasons = {r["row_seq"]: r["reason"] for r in quality.classify_staged(staged).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(reasons) == 505 and {k for k, r in reasons.items() if r} == {r[0] for r in again}


def test_possible_repeats_hold_every_repeated_key(spark):
    rows = [(f"9{i}", "A", "a.xlsx", i) for i in range(500)] + [("90", "A", "a.xlsx", 0)] + 2 * [(None, "A", "a.xlsx", 7)]
    facts = spark.createDataFrame(rows, "invoice_no string, stock_code string, source_file string, row_seq bigint")
    some = quality.possible_repeats(facts, sales.FACT_KEY)
    assert some.count() < 20 and some.columns == facts.columns
    found = checks.key_repeats(some, sales.FACT_KEY).first()
    assert found == checks.key_repeats(facts, sales.FACT_KEY).first() and found["rows_in_repeats"] == 4


def test_scorecard_moves_only_possible_repeats(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw, runs, rejects, *stored = jobs._tables(spark, folder, "invoice_lines", "load_runs", "reject_history", "sales_fact", "product_dim", "country_dim", "date_dim")
    staged = quality.stage_lines(raw, "b", CLOCK)
    # Repeated fingerprints and repeated natural keys.
    assert _plan(checks.scorecard(runs.limit(1), staged, staged, rejects, *stored)).count("getbit(") >= 2


def test_publish_gate_moves_only_possible_repeats(spark, data_dir):
    stored = jobs._tables(spark, f"{data_dir}/sf0.001", "sales_fact", "product_dim", "country_dim", "date_dim")
    assert "getbit(" in _plan(checks.violating_rows(*stored))


def test_undo_leaves_parts_alone_that_the_load_did_not_write(spark):
    wh = Warehouse(spark, scratch_path(spark, "undo-parts"))
    sale = [(2, "801", "A", "MUG", "1", "2011-01-04 09:30:00", "2", "101", "Spain", None)]
    wrong = loading.load_batch(wh, edge_raw(spark, sale, "a.xlsx"), clock=CLOCK).first()["batch_id"]
    loading.load_batch(wh, edge_raw(spark, [(2, "802", *sale[0][2:])], "b.xlsx"), clock=CLOCK + dt.timedelta(days=1))
    before = {p.part: p for p in wh.fact_parts()}
    holding = wh.table("sales_fact").where("source_file = 'a.xlsx'").select(fact_part(len(before))).first()[0]
    assert [r["source_file"] for r in undo.undo_load(wh, wrong, CLOCK + dt.timedelta(days=2)).collect()] == ["b.xlsx"]
    assert {p.part for p in wh.fact_parts() if p.folder != before[p.part].folder} == {holding}


def test_valid_lines_are_classified_once(spark, data_dir):
    plan = _plan(jobs._valid(spark, f"{data_dir}/sf0.001"))
    assert "invoice_lines" not in plan and "Join" not in plan


def test_merge_joins_only_facts_of_the_delivered_files(spark):
    wh = Warehouse(spark, scratch_path(spark, "merge"))
    sale = [(i, f"80{i}", "A", "MUG", "1", "2011-01-04 09:30:00", "2", "101", "Spain", None) for i in range(1, 5)]
    loading.load_batch(wh, edge_raw(spark, sale[:2], "a.xlsx").unionByName(edge_raw(spark, sale, "b.xlsx").where("row_seq > 2")), clock=CLOCK)
    before = {(r["source_file"], r["row_seq"]): r for r in wh.table("sales_fact").collect()}
    changed = [(*sale[1][:4], "7", *sale[1][5:]), (9, *sale[1][1:])]
    run = loading.load_batch(wh, edge_raw(spark, changed, "a.xlsx").unionByName(edge_raw(spark, sale[3:], "c.xlsx").withColumn("customer_id", F.lit("5")))).first()
    after = {(r["source_file"], r["row_seq"]): r for r in wh.table("sales_fact").collect()}
    assert set(after) == set(before) | {("a.xlsx", 9), ("c.xlsx", 4)}
    assert {k for k, r in after.items() if r["batch_id"] == run["batch_id"]} == {("a.xlsx", 2), ("a.xlsx", 9), ("c.xlsx", 4)}
    assert after["a.xlsx", 2]["quantity"] == 7 and all(after[k]["sale_sk"] == r["sale_sk"] for k, r in before.items())
    assert len({r["sale_sk"] for r in after.values()}) == len(after)


def test_many_facts_are_written_where_they_are(spark, monkeypatch):
    wh = Warehouse(spark, scratch_path(spark, "many-facts"))
    lines = [(i, f"80{i}", "A", "MUG", "1", "2011-01-04 09:30:00", "2", "101", "Spain", None) for i in range(1, 41)]
    loading.load_batch(wh, edge_raw(spark, lines, "a.xlsx"), clock=CLOCK)
    base = wh.fact_parts()
    changed = {p.part for p in base if p.last_key}
    facts = wh.table("sales_fact")
    few = wh.write_facts("few", facts.repartition(4), base, changed)
    monkeypatch.setattr("tillstar.sources.warehouse.GATHERED_ROWS", 39, raising=False)
    many = wh.write_facts("many", facts.repartition(4), base, changed)
    assert len(changed) == len(few.inputFiles()) == 1 and len(many.inputFiles()) == 4
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect())) == sorted(map(str, facts.collect()))
    assert [p.last_key for p in wh.fact_parts("many")] == [p.last_key for p in base]


def test_pairs_are_counted_in_many_tasks(spark, monkeypatch):
    rows = [(str(i), f"p{j}", False) for i in range(10) for j in range(8)]
    facts = spark.createDataFrame(rows, "invoice_no string, stock_code string, is_cancellation boolean")
    monkeypatch.setattr(customers, "PAIRS_PER_TASK", 10)
    got = customers.products_bought_together(facts)
    assert "REPARTITION_BY_NUM" in _plan(got) and ", 29)" in _plan(got)
    assert {r["invoices_both"] for r in got.collect()} == {10} and got.count() == 28
