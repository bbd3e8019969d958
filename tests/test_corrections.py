"""Loads that correct or take back earlier ones: replaced files and the undo of one load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edge import edge_raw
from tillstar import sales
from tillstar.plans import load as loading
from tillstar.plans import maintenance, undo, views
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Warehouse

CLOCK = dt.datetime(2024, 7, 5, 6, 0, 0)
KEYS = ["product_sk", "country_sk", "date_sk"]
MEMBERS = {
    "product_dim": ["stock_code", "description", "created_at", "updated_at"],
    "country_dim": ["country", "created_at", "updated_at"],
    "date_dim": ["day_date", "weekday_name", "created_at", "updated_at"],
}


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def line(row, invoice, product, quantity="1", text="MUG", country="Spain"):
    """A made-up sound line on sheet row ``row``."""
    return (row, invoice, product, text, quantity, "2011-03-04 09:30:00", "2", "101", country)


def load(wh, lines, file, day, **options):
    run = loading.load_batch(wh, edge_raw(wh.spark, lines, file), clock=CLOCK + dt.timedelta(days=day), **options)
    return run.first()["batch_id"]


def by_business_key(wh):
    """Facts without generated numbers: dimension keys are replaced by what they stand for."""
    facts = wh.table("sales_fact")
    for name, sk in zip(MEMBERS, KEYS):
        member = MEMBERS[name][0]
        dim = wh.table(name).select(sk, F.col(member).alias(f"_{member}")).dropDuplicates([sk])
        facts = facts.join(dim, sk, "left")
    return rows(facts.drop("sale_sk", "batch_id", *KEYS))


def state(wh):
    return by_business_key(wh), {name: rows(wh.table(name).select(*columns)) for name, columns in MEMBERS.items()}


def test_a_replaced_file_has_one_fact_per_valid_line(spark):
    wh = Warehouse(spark, scratch_path(spark, "replace"))
    load(wh, [line(2, "1", "A"), line(3, "1", "B"), line(4, "2", "A")], "a.xlsx", 0)
    load(wh, [line(2, "3", "A")], "b.xlsx", 1)
    load(wh, [line(2, "4", "A")], "c.xlsx", 2)
    old = {(r["source_file"], r["row_seq"]): r for r in wh.table("sales_fact").collect()}

    again = edge_raw(spark, [line(2, "1", "A", "5"), line(4, "2", "C"), line(5, "5", "A")], "a.xlsx")
    unusable = edge_raw(spark, [line(2, "3", "A", "abc")], "b.xlsx")
    for day in (3, 4):
        loading.load_batch(wh, again.unionByName(unusable), clock=CLOCK + dt.timedelta(days=day), replace_files=True)
        found = {(r["source_file"], r["row_seq"]): r for r in wh.table("sales_fact").collect()}
        assert sorted(found) == [("a.xlsx", 2), ("a.xlsx", 4), ("a.xlsx", 5), ("c.xlsx", 2)]
        assert found["c.xlsx", 2] == old["c.xlsx", 2]
        kept = found["a.xlsx", 2]
        assert (kept["sale_sk"], kept["created_at"], kept["quantity"]) == (old["a.xlsx", 2]["sale_sk"], CLOCK, 5)
        # Another product on the same sheet row is another fact.
        new = [found["a.xlsx", 4]["sale_sk"], found["a.xlsx", 5]["sale_sk"]]
        assert min(new) > max(r["sale_sk"] for r in old.values()) and len(set(new)) == 2
        if day == 4:
            assert new == before
        before = new

    kept = rows(wh.table("sales_fact"))
    with pytest.raises(loading.LoadError):
        load(wh, [line(2, "1", None)], "a.xlsx", 5, replace_files=True)
    assert rows(wh.table("sales_fact")) == kept


def test_replaced_files_of_a_stored_warehouse(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, scratch_path(spark, "replace"), seed=folder)
    again = spark.read.parquet(f"{folder}/redelivered_lines.parquet")
    batch_id = loading.load_batch(wh, again, replace_files=True).first()["batch_id"]
    stored, facts = spark.read.parquet(f"{folder}/sales_fact.parquet"), wh.table("sales_fact")
    files = [r[0] for r in again.select("source_file").distinct().collect()]
    inside = F.col("source_file").isin(files)
    assert rows(facts.where(~inside)) == rows(stored.where(~inside).select(*facts.columns))
    valid = wh.batch("valid_lines", batch_id)
    columns = [*sales.FACT_KEY, "quantity", "unit_price", "line_total", "customer_id", "invoice_date"]
    assert rows(facts.where(inside).select(*columns)) == rows(valid.select(*columns))
    first = {tuple(r)[:4]: r["sk"] for r in stored.groupBy(*sales.FACT_KEY).agg(F.min("sale_sk").alias("sk")).collect()}
    last = max(first.values())
    for r in facts.where(inside).collect():
        key = tuple(r[c] for c in sales.FACT_KEY)
        assert r["sale_sk"] == first[key] if key in first else r["sale_sk"] > last


def test_undo_leaves_what_the_other_load_alone_would(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh, alone = (Warehouse(spark, scratch_path(spark, n), seed=folder) for n in ("undo", "alone"))
    lines = spark.read.parquet(f"{folder}/invoice_lines.parquet")
    wrong = loading.load_batch(wh, spark.read.parquet(f"{folder}/redelivered_lines.parquet"), clock=CLOCK).first()["batch_id"]
    second = CLOCK + dt.timedelta(days=1)
    loading.load_batch(wh, lines, clock=second)
    loading.load_batch(alone, lines, clock=second)
    assert state(wh) != state(alone)
    rejects = wh.quarantine().count()
    facts = undo.undo_load(wh, wrong, CLOCK + dt.timedelta(days=2))
    assert state(wh) == state(alone)
    stored = spark.read.parquet(f"{folder}/sales_fact.parquet").select(*facts.columns)
    assert stored.exceptAll(facts).count() == 0
    assert facts.select("sale_sk").distinct().count() == facts.count() and wh.quarantine().count() == rejects

    log = wh.run_log().where(F.col("batch_id") == wrong).orderBy(F.desc("ended_at")).first()
    assert log["status"] == sales.FAILED and "taken back" in log["error_message"]
    assert wrong not in {r["batch_id"] for r in wh.snapshots().collect()}
    views.register_views(wh)
    assert spark.table("fact_sales").count() == facts.count()
    assert spark.table("kpi_snapshot").where(F.col("batch_id") == wrong).count() == 0
    runs, before = wh.run_log().count(), rows(facts)
    assert rows(undo.undo_load(wh, wrong)) == before and wh.run_log().count() == runs


def test_undo_in_any_order_and_of_shared_facts(spark):
    loads = {
        "first": ([line(2, "1", "A"), line(3, "1", "B")], "a.xlsx"),
        "second": ([line(2, "1", "A", "7", "RED MUG"), line(4, "1", "C", country="France")], "a.xlsx"),
        "third": ([line(4, "1", "C", "9", "HAT", "France"), line(5, "1", "D")], "a.xlsx"),
    }

    def warehouse(names):
        wh = Warehouse(spark, scratch_path(spark, "order"))
        return wh, {n: load(wh, *loads[n], day) for day, n in enumerate(loads) if n in names}

    wh, runs = warehouse(loads)
    undo.undo_load(wh, runs["first"], CLOCK + dt.timedelta(days=10))
    assert state(wh) == state(warehouse(["second", "third"])[0])
    undo.undo_load(wh, runs["second"], CLOCK + dt.timedelta(days=11))
    assert state(wh) == state(warehouse(["third"])[0])


def test_undo_brings_replaced_facts_back_and_refuses_what_it_cannot_do(spark):
    wh = Warehouse(spark, scratch_path(spark, "undo-replace"))
    load(wh, [line(2, "1", "A"), line(3, "1", "B")], "a.xlsx", 0)
    before = rows(wh.table("sales_fact"))
    wrong = load(wh, [line(2, "1", "A", "5")], "a.xlsx", 1, replace_files=True)
    assert wh.table("sales_fact").count() == 1
    assert rows(undo.undo_load(wh, wrong, CLOCK + dt.timedelta(days=2))) == before

    # A load before a replacement: the withdrawn line stays out.
    early = load(wh, [line(9, "9", "A")], "b.xlsx", 3)
    load(wh, [line(2, "1", "A", "5")], "a.xlsx", 4, replace_files=True)
    assert [r["row_seq"] for r in undo.undo_load(wh, early, CLOCK + dt.timedelta(days=5)).collect()] == [2]

    last = load(wh, [line(9, "9", "A")], "b.xlsx", 6)
    maintenance.repair_warehouse(wh, CLOCK + dt.timedelta(days=7))
    with pytest.raises(ValueError, match="isn't a load"):
        undo.undo_load(wh, last)
    with pytest.raises(ValueError, match="no version"):
        undo.undo_load(wh, "unknown")
