"""The fact is stored in parts; a load reads and writes only those its landing files fall in."""

import datetime as dt
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_raw
from tillstar.operators import quality, star
from tillstar.plans import jobs, load as loading
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Warehouse

CLOCK = dt.datetime(2024, 7, 5, 6, 0, 0)


def _files(spark, *names):
    """Made-up lines: one sale in each file."""
    rows = [(i + 2, f"90{i}", "A", "MUG", "1", "2011-01-04 09:30:00", "2", "101", "Spain", None) for i in range(len(names))]
    name = F.element_at(F.array(*map(F.lit, names)), (F.col("row_seq") - 1).cast("int"))
    return edge_raw(spark, rows).withColumn("source_file", name)


def test_other_parts_stay_as_they_are(spark):
    wh = Warehouse(spark, scratch_path(spark, "parts"))
    names = [f"till-{i}.xlsx" for i in range(20)]
    loading.load_batch(wh, _files(spark, *names), clock=CLOCK)
    before = wh.fact_parts()
    loading.load_batch(wh, _files(spark, names[0]), stop_after="fact", raise_errors=False)
    assert wh.fact_parts() == before and wh.table("sales_fact").count() == 20
    loading.load_batch(wh, _files(spark, names[0]))
    after = wh.fact_parts()
    assert sum(x != y for x, y in zip(before, after)) == 1
    assert wh.table("sales_fact").count() == 20
    plan = wh.facts(after, {next(x.part for x, y in zip(after, before) if x != y)}).inputFiles()
    assert plan and not any(f"/{p.folder}/part={p.part}/" in f for p in before for f in plan)


def test_redelivered_files(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    db = duckdb.connect()
    for table in ("redelivered_lines", "sales_fact"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = db.execute(star.merged_files_sql(quality.CLASSIFIED_LINES_SQL.replace("invoice_lines", "redelivered_lines"))).fetchall()
    got = [tuple(r) for r in jobs.fact_partition_merge(spark, folder).collect()]
    assert Counter(got) == Counter(want) and sum(r[2] for r in got) > 0 and sum(r[3] for r in got) > 0


@pytest.fixture()
def streamed(spark):
    """A warehouse that holds a line, and a source whose first file has a copy of it and whose second the line again."""
    wh = Warehouse(spark, scratch_path(spark, "stream"))
    loading.load_batch(wh, edge_raw(spark, EDGE_ROWS[:1]), clock=CLOCK)
    copy = (90, *EDGE_ROWS[0][1:])
    stored = (90, *EDGE_ROWS[0][1:6], "1", *EDGE_ROWS[0][7:])  # the copy's position held another price before
    loading.load_batch(wh, edge_raw(spark, [stored]), clock=CLOCK + dt.timedelta(hours=1))
    source = scratch_path(spark, "source")
    edge_raw(spark, [copy]).coalesce(1).write.parquet(f"{source}/part=1")
    return wh, source, edge_raw(spark, EDGE_ROWS[:1])
