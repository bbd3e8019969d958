"""What the run log and the batch tables say after stopped, failed and repeated loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edge import edge_raw
from tillstar import sales
from tillstar.operators import audit, quality
from tillstar.operators.keys import assign_sequence
from tillstar.plans import load as loading
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Warehouse

CLOCK = dt.datetime(2024, 7, 5, 6, 0, 0)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "audit"))


def test_snapshots_of_all_batches_stay_visible(spark, wh):
    ids = [loading.load_batch(wh, edge_raw(spark), clock=CLOCK + dt.timedelta(days=i)).first()["batch_id"] for i in range(2)]
    facts = wh.table("sales_fact")
    for batch_id in reversed(ids):  # the newest first
        loading.snapshot_batch(wh, facts, batch_id, CLOCK)
    assert sorted(r["batch_id"] for r in wh.table("kpi_snapshot").collect()) == sorted(ids)


def test_close_is_a_stopping_point_and_unknown_steps_are_refused(spark, wh):
    row = loading.load_batch(wh, edge_raw(spark), stop_after="close", raise_errors=False).first()
    assert row["status"] == sales.FAILED and wh.published_batch("sales_fact") is None
    with pytest.raises(ValueError, match="unknown step"):
        loading.load_batch(wh, edge_raw(spark), stop_after="clsoe")


def test_long_errors_are_kept_whole(spark, wh):
    def source():
        raise RuntimeError("x" * 9000)

    assert loading.load_batch(wh, source, raise_errors=False).first()["error_message"].endswith("x" * 9000)


def test_unreadable_staging_is_an_error(spark, wh):
    wh.write_batch("staging", "b", spark.range(3).toDF("n"))
    spark.createDataFrame([("no table",)], "value string").write.mode("overwrite").text(f"{wh.root}/staging/batch=b")
    with pytest.raises(Exception):
        wh.batch("staging", "b").count()


def test_closing_counts_quarantine_rows_that_were_there_before(spark, tmp_path):
    loaded = Warehouse(spark, scratch_path(spark, "before"))
    batch_id = loading.load_batch(loaded, edge_raw(spark), clock=CLOCK).first()["batch_id"]
    for name, table in (("reject_history", loaded.quarantine()), ("load_runs", loaded.run_log())):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    again = Warehouse(spark, scratch_path(spark, "after"), seed=str(tmp_path))
    assert loading.close_run(again, batch_id).first()["rejected_rows"] == 9
    assert audit.latest_state(again.run_log(), batch_id)["duplicate_rows"] == 2


def test_hot_line_is_not_joined_in_one_task(spark):
    # Made-up batch: a third of all rows repeat one line.
    n = 30_000
    rows = spark.range(n).select(
        F.lit("f.xlsx").alias("source_file"), (F.col("id") + 2).alias("row_seq"),
        F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("invoice_no"),
        *[F.lit("1").alias(c) for c in sales.RAW_FIELDS if c != "invoice_no"],
    ).withColumn("invoice_date", F.lit("2024-01-01 00:00:00"))
    got = quality.classify_staged(quality.stage_lines(rows, "b", CLOCK, row_ids=True))
    tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert got.where(F.col("reason") == sales.DUPLICATE).count() == n // 3 - 1
    assert max(tasks) <= 2 * n / len(tasks)


def test_sequence_is_dense_and_ordered(spark):
    rows = assign_sequence(spark.range(5000).withColumn("id", -F.col("id")), ["id"], "rank", start=7).collect()
    assert sorted((r["id"], r["rank"]) for r in rows) == [(i - 4999, i + 7) for i in range(5000)]
