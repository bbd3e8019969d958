"""Jobs that keep a warehouse sound after its loads: the repair, workbook receipts and restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.operators import repair
from tillstar.operators.keys import assign_unused, next_key
from tillstar.plans import load as loading
from tillstar.sources import workbooks
from tillstar.sources.warehouse import Warehouse, fact_part


def repair_warehouse(wh: Warehouse, clock=None) -> DataFrame:
    """Mend the published warehouse so that its declared keys and rules hold; returns the repaired fact.

    The repair is a run of its own in the run log. Facts that can't stay go to the quarantine under its batch
    id. Dimensions and fact become current together, with the run's SUCCESS row; an error leaves them as
    they were. Only parts of the fact that hold a changed or removed row are written anew, so repairing a
    sound warehouse writes no fact.
    """
    clock = clock or loading.now()
    batch_id = loading.open_run(wh, "repair", clock).first()["batch_id"]
    try:
        base = wh.fact_parts()
        part = fact_part(len(base))
        found = repair.corrections(wh.facts(base), {n: wh.table(n) for n in repair.DIMENSIONS}, clock)
        dims = {name: wh.write_version(name, batch_id, dim) for name, dim in found.dimensions.items()}
        touched = repair.mend_facts(wh.facts(base), found, clock).where(F.col("changed") | F.col("removed").isNotNull())
        changed = {r["part"] for r in touched.select(part.alias("part")).distinct().collect()}

        mended = repair.mend_facts(wh.facts(base, changed), found, clock)
        rejects = repair.removed_rows(mended, dims["country_dim"], dims["product_dim"], batch_id, clock)
        rejects = assign_unused(rejects, "reject_id", next_key(wh.quarantine(), "reject_id"))
        rejects = wh.write_batch("reject_history", batch_id, rejects.select(*sales.QUARANTINE_SCHEMA.fieldNames()))
        wh.write_facts(batch_id, mended.where(F.col("removed").isNull()), base, changed)
        n = rejects.agg(F.count("*").alias("all"), F.count_if(F.col("reason") == sales.DUPLICATE).alias("repeated")).first()
        counts = {"batch_id": batch_id, "started_at": clock, "source_path": "repair", "rejected_rows": n["all"], "duplicate_rows": n["repeated"]}
        loading.close_run(wh, batch_id, max(loading.now(), clock), counts=counts)
    except Exception as exc:  # logged on the run, then raised again
        loading.fail_run(wh, batch_id, f"{type(exc).__name__}: {exc}", error=exc)
    return wh.table("sales_fact")


def workbook_receipts(wh: Warehouse, files: DataFrame, batch_id: str) -> DataFrame:
    """What became of every workbook that run ``batch_id`` loaded, one row per file of the inbox.

    ``source_rows`` is counted from the workbook again, not taken from what was staged, so a row lost on the
    way gives the file the status LOST. Each table of the run is counted once per file before the joins.
    """
    def per_file(rows: DataFrame | None, name: str) -> DataFrame:
        if rows is None:
            return wh.spark.createDataFrame([], f"source_file string, {name} bigint")
        return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))

    own = F.col("batch_id") == batch_id
    counts = {
        "staged_rows": wh.batch("staging", batch_id),
        "valid_rows": wh.batch("valid_lines", batch_id),
        "rejected_rows": wh.batch("reject_history", batch_id),
        "fact_rows": wh.table("sales_fact").where(own),
    }
    receipts = workbooks.count_workbook_rows(files)
    for name, rows in counts.items():
        receipts = receipts.join(per_file(rows, name), "source_file", "left")
    sorted_out = F.col("valid_rows") + F.col("rejected_rows")
    sound = (F.col("source_rows") == F.col("staged_rows")) & (F.col("staged_rows") == sorted_out) & (F.col("fact_rows") >= F.col("valid_rows"))
    status = F.when(~F.col("readable"), "UNREADABLE").when(sound, "OK").otherwise("LOST")
    return receipts.fillna(0, subset=list(counts)).select("source_file", "readable", "source_rows", *counts, status.alias("status"))
