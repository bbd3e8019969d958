"""Taking back one finished load, such as a wrong delivery, while keeping the loads that came after it.

Every load leaves its own version of the warehouse behind, so nothing has to be guessed:

* A fact has the state in which a load that still counts last wrote it. Facts that only the undone load wrote are
  gone. A load only writes facts of the landing files it delivers, so only their earlier states are compared, and only
  the parts of the fact that hold these files are read and written.
* A dimension starts from its version before the undone load, and the valid lines of the later loads are merged into
  it again. Members keep the keys that facts already carry.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.operators import audit, star
from tillstar.operators.keys import next_key
from tillstar.plans import load as loading
from tillstar.session import written
from tillstar.sources.warehouse import Warehouse, child_names, fact_part, path_exists

UNDO = "undo"


class Change(NamedTuple):
    """A run that published a version of the warehouse; ``counts`` is False once it was taken back, at ``ended_at``."""

    started_at: object
    batch_id: str
    ended_at: object
    source_path: str | None
    counts: bool


def _changes(wh: Warehouse) -> list[Change]:
    """The runs that published a version, oldest first: one small row per run."""
    versions = [c.split("=", 1)[1] for c in child_names(wh.spark, f"{wh.root}/sales_fact") if c.startswith("version=")]
    succeeded = F.col("status") == sales.SUCCESS
    runs = (
        wh.run_log()
        .where(F.col("batch_id").isin(versions) & F.col("status").isin(sales.SUCCESS, sales.FAILED))
        .groupBy("batch_id")
        .agg(
            F.max("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("source_path").alias("source_path"),
            F.max_by(succeeded, "ended_at").alias("counts"),
            F.max(succeeded).alias("published"),
        )
        .where("published")
    )
    return sorted(Change(r["started_at"], r["batch_id"], r["ended_at"], r["source_path"], r["counts"]) for r in runs.collect())


def _first_affected(changes: list[Change], batch_id: str) -> int:
    """The run before which the warehouse holds nothing of an undone run; ``batch_id`` or an earlier run taken back since."""
    first = next(i for i, c in enumerate(changes) if c.batch_id == batch_id)
    for i in range(first - 1, -1, -1):
        if not changes[i].counts and changes[i].ended_at > changes[first].started_at:
            first = i
    return first


def _delivered_files(wh: Warehouse, runs: list[Change]) -> DataFrame:
    """The landing files whose facts the given loads may have written or removed, once each (column ``source_file``)."""
    found = wh.spark.createDataFrame([], "source_file string")
    for run in runs:
        for name in ("valid_lines", "replaced_files"):
            batch = wh.batch(name, run.batch_id)
            found = found if batch is None else found.unionByName(batch.select("source_file"))
    return written(found.distinct(), "undone-files")


def _facts(wh: Warehouse, changes: list[Change], first: int) -> tuple[DataFrame, set[int]]:
    """The parts of the fact that the undone runs since ``changes[first]`` wrote, without what they did, and their numbers."""
    now = wh.fact_parts()
    before = wh.fact_parts(changes[first - 1].batch_id) if first else wh.first_parts()
    undone = [c for c in changes[first:] if not c.counts]
    touched = _delivered_files(wh, undone)
    holding = {r["part"] for r in touched.select(fact_part(len(now)).alias("part")).distinct().collect()}
    changed = {p.part for p, q in zip(now, before) if p.folder != q.folder and p.part in holding}
    own = F.col("batch_id").isin([c.batch_id for c in undone])
    # Each stored copy of a part is read once, as the state after the first version that lists it.
    states, seen = None, set()
    for order, parts in enumerate([before, *(wh.fact_parts(c.batch_id) for c in changes[first:] if c.counts), now]):
        fresh = {p.part for p in parts if p.part in changed and (p.part, p.folder) not in seen}
        seen |= {(p.part, p.folder) for p in parts}
        if not fresh:
            continue
        rows = wh.facts(parts, fresh).join(touched, "source_file", "left_semi").where(~own)
        for later in [c for c in changes[first:] if c.counts][order:]:
            files = wh.batch("replaced_files", later.batch_id)
            rows = rows if files is None else rows.join(files, "source_file", "left_anti")
        rows = rows.select(*sales.FACT_COLUMNS, F.lit(order).alias("_order"))
        states = rows if states is None else states.unionByName(rows)
    if states is None:
        return wh.facts(now, changed), changed
    fact = Window.partitionBy("sale_sk", *sales.FACT_KEY)
    # A fact that an undone load created and a later one wrote again counts as created by the later one.
    created = F.col("created_at").isin([c.started_at for c in undone])
    states = states.withColumns({"_last": F.max("_order").over(fact), "_first_write": F.min("updated_at").over(fact)})
    kept = states.where("_order = _last").withColumn("created_at", F.when(created, F.col("_first_write")).otherwise(F.col("created_at")))
    others = wh.facts(now, changed).join(touched, "source_file", "left_anti")
    return others.select(*sales.FACT_COLUMNS).unionByName(kept.select(*sales.FACT_COLUMNS)), changed


def _dimension(wh: Warehouse, name: str, changes: list[Change], first: int, labels) -> DataFrame:
    """A dimension as the runs that count leave it, from its version before ``changes[first]`` on."""
    key, surrogate, merge = {
        "product_dim": ("stock_code", "product_sk", star.upsert_products),
        "country_dim": ("country", "country_sk", star.insert_countries),
        "date_dim": ("day_date", "date_sk", lambda *a: star.upsert_dates(*a, *labels)),
    }[name]
    dim = before = wh.table(name, changes[first - 1].batch_id) if first else wh.first_table(name)
    for later in changes[first:]:
        if later.counts and later.source_path != UNDO:
            dim = merge(dim, wh.batch("valid_lines", later.batch_id), later.started_at)
    carried = wh.table(name).groupBy(key).agg(F.min(surrogate).alias("_carried"))
    added = F.col(surrogate) >= next_key(before, surrogate)
    return dim.join(carried, key, "left").withColumn(surrogate, F.when(added, F.col("_carried")).otherwise(F.col(surrogate))).select(*before.columns)


def undo_load(
    wh: Warehouse, batch_id: str, clock=None, month_names=sales.MONTH_NAMES, weekday_names=sales.WEEKDAY_NAMES
) -> DataFrame:
    """Take back load ``batch_id``; returns the fact as if only the other loads had happened.

    The undo is a run of its own in the run log, as a repair is. One write to the log marks the undone run FAILED and makes
    fact and dimensions current together. Quarantined rows stay. A run that failed or was undone before changed
    nothing, so undoing it changes nothing. Raises ValueError for a run that this warehouse didn't store, and for
    one that a repair followed, whose corrections can't be told from the load.
    """
    state = audit.latest_state(wh.run_log(), batch_id)
    if state is not None and state["status"] == sales.FAILED:
        return wh.table("sales_fact")
    changes = [c._replace(counts=c.counts and c.batch_id != batch_id) for c in _changes(wh)]
    if batch_id not in {c.batch_id for c in changes}:
        raise ValueError(f"the warehouse holds no version of run {batch_id}")
    first = _first_affected(changes, batch_id)
    for c in changes[first:]:
        if c.source_path != UNDO and not path_exists(wh.spark, f"{wh.root}/valid_lines/batch={c.batch_id}/_SUCCESS"):
            raise ValueError(f"run {c.batch_id} ({c.source_path}) isn't a load; what it did can't be kept without run {batch_id}")

    clock = clock or loading.now()
    own_id = loading.open_run(wh, UNDO, clock).first()["batch_id"]
    try:
        for name in ("product_dim", "country_dim", "date_dim"):
            wh.write_version(name, own_id, _dimension(wh, name, changes, first, (month_names, weekday_names)))
        facts, changed = _facts(wh, changes, first)
        wh.write_facts(own_id, facts, wh.fact_parts(), changed)
        end = max(loading.now(), clock)
        undone = {**state, "status": sales.FAILED, "ended_at": end, "error_message": f"taken back by run {own_id}"}
        finished = audit.state_row(wh.spark, batch_id=own_id, started_at=clock, ended_at=end, status=sales.SUCCESS, source_path=UNDO)
        wh.append_run(audit.state_row(wh.spark, **undone).unionByName(finished))
    except Exception as exc:  # logged on the run, then raised again
        loading.fail_run(wh, own_id, f"{type(exc).__name__}: {exc}", error=exc)
    return wh.table("sales_fact")
