"""The batch load: stage, classify, quarantine, upsert dimensions and fact, snapshot KPIs, log the run.

``load_batch`` drives one run against a :class:`~tillstar.sources.warehouse.Warehouse`. The Spark
driver only sequences the writes; every step is a distributed DataFrame job. Each intermediate result
that more than one later step reads is written once (staging, classified rows, valid lines) so the
dirty input is parsed a single time and a lost executor only recomputes from the last written table.

Publishing is the final ``SUCCESS`` row: the new versions of the fact, dimensions and KPI snapshot are
written under the run's batch id first and become current only when that row is appended. Any error
appends a ``FAILED`` row with the error text and is raised again, so a failed run changes only the run
log and the quarantine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.text import row_fingerprint
from tillstar.operators import audit, checks, kpis, quality, star
from tillstar.operators.keys import assign_unused, next_key
from tillstar.session import written
from tillstar.sources import workbooks
from tillstar.sources.warehouse import Warehouse, fact_part

STEPS = ["stage", "classify", "dimensions", "fact", "snapshot", "close"]



class LoadError(RuntimeError):
    """A load step found data it must not publish."""


class StopRequested(RuntimeError):
    """Raised after a named step when a caller asks the load to stop there."""


def now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def snapshot_batch(wh: Warehouse, facts: DataFrame, batch_id: str, clock) -> DataFrame:
    """Store ``batch_id``'s KPI snapshot from ``facts`` and return it as read back.

    A batch's snapshot replaces its earlier one; those of other batches stay, whatever the order.
    """
    return wh.write_batch("kpi_snapshot", batch_id, kpis.batch_kpis(facts, batch_id, clock))


def open_run(wh: Warehouse, source_path: str | None, clock=None, batch_id: str | None = None) -> DataFrame:
    """Append a RUNNING row with a fresh batch id and zero counters; return it."""
    clock = clock or now()
    batch_id = batch_id or audit.new_batch_id(wh.run_log())
    row = audit.state_row(wh.spark, batch_id=batch_id, started_at=clock, status=sales.RUNNING, source_path=source_path)
    wh.append_run(row)
    return row


def record_source_count(
    wh: Warehouse, batch_id: str, source_rows: int, staged_rows: int, state: dict | None = None
) -> None:
    """Store the rows read on the run as an updated RUNNING state row."""
    state = state or audit.latest_state(wh.run_log(), batch_id) or {}
    wh.append_run(
        audit.state_row(
            wh.spark,
            batch_id=batch_id,
            started_at=state.get("started_at"),
            status=sales.RUNNING,
            source_path=state.get("source_path"),
            source_rows=source_rows,
            staged_rows=staged_rows,
        )
    )


def close_run(
    wh: Warehouse, batch_id: str, clock=None, facts: DataFrame | None = None, counts: dict | None = None
) -> DataFrame:
    """Recount the batch's tables and append its SUCCESS row; return that row.

    ``counts`` (state and counters the run already holds) skips the recount.
    """
    clock = clock or now()
    if counts is not None:
        row = audit.state_row(wh.spark, ended_at=clock, status=sales.SUCCESS, **counts)
        wh.append_run(row)
        return row
    state = audit.latest_state(wh.run_log(), batch_id)
    staged = wh.batch("staging", batch_id)
    valid = wh.batch("valid_lines", batch_id)
    rejects = wh.quarantine().where(F.col("batch_id") == batch_id)
    facts = facts if facts is not None else wh.table("sales_fact")
    staged_rows = staged.count() if staged is not None else 0
    valid_rows = valid.count() if valid is not None else 0
    rej = rejects.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason") == sales.DUPLICATE).alias("d")).first()
    fact_rows = facts.where(F.col("batch_id") == batch_id).count() if facts is not None else 0
    row = audit.state_row(
        wh.spark,
        batch_id=batch_id,
        started_at=state["started_at"] if state else clock,
        ended_at=clock,
        status=sales.SUCCESS,
        source_path=state["source_path"] if state else None,
        source_rows=state["source_rows"] if state else 0,
        staged_rows=staged_rows,
        valid_rows=valid_rows,
        rejected_rows=rej["n"] or 0,
        duplicate_rows=rej["d"] or 0,
        fact_rows=fact_rows,
    )
    wh.append_run(row)
    return row


def fail_run(
    wh: Warehouse, batch_id: str, message: str, clock=None, error: BaseException | None = None
) -> DataFrame:
    """Append a FAILED row (created from scratch when the batch has no row); return it.

    When ``error`` is given it is raised again after the row is written.
    """
    clock = clock or now()
    state = audit.latest_state(wh.run_log(), batch_id) or {}
    counters = {c: state.get(c) or 0 for c in sales.RUN_COUNTERS}
    row = audit.state_row(
        wh.spark,
        batch_id=batch_id,
        started_at=state.get("started_at") or clock,
        ended_at=clock,
        status=sales.FAILED,
        source_path=state.get("source_path"),
        error_message=message,
        **counters,
    )
    wh.append_run(row)
    if error is not None:
        raise error
    return row


MEMBER_FIELDS = {"invoice_no": "invoice_no", "stock_code": "stock_code", "invoice_date": "ts"}


def _run_counts(classified: DataFrame) -> dict:
    """All counters of a run and the first valid line lacking a fact member, in one aggregate."""
    r = F.col("reason")
    valid = r.isNull()
    aggs = [
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(r.isNotNull()).alias("rejected_rows"),
        F.count_if(r == sales.DUPLICATE).alias("duplicate_rows"),
    ]
    for name, col in MEMBER_FIELDS.items():
        aggs.append(F.min(F.when(valid & F.col(col).isNull(), F.struct("source_file", "row_seq"))).alias(f"null_{name}"))
    return classified.agg(*aggs).first().asDict()


def _require_members(counts: dict) -> None:
    """No rule rejects a NULL invoice, product or date, but the fact cannot hold one: fail the run."""
    for name in MEMBER_FIELDS:
        bad = counts[f"null_{name}"]
        if bad is not None:
            raise LoadError(f"NOT NULL violation on {name} at {bad['source_file']} row {bad['row_seq']}")


def merge_into_fact(
    wh: Warehouse, keyed: DataFrame, batch_id: str, clock, replaced: DataFrame | None = None, lines: int = 0
) -> tuple[DataFrame, int]:
    """Merge keyed lines into the published fact; returns the rows of the rewritten parts and the first new key.

    Only the parts that hold the lines' landing files are read and written. Their numbers are the only
    thing that reaches the driver. With ``replaced`` (landing files), the lines take the place of all facts of
    those files. ``lines`` is the number of keyed lines, which decides how the facts are written.
    """
    base = wh.fact_parts()
    files = written(keyed.select("source_file").distinct(), "merged-files") if replaced is None else replaced
    changed = {r["part"] for r in files.select(fact_part(len(base)).alias("part")).distinct().collect()}
    first_key = max((p.last_key or 0 for p in base), default=0) + 1
    facts = wh.facts(base, changed)
    if replaced is None:
        merged = star.merge_facts(facts, keyed, files, batch_id, clock, first_key)
    else:
        merged = star.replace_facts(facts, keyed, replaced, batch_id, clock, first_key)
    return wh.write_facts(batch_id, merged, base, changed, lines), first_key


def _check_members(dimensions: dict[str, DataFrame], clock) -> None:
    """Constraints on the dimension rows this run wrote; damage from before does not block a load."""
    written_now = F.col("updated_at") == F.lit(clock).cast("timestamp")
    counts = []
    for name, (key, dim) in {
        "product_code_unique": ("stock_code", dimensions["product_dim"]),
        "country_unique": ("country", dimensions["country_dim"]),
        "date_unique": ("day_date", dimensions["date_dim"]),
    }.items():
        added = F.count_if(written_now & (F.col("created_at") == F.col("updated_at")))
        repeats = dim.groupBy(key).agg(F.count("*").alias("n"), added.alias("added")).where("n > 1")
        counts.append(repeats.agg(F.coalesce(F.sum("added"), F.lit(0)).alias("violations")).select(F.lit(name).alias("name"), "violations"))
    in_range = F.col("day").between(1, 31) & F.col("month").between(1, 12) & F.col("quarter").between(1, 4)
    counts.append(dimensions["date_dim"].agg(F.count_if(written_now & ~in_range).alias("violations")).select(F.lit("date_ranges").alias("name"), "violations"))
    _refuse({r["name"]: r["violations"] for r in reduce(DataFrame.unionByName, counts).collect()})


def _refuse(found: dict[str, int]) -> None:
    bad = {k: v for k, v in found.items() if v}
    if bad:
        raise LoadError("constraint violations: " + ", ".join(f"{k}={v}" for k, v in sorted(bad.items())))


def _pass_gate(wh: Warehouse, batch_id: str) -> None:
    """Compare the published warehouse with the one that ``batch_id`` has written, store the result, and refuse new damage."""
    tables = ["sales_fact", "product_dim", "country_dim", "date_dim"]
    before = written(checks.violating_rows(*[wh.table(t) for t in tables]), "violations-before")
    after = written(checks.violating_rows(*[wh.table(t, batch_id) for t in tables]), "violations-after")
    report = wh.write_batch("publish_gate", batch_id, checks.publish_gate(before, after).coalesce(1))
    _refuse({r["constraint_name"]: r["new_violations"] for r in report.where("status = 'BLOCKED'").collect()})


def _check_batch(facts: DataFrame, batch_id: str, first_key: int) -> int:
    """Constraints on the facts this run wrote, before anything is published; returns their number.

    A natural key that earlier loads stored twice is updated twice; only new facts must not repeat one.

    The run resolved every dimension key itself with left joins, so a missing member shows up as a
    NULL key and the foreign-key checks reduce to the NOT NULL check. One aggregate counts the batch's
    facts and the row-level violations; one grouped count checks the natural key and the surrogate key.
    """
    batch = facts.where(F.col("batch_id") == batch_id)
    not_null = F.lit(False)
    for c in sales.FACT_COLUMNS:
        if c != "customer_id":
            not_null = not_null | F.col(c).isNull()
    rows = batch.agg(
        F.count(F.lit(1)).alias("_batch_rows"),
        F.count_if(not_null).alias("fact_not_null"),
        *[F.count_if(F.length(c) > n).alias(f"{c}_length") for c, n in sales.MAX_LENGTHS.items()],
        F.count_if(F.col("row_seq") <= 0).alias("row_seq_positive"),
        F.count_if(F.col("unit_price") <= 0).alias("price_positive"),
        F.count_if(~F.col("is_cancellation") & (F.col("quantity") <= 0)).alias("sale_quantity_positive"),
    )
    found = rows.first().asDict()
    new = batch.where(F.col("sale_sk") >= first_key)
    again = quality.possible_repeats(new, sales.FACT_KEY)
    for name, rows, keys in [("fact_natural_key", again, sales.FACT_KEY), ("fact_pk", batch, ["sale_sk"])]:
        found[name] = checks.key_repeats(rows, keys).first()["rows_in_repeats"]
    batch_rows = found.pop("_batch_rows")
    _refuse(found)
    return batch_rows


def load_batch(
    wh: Warehouse,
    source: DataFrame | Callable[[], DataFrame],
    source_path: str | None = None,
    batch_id: str | None = None,
    clock=None,
    stop_after: str | None = None,
    raise_errors: bool = True,
    month_names=sales.MONTH_NAMES,
    weekday_names=sales.WEEKDAY_NAMES,
    gate: bool = False,
    replace_files: bool = False,
) -> DataFrame:
    """Run one load of ``source`` (raw lines: source_file, row_seq and the eight text fields).

    ``source`` may be a callable so that reading it (a missing folder, an unreadable file) happens
    inside the run and fails it. ``stop_after`` names a step of :data:`STEPS` after which the run is
    stopped with an error, as a crash there would; ``close`` stops it just before it would succeed. With
    ``gate``, the whole warehouse is compared before and after the merge instead of checking the run's own
    rows, and the comparison is stored as the run's ``publish_gate``. With ``replace_files``, each delivered
    file replaces its earlier version: facts whose line is gone leave the fact. Returns the run's final log row.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {', '.join(STEPS)}")
    clock = clock or now()
    run = open_run(wh, source_path, clock, batch_id)
    batch_id = run.first()["batch_id"]
    try:
        raw = source() if callable(source) else source
        state = run.first().asDict()
        counts = publish_steps(wh, raw, batch_id, clock, stop_after, month_names, weekday_names, state, gate, replace_files)
        if stop_after == "close":
            raise StopRequested("load stopped before its run was closed")
        return close_run(wh, batch_id, max(now(), clock), counts=counts)
    except Exception as exc:  # any failure is logged on the run, then raised again
        row = fail_run(wh, batch_id, f"{type(exc).__name__}: {exc}", now())
        if raise_errors:
            raise
        return row


def classify_batch(wh: Warehouse, staged: DataFrame, batch_id: str, clock) -> tuple[DataFrame, DataFrame]:
    """Classify a staged batch and store its valid lines and quarantine rows; returns all rows and the valid ones.

    Both tables are replaced for the batch, so a retry repeats nothing.
    """
    # Fingerprints don't compress and follow from the cleaned fields, so they are not stored a third time.
    stored = written(quality.classify_staged(staged).drop("batch_id", "loaded_at", "row_hash"), "classified")
    classified = stored.withColumn("row_hash", row_fingerprint(sales.RAW_FIELDS))
    valid = wh.write_batch("valid_lines", batch_id, quality.valid_lines(classified, batch_id, clock))
    rejects = quality.quarantine_rows(classified, batch_id, clock).drop("reject_id")
    history = wh.quarantine().where(F.col("batch_id") != batch_id)
    rejects = assign_unused(rejects, "reject_id", next_key(history, "reject_id"))
    wh.write_batch("reject_history", batch_id, rejects.select(*sales.QUARANTINE_SCHEMA.fieldNames()))
    return classified, valid


def publish_steps(
    wh: Warehouse,
    raw: DataFrame,
    batch_id: str,
    clock,
    stop_after: str | None = None,
    month_names=sales.MONTH_NAMES,
    weekday_names=sales.WEEKDAY_NAMES,
    state: dict | None = None,
    gate: bool = False,
    replace_files: bool = False,
) -> dict:
    """Every write of one run except the run-log rows, for an open run ``batch_id``.

    Re-running the steps for the same batch over a larger input (a stream that keeps landing rows)
    replaces all that the batch wrote: each time the lines are merged into the published fact, which the
    run itself hasn't changed yet.
    """
    def step_done(name: str) -> None:
        if stop_after == name:
            raise StopRequested(f"load stopped after step {name}")

    state = state or audit.latest_state(wh.run_log(), batch_id) or {}
    staged = wh.write_batch("staging", batch_id, quality.stage_lines(raw, batch_id, clock))
    source_rows = raw.count()  # taken from the source itself, so that a row lost while staging shows
    classified, valid = classify_batch(wh, staged, batch_id, clock)
    counts = _run_counts(classified)
    record_source_count(wh, batch_id, source_rows, counts["staged_rows"], state)
    step_done("stage")
    if not gate:
        _require_members(counts)
    step_done("classify")

    products = wh.write_version("product_dim", batch_id, star.upsert_products(wh.table("product_dim"), valid, clock))
    countries = wh.write_version("country_dim", batch_id, star.insert_countries(wh.table("country_dim"), valid, clock))
    dates = wh.write_version(
        "date_dim", batch_id, star.upsert_dates(wh.table("date_dim"), valid, clock, month_names, weekday_names)
    )
    if not gate:
        _check_members({"product_dim": products, "country_dim": countries, "date_dim": dates}, clock)
    step_done("dimensions")

    keyed = star.resolve_keys(valid, products, countries, dates)
    replaced = wh.write_batch("replaced_files", batch_id, staged.select("source_file").distinct()) if replace_files else None
    facts, first_key = merge_into_fact(wh, keyed, batch_id, clock, replaced, counts["valid_rows"])
    if gate:
        _pass_gate(wh, batch_id)
        fact_rows = facts.where(F.col("batch_id") == batch_id).count()
    else:
        fact_rows = _check_batch(facts, batch_id, first_key)
    step_done("fact")

    snapshot_batch(wh, facts, batch_id, clock)
    step_done("snapshot")
    return {
        "batch_id": batch_id,
        "started_at": state.get("started_at"),
        "source_path": state.get("source_path"),
        "source_rows": source_rows,
        "staged_rows": counts["staged_rows"],
        "valid_rows": counts["valid_rows"],
        "rejected_rows": counts["rejected_rows"],
        "duplicate_rows": counts["duplicate_rows"],
        "fact_rows": fact_rows,
    }


def load_workbooks(wh: Warehouse, inbox: str, clock=None, batch_id: str | None = None, raise_errors: bool = True) -> DataFrame:
    """The whole load from spreadsheet files listed in the ``inbox`` table (path, content, ...).

    Workbooks are parsed in parallel on the executors; files that are not readable workbooks add no
    rows and are logged with their error. A missing inbox fails the run.
    """
    def source() -> DataFrame:
        return workbooks.read_workbooks(wh.spark.read.parquet(inbox))

    return load_batch(wh, source, source_path=inbox, batch_id=batch_id, clock=clock, raise_errors=raise_errors)
