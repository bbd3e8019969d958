"""Warehouse tables on shared storage (any Hadoop-compatible file system).

Parquet tables cannot be updated in place, so the warehouse is laid out so that every write is a new
folder and a load publishes by appending one run-log row:

``load_runs/``                   the run log, appended state rows.
``reject_history/batch=<id>/``   quarantine rows of one batch; a retry of the batch replaces its folder.
``staging/batch=<id>/``          staging rows of one batch, replaced per batch.
``valid_lines/batch=<id>/``      valid typed lines of one batch, replaced per batch.
``kpi_snapshot/batch=<id>/``     the indicators of one batch, visible while its run counts as successful.
``replaced_files/batch=<id>/``   names of the landing files whose earlier version load ``<id>`` replaced.
``<table>/version=<id>/``        a full version of ``product_dim``, ``country_dim`` or ``date_dim`` written
                                 by load ``<id>``.
``fact_rows/load=<id>-<random>/part=<n>/``  facts. All facts of one landing file lie in one part, chosen by
                                 a hash of the file's name; a load writes only the parts its files fall in,
                                 each time to a new folder.
``sales_fact/version=<id>/``     the list of parts that make up the fact after load ``<id>``: for each part
                                 the folder that holds it. Changed parts become visible together.

The current version of a table is the one written by the latest SUCCESS run of the run log; versions
of unfinished or failed runs are never read, so a failed load changes only the run log and the
quarantine. A warehouse can start from a folder of existing tables (``seed``), read as
``<seed>/<table>.parquet``; the seed is only read, never written.

This assumes a single writer per warehouse. On a catalog with a transactional table format the
versioned tables map to ``MERGE INTO`` targets.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar import sales

VERSIONED = ["sales_fact", "product_dim", "country_dim", "date_dim"]
HISTORY = ["reject_history", "staging", "valid_lines", "kpi_snapshot"]
#: Parts of a new warehouse's fact; a stored fact keeps the number it has.
FACT_PARTS = 32
#: Up to so many facts are moved before a write, so that each part gets few files.
GATHERED_ROWS = 1_000_000


class FactPart(NamedTuple):
    """Where one part of the fact is stored, and its greatest ``sale_sk`` (None if it has no rows)."""

    part: int
    folder: str | None  # None: in the seed table
    last_key: int | None


def fact_part(parts: int) -> Column:
    """The part of the fact that a row's landing file falls in."""
    return F.pmod(F.xxhash64("source_file"), F.lit(parts)).cast("int")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self._published: dict[str, str | None] = {}

    # -- reading -----------------------------------------------------------------------------

    def _seed_table(self, name: str) -> DataFrame | None:
        if self.seed and path_exists(self.spark, f"{self.seed}/{name}.parquet"):
            return self.spark.read.parquet(f"{self.seed}/{name}.parquet")
        return None

    def run_log(self) -> DataFrame:
        parts = []
        seed = self._seed_table("load_runs")
        if seed is not None:
            parts.append(seed.select(*sales.RUN_LOG_SCHEMA.fieldNames()))
        if path_exists(self.spark, f"{self.root}/load_runs"):
            parts.append(self.spark.read.schema(sales.RUN_LOG_SCHEMA).parquet(f"{self.root}/load_runs"))
        if not parts:
            return self.spark.createDataFrame([], sales.RUN_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _batch_folders(self, name: str) -> list[str]:
        return [c.split("=", 1)[1] for c in child_names(self.spark, f"{self.root}/{name}") if c.startswith("batch=")]

    def history(self, name: str) -> DataFrame | None:
        """All batches of a history table (seed rows first, then written batches)."""
        parts = []
        seed = self._seed_table(name)
        if seed is not None:
            parts.append(seed)
        written = [
            b for b in self._batch_folders(name) if path_exists(self.spark, f"{self.root}/{name}/batch={b}/_SUCCESS")
        ]
        if written:
            df = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(
                *[f"{self.root}/{name}/batch={b}" for b in written]
            )
            parts.append(df.drop("batch"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def quarantine(self) -> DataFrame:
        q = self.history("reject_history")
        if q is None:
            return self.spark.createDataFrame([], sales.QUARANTINE_SCHEMA)
        return q.select(*sales.QUARANTINE_SCHEMA.fieldNames())

    def batch(self, name: str, batch_id: str) -> DataFrame | None:
        """One batch of a history table, or None when that batch wrote nothing."""
        path = f"{self.root}/{name}/batch={batch_id}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(path)

    def published_batch(self, name: str) -> str | None:
        """The batch whose version of ``name`` is current, None when the seed is current."""
        if name not in self._published:
            self._published[name] = self._find_published(name)
        return self._published[name]

    def _find_published(self, name: str) -> str | None:
        versions = {
            c.split("=", 1)[1]
            for c in child_names(self.spark, f"{self.root}/{name}")
            if c.startswith("version=")
        }
        versions = [v for v in versions if path_exists(self.spark, f"{self.root}/{name}/version={v}/_SUCCESS")]
        if not versions:
            return None
        latest = (
            self.run_log()
            .where((F.col("status") == sales.SUCCESS) & F.col("batch_id").isin(versions))
            .orderBy(F.desc("started_at"), F.desc("batch_id"))
            .first()
        )
        return latest["batch_id"] if latest else None

    def snapshots(self) -> DataFrame:
        """The KPI snapshots of all batches whose run succeeded, one row per batch."""
        stored = self.history("kpi_snapshot")
        if stored is None:
            return self.spark.createDataFrame([], sales.TABLE_DDL["kpi_snapshot"])
        ended = self.run_log().where(F.col("status") != sales.RUNNING).groupBy("batch_id")
        succeeded = ended.agg(F.max_by("status", F.coalesce("ended_at", "started_at")).alias("status")).where(F.col("status") == sales.SUCCESS)
        return stored.join(succeeded, "batch_id", "left_semi")

    def table(self, name: str, batch_id: str | None = None) -> DataFrame | None:
        """The current version of a versioned table, or the version written by ``batch_id``."""
        if name == "kpi_snapshot":
            return self.snapshots()
        if name == "sales_fact":
            return self.facts(self.fact_parts(batch_id))
        version = batch_id or self.published_batch(name)
        if version is not None:
            return self.spark.read.parquet(f"{self.root}/{name}/version={version}")
        return self.first_table(name)

    def first_table(self, name: str) -> DataFrame | None:
        """A dimension as it was before the warehouse's first load."""
        seed = self._seed_table(name)
        if seed is None and name in sales.TABLE_DDL:
            return self.spark.createDataFrame([], sales.TABLE_DDL[name])
        return seed

    def fact_parts(self, batch_id: str | None = None) -> list[FactPart]:
        """The parts of the current fact, or of the one that load ``batch_id`` wrote: one small row per part."""
        version = batch_id or self.published_batch("sales_fact")
        if version is not None:
            rows = self.spark.read.parquet(f"{self.root}/sales_fact/version={version}").collect()
            return sorted(FactPart(r["part"], r["folder"], r["last_key"]) for r in rows)
        return self.first_parts()

    def first_parts(self) -> list[FactPart]:
        """The parts of the fact as it was before the warehouse's first load."""
        seed = self._seed_table("sales_fact")
        last = seed.agg(F.max("sale_sk")).first()[0] if seed is not None else None
        return [FactPart(n, None, last) for n in range(FACT_PARTS)]

    def facts(self, parts: list[FactPart], only: set[int] | None = None) -> DataFrame:
        """The rows of the given parts, or of those among them whose number is in ``only``; no other file is read."""
        schema = sales.TABLE_DDL["sales_fact"]
        wanted = [p for p in parts if only is None or p.part in only]
        paths = [f"{self.root}/fact_rows/{p.folder}/part={p.part}" for p in wanted if p.folder and p.last_key is not None]
        found = self.spark.read.schema(schema).parquet(*paths) if paths else None
        in_seed = [p.part for p in wanted if p.folder is None]
        seed = self._seed_table("sales_fact") if in_seed else None
        if seed is not None:
            seed = seed.select(*sales.FACT_COLUMNS)
            if len(in_seed) < len(parts):
                seed = seed.where(fact_part(len(parts)).isin(in_seed))
            found = seed if found is None else found.unionByName(seed)
        return found if found is not None else self.spark.createDataFrame([], schema)

    # -- writing -----------------------------------------------------------------------------

    def _placed(self, rows: DataFrame, base: list[FactPart], changed: set[int], new_rows: int) -> DataFrame:
        """``rows`` with their part, gathered by it if they are few. Moving many would more than double what a load shuffles."""
        typed = [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(sales.TABLE_DDL["sales_fact"])]
        placed = rows.select(*typed, fact_part(len(base)).alias("part"))
        few = new_rows <= GATHERED_ROWS and self.facts(base, changed).count() + new_rows <= GATHERED_ROWS
        return placed.hint("rebalance", "part") if few else placed

    def write_facts(
        self, batch_id: str, rows: DataFrame, base: list[FactPart], changed: set[int], new_rows: int = 0
    ) -> DataFrame:
        """Write the ``changed`` parts of the fact and load ``batch_id``'s list of parts; returns the written rows.

        ``rows`` is the whole new content of those parts. The other parts stay in the folders that ``base``
        names. Each call writes to a folder of its own: a load that merges again, as a stream does, never
        finds parts of an earlier merge there. ``new_rows`` is how many of the rows may not be stored yet. Many rows
        are written by the tasks that hold them, each to one file for every part it has rows of.
        """
        folder = f"load={batch_id}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/fact_rows/{folder}"
        placed = self._placed(rows, base, changed, new_rows)
        placed.write.mode("overwrite").option("compression", "zstd").partitionBy("part").parquet(path)
        stored = self.spark.read.schema(f"{sales.TABLE_DDL['sales_fact']}, part int").parquet(path)
        last = {r["part"]: r["last"] for r in stored.groupBy("part").agg(F.max("sale_sk").alias("last")).collect()}
        parts = [FactPart(p.part, folder, last.get(p.part)) if p.part in changed else p for p in base]
        listed = self.spark.createDataFrame(parts, "part int, folder string, last_key bigint")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/sales_fact/version={batch_id}")
        return stored.drop("part")

    def append_run(self, row: DataFrame) -> None:
        self._published.clear()
        row.select(*sales.RUN_LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(f"{self.root}/load_runs")

    def write_batch(self, name: str, batch_id: str, df: DataFrame) -> DataFrame:
        """Replace one batch of a history table and return the written rows."""
        path = f"{self.root}/{name}/batch={batch_id}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_version(self, name: str, batch_id: str, df: DataFrame) -> DataFrame:
        """Write load ``batch_id``'s version of a table (unpublished until the run succeeds)."""
        path = f"{self.root}/{name}/version={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
