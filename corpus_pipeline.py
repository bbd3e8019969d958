"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.common import without_rows, written
from tillstar.llm.decontaminate import benchmark_overlap, contaminated
from tillstar.llm.line_rules import clean_lines
from tillstar.llm.near import without_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.repeats import remove_repeats


def _wrapped(docs: DataFrame) -> DataFrame:
    """Id, text and the whole row in one column, so that no result can take the name of another column."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The wrapped rows with another text and, where they have one, its length."""
    document = F.col("document").withField("text", text)
    if "n_chars" in rows.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length(text).cast("long"))
    return rows.select(document.alias("document")).select("document.*")


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts included, and failing lines of the others."""
    return _with_text(clean_lines(_wrapped(docs)).where("kept"), F.col("clean_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates; repeated rows and rows without an id count like any others."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once, and leave all other text as it is, line breaks and indentation included.

    Documents that have no word left are dropped.
    """
    return _with_text(remove_repeats(_wrapped(docs), keep_spacing=True).where("n_words > n_removed"), F.col("kept_text"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages are a twentieth or more."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"), keys=True)
    return without_rows(docs, found.where(contaminated()), "doc_id", "text")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences; long texts are cut into pieces."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean),
    ("near-duplicate removal", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
