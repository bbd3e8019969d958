"""Named text jobs over a folder of tables, each returning compact results to check, compare or join with.

Every job takes a Spark session and the folder that holds ``<table>.parquet``. The operators behind them
return texts, spans and files; the jobs reduce those to counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import archive, chat, decontaminate, language, line_rules, near, packing, periods, phrases, repeats, sharding, wrappers
from tillstar.llm import token_counts as tokens
from tillstar.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to passages of 35 or more repeated words, and a digest of what it keeps."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts and log probabilities, to plan budgets and spot odd texts."""
    return tokens.count_tokens(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal size that keep neighbours in source, language, length and id together."""
    placed = sharding.shard_rows(_table(spark, folder, "documents"), 40, ["source", "lang", "n_chars", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify_languages(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that aren't the beginning of a longer one."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records with each payload stored once, and report what the archive holds."""
    path = scratch_path(spark, "web-archive")
    archive.archive_pages(_table(spark, folder, "pages"), path)
    return archive.page_records(spark, path)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is kept after line-first cleaning."""
    judged = line_rules.clean_lines(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and the one to keep of each."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and whether that makes it contaminated."""
    found = decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without what its host repeats around it."""
    found = wrappers.extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    found = periods.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
