"""Content-addressed web archive.

Payloads are stored once under their SHA-256 digest. The exact header block of every WARC record is kept
apart from them, and original records are put together again by a join on the digest. Stored payloads are
hashed again when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import written

#: Payloads from this size on are stored as revisits when they occur again.
LEAST_REVISIT = 100
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one WARC record per page to the new folder ``path``, as tables ``headers`` and ``payloads``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the least id is the
    response and the others are revisits that refer to it; all others are responses. A null payload is
    empty. Control characters and spaces in a URL are percent-encoded; a null URL leaves its line out. Rows
    with a null id get records without an id line, which count after all others. Rows repeating the least id
    are all responses. An empty table gives an empty archive. Other columns are not stored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    url = F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7F]", "%20")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), url.alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    known = written(rows.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes")), "page-digests")
    first = written(known.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads")
    first = first.select("digest", "first")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda value: F.coalesce(value, F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        optional(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">")))),
        line("WARC-Date", F.lit(date)),
        optional(line("WARC-Target-URI", F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))), line("WARC-Profile", F.lit(_REVISIT)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
        http,
    )
    known.join(first, "digest", "left").select("digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")


def read_headers(archive: DataFrame) -> DataFrame:
    """Parse header blocks: adds page_id, url, record_type, payload_digest and refers_to."""
    field = lambda name, value: F.nullif(F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    return archive.withColumns(
        {
            "page_id": field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long"),
            "url": field("WARC-Target-URI", r"([^\r]*)"),
            "record_type": field("WARC-Type", "([a-z]+)"),
            "payload_digest": field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})"),
            "refers_to": field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long"),
        }
    )


def read_payloads(archive_path: str, spark) -> DataFrame:
    """Stored payloads by digest; a payload that doesn't match its digest raises an error."""
    stored = spark.read.parquet(f"{archive_path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("stored payload differs from its digest "), F.col("digest"))).cast("binary")
    )
    return stored.select("digest", sound.alias("payload"))


def page_records(spark, path: str) -> DataFrame:
    """What the archive holds of every page, from its rebuilt record.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to and record_bytes (the size of the
    record as it stands in a WARC file).
    """
    return original_records(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        F.octet_length("record").cast("long").alias("record_bytes"),
    )


def original_records(spark, path: str) -> DataFrame:
    """Every record with its exact bytes (header block, and the payload of responses), its payload and parsed header.

    A record whose payload isn't stored raises an error.
    """
    headers = read_headers(spark.read.parquet(f"{path}/headers").select("header"))
    missing = F.raise_error(F.concat(F.lit("no stored payload for digest "), F.col("payload_digest"))).cast("binary")
    payload = F.coalesce("payload", missing)
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    record = F.concat(F.col("header").cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))
    stored = read_payloads(path, spark).withColumnRenamed("digest", "payload_digest")
    whole = headers.join(stored, "payload_digest", "left").withColumn("payload", payload)
    return whole.select("page_id", "payload", "payload_digest", "record_type", "refers_to", record.alias("record"))


def export_warc(spark, path: str, target: str) -> None:
    """Write the records to the new folder ``target`` as gzipped WARC files that other tools can read."""
    text = F.expr("substring(decode(record, 'UTF-8'), 1, length(decode(record, 'UTF-8')) - 4)")
    original_records(spark, path).select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)
