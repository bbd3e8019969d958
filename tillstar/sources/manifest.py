"""Checksum verification of landing files against a manifest of expected digests and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def verify_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """One row per manifest entry: expected and actual SHA-256 and size, and OK, MISMATCH or MISSING.

    Digests are computed by ``sha2`` on the executors next to the file contents; only the 64-character
    digests and sizes are joined to the manifest.
    """
    actual = files.select(
        "path",
        F.sha2(F.col("content"), 256).alias("actual_sha256"),
        F.octet_length("content").cast("bigint").alias("actual_bytes"),
    )
    m = manifest.select("path", F.col("sha256").alias("expected_sha256"), F.col("size_bytes").alias("expected_bytes"))
    j = m.join(actual, "path", "left")
    status = (
        F.when(F.col("actual_sha256").isNull(), F.lit("MISSING"))
        .when(F.lower("expected_sha256") == F.lower("actual_sha256"), F.lit("OK"))
        .otherwise(F.lit("MISMATCH"))
    )
    return j.select("path", "expected_sha256", "actual_sha256", "expected_bytes", "actual_bytes", status.alias("status"))


# The manifest check in DuckDB SQL, used by the tests as an independent statement of its result.
VERIFY_MANIFEST_SQL = """
SELECT m.path, m.sha256 AS expected_sha256, sha256(f.content) AS actual_sha256, m.size_bytes AS expected_bytes,
  CAST(octet_length(f.content) AS BIGINT) AS actual_bytes,
  CASE WHEN f.path IS NULL THEN 'MISSING' WHEN lower(m.sha256) = sha256(f.content) THEN 'OK' ELSE 'MISMATCH' END AS status
FROM file_manifest m LEFT JOIN landing_files f ON f.path = m.path
"""
