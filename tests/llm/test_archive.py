"""Archive round trip: headers, payloads and files."""

import glob
import gzip
import hashlib

import pytest

from tillstar.llm.archive import archive_pages, export_warc, original_records, page_records
from tillstar.session import scratch_path

BIG = "<p>é " + "x" * 200
ROWS = [(3, "http://a/ b\n", BIG), (1, None, BIG), (7, "http://c", BIG), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", ""), (8, "u", "a\r\n\r\nb" * 30)]


def parse(data):
    """A small WARC reader: header lines and block of each record."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        yield fields, rest[:size]
        data = rest[size + 4 :]


def test_round_trip(spark, tmp_path):
    path = scratch_path(spark, "archive")
    archive_pages(spark.createDataFrame(ROWS, "page_id long, url string, html string"), path)
    want = []
    for key, _, html in ROWS:
        data = (html or "").encode()
        first = min(k for k, _, h in ROWS if (h or "") == (html or ""))
        again = len(data) >= 100 and key != first
        want.append((key, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(tuple(r)[:5] for r in page_records(spark, path).collect()) == sorted(want)
    assert spark.read.parquet(f"{path}/payloads").count() == len({(h or "") for _, _, h in ROWS})

    records = {r.page_id: r for r in original_records(spark, path).collect()}
    for key, _, html in ROWS:
        assert bytes(records[key].payload) == (html or "").encode()
    export_warc(spark, path, str(tmp_path / "warc"))
    found = [r for f in glob.glob(f"{tmp_path}/warc/*.gz") for r in parse(gzip.open(f).read())]
    assert sorted(f["WARC-Record-ID"] for f, _ in found) == sorted(f"<urn:page:{k}>" for k, _, _ in ROWS)
    for fields, block in found:
        page = records[int(fields["WARC-Record-ID"][10:-1])]
        body = block.partition(b"\r\n\r\n")[2]
        assert body == (b"" if fields["WARC-Type"] == "revisit" else bytes(page.payload))


def test_damaged_payload_is_noticed(spark):
    path = scratch_path(spark, "archive")
    archive_pages(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), path)
    damaged = scratch_path(spark, "archive")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{damaged}/headers")
    spark.read.parquet(f"{path}/payloads").selectExpr("digest", "cast('other' as binary) payload").write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="differs from its digest"):
        page_records(spark, damaged).collect()


def test_missing_payload_is_noticed(spark):
    path = scratch_path(spark, "archive")
    archive_pages(spark.createDataFrame([(1, "u", "text"), (2, "u", "more")], "page_id long, url string, html string"), path)
    damaged = scratch_path(spark, "archive")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{damaged}/headers")
    spark.read.parquet(f"{path}/payloads").limit(1).write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="no stored payload"):
        page_records(spark, damaged).collect()


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, digest string, header int"
    path = scratch_path(spark, "archive")
    archive_pages(spark.createDataFrame([], schema), path)
    assert page_records(spark, path).count() == 0
    path = scratch_path(spark, "archive")
    archive_pages(spark.createDataFrame([(1, "u", BIG, "x", 1), (1, "u", BIG, "x", 1), (None, "u", BIG, "x", 1)], schema), path)
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in page_records(spark, path).collect()), key=str)
    assert got == [(1, "response", None), (1, "response", None), (None, "revisit", 1)]
