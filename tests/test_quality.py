import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from edge import EDGE_ROWS, edge_raw, expected_reasons
from tillstar import sales
from tillstar.operators import quality


def test_edge_reasons(spark):
    out = quality.classify_lines(edge_raw(spark)).collect()
    got = {r["row_seq"]: r["reason"] for r in out}
    assert got == expected_reasons()
    totals = {r["row_seq"]: r["line_total"] for r in out if r["reason"] is None}
    assert totals == {
        2: Decimal("135.0000"), 4: Decimal("105.0000"), 5: Decimal("0.0020"),
        6: Decimal("-45.0000"), 15: Decimal("8.0000"), 16: Decimal("20.0000"),
    }
    by_row = {r["row_seq"]: r for r in out}
    assert by_row[5]["description"] == sales.NO_DESCRIPTION and by_row[5]["country"] == sales.UNKNOWN_COUNTRY
    assert by_row[16]["description"] == sales.NO_DESCRIPTION
    assert by_row[15]["is_cancellation"] is True
    assert by_row[7]["quantity"] is None and by_row[7]["is_cancellation"] is None


def test_exact_reread_keeps_one_copy(spark):
    rows = EDGE_ROWS[:1] * 3
    out = quality.classify_lines(edge_raw(spark, rows)).collect()
    assert sorted(r["reason"] or "" for r in out) == ["", "DUPLICATE", "DUPLICATE"]


def test_outer_whitespace_and_case(spark):
    base = EDGE_ROWS[0]
    rows = [base, (9, " 1001\t", "A", "MUG\n", "9", "2010-12-01 08:26:00", "15", "100", "France", None),
            (10, "1001", "a", "MUG", "9", "2010-12-01 08:26:00", "15", "100", "France", None)]
    out = {r["row_seq"]: r["reason"] for r in quality.classify_lines(edge_raw(spark, rows)).collect()}
    assert out == {2: None, 9: "DUPLICATE", 10: None}


# --- brute force: the rules written again in plain Python, compared on the odd-rows tables -------

WS = " \t\n\r\f\x0b"


def _clean(v):
    if v is None:
        return None
    v = v.strip(WS)
    return v or None


def _qty(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _price(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return None
    d = Decimal(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 14 else None


def _ts(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _cust(v):
    if v is None or not re.fullmatch(r"[0-9]+", v):
        return None
    n = int(v)
    return n if n < 2**63 else None


def brute_force(rows):
    cleaned = []
    for r in rows:
        f = [_clean(r[c]) for c in sales.RAW_FIELDS]
        rec = dict(zip(sales.RAW_FIELDS, f))
        q, p, t, c = _qty(rec["quantity"]), _price(rec["unit_price"]), _ts(rec["invoice_date"]), _cust(rec["customer_id"])
        te = any(
            raw is not None and val is None
            for raw, val in ((rec["quantity"], q), (rec["unit_price"], p), (rec["invoice_date"], t), (rec["customer_id"], c))
        )
        cancel = rec["invoice_no"] is not None and rec["invoice_no"][:1] in ("C", "c")
        cleaned.append(((r["source_file"], r["row_seq"]), tuple(f), te, q, p, cancel))
    order = sorted(range(len(cleaned)), key=lambda i: cleaned[i][0])
    seen = set()
    reasons = {}
    counts = {}
    for i in order:
        pos, fields, te, q, p, cancel = cleaned[i]
        if te:
            reason = "TYPE_ERROR"
        elif fields in seen:
            reason = "DUPLICATE"
        else:
            seen.add(fields)
            if q is None or (not cancel and q <= 0):
                reason = "BAD_QUANTITY"
            elif p is None or p <= 0:
                reason = "BAD_PRICE"
            else:
                reason = None
        counts[reason] = counts.get(reason, 0) + 1
        reasons.setdefault(pos, []).append(reason)
    return counts, reasons


def test_classification_matches_brute_force(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/invoice_lines.parquet")
    expected, _ = brute_force([r.asDict() for r in raw.collect()])
    got = {r["reason"]: r["n"] for r in quality.classify_lines(raw).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert got == expected
    assert sum(got.values()) == raw.count()


def test_classification_matches_reference_sql(spark, data_dir):
    duckdb = pytest.importorskip("duckdb")
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM '{folder}/invoice_lines.parquet'")
    want = con.execute(quality.CLASSIFIED_LINES_SQL).fetchall()
    raw = spark.read.parquet(f"{folder}/invoice_lines.parquet")
    got = [tuple(r) for r in quality.classify_lines(raw).collect()]

    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(map(key, got)) == sorted(map(key, want))


def test_stage_fingerprint_is_null_aware(spark):
    rows = [EDGE_ROWS[3], (30, "1002", "B", "NULL", "2", "2010-12-05 10:00:00", "0.001", None, None, None)]
    staged = quality.stage_lines(edge_raw(spark, rows), "b1", dt.datetime(2024, 1, 1)).collect()
    assert staged[0]["row_hash"] != staged[1]["row_hash"]
    assert all(re.fullmatch("[0-9a-f]{64}", r["row_hash"]) for r in staged)


def test_waterfall_laws(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/invoice_lines.parquet")
    w = {r["step"]: r["row_count"] for r in quality.quality_waterfall(quality.classify_staged(quality.stage_lines(raw, "", None, row_ids=True))).collect()}
    assert w["type_error"] + w["duplicate"] + w["bad_quantity"] + w["bad_price"] == w["rejected"]
    assert w["rejected"] + w["valid"] == w["source_rows"] == raw.count()


def test_hot_fingerprint_holding_a_third_of_rows(spark):
    # Made-up batch: one sheet row copied into a third of all rows, spread over two files and
    # positioned so that the kept copy (least position) sits in the second file.
    others = [
        ("inbox/a.xlsx", 1000 + i, str(5000 + i), "P", "ITEM", "2", "2011-03-01 10:00:00", "1.5", "7", "Spain")
        for i in range(2000)
    ]
    hot = [
        (f, seq, "9001", "HOT", "MUG", "1", "2011-03-02 10:00:00", "2", None, "France")
        for f, seq in [("inbox/b.xlsx", s) for s in range(2, 1002)] + [("inbox/a.xlsx", s) for s in range(5000, 5001)]
    ]
    rows = others + hot
    raw = spark.createDataFrame(rows, sales.RAW_SCHEMA).repartition(8)
    expected, _ = brute_force([dict(zip(sales.RAW_SCHEMA.fieldNames(), r)) for r in rows])
    classified = quality.classify_lines(raw)
    got = {r["reason"]: r["n"] for r in classified.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert got == expected == {None: 2001, "DUPLICATE": 1000}
    kept = classified.where(F.col("invoice_no") == "9001").where(F.col("reason").isNull()).collect()
    assert [(r["source_file"], r["row_seq"]) for r in kept] == [("inbox/a.xlsx", 5000)]
