"""Odd text values through the classification, compared with its DuckDB statement (made-up rows)."""

import pytest

from tillstar import sales
from tillstar.operators import quality

F = "inbox/odd.xlsx"
GOOD = ["536365", "85123A", "MUG", "6", "2010-12-01 08:26:00", "2.55", "17850", "United Kingdom"]


def _row(seq, **changes):
    fields = dict(zip(sales.RAW_FIELDS, GOOD))
    fields.update(changes)
    return (F, seq, *[fields[c] for c in sales.RAW_FIELDS])


# Each row changes one field of a valid line (made up for the test).
ODD_ROWS = [
    _row(1),
    _row(2, quantity="+6"),
    _row(3, quantity="-0"),
    _row(4, quantity="2147483647"),
    _row(5, quantity="2147483648"),
    _row(6, quantity="6.0"),
    _row(7, quantity=" 7\t\n"),
    _row(8, quantity="٣"),
    _row(9, unit_price="2.55555"),
    _row(10, unit_price="2.55545"),
    _row(11, unit_price=".5"),
    _row(12, unit_price="5."),
    _row(13, unit_price="99999999999999.9999"),
    _row(14, unit_price="999999999999999.9999"),
    _row(15, unit_price="1e3"),
    _row(16, invoice_date="2012-02-29 10:00:00"),
    _row(17, invoice_date="2011-02-29 10:00:00"),
    _row(18, invoice_date="2010-12-01T08:26:00"),
    _row(19, invoice_date="2010-12-01 24:00:00"),
    _row(20, invoice_date="2010-12-01 8:26:00"),
    _row(21, customer_id="-5"),
    _row(22, customer_id="9223372036854775807"),
    _row(23, customer_id="9223372036854775808"),
    _row(24, customer_id="17850.0"),
    _row(25, description="MUG\tRED"),
    _row(26, description="MUG\tRED"),
    _row(27, description="mug"),
    _row(28, invoice_no="c536366", quantity="-2"),
    _row(29, invoice_no="C536367", quantity="0"),
    _row(30, invoice_no="536368", quantity="0"),
    _row(31, country=" Spain"),
    _row(32, description="Café"),
    _row(33, description="\x0b\x0c"),
    _row(34, quantity=""),
    _row(35, unit_price="   "),
    _row(36, stock_code=None, description=None),
]


def test_odd_values_match_reference_sql(spark):
    duckdb = pytest.importorskip("duckdb")
    pd = pytest.importorskip("pandas")
    frame = pd.DataFrame(ODD_ROWS, columns=sales.RAW_SCHEMA.fieldNames())
    con = duckdb.connect()
    con.register("invoice_lines_frame", frame)
    con.execute("CREATE VIEW invoice_lines AS SELECT * FROM invoice_lines_frame")
    want = con.execute(quality.CLASSIFIED_LINES_SQL).fetchall()
    raw = spark.createDataFrame(ODD_ROWS, sales.RAW_SCHEMA)
    got = [tuple(r) for r in quality.classify_lines(raw).collect()]

    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(map(key, got)) == sorted(map(key, want))


EXPECTED = {
    2: None, 3: "BAD_QUANTITY", 4: None, 5: "TYPE_ERROR", 6: "TYPE_ERROR", 7: None, 8: "TYPE_ERROR",
    11: "TYPE_ERROR", 12: "TYPE_ERROR", 13: None, 14: "TYPE_ERROR", 15: "TYPE_ERROR", 16: None,
    17: "TYPE_ERROR", 18: "TYPE_ERROR", 19: "TYPE_ERROR", 20: "TYPE_ERROR", 21: "TYPE_ERROR", 22: None,
    23: "TYPE_ERROR", 24: "TYPE_ERROR", 25: None, 26: "DUPLICATE", 27: None, 28: None, 29: None,
    30: "BAD_QUANTITY", 34: "BAD_QUANTITY", 35: "BAD_PRICE", 36: None,
}


def test_odd_values_reasons_and_rounding(spark):
    rows = {r["row_seq"]: r for r in quality.classify_lines(spark.createDataFrame(ODD_ROWS, sales.RAW_SCHEMA)).collect()}
    assert {seq: rows[seq]["reason"] for seq in EXPECTED} == EXPECTED
    assert str(rows[9]["unit_price"]) == "2.5556" and str(rows[10]["unit_price"]) == "2.5555"
    assert str(rows[13]["line_total"]) == "599999999999999.9994"
    assert rows[7]["quantity"] == 7 and rows[4]["quantity"] == 2147483647
