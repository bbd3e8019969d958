import hashlib
import io
import zipfile

from pyspark.sql import functions as F

from tillstar.sources import manifest, workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_workbook(rows_xml: str, shared: list[str], sheet: str = "Invoice Lines") -> bytes:
    """A minimal workbook written by hand for the tests (made-up content)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {REL_NS}><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
            '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2"><v>536365</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>WHITE MUG</t></is></c>'
    '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>40513.35138888889</v></c><c r="F2"><v>2.5499999999999998</v></c>'
    '<c r="H2" t="s"><v>2</v></c></row>'
    '<row r="3"></row>'
    '<row r="5"><c r="A5" t="s"><v>3</v></c><c r="D5"><v>-1</v></c><c r="E5" s="2"><v>40514</v></c><c r="F5"><v>0.123456</v></c>'
    '<c r="G5"><v>17850</v></c></row>'
)


def test_read_workbooks(spark):
    good = make_workbook(ROWS, ["InvoiceNo", "85123A", "United Kingdom", "C536379"])
    files = spark.createDataFrame(
        [("inbox/a.xlsx", good), ("inbox/broken.xlsx", good[:40]), ("inbox/other.xlsx", make_workbook(ROWS, ["x"] * 4, sheet="Other"))],
        "path string, content binary",
    )
    parsed = workbooks.parse_landing_files(files)
    rows = {r["row_seq"]: r for r in parsed.where(F.col("error").isNull()).collect()}
    assert sorted(rows) == [2, 5]
    r2, r5 = rows[2], rows[5]
    assert (r2["invoice_no"], r2["stock_code"], r2["description"], r2["quantity"]) == ("536365", "85123A", "WHITE MUG", "6")
    assert r2["invoice_date"] == "2010-12-01 08:26:00" and r2["unit_price"] == "2.55"
    assert r2["customer_id"] is None and r2["country"] == "United Kingdom"
    assert (r5["invoice_no"], r5["quantity"], r5["invoice_date"], r5["unit_price"], r5["customer_id"]) == (
        "C536379", "-1", "2010-12-02 00:00:00", "0.1235", "17850"
    )
    errors = {r["path"] for r in workbooks.workbook_errors(parsed).collect()}
    assert errors == {"inbox/broken.xlsx", "inbox/other.xlsx"}


def test_workbook_that_breaks_off_gives_no_rows(spark):
    broken = make_workbook(ROWS + '<row r="6"><c r="A6"><v>1</v>', ["InvoiceNo", "85123A", "France", "C1"])
    files = spark.createDataFrame([("inbox/cut.xlsx", broken)], "path string, content binary")
    rows = workbooks.parse_landing_files(files).collect()
    assert len(rows) == 1 and rows[0]["error"] and rows[0]["row_seq"] is None


def test_render_number():
    assert workbooks.render_number("15.0") == "15"
    assert workbooks.render_number("0.00005") == "0.0001"
    assert workbooks.render_number("1.10") == "1.1"


def test_verify_manifest(spark):
    a, b = b"first file", b"second file"
    files = spark.createDataFrame([("in/a", a), ("in/b", b), ("in/extra", b"x")], "path string, content binary")
    man = spark.createDataFrame(
        [
            ("in/a", hashlib.sha256(a).hexdigest().upper(), len(a)),
            ("in/b", hashlib.sha256(b"changed").hexdigest(), len(b)),
            ("in/gone", "0" * 64, 5),
        ],
        "path string, sha256 string, size_bytes bigint",
    )
    out = {r["path"]: r for r in manifest.verify_manifest(man, files).collect()}
    assert {p: r["status"] for p, r in out.items()} == {"in/a": "OK", "in/b": "MISMATCH", "in/gone": "MISSING"}
    assert out["in/gone"]["actual_bytes"] is None and out["in/a"]["actual_bytes"] == len(a)
