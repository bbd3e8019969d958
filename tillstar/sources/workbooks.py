"""Spreadsheet landing files: parse Office Open XML workbooks on the executors.

``landing_files`` holds one row per file (path, size, time, content bytes). Each workbook is parsed
inside a task with ``mapInPandas`` (Arrow batches in, Arrow batches out), so parsing scales with the
number of files and only the rows cross back into Spark. A workbook is a zip archive; the reader
streams the sheet XML with ``iterparse`` and never builds the whole document tree.

Cell rendering follows the sheet as a person sees it: shared and inline strings as written; numbers
without a point when integral, otherwise rounded half up to at most four decimals with trailing zeros
dropped; cells whose style is a date format as ``yyyy-MM-dd HH:mm:ss`` rounded to the second; missing
cells as NULL. Rows without any non-empty cell are skipped and keep their gap in ``row_seq``.
"""

from __future__ import annotations

import datetime as _dt
import io
import logging
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.session import written

log = logging.getLogger(__name__)

SHEET_NAME = "Invoice Lines"
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

PARSED_SCHEMA = (
    "source_file string, row_seq bigint, "
    + ", ".join(f"{c} string" for c in sales.RAW_FIELDS)
    + ", error string"
)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", cleaned, re.IGNORECASE))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", NS):
        custom[int(nf.get("numFmtId"))] = nf.get("formatCode", "")
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
            styles.add(i)
    return styles


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == MAIN + "si":
            out.append("".join(t.text or "" for t in el.iter(MAIN + "t")))
            el.clear()
    return out


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    date1904 = False
    pr = wb.find("m:workbookPr", NS)
    if pr is not None and pr.get("date1904") in ("1", "true"):
        date1904 = True
    for s in wb.iterfind("m:sheets/m:sheet", NS):
        if s.get("name") == sheet:
            rid = s.get(REL + "id")
    if rid is None:
        raise ValueError(f"sheet {sheet!r} not found")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(PKG_REL + "Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            path = target.lstrip("/") if target.startswith("/") else "xl/" + target
            return path, date1904
    raise ValueError(f"sheet {sheet!r} has no part")


def render_number(text: str) -> str:
    """Integral values without a point; others half up to at most four decimals, no trailing zeros."""
    d = Decimal(text)
    if d == d.to_integral_value():
        return str(int(d))
    q = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    s = format(q, "f").rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


def render_serial_date(text: str, date1904: bool = False) -> str:
    """A date serial as yyyy-MM-dd HH:mm:ss, rounded to the second."""
    base = _dt.datetime(1904, 1, 1) if date1904 else _dt.datetime(1899, 12, 30)
    seconds = (Decimal(text) * 86400).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
    return (base + _dt.timedelta(seconds=int(seconds))).strftime("%Y-%m-%d %H:%M:%S")


def parse_workbook(content: bytes, sheet: str = SHEET_NAME, width: int = len(sales.RAW_FIELDS)):
    """Yield (row_number, [text or None] * width) for each non-empty data row of ``sheet``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path, date1904 = _sheet_path(z, sheet)
        shared = _shared_strings(z)
        date_styles = _date_styles(z)
        implicit_row = 0
        for _, el in ET.iterparse(z.open(path)):
            if el.tag != MAIN + "row":
                continue
            implicit_row = int(el.get("r")) if el.get("r") else implicit_row + 1
            values: list[str | None] = [None] * width
            next_col = 0
            for c in el.iterfind("m:c", NS):
                ref = c.get("r")
                idx = _col_index(ref) if ref else next_col
                next_col = idx + 1
                if idx >= width:
                    continue
                t = c.get("t", "n")
                v = c.find("m:v", NS)
                if t == "inlineStr":
                    is_ = c.find("m:is", NS)
                    text = "".join(x.text or "" for x in is_.iter(MAIN + "t")) if is_ is not None else None
                elif v is None or v.text is None:
                    text = None
                elif t == "s":
                    text = shared[int(v.text)]
                elif t in ("str", "e"):
                    text = v.text
                elif t == "b":
                    text = "TRUE" if v.text == "1" else "FALSE"
                else:
                    try:
                        if int(c.get("s", "0")) in date_styles:
                            text = render_serial_date(v.text, date1904)
                        else:
                            text = render_number(v.text)
                    except (InvalidOperation, ValueError, OverflowError):
                        text = v.text
                values[idx] = text
            el.clear()
            if implicit_row >= 2 and any(x is not None and x != "" for x in values):
                yield implicit_row, values


def _parse_batches(batches):
    cols = ["source_file", "row_seq", *sales.RAW_FIELDS, "error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                out = [[path, row_seq, *values, None] for row_seq, values in parse_workbook(bytes(content))]
            except Exception as exc:  # a file that isn't readable to its end yields one error row and no data rows
                out = [[path, None, *([None] * len(sales.RAW_FIELDS)), f"{type(exc).__name__}: {exc}"]]
            yield pd.DataFrame(out, columns=cols).astype({"row_seq": "Int64"})


def parse_landing_files(files: DataFrame) -> DataFrame:
    """Data rows and per-file error rows (``error`` not NULL) of every landing workbook.

    Files are dealt out by path so large inboxes parse in parallel; a task holds one file's rows at a time.
    """
    n = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    return files.select("path", "content").repartition(n, "path").mapInPandas(_parse_batches, PARSED_SCHEMA)


def read_workbooks(files: DataFrame) -> DataFrame:
    """Text rows of every readable workbook: source_file, row_seq and the eight raw fields.

    Files that can't be read give no row and are logged with their error. Each workbook is parsed once: the
    parsed rows are written to the checkpoint folder.
    """
    parsed = written(parse_landing_files(files), "workbook-rows")
    for bad in workbook_errors(parsed).toLocalIterator():
        log.warning("unreadable landing file %s: %s", bad["path"], bad["error"])
    return parsed.where(F.col("error").isNull()).drop("error")


def workbook_errors(parsed: DataFrame) -> DataFrame:
    """The files that could not be read, with their error."""
    return parsed.where(F.col("error").isNotNull()).select(F.col("source_file").alias("path"), "error")


def _count_batches(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                rows.append((path, True, sum(1 for _ in parse_workbook(bytes(content)))))
            except Exception:  # any damage makes the whole file unreadable, as for the reader of its rows
                rows.append((path, False, 0))
        yield pd.DataFrame(rows, columns=["source_file", "readable", "source_rows"])


def count_workbook_rows(files: DataFrame) -> DataFrame:
    """One row per file, counted from the workbook itself: whether it can be read, and its rows with a value."""
    n = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    schema = "source_file string, readable boolean, source_rows bigint"
    return files.select("path", "content").repartition(n, "path").mapInPandas(_count_batches, schema)
