"""Ticket workbooks (Office Open XML spreadsheets) landed as raw text rows.

Spark has no spreadsheet reader, so each workbook is decoded inside the task
that holds it, with the standard-library zip and XML parsers: the first sheet
in workbook order, shared and inline strings, numbers, and date-formatted
serials.  Workbooks are not splittable; parallelism comes from spreading
files over tasks, and Arrow batches are kept small so a task holds only a
few files at once.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from deskline.schema import TICKET_FIELDS
from deskline.workers import ship_package

# Cell texts read as missing.
DEFAULT_NULL_VALUES = ("", "#N/A", "N/A", "NULL", "NaN", "n/a", "nan", "null")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_EPOCH = datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", nf.get("formatCode", ""))
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.iterfind("m:si", _NS)]


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str]:
    """(name, part path) of the first sheet in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(_PKG_REL) if r.get("Id") == rid)
    target = target.lstrip("/")
    path = target if target.startswith("xl/") else "xl/" + target
    return sheet.get("name"), path


def format_number(text: str) -> str:
    """A numeric cell as a plain decimal: no exponent, no trailing '.0'."""
    d = Decimal(repr(float(text)))
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


def format_serial(text: str) -> str:
    """A date serial (days since 1899-12-30) as yyyy-MM-dd HH:mm:ss, rounded to the second."""
    seconds = round(float(text) * 86400)
    return (_EPOCH + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def read_sheet_rows(content: bytes) -> tuple[str, list[tuple[int, dict[int, str]]]]:
    """(first sheet name, [(row number, {column index: text})]) of rows holding a cell."""
    z = zipfile.ZipFile(io.BytesIO(content))
    name, part = _first_sheet(z)
    strings = _shared_strings(z)
    dates = _date_styles(z)
    rows = []
    m = f"{{{_NS['m']}}}"
    for _, row in ET.iterparse(io.BytesIO(z.read(part))):
        if row.tag != m + "row":
            continue
        cells: dict[int, str] = {}
        for pos, c in enumerate(row.iterfind(m + "c")):
            t = c.get("t", "n")
            ref = c.get("r")
            idx = _col_index(ref) if ref else pos
            if t == "inlineStr":
                is_ = c.find(m + "is")
                if is_ is None:
                    continue
                cells[idx] = "".join(x.text or "" for x in is_.iter(m + "t"))
                continue
            v = c.find(m + "v")
            if v is None or v.text is None:
                continue
            if t == "s":
                cells[idx] = strings[int(v.text)]
            elif t in ("str", "e"):
                cells[idx] = v.text
            elif t == "b":
                cells[idx] = "TRUE" if v.text == "1" else "FALSE"
            elif int(c.get("s", "0")) in dates:
                cells[idx] = format_serial(v.text)
            else:
                cells[idx] = format_number(v.text)
        if cells:
            rows.append((int(row.get("r")), cells))
        row.clear()
    return name, rows


LANDED_SCHEMA = StructType(
    [StructField(f, StringType(), True) for f in TICKET_FIELDS]
    + [StructField("source_file", StringType(), False), StructField("sheet_row", IntegerType(), False)]
)

INVENTORY_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("first_sheet", StringType(), True),
    StructField("n_rows", LongType(), False),
    StructField("missing_fields", ArrayType(StringType()), False),
    StructField("extra_columns", ArrayType(StringType()), False),
])


def _header(rows):
    if not rows:
        return {}, []
    _, cells = rows[0]
    return cells, rows[1:]


def _ticket_rows(path: str, content: bytes, nulls: set[str]) -> list[dict]:
    """The data rows of a workbook's first sheet, with its path and their row numbers."""
    _, rows = read_sheet_rows(content)
    header, body = _header(rows)
    where = {f: i for i, f in sorted(header.items(), reverse=True) if f in TICKET_FIELDS}
    out = []
    for rnum, cells in body:
        values = {f: cells.get(where[f]) if f in where else None for f in TICKET_FIELDS}
        out.append({f: None if v in nulls else v for f, v in values.items()} | {"source_file": path, "sheet_row": rnum})
    return out


def _land(null_values: tuple[str, ...]):
    nulls = set(null_values)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [r for path, content in zip(b["path"], b["content"]) for r in _ticket_rows(path, content, nulls)]
            yield pd.DataFrame(rows, columns=LANDED_SCHEMA.fieldNames())

    return run


def _land_readable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [*LANDED_SCHEMA.fieldNames(), "error"]
    for b in batches:
        for path, content in zip(b["path"], b["content"]):
            file = {"source_file": path, "sheet_row": 0}
            try:
                rows = [file, *_ticket_rows(path, content, set(DEFAULT_NULL_VALUES))]
            except Exception as exc:  # a damaged file can fail in any part of the decoder
                rows = [file | {"error": f"{type(exc).__name__}: {exc}"}]
            yield pd.DataFrame(rows, columns=columns, dtype="object").astype({"sheet_row": "int32"})


def land_readable_workbooks(workbooks: DataFrame) -> DataFrame:
    """Raw ticket rows as :func:`land_workbooks` gives them, but a damaged file does not stop the others.

    Every file also has a row 0, which holds no ticket; its ``error`` says why the file could not be read.
    """
    ship_package(workbooks.sparkSession)
    return workbooks.select("path", "content").mapInPandas(_land_readable, StructType([*LANDED_SCHEMA, StructField("error", StringType())]))


def _inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for path, content in zip(b["path"], b["content"]):
            name, rows = read_sheet_rows(content)
            header, body = _header(rows)
            names = [header[i] for i in sorted(header)]
            out.append({
                "path": path,
                "first_sheet": name,
                "n_rows": len(body),
                "missing_fields": [f for f in TICKET_FIELDS if f not in names],
                "extra_columns": [n for n in names if n not in TICKET_FIELDS],
            })
        yield pd.DataFrame(out, columns=INVENTORY_SCHEMA.fieldNames())


FILES_PER_PARTITION = 16


def _spread_files(workbooks: DataFrame) -> DataFrame:
    """One partition per few files, so an Arrow batch never holds more than a few workbooks."""
    ship_package(workbooks.sparkSession)
    slots = workbooks.sparkSession.sparkContext.defaultParallelism
    n_files = workbooks.count()
    parts = max(slots, -(-n_files // FILES_PER_PARTITION))
    return workbooks.select("path", "content").repartition(parts, "path")


def land_workbooks(workbooks: DataFrame, null_values: tuple[str, ...] = DEFAULT_NULL_VALUES) -> DataFrame:
    """Raw ticket rows of every workbook's first sheet, bound to the ticket fields by header name."""
    return _spread_files(workbooks).mapInPandas(_land(tuple(null_values)), LANDED_SCHEMA)


def workbook_inventory(workbooks: DataFrame) -> DataFrame:
    """Per workbook: first sheet name, data rows, missing ticket fields, extra columns."""
    return _spread_files(workbooks).mapInPandas(_inventory, INVENTORY_SCHEMA)


def uploads(workbooks: DataFrame) -> DataFrame:
    """Path, upload time and version of every workbook; the version changes with its content or upload."""
    return workbooks.select(F.col("path").alias("source_file"), F.col("uploaded_at").alias("loaded_at"),
                            F.xxhash64("uploaded_at", "content").alias("version"))
