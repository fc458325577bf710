"""Operators and jobs on small hand-made tables, odd rows included."""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from deskline import storage
from deskline.operators import upsert
from deskline.operators.cleaning import MissingFieldsError, clean_tickets, conform_tickets
from deskline.schema import RAW_TICKET_SCHEMA, TICKET_FIELDS
from deskline.sources.documents import documents_from_listing
from deskline.sources.vectors import EncoderMismatchError, read_vector_table
from deskline.sources.workbooks import land_workbooks, workbook_inventory


def test_conform_binds_by_name_and_names_missing(spark):
    cols = list(reversed(TICKET_FIELDS)) + ["Notes"]
    df = spark.createDataFrame([tuple(f"v_{c}" for c in cols)], ", ".join(f"{c} string" for c in cols))
    out = conform_tickets(df)
    assert out.columns == TICKET_FIELDS and out.first().number == "v_number"
    with pytest.raises(MissingFieldsError) as err:
        conform_tickets(df.drop("financial_impact", "state"))
    assert "state" in str(err.value) and "financial_impact" in str(err.value)


def _raw_ticket(**values):
    base = {f: None for f in TICKET_FIELDS}
    base.update(values)
    return tuple(base[f] for f in TICKET_FIELDS)


def test_clean_tickets_odd_rows(spark):
    rows = [
        _raw_ticket(number="INC1", sys_created_on="2025-02-30", financial_impact="-$5.50",
                    affected_customers="1,200", resolution_time_hours="2 days", contact_type="Phone "),
        _raw_ticket(number="INC2", sys_created_on="01/02/2025 03:04", financial_impact="1e3",
                    affected_customers="2.9", resolution_time_hours="4.5", short_description=""),
    ]
    out = clean_tickets(spark.createDataFrame(rows, RAW_TICKET_SCHEMA)).orderBy("number").collect()
    a, b = out
    assert a.sys_created_on is None and a.financial_impact == -5.5 and a.affected_customers == 0
    assert a.resolution_time_hours == 0.0 and a.contact_type == "Phone " and a.priority == "Unknown"
    assert b.sys_created_on.replace(tzinfo=None) == dt.datetime(2025, 1, 2, 3, 4)
    assert b.financial_impact == 1000.0 and b.affected_customers == 2 and b.short_description == ""


def _intake(sid, **kw):
    base = dict(submission_id=sid, number=f"WEB{sid}", submitted_at=dt.datetime(2025, 1, 1),
                received_at=dt.datetime(2025, 1, 2), contact_type="Phone", category="ATM Services",
                impact="Low", urgency="High", regulatory_risk="No", affected_customers=10,
                financial_impact=5.0, short_description="card stuck")
    base.update(kw)
    return base


INTAKE_SCHEMA = ("submission_id bigint, number string, submitted_at timestamp, received_at timestamp, "
                 "contact_type string, category string, impact string, urgency string, regulatory_risk string, "
                 "affected_customers bigint, financial_impact double, short_description string")


def test_upsert_out_of_order_batches(spark):
    schema = ", ".join([f"{f} string" for f in TICKET_FIELDS] + ["source_file string", "sheet_row int",
                                                                   "loaded_at timestamp"])

    def batch(rows):
        raw = spark.createDataFrame(rows, schema)
        return clean_tickets(raw, keep=["loaded_at", "source_file", "sheet_row"])

    def row(num, state, day, f="f1", r=2):
        vals = _raw_ticket(number=num, state=state)
        return vals + (f, r, dt.datetime(2025, 1, day))

    early = batch([row("A", "New", 1), row("B", "New", 1), row("B", "New", 1)])
    late = batch([row("A", "Closed", 5), row("C", "New", 5, r=3)])
    target = storage.new_run_path(spark, "upsert-test")
    upsert.merge_batch(spark, late, target)
    upsert.merge_batch(spark, early, target)
    first = sorted((r.number, r.state) for r in upsert.current_rows(spark.read.parquet(target)).collect())
    assert first == [("A", "Closed"), ("B", "New"), ("C", "New")]
    upsert.merge_batch(spark, early, target)
    again = sorted((r.number, r.state) for r in spark.read.parquet(target).collect())
    assert again == first


def test_documents_from_listing(spark):
    listing = spark.createDataFrame([
        (1, "kb/faq/a.md", "x\r\ny"), (2, "kb/faq/_b.md", ""), (3, "kb/faq/c.MD", "z"),
        (4, "kb/faq/d.md.bak", "z"), (5, "kb/.hidden/e.md", "z"), (6, "kb/faq/.f.md", "z"),
        (7, "kb/sop/g.txt", "z"),
    ], "file_id bigint, path string, content string")
    got = {r.file_id: r.text for r in documents_from_listing(listing).collect()}
    assert got == {1: "x\ny", 2: ""}


def test_read_vector_table_rejects(spark):
    rows = [(1, "text-encoder-v2", 3, [0.1, 0.2, 0.3]), (2, "old", 3, [0.1, 0.2, 0.3]),
            (3, "text-encoder-v2", 2, [0.1, 0.2]), (4, "text-encoder-v2", 3, None)]
    df = spark.createDataFrame(rows, "chunk_id bigint, encoder string, dim int, embedding array<float>")
    rejects = storage.new_run_path(spark, "rejects-test")
    ok = read_vector_table(spark, df, "text-encoder-v2", 3, rejects_path=rejects)
    assert [r.chunk_id for r in ok.collect()] == [1]
    reasons = {r.chunk_id: r.reason for r in spark.read.parquet(rejects).collect()}
    assert reasons == {2: "encoder", 3: "width", 4: "missing vector"}
    with pytest.raises(EncoderMismatchError, match="old/3"):
        read_vector_table(spark, df.filter("chunk_id = 2"), "text-encoder-v2", 3)


def _xlsx(rows: list[list], date_cols=(), first_sheet="Tickets") -> bytes:
    """A minimal workbook with inline strings and numbers; made up for the test."""
    def cell(ref, v, col):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        style = ' s="1"' if col in date_cols else ""
        return f'<c r="{ref}"{style}><v>{v}</v></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v, j) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="{first_sheet}" sheetId="1" '
                   f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_landing(spark):
    header = ["Notes", "number", "sys_created_on", "affected_customers", "resolution_time_hours", "priority"]
    data = _xlsx([header,
                  ["n1", "INC9", 45678.5, 12, 31.5, "High"],
                  [None, "INC10", None, 2.9, "N/A", "#N/A"],
                  [],
                  ["only a note"]], date_cols={2})
    files = spark.createDataFrame([("up/a.xlsx", bytearray(data))], "path string, content binary")
    rows = sorted(land_workbooks(files).collect(), key=lambda r: r.sheet_row)
    assert [r.sheet_row for r in rows] == [2, 3, 5]
    a, b, c = rows
    assert a.number == "INC9" and a.sys_created_on == "2025-01-21 12:00:00"
    assert a.affected_customers == "12" and a.resolution_time_hours == "31.5" and a.priority == "High"
    assert a.state is None and a.source_file == "up/a.xlsx"
    assert b.affected_customers == "2.9" and b.resolution_time_hours is None and b.priority is None
    assert c.number is None
    inv = workbook_inventory(files).first()
    assert inv.first_sheet == "Tickets" and inv.n_rows == 3 and inv.extra_columns == ["Notes"]
    assert inv.missing_fields == [f for f in TICKET_FIELDS if f not in header]


def test_refresh_rewrites_only_when_files_change(spark, sf001):
    from deskline.plans import knowledge

    target = storage.new_run_path(spark, "refresh-test")
    first = knowledge.refresh_knowledge_index(spark, sf001, target=target)
    status = knowledge.index_status(spark, sf001)
    current = {r.file_id for r in status.filter("status = 'current'").collect()}
    docs = {r.file_id for r in knowledge.read_documents(spark, sf001).filter("text <> ''").collect()}
    got_files = {r.file_id for r in first.select("file_id").distinct().collect()}
    assert current <= got_files <= docs | current
    stamp = os.path.getmtime(target.replace("file:", ""))
    again = knowledge.refresh_knowledge_index(spark, sf001, target=target)
    assert os.path.getmtime(target.replace("file:", "")) == stamp
    assert again.count() == first.count()


def test_workbook_rows_match_inventory(spark, sf01):
    from deskline.plans import cleaning

    inv = cleaning.workbook_inventory(spark, sf01).collect()
    landed = cleaning.read_workbooks(spark, sf01, raw_table=storage.new_run_path(spark, "raw-test"))
    assert landed.count() == sum(r.n_rows for r in inv)
    assert landed.select("source_file", "sheet_row").distinct().count() == landed.count()
    # Dates arrive as day serials and leave as text the cleaner can read.
    created = landed.filter(F.col("sys_created_on").isNotNull()).select("sys_created_on").limit(50).collect()
    assert any(r.sys_created_on[:2] == "20" for r in created)


def test_documents_from_folder(spark):
    from deskline.sources.documents import documents_from_folder

    root = tempfile.mkdtemp(prefix="kb-", dir="/tmp")
    os.makedirs(os.path.join(root, "faq"))
    files = {"faq/a.md": "# A\r\n\r\nQ: x\r\nA: y", "b.md": "plain", "c.txt": "skip", "faq/d.MD": "skip"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(text)
    docs = {os.path.basename(r.path): r.text for r in documents_from_folder(spark, root).collect()}
    assert docs == {"a.md": "# A\n\nQ: x\nA: y", "b.md": "plain"}
