"""The workbook reader on a hand-built file, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from ledgerlake.plans import folder_reports
from ledgerlake.sources.workbook import list_workbook_sheets, read_workbook_sheet
from ledgerlake.schemas import PRODUCTS

_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _write_book(path: str, sheet_xml: str, shared: list[str], sheet_name: str = "Products") -> None:
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("[Content_Types].xml", "<Types/>")
        book.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<workbookPr date1904="0"/><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/>'
            '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        book.writestr("xl/sharedStrings.xml", f"<sst {_MAIN}>{sst}</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {_MAIN}><sheetData>{sheet_xml}</sheetData></worksheet>")
        book.writestr("xl/worksheets/sheet2.xml", f"<worksheet {_MAIN}><sheetData/></worksheet>")


def test_reads_typed_cells_by_header_name(spark, scratch):
    # Headers in another order, an extra column, shared and inline strings,
    # a boolean, an empty cell and a cell skipped entirely.
    shared = ["pack_size", "product_id", "product_name", "category", "unit_price_ngn", "unit_cost_ngn", "is_active", "extra"]
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(shared)))
    row2 = (
        '<c r="A2"><v>12</v></c><c r="B2" t="inlineStr"><is><t>PRD-1</t></is></c>'
        '<c r="C2" t="inlineStr"><is><t xml:space="preserve"> Cola </t></is></c><c r="D2" t="str"><v>Drinks</v></c>'
        '<c r="E2"><v>150.25</v></c><c r="G2" t="b"><v>1</v></c><c r="H2"><v>9</v></c>'
    )
    row3 = '<c r="B3"><v>1001</v></c><c r="C3" t="inlineStr"><is><t></t></is></c><c r="G3" t="b"><v>0</v></c>'
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    _write_book(os.path.join(folder, "a.xlsx"), f'<row r="1">{header}</row><row r="2">{row2}</row><row r="3">{row3}</row>', shared)
    df = read_workbook_sheet(spark, folder, "products", PRODUCTS)
    assert df.columns == PRODUCTS.fieldNames()
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        [("PRD-1", " Cola ", "Drinks", 150.25, None, 12, True), ("1001", None, None, None, None, None, False)], key=repr
    )
    listing = sorted((r["sheet"], r["table_name"]) for r in list_workbook_sheets(spark, folder).collect())
    assert listing == [("Notes", "notes"), ("Products", "products")]


def test_missing_declared_column_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    _write_book(os.path.join(folder, "b.xlsx"), '<row r="1"><c r="A1" t="s"><v>0</v></c></row>', ["product_id"])
    with pytest.raises(Exception, match="lacks columns"):
        read_workbook_sheet(spark, folder, "Products", PRODUCTS).collect()


def test_date_serials_become_timestamps(spark, scratch):
    from ledgerlake.schemas import DATE_TABLE

    shared = DATE_TABLE.fieldNames()
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(shared)))
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    _write_book(os.path.join(folder, "c.xlsx"), f'<row r="1">{header}</row><row r="2"><c r="A2"><v>45658.5</v></c></row>', shared, "Date_Table")
    row = read_workbook_sheet(spark, folder, "Date_Table", DATE_TABLE).first()
    assert row["calendar_date"] == dt.datetime(2025, 1, 1, 12, 0)


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_products_prunes_columns_and_uses_top_k(spark, sf_medium):
    df = folder_reports.top_products_by_year(spark, sf_medium)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<transaction_id:string,transaction_date:timestamp_ntz,product_id:string,distributor_id:string,salesperson_id:string,revenue_ngn:double>" in plan
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    # The year predicate reaches the calendar scan and turns its outer join inner.
    assert "EqualTo(calendar_year,2025)" in plan


@pytest.mark.parametrize("name", ["mart_sales_performance", "top_region_growth", "rolling_category_revenue", "check_suite", "orphan_key_report"])
def test_reports_run_without_python(spark, sf_medium, name):
    plan = _plan(getattr(folder_reports, name)(spark, sf_medium))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_title_case_headers_match_snake_case_columns(spark, scratch):
    shared = ["Product Id", "Product Name", "Category", "Unit Price NGN", "Unit Cost Ngn", "Pack Size", "Is Active"]
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(shared)))
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    row = '<c r="A2" t="inlineStr"><is><t>PRD-9</t></is></c><c r="F2"><v>6</v></c>'
    _write_book(os.path.join(folder, "d.xlsx"), f'<row r="1">{header}</row><row r="2">{row}</row>', shared)
    assert [tuple(r) for r in read_workbook_sheet(spark, folder, "Products", PRODUCTS).collect()] == [
        ("PRD-9", None, None, None, None, 6, None)
    ]


def test_types_of_an_undeclared_sheet_are_inferred(spark, scratch):
    # A made-up extra sheet: text, whole numbers, fractions, booleans and a date-styled number.
    shared = ["Zone", "Outlets", "Share", "Active", "Opened"]
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(shared)))
    rows = (
        '<row r="2"><c r="A2" t="inlineStr"><is><t>North</t></is></c><c r="B2"><v>12</v></c><c r="C2"><v>0.25</v></c>'
        '<c r="D2" t="b"><v>1</v></c><c r="E2" s="1"><v>45658</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>South</t></is></c><c r="B3"><v>7</v></c><c r="C3"><v>3</v></c>'
        '<c r="D3" t="b"><v>0</v></c></row>'
    )
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    path = os.path.join(folder, "zones.xlsx")
    _write_book(path, f'<row r="1">{header}</row>{rows}', shared, "Zones")
    with zipfile.ZipFile(path, "a") as book:
        book.writestr(
            "xl/styles.xml",
            f'<styleSheet {_MAIN}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
    from ledgerlake.sources.workbook import infer_sheet_schema, read_all_workbook_sheets

    schema = infer_sheet_schema(spark, folder, "Zones")
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("Zone", "string"), ("Outlets", "bigint"), ("Share", "double"), ("Active", "boolean"), ("Opened", "timestamp_ntz")
    ]
    sheets = read_all_workbook_sheets(spark, folder)
    assert set(sheets) == {"zones"}  # the empty Notes sheet has no header and is skipped
    got = sorted(map(tuple, sheets["zones"].collect()), key=repr)
    assert got == sorted(
        [("North", 12, 0.25, True, dt.datetime(2025, 1, 1)), ("South", 7, 3.0, False, None)], key=repr
    )


def test_missing_value_texts_are_null_only_when_asked(spark, scratch):
    from ledgerlake.sources.workbook import PANDAS_MISSING_TEXTS

    shared = PRODUCTS.fieldNames()
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(shared)))
    row = '<c r="A2" t="inlineStr"><is><t>PRD-7</t></is></c><c r="B2" t="inlineStr"><is><t>N/A</t></is></c>'
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    _write_book(os.path.join(folder, "e.xlsx"), f'<row r="1">{header}</row><row r="2">{row}</row>', shared)
    assert read_workbook_sheet(spark, folder, "Products", PRODUCTS).first()["product_name"] == "N/A"
    assert read_workbook_sheet(spark, folder, "Products", PRODUCTS, PANDAS_MISSING_TEXTS).first()["product_name"] is None
