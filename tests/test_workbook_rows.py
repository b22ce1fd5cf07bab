"""Sheet rows are the same whether a pattern or the XML parser reads them."""

from __future__ import annotations

import io
import zipfile

import pytest

from ledgerlake.sources import workbook

HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    "<cols><col min=\"1\"/></cols><sheetData>"
)
PLAIN = (
    '<row r="1" spans="1:9"><c r="A1" t="s"><v>1</v></c><c r="C1" s="1"><v>45000.5</v></c><c r="D1" s="2"/></row>'
    '<row r="2"><c r="B2" t="inlineStr"><is><t xml:space="preserve"> a &lt;b&gt; &amp;amp; </t></is></c>'
    '<c r="AA2" t="b"><v>1</v></c><c r="AB2" t="e"><v>#N/A</v></c><c r="AC2" t="inlineStr"><is><t></t></is></c></row>'
)
PLAIN_ROWS = [
    {0: ("s", "two"), 2: ("d", "45000.5")},
    {1: ("s", " a <b> &amp; "), 26: ("b", "1"), 27: ("e", "#N/A"), 28: ("s", "")},
]


def _read(rows: str, tail: str = "</sheetData><pageMargins/></worksheet>") -> list[dict]:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("sheet", HEAD + rows + tail)
    with zipfile.ZipFile(out) as book:
        return list(workbook._rows(book, "sheet", ["one", "two"], frozenset([1])))


def test_plain_rows_are_read_without_the_parser():
    raw = workbook._plain_rows(PLAIN.encode(), {})
    assert [sorted(row) for row in raw] == [sorted(row) for row in PLAIN_ROWS]
    assert _read(PLAIN) == PLAIN_ROWS


# Made-up rows that the pattern must leave to the parser.
@pytest.mark.parametrize(
    "odd, expected",
    [
        ('<row><c><v>7</v></c><c t="str"><f>A1</f><v>x</v></c></row>', {0: ("n", "7"), 1: ("s", "x")}),
        ('<row r="3"><c r="A3" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c></row>', {0: ("s", "ab")}),
        ('<row r="3"><c r="A3" t="inlineStr"><is><t>a&#10;b\r\nc</t></is></c></row>', {0: ("s", "a\nb\nc")}),
        ('<row r="3"><c r="A3" t="str"><v><![CDATA[</row>]]></v></c></row>', {0: ("s", "</row>")}),
        ('<row r="3"/>', {}),
    ],
)
def test_other_rows_are_parsed(odd, expected):
    assert workbook._plain_rows(odd.encode(), {}) is None
    assert _read(PLAIN + odd + PLAIN) == [*PLAIN_ROWS, expected, *PLAIN_ROWS]


def test_damaged_sheet_is_an_error():
    for rows, tail in ((PLAIN, ""), (PLAIN + '<row r="3"><c r="A3"></row>', "</sheetData></worksheet>")):
        with pytest.raises(workbook.ET.ParseError):
            _read(rows, tail)


def test_rows_split_over_chunks_stay_whole():
    sheet = HEAD + PLAIN * 3 + "</sheetData></worksheet>"
    for size in (1, 7, 50, 400):
        pieces = list(workbook._pieces(io.BytesIO(sheet.encode()), size))
        assert b"".join(pieces) == sheet.encode()
        assert all(p.startswith(b"<row") and p.endswith(b"</row>") for p in pieces[1:-1])
