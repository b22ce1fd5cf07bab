"""Read spreadsheet workbooks (.xlsx) as Spark DataFrames, in parallel across files.

A workbook is a zip of XML parts.  Spark's ``binaryFile`` source reads each
file as one row, and ``mapInPandas`` decodes the sheets inside the
executors, so many workbooks are read by many tasks at once and nothing
passes through the driver.  A single workbook cannot be split; scale comes
from many files.

Cells are typed by the sheet's declared schema rather than inferred: the
first row holds the headers, columns are matched by header name, exactly or
in snake case ("Transaction Id" is ``transaction_id``; their order does not
matter, extra columns are ignored, a missing declared column is an error),
and empty cells are NULL.  Shared and inline strings, booleans,
cached formula values and date serial numbers (1900 and 1904 systems) are
understood.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from decimal import Decimal
from collections.abc import Iterable, Iterator
from typing import IO
from xml.sax.saxutils import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_SHEET_DATA = f"{_MAIN}worksheet/{_MAIN}sheetData"
# Rows and cells as spreadsheet programs write them, without formulas or formatted text.
_PLAIN_HEAD = re.compile(
    rb"""(?:<\?xml version="1.0" encoding="(?i:utf-8)"[^<>]*\?>\s*)?<worksheet """
    rb"""xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"[^<>]*>(?:<(?!!|sheetData)[^<>]*>)*<sheetData>\s*"""
)
_PLAIN = re.compile(
    r"""<row(?: [^<>]*)?>|<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?"""
    r"""(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)</c>)"""
)
# Line ends that a parser changes, characters that it refuses, and escapes other than the common five.
_ODD_TEXT = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ODD_ESCAPE = re.compile("&(?!(?:amp|lt|gt|quot|apos);)")
_QUOTES = {"&quot;": '"', "&apos;": "'"}
_CELL_REF = re.compile(r"([A-Z]+)")

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("texts", T.LongType()),
        T.StructField("booleans", T.LongType()),
        T.StructField("dates", T.LongType()),
        T.StructField("integers", T.LongType()),
        T.StructField("numbers", T.LongType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)


# The texts pandas reads as missing by default (its documented ``na_values``),
# for callers who want cells holding them to load as NULL.
PANDAS_MISSING_TEXTS = frozenset(
    ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
     "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
)


class WorkbookError(ValueError):
    """A workbook or sheet does not match what the reader was asked for."""


def snake_case(header: str) -> str:
    """A sheet header as a column name: "Transaction Id" -> "transaction_id"."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _sheets(book: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether dates use the 1904 system."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    props = workbook.find(f"{_MAIN}workbookPr")
    date1904 = props is not None and props.get("date1904") in ("1", "true")
    sheets = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        sheets.append((sheet.get("name"), part))
    return sheets, date1904


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


# Built-in number formats that show a date or time.
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_QUOTED_OR_BRACKETED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _date_styles(book: zipfile.ZipFile) -> frozenset[int]:
    """Indexes of the cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return frozenset()
    root = ET.fromstring(book.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        code = _QUOTED_OR_BRACKETED.sub("", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "ydhs") or ("m" in code and ":" in code)
    cell_xfs = root.find(f"{_MAIN}cellXfs")
    styles = set()
    if cell_xfs is not None:
        for index, xf in enumerate(cell_xfs.iter(f"{_MAIN}xf")):
            fmt_id = int(xf.get("numFmtId", "0"))
            if fmt_id in _BUILTIN_DATE_FORMATS or custom.get(fmt_id, False):
                styles.add(index)
    return frozenset(styles)


def _pieces(stream: IO[bytes], chunk_bytes: int = 1 << 18) -> Iterator[bytes]:
    """The head of a sheet up to its first row, then some whole rows at a time, then what follows the last."""
    rest, end = b"", b"<row"
    while chunk := stream.read(chunk_bytes):
        rest += chunk
        if end == b"<row" and end in rest:
            at = rest.index(end)
            yield rest[:at]
            rest, end = rest[at:], b"</row>"
        if end == b"</row>" and end in rest:
            at = rest.rindex(end) + len(end)
            yield rest[:at]
            rest = rest[at:]
    yield rest


def _plain_rows(piece: bytes, columns: dict[str, int]) -> list[dict[int, tuple[str, str, str]]] | None:
    """Rows as {column index: (type, style, text)}, if ``piece`` has nothing but plain cells; else None."""
    try:
        text = piece.decode()
    except UnicodeDecodeError:
        return None
    escaped = "&" in text
    if _ODD_TEXT.search(text) or (escaped and _ODD_ESCAPE.search(text)):
        return None
    found, values, inline = _PLAIN.findall(text), text.count("</v>"), text.count("</is>")
    rows = text.count("</row>")
    # Every tag must belong to a row or cell that was found.
    if text.count("<") != len(found) + rows + 3 * values + 5 * inline:
        return None
    out, cells = [], {}
    for letters, style, kind, value, own in found:
        if not letters:
            cells = {}
            out.append(cells)
            continue
        if kind == "inlineStr":
            value = own
        elif not value:
            continue
        index = columns.get(letters)
        if index is None:
            index = columns[letters] = _column_index(letters)
        cells[index] = (kind, style, unescape(value, _QUOTES) if escaped else value)
    return out if len(out) == rows else None


def _parsed_rows(rows: Iterable[ET.Element]) -> Iterator[dict[int, tuple[str, str, str]]]:
    """The same for any row, from its parsed element."""
    for row in rows:
        cells = {}
        position = 0
        for cell in row.iter(f"{_MAIN}c"):
            ref, kind = cell.get("r"), cell.get("t", "")
            index = _column_index(ref) if ref else position
            position = index + 1
            if kind == "inlineStr":
                cells[index] = (kind, "", "".join(t.text or "" for t in cell.iter(f"{_MAIN}t")))
                continue
            value = cell.find(f"{_MAIN}v")
            if value is not None and value.text is not None:
                cells[index] = (kind, cell.get("s", ""), value.text)
        yield cells


def _raw_rows(stream: IO[bytes]) -> Iterator[dict[int, tuple[str, str, str]]]:
    """The rows of a sheet: plain ones by a pattern, and from the first other one on by the XML parser.

    The parser also gets what stands before and after the rows, so it finds a
    sheet that is damaged there.
    """
    builder = ET.TreeBuilder()
    top = builder.start("top", {})
    parser = ET.XMLParser(target=builder)
    columns: dict[str, int] = {}
    plain = None
    for piece in _pieces(stream):
        if plain is None:
            plain = bool(_PLAIN_HEAD.fullmatch(piece))
        elif plain and piece.startswith(b"<row"):
            rows = _plain_rows(piece, columns)
            if rows is not None:
                yield from rows
                continue
            plain = False
        parser.feed(piece)
        rows = top.find(_SHEET_DATA)
        if rows is not None:
            # The last one may not be whole yet.
            ready = rows[:-1]
            del rows[:-1]
            yield from _parsed_rows(ready)
    parser.close()
    yield from _parsed_rows(top.iterfind(f"{_SHEET_DATA}/{_MAIN}row"))


def _rows(
    book: zipfile.ZipFile, part: str, shared: list[str], date_styles: frozenset[int] = frozenset()
) -> Iterator[dict[int, tuple[str, str]]]:
    """Each sheet row as {column index: (cell kind, text)}; streamed, not loaded whole.

    Kinds: ``s`` text, ``n`` number, ``d`` number shown as a date, ``b`` boolean, ``e`` error.
    """
    kinds = {"inlineStr": "s", "str": "s", "e": "e", "b": "b"}
    dated = {str(style) for style in date_styles}
    with book.open(part) as stream:
        for row in _raw_rows(stream):
            yield {
                index: ("s", shared[int(text)])
                if kind == "s"
                else (kinds.get(kind) or ("d" if style in dated else "n"), text)
                for index, (kind, style, text) in row.items()
            }


def _serial_to_datetime(serial: float, date1904: bool) -> dt.datetime:
    millis = round(serial * 86_400_000)
    return (_EPOCH_1904 if date1904 else _EPOCH_1900) + dt.timedelta(milliseconds=millis)


def _convert(cell: tuple[str, str] | None, dtype: T.DataType, date1904: bool, missing: frozenset = frozenset()):
    if cell is None:
        return None
    kind, text = cell
    if kind == "e":
        return None
    if kind == "s" and (text == "" or text in missing):
        return None
    if kind == "d" and isinstance(dtype, T.StringType):
        return _serial_to_datetime(float(text), date1904).isoformat(sep=" ")
    if kind == "d":
        kind = "n"
    if isinstance(dtype, T.StringType):
        if kind == "n":
            number = float(text)
            return str(int(number)) if number.is_integer() and "E" not in text.upper() and "." not in text else text
        if kind == "b":
            return "TRUE" if text == "1" else "FALSE"
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        number = Decimal(text)
        if number != number.to_integral_value():
            raise WorkbookError(f"{text} is not a whole number")
        return int(number)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(text)
    if isinstance(dtype, T.DecimalType):
        return float(text)
    if isinstance(dtype, T.BooleanType):
        if kind in ("b", "n"):
            return float(text) != 0
        return text.strip().upper() in ("TRUE", "1", "YES")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        value = _serial_to_datetime(float(text), date1904) if kind == "n" else pd.Timestamp(text).to_pydatetime()
        return value.date() if isinstance(dtype, T.DateType) else value
    raise WorkbookError(f"unsupported column type {dtype.simpleString()}")


def _convert_column(cells: list, dtype: T.DataType, date1904: bool, missing: frozenset) -> list:
    """``_convert`` for a column; its plainest cells, which are nearly all, are read at once."""

    def other(cell):
        return _convert(cell, dtype, date1904, missing)

    if isinstance(dtype, T.StringType):
        return [c[1] if c and c[0] == "s" and c[1] and c[1] not in missing else other(c) for c in cells]
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return [int(c[1]) if c and c[0] == "n" and c[1].isdecimal() else other(c) for c in cells]
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return [float(c[1]) if c and c[0] == "n" else other(c) for c in cells]
    return [other(c) for c in cells]


def _typed_frame(values_of: list[list], schema: T.StructType) -> pd.DataFrame:
    columns = {}
    for field, values in zip(schema.fields, values_of, strict=True):
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            columns[field.name] = pd.array(values, dtype="Int64")
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            columns[field.name] = pd.array(values, dtype="Float64")
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            columns[field.name] = pd.Series(pd.to_datetime(values), dtype="datetime64[us]")
        else:
            columns[field.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(columns)


def _sheet_frames(
    path: str, content: bytes, sheet_name: str, schema: T.StructType, missing_texts: frozenset = frozenset(), batch_rows: int = 10_000
) -> Iterator[pd.DataFrame]:
    """The typed rows of one sheet of a workbook; nothing if it has no such sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets, date1904 = _sheets(book)
        parts = [part for name, part in sheets if name.lower() == sheet_name.lower()]
        if not parts:
            return
        shared = _shared_strings(book)
        rows = _rows(book, parts[0], shared, _date_styles(book))
        header_cells = next(rows, {})
        header = {}
        for index, (_, text) in sorted(header_cells.items()):
            header.setdefault(text, index)
        for index, (_, text) in sorted(header_cells.items()):
            header.setdefault(snake_case(text), index)
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise WorkbookError(f"{path}: sheet {sheet_name} lacks columns {missing}")
        positions = [header[f.name] for f in schema.fields]
        while batch := list(itertools.islice(rows, batch_rows)):
            columns = [
                _convert_column([cells.get(p) for cells in batch], f.dataType, date1904, missing_texts)
                for p, f in zip(positions, schema.fields)
            ]
            yield _typed_frame(columns, schema)


def _decode_sheet(sheet_name: str, schema: T.StructType, missing_texts: frozenset = frozenset()):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _sheet_frames(path, content, sheet_name, schema, missing_texts)

    return decode


def _try_sheet(sheet_name: str, schema: T.StructType):
    """Decode what can be decoded, and end each file with a row that says how it went."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                file, outcome = path.rpartition("/")[2], "read"
                try:
                    for frame in _sheet_frames(path, content, sheet_name, schema):
                        yield frame.assign(file=file, outcome=None)
                except WorkbookError:
                    outcome = "missing_column"
                except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError):
                    outcome = "unreadable"
                yield _typed_frame([[None]] * len(schema.fields), schema).assign(file=file, outcome=outcome)

    return decode


def _profile_sheet(sheet_name: str):
    """Count the kinds of cell in each column of a sheet, per workbook file."""
    wanted = sheet_name.lower()

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as book:
                    sheets, _ = _sheets(book)
                    parts = [part for name, part in sheets if name.lower() == wanted]
                    if not parts:
                        continue
                    rows = _rows(book, parts[0], _shared_strings(book), _date_styles(book))
                    header = {index: text for index, (_, text) in next(rows, {}).items()}
                    counts = {index: [0, 0, 0, 0, 0] for index in header}
                    for cells in rows:
                        for index, (kind, text) in cells.items():
                            if index not in counts or kind == "e" or (kind == "s" and text == ""):
                                continue
                            if kind == "s":
                                counts[index][0] += 1
                            elif kind == "b":
                                counts[index][1] += 1
                            elif kind == "d":
                                counts[index][2] += 1
                            elif float(text).is_integer():
                                counts[index][3] += 1
                            else:
                                counts[index][4] += 1
                    out.extend((header[i], i, *c) for i, c in counts.items())
            yield pd.DataFrame(out, columns=PROFILE_SCHEMA.fieldNames())

    return profile


def infer_sheet_schema(spark: SparkSession, folder: str, sheet: str) -> T.StructType:
    """Column names and types of a sheet without a declared schema.

    Every file is profiled in its own task; one aggregation over the cell
    kinds (a row per column, so its result is small) picks each column's
    type: text anywhere makes a string; otherwise all dates make a
    timestamp, all booleans a boolean, whole numbers a long and any
    fraction a double.  A column with no values is a string.
    """
    profile = _workbook_files(spark, folder).mapInPandas(_profile_sheet(sheet), PROFILE_SCHEMA)
    columns = (
        profile.groupBy("column")
        .agg(
            F.min("position").alias("position"),
            *[F.sum(c).alias(c) for c in ("texts", "booleans", "dates", "integers", "numbers")],
        )
        .orderBy("position")
        .collect()
    )
    fields = []
    for c in columns:
        values = c["texts"] + c["booleans"] + c["dates"] + c["integers"] + c["numbers"]
        if c["texts"] or values == 0:
            dtype = T.StringType()
        elif c["dates"] == values:
            dtype = T.TimestampNTZType()
        elif c["booleans"] == values:
            dtype = T.BooleanType()
        elif c["integers"] == values:
            dtype = T.LongType()
        elif c["integers"] + c["numbers"] == values:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(c["column"], dtype))
    return T.StructType(fields)


def _list_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                sheets, _ = _sheets(book)
            out.extend((path, name, name.lower()) for name, _ in sheets)
        yield pd.DataFrame(out, columns=["file", "sheet", "table_name"])


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook file, spread over tasks.

    Paths are listed first without reading any content; when there are more
    files than the source packed into partitions, the rows are redistributed
    so that every task decodes a share of the files.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder)
    n_files = files.select("path").count()
    wanted = max(1, min(n_files, spark.sparkContext.defaultParallelism))
    files = files.select("path", "content")
    return files.repartition(wanted, "path") if files.rdd.getNumPartitions() < wanted else files


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)


def _sheet_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                sheets, _ = _sheets(book)
                shared = _shared_strings(book)
                for name, part in sheets:
                    first = next(_rows(book, part, shared), {})
                    out.append((path, name, [text for _, (_, text) in sorted(first.items())]))
        yield pd.DataFrame(out, columns=["file", "sheet", "headers"])


def check_workbook_headers(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Per workbook file and declared sheet: the declared columns it lacks and the extra headers it has.

    Headers match exactly or in snake case, as when the sheet is read.  A
    file whose ``missing_columns`` is not empty would fail the load, so this
    finds it first.  Sheets without a declared schema are not listed.
    """
    declared = spark.createDataFrame(
        [(table, schema.fieldNames()) for table, schema in schemas.items()], "table_name string, declared array<string>"
    )
    headers = _workbook_files(spark, folder).mapInPandas(_sheet_headers, HEADER_SCHEMA)
    headers = headers.withColumn("table_name", F.lower("sheet")).withColumn(
        "names",
        F.transform(
            "headers", lambda h: F.trim(F.regexp_replace(F.lower(F.trim(h)), "[^0-9a-z]+", "_"), F.lit("_"))
        ),
    )
    joined = headers.join(F.broadcast(declared), "table_name", "inner")
    return joined.select(
        "file",
        "sheet",
        "table_name",
        F.array_except("declared", F.array_union("headers", "names")).alias("missing_columns"),
        F.filter(
            "headers",
            lambda h: ~F.array_contains(F.col("declared"), h)
            & ~F.array_contains(F.col("declared"), F.trim(F.regexp_replace(F.lower(F.trim(h)), "[^0-9a-z]+", "_"), F.lit("_"))),
        ).alias("extra_columns"),
    )


def list_workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet of every workbook in ``folder``: file, sheet name, and lower-cased table name."""
    return _workbook_files(spark, folder).mapInPandas(_list_sheets, LISTING_SCHEMA)


def read_workbook_sheet(
    spark: SparkSession,
    folder: str,
    sheet: str,
    schema: T.StructType | None = None,
    missing_texts: frozenset = frozenset(),
) -> DataFrame:
    """The rows of sheet ``sheet`` (matched without case) from every workbook in ``folder``.

    Cells are typed by ``schema``; without one, the types are inferred
    from the cells first (``infer_sheet_schema``).  Empty cells are NULL, and
    so are text cells equal to one of ``missing_texts`` (for example
    ``PANDAS_MISSING_TEXTS``); by default every other text is kept as is.
    """
    if schema is None:
        schema = infer_sheet_schema(spark, folder, sheet)
        if not schema.fields:
            raise WorkbookError(f"no workbook in {folder} has a sheet {sheet} with a header row")
    decoded = _workbook_files(spark, folder).mapInPandas(_decode_sheet(sheet, schema, frozenset(missing_texts)), schema)
    return decoded.select(*[F.col(f.name) for f in schema.fields])


def workbook_names(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each workbook directly in ``folder`` by its file name; no content is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return {r["path"].rpartition("/")[2]: r["path"] for r in files.select("path").collect()}


def try_workbook_sheet(spark: SparkSession, paths: list[str], sheet: str, schema: T.StructType) -> DataFrame:
    """The rows of sheet ``sheet`` of some workbooks, good or bad, each with its ``file``.

    Each file also has one row with an ``outcome`` and no data: ``read``,
    ``unreadable``, or ``missing_column`` if a declared column or the sheet's
    header is not there.  A damaged file may have given rows before its damage
    was met, so rows count only if their file's outcome is ``read``.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    files = files.repartition(min(len(paths), 4 * spark.sparkContext.defaultParallelism), "path")
    both = T.StructType([*schema.fields, T.StructField("file", T.StringType()), T.StructField("outcome", T.StringType())])
    return files.mapInPandas(_try_sheet(sheet, schema), both)


def read_workbook_sheets(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Each named sheet of the workbooks in ``folder`` as a typed DataFrame, keyed by table name."""
    return {table: read_workbook_sheet(spark, folder, table, schema) for table, schema in schemas.items()}


def read_all_workbook_sheets(
    spark: SparkSession, folder: str, schemas: dict[str, T.StructType] | None = None
) -> dict[str, DataFrame]:
    """Every sheet found in the workbooks of ``folder``, keyed by its lower-cased name.

    Sheets with a declared schema in ``schemas`` use it; any other sheet has
    its types inferred; a sheet without even a header row is skipped.  Only
    the distinct sheet names reach the driver.
    """
    schemas = schemas or {}
    names = sorted(r["table_name"] for r in list_workbook_sheets(spark, folder).select("table_name").distinct().collect())
    sheets = {}
    for name in names:
        schema = schemas.get(name) or infer_sheet_schema(spark, folder, name)
        if schema.fields:
            sheets[name] = read_workbook_sheet(spark, folder, name, schema)
    return sheets
