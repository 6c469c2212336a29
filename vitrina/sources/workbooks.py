"""Spreadsheet workbooks as a cell table, and the sheet layouts the reports use.

A workbook (XLSX: a ZIP of XML parts) is decoded in a Python worker, piece by piece, so a large sheet needs
no more memory than a small one; only the workbook's shared texts are held. Sheets written in the common form
are decoded column-wise, all cells of a piece at once; others element by element. What follows is
Spark: one row per (file, sheet, row) with the row's cells as ``array<string>``, then header detection,
multi-row headers and positional layouts as DataFrame operations.

A number whose cell shows it as a date becomes that date (``yyyy-MM-dd``, with a time only if it has one).
Other numbers keep the digits that the file holds.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
MAIN = f"{{{NS['m']}}}"
ROW, CELL, VALUE = (f"{MAIN}{tag}" for tag in ("row", "c", "v"))

CELL_TABLE = "file string, sheet string, row_no int, cells array<string>"
CELL_TYPES = {"file": pa.string(), "sheet": pa.string(), "row_no": pa.int32(), "cells": pa.list_(pa.string())}
ROWS_AT_ONCE = 5000
BYTES_AT_ONCE = 1 << 20

#: Built-in number formats that show a date, with or without a time.
DATE_FORMATS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}
#: Parts of a number format that show no digits of the value: quoted or escaped text, colours and conditions.
FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')
LAST_DAY = 2958465


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el: ET.Element) -> str:
    return "".join(t.text or "" for t in el.iter(f"{MAIN}t"))


def _children(part: IO[bytes], parent: str) -> Iterator[ET.Element]:
    """Yield the children of one element of an XML part; those that were yielded are let go as reading goes on."""
    builder, holder = ET.TreeBuilder(), None
    top = builder.start("part", {})
    parser = ET.XMLParser(target=builder)
    while chunk := part.read(BYTES_AT_ONCE):
        parser.feed(chunk)
        holder = top.find(parent) if holder is None else holder
        if holder is not None:
            # The last child may not be complete yet.
            yield from holder[:-1]
            del holder[:-1]
    parser.close()
    yield from () if holder is None else holder


def _date_styles(styles: ET.Element) -> set[str]:
    """Cell styles whose number format shows a date."""
    custom = {f.get("numFmtId"): FORMAT_TEXT.sub("", f.get("formatCode", "")).lower() for f in styles.iter(f"{MAIN}numFmt")}
    dates = {i for i, code in custom.items() if "general" not in code and ("d" in code or "y" in code)}
    formats = styles.find("m:cellXfs", NS)
    return {str(i) for i, xf in enumerate(() if formats is None else formats)
            if (n := xf.get("numFmtId", "0")) in dates or (n not in custom and int(n) in DATE_FORMATS)}


def _as_date(number: str, from_1904: bool) -> str:
    """A day number as a date; numbers that no calendar day has stay as they are."""
    days = float(number) + 1462 * from_1904
    if not 1 <= days < LAST_DAY + 1:
        return number
    # Day 60 is 29 February 1900, which never was; the days before it count from one day later.
    moment = dt.datetime(1899, 12, 30 + (days < 60)) + dt.timedelta(seconds=round(days * 86400))
    return moment.strftime("%Y-%m-%d" if moment.time() == dt.time() else "%Y-%m-%d %H:%M:%S")


class UncommonForm(ValueError):
    """XML that is read element by element: with prefixes, comments, rich text, cells without an address and so on."""


def _pieces(part: IO[bytes], parent: bytes, child: bytes) -> Iterator[bytes]:
    """Yield what stands inside one element of an XML part in pieces of whole children."""
    text, inside = b"", False
    while chunk := part.read(BYTES_AT_ONCE):
        text += chunk
        if not inside and (start := re.search(rb"<%s(?: [^>]*)?>" % parent, text)):
            head = text[:start.end()]
            encoding = re.search(rb"""encoding=["']([^"']*)""", head)
            if f'xmlns="{NS["m"]}"'.encode() not in head or b"<!" in head or head.endswith(b"/>") or (encoding and encoding[1].lower() != b"utf-8"):
                raise UncommonForm
            text, inside = text[start.end():], True
        if inside:
            end = text.find(b"</%s>" % parent)
            whole = text.rfind(b"</%s>" % child, 0, end if end >= 0 else len(text)) + len(child) + 3
            if whole > len(child) + 2:
                yield text[:whole]
                text = text[whole:]
            if end >= 0:
                return
    raise UncommonForm


def _slices(xml: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The texts between ascending positions."""
    if not len(starts):
        return pa.array([], pa.string())
    bounds = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(xml)).take(pa.array(np.arange(0, len(bounds), 2)))


def _tag_kinds() -> np.ndarray:
    """The kind of a tag by the first two letters in it; zero for tags that the common form doesn't have."""
    kinds = np.zeros((256, 256), np.uint8)
    kinds[ord("/")] = OTHER
    for name, kind in (("ro", ROWS), ("c", CELLS), ("v", VALUES), ("t", TEXTS), ("si", ITEMS), ("is", OTHER), ("f", OTHER)):
        for second in name[1:] or " >/":
            kinds[ord(name[0]), ord(second)] = kind
    return kinds.ravel()


OTHER, ROWS, CELLS, VALUES, TEXTS, ITEMS = range(1, 7)
TAG_KINDS = _tag_kinds()


class _Tags:
    """Where the tags of a piece of XML begin and end, and the kind of each."""

    def __init__(self, xml: bytes):
        self.xml, self.data = xml, np.frombuffer(xml, np.uint8)
        self.opens, self.closes = (np.flatnonzero(self.data == ord(c)) for c in "<>")
        if len(self.opens) != len(self.closes) or (self.opens > self.closes).any() or (self.closes[:-1] > self.opens[1:]).any():
            raise UncommonForm
        self.kinds = TAG_KINDS[self.data[self.opens + 1].astype(np.uint16) << 8 | self.data[self.opens + 2]]
        if not self.kinds.all():
            raise UncommonForm

    def texts(self, at: np.ndarray) -> pa.StringArray:
        """The text that follows each of these tags, up to the next tag."""
        starts, ends = self.closes[at] + 1, self.opens[at + 1]
        if ((self.data[starts - 2] == ord("/")) & (starts < ends)).any():
            raise UncommonForm
        found = _slices(self.xml, starts, ends)
        found.validate(full=True)
        if b"&" in self.xml or b"\r" in self.xml:
            found = _replaced(found, pc.match_substring_regex(found, "[&\r]"), lambda text: ET.fromstring(f"<t>{text}</t>").text)
        return found


def _replaced(texts: pa.StringArray, where: pa.BooleanArray, change) -> pa.StringArray:
    """Texts with some of them changed; equal ones are changed once."""
    chosen = texts.filter(where).dictionary_encode()
    changed = pa.array([change(text) for text in chosen.dictionary.to_pylist()], pa.string())
    return pc.replace_with_mask(texts, where, changed.take(chosen.indices))


def _shared_texts(xml: bytes) -> pa.StringArray:
    tags = _Tags(xml)
    items, texts = np.flatnonzero(tags.kinds == ITEMS), np.flatnonzero(tags.kinds == TEXTS)
    if len(items) != len(texts) or (items + 1 != texts).any():
        raise UncommonForm
    return tags.texts(texts)


class _Book(NamedTuple):
    """What the cells of a workbook refer to."""

    shared: pa.StringArray
    date_styles: set[str]
    from_1904: bool

    def rows(self, xml: bytes) -> tuple[pa.Array, pa.Array]:
        """Numbers and cells of the rows in a piece of a sheet."""
        tags = _Tags(xml)
        is_row, is_cell, is_text = (tags.kinds == kind for kind in (ROWS, CELLS, TEXTS))
        rows, cells, filled = np.flatnonzero(is_row), np.flatnonzero(is_cell), np.flatnonzero(is_text | (tags.kinds == VALUES))
        number = pc.struct_field(pc.extract_regex(_slices(xml, tags.opens[rows], tags.closes[rows]), r'^<row (?:.* )?r="(?P<r>[0-9]+)"'), "r")
        row, owner = np.cumsum(is_row)[cells] - 1, np.cumsum(is_cell)[filled] - 1
        if number.null_count or (row < 0).any() or (owner < 0).any() or (np.diff(owner) < 1).any():
            raise UncommonForm
        if not len(cells):
            return pa.array([], pa.int32()), pa.array([], pa.list_(pa.string()))

        # A cell's address is its column's letters and its row's number: <c r="AB12" s="1" t="s">.
        start, close = tags.opens[cells], tags.closes[cells]
        letters = [tags.data[np.minimum(start + 6 + i, close)].astype(np.int64) - 64 for i in range(3)]
        two = letters[1] > 0
        three = two & (letters[2] > 0)
        column = np.where(two, letters[0] * 26 + letters[1], letters[0])
        column = np.where(three, column * 26 + letters[2], column) - 1
        quote = np.minimum(start + 7 + two + three + pc.binary_length(number).to_numpy()[row], close)
        addressed = (tags.data[quote] == ord('"')) & (letters[0] > 0) & (letters[0] < 27)
        for i, c in enumerate(' r="', 2):
            addressed &= tags.data[np.minimum(start + i, close)] == ord(c)
        if not addressed.all() or ((np.diff(row) == 0) & (np.diff(column) < 1)).any():
            raise UncommonForm

        # Few forms of the other attributes occur.
        forms = _slices(xml, quote + 1, close).dictionary_encode()
        attributes = [dict(re.findall(r'([\w:]+)="([^"]*)"', form)) for form in forms.dictionary.to_pylist()]
        form = forms.indices.to_numpy()[owner]
        kinds = [a.get("t", "n") for a in attributes]

        def of(wanted) -> np.ndarray:
            return np.array(wanted, bool)[form]

        inline, shared = of([k == "inlineStr" for k in kinds]), of([k == "s" for k in kinds])
        all_inline = np.array([k == "inlineStr" for k in kinds])[forms.indices.to_numpy()].sum()
        if (inline != is_text[filled]).any() or all_inline != inline.sum():
            raise UncommonForm
        values = tags.texts(filled)
        values = pc.if_else(pc.or_(pa.array(inline), pc.not_equal(values, "")), values, None)
        if shared.any():
            places = pc.if_else(pa.array(shared), values, None).cast(pa.int32())
            values = pc.if_else(pa.array(shared), self.shared.take(places), values)
        for wanted, change in (([k == "b" for k in kinds], lambda v: "TRUE" if v == "1" else "FALSE"),
                               ([k == "n" and a.get("s") in self.date_styles for k, a in zip(kinds, attributes)], lambda v: _as_date(v, self.from_1904))):
            if any(wanted):
                values = _replaced(values, pc.and_(pa.array(of(wanted)), values.is_valid()), change)

        last = np.flatnonzero(np.append(np.diff(row) > 0, True))
        offsets = np.concatenate([[0], np.cumsum(column[last] + 1)])
        place = np.full(offsets[-1], -1)
        place[(np.repeat(offsets[:-1], np.diff(last, prepend=-1)) + column)[owner]] = np.arange(len(owner))
        return (number.cast(pa.int32()).take(pa.array(row[last])),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.take(pa.array(place, mask=place < 0))))

    def rows_by_element(self, part: IO[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """Numbers and cells of a sheet's rows, whatever form its XML has."""
        shared, places, row_no = self.shared.to_pylist(), {}, 0

        def value_of(c: ET.Element) -> str | None:
            kind = c.get("t", "n")
            if kind == "inlineStr":
                return _text(c)
            text = c.findtext(VALUE)
            if not text:
                return None
            if kind == "s":
                return shared[int(text)]
            if kind == "b":
                return "TRUE" if text == "1" else "FALSE"
            return _as_date(text, self.from_1904) if kind == "n" and c.get("s") in self.date_styles else text

        for el in _children(part, f"{MAIN}worksheet/{MAIN}sheetData"):
            if el.tag != ROW:
                continue
            row_no, values = int(el.get("r", row_no + 1)), []
            for c in el:
                if c.tag != CELL:
                    continue
                if ref := c.get("r"):
                    letters = ref.rstrip("0123456789")
                    if letters not in places:
                        places[letters] = _column_index(letters)
                    if places[letters] > len(values):
                        values += [None] * (places[letters] - len(values))
                values.append(value_of(c))
            if values:
                yield row_no, values


def _read_shared(zf: zipfile.ZipFile, name: str) -> pa.StringArray:
    try:
        with zf.open(name) as part:
            found = [_shared_texts(piece) for piece in _pieces(part, b"sst", b"si")]
        return pa.concat_arrays(found) if found else pa.array([], pa.string())
    except UncommonForm:
        with zf.open(name) as part:
            return pa.array([_text(el) for el in _children(part, f"{MAIN}sst") if el.tag == f"{MAIN}si"], pa.string())


def _sheet_rows(zf: zipfile.ZipFile, name: str, book: _Book) -> Iterator[tuple[pa.Array, pa.Array]]:
    done = 0
    try:
        with zf.open(name) as part:
            for piece in _pieces(part, b"sheetData", b"row"):
                numbers, cells = book.rows(piece)
                yield numbers, cells
                done += len(numbers)
    except UncommonForm:
        with zf.open(name) as part:
            rest = islice(book.rows_by_element(part), done, None)
            while rows := list(islice(rest, ROWS_AT_ONCE)):
                numbers, cells = zip(*rows)
                yield pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))


def _decode_sheets(content: bytes) -> Iterator[tuple[str, pa.Array, pa.Array]]:
    """Yield (sheet name, row numbers, cells) for pieces of every sheet of one XLSX file."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared, rels, dates = pa.array([], pa.string()), {}, set()
        if "xl/sharedStrings.xml" in names:
            shared = _read_shared(zf, "xl/sharedStrings.xml")
        if "xl/styles.xml" in names:
            dates = _date_styles(ET.fromstring(zf.read("xl/styles.xml")))
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall(f"{REL_NS}Relationship"):
                rels[rel.get("Id")] = rel.get("Target")
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        properties = book.find("m:workbookPr", NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        for sheet in book.find("m:sheets", NS).findall("m:sheet", NS):
            target = rels.get(sheet.get(f"{{{NS['r']}}}id"), "")
            part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            if part in names:
                for numbers, cells in _sheet_rows(zf, part, _Book(shared, dates, from_1904)):
                    yield sheet.get("name"), numbers, cells


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Yield (sheet name, row number, cells) of every sheet of one XLSX file."""
    for sheet, numbers, cells in _decode_sheets(content):
        for row_no, values in zip(numbers.to_pylist(), cells.to_pylist()):
            yield sheet, row_no, values


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(CELL_TYPES)
    for batch in batches:
        found, rows = [], 0
        for path, content in zip(batch.column("path"), batch.column("content")):
            for sheet, numbers, cells in _decode_sheets(content.as_py()):
                found.append(pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(path.as_py(), pa.string()), len(numbers)), pa.repeat(sheet, len(numbers)), numbers, cells], schema=schema))
                rows += len(numbers)
                if rows >= ROWS_AT_ONCE:
                    yield pa.concat_batches(found)
                    found, rows = [], 0
        if found:
            yield pa.concat_batches(found)


def workbook_files(spark: SparkSession, paths) -> DataFrame:
    """One row per workbook: path and content."""
    return spark.read.format("binaryFile").load(paths).select("path", "content")


def workbook_cells(files: DataFrame) -> DataFrame:
    """The cell table of workbooks that are given as rows of path and content.

    Store it before using it more than once: every use decodes the workbooks again.
    """
    return files.select("path", "content").mapInArrow(_decode_batches, CELL_TABLE)


def scan_workbooks(spark: SparkSession, paths, sheets=None) -> DataFrame:
    """Decode many workbooks into one cell table; rows without a truthy cell drop."""
    return filled_rows(workbook_cells(workbook_files(spark, paths)), sheets)


def filled_rows(cells: DataFrame, sheets=None) -> DataFrame:
    if sheets:
        cells = cells.filter(F.col("sheet").isin(*sheets))
    truthy = F.exists("cells", lambda c: c.isNotNull() & (F.trim(c) != "") & (c != "0") & (F.upper(c) != "FALSE"))
    return cells.filter(truthy)


def _unique(names):
    return F.transform(names, lambda h, i: F.when(F.array_position(F.slice(names, 1, i), h) > 0,
                                                   F.concat(h, F.lit("_"), i.cast("string"))).otherwise(h))


def _as_records(data: DataFrame, names_col: str) -> DataFrame:
    names = F.transform(names_col, lambda h, i: F.coalesce(F.trim(h), F.concat(F.lit("_c"), i.cast("string"))))
    values = F.transform(names_col, lambda h, i: F.get(F.col("cells"), i))
    return data.withColumn("record", F.map_from_arrays(_unique(names), values))


def records_by_header(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Rows below a fixed header row as records (a name -> text map)."""
    heads = cells.filter(F.col("row_no") == header_row).select("file", "sheet", F.col("cells").alias("header"))
    data = cells.filter(F.col("row_no") > header_row).join(heads, ["file", "sheet"], "inner")
    return _as_records(data, "header").select("file", "sheet", "row_no", "record")


def sheet_detect_header(cells: DataFrame, min_cells: int = 3) -> DataFrame:
    """Header = first row with at least ``min_cells`` non-empty cells, else the first row."""
    filled = F.size(F.filter("cells", lambda c: c.isNotNull() & (F.trim(c) != "")))
    heads = (cells.withColumn("_filled", filled)
             .groupBy("file", "sheet")
             .agg(F.min(F.when(F.col("_filled") >= min_cells, F.col("row_no"))).alias("_wide"),
                  F.min("row_no").alias("_first"))
             .withColumn("header_no", F.coalesce("_wide", "_first")))
    header = (cells.join(heads, ["file", "sheet"]).filter(F.col("row_no") == F.col("header_no"))
              .select("file", "sheet", "header_no", F.col("cells").alias("header")))
    data = (cells.join(header, ["file", "sheet"]).filter(F.col("row_no") > F.col("header_no"))
            .filter(F.exists("cells", lambda c: c.isNotNull() & (F.trim(c) != ""))))
    return _as_records(data, "header").select("file", "sheet", "row_no", "record")


def sheet_multirow_header(cells: DataFrame, header_rows=(1, 2, 3), first_row: int | None = None) -> DataFrame:
    """Column names from up to three header rows.

    The top header is filled rightwards over blanks; the sub-headers are
    appended with '_' (blank ones are omitted). Data starts at ``first_row``
    (default: the row after the last header row).
    """
    first_row = first_row or max(header_rows) + 1
    parts = []
    for level, row in enumerate(header_rows):
        parts.append(cells.filter(F.col("row_no") == row)
                     .select("file", "sheet", F.posexplode("cells").alias("col", f"h{level}")))
    grid = parts[0]
    for p in parts[1:]:
        grid = grid.join(p, ["file", "sheet", "col"], "full_outer")
    blank = [F.when(F.trim(F.col(f"h{i}")) != "", F.col(f"h{i}")) for i in range(len(header_rows))]
    grid = grid.select("file", "sheet", "col", *[b.alias(f"h{i}") for i, b in enumerate(blank)])
    fill = F.last("h0", ignorenulls=True).over(
        Window.partitionBy("file", "sheet").orderBy("col").rowsBetween(Window.unboundedPreceding, 0))
    grid = grid.withColumn("h0", fill)
    name = F.concat_ws("_", *[F.col(f"h{i}") for i in range(len(header_rows))])
    names = (grid.groupBy("file", "sheet")
             .agg(F.sort_array(F.collect_list(F.struct("col", F.when(name != "", name).alias("name")))).alias("n"))
             .select("file", "sheet", F.transform("n", lambda x: x["name"]).alias("names")))
    data = cells.filter(F.col("row_no") >= first_row).join(names, ["file", "sheet"], "inner")
    return _as_records(data, "names").select("file", "sheet", "row_no", "record")


def reorder_day_month_year(c):
    """'dd.mm.yyyy' text to ISO 'yyyy-mm-dd'; other text unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"),
                  F.date_format(F.try_to_date(col, "d.M.yyyy"), "yyyy-MM-dd")).otherwise(col)


class SheetLayout(NamedTuple):
    """Where a sheet's data begins, what its columns are called and which table they fill."""

    sheet: str
    table: str
    first_row: int
    fields: tuple[str, ...]


def sheet_positional(cells: DataFrame, layouts: list[SheetLayout], header_start: str, named: bool = True) -> DataFrame:
    """Rows of sheets whose columns are known by position: file, sheet, row_no, table and record.

    All sheets are split in one pass. Rows above a sheet's first row, blank rows and rows that repeat its
    header (their first cell is ``header_start``) drop, as do cells beyond the layout. Day.month.year text in
    fields with date in their name is reordered to ISO; empty cells are null. Without ``named`` the rows keep
    their cells as they are instead of the record, which is how ``write_sheet_tables`` takes them.
    """
    def known(values: dict) -> Column:
        return F.create_map(*[F.lit(v) for item in values.items() for v in item])[F.col("sheet")]

    first = known({s.sheet: s.first_row for s in layouts})
    filled = F.exists("cells", lambda c: c != "")
    rows = cells.where((F.col("row_no") >= first) & filled & ~F.coalesce(F.get("cells", F.lit(0)) == header_start, F.lit(False)))
    rows = rows.withColumn("table", known({s.sheet: s.table for s in layouts}))
    if not named:
        return rows.select("file", "sheet", "row_no", "table", "cells")
    fields = known({s.sheet: F.array(*[F.lit(name) for name in s.fields]) for s in layouts})

    def value(name: Column, i: Column) -> Column:
        text = _filled_cell(i)
        return F.when(name.contains("date"), reorder_day_month_year(text)).otherwise(text)

    return rows.withColumn("fields", fields).select("file", "sheet", "row_no", "table", F.map_from_arrays("fields", F.transform("fields", value)).alias("record"))


def _filled_cell(i: Column) -> Column:
    cell = F.get("cells", i)
    return F.when(cell != "", cell)


def write_sheet_tables(rows: DataFrame, layouts: list[SheetLayout], out_dir: str) -> dict[str, DataFrame]:
    """Write one table per sheet, ``<out_dir>/<table>``, with the file and all fields of its layout as columns.

    ``rows`` are those of ``sheet_positional`` without names, best stored by table, as each table is read on its
    own. Returns the written tables.
    """
    written = {}
    for layout in layouts:
        fields = [(reorder_day_month_year(cell) if "date" in name else cell).alias(name)
                  for name, cell in ((name, _filled_cell(F.lit(i))) for i, name in enumerate(layout.fields))]
        table = rows.where(F.col("table") == layout.table).select("file", "row_no", *fields)
        table.write.mode("overwrite").parquet(f"{out_dir}/{layout.table}")
        written[layout.table] = rows.sparkSession.read.schema(table.schema).parquet(f"{out_dir}/{layout.table}")
    return written
