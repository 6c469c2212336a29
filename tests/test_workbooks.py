"""Workbooks and header reports made up for the tests."""

import io
import zipfile

import pandas as pd
import pytest
from vitrina.operators.sinks import GrowingTable
from vitrina.sources import workbooks
from vitrina.sources.archives import _unpack
from vitrina.sources.workbooks import SheetLayout, decode_workbook, sheet_positional, workbook_cells, write_sheet_tables

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows: str, formats: str = "", styles: str = "", properties: str = "", shared: str = "") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                       f'{properties}<sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                  '<Relationship Id="a" Target="worksheets/one.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f"<styleSheet {MAIN}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        zf.writestr("xl/worksheets/one.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


@pytest.mark.parametrize("number, shown", [("1", "1900-01-01"), ("59", "1900-02-28"), ("61", "1900-03-01"), ("46204", "2026-07-01"), ("46204.5", "2026-07-01 12:00:00"),
                                           ("0", "0"), ("-3", "-3"), ("9999999", "9999999")])
def test_date_cells(number, shown):
    page = workbook(f'<row r="1"><c r="A1" s="1"><v>{number}</v></c><c r="C1" s="0"><v>{number}</v></c></row>', styles='<xf numFmtId="0"/><xf numFmtId="14"/>')
    assert list(decode_workbook(page)) == [("S", 1, [shown, None, number])]


@pytest.mark.parametrize("code, is_date", [("dd.mm.yyyy", True), ("[$-419]d mmm;@", True), ("yyyy", True), ("General", False), ('0.0" day"', False),
                                           (r"0\d", False), ("[Red]0.00", False), ("# ##0", False)])
def test_custom_formats(code, is_date):
    code = code.replace('"', "&quot;")
    page = workbook('<row><c s="0"><v>46204</v></c></row>', f'<numFmt numFmtId="170" formatCode="{code}"/>', '<xf numFmtId="170"/>')
    assert list(decode_workbook(page)) == [("S", 1, ["2026-07-01" if is_date else "46204"])]


def test_sheets_are_read_in_pieces(monkeypatch):
    """However a sheet's text is cut while it is read, its rows come out whole, and none is held after that."""
    monkeypatch.setattr(workbooks, "BYTES_AT_ONCE", 7)
    rows = "".join(f'\n<row r="{2 * i}"><c r="B{2 * i}"><v>{i}</v></c> <c t="inlineStr"><is><r><t>a</t></r><r><t>é{i}</t></r></is></c></row>' for i in range(1, 9))
    assert list(decode_workbook(workbook(rows + "<row/>"))) == [("S", 2 * i, [None, str(i), f"aé{i}"]) for i in range(1, 9)]


SHARED = "<si><t>a &amp; b</t></si><si><t xml:space='preserve'> c </t></si><si><t/></si>".replace("'", '"')
CELLS = ['<c r="A{r}" t="s"><v>0</v></c>', '<c r="B{r}" s="1"><v>46204</v></c>', '<c r="C{r}" s="0"/>', '<c r="D{r}" t="b"><v>1</v></c>', '<c r="F{r}" t="s"><v>2</v></c>',
         '<c r="Z{r}"><f>1+1</f><v>2</v></c>', '<c r="AA{r}" t="inlineStr"><is><t>x&#13;&lt;é</t></is></c>', '<c r="AB{r}" t="inlineStr"><is><t></t></is></c>', '<c r="ABC{r}" t="s" s="1"><v>1</v></c>', '<c r="ABD{r}"><v></v></c>']


def common_rows(first: int, last: int) -> str:
    return "".join(f'<row r="{r}" spans="1:9">' + "".join(CELLS[r % 4:]).format(r=r) + "</row>" for r in range(first, last)) + f'<row r="{last}"/>'


def test_common_sheets_are_decoded_without_an_element_for_every_cell(monkeypatch):
    page = workbook(common_rows(1, 120), styles='<xf numFmtId="0"/><xf numFmtId="14"/>', shared=SHARED)
    monkeypatch.setattr(workbooks, "_children", None)
    rows = list(decode_workbook(page))
    assert [r[1] for r in rows] == list(range(1, 120))
    cells = rows[3][2]
    assert len(cells) == 732 and {i: c for i, c in enumerate(cells) if c is not None} == {0: "a & b", 1: "2026-07-01", 3: "TRUE", 5: "", 25: "2", 26: "x\r<é", 27: "", 730: " c "}


@pytest.mark.parametrize("uncommon", ["<!-- </row> -->", '<row r="200"><c t="s"><v>0</v></c></row>', '<row r="200"><c r="A200" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c></row>',
                                      '<row r="200"><c r="B200"><v>1</v></c><c r="A200"><v>2</v></c></row>', '<row><c r="A200"><v>1</v></c></row>'])
@pytest.mark.parametrize("size", [1000, 1 << 20])
def test_other_forms_give_the_same_rows(monkeypatch, uncommon, size):
    monkeypatch.setattr(workbooks, "BYTES_AT_ONCE", size)
    styles = '<xf numFmtId="0"/><xf numFmtId="14"/>'
    common = list(decode_workbook(workbook(common_rows(1, 199), styles=styles, shared=SHARED)))
    mixed = list(decode_workbook(workbook(common_rows(1, 199) + uncommon, styles=styles, shared=SHARED + "<si><r><t>r</t></r></si>")))
    assert mixed[:198] == common and len(mixed) == 198 + ("<c" in uncommon)


def test_days_counted_from_1904():
    page = workbook('<row><c s="0"><v>44742</v></c></row>', styles='<xf numFmtId="14"/>', properties='<workbookPr date1904="1"/>')
    assert list(decode_workbook(page)) == [("S", 1, ["2026-07-01"])]


def test_sheets_by_position(spark):
    text = lambda *cells: "<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells) + "</row>"
    page = workbook(text("Title") + text("ID", "When") + text("1", "1.7.2026", "more") + text("") + text("ID", "When") + text("2", ""))
    cells = workbook_cells(spark.createDataFrame([("f.xlsx", bytearray(page)), ("g.xlsx", bytearray(page))], "path string, content binary"))
    rows = sheet_positional(cells, [SheetLayout("S", "fees", 3, ("id", "due_date", "note"))], "ID").orderBy("file", "row_no").collect()
    assert [(r.file, r.row_no, r.table, r.record) for r in rows[:2]] == [
        ("f.xlsx", 3, "fees", {"id": "1", "due_date": "2026-07-01", "note": "more"}), ("f.xlsx", 6, "fees", {"id": "2", "due_date": None, "note": None})]
    assert len(rows) == 4


def test_one_table_per_sheet(spark, tmp_path):
    layouts = [SheetLayout("S", "fees", 2, ("id", "due_date", "note")), SheetLayout("T", "rest", 1, ("id", "cost"))]
    cells = spark.createDataFrame([("f", "S", 1, ["Title"]), ("f", "S", 2, ["1", "1.7.2026", "", "more"]), ("f", "S", 3, ["2"]), ("f", "T", 1, ["3", "1.7.2026"])], workbooks.CELL_TABLE)
    tables = write_sheet_tables(sheet_positional(cells, layouts, "ID", named=False), layouts, str(tmp_path))
    assert tables["fees"].columns == ["file", "row_no", "id", "due_date", "note"]
    assert sorted(map(tuple, tables["fees"].collect()), key=str) == [("f", 2, "1", "2026-07-01", None), ("f", 3, "2", None, None)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rest")).collect()] == [("f", 1, "3", "1.7.2026")]


def test_unpacked_members_are_passed_on_early():
    text = b"x" * (5 << 20)
    members = pd.DataFrame([("p", "a.zip", f"{i}.csv", zipfile.ZIP_STORED, text) for i in range(5)], columns=["path", "archive", "member", "method", "packed"])
    frames = list(_unpack(iter([members])))
    assert [len(f) for f in frames] == [2, 2, 1] and [m for f in frames for m in f["member"]] == list(members["member"])


def test_growing_table_in_any_order(spark, tmp_path):
    old, new = spark.createDataFrame([(1, "x")], "a int, b string"), spark.createDataFrame([("2", "7"), ("no", "8")], "a string, c string")
    for name, loads in (("one", [("old", old), ("new", new), ("old", old)]), ("two", [("new", new), ("old", old)])):
        table = GrowingTable(spark, str(tmp_path / name))
        assert table.read() is None
        for load, batch in loads:
            table.append(batch, load, {"a": "bigint", "c": "int"})
        assert table.columns() == {"a": "bigint", "b": "string", "c": "int"}
        assert sorted(map(str, table.read().select("a", "b", "c").collect())) == sorted(["Row(a=1, b='x', c=None)", "Row(a=2, b=None, c=7)", "Row(a=None, b=None, c=8)"])
    table.append(spark.createDataFrame([(3, 4)], "a int, d int"), "later", frozen=True)
    assert "d" not in table.read().columns and table.read().count() == 4
