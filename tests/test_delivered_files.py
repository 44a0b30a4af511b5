"""Delivered files, decoded from small ones that the tests write. Their contents are made up."""

import base64
import io
import zipfile
from datetime import date, datetime

from podrisk.operators.weekly import metric_changes
from podrisk.sources.delivered_files import read_snapshot_files, scan_export_files
from podrisk.sources.workbooks import decode_workbooks

WHEN = datetime(2024, 5, 6, 20)


def exports(spark, *contents):
    rows = [(i, f"in/Risk Export 0{i}052024.csv", WHEN, c) for i, c in enumerate(contents)]
    return scan_export_files(spark.createDataFrame(
        rows, "delivery_id long, export_path string, received_at timestamp, content string"))


def test_columns_are_found_by_their_two_header_cells(spark):
    text = ("PnL,Ticker,Desk,Delta,,PnL\r\nDay,,Strategy,,Delta,Day\r\n"
            '1,"BTC, ""C"" 70",Options ,2.5,9,3\r\n\r\n,nan,,n/a,,\r\n')
    rows = exports(spark, text).orderBy("row_no").collect()
    assert [(r.row_no, r.ticker, r.strategy, r.delta, r.pod, r.vega) for r in rows] == [
        (3, 'BTC, "C" 70', "Options ", 2.5, None, None), (5, "nan", None, None, None, None)]


def test_files_without_data_lines_give_no_rows(spark):
    assert exports(spark, "", None, "Delta\n\n", "Delta\n\n\n").count() == 0


def test_snapshot_labels_differ_by_file(spark):
    files = spark.createDataFrame(
        [("a/2024-05-03.csv", "X Delta,Y Delta\n1.5,\n"), ("b/2024-05-03.csv", "Y Delta\n0"),
         ("a/testing.csv", "X Delta\n7"), ("a/2024-02-31.csv", "X Delta\n7")], "path string, content string")
    day = date(2024, 5, 3)
    assert sorted(map(tuple, read_snapshot_files(files).collect()), key=str) == [
        ("a/2024-05-03.csv", day, "X Delta", 1.5), ("a/2024-05-03.csv", day, "Y Delta", None),
        ("b/2024-05-03.csv", day, "Y Delta", 0.0)]


def workbook(rows: str) -> str:
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{links}"><sheets>'
                      '<sheet name="B" r:id="r2"/><sheet name="A" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships>'
                      f'<Relationship Id="r1" Type="{links}/worksheet" Target="worksheets/other.xml"/>'
                      f'<Relationship Id="r2" Type="{links}/worksheet" Target="worksheets/first.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>Ticker</t></si><si><r><t>Q</t></r><r><t>ty</t></r></si></sst>")
        book.writestr("xl/worksheets/first.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
    return base64.b64encode(file.getvalue()).decode()


def test_workbooks_keep_row_order_and_report_damage(spark):
    good = workbook(
        '<row r="7"><c r="A7" t="s"><v>0</v></c><c r="B7" t="s"><v>1</v></c><c r="D7" t="s"><v>1</v></c></row>'
        '<row r="8"><c r="A8" t="inlineStr"><is><t>BTC</t></is></c><c r="B8"><f>1+1</f><v>2</v></c></row>'
        '<row r="10"><c r="C10"><v>5</v></c><c r="D10" t="str"><v>n/a</v></c></row>'
        '<row r="12"><c r="A12" s="1"/><c r="AH12"><v>5</v></c></row>')
    files = spark.createDataFrame([(1, good), (2, good[: len(good) // 8 * 4]), (3, None), (4, workbook(""))],
                                  "file_id long, content string")
    rows = decode_workbooks(files).orderBy("file_id", "row_no").collect()
    assert [(r.row_no, r.ticker, [tuple(c) for c in r.cells]) for r in rows if r.file_id == 1] == [
        (0, "BTC", [("Qty", 2.0), ("Qty.1", None)]),
        (1, None, [("Qty", None), ("Qty.1", None)]),
        (2, None, [("Qty", None), ("Qty.1", None)])]
    assert [(r.file_id, r.row_no) for r in rows if r.error] == [(2, None), (3, None)]
    assert not [r for r in rows if r.file_id == 4]


def test_metric_changes_do_not_bridge_gaps(spark):
    report = spark.createDataFrame(
        [(date(2024, 5, d), label, v) for d, label, v in
         [(1, "A", 1.1), (2, "A", 1.1), (4, "A", 5.0), (8, "A", 2.0), (8, "B", 3.0)]],
        "as_of date, label string, value double")
    got = {(r.as_of.day, r.label): (r.day_change, r.week_change) for r in metric_changes(report).collect()}
    assert got == {(1, "A"): (None, None), (2, "A"): (0.0, None), (4, "A"): (None, None),
                   (8, "A"): (None, 0.9), (8, "B"): (None, None)}
