import subprocess
import sys
from datetime import datetime, time

import pytest
from pyspark import cloudpickle

from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries.cells import scan_workbook_cells
from cryoledger.sources import xlsx
from cryoledger.sources.workbooks import decode_workbooks, extract_sheet_records
from tests.support.tables import to_multiset, write_bank
from tests.support.workbooks import RawCell, make_workbook

# Input cell values and their expected parsed (type, text), or None if the cell is skipped.
CELLS = [
    (" a & <b> ", ("text", " a & <b> ")),
    ("NA", ("text", "NA")),
    ("two_x000D_\nlines", ("text", "two\r\nlines")),
    ("", None),
    (None, None),
    (12, ("number", "12")),
    (True, ("boolean", "TRUE")),
    (False, ("boolean", "FALSE")),
    (datetime(2020, 2, 29), ("date", "2020-02-29 00:00:00")),
    (datetime(2023, 11, 5, 1, 59, 59, 700_000), ("date", "2023-11-05 02:00:00")),
    (time(0, 0), ("time", "00:00:00")),
    (time(23, 7, 13), ("time", "23:07:13")),
    (RawCell('s="3"><v>0.5</v>'), ("time", "12:00:00")),
    (RawCell('s="4"><v>1.50</v>'), ("number", "1.50")),
    (RawCell('s="5"><v>2E-3</v>'), ("number", "2E-3")),
    (RawCell('s="1"><v>50000007</v>'), ("number", "50000007")),
    (RawCell('s="1">'), None),
    (RawCell("><f>1+1</f><v>2</v>"), ("number", "2")),
    (RawCell('t="str"><f>A1</f><v>result</v>'), ("text", "result")),
    (RawCell('t="e"><v>#REF!</v>'), None),
    (RawCell('t="d"><v>2021-03-04T05:06:07</v>'), ("date", "2021-03-04 05:06:07")),
    (
        RawCell(
            't="inlineStr"><is><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></is>'
        ),
        ("text", "bold"),
    ),
]


@pytest.fixture(params=["whole", "in shares"])
def either_way(request, monkeypatch):
    """Run the test with both whole-file decoding and the split decoding used for large files."""
    if request.param == "in shares":
        monkeypatch.setattr("cryoledger.sources.workbooks.LARGE_FILE_BYTES", 500)


def make_workbook_bank(spark, data_dir, *contents: bytes) -> Biobank:
    rows = [
        {"file_id": n, "site_id": n, "file_name": "any.xlsx", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    return Biobank(spark, write_bank(data_dir, workbook_files=rows))


def test_all_cell_types_round_trip(spark, tmp_path, either_way):
    row = [None] * 20 + [value for value, _ in CELLS]
    sheets = {"Empty": [], "Codes & Tips": [[], [], row], "Last": [["x"]]}
    workbooks = make_workbook(sheets), make_workbook(
        sheets, inline_text=True, from_1904=True
    )
    expected = [("Last", 1, 1, "text", "x")]
    expected += [
        ("Codes & Tips", 3, n, *parsed)
        for n, (_, parsed) in enumerate(CELLS, 21)
        if parsed
    ]
    cells_df = scan_workbook_cells(
        spark, make_workbook_bank(spark, tmp_path, *workbooks).data_dir
    )
    assert to_multiset(cells_df) == to_multiset(
        (file_id, *cell) for file_id in (0, 1) for cell in expected
    )


def test_corrupt_workbooks_are_skipped_and_reported(spark, tmp_path, either_way):
    sheets = {"First": [["a"]], "Second": [["b"]]}
    valid_workbook = make_workbook(sheets)
    compression_offset = valid_workbook.index(b"PK\x01\x02") + 10
    # These files are corrupted on purpose.
    corrupt_workbooks = [
        b"",
        b"locked by another user",
        valid_workbook[: len(valid_workbook) // 2],
        valid_workbook[:compression_offset]
        + b"\x0c"
        + valid_workbook[compression_offset + 1 :],
        make_workbook(
            sheets, replaced_parts={"xl/worksheets/sheet1.xml": "<worksheet><shee"}
        ),
        make_workbook(sheets, replaced_parts={"xl/worksheets/sheet1.xml": None}),
        make_workbook(sheets, replaced_parts={"xl/sharedStrings.xml": None}),
        make_workbook(sheets, replaced_parts={"xl/workbook.xml": "<document/>"}),
    ]
    bank = make_workbook_bank(spark, tmp_path, valid_workbook, *corrupt_workbooks)
    cells_df = scan_workbook_cells(spark, bank.data_dir)
    assert to_multiset(cells_df.select("file_id", "cell")) == to_multiset(
        [(0, "a"), (0, "b")]
    )
    unreadable_df = bank.store.read("unreadable_workbooks").select("file_id", "reason")
    assert to_multiset(unreadable_df) == to_multiset(
        (n + 1, "unreadable") for n in range(len(corrupt_workbooks))
    )


def test_headers_are_attached_to_every_row_of_long_sheet(spark, tmp_path):
    workbook = make_workbook(
        {"Long": [["N"], *([n] for n in range(2, 2600))], "Bare": [[], [1]]}
    )
    records_df = extract_sheet_records(
        decode_workbooks(
            make_workbook_bank(spark, tmp_path, workbook).table("workbook_files")
        )
    )
    result_df = records_df.selectExpr("sheet", "row_no", "get(headers, 0)", "fields[0]")
    long_sheet_rows = [("Long", n, "N", str(n)) for n in range(2, 2600)]
    assert to_multiset(result_df) == to_multiset(
        [*long_sheet_rows, ("Bare", 2, None, "1")]
    )


def test_pickled_reader_works_without_package_installed(tmp_path):
    payload = cloudpickle.dumps((xlsx.Workbook, make_workbook({"Only": [["x"]]})))
    script = (
        "import pickle, sys; sys.modules['cryoledger'] = None;"
        "read, content = pickle.load(sys.stdin.buffer); print(*read(content).rows('Only'))"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output.decode().strip() == "(1, ['text'], ['x'])"
