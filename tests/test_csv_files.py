import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cryoledger.definitions import sql_definition
from cryoledger.jobs import JOBS
from cryoledger.plans.deliveries.cells import (
    unpivot_csv_files,
    unpivot_with_all_headers,
)
from cryoledger.sources.csv_files import MISSING_VALUES
from tests.support.tables import (
    assert_same_table,
    to_multiset,
    make_dataframe,
    records,
    run_sql,
    write_bank,
)

FIELDS = st.text(alphabet='aé ,"\n\r\\', max_size=4) | st.sampled_from(MISSING_VALUES)
FILES = st.tuples(
    st.lists(st.lists(FIELDS, max_size=4), max_size=5),
    st.sampled_from(["", "\ufeff"]),
    st.sampled_from([("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)]),
    st.booleans(),
)


def files(spark, *texts: str):
    return make_dataframe(spark, "file_id bigint, file_text string", enumerate(texts))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(FILES, min_size=12, max_size=12))
def test_csv_writer_output_round_trips(spark, file_specs):
    texts, expected = [], []
    for file_id, (rows, bom, (line_end, quoting), has_trailing_newline) in enumerate(
        file_specs
    ):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
        texts.append(
            bom
            + buffer.getvalue().removesuffix("" if has_trailing_newline else line_end)
        )

        header, *data_rows = [row for row in rows if row] or [[]]
        column_names = [name or f"Unnamed: {i}" for i, name in enumerate(header)]
        for record_no, record in enumerate(data_rows, start=1):
            for name in set(column_names):
                cell = (record + [""] * len(column_names))[column_names.index(name)]
                value = None if cell in MISSING_VALUES else cell
                expected.append((file_id, record_no, name, value))
    assert to_multiset(unpivot_csv_files(files(spark, *texts))) == to_multiset(expected)


def test_preserves_quotes_and_carriage_returns_in_unquoted_fields(spark):
    cells_df = unpivot_csv_files(files(spark, 'A,B\n5" needle,x\ry\n7,z\r'))
    assert sorted(cells_df.collect()) == [
        (0, 1, "A", '5" needle'),
        (0, 1, "B", "x\ry"),
        (0, 2, "A", "7"),
        (0, 2, "B", "z\r"),
    ]


def test_long_fields_and_wide_records_are_not_truncated(spark):
    long_field = 'line, with ""quotes""\r\n' * 40_000
    wide_record = ",".join(f'"c{n}"' for n in range(3000))
    cells_df = unpivot_csv_files(
        files(spark, f'Note\n"{long_field}"\n', f"{wide_record}\n{wide_record}")
    )
    expected = [(0, 1, "Note", long_field.replace('""', '"'))]
    assert to_multiset(cells_df) == to_multiset(
        expected + [(1, 1, f"c{n}", f"c{n}") for n in range(3000)]
    )


def test_unclosed_quote_does_not_affect_other_files(spark):
    # The first file is intentionally malformed.
    cells_df = unpivot_csv_files(files(spark, 'A,B\n"never closed,1\n2,3\n', "A\n4\n"))
    assert cells_df.filter("file_id = 1").collect() == [(1, 1, "A", "4")]


def test_unpivot_with_all_headers_matches_columns_by_name(spark):
    cells_df = unpivot_with_all_headers(files(spark, "A,B\n1,2\n", "B,A\n3,4\n", "C\n"))
    assert {(row.file_id, row.header): row.cell for row in cells_df.collect()} == {
        (0, "A"): "1",
        (0, "B"): "2",
        (0, "C"): None,
        (1, "A"): "4",
        (1, "B"): "3",
        (1, "C"): None,
    }


@pytest.mark.parametrize(
    "name", ["scan_csv_cells", "export_rejects", "export_column_profile"]
)
def test_chunking_large_files_preserves_results(spark, odd_bank, monkeypatch, name):
    monkeypatch.setattr("cryoledger.sources.csv_files.LARGE_FILE_BYTES", 150)
    monkeypatch.setattr("cryoledger.sources.csv_files.RECORDS_PER_PIECE", 3)
    assert_same_table(
        JOBS[name](spark, odd_bank), run_sql(odd_bank, sql_definition(name))
    )


def test_unpivot_with_all_headers_scales_to_many_columns(spark):
    texts = [f"PID,H{n}\n" for n in range(20_000)]
    cells_df = unpivot_with_all_headers(
        files(spark, texts[0] + "1,x\n", *texts[1:-1], texts[-1] + "2,y\n")
    )
    rows = cells_df.collect()
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 20_001
    assert sorted(row[2:] for row in rows if row.cell) == [
        ("H0", "x"),
        ("H19999", "y"),
        ("PID", "1"),
        ("PID", "2"),
    ]


def test_export_dictionary_scales_to_many_fields(spark, tmp_path):
    fields = ((n, "p", f"F{n}", "int") for n in range(12_000))
    data_dir = write_bank(
        tmp_path,
        export_dictionary=records("line_no export_name field_name dtype", *fields),
        csv_files=records(
            "file_id file_name file_text", (1, "export_p.csv", "F11999\nx")
        ),
    )
    assert JOBS["export_rejects"](spark, data_dir).first().reason == "bad_value"
