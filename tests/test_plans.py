"""Test job scans, writes and shuffles when tables are too large to broadcast."""

import pytest

from cryoledger.plans.bank import Biobank
from cryoledger.plans.lookups.aliquots import count_aliquots, list_aliquots
from cryoledger.workspace import materialize
from tests.support.jobs import run_job
from tests.support.plans import count_operator_rows, count_column_scans


@pytest.mark.parametrize("name, most", [("resolve_by_names", 3), ("aliquot_detail", 8)])
def test_lookups_limit_table_writes(spark, odd_bank, as_if_large, written, name, most):
    Biobank(spark, odd_bank).snapshots("id_key", "aliquots")
    written.clear()
    run_job(name, spark, odd_bank)
    assert len(written) <= most


@pytest.mark.parametrize("lookup", [list_aliquots, count_aliquots])
def test_lookups_filter_aliquots_by_patient_before_shuffle(
    spark, data_root, as_if_large, written, lookup
):
    aliquots_df = Biobank(spark, str(data_root / "sf0.01")).snapshot("aliquots")
    patients_df = materialize(
        spark.range(1001, 1011).selectExpr("1L AS request_id", "id AS pid")
    )
    written.clear()
    result_df = lookup(patients_df, aliquots_df)
    shuffled_row_counts = [
        count_operator_rows(df, "Exchange", "shuffleRecordsWritten")
        for df in [*written, result_df]
    ]
    assert 0 < sum(shuffled_row_counts) < aliquots_df.count() / 20


def test_ledger_prunes_comment_column(spark, odd_bank, as_if_large, monkeypatch):
    captured_dfs = []

    def capture_input(rows, order, name):
        captured_dfs.append(rows)
        return rows

    monkeypatch.setattr(
        "cryoledger.plans.freezer.stocktaking.number_all", capture_input
    )
    run_job("aliquot_ledger_sorted", spark, odd_bank)
    assert (
        count_column_scans("box_position", *captured_dfs),
        count_column_scans("comment_text", *captured_dfs),
    ) == (1, 0)


@pytest.mark.parametrize(
    "name", ["refresh_all", "build_typed_exports", "ingest_draw_files"]
)
def test_file_text_is_scanned_once(spark, odd_bank, as_if_large, written, name):
    result_df = run_job(name, spark, odd_bank)
    assert count_column_scans("file_text", *written, result_df) == 1


def test_large_files_require_one_extra_scan(spark, odd_bank, written, monkeypatch):
    monkeypatch.setattr("cryoledger.sources.csv_files.LARGE_FILE_BYTES", 150)
    result_df = run_job("build_typed_exports", spark, odd_bank)
    assert count_column_scans("file_text", *written, result_df) == 2
