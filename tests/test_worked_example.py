"""Tests against hand-computed results for a small biobank, to catch bugs shared by code and SQL.

All patients and medical record numbers are synthetic.
"""

from datetime import date, datetime

import pytest

from cryoledger.desk import LookupService
from cryoledger.plans.bank import Biobank
from cryoledger.plans.reports.accruals import (
    accruals_by_clinic,
    accruals_by_disease,
    accruals_recent,
)
from cryoledger.plans.reports.samples import sample_curves, unique_sample_curves
from tests.support.tables import records, write_bank

TODAY = date(2020, 6, 1)
JANUARY = date(2020, 1, 31)
MARCH = date(2020, 3, 31)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> Biobank:
    data_dir = write_bank(
        tmp_path_factory.mktemp("worked_example"),
        registry_patients=records(
            "registry pid mrn first_name last_name",
            ("p", 1, "1001", "Ann", "Lee"),
            ("p", 2, "1002", "Bo", "De Vos"),
            ("r", 3, "1003", "Ann", "De Vos"),
            ("b", 4, "1004", "Cy", "Ng"),
            ("t", 6, "1006", "Di", "Fox"),
        ),
        consent_log=records(
            "sheet pid first_name last_name initial_visit cancer_type consent_to_biorepository"
            " consent_to_blood",
            ("Clinic A", 1, "Ann", "Lee", datetime(2020, 1, 15), "1", "1", "1"),
            ("Clinic A", 2, "Bo", "De Vos", datetime(2020, 3, 31), "1", "1", "0"),
            ("Clinic B", 3, "Ann", "De Vos", datetime(2020, 3, 2), "2", "1", "1"),
            ("Clinic B", 4, "Cy", "Ng", datetime(2020, 4, 10), "0", "2", "1"),
            ("Clinic C", None, None, None, None, None, None, None),
        ),
        blood_draws=records(
            "pid collection_date proc_type",
            (1, "2020-04-05", "Plasma"),
            (1, "2020-04-06", "Plasma"),
            (1, "4/6/2020", "Plasma"),
            (1, "2020-06-10", "PAXgene"),
            (2, "2/1/20", "PBMC/DNA"),
            (2, None, "Serum"),
            (3, "2020-05-01", "Urine"),
            (4, "2020-05-01", "Serum"),
        ),
        box_slots=records(
            "box pid specimen_id collection_date processing_type availability_note",
            ("Box 1", 1, "spec-1", datetime(2020, 4, 6), "Plasma", None),
            (
                "Box 1",
                1,
                "spec-1",
                datetime(2020, 4, 6),
                "Plasma",
                "Not Available - shipped",
            ),
            ("Box 2", 1, "spec-1", datetime(2020, 4, 6), "Plasma", "not available"),
            ("Box 2", 5, "spec-9", datetime(2020, 4, 7), "Serum", None),
            ("Box 2", None, None, None, None, None),
        ),
    )
    return Biobank(spark, data_dir)


@pytest.fixture(scope="module")
def desk(bank) -> LookupService:
    bank.rebuild("id_key", "tracking", "aliquots", "draws")
    return LookupService(bank.spark, bank.store.folder.path)


def test_snapshots_drop_rows_with_null_keys(bank):
    assert [df.count() for df in bank.snapshots("tracking", "aliquots", "draws")] == [
        4,
        4,
        7,
    ]


@pytest.mark.parametrize(
    ("id_kind", "ids", "paired", "pids"),
    [
        ("MRN", [1001, 9999], False, {1}),
        ("Names", "Ann Lee\nBo De Vos", False, {1, 2, 3}),
        ("Names", "Ann Lee\nBo De Vos", True, {1, 2}),
    ],
)
def test_resolves_patient_ids(desk, id_kind, ids, paired, pids):
    assert {row.pid for row in desk.patient_ids(ids, id_kind, paired).collect()} == pids


def test_unknown_id_kind_raises_value_error(desk):
    with pytest.raises(ValueError, match="id_kind"):
        desk.aliquots(["1950-01-01"], "DOB")


def test_aliquot_lookups(desk):
    aliquot_rows = desk.aliquots([5, 1], "PID").collect()
    assert [(row.pid, row.mrn) for row in aliquot_rows] == [(1, "1001")] * 3 + [
        (5, None)
    ]
    counts_df = desk.aliquot_counts([5, 1], "PID").select(
        "pid", "aliquot_count", "available_count"
    )
    assert counts_df.collect() == [(1, 3, 2)]


def test_schedule_preserves_whitespace_and_blank_lines(desk):
    rows = desk.schedule("Cher\n Al\nA  B\n\nBo De Vos\r\n").collect()
    assert {row.consent_to_biorepository for row in rows} == {"NotFoundInCRT"}
    assert [row[:2] for row in rows] == [
        ("Cher", ""),
        ("", "Al"),
        ("A", " B"),
        ("", ""),
        ("Bo", "De Vos\r"),
        ("", ""),
    ]


def test_schedule(desk):
    rows = desk.schedule("Ann Lee\nBo De Vos\nAnn De Vos\nZed Roe", TODAY).collect()
    assert [row[2:9] for row in rows] == [
        (1, "1001", "Prostate", "Yes", "Yes", datetime(2020, 6, 10), 22.5),
        (2, "1002", "Prostate", "Yes", "No", datetime(2020, 2, 1), None),
        (3, "1003", "Renal", "Yes", "Yes", datetime(2020, 5, 1), None),
        (None, None, None, "NotFoundInCRT", None, None, None),
    ]
    assert [row[9:] for row in rows] == [
        (None, 3, None, 1, None),
        (None, None, None, None, 1),
        (None,) * 5,
        (None,) * 5,
    ]


def test_accruals_skip_months_without_enrollments(bank):
    assert sorted(accruals_by_disease(bank.spark, bank.data_dir).collect()) == [
        ("Prostate", JANUARY, 1),
        ("Prostate", MARCH, 2),
        ("Renal", JANUARY, 0),
        ("Renal", MARCH, 1),
    ]
    assert sorted(accruals_by_clinic(bank.spark, bank.data_dir).collect()) == [
        ("ClinicA", JANUARY, 1),
        ("ClinicA", MARCH, 2),
        ("ClinicB", JANUARY, 0),
        ("ClinicB", MARCH, 1),
    ]


@pytest.mark.parametrize(
    ("today", "months"),
    [
        (date(2020, 8, 17), ["2020-01-31", "2020-03-31"]),
        (date(2020, 8, 18), ["2020-03-31"]),
    ],
)
def test_recent_accruals_have_one_column_per_month(bank, today, months):
    accruals_recent(bank.spark, bank.data_dir, today=today)
    by_disease_df = bank.store.read("recent_accruals_by_disease")
    assert by_disease_df.columns == ["cancer_type", *months]
    assert {row[0]: row[-1] for row in by_disease_df.collect()} == {
        "Prostate": 2,
        "Renal": 1,
    }
    assert bank.store.read("recent_accruals_by_clinic").columns == ["clinic", *months]


@pytest.mark.parametrize(
    ("job", "days", "plasma"), [(sample_curves, 5, 2), (unique_sample_curves, 4, 1)]
)
def test_sample_curves(bank, job, days, plasma):
    rows = job(bank.spark, bank.data_dir).orderBy("collection_day").collect()
    assert len(rows) == days * 4
    assert {row[:2]: row[-1] for row in rows} == {
        ("Prostate", "Plasma"): plasma,
        ("Prostate", "PAX"): 1,
        ("Prostate", "PBMC"): 1,
        ("Renal", "Urine"): 1,
    }
