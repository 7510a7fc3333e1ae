"""Tests for validating, ingesting and refreshing from two sites' synthetic delivery files."""

import json
from datetime import date, datetime, time
from pathlib import Path

import pytest

from cryoledger.cli import main
from cryoledger.definitions import sql_definition
from cryoledger.operators.validation import RejectedInputError
from cryoledger.plans.curation import refresh
from cryoledger.plans.curation.snapshots import build_tracking
from cryoledger.plans.deliveries import ingest
from cryoledger.plans.deliveries.checklist import check_deliveries
from cryoledger.plans.deliveries.layouts import (
    DRAW_FILES,
    EXPORT_FILES,
    ID_KEY_FILES,
    METS_FILES,
)
from cryoledger.plans.deliveries.protocol_fit import check_site_protocol
from cryoledger.plans.exports.conversion import build_typed_exports
from cryoledger.plans.freezer.boxes import box_occupancy
from cryoledger.plans.reports.weekly import weekly_report
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.snapshots import SnapshotStore
from tests.support.tables import assert_same_table, to_multiset, run_sql, write_bank
from tests.support.workbooks import make_workbook

VISIT = datetime(2020, 1, 15)
CLINICS = {
    "Clinic A": [
        ["CancerType", "PID", "InitialVisit", "PID", "FirstName"],
        [1, 1, VISIT, 99, "Ann"],
        [],
        ["2", "2.0", "1/15/20"],
        [None, None, None, None, "No id"],
    ],
    "Clinic B": [["PID"]],
    "Clinic C": [],
    "Archive": [["PID"], [8]],
}
BOXES = {
    "Box 1": [
        ["PID", "CollectionDate", "Volume(mL)", "DrawTime", "Position"],
        [1, VISIT, 0.5, time(9, 30), 1, *[None] * 6, "Not Available"],
        [None, None, None, None, 2],
    ],
    "Box 2": [["PID", *[None] * 10, "Status"], [3, *[None] * 10, "Not Available"]],
}
VALID_SITE = {
    **dict.fromkeys(ID_KEY_FILES, "PID,MRN,FirstName,LastName\n"),
    **dict.fromkeys(DRAW_FILES, "PID,VID,SpID,CollectionDate,ProcType\n"),
    **dict.fromkeys([*METS_FILES, *EXPORT_FILES], "PID\n"),
    "id_key_p.csv": "LastName,FirstName,MRN,PID,Ward,BirthDate\nLee,Ann,007,1.0,5b,3/1/1950 9:00\n",
    "id_key_r.csv": "PID,MRN,FirstName,LastName,BirthDate\n1,007,Ann,Lee,unknown\n",
    "draws_p.csv": "PID,VID,SpID,CollectionDate,ProcType\n1,V1,S1,1/15/20,PBMCs\n1,V2,,,\n",
    "export_p.csv": "Zip,PID\n0123,1\n0123,1\n",
    "tracking.xlsx": make_workbook(CLINICS),
    "aliquots.xlsm": make_workbook(BOXES),
}
MALFORMED_SITE = {
    **{name: content for name, content in VALID_SITE.items() if name != "mets_t.csv"},
    "id_key_p.csv": "LastName,PID\nNg,12.5\n",
    "id_key_r.csv": "\r\n",
    "draws_p.csv": "PID,VID,SpID,CollectionDate,ProcType\nnew,,,1/1/20,\n4,,,someday,\n",
    "export_p.csv": "PID\nfour\n",
    "tracking.xlsx": make_workbook({"Clinic B": [["PID"], [4]]}),
    "aliquots.xlsm": make_workbook({"Box 3": [["PID", "Volume(mL)"], [4, "half"]]}),
}
EXPECTED_COUNTS = {
    "id_key": (2, 1),
    "tracking": (3, 2),
    "aliquots": (3, 2),
    "draws": (1, 1),
    "export_p": (2, 1),
    **dict.fromkeys(["export_d", "export_v", "export_s"], (0, 0)),
}


def write_site_folders(root: Path, *sites: dict) -> str:
    files = {
        f"dictionaries/{name}": "Field,dtype\nPID,int64\n" for name in EXPORT_FILES
    }
    files["dictionaries/export_p.csv"] += "Zip,int\nZip,object\n"
    for site_id, site in enumerate(sites, start=1):
        files |= {f"sites/{site_id}/{name}": content for name, content in site.items()}
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


@pytest.fixture(scope="module")
def both_sites(tmp_path_factory) -> str:
    return write_site_folders(
        tmp_path_factory.mktemp("deliveries"), VALID_SITE, MALFORMED_SITE
    )


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


def collect_counts(df) -> dict:
    return {row[0]: row[1:] for row in df.collect()}


def test_check_deliveries_reports_file_statuses(spark, tmp_path):
    data_dir = write_site_folders(
        tmp_path, VALID_SITE, MALFORMED_SITE | {"aliquots.xlsm": b"not a workbook"}
    )
    statuses = check_deliveries(spark, data_dir).collect()
    assert len(statuses) == 2 * 18
    assert sorted(row for row in statuses if row[2:] != ("ok", None)) == [
        (2, "aliquots.xlsm", "unreadable", None),
        (2, "id_key_p.csv", "incomplete", "MRN,FirstName"),
        (2, "id_key_r.csv", "unreadable", None),
        (2, "mets_t.csv", "missing", None),
        (2, "tracking.xlsx", "incomplete", "Clinic A,Clinic C"),
    ]


def test_ingest_id_key_files_preserves_leading_zeros_and_extra_columns(
    spark, both_sites, store
):
    patients_df = ingest.ingest_id_key_files(spark, both_sites, store.folder.path)
    assert sorted(patients_df.collect()) == [
        (1, "p", 1, "007", "Ann", "Lee", date(1950, 3, 1), None),
        (1, "r", 1, "007", "Ann", "Lee", None, None),
    ]
    extra_columns_df = store.read("site_patients").select("registry", "further_columns")
    assert dict(extra_columns_df.collect()) == {"p": {"Ward": "5b"}, "r": {}}
    [rejected] = store.read("site_patients_rejects").collect()
    assert (rejected.site_id, rejected.file_name) == (2, "id_key_p.csv")
    assert (rejected.rejected_column, rejected.fields) == ("PID", ["Ng", "12.5"])


def test_ingest_tracking_workbooks(spark, both_sites, store):
    consents_df = ingest.ingest_tracking_workbooks(spark, both_sites, store.folder.path)
    assert [row[:8] for row in consents_df.orderBy("row_no").collect()] == [
        (1, "Clinic A", 2, 1, "Ann", None, VISIT, "1"),
        (1, "Clinic A", 4, 2, None, None, VISIT, "2"),
        (1, "Clinic A", 5, None, "No id", None, None, None),
    ]
    [rejected] = store.read("site_consents_rejected_files").collect()
    assert (rejected.site_id, rejected.reason) == (2, "missing_sheet")


def test_ingest_aliquot_workbooks(spark, both_sites, store):
    slots_df = ingest.ingest_aliquot_workbooks(spark, both_sites, store.folder.path)
    columns = "box row_no pid collection_date volume_ml draw_time box_position availability_note"
    assert slots_df.select(columns.split()).orderBy("box", "row_no").collect() == [
        ("Box 1", 2, 1, VISIT, 0.5, "09:30:00", "1", "Not Available"),
        ("Box 1", 3, None, None, None, None, "2", None),
        ("Box 2", 2, 3, None, None, None, None, None),
    ]
    [rejected] = store.read("site_slots_rejects").collect()
    assert (rejected.box, rejected.row_no, rejected.rejected_column) == (
        "Box 3",
        2,
        "Volume(mL)",
    )


def test_refresh_quarantines_invalid_input(spark, both_sites, store):
    assert (
        collect_counts(refresh.refresh_all(spark, both_sites, store.folder.path))
        == EXPECTED_COUNTS
    )
    assert store.read("draws").collect() == [(1, "V1", "S1", VISIT, "PBMC", 42.0)]
    assert to_multiset(store.read("export_p").select("PID", "Zip")) == {(1, "0123"): 2}
    assert to_multiset(
        store.read("draws_rejects").select("site_id", "record_no", "reason")
    ) == to_multiset([(2, 1, "bad_value"), (2, 2, "bad_date")])
    assert store.read("delivery_problems").count() == 4
    assert to_multiset(
        store.read("id_key_extras").select("registry", "header", "cell")
    ) == to_multiset(
        [
            ("p", "Ward", "5b"),
            ("p", "BirthDate", "3/1/1950 9:00"),
            ("r", "BirthDate", "unknown"),
        ]
    )
    for name in ("id_key_rejects", "aliquots_rejects", "export_rejects"):
        assert store.read(name).count() == 1


def test_reports_run_from_raw_delivery_files_only(spark, both_sites, store):
    assert sorted(weekly_report(spark, both_sites, store.folder.path).collect()) == [
        (3, "Prostate", "PBMC", VISIT.date(), 1)
    ]
    assert (
        store.read("site_draws_rejects").count()
        == store.read("draws_rejects").count()
        == 1
    )
    with pytest.raises(RejectedInputError, match="site_consents_rejected_files"):
        build_tracking(spark, both_sites, store.folder.path, strict=True)
    assert box_occupancy(spark, both_sites).count() == 2


def test_failed_refresh_leaves_snapshots_unchanged(
    spark, both_sites, store, tmp_path, monkeypatch
):
    valid_dir = write_site_folders(tmp_path / "sound", VALID_SITE)
    refresh.refresh_all(spark, valid_dir, store.folder.path, strict=True)
    published_locations = [store.location(name) for name in refresh.SNAPSHOTS]

    with pytest.raises(RejectedInputError):
        refresh.refresh_all(spark, both_sites, store.folder.path, strict=True)
    with pytest.raises(RejectedInputError):
        build_typed_exports(spark, both_sites, store.folder.path, strict=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh.rules, "aliquot_table", lambda *tables: 1 / 0)
        refresh.refresh_all(spark, both_sites, store.folder.path)
    assert [store.location(name) for name in refresh.SNAPSHOTS] == published_locations

    assert (
        collect_counts(refresh.refresh_all(spark, both_sites, store.folder.path))
        == EXPECTED_COUNTS
    )


def test_refresh_matches_sql_definitions_on_ingested_files(
    spark, data_root, store, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    loaders = {
        "registry_patients": ingest.ingest_id_key_files,
        "consent_log": ingest.ingest_tracking_workbooks,
        "box_slots": ingest.ingest_aliquot_workbooks,
        "blood_draws": ingest.ingest_draw_files,
    }
    tables = {
        name: load(spark, data_dir).toArrow().to_pylist()
        for name, load in loaders.items()
    }
    ingested_dir = write_bank(tmp_path / "loaded", **tables)

    counts = collect_counts(refresh.refresh_all(spark, data_dir, store.folder.path))
    for name in ("id_key", "tracking", "aliquots", "draws"):
        expected = run_sql(ingested_dir, sql_definition(f"build_{name}"))
        assert_same_table(store.read(name), expected)
        assert counts[name] == (
            expected.num_rows,
            len(expected["pid"].drop_null().unique()),
        )


CUSTOM_PROTOCOL = {
    "clinic_sheets": ["North Wing"],
    "labels": {"medical_oncologist": {7: "Ash"}},
}
CUSTOM_WORKBOOK = make_workbook(
    {
        "North Wing": [
            ["PID", "MedicalOncologist"],
            [1, "07"],
            [2, 1],
            [3, "?"],
            [None, 7],
        ],
        "Old": [["PID", "MedicalOncologist"], [4, 7]],
        "Blank": [],
    }
)


def test_custom_protocol_overrides_clinic_sheets_and_staff_labels(
    spark, tmp_path, store
):
    data_dir = write_site_folders(
        tmp_path / "in", VALID_SITE | {"tracking.xlsx": CUSTOM_WORKBOOK}
    )
    (tmp_path / "own.json").write_text(json.dumps(CUSTOM_PROTOCOL))
    options = ["--data", data_dir, "--store", store.folder.path]
    assert (
        main(["refresh_all", *options, "--protocol", str(tmp_path / "own.json")]) == 0
    )
    tracking_df = store.read("tracking")
    assert set(tracking_df.select("pid", "clinic", "medical_oncologist").collect()) == {
        (1, "NorthWing", "Ash"),
        (2, "NorthWing", "1"),
    }
    (tmp_path / "in" / "protocol.json").write_text(json.dumps(CUSTOM_PROTOCOL))
    assert to_multiset(build_tracking(spark, data_dir)) == to_multiset(tracking_df)


def test_check_site_protocol_reports_sheet_and_code_statuses(spark, tmp_path, store):
    data_dir = write_site_folders(
        tmp_path, {"tracking.xlsx": CUSTOM_WORKBOOK}, {"tracking.xlsx": b"no workbook"}
    )
    protocol = SiteProtocol(["North Wing", "South Wing"], CUSTOM_PROTOCOL["labels"])
    report_df = check_site_protocol(
        spark, data_dir, store.folder.path, protocol=protocol
    )
    assert to_multiset(report_df.drop("site_id", "file_id")) == to_multiset(
        [
            ("North Wing", None, None, "listed", None, 3),
            ("South Wing", None, None, "missing", None, 0),
            ("Old", None, None, "unlisted", None, 1),
            ("Blank", None, None, "unlisted", None, 0),
            ("North Wing", "MedicalOncologist", "7", "decoded", "Ash", 1),
            ("North Wing", "MedicalOncologist", "1", "unknown_code", None, 1),
            ("North Wing", "MedicalOncologist", "?", "bad_code", None, 1),
        ]
    )
    assert store.read("unreadable_consent_books").first().site_id == 2
