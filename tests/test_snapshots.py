"""Test publishing, replacing and reading snapshots. All patient data is synthetic."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from cryoledger.operators.validation import RejectedInputError
from cryoledger.plans.curation.snapshots import (
    build_draws,
    build_id_key,
    build_tracking,
)
from cryoledger.plans.lookups.aliquots import aliquot_summary
from cryoledger.plans.lookups.resolve import resolve_by_mrn
from cryoledger.plans.reports.weekly import weekly_report
from cryoledger.sources.snapshots import SnapshotStore
from cryoledger.workspace import get_shared_folder
from tests.support.tables import to_multiset, records, write_bank

PATIENT = {"pid": 1, "registry": "p", "mrn": "007"}
ENTRY = {
    "pid": 1,
    "sheet": "Clinic B",
    "initial_visit": datetime(2020, 1, 15),
    "cancer_type": "2",
    "consent_to_biorepository": "1",
}
DRAW = {"pid": 1, "collection_date": "1/20/20", "proc_type": "Serum"}


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


def test_previous_version_remains_readable_after_publish(spark, store):
    previous_df = store.publish("numbers", spark.range(2))
    old_location = store.location("numbers")
    store.publish("numbers", previous_df.union(previous_df))
    assert (previous_df.count(), store.read("numbers").count()) == (2, 4)
    assert store.superseded("numbers") == [old_location]


def test_multi_table_read_has_snapshot_isolation(spark, store, monkeypatch):
    def publish(row_count):
        with SnapshotStore(spark, store.folder.path).release() as release:
            release.write("first", spark.range(row_count))
            release.write("second", spark.range(row_count))

    def read_during_refresh(name, version):
        publish(2)
        return SnapshotStore.read_version(store, name, version)

    publish(1)
    monkeypatch.setattr(store, "read_version", read_during_refresh)
    assert [df.count() for df in store.read_together("first", "second")] == [1, 1]


def test_uncommitted_release_is_not_visible(spark, store):
    with pytest.raises(KeyboardInterrupt), store.release() as release:
        release.write("numbers", spark.range(2))
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


@pytest.mark.parametrize(
    ("job", "name", "table", "row", "column"),
    [
        (build_tracking, "tracking", "consent_log", ENTRY, "consent_to_blood"),
        (build_draws, "draws", "blood_draws", DRAW, "collection_date"),
    ],
)
def test_strict_and_lenient_builds(
    spark, tmp_path, store, job, name, table, row, column
):
    valid_dir = write_bank(tmp_path / "clean", **{table: [row]})
    invalid_dir = write_bank(
        tmp_path / "dirty", **{table: [row, row, row | {column: "junk"}]}
    )
    assert job(spark, valid_dir, store.folder.path, strict=True).count() == 1

    with pytest.raises(RejectedInputError, match=f"{name}_rejects"):
        job(spark, invalid_dir, store.folder.path, strict=True)
    assert store.read(name).count() == 1

    assert job(spark, invalid_dir, store.folder.path).count() == 2
    rejected_df = store.read(f"{name}_rejects").select("rejected_column", column)
    assert rejected_df.collect() == [(column, "junk")]


def test_lookups_reuse_explicit_store_but_refresh_stale_default_store(
    spark, tmp_path, store
):
    requests = [{"request_id": 1, "id_kind": "MRN", "id_text": "007"}]
    data_dir = write_bank(
        tmp_path / "bank", registry_patients=[PATIENT], lookup_requests=requests
    )
    build_id_key(spark, data_dir, store.folder.path)
    assert resolve_by_mrn(spark, data_dir).count() == 1

    write_bank(
        tmp_path / "bank", registry_patients=[PATIENT] * 2, lookup_requests=requests
    )
    assert resolve_by_mrn(spark, data_dir, store.folder.path).count() == 1
    assert resolve_by_mrn(spark, data_dir).count() == 2


def test_requests_with_unknown_id_kind_are_reported(spark, tmp_path, store):
    requests = records(
        "request_id id_kind", (1, "PID"), (2, "pid"), (2, "pid"), (3, None)
    )
    aliquot_summary(
        spark, write_bank(tmp_path, lookup_requests=requests), store.folder.path
    )
    assert to_multiset(store.read("unknown_id_kinds")) == to_multiset(
        [(2, "pid", 2), (3, None, 1)]
    )


def test_weekly_report_refreshes_snapshots_except_id_key(spark, tmp_path, store):
    last_week_dir = write_bank(tmp_path / "last_week", registry_patients=[PATIENT])
    assert weekly_report(spark, last_week_dir, store.folder.path).count() == 0

    this_week_dir = write_bank(
        tmp_path / "now",
        registry_patients=[PATIENT] * 2,
        consent_log=[ENTRY],
        blood_draws=[DRAW],
    )
    assert sorted(weekly_report(spark, this_week_dir, store.folder.path).collect()) == [
        (1, "disease", "Renal", date(2020, 1, 31), 1),
        (2, "clinic", "ClinicB", date(2020, 1, 31), 1),
        (4, "Renal", "Serum", date(2020, 1, 20), 1),
    ]
    partition_dirs = Path(store.location("weekly_report")).glob("section_no=*")
    assert sorted(folder.name[-1] for folder in partition_dirs) == ["1", "2", "4"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
